"""The demand regressor as a Spark ML estimator.

It takes the rows of the feature table as they are: fitting includes the category
lists and the encoding, and the fitted model encodes what it predicts with the
same lists. So it works in pipelines and in cross-validation.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.operators import mlp
from ridecast.operators.training import LEARNERS, SgdSettings
from ridecast.plans.examples import encode_with_vocabulary
from ridecast.plans.training import train_regressor
from ridecast.session import new_work_dir
from ridecast.sources import models

INPUTS = ["period", "weekday", "station_id", "n_temp", "n_humidity", "n_wind"]


class _Shared(HasLabelCol, HasPredictionCol, HasSeed):
    """Parameters of the estimator, which its model keeps."""
    hidden = Param(Params._dummy(), "hidden", "units of each hidden layer", TypeConverters.toListInt)
    learner = Param(Params._dummy(), "learner", f"one of {', '.join(LEARNERS)}", TypeConverters.toString)
    momentum = Param(Params._dummy(), "momentum", "share of older gradients in the next step of momentum_sgd", TypeConverters.toFloat)
    rate = Param(Params._dummy(), "rate", "learning rate", TypeConverters.toFloat)
    dropout = Param(Params._dummy(), "dropout", "share of the last hidden layer's units left out in training", TypeConverters.toFloat)
    batchSize = Param(Params._dummy(), "batchSize", "examples per step", TypeConverters.toInt)
    epochSize = Param(Params._dummy(), "epochSize", "examples per epoch", TypeConverters.toInt)
    epochs = Param(Params._dummy(), "epochs", "number of epochs", TypeConverters.toInt)

    def __init__(self) -> None:
        super().__init__()
        s = SgdSettings()
        self._setDefault(labelCol="demand", predictionCol="prediction", seed=s.seed, hidden=list(s.hidden), learner=s.learner, momentum=s.momentum,
                         rate=s.rate, dropout=s.dropout, batchSize=s.batch_size, epochSize=s.epoch_size, epochs=s.epochs)

    def settings(self) -> SgdSettings:
        """The parameters as training settings."""
        get = self.getOrDefault
        return SgdSettings(hidden=tuple(get("hidden")), dropout=get("dropout"), rate=get("rate"), batch_size=get("batchSize"), epoch_size=get("epochSize"),
                           epochs=get("epochs"), seed=get("seed"), learner=get("learner"), momentum=get("momentum"))


class DemandRegressor(Estimator, _Shared, DefaultParamsReadable, DefaultParamsWritable):
    """Trains the feed-forward regressor on feature rows; those with a null measure or label are left out."""

    @keyword_only
    def __init__(self, **params) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> DemandRegressorModel:
        spark = dataset.sparkSession
        root = new_work_dir(spark, "demand_regressor")
        rows = dataset.select(*INPUTS, F.col(self.getLabelCol()).alias("demand"))
        net, _, vocabulary, _ = train_regressor(spark, rows, root, self.settings())
        return self._copyValues(DemandRegressorModel(net, vocabulary))


class DemandRegressorModel(Model, _Shared, MLReadable, MLWritable):
    """A trained network with its category lists. A row with a null measure gets a null prediction."""

    def __init__(self, network: mlp.Network | None = None, vocabulary: DataFrame | None = None) -> None:
        super().__init__()
        self.network, self.vocabulary = network, vocabulary

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoded, layout = encode_with_vocabulary(dataset, self.vocabulary)
        predict = mlp.slot_predictor(dataset.sparkSession, self.network, layout.weather_offset, layout.day_offset, layout.station_offset)
        prediction = predict("p_slot", "d_slot", "s_slot", "n_temp", "n_humidity", "n_wind")
        return encoded.withColumn(self.getPredictionCol(), prediction).drop("p_slot", "d_slot", "s_slot")

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader(cls)


class _ModelWriter(MLWriter):
    def __init__(self, model: DemandRegressorModel) -> None:
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        models.save_weights(mlp.network_frame(self.sparkSession, self.model.network), path)
        models.save_vocabulary(self.model.vocabulary, path)


class _ModelReader(MLReader):
    def __init__(self, kind: type[DemandRegressorModel]) -> None:
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> DemandRegressorModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = self.kind(mlp.load_network(models.load_weights(self.sparkSession, path)), models.load_vocabulary(self.sparkSession, path))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
