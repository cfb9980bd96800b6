"""Exact quantiles by bracketing, against NumPy's linear interpolation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridecast.operators.profile import exact_quantiles

PS = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]


def wide_table(spark):
    """Columns with different numbers of values, null elsewhere."""
    rng = np.random.default_rng(11)
    cols = {
        "ints": rng.integers(0, 50, 2000).astype(float),
        "floats": rng.normal(size=3000),
        "one": np.array([4.5]),
        "two": np.array([1.0, 3.0]),
        "heavy": np.concatenate([np.full(1000, 7.0), [-1.0, 100.0, 8.0]]),
        "heavy_ends": np.concatenate([np.full(1400, 0.0), rng.random(200), np.full(1400, 1.0)]),
    }
    rows = [[float(vs[i]) if i < len(vs) else None for vs in cols.values()] for i in range(3000)]
    return spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols)).repartition(5), cols


@pytest.mark.parametrize("accuracy,max_values", [(10_000, 50_000), (50, 5), (20, 1)])
def test_exact_quantiles_equal_numpy(spark, accuracy, max_values):
    df, cols = wide_table(spark)
    df = df.withColumn("empty", F.lit(None).cast("double"))
    got = {r["column_name"]: r["q"] for r in exact_quantiles(df, [*cols, "empty"], PS, accuracy, max_values).collect()}
    assert set(got) == set(cols)
    for c, vs in cols.items():
        assert np.allclose(got[c], np.quantile(vs, PS), rtol=1e-12, atol=1e-12), c
