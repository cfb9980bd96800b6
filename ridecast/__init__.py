"""ridecast: bike-share demand forecasting as composable PySpark DataFrame jobs.

The library reads raw trip extracts, airfield weather, a station list and JSON
scoring requests; cleans and profiles them; aligns them on two-hour buckets;
builds the model's feature table; encodes it into one-hot vectors; trains and
evaluates a feed-forward regressor across the cluster; and scores requests in
batch or with Structured Streaming.

Subpackages:

* ``functions`` -- column expressions (time buckets, labels, number parsing, JSON).
* ``sources``   -- readers and writers (tables, CSV parts, tagged text, models).
* ``operators`` -- DataFrame -> DataFrame building blocks (cleaning, joins,
  profiles, windows, sampling, encoding, the neural model).
* ``plans``     -- the jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.
* ``streaming`` -- the streaming scorer.
"""

__version__ = "0.1.0"
