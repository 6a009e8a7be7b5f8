"""tabforge: Spark-native preparation and two-class prediction for tabular data.

The package loads labelled and unlabelled halves of a table, profiles and
cleans them, derives features, encodes them, tunes a random forest by
cross-validation and writes predictions.  Every step is a DataFrame
transformation or a ``pyspark.ml`` stage, so Catalyst plans the work and
the same code runs on a laptop or on a large cluster.

Subpackages
-----------
sources    CSV and Parquet readers and the CSV sink.
functions  Column expressions (name parsing, flags, key hashing).
operators  DataFrame operators: dataset shaping, profiling, cleaning,
           encoding, modeling and metrics.
plans      End-to-end jobs for the passenger and loan-application data.
streaming  Structured Streaming jobs over a passenger record feed.
"""

__version__ = "0.1.0"
