"""tabflow: tabular exploration and classification of passenger manifests on Spark.

The package turns delivered manifest files into typed tables, profiles and
cross-tabulates them, fills and bins features, splits cases repeatably by hash,
trains and compares five classifiers with ``pyspark.ml`` and scores new data for
export. Every public function takes and returns DataFrames (or fitted
``pyspark.ml`` models); column names and storage paths are always arguments.
"""

__version__ = "0.1.0"
