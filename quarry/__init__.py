"""quarry: DataFrame jobs for exploring and modelling large tables and text corpora on Spark.

Every public function takes and returns Spark DataFrames; the heavy lifting runs as Spark SQL
plans (scans, joins, aggregations, windows) so the jobs scale out with the cluster.
"""

__version__ = "0.1.0"
