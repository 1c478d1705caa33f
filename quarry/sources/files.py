"""File readers: text with a custom record delimiter, manifest-listed files, header CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_delimited_text(spark: SparkSession, path: str, delimiter: str = "\r\n\r\n") -> DataFrame:
    """One row per record of the text files under ``path``, split on the literal ``delimiter``."""
    return spark.read.option("lineSep", delimiter).text(path).withColumnRenamed("value", "record")


def read_manifest(spark: SparkSession, manifest: DataFrame, path_col: str = "file_name", root: str = "") -> DataFrame:
    """Lines of every file listed in ``manifest`` (listed twice, read once), with the file path.

    Only the list of paths is collected to the driver; the lines are read by the executors.
    """
    paths = sorted({r[0] for r in manifest.select(path_col).distinct().collect()})
    if not paths:
        return spark.createDataFrame([], "file_name string, value string")
    full = [f"{root.rstrip('/')}/{p}" if root else p for p in paths]
    return spark.read.text(full).select(F.input_file_name().alias("file_name"), "value")


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Header CSV with "NA" as null; types are inferred only when no schema is given."""
    reader = spark.read.option("header", True).option("nullValue", "NA")
    return reader.schema(schema).csv(path) if schema else reader.option("inferSchema", True).csv(path)
