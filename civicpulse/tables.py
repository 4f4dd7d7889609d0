"""Access to a folder of input tables stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


# The forum's own tables.
TABLES = ("comments", "submissions", "labeled_data", "regions", "model_terms", "model_heads")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` from `folder`; Catalyst prunes columns and pushes filters to the scan."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy handles on the input tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
