"""CSV report folders: one folder per report, a header line, NULL as an empty field."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from civicpulse import storage

RATE_FIELDS = [
    T.StructField("rows", T.LongType()),
    T.StructField("average_pos", T.DoubleType()),
    T.StructField("average_neg", T.DoubleType()),
]

REPORT_SCHEMAS = {
    "overall": T.StructType(RATE_FIELDS),
    "state": T.StructType([T.StructField("state", T.StringType())] + RATE_FIELDS),
    "day": T.StructType([T.StructField("day", T.DateType())] + RATE_FIELDS),
    "comment_score": T.StructType([T.StructField("comments_score", T.LongType())] + RATE_FIELDS),
    "story_score": T.StructType([T.StructField("story_score", T.LongType())] + RATE_FIELDS),
}


def write_report_csv(df: DataFrame, path: str, overwrite: bool = False) -> str:
    """Write a report as a CSV folder with a header; an existing folder is an error.

    Part files are written in parallel; readers take the whole folder.
    """

    def write(tmp: str) -> None:
        (
            df.write.mode("errorifexists")
            .option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("dateFormat", "yyyy-MM-dd")
            .csv(tmp)
        )

    return storage.publish(df.sparkSession, write, path, overwrite=overwrite)


# Marker for NULL on read that no report value contains.  With it, an empty field reads
# as NULL while a quoted empty field ("") reads as the empty string, as written.
_NO_SUCH_VALUE = "\u0000"


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read every part file of a CSV report folder with a declared schema.

    NULL (written as an empty field) and the empty string (written as ``""``) stay apart.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", _NO_SUCH_VALUE)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def count_data_lines(spark: SparkSession, path: str) -> int:
    """Rows in a written report folder, header lines not counted."""
    return spark.read.option("header", True).option("multiLine", True).csv(path).count()
