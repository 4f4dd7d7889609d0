"""Small table helpers shared by the document operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse import storage


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the shared scratch folder and read it back.

    This cuts the lineage: later jobs and lost executors reread files that every executor
    can reach instead of repeating the work.
    """
    path = storage.scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(id_col: str, text_col: str) -> Column:
    """A 64-bit key of a row's id and text; rows that repeat both share it."""
    return F.xxhash64(F.col(id_col), F.col(text_col), F.length(F.col(text_col)))


def utf8(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string column, without decoding them."""
    return column.cast(pa.binary()).to_pylist()


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About `most` rows of `rows` at most, chosen by a hash of `key` (all, if there are fewer)."""
    n = rows.count()
    if n <= most:
        return rows
    share = int(most / n * (1 << 30))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) < share)


def labelled_examples(
    docs: DataFrame, labels: DataFrame, label: str, id_col: str, text_col: str, most: int
) -> DataFrame:
    """Columns ``text`` and ``label``: the texts of about `most` labelled documents at most.

    A document labelled more than once gets the mean of its labels; NULL ids and labels are
    left out.  The bound on the labels is what makes their broadcast safe.
    """
    means = (
        labels.where(F.col(id_col).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(id_col).alias("_id"))
        .agg(F.avg(label).alias("_label"))
    )
    chosen = F.broadcast(bounded_sample(means, "_id", most))
    return (
        docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
        .join(chosen, "_id")
        .select("text", F.col("_label").cast("double").alias("label"))
    )
