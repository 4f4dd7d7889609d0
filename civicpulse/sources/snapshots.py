"""Parquet snapshots of inputs and stages, written whole or not at all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpulse import storage


def write_snapshot(df: DataFrame, path: str, overwrite: bool = False,
                   partition_by: list[str] | None = None) -> str:
    """Write `df` as Parquet at `path`, refusing an existing path unless `overwrite`.

    The data goes to a sibling folder first and is renamed into place, so a reader never
    sees a half-written snapshot.  Array and vector columns are stored as they are.
    """
    spark = df.sparkSession

    def write(tmp: str) -> None:
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(tmp)

    return storage.publish(spark, write, path, overwrite=overwrite)


def snapshot(df: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Write `df` as a snapshot and return the snapshot as read back (lineage cut)."""
    write_snapshot(df, path, overwrite=overwrite)
    return df.sparkSession.read.parquet(path)


def fingerprint_columns(df: DataFrame) -> list[Column]:
    """Aggregates that are equal for equal multisets of rows: the row count and two sums of
    row hashes.  NULLs count with their column, and nested values with their NULLs."""
    parts = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        nested = isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType))
        parts += [F.lit(i), c.isNull(), F.to_json(F.struct(c), {"ignoreNullFields": "false"}) if nested else c]
    h1 = F.xxhash64(*parts).cast("decimal(38,0)")
    h2 = F.hash(F.lit("second"), *parts).cast("decimal(38,0)")
    return [F.count(F.lit(1)).alias("n"), F.sum(h1).alias("a"), F.sum(h2).alias("b")]


def checked_snapshot(df: DataFrame, path: str) -> tuple[DataFrame, int, int, bool]:
    """Write `df` and read it back: (stored rows, rows written, rows read, all values equal).

    `df` is kept (on disk where memory is short) while it is hashed and written, so it is
    computed once.
    """
    df = df.persist()
    written = df.agg(*fingerprint_columns(df)).first()
    write_snapshot(df, path)
    df.unpersist()
    back = df.sparkSession.read.parquet(path)
    read = back.agg(*fingerprint_columns(back)).first()
    return back, written["n"], read["n"], written == read
