"""Size checks in front of broadcast joins."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A join side up to this many bytes is shipped whole to every task: the join then needs no
# shuffle at all, so no key can skew it.
BROADCAST_BYTES = 64 << 20


def data_bytes(df: DataFrame) -> int:
    """About how many bytes the rows of `df` take: text lengths plus 16 for every value."""
    texts = [F.coalesce(F.octet_length(F.col(f"`{c}`")), F.lit(0)) for c, t in df.dtypes if t in ("string", "binary")]
    row = sum(texts, F.lit(16 * len(df.columns)))
    return df.agg(F.sum(row.cast("bigint"))).first()[0] or 0


def broadcast_if_bounded(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark `df` for broadcast when its rows take at most `max_bytes`.

    Larger tables are returned unmarked, so the join falls back to a shuffle join (and
    adaptive execution may still broadcast it if the runtime size turns out small).
    """
    return F.broadcast(df) if data_bytes(df) <= max_bytes else df


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of `df` evenly to as many tasks as it has partitions, and to every core.

    For CPU-heavy work on each row.  Partitions of a file may hold very different numbers of rows: a
    Parquet row group is read by one task, and the other pieces into which it is cut are empty.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, df.rdd.getNumPartitions()))


# So many texts a task can count by their terms in a few hundred megabytes.
TEXTS_PER_TASK = 100_000


def even_tasks(df: DataFrame, rows: int, most: int = TEXTS_PER_TASK) -> DataFrame:
    """Deal the `rows` rows of `df` evenly to tasks of about `most` rows at most, and to every core.

    So a task's memory doesn't grow with the table, however large the pieces are in which it is read.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // most)))


@contextmanager
def shuffles_for(spark: SparkSession, rows: int, most: int = TEXTS_PER_TASK):
    """Within this block, shuffles of what `rows` texts hold have a partition for each `most` texts, or more.

    So a task's memory after a shuffle doesn't grow with the table either.  Queries are planned
    when they run: write the result within the block.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(max(int(before), -(-rows // most))))
    try:
        yield
    finally:
        spark.conf.set(name, before)


# A key with more rows than this many average partitions hold is treated as hot.
HOT_PARTITIONS = 3


def hot_keys(df: DataFrame, key: str, share: float) -> list:
    """Keys holding more than `share` of the rows of `df` (at most 1/share of them).

    Counting reads only the key column and aggregates partially on the map side, so a
    hot key costs no more than any other here.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = df.count()
    if total == 0:
        return []
    rows = counts.where(F.col(key).isNotNull() & (F.col("_n") > F.lit(share * total))).collect()
    return [r[key] for r in rows]


def skew_safe_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner",
                   share: float | None = None, fanout: int | None = None,
                   max_bytes: int = BROADCAST_BYTES, counted: DataFrame | None = None) -> DataFrame:
    """Equi-join on `key` where a few left keys may carry a large share of the rows.

    A right side of at most `max_bytes` (measured first) is broadcast.  Beyond that, rows
    of hot keys (more than `share` of all; by default, more than a few partitions' worth)
    get a random salt in ``[0, fanout)`` and the (few) right rows of hot keys are copied once
    per salt; every other row has salt 0.  Joining on (key, salt) spreads each hot key over
    `fanout` shuffle partitions while the big side is read once.
    Any salt finds all right rows of its key, so the result is exactly the plain join
    (inner, left, left semi or left anti) whichever salt a row draws, also on a retry.

    Finding hot keys computes `left` once more.  Where that is costly, `counted` names a cheaper
    table whose column `key` has about the same hot keys.
    """
    if left.isStreaming:
        # A stream cannot be counted ahead; each micro-batch is joined as it comes.
        return left.join(right, key, how)
    if data_bytes(right) <= max_bytes:
        return left.join(F.broadcast(right), key, how)
    if fanout is None:
        fanout = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if share is None:
        share = min(0.5, HOT_PARTITIONS / fanout)
    hot = hot_keys((left if counted is None else counted).select(key), key, share)
    if not hot:
        return left.join(right, key, how)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    salted_left = left.withColumn(
        "_salt", F.when(is_hot, F.floor(F.rand(17) * fanout).cast("int")).otherwise(F.lit(0))
    )
    salted_right = right.withColumn(
        "_salt",
        F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(fanout - 1))).otherwise(F.array(F.lit(0)))),
    )
    return salted_left.join(salted_right, [key, "_salt"], how).drop("_salt")
