"""Each text with the one that follows it in the order of ids."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.ranges import range_of, range_starts


def map_neighbours(
    docs: DataFrame, make: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str, arrow: pa.Schema,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Run `make` over (id, text, next text) for all documents, ascending by BIGINT id.

    The last document is followed by the first.  `make` gets the rows of a range of ids in order
    and returns one tuple for each.  Texts are shuffled once: each range also gets the
    first document of the range after it.  A NULL text is an empty one; documents with one id
    are ordered by text; a NULL id comes first.
    """
    ranges = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    least = F.coalesce("id", F.lit(-(1 << 63)))
    starts = range_starts(rows, "id", ranges)
    ranged = rows.withColumn("range", range_of(F.col("id"), starts))
    firsts = dict(ranged.groupBy("range").agg(F.min(least)).collect())
    order = sorted(firsts)
    before = [(firsts[r], order[i - 1]) for i, r in enumerate(order)]
    heads = F.broadcast(docs.sparkSession.createDataFrame(before, "head bigint, before int"))
    places = F.array_compact(F.array("range", "before"))
    sent = ranged.join(heads, least == F.col("head"), "left").select("id", "text", F.posexplode(places).alias("ahead", "range"))
    ordered = sent.repartition(ranges, "range").sortWithinPartitions("range", "ahead", "id", "text")

    def follow(batches):
        held = None
        for batch in batches:
            for id_, text, ahead in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "ahead")), strict=True):
                if held is not None:
                    yield (*held, text)
                held = None if ahead else (id_, text)

    def run(batches):
        rows = []
        for row in make(follow(batches)):
            rows.append(row)
            if len(rows) >= 1_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), arrow.types, strict=True)], schema=arrow)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), arrow.types, strict=True)], schema=arrow)

    return ordered.mapInArrow(run, schema)
