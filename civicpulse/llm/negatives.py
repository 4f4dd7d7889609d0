"""Hard negatives for embedding training: rows of another label that score close to a true match.

Scores are exact integer inner products.  Anchors are taken in blocks of a fixed size, and every
task multiplies a block with tiles of its candidates by Strassen's method.  What it keeps of
a tile are small sorted lists, for an anchor's positives and for each positive's window.  Lists of
different tiles merge, so tasks need not see each other's rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpulse import storage
from civicpulse.llm.tables import stored

ANCHORS = 4096
TILE = 2048
# Matrices with a side of at most this length are multiplied directly.
LEAF = 32
# Larger rounded components could sum up to scores beyond 64 bits.
MOST = 1 << 27
NONE = np.iinfo(np.int64).min


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact matrix product of two int64 matrices, modulo 2**64.

    Sides of odd length get a row or column of zeros.  Seven products of halves replace eight.
    Small ones run in floating point where no sum can exceed its 53 exact bits.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        if not a.size or not b.size:
            return np.zeros((m, n), np.int64)
        most = int(np.abs(a).max()) * int(np.abs(b).max()) * k
        return (a.astype(float) @ b.astype(float)).astype(np.int64) if most < 1 << 53 else a @ b
    a, b = np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2)))
    (p, q), r = (s // 2 for s in a.shape), b.shape[1] // 2
    a11, a12, a21, a22 = a[:p, :q], a[:p, q:], a[p:, :q], a[p:, q:]
    b11, b12, b21, b22 = b[:q, :r], b[:q, r:], b[q:, :r], b[q:, r:]
    m1 = product(a11 + a22, b11 + b22)
    m2 = product(a21 + a22, b11)
    m3 = product(a11, b12 - b22)
    m4 = product(a22, b21 - b11)
    m5 = product(a11 + a12, b22)
    m6 = product(a21 - a11, b11 + b12)
    m7 = product(a12 - a22, b21 + b22)
    out = np.empty((2 * p, 2 * r), np.int64)
    out[:p, :r], out[:p, r:] = m1 + m4 - m5 + m7, m3 + m5
    out[p:, :r], out[p:, r:] = m2 + m4, m1 - m2 + m3 + m6
    return out[:m, :n]


def merged(one: tuple, other: tuple) -> tuple:
    """The best entries of two arrays of (scores, ids), as many as the first one holds: higher
    scores first, then smaller ids.  Score NONE marks a free place."""
    scores, ids = (np.concatenate(pair, axis=-1) for pair in zip(one, other, strict=True))
    best = np.lexsort((ids, ~scores), axis=-1)[..., : one[0].shape[-1]]
    return np.take_along_axis(scores, best, -1), np.take_along_axis(ids, best, -1)


def matrix(vectors: pa.Array, scale: int, width: int | None = None) -> np.ndarray:
    """floor(scale * x) of a list column, one row each, filled up with zeros or cut to `width`."""
    lengths = np.diff(vectors.offsets.to_numpy())
    width = int(lengths.max(initial=0)) if width is None else width
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out, inside = np.zeros((len(lengths), width), np.int64), place < width
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(float)).astype(np.int64)
    out[row[inside], place[inside]] = values[inside]
    return out


def _tiles(batches, scale: int, width: int):
    """Ids, labels and vectors of a task's rows in tiles, by ascending id."""
    for batch in batches:
        for at in range(0, batch.num_rows, TILE):
            tile = batch.slice(at, TILE)
            order = np.argsort(tile.column("id").to_numpy())
            yield (
                tile.column("id").to_numpy()[order], tile.column("label").to_numpy()[order],
                matrix(tile.column("vector"), scale, width)[order],
            )


def _rows(names: str, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=names.split())


def _best(found: DataFrame, keys: list[str], prefix: str, most: int) -> DataFrame:
    """The best rows for each combination of `keys`, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{prefix}_score"), f"{prefix}_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _positives(rows: DataFrame, anchors: tuple, scale: int, most: int) -> DataFrame:
    """The best rows with an anchor's own label."""
    ids, labels, vectors = anchors

    def find(batches):
        best = np.full((len(ids), most), NONE), np.zeros((len(ids), most), np.int64)
        for other, label, tile in _tiles(batches, scale, vectors.shape[1]):
            for value in np.intersect1d(label, labels):
                at, of = np.flatnonzero(labels == value), np.flatnonzero(label == value)
                scores = product(vectors[at], tile[of].T)
                scores[ids[at, None] == other[of]] = NONE
                first = np.argsort(~scores, axis=1, kind="stable")[:, :most]
                new = np.take_along_axis(scores, first, 1), other[of][first]
                best[0][at], best[1][at] = merged((best[0][at], best[1][at]), new)
        at, place = np.nonzero(best[0] != NONE)
        yield _rows("anchor_id positive_id positive_score", ids[at], best[1][at, place], best[0][at, place])

    found = rows.mapInArrow(find, "anchor_id bigint, positive_id bigint, positive_score bigint")
    return _best(found, ["anchor_id"], "positive", most).drop("rank")


def _negatives(
    rows: DataFrame, anchors: tuple, positives: tuple, scale: int, window: tuple[int, int], most: int
) -> DataFrame:
    """The best rows of other labels in the window below each positive."""
    ids, labels, vectors = anchors
    of, positive, goal = positives

    def find(batches):
        best = np.full((len(of), most), NONE), np.zeros((len(of), most), np.int64)
        for other, label, tile in _tiles(batches, scale, vectors.shape[1]):
            scores = product(vectors, tile.T)
            scores[labels[:, None] == label] = NONE
            order = np.argsort(~scores, axis=1, kind="stable")
            scores = np.take_along_axis(scores, order, 1)
            # In whole numbers: low % of the goal, rounded up, to high % of it, rounded down.
            low, high = -(-window[0] * goal // 100), window[1] * goal // 100
            first = np.array([np.searchsorted(~scores[a], ~h) for a, h in zip(of, high, strict=True)], np.int64)
            places = first[:, None] + np.arange(most)
            inside = np.minimum(places, len(other) - 1)
            new, at = scores[of[:, None], inside], other[order[of[:, None], inside]]
            fits = (places < len(other)) & (new >= low[:, None]) & (new != NONE)
            best = merged(best, (np.where(fits, new, NONE), at))
        at, place = np.nonzero(best[0] != NONE)
        yield _rows(
            "anchor_id positive_id positive_score negative_id negative_score",
            ids[of[at]], positive[at], goal[at], best[1][at, place], best[0][at, place],
        )

    names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
    found = rows.mapInArrow(find, ", ".join(f"{name} bigint" for name in names))
    return _best(found, ["anchor_id", "positive_id", "positive_score"], "negative", most)


def hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
    scale: int = 256, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    `anchor` tells which rows are anchors.  An anchor's positives are the best-scoring other rows
    of its label, and a positive's negatives the best ones of other labels with a score of
    `window` % of the positive's.  Components count as floor(scale * x); equal scores are ordered by
    id.  Ids and labels are whole numbers.

    Rows take no part if id, label, vector or a component is NULL, or a component is not finite or
    beyond 2**27 / `scale`.  Shorter vectors are filled up with zeros.  Rows that repeat an id are
    one item, with the smallest label and then vector.
    """
    spark = vectors.sparkSession
    fits = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) * scale < MOST, F.lit(False)))
    valid = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & fits)
    item = F.min(F.struct(F.col(label_col).cast("bigint").alias("label"), F.col(vector_col).alias("vector"), anchor.alias("anchor")))
    items = valid.groupBy(F.col(id_col).cast("bigint").alias("id")).agg(item.alias("item")).select("id", "item.*")
    items = stored(items, "items")
    rows, chosen = items.drop("anchor"), items.where("anchor").drop("anchor")
    blocks = -(-chosen.count() // ANCHORS)
    out = storage.scratch_dir(spark, "negatives")
    schema = ("anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint,"
              " negative_score bigint")
    for block in range(blocks):
        part = chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        if not len(part):
            continue
        ids, labels = (part.column(c).to_numpy() for c in ("id", "label"))
        anchors = ids, labels, matrix(part.column("vector").combine_chunks(), scale)
        found = np.array(_positives(rows, anchors, scale, positives).collect(), np.int64).reshape(-1, 3)
        order = np.argsort(ids)
        of = order[np.searchsorted(ids[order], found[:, 0])]
        best = _negatives(rows, anchors, (of, found[:, 1], found[:, 2]), scale, window, negatives)
        best.select(*[c.split()[0] for c in schema.split(", ")]).write.parquet(f"{out}/block={block}")
    if not blocks:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out}/block=*")
