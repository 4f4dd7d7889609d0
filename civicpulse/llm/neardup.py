"""Near-duplicate documents by similarity sketches, banding and exact comparison.

1. Each text becomes its set of distinct word windows.  A sketch of the set has a fixed
   number of coordinates.  Elements are thrown into the coordinates in rounds: for the first
   rounds each element picks one at random, in later rounds all elements go to one given
   coordinate, so that every coordinate fills even for a set of one element.  A coordinate
   keeps the smallest hash of the first round that reached it.  Two sets agree in a
   coordinate with the probability of their Jaccard similarity, and the share of equal
   coordinates is concentrated around it.
2. Texts with equal sets are one vertex.  Vertices that agree in all coordinates of a band
   are joined into clusters; the number of bands follows from the wanted chance to miss a link.
3. Within each cluster, texts are compared exactly, most similar sketches first; pairs that
   are connected already are skipped.  Large clusters are cut into blocks, each a task of its
   own, which also gets the same hundred or so documents of the cluster: these connect the blocks.  Only what
   stays apart from the largest part of its cluster is then compared with all of it, so the
   work for a large group of near copies grows with its size, not with its square.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpulse.llm.bloom import BloomFilter
from civicpulse.llm.components import components
from civicpulse.llm.tables import row_key, stored, utf8
from civicpulse.llm.words import mix, seeds, shingle_set

ROWS_PER_BAND = 6
MISS = 1e-5
# A block of a large cluster: so many documents and shingles at most on average.
BLOCK_DOCUMENTS = 1_500
BLOCK_SHINGLES = 2_000_000
# One in so many documents of an average block is compared with all blocks of its cluster.
HUB_SHARE = 15
# Sketches of a linked pair are this much below the threshold about once in a million times.
SKETCH_MARGIN = 0.15


def bands_for(threshold: int, rows: int = ROWS_PER_BAND, miss: float = MISS) -> int:
    """Bands needed for a pair at `threshold` percent to share none with chance `miss` only."""
    return math.ceil(math.log(miss) / math.log(1 - min(0.999, threshold / 100) ** rows))


def sketch(elements: np.ndarray, size: int) -> np.ndarray:
    """The similarity sketch of a non-empty set of hashes: `size` coordinates, all filled."""
    out = np.zeros(size, np.uint64)
    empty = np.ones(size, bool)
    rounds = seeds(2 * size)
    for i in range(size):
        hashed = mix(elements ^ rounds[i])
        place = (hashed >> np.uint64(40)) % np.uint64(size)
        if i:
            free = empty[place]
            hashed, place = hashed[free], place[free]
        if len(place):
            order = np.argsort(hashed & np.uint64(0xFFFFFFFFFF))[::-1]
            out[place[order]] = hashed[order]
            empty[place] = False
        if not empty.any():
            return out
    for j in np.flatnonzero(empty):
        out[j] = mix(elements ^ rounds[size + j]).min()
    return out


def band_hashes(coordinates: np.ndarray, rows: int) -> np.ndarray:
    """One signed 64-bit hash for each band of `rows` coordinates; different bands never meet."""
    table = coordinates.reshape(-1, rows)
    out = seeds(len(table), start=50_000)
    for column in table.T:
        out = mix(out ^ column)
    return out.view(np.int64)


def signatures(docs: DataFrame, id_col: str, text_col: str, width: int, threshold: int) -> DataFrame:
    """``id``, ``row``, ``n_shingles``, ``node`` (equal for equal sets) and ``bands`` of each document."""
    bands, rows = bands_for(threshold), ROWS_PER_BAND
    source = docs.select(
        F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row"), F.col(text_col).alias("text")
    )
    schema = T.StructType([
        source.schema["id"],
        T.StructField("row", T.LongType()),
        T.StructField("n_shingles", T.LongType()),
        T.StructField("node", T.LongType()),
        T.StructField("bands", T.ArrayType(T.LongType())),
    ])

    def sign(batches):
        for batch in batches:
            sizes, nodes, keys = [], [], []
            for text in utf8(batch.column("text")):
                elements = shingle_set(text, width)
                sizes.append(len(elements))
                if len(elements):
                    nodes.append(np.uint64(xxhash.xxh3_64_intdigest(elements.tobytes())).astype(np.int64))
                    keys.append(band_hashes(sketch(elements, bands * rows), rows))
                else:
                    nodes.append(None)
                    keys.append(None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"), batch.column("row"), pa.array(sizes, pa.int64()),
                    pa.array(nodes, pa.int64()), pa.array(keys, pa.list_(pa.int64())),
                ],
                names=schema.names,
            )

    return source.mapInArrow(sign, schema)


def _root(parent: list[int], i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def links(sets: list[np.ndarray], known: np.ndarray, threshold: int) -> list[tuple[int, int]]:
    """Enough exact links (100 * intersection >= `threshold` * union) to connect what is linked.

    Sets with equal numbers in `known` are connected already and not compared.
    """
    size = bands_for(threshold) * ROWS_PER_BAND
    table = np.stack([sketch(s, size) for s in sets]).astype(np.uint16)
    lengths = np.array([len(s) for s in sets])
    left, right, likeness = [], [], []
    for i in range(1, len(sets)):
        alike = (table[:i] == table[i]).mean(axis=1)
        fits = 100 * np.minimum(lengths[:i], lengths[i]) >= threshold * np.maximum(lengths[:i], lengths[i])
        fits &= alike >= threshold / 100 - SKETCH_MARGIN
        fits &= known[:i] != known[i]
        found = np.flatnonzero(fits)
        left.append(np.full(len(found), i, np.int32))
        right.append(found.astype(np.int32))
        likeness.append(alike[found].astype(np.float32))
    if not left:
        return []
    left, right, likeness = map(np.concatenate, (left, right, likeness))
    _, first, group = np.unique(known, return_index=True, return_inverse=True)
    parent, out = first[group].tolist(), []
    for k in np.argsort(-likeness, kind="stable"):
        a, b = int(left[k]), int(right[k])
        if (x := _root(parent, a)) == (y := _root(parent, b)):
            continue
        small, large = sorted((sets[a], sets[b]), key=len)
        at = np.searchsorted(large, small)
        common = int((large[np.minimum(at, len(large) - 1)] == small).sum())
        if 100 * common >= threshold * (len(small) + len(large) - common):
            parent[x] = y
            out.append((a, b))
    return out


def _verified(docs: DataFrame, signed: DataFrame, id_col: str, text_col: str, width: int, threshold: int):
    """Exact links ``u``, ``v`` between vertices that share a band."""
    banded = signed.where("n_shingles > 0").select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("v"), F.max("node").alias("top"))
    shared = shared.where("v != top").drop("top")
    stars = banded.join(shared, "band").where("node != v").select(F.col("node").alias("u"), "v")
    rooted = components(stars.distinct())
    member = rooted.select(F.col("u").alias("node"), F.col("v").alias("cluster")).unionByName(
        rooted.select(F.col("v").alias("node"), F.col("v").alias("cluster")).distinct()
    )
    chosen = signed.where("n_shingles > 0").groupBy("node").agg(
        F.min("row").alias("row"), F.first("n_shingles").alias("n_shingles")
    )
    member = stored(member.join(chosen, "node"), "clusters")
    blocks = member.groupBy("cluster").agg(_blocks().alias("blocks"))
    placed = member.join(blocks, "cluster").withColumn("block", F.pmod(F.hash("node"), "blocks"))
    # Only the texts of clustered documents are shuffled, and a few that pass by chance.
    clustered = BloomFilter(member.count()).fill(member.select("row"))
    texts = docs.select(row_key(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    texts = texts.where(clustered.passes(F.col("row")))

    def compare(tile: pa.Table) -> pa.Table:
        _, first = np.unique(tile["node"].to_numpy(), return_index=True)
        tile = tile.take(first)
        sets = [shingle_set(t, width) for t in utf8(tile["text"].combine_chunks())]
        found = np.array(links(sets, tile["known"].to_numpy(), threshold), np.int64).reshape(-1, 2)
        u, v = (tile["node"].take(pa.array(side)) for side in found.T)
        return pa.table({"u": u, "v": v, "blocks": tile["blocks"].take(pa.array(found[:, 0]))})

    def compared(tiles: DataFrame) -> DataFrame:
        tiles = texts.join(tiles, "row").select("cluster", "tile", "node", "known", "blocks", "text")
        return tiles.groupBy("cluster", "tile").applyInArrow(compare, "u bigint, v bigint, blocks int")

    # However large a cluster is, about as many of its documents go to every block.
    hub = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("node"), F.col("blocks") * HUB_SHARE) == 0)
    tiles = F.explode(F.when(hub, _numbers("blocks")).otherwise(F.array("block")))
    found = stored(compared(placed.withColumns({"tile": tiles, "known": F.col("node")})), "links")
    large = placed.where("blocks > 1")
    if large.isEmpty():
        return found.select("u", "v")
    left = _left_to_compare(large, components(found.where("blocks > 1").select("u", "v")))
    return found.unionByName(compared(left)).select("u", "v")


def _blocks():
    """Blocks needed for a group of documents."""
    return F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")


def _numbers(count: str):
    return F.sequence(F.lit(0), F.col(count) - 1)


def _left_to_compare(large: DataFrame, roots: DataFrame) -> DataFrame:
    """Tiles in which the rest of each large cluster meets all of it.

    The rest is what the links found so far don't connect with the cluster's largest part.  A
    link that is still missing has an end there.
    """
    root = roots.select(F.col("u").alias("node"), F.col("v").alias("root"))
    parts = large.join(root, "node", "left").withColumn("known", F.coalesce("root", "node")).drop("root")
    parts = stored(parts, "parts")
    sizes = parts.groupBy("cluster", "known").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("cluster").agg(F.max(F.struct("n", "known")).getField("known").alias("largest"))
    rest = parts.join(largest, "cluster").where("known != largest").drop("largest")
    counts = rest.groupBy("cluster").agg(_blocks().alias("rest_blocks"))
    everyone = parts.join(counts, "cluster").withColumn("other", F.explode(_numbers("rest_blocks")))
    few = rest.join(counts, "cluster").withColumn("other", F.pmod(F.hash("node", F.lit(1)), "rest_blocks"))
    few = few.withColumn("block", F.explode(_numbers("blocks")))
    tile = F.col("other").cast("bigint") * F.col("blocks") + F.col("block")
    return everyone.unionByName(few).select("cluster", tile.alias("tile"), "node", "row", "known", "blocks")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, threshold: int = 80
) -> DataFrame:
    """One row per document: ``id``, ``row``, ``n_shingles``, ``component`` and ``kept``.

    Two documents are linked if 100 * intersection >= `threshold` * union holds for their sets
    of `width`-word windows (A-Z lower-cased; a shorter text is one window).  ``component`` is
    the smallest id that links lead to.  ``kept`` marks the one row that stays of each
    component: that id's (of rows with one id, that with the smallest ``row``).

    NULL, empty and blank texts have no windows, link with nothing and are kept.  Rows that
    repeat id and text share ``row``.  A NULL id comes after all others.
    """
    signed = stored(signatures(docs, id_col, text_col, width, threshold), "signatures")
    rooted = components(_verified(docs, signed, id_col, text_col, width, threshold))
    first = F.min(F.struct(F.col("id").isNull().alias("null_id"), "id", "row")).alias("first")
    nodes = signed.where("n_shingles > 0").groupBy("node").agg(first)
    nodes = nodes.join(rooted.select(F.col("u").alias("node"), F.col("v").alias("root")), "node", "left")
    nodes = stored(nodes.select("node", F.coalesce("root", "node").alias("root"), "first"), "nodes")
    roots = nodes.groupBy("root").agg(F.min("first").alias("first"))
    labels = nodes.select("node", "root").join(roots, "root").select("node", "first")
    return signed.join(labels, "node", "left").select(
        "id", "row", "n_shingles",
        F.when(F.col("first").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("component"),
        (F.col("first").isNull() | (F.col("row") == F.col("first.row"))).alias("kept"),
    )


def without_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, threshold: int = 80
) -> DataFrame:
    """`docs` with one document of each component of :func:`near_duplicates`, columns unchanged."""
    kept = near_duplicates(docs, id_col, text_col, width, threshold).where("kept")
    kept = kept.select(F.col("row").alias("_row_key")).distinct()
    keyed = docs.withColumn("_row_key", row_key(id_col, text_col))
    return keyed.join(kept, "_row_key", "left_semi").dropDuplicates(["_row_key"]).drop("_row_key")
