"""The operators applied to the tables of a folder, with their settings for production.

Every function takes the session and a folder that holds ``documents.parquet``,
``labels.parquet`` and ``pages.parquet``, and covers all rows of its tables.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse import storage
from civicpulse.llm import articles, fingerprint, mixing, neardup, packing, passages, phrases, quality, rules, toxicity, urls, warc
from civicpulse.llm.pairing import map_neighbours
from civicpulse.llm.tables import labelled_examples
from civicpulse.tables import read_table

# Labelled documents that a classifier learns from at most, about.
MOST_EXAMPLES = 20_000

GOOD_SCORE = 0.3
TOXIC_SCORE = 0.7

URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def _fold(id_: Column, folds: int) -> Column:
    return F.crc32(id_.cast("string")) % folds


def fit_quality(spark: SparkSession, folder: str) -> quality.QualityModel:
    """A quality model from four fifths of the labels in `folder`."""
    labels = read_table(spark, folder, "labels").where(_fold(F.col("doc_id"), 5) != 0)
    docs = read_table(spark, folder, "documents")
    return quality.fit(labelled_examples(docs, labels, "quality", "doc_id", "text", MOST_EXAMPLES))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document: ``score`` and ``predicted``; ``held_out`` marks ids never learnt from."""
    docs = read_table(spark, folder, "documents")
    scored = docs.select(
        "doc_id", (_fold(F.col("doc_id"), 5) == 0).alias("held_out"),
        quality.score(F.col("text"), fit_quality(spark, folder)).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mixture of the sources takes, in words."""
    mix = mixing.mix(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """A fingerprint of every document, how alike it stays when the last quarter of the text is
    replaced, and how alike it is to the next document's."""
    docs = read_table(spark, folder, "documents")
    ranks = fingerprint.rarity(docs)

    def compare(rows):
        text_after, after = None, None
        for id_, text, following in rows:
            own = after if text_after is text else fingerprint.filters(text.encode(), ranks)
            quarter = len(text) // 4
            edited = (text[: len(text) - quarter] + following[:quarter]).encode()
            changed = fingerprint.filters(edited, ranks)
            text_after, after = following, fingerprint.filters(following.encode(), ranks)
            yield (
                id_, len(text), hashlib.sha256(edited).hexdigest(), fingerprint.written(own), fingerprint.written(changed),
                fingerprint.likeness(own, changed), fingerprint.likeness(own, after),
            )

    columns = {
        "doc_id": ("bigint", pa.int64()), "n_chars": ("bigint", pa.int64()), "edited_sha256": ("string", pa.string()),
        "fingerprint": ("string", pa.string()), "edited_fingerprint": ("string", pa.string()),
        "near_edited": ("double", pa.float64()), "near_next": ("double", pa.float64()),
    }
    schema = ", ".join(f"{name} {kind}" for name, (kind, _) in columns.items())
    return map_neighbours(docs, compare, schema, pa.schema([(name, kind) for name, (_, kind) in columns.items()]))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of 1024, with a checksum of the packed tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.token_pieces(read_table(spark, folder, "documents"), ranks)
    packed = packing.pack(pieces, ["doc_id", "piece", "ids_crc32"])
    return packed.withColumn("ids_crc32", packing.checksum(F.col("ids"))).drop("ids")


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that earlier ones hold, and where those stood."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return passages.without_shared_passages(docs)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The records of a WARC archive of all pages, as read back from it."""
    archive = storage.scratch_dir(spark, "archive")
    warc.write_warc(read_table(spark, folder, "pages"), archive)
    return warc.read_warc(spark, archive, payloads=False)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, at 85 % of equal three-word windows."""
    found = neardup.near_duplicates(read_table(spark, folder, "documents"), width=3, threshold=85)
    return found.select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document and whether it passes all rules."""
    docs = read_table(spark, folder, "documents")
    statistics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = rules.judge(docs, rules.cascade(docs), statistics=statistics, marked=rules.BASE_RULES)
    return judged.withColumnRenamed("marked_failed", "base_failed")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document with its offending sentences; ``held_out`` marks ids never learnt from."""
    docs, fold = read_table(spark, folder, "documents"), _fold(F.col("doc_id"), 3)
    labels = read_table(spark, folder, "labels").where(fold != 1)
    model = toxicity.fit(labelled_examples(docs, labels, "toxic", "doc_id", "text", MOST_EXAMPLES))
    scored = docs.select("doc_id", (fold == 1).alias("held_out"), toxicity.score(F.col("text"), model).alias("found"))
    return scored.select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        "found.sentences",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL rules allow or block each page."""
    listed = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    judged = urls.judge(read_table(spark, folder, "pages").select("page_id", "url"), listed)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of two or three words in each language that stand out most from their parts."""
    return phrases.collocations(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    texts = articles.main_texts(read_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
