"""The whole way from documents to packed sequences, on the small tables."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from civicpulse.llm import packing
from civicpulse.llm.tables import stored
from civicpulse.tables import read_table


def test_every_stage_works_on_what_the_one_before_it_kept(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stored(stage(spark, docs, small_dir), "stage")
        assert left.columns == columns
        assert left.select("doc_id").join(docs, "doc_id", "left_anti").isEmpty()
        docs = left
        kept.append(docs.count())
    assert 0 < kept[1] < kept[0] and kept[2] == kept[1]

    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    sequences = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert sequences.where("n <> end or n > 1024").isEmpty()
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encode = packing.tokenizer(ranks).encode
    expected = sum(len(encode(r.text or "", allowed_special="all")) + 1 for r in docs.select("text").collect())
    assert sequences.agg(F.sum("n")).first()[0] == expected
