import io
from contextlib import redirect_stdout

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civicpulse.functions import text as tx
from civicpulse.operators.model import assign_split
from civicpulse.operators.prepare import filtered_corpus
from civicpulse.operators.sizing import spread
from civicpulse.plans import given_weights, scored
from tests.textspec import SEPS, ngrams, tokens
from tests.textspec import term_bag as spec_term_bag

# Pieces that exercise every rule: words, separators, white space of several kinds,
# link starts, symbols, digit-like marks, apostrophes, hyphens and underscores.
PIECES = st.sampled_from([
    "a", "Bc", "ÉT", "x2", "²", "½", "'", "’", "-", "_", ".", "!", "?", ",", ";", ":",
    " ", "  ", "\t", "\n", " ", " ", "\x1c", "http://", "https://", "httpss://",
    "www", "ww", "/s", "&gt;", "$", "😀", "ά", "з", "٣",
])
TEXTS = st.lists(PIECES, min_size=0, max_size=30).map("".join)


@settings(max_examples=40, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(TEXTS, min_size=1, max_size=25))
def test_term_bags_follow_the_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "body string")
    got = [r[0] for r in df.select(tx.term_bag("body")).collect()]
    for text, bag in zip(texts, got):
        assert bag == spec_term_bag(text), repr(text)
        toks = tokens(text)
        for n in (1, 2, 3):
            runs = _runs(toks)
            assert len(ngrams(toks, n)) == sum(max(k - n + 1, 0) for k in runs)
        for term in bag:
            assert " " not in term and not (set(term) & SEPS)


def _runs(toks):
    runs, k = [], 0
    for t in toks:
        if t in SEPS:
            runs.append(k)
            k = 0
        else:
            k += 1
    runs.append(k)
    return runs


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(min_size=0, max_size=12), min_size=1, max_size=60), st.integers(1, 9))
def test_split_ignores_partitioning(spark, ids, parts):
    df = spark.createDataFrame([(i,) for i in ids], "Input_id string")
    a = sorted(tuple(r) for r in assign_split(df).collect())
    b = sorted(tuple(r) for r in assign_split(df.repartition(parts)).collect())
    assert a == b


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_hot_paths_run_without_python_workers(spark, small_dir):
    for df in (
        given_weights.score_with_given_weights(spark, small_dir),
        given_weights.state_rates_given_weights(spark, small_dir),
        scored.corpus_with_terms(
            filtered_corpus(
                spark.read.parquet(f"{small_dir}/comments.parquet"),
                spark.read.parquet(f"{small_dir}/submissions.parquet"),
            )
        ),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "Not(StringContains(body,/s))" in plan and "Not(StringStartsWith(body,&gt))" in plan


def test_heavy_work_is_spread_evenly_whatever_the_partitions_hold(spark):
    cores = spark.sparkContext.defaultParallelism
    # As many partitions as cores, but all rows are in the first one.
    rows = spark.range(0, 100 * cores * cores, 1, cores).where(F.col("id") < 100 * cores)
    sizes = [r["count"] for r in spread(rows).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 100 * cores and len(sizes) == cores and max(sizes) <= 110
