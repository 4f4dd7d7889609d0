import pytest
from pyspark.sql import functions as F

from civicpulse.functions import text as tx
from civicpulse.tables import read_table
from tests.conftest import data_dir
from tests.textspec import sanitize as spec_sanitize
from tests.textspec import term_bag as spec_term_bag

# Made-up sample texts for the test: (input, parsed text, unigram/bigram/trigram counts).
CASES = [
    (
        "We've mended the old bridge, Ada! Won't it hold, then; or shall we walk?",
        "we've mended the old bridge , ada ! won't it hold , then ; or shall we walk ?",
        (14, 9, 6),
    ),
    ("A\tb\nC", "a b c", (3, 2, 1)),
    ("see [this](https://x.org/a), ok", "see this ok", (3, 2, 1)),
    ("awww cute www.x.com", "a cute", (2, 1, 0)),
    ("httpss://x y", "y", (1, 0, 0)),
    ("http://x\u00a0y", "y", (1, 0, 0)),
    ("3.14 or 1,000", "3 . 14 or 1 , 000", (5, 2, 1)),
    ("wait...what?!", "wait . . . what ? !", (2, 0, 0)),
    ("well-known - 'x' it’s", "well-known - 'x' it’s", (4, 3, 2)),
    ("a_b $5 50%", "a b 5 50", (4, 3, 2)),
    ("&gt; a &amp; b", "gt ; a amp ; b", (4, 1, 0)),
    ("[deleted]", "deleted", (1, 0, 0)),
    ("Été x² ½ 😀", "été x²", (2, 1, 0)),
    ("e\u0301a", "e a", (2, 1, 0)),
    ("  ", "", (0, 0, 0)),
    ("", "", (0, 0, 0)),
    ("https://x.org", "", (0, 0, 0)),
]

# A made-up comment whose term bag has a known length and known terms at fixed places.
SAMPLE_BAG = (
    "Trams run late again. Two of them stood at the harbour, doors open, lights off "
    "and nobody inside. My neighbour walked home and was there before the first one left"
)


def _sanitized(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "body string")
    s = tx.sanitize("body")
    return df.select(
        "body",
        s.parsed.alias("parsed"),
        s.unigrams.alias("u"),
        s.bigrams.alias("b"),
        s.trigrams.alias("t"),
        tx.term_bag("body").alias("terms"),
    ).collect()


def test_literal_cases(spark):
    rows = _sanitized(spark, [c[0] for c in CASES])
    for row, (text, parsed, counts) in zip(rows, CASES):
        assert row.parsed == parsed, text
        got = tuple(len(x.split()) if x else 0 for x in (row.u, row.b, row.t))
        assert got == counts, text
        assert row.terms == spec_term_bag(text)


def test_null_and_recorded_bag(spark):
    rows = _sanitized(spark, [None, SAMPLE_BAG])
    assert rows[0].parsed is None and rows[0].terms is None
    bag = rows[1].terms
    # 30 words in 5 runs: 30 + 25 + 20 terms.
    assert len(bag) == 75
    assert bag[:3] == ["trams", "run", "late"]
    assert bag[30] == "trams_run" and bag[55] == "trams_run_late"
    assert bag[-1] == "first_one_left"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_spec_on_comment_bodies(spark, scale):
    comments = read_table(spark, data_dir(scale), "comments").select("body")
    s = tx.sanitize("body")
    rows = comments.select(
        "body", s.alias("s"), tx.term_bag("body").alias("terms")
    ).collect()
    assert rows
    for r in rows:
        expected = spec_sanitize(r.body)
        if expected is None:
            assert r.s is None or r.s.parsed is None
            assert r.terms is None
        else:
            assert tuple(r.s) == expected, r.body
            assert r.terms == spec_term_bag(r.body)


def test_sql_form_matches_column_form(spark):
    texts = [c[0] for c in CASES] + [SAMPLE_BAG, None]
    df = spark.createDataFrame([(t,) for t in texts], "body string")
    rows = df.select(
        tx.term_bag("body").alias("a"), F.expr(tx.term_bag_sql("body")).alias("b")
    ).collect()
    for r in rows:
        assert r.a == r.b


def test_laws(spark):
    rows = _sanitized(spark, ["Hello World. FOO bar, baz qux!", "hello world. foo BAR, baz qux!"])
    assert rows[0].terms == rows[1].terms
    for term in rows[0].terms:
        assert " " not in term and not (set(term) & set(".!?,;:"))


def test_term_bag_cleans_a_text_once(spark):
    bags = spark.createDataFrame([("a b. c",)], "body string").select(tx.term_bag("body").alias("terms"))
    plan = bags._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(tx.URL) == 1
    assert bags.first().terms == ["a", "b", "c", "a_b"]
