"""Word sets against every set counted in plain Python.  All rows are made up for the tests."""

import itertools
import random
from fractions import Fraction

from pyspark.sql import functions as F

from civicpulse.functions import text as tx
from civicpulse.operators.combinations import telling_word_sets
from civicpulse.plans.findings import current_scored, term_sets_by_flag

SCORED = "words array<string>, positive int, negative int"


def expected(rows, min_share, min_lift):
    bags = [set(words or ()) for words, *_ in rows]
    found = {}
    for i, flag in ((1, "positive"), (2, "negative")):
        shares = {}
        for size in range(4):
            for terms in itertools.combinations(sorted(set().union(*bags)), size):
                held = [row[i] or 0 for row, bag in zip(rows, bags, strict=True) if bag.issuperset(terms)]
                if not held or len(held) < Fraction(str(min_share)) * len(rows):
                    continue
                shares[terms] = Fraction(sum(held), len(held))
                parts = [part for n in range(size) for part in itertools.combinations(terms, n)]
                if size > 1 and all(shares[terms] > Fraction(str(min_lift)) * shares[part] for part in parts):
                    found[flag, terms] = (len(held), sum(held), float(shares[terms] / shares[()]))
    return found


def found(df):
    return {(r.flag, tuple(r.terms)): (r.rows, r.flagged_rows, r.lift) for r in df.collect()}


def same(got, wanted):
    assert got.keys() == wanted.keys()
    for key, (rows, flagged, lift) in wanted.items():
        assert got[key][:2] == (rows, flagged) and abs(got[key][2] - lift) < 1e-9


def test_word_sets_equal_a_count_of_every_set(spark):
    r = random.Random(3)
    words, rows = ["a", "b", "c", "d", "é", "Z", "😀"], []
    for _ in range(400):
        bag = [w for w in words if r.random() < 0.4]
        together = {"a", "b"} <= set(bag) or {"c", "d", "é"} <= set(bag)
        rows.append((bag + bag[:1], int(r.random() < (0.8 if together else 0.2)), int(r.random() < 0.3)))
    rows += [(None, 1, 0), ([], 0, 1), (["a", None], None, None)] + rows[:5]
    wanted = expected([([w for w in bag or [] if w], *flags) for bag, *flags in rows], 0.05, 1.25)
    assert ("positive", ("a", "b")) in wanted and any(len(terms) == 3 for _, terms in wanted)
    same(found(telling_word_sets(spark.createDataFrame(rows, SCORED).repartition(5), 0.05)), wanted)


def test_word_sets_of_few_rows(spark):
    assert telling_word_sets(spark.createDataFrame([], SCORED)).isEmpty()
    assert telling_word_sets(spark.createDataFrame([(None, 1, 1), (["a"], 1, 0)], SCORED)).isEmpty()


def test_word_sets_of_current_comments(spark, odd_dir):
    rows = term_sets_by_flag(spark, odd_dir, min_share=0.1).collect()
    n = current_scored(spark, odd_dir).count()
    assert all(r.rows >= 0.1 * n and r.terms == sorted(set(r.terms)) and r.lift > 1.25 for r in rows)


def test_only_terms_of_several_words_hold_an_underscore(spark, odd_dir):
    text = tx.clean_text("body")
    bags = tx.with_term_bag(spark.read.parquet(f"{odd_dir}/comments.parquet"), "body", keep_text=True)
    single = F.filter("terms", lambda term: ~term.contains("_"))
    assert bags.where(~single.eqNullSafe(tx.unigrams_of_clean(text))).isEmpty()
