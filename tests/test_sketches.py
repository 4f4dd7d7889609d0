import random

from civicpulse.operators.features import term_frequencies
from civicpulse.operators.sketches import approx_distinct_terms, frequent_terms


def zipf_bags(spark, rows=3000, seed=3):
    rnd = random.Random(seed)
    vocab = [f"t{i}" for i in range(4000)]
    weights = [1.0 / (i + 1) for i in range(len(vocab))]
    data = [(rnd.choices(vocab, weights, k=rnd.randint(0, 40)),) for _ in range(rows)]
    data.append((None,))
    return spark.createDataFrame(data, "terms array<string>").repartition(6)


def test_frequent_terms_guarantee(spark):
    bags = zipf_bags(spark)
    n = bags.count()
    e = 0.01
    exact = {r.term: r.df for r in term_frequencies(bags).collect()}
    got = {r.term: r.df_estimate for r in frequent_terms(bags, error=e).collect()}
    for term, df in exact.items():
        if df >= 2 * e * n:
            assert term in got
        if df < e * n:
            assert term not in got
    for term, est in got.items():
        assert exact[term] - e * n <= est <= exact[term] + e * n


def test_approx_distinct_within_two_percent(spark):
    bags = zipf_bags(spark)
    exact = term_frequencies(bags).count()
    est = approx_distinct_terms(bags).first()["distinct_terms"]
    assert abs(est - exact) <= 0.02 * exact
