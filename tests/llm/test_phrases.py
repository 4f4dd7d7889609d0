"""Phrase mining against counting every phrase in plain Python.  All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from civicpulse.llm import phrases
from civicpulse.llm.bloom import BloomFilter

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, longest, least, most):
    times, words = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            times.update((lang, tuple(found[i : i + n])) for n in range(1, longest + 1) for i in range(len(found) - n + 1))
    candidates = {key: a for key, a in times.items() if len(key[1]) > 1 and a >= least}
    covered = {
        (lang, phrase[i : i + n])
        for (lang, phrase), a in candidates.items() for n in range(2, len(phrase)) for i in range(len(phrase) - n + 1)
        if 100 * a >= 50 * times[lang, phrase[i : i + n]]
    }
    ranked = defaultdict(list)
    for (lang, phrase), a in candidates.items():
        if (lang, phrase) not in covered:
            cuts = [(times[lang, phrase[:k]], times[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, k = min((10**6 * a * a // (left * right), k) for k, (left, right) in enumerate(cuts))
            ranked[lang].append((-score, -a, " ".join(phrase).encode(), *cuts[k]))
    return sorted(
        (lang, rank, phrase.decode(), -a, left, right, words[lang], -score)
        for lang, found in ranked.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1)
    )


@pytest.fixture(scope="module")
def rows():
    r = random.Random(3)
    words = ["the", "The", "old", "Río", "river", "bank", "ÉTÉ", "of", "x", "🙂", "\x00", "a b"]
    ends = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\r\n", "\v", "; "]
    texts = ["".join(r.choice(words[: r.randint(2, 12)]) + r.choice(ends) for _ in range(r.randint(1, 80))) for _ in range(60)]
    texts += ["the old river bank"] * 12 + ["", None, " . ", "..", "one", "a " * 3_000, "w" * 2_000]
    return [(text, r.choice(["en", "fr", None, "und", ""])) for text in texts]


@pytest.mark.parametrize(("longest", "part"), [(3, 1 << 23), (3, 100), (4, 300)])
def test_equals_counting_everything(spark, monkeypatch, rows, longest, part):
    monkeypatch.setattr(phrases, "PART_BYTES", part)
    # The other columns have names that the operator uses itself.
    docs = spark.createDataFrame([(*row, 7, "x") for row in rows], "text string, lang string, shard int, phrase string")
    found = phrases.collocations(docs.repartition(3), longest=longest, least=5, most=40)
    assert sorted(map(tuple, found.collect())) == expected(rows, longest, 5, 40)


def test_scores_beyond_64_bits(spark, monkeypatch):
    huge = 3_000_000_019
    counts = [("aa", huge), ("bb", huge + 2), ("aa bb", huge - 5)]
    tables = [spark.createDataFrame([("en", p, n) for p, n in part], "lang string, phrase string, n bigint") for part in (counts[:2], counts[2:])]
    words = spark.createDataFrame([("en", 2 * huge)], "lang string, words bigint")
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *_: (tables, words))
    found = phrases.collocations(spark.createDataFrame([], "text string, lang string")).first()
    assert found.score == 10**6 * (huge - 5) ** 2 // (huge * (huge + 2))


def test_parts_hold_every_phrase_once():
    text = b"aa bb  cc dd ee. ff gg" + b" hh" * 9
    old, phrases.PART_BYTES = phrases.PART_BYTES, 8
    try:
        cut = [(part.replace(b".", b" . ").split(), ahead) for part, ahead in phrases.parts(text, 3)]
    finally:
        phrases.PART_BYTES = old
    found = [tuple(w[i : i + 3]) for w, ahead in cut for i in range(min(len(w) - 2, len(w) - ahead))]
    whole = text.replace(b".", b" . ").split()
    assert Counter(f for f in found if b"." not in f) == Counter(
        tuple(whole[i : i + 3]) for i in range(len(whole) - 2) if b"." not in whole[i : i + 3]
    )


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_filter_reaches_the_driver_in_blocks(spark):
    hashes = spark.range(50_000).select(F.xxhash64("id").alias("hash"))
    found = BloomFilter(50_000)
    sizes = [len(row.bits) for row in found.blocks(hashes).collect()]
    assert len(sizes) == 1 and sum(sizes) == found.size // 8
    keys = hashes.toPandas()["hash"].to_numpy().view("uint64")
    assert not found.holds(keys).any()
    assert found.fill(hashes).holds(keys).all()
    assert found.holds(keys + 1).mean() < 0.02
