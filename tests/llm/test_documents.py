"""Every document operator on small made-up tables, against brute force or an exact round trip.

All texts here are invented for the tests.
"""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from civicpulse.llm import fingerprint, mixing, neardup, packing, passages, quality, rules, toxicity, urls, warc
from civicpulse.llm.components import components
from civicpulse.llm.pairing import map_neighbours
from civicpulse.llm.words import shingle_set, window_hashes

DOCS = "doc_id bigint, text string, source string, row string, size string"
rnd = random.Random(5)
WORDS = [f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in ("n", "r", "st", "ll")]


def prose(n, seed):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "", "", "", ".", ","]) for _ in range(n))


def edited(text, n, seed):
    words, r = text.split(" "), random.Random(seed)
    for i in r.sample(range(len(words)), n):
        words[i] = r.choice(WORDS)
    return " ".join(words)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Near and exact copies, ties, repeated rows, NULLs, empty, blank, short and long texts."""
    base = prose(300, 1)
    texts = [base, base, base.upper(), edited(base, 8, 2), edited(base, 16, 3), edited(base, 60, 4), prose(300, 5)]
    texts += ["", None, " \n\t ", "one", "one", "One", "one two", "é ñ 😀", prose(60_000, 6), "a " * 5_000]
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "x", "y") for i, t in enumerate(texts)]
    rows += [rows[0], rows[3], (None, base, "s1", "x", "y"), (4, prose(40, 7), "s2", None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def brute_components(rows, width, threshold):
    sets = [{tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if (w := words(r.text)) else set() for r in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= threshold * len(a | b):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    return root


def words(text):
    lower = (text or "").encode().translate(bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123))))
    return lower.split()


@pytest.mark.parametrize(("width", "threshold"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(odd_docs, width, threshold):
    rows = odd_docs.collect()
    root = brute_components(rows, width, threshold)
    ids = {}
    for r, k in zip(rows, root, strict=True):
        ids.setdefault(k, []).append(r.doc_id)
    expected = sorted((str(r.doc_id), str(min((i for i in ids[k] if i is not None), default=None))) for r, k in zip(rows, root, strict=True))
    found = neardup.near_duplicates(odd_docs, width=width, threshold=threshold).collect()
    assert sorted((str(r.id), str(r.component)) for r in found) == expected
    kept = neardup.without_near_duplicates(odd_docs, width=width, threshold=threshold)
    assert kept.columns == odd_docs.columns and kept.count() == len(set(root))


@pytest.mark.parametrize("share", [1, 3, 1_000])
def test_blocks_of_a_large_cluster_lose_no_link(spark, monkeypatch, share):
    monkeypatch.setattr(neardup, "BLOCK_DOCUMENTS", 7)
    monkeypatch.setattr(neardup, "HUB_SHARE", share)
    base = prose(200, 8)
    docs = spark.createDataFrame([(i, edited(base, i % 12, i)) for i in range(60)], "doc_id bigint, text string")
    rows = docs.collect()
    root = brute_components(rows, 3, 85)
    first = {k: min(r.doc_id for r, x in zip(rows, root, strict=True) if x == k) for k in set(root)}
    got = {r.id: r.component for r in neardup.near_duplicates(docs, width=3, threshold=85).collect()}
    assert got == {r.doc_id: first[k] for r, k in zip(rows, root, strict=True)}


def test_sketches_estimate_similarity():
    values = np.random.default_rng(1).integers(0, 1 << 63, 1_500).astype(np.uint64)
    a, b = neardup.sketch(np.sort(values[:1_000]), 600), neardup.sketch(np.sort(values[500:]), 600)
    assert abs((a == b).mean() - 1 / 3) < 0.08
    assert len(set(neardup.sketch(values[:1], 50).tolist())) == 50


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (200, 199)]
    got = {r.u: r.v for r in components(spark.createDataFrame(edges, "u bigint, v bigint")).collect()}
    assert got == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 150)} | {200: 199}


def test_mixture_meets_its_targets(spark, odd_docs):
    docs = spark.createDataFrame([(i, prose(20 + i % 50, i), f"s{i % 7}", "x", "y") for i in range(700)], DOCS)
    mix = mixing.mix(docs)
    assert sorted(mix.columns) == sorted([*docs.columns, "source_size", "target", "copies"])
    by_source = mix.groupBy("source").agg(F.sum("size").alias("n"), F.first("target").alias("t"), F.sum(F.col("size") * F.col("copies")).alias("taken"))
    for r in by_source.collect():
        assert r.t <= 2 * r.n and abs(r.taken - r.t) <= 0.02 * r.t
    assert mixing.mixed(docs).count() == mix.agg(F.sum("copies")).first()[0]
    assert sorted(mix.repartition(5).collect()) == sorted(mixing.mix(docs.repartition(9)).collect())
    odd = mixing.mix(odd_docs)
    assert odd.count() == odd_docs.count() and odd.where("text is null and size != 0").isEmpty()
    assert mixing.mixed(odd_docs).columns == odd_docs.columns


def filled(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Plain-Python targets: sources leave the sharing one by one, the least wanted limit first."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, out = share * sum(sizes.values()), {}
    for s in sorted(names, key=lambda s: sizes[s] / weight[s]):
        free = sum(weight[t] for t in names if t not in out)
        out[s] = min(most * sizes[s], left * weight[s] / free)
        left -= out[s]
    return out


def test_mixture_targets(spark):
    r = random.Random(3)
    tables = [
        {"b": 100, "a": 10, None: 50, "c": 40}, {None: 0}, {"x": 0, "y": 7},
        {f"s{i}": r.choice([0, 1, r.randint(1, 100), r.randint(1, 10**6)]) for i in range(300)} | {"\uffee": 9, "\U0001f600": 8},
    ]
    assert filled(tables[0]) == pytest.approx({"a": 20, "b": 120, "c": 60, None: 100})
    for sizes in tables:
        rows = spark.createDataFrame(list(sizes.items()), "source string, size bigint").repartition(4)
        got = {x.source: x.target for x in mixing.targets(rows, mixing.Mixture()).collect()}
        assert got == pytest.approx(filled(sizes))


def test_any_number_of_sources_is_mixed(spark):
    docs = spark.range(200_000).select(
        F.col("id").alias("doc_id"), F.lit("one two three").alias("text"), F.concat(F.lit("s"), "id").alias("source"),
        F.lit("kept").alias("_copies"),
    )
    totals = mixing.mix(docs).agg(F.count("*"), F.sum("target"), F.max("copies"), F.min("_copies")).first()
    assert totals[0] == 200_000 and totals[1] == pytest.approx(900_000) and totals[2:] == (2, "kept")


def test_fingerprints(spark, odd_docs):
    ranks = fingerprint.rarity(odd_docs)
    text, other = prose(600, 10), prose(600, 11)

    def make(t):
        return fingerprint.filters(t.encode(), ranks)

    near = text[: len(text) * 3 // 4] + other[: len(text) // 4]
    assert fingerprint.likeness(make(text), make(text)) == 1
    assert fingerprint.likeness(make(text), make(near)) > 0.6 > 0.2 > fingerprint.likeness(make(text), make(other))
    assert fingerprint.likeness(make(""), make("")) == 1 and fingerprint.likeness(make(""), make(text)) == 0
    assert (fingerprint.read(fingerprint.written(make(text))) == make(text)).all()
    data = np.frombuffer(text.encode(), np.uint8)
    pairs = [sum(a == b for i, a in enumerate(w) for b in w[:i]) for w in np.lib.stride_tricks.sliding_window_view(data, 8)[:200].tolist()]
    assert fingerprint.equal_pairs(data)[:200].tolist() == pairs


def test_neighbours_follow_the_order_of_ids(spark):
    import pyarrow as pa

    for n in (0, 1, 2, 300):
        docs = spark.createDataFrame([(i * i, f"t{i}") for i in range(n)], "doc_id bigint, text string").repartition(4)
        got = map_neighbours(docs, iter, "a bigint, b string, c string", pa.schema([("a", pa.int64()), ("b", pa.string()), ("c", pa.string())]))
        assert sorted(map(tuple, got.collect())) == [(i * i, f"t{i}", f"t{(i + 1) % n}") for i in range(n)]


def test_packing_round_trip(spark, odd_docs):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    pieces = packing.token_pieces(odd_docs, f"{folder}/byte_bpe_50k.tiktoken", capacity=256)
    packed = packing.pack(pieces, ["doc_id", "piece", "ids_crc32"], capacity=256).collect()
    encode = packing.tokenizer(f"{folder}/byte_bpe_50k.tiktoken").encode
    for text in ("<|endoftext|>", "end  <|endoftext|>  <|endoftext|>of", "<|endoftext", "a \u2028 b\x1cc  \n d"):
        assert encode(text, allowed_special="all") == whole.encode(text, add_special_tokens=False).ids
    placed = spark.createDataFrame(packed).select("ids_crc32", packing.checksum(F.col("ids")).alias("again"))
    assert placed.where("ids_crc32 != again").isEmpty()
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0) and r.length == len(r.ids)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256 and len(ends) <= -(-sum(ends.values()) // 256) + 1
    unique = {r.doc_id: r.text for r in odd_docs.collect() if r.doc_id not in (None, 0, 3, 4)}
    for id_, text in unique.items():
        ids = [i for r in sorted((r for r in packed if r.doc_id == id_), key=lambda r: r.start) for i in r.ids]
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, 2]


def test_training_sequences_can_be_built_from_the_packed_result(spark):
    docs = spark.createDataFrame([(i, prose(30 + 90 * i, i)) for i in range(12)], "doc_id bigint, text string")
    encode = packing.tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).encode
    sequences = {}
    for r in sorted(corpus_pipeline.pack_sequences(spark, docs, "").collect(), key=lambda r: (r.sequence_id, r.offset)):
        sequences.setdefault(r.sequence_id, []).extend(r.ids)
    assert max(map(len, sequences.values())) <= packing.CAPACITY
    assert sorted(i for s in sequences.values() for i in s) == sorted(i for r in docs.collect() for i in [*encode(r.text), packing.END])


def test_a_run_of_more_than_a_million_spaces_is_encoded(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([(1, "one" + " " * 1_200_000 + "two")], "doc_id bigint, text string")
    pieces = packing.token_pieces(docs, ranks).orderBy("start").collect()
    ids = [i for r in pieces for i in r.ids]
    assert packing.vocabulary(ranks).decode(ids[:-1]) == docs.first().text and ids[-1] == packing.END


def test_fullest_combination():
    for seed in range(30):
        r = random.Random(seed)
        counts = {r.randint(1, 40): r.randint(1, 3) for _ in range(5)}
        best = {max(counts)}
        for length, n in counts.items():
            best = {s + k * length for s in best for k in range(n + 1 - (length == max(counts)))}
        chosen = packing.fullest(counts, 50)
        assert sum(k * n for k, n in chosen.items()) == max(s for s in best if s <= 50)
        assert all(n <= counts[k] for k, n in chosen.items()) and max(counts) in chosen


def test_shared_passages_are_cut_wherever_they_stand(spark, odd_docs):
    shared = prose(60, 20)
    texts = [f"{prose(40, 100 + i)} {shared} {prose(40, 200 + i)}" for i in range(6)] + [prose(150, 300), "same\nsame", "", None]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id bigint, text string, removed string")
    rows = {r.doc_id: r for r in passages.without_shared_passages(docs).collect()}
    middle = " ".join(shared.split()[25:35])
    assert middle in rows[0].text and all(middle not in rows[i].text for i in range(1, 6))
    assert [rows[i].text for i in (0, 6, 7, 8, 9)] == [texts[i] for i in (0, 6, 7, 8, 9)]
    for i in range(1, 6):
        gone = "".join(texts[i][s.start : s.end] for s in rows[i].removed)
        assert gone in shared and len(rows[i].text.split()) + len(gone.split()) == 140
    odd = passages.without_shared_passages(odd_docs)
    assert odd.count() == odd_docs.count() and set(odd_docs.columns) < set(odd.columns)


def test_repeated_lines_go_and_nothing_else_changes(spark):
    """Documents made of whole lines, against removing repeated lines in plain Python."""
    pool = [prose(15 + i % 12, 700 + i) for i in range(30)] + ["+ - * / " * 5, "# ~ $ ^ " * 5, "\u00e9 " * 20]
    r = random.Random(9)
    lines = {i: [r.choice(pool) if r.random() < 0.5 else prose(15 + r.randint(0, 9), 10_000 + 100 * i + k) for k in range(r.randint(1, 9))] for i in range(80)}
    docs = spark.createDataFrame([(i, "\n".join(found)) for i, found in lines.items()], "doc_id bigint, text string")
    seen, expected = set(), {}
    for i, found in lines.items():
        new = [line for k, line in enumerate(found) if line not in seen and line not in found[:k]]
        seen.update(found)
        expected[i] = [line.strip() for line in new]
    got = {row.doc_id: row.text for row in passages.without_shared_passages(docs.repartition(4)).collect()}
    assert {i: [line.strip() for line in text.split("\n") if line] for i, text in got.items()} == expected


@pytest.mark.parametrize(("spans", "left"), [
    ([], " a b\nc d e "), ([(0, 2)], "b\nc d e "), ([(3, 4)], " a\nc d e "), ([(0, 2), (5, 6)], "b d e "),
    ([(0, 4), (7, 8)], "c e "), ([(0, 10)], ""), ([(1, 2), (3, 4), (9, 10)], "c d "),
])
def test_words_around_a_removed_span_stay_apart(monkeypatch, spans, left):
    monkeypatch.setattr(passages, "repeated_spans", lambda *_: spans)
    assert passages.cut(" a b\nc d e ", None, 1)[0] == left


def test_equal_lines_have_equal_units_wherever_they_stand(monkeypatch):
    for part in (passages.PART_BYTES, 700):
        monkeypatch.setattr(passages, "PART_BYTES", part)
        for i in range(60):
            line = prose(15 + i % 20, i)
            alone = passages.units(line.encode())[0].tolist()
            around = passages.units(f"{prose(30, 500 + i)}\n{line}\n{prose(70, 900 + i)}".encode())[0].tolist()
            assert any(around[k : k + len(alone)] == alone for k in range(len(around)))


@pytest.mark.parametrize("id_", [None, 7])
def test_passages_shared_under_one_id_stay_once(spark, id_):
    shared = prose(40, 50)
    docs = spark.createDataFrame([(id_, f"{prose(20, i)}\n{shared}\n{prose(20, 60 + i)}") for i in range(3)], "doc_id bigint, text string")
    texts = [r.text for r in passages.without_shared_passages(docs).collect()]
    assert len(texts) == 3 and sum(shared in t for t in texts) == 1


def test_archive_round_trip(spark, scratch):
    page = "<p>" + "é x" * 60
    rows = [(5, "http://a/ b\r\n", page), (3, "http://b/", page), (9, None, page), (4, "u", "short"), (6, "u", "short"),
            (7, "u", None), (8, "u", "a\r\n\r\nb" * 40), (None, "u", page), (8, "u", "other" * 30), (3, "http://b/", page)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(4)
    files = [warc.write_warc(p, f"{scratch}/{i}", range_bytes=600, file_bytes=500) for i, p in enumerate((pages, pages.repartition(2)))]
    assert files[0].count() > 2
    for r in files[0].collect():
        assert open(f"{scratch}/0/{r.name}", "rb").read() == open(f"{scratch}/1/{r.name}", "rb").read()
    got = warc.read_warc(spark, f"{scratch}/0").collect()
    expected = []
    for id_, _, html in rows:
        data = (html or "").encode()
        refers = 3 if html == page and id_ != 3 else None
        expected.append((str(id_), len(data), hashlib.sha256(data).hexdigest(), "response" if refers is None else "revisit", refers, None if refers else data))
    assert sorted(map(repr, expected)) == sorted(
        repr((str(r.page_id), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload))) for r in got
    )


def test_rules(spark, odd_docs):
    found = rules.Text("a b\n#x é\na b\n\n é ".encode())
    assert (found.n_words, found.word_chars, found.n_symbols, found.n_lines, found.n_dup_lines) == (7, 8, 1, 4, 1)
    w = prose(12, 30).split()
    assert rules.Text(" ".join([*w, "x", *w[:9], "y"]).encode()).n_repeat_words == 18
    order = rules.cascade(odd_docs)
    assert set(order) == set(rules.BASE_RULES + rules.RULES)
    verdicts = [rules.judge(odd_docs, o, statistics=("n_words",), marked=rules.BASE_RULES) for o in (order, order[::-1])]
    one, two = (sorted(map(repr, v.collect())) for v in verdicts)
    assert one == two and len(one) == odd_docs.count()
    assert verdicts[0].where("marked_failed and kept").isEmpty()


def brute_rule(url, listed):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, a) for h, p, a in listed if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_url_rules_equal_brute_force(spark):
    listed = [("net", "/", "block"), ("b.net", "/en/", "allow"), ("a.com", "/de", "block")]
    tails = ("", "/", "/en/x?y=/de/", "/de", "/dex#a/", "?q", "#/en/")
    hosts = ("net", "b.net", "X.B.net", "bb.net", "a.com", "u.a.com:80", "com", "")
    table = [f"http://{h}{t}" for h in hosts for t in tails] + [None, "", "b.net/en/", "x://b.net/en/://a.com/de"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(table)], "page_id bigint, url string, rule string")
    got = urls.judge(pages, spark.createDataFrame(listed, "host string, path string, action string"))
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()} == {i: brute_rule(u, listed) for i, u in enumerate(table)}
    none = spark.createDataFrame([], "host string, path string, action string")
    assert urls.judge(pages, none).where("verdict != 'allow'").isEmpty()


def test_cascade_is_exact_for_all_keys(spark):
    keys = spark.range(30_000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = keys.where("substring(key, -1) = '7'")
    cascade = urls.build_cascade(listed, keys)
    assert len(cascade.filters) > 2
    found = keys.select("key", urls.listed_keys(F.array("key"), cascade).alias("found"))
    assert found.where("(size(found) = 1) != (substring(key, -1) = '7')").isEmpty()


def test_quality_on_held_out_texts(spark, odd_docs):
    texts = [(prose(50 + i % 90, i), 1.0) for i in range(300)] + [(prose(50 + i % 90, i).upper() + " ###" * 20, 0.0) for i in range(100)]
    rnd.shuffle(texts)
    table = spark.createDataFrame(texts, "text string, label double")
    model = quality.fit(table.limit(250))
    scored = table.select("label", quality.score(F.col("text"), model).alias("score")).collect()
    assert sum((r.score >= 0.5) == (r.label == 1) for r in scored) >= 0.97 * len(scored)
    odd = odd_docs.select(quality.score(F.col("text"), model).alias("s")).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.s <= 1 for r in odd)
    assert quality.fit(table.limit(0)).score(np.zeros((1, quality.STATISTICS))).tolist() == pytest.approx([0.495], abs=0.01)


def test_toxicity_finds_the_sentence(spark, odd_docs):
    insults = ("zorbag", "quimpel", "vraskit")
    texts = []
    for i in range(600):
        sentences = [prose(8, 1_000 * i + k).replace(".", "") + "." for k in range(5)]
        if i % 4 == 0:
            sentences[i % 5] = f"you {insults[i % 3]} {prose(3, i)}.".replace("..", ".")
        texts.append((" ".join(sentences), float(i % 4 == 0)))
    table = spark.createDataFrame(texts, "text string, label double")
    model = toxicity.fit(table.limit(400))
    rows = table.select("text", "label", toxicity.score(F.col("text"), model).alias("t")).select("text", "label", "t.*").collect()
    assert all((r.score >= 0.7) == (r.label == 1) for r in rows)
    for r in rows:
        for s in r.sentences:
            assert s.score < 0.5 or any(w in r.text[s.start : s.end] for w in insults)
    assert odd_docs.select(toxicity.score(F.col("text"), model).alias("t")).where("t.score >= 0.7").isEmpty()
    assert toxicity.fit(table.where("label = 0")).sentences("zorbag") == []


def test_empty_tables(spark, scratch):
    docs = spark.createDataFrame([], DOCS)
    assert neardup.without_near_duplicates(docs).isEmpty() and mixing.mixed(docs).isEmpty()
    assert passages.without_shared_passages(docs).isEmpty()
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    assert packing.pack(packing.token_pieces(docs, ranks), ["doc_id", "piece"]).isEmpty()
    assert rules.judge(docs, rules.cascade(docs)).isEmpty()
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    warc.write_warc(pages, f"{scratch}/none")
    assert warc.read_warc(spark, f"{scratch}/none").isEmpty()


def test_windows_of_long_texts_are_hashed_in_parts(monkeypatch):
    text = prose(500, 40).encode()
    whole = window_hashes(text, 3)
    monkeypatch.setattr("civicpulse.llm.words.SEGMENT_WORDS", 37)
    assert (window_hashes(text, 3) == whole).all() and len(shingle_set(b"a b", 3)) == 1
