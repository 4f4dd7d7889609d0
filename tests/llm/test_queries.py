"""Ready-made queries over a folder of tables, against plain Python.

All texts and pages here are invented for the tests.
"""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from civicpulse.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents and pages with NULLs, empty texts, repeated lines and windows, and equal payloads."""
    r = random.Random(4)
    lines = [" ".join(r.choice(["ab", "c#", "dé", "\U0001f600", "e$f", "g"]) for _ in range(r.randint(0, 14))) for _ in range(25)]
    texts = ["\n".join(r.choice(lines) for _ in range(r.randint(1, 9))) for _ in range(40)]
    texts += [None, "", " \t\n", "one", "a b c d e f g h " * 3, "word " * 3_000]
    folder = str(tmp_path_factory.mktemp("tables"))
    documents = [(3 * i, t, f"s{i % 3}", "en") for i, t in enumerate(texts)]
    spark.createDataFrame(documents, "doc_id bigint, text string, source string, lang string").write.parquet(f"{folder}/documents.parquet")
    bodies = [None, "", "short", "short", "x" * 99, "x" * 99, "x" * 100, "x" * 100, "é" * 50, "é" * 50, "é" * 50, "y" * 70_000]
    pages = [(i, f"http://example.org/{i}", b) for i, b in enumerate(bodies)]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(3).write.parquet(f"{folder}/pages.parquet")
    return folder, {i: t or "" for i, t, *_ in documents}, {i: (b or "").encode() for i, _, b in pages}


def test_edited_texts_end_with_the_next_document(spark, tables):
    folder, texts, _ = tables
    ids = sorted(texts)
    rows = queries.document_fingerprints(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == ids
    for r in rows:
        text, after = texts[r.doc_id], texts[ids[(ids.index(r.doc_id) + 1) % len(ids)]]
        edited = text[: len(text) - len(text) // 4] + after[: len(text) // 4]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1


def test_rule_statistics(spark, tables):
    folder, texts, _ = tables
    rows = queries.quality_rules(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        text = texts[r.doc_id]
        words, lines = WORD.findall(text), text.split("\n")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        again = {w for w in windows if windows.count(w) > 1} if len(words) < 1_000 else set(windows)
        repeated = {i + k for i, w in enumerate(windows) if w in again for k in range(8)}
        equal = sum(bool(WORD.search(line)) and line in lines[:i] for i, line in enumerate(lines))
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), equal, len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_archive_records(spark, tables):
    folder, _, payloads = tables
    rows = {r.page_id: r for r in queries.archived_pages(spark, folder).collect()}
    assert sorted(rows) == sorted(payloads)
    for id_, body in payloads.items():
        first = min(i for i, b in payloads.items() if b == body) if len(body) >= 100 else id_
        r = rows[id_]
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if first == id_ else ("revisit", first))


def test_packed_token_checksums(spark, tables):
    from tokenizers import Tokenizer

    folder, texts, _ = tables
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = queries.packed_sequences(spark, folder).collect()
    ids = {i: [*whole.encode(t, add_special_tokens=False).ids, 2] for i, t in texts.items()}
    lengths = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == lengths.get(p.sequence_id, 0)
        lengths[p.sequence_id] = p.offset + p.length
        part = ids[p.doc_id][p.start : p.start + p.length]
        assert len(part) == p.length and p.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
    assert max(lengths.values()) <= 1024 and sum(lengths.values()) == sum(map(len, ids.values()))
