"""Rule-based quality filtering as a short-circuit cascade.

Each rule needs some statistics of a text, and some of them are costly.  On a sample, every
rule is timed and its rejections are counted; the cascade then starts with the rule that
rejects most per second.  A text leaves it at the first rule that it fails, so statistics that
only later rules need are never computed for it.  The order changes the cost, not the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpulse.llm.tables import bounded_sample, row_key, utf8
from civicpulse.llm.words import SPACES, window_hashes

SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTERS = UPPER + UPPER.lower()
REPEAT_WINDOW = 8
SAMPLE = 2_000


class Text:
    """A text whose statistics are computed when a rule first asks for them."""

    def __init__(self, data: bytes | None):
        self.data = data or b""

    @cached_property
    def n_words(self) -> int:
        return len(self.data.split())

    @cached_property
    def word_chars(self) -> int:
        """Characters in words."""
        return len(self.data.translate(None, SPACES + CONTINUATION))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.data) - len(self.data.translate(None, SYMBOLS))

    @cached_property
    def n_lines(self) -> int:
        """Lines with a word."""
        return sum(1 for line in self.data.split(b"\n") if line.strip())

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        return self.n_lines - len({line for line in self.data.split(b"\n") if line.strip()})

    @cached_property
    def n_repeat_words(self) -> int:
        """Words in windows of eight words that the text holds more than once."""
        if self.n_words <= REPEAT_WINDOW:
            return 0
        hashes = window_hashes(self.data, REPEAT_WINDOW, lower=False)
        order = np.argsort(hashes)
        same = hashes[order][1:] == hashes[order][:-1]
        if not same.any():
            return 0
        repeated = np.zeros(len(hashes), bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        edges = np.zeros(self.n_words + 1, np.int64)
        edges[: len(hashes)] += repeated
        edges[REPEAT_WINDOW : REPEAT_WINDOW + len(hashes)] -= repeated
        return int((np.cumsum(edges) > 0).sum())

    @cached_property
    def upper_share(self) -> float:
        letters = len(self.data) - len(self.data.translate(None, LETTERS))
        return (len(self.data) - len(self.data.translate(None, UPPER))) / max(1, letters)


@dataclass(frozen=True)
class Rule:
    """A text passes if `passes` returns true for it."""

    name: str
    passes: Callable[[Text], bool]


BASE_RULES = (
    Rule("enough words", lambda t: t.n_words >= 20),
    Rule("little repetition", lambda t: 100 * t.n_repeat_words <= 30 * t.n_words),
)
RULES = (
    Rule("plausible word length", lambda t: 2 * t.n_words <= t.word_chars <= 15 * t.n_words),
    Rule("few symbols", lambda t: 10 * t.n_symbols <= t.n_words),
    Rule("few repeated lines", lambda t: 2 * t.n_dup_lines <= t.n_lines),
    Rule("not in capitals", lambda t: t.upper_share <= 0.5),
)


def cascade(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + RULES, id_col: str = "doc_id",
            text_col: str = "text", sample: int = SAMPLE) -> tuple[Rule, ...]:
    """`rules` in the order of rejections per second on about `sample` documents."""
    keyed = docs.select(row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))

    def measure(batches):
        spent, rejected = np.zeros(len(rules)), np.zeros(len(rules))
        for batch in batches:
            for data in utf8(batch.column("text")):
                for i, rule in enumerate(rules):
                    text, began = Text(data), time.perf_counter()
                    rejected[i] += not rule.passes(text)
                    spent[i] += time.perf_counter() - began
        yield pa.RecordBatch.from_pydict({"rule": range(len(rules)), "spent": spent, "rejected": rejected})

    rows = bounded_sample(keyed, "key", sample).mapInArrow(measure, "rule bigint, spent double, rejected double")
    totals = rows.groupBy("rule").agg(F.sum("rejected") / (F.sum("spent") + 1e-9)).collect()
    worth = {r[0]: r[1] for r in totals}
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: -worth.get(i, 0.0)))


def judge(docs: DataFrame, rules: tuple[Rule, ...], id_col: str = "doc_id", text_col: str = "text",
          statistics: tuple[str, ...] = (), marked: tuple[Rule, ...] = ()) -> DataFrame:
    """The id of each document, the `statistics` asked for, ``marked_failed`` and ``kept``.

    ``kept`` is true if a text passes all `rules`, tried in their order until one fails.
    ``marked_failed`` is true if one of the `marked` rules fails.  A NULL text is an empty one.
    """
    source = docs.select(id_col, F.col(text_col).alias("_text"))
    schema = T.StructType([source.schema[0], *[T.StructField(s, T.LongType()) for s in statistics]])
    schema = schema.add("marked_failed", T.BooleanType()).add("kept", T.BooleanType())

    def apply(batches):
        for batch in batches:
            texts = [Text(data) for data in utf8(batch.column(1))]
            kept = [all(rule.passes(text) for rule in rules) for text in texts]
            failed = [not all(rule.passes(text) for rule in marked) for text in texts]
            numbers = [pa.array([getattr(text, s) for text in texts], pa.int64()) for s in statistics]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *numbers, pa.array(failed, pa.bool_()), pa.array(kept, pa.bool_())], names=schema.names
            )

    return source.mapInArrow(apply, schema)
