"""Comment text normalisation and n-gram term bags as native Spark column expressions.

The rules, applied in order to a comment body:

1. lower-case (Unicode);
2. newline and tab become a space;
3. delete ``http``, any number of ``s``, ``://`` and every following non-white-space
   character (Unicode white space, the no-break space included, ends a URL);
4. delete ``www`` and every following non-white-space character, even inside a word;
5. every character that is not a letter, a digit, a separator ``. ! ? , ; :``, ``-``,
   ``'`` or ``’`` becomes a space;
6. tokens are each separator on its own and every maximal run of other non-space text.

Unigrams are the non-separator tokens; bigrams and trigrams join 2 or 3 adjacent
non-separator tokens with ``_`` and never span a separator.  A term bag lists the
unigrams, then the bigrams, then the trigrams, each in text order, repeats kept.

Everything but :func:`batched_term_bag` is a regular-expression or array built-in, so it runs inside the JVM with no
Python worker, in time linear in the text length.  Term bags pair up neighbours in the array of
tokens; the single n-gram lists match once per token start on the ``_``-joined token string.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that end a phrase and become tokens of their own.
SEPARATORS = ".!?,;:"

# One non-white-space character, with Python's notion of white space (which also covers
# the information separators U+001C..U+001F, U+0085 and every Unicode space separator).
NONSPACE = r"[^\t-\r\x{1c}-\x{20}\x{85}\p{Z}]"

URL = "https*://" + NONSPACE + "*"
WWW = "www" + NONSPACE + "*"

_SEP_CLASS = r"\.!\?,;:"
WORD = f"[^_{_SEP_CLASS}]+"
TOKEN_IN_TEXT = f"[{_SEP_CLASS}]|[^ {_SEP_CLASS}]+"
UNIGRAM_IN_TEXT = f"[^ {_SEP_CLASS}]+"
# Zero-width match at each token start of the "_"-joined token string, capturing the
# next two (three) tokens when none of them is a separator.
BIGRAM = f"(?<![^_])(?=({WORD}_{WORD})(?![^_]))"
TRIGRAM = f"(?<![^_])(?=({WORD}_{WORD}_{WORD})(?![^_]))"


@lru_cache(maxsize=1)
def digit_like_ranges() -> str:
    """Regex class body for code points that count as digits but are not decimal (Nd).

    These are the characters whose Unicode numeric type is "digit", such as superscript
    two; fractions such as one half are numeric but not digits.  The list follows the
    Unicode database of the running Python.
    """
    points = [
        cp
        for cp in range(sys.maxunicode + 1)
        if chr(cp).isdigit() and unicodedata.category(chr(cp)) != "Nd"
    ]
    parts = []
    start = prev = None
    for cp in points:
        if start is None:
            start = prev = cp
        elif cp == prev + 1:
            prev = cp
        else:
            parts.append((start, prev))
            start = prev = cp
    if start is not None:
        parts.append((start, prev))
    return "".join(
        f"\\x{{{a:X}}}" if a == b else f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in parts
    )


def symbol_pattern() -> str:
    """Every character that step 5 turns into a space."""
    return f"[^\\p{{L}}\\p{{Nd}}{digit_like_ranges()}{_SEP_CLASS}'’-]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase(text) -> Column:
    """Rule 1: Unicode lower-casing."""
    return F.lower(_col(text))


def flatten_whitespace(text) -> Column:
    """Rule 2: each newline and tab becomes one space."""
    return F.regexp_replace(_col(text), F.lit("[\n\t]"), F.lit(" "))


def strip_urls(text) -> Column:
    """Rule 3: delete ``http``, any number of ``s``, ``://`` and the rest up to white space."""
    return F.regexp_replace(_col(text), F.lit(URL), F.lit(""))


def strip_www(text) -> Column:
    """Rule 4: delete ``www`` and the rest up to white space, even inside a word."""
    return F.regexp_replace(_col(text), F.lit(WWW), F.lit(""))


def blank_symbols(text) -> Column:
    """Rule 5: every character but letters, digits, separators, - ' and ’ becomes a space."""
    # The short class passes over common characters without a look at the long one.
    pattern = f"(?![ a-z0-9{_SEP_CLASS}'-]){symbol_pattern()}"
    return F.regexp_replace(_col(text), F.lit(pattern), F.lit(" "))


def isolate_punctuation(text) -> Column:
    """Pad every separator with spaces, so each becomes a token of its own."""
    return F.regexp_replace(_col(text), F.lit(f"([{_SEP_CLASS}])"), F.lit(" $1 "))


def clean_text(text) -> Column:
    """Rules 1-5: lower-case, flatten white space, drop URLs and www links, blank symbols."""
    return blank_symbols(strip_www(strip_urls(flatten_whitespace(lowercase(text)))))


def _joined_tokens(cleaned: Column) -> Column:
    """All tokens joined with '_' (a character step 5 always removes)."""
    return F.regexp_replace(F.trim(isolate_punctuation(cleaned)), F.lit(" +"), F.lit("_"))


def tokens(text) -> Column:
    """Rule 6: separators and word runs, in order (the tokenizer)."""
    return F.regexp_extract_all(clean_text(text), F.lit(TOKEN_IN_TEXT), 0)


def parsed_text(text) -> Column:
    """All tokens, separators included, joined by single spaces."""
    return F.translate(_joined_tokens(clean_text(text)), "_", " ")


def unigrams_of_clean(cleaned: Column) -> Column:
    return F.regexp_extract_all(cleaned, F.lit(UNIGRAM_IN_TEXT), 0)


def bigrams_of_joined(joined: Column) -> Column:
    return F.regexp_extract_all(joined, F.lit(BIGRAM), 1)


def trigrams_of_joined(joined: Column) -> Column:
    return F.regexp_extract_all(joined, F.lit(TRIGRAM), 1)


def ngram_arrays(text) -> tuple[Column, Column, Column, Column]:
    """(parsed tokens joined by '_', unigrams, bigrams, trigrams) of a text column."""
    cleaned = clean_text(text)
    joined = _joined_tokens(cleaned)
    return (
        joined,
        unigrams_of_clean(cleaned),
        bigrams_of_joined(joined),
        trigrams_of_joined(joined),
    )


def _bound(value: Column, fn) -> Column:
    """``fn(value)``, with `value` computed once however often `fn` uses it."""
    return F.transform(F.array(value), fn)[0]


def _extended(grams: Column, words: Column, n: int) -> Column:
    """Each n-gram joined with the word that follows it; NULL where there is none."""
    following = F.slice(words, n + 1, F.size(words))
    return F.zip_with(grams, following, lambda gram, word: F.concat(gram, F.lit("_"), word))


def term_bag(text) -> Column:
    """Unigrams, then bigrams, then trigrams of a text; NULL text gives NULL."""
    tokens_ = F.split(_joined_tokens(clean_text(text)), F.lit("_"))
    # A separator becomes NULL, and so does every n-gram that would hold one.
    words = F.transform(tokens_, lambda t: F.when(~t.isin("", *SEPARATORS), t))
    return _bound(words, lambda uni: _bound(_extended(uni, uni, 1), lambda bi: F.array_compact(
        F.concat(uni, bi, _extended(bi, uni, 2)))))


# By byte value: whether it is a separator, and whether it stands between words.
IS_SEPARATOR = np.isin(np.arange(256), np.frombuffer(SEPARATORS.encode(), np.uint8))
IS_GAP = IS_SEPARATOR | (np.arange(256) == ord(" "))


def term_bag_maker():
    """A function from an array of cleaned texts (rules 1-5 applied) to their term bags; NULL gives NULL.

    A nested function travels to the tasks whole, so workers need no copy of this package.
    """

    def bags(texts: pa.Array) -> pa.Array:
        # A separator after each text keeps its last word apart from the next text.
        ended = pc.binary_join_element_wise(pc.fill_null(texts, ""), ".", "")
        ends = np.frombuffer(ended.buffers()[1], np.int32)[ended.offset : ended.offset + len(ended) + 1]
        data = np.frombuffer(ended.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]] if len(ended) else np.zeros(0, np.uint8)
        gap = np.ones(len(data) + 1, bool)
        gap[1:] = IS_GAP[data]
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        starts, stops = edges[::2], edges[1::2]
        offsets = np.zeros(len(starts) + 1, np.int32)
        np.cumsum(stops - starts, out=offsets[1:])
        words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[~gap[1:]]))

        # A phrase goes on from a word to the next one unless a separator stands between them.
        phrase = np.cumsum(IS_SEPARATOR[data], dtype=np.int32)[starts]
        pairs = np.flatnonzero(phrase[1:] == phrase[:-1])
        triples = np.flatnonzero(pairs[1:] == pairs[:-1] + 1)
        bigrams = pc.binary_join_element_wise(words.take(pa.array(pairs)), words.take(pa.array(pairs + 1)), "_")
        trigrams = pc.binary_join_element_wise(
            bigrams.take(pa.array(triples)), words.take(pa.array(pairs[triples] + 2)), "_")

        # Each text's unigrams come first, then its bigrams and its trigrams.
        rows = np.searchsorted(starts, ends - ends[0]) if len(ended) else np.zeros(1, np.int64)
        firsts = [rows, np.searchsorted(pairs, rows), np.searchsorted(pairs[triples], rows)]
        bounds = sum(firsts)
        order, before, place = np.empty(bounds[-1], np.int64), 0, bounds[:-1].copy()
        for first in firsts:
            sizes = np.diff(first)
            order[np.repeat(place - first[:-1], sizes) + np.arange(first[-1])] = np.arange(before, before + first[-1])
            before, place = before + first[-1], place + sizes
        terms = pa.concat_arrays([words, bigrams, trigrams]).take(pa.array(order))
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), terms, mask=texts.is_null() if texts.null_count else None)

    return bags


def batched_term_bag(text) -> Column:
    """As :func:`term_bag`, made in Arrow batches: for jobs that go on in Python workers with the bags."""
    return F.arrow_udf(term_bag_maker(), "array<string>")(clean_text(text))


def sanitize(text) -> Column:
    """Struct of four strings: parsed text and the space-joined uni-, bi- and trigrams.

    NULL text gives NULL fields; text with no tokens gives empty strings.
    """
    joined, uni, bi, tri = ngram_arrays(text)
    return F.struct(
        F.translate(joined, "_", " ").alias("parsed"),
        F.array_join(uni, " ").alias("unigrams"),
        F.array_join(bi, " ").alias("bigrams"),
        F.array_join(tri, " ").alias("trigrams"),
    )


def with_term_bag(df, text_col: str, out_col: str = "terms", keep_text: bool = False):
    """Add the term bag of `text_col` (dropping `text_col` unless `keep_text`)."""
    out = df.withColumn(out_col, term_bag(text_col))
    return out if keep_text or text_col == out_col else out.drop(text_col)


def term_bag_sql(arg: str) -> str:
    """The term-bag rules as a Spark SQL expression over the SQL expression `arg`."""

    def q(s: str) -> str:
        return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"

    cleaned = (
        f"regexp_replace(regexp_replace(regexp_replace(translate(lower({arg}), "
        f"{q(chr(10) + chr(9))}, '  '), {q(URL)}, ''), {q(WWW)}, ''), "
        f"{q(symbol_pattern())}, ' ')"
    )
    joined = (
        f"regexp_replace(trim(regexp_replace({cleaned}, {q('([' + _SEP_CLASS + '])')}, "
        f"' $1 ')), ' +', '_')"
    )
    return (
        f"concat(regexp_extract_all({cleaned}, {q(UNIGRAM_IN_TEXT)}, 0), "
        f"regexp_extract_all({joined}, {q(BIGRAM)}, 1), "
        f"regexp_extract_all({joined}, {q(TRIGRAM)}, 1))"
    )
