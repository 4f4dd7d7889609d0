"""A plain-Python statement of the normalisation rules, used only as a test oracle."""

import re

SEPS = set(".!?,;:")
KEEP = set(".!?,;:-'’")


def _is_space(ch):
    return ch.isspace()


def _drop_links(text, head):
    out = []
    i = 0
    while i < len(text):
        m = head.match(text, i)
        if m:
            j = m.end()
            while j < len(text) and not _is_space(text[j]):
                j += 1
            i = j
        else:
            out.append(text[i])
            i += 1
    return "".join(out)


def tokens(text):
    if text is None:
        return None
    t = text.lower().replace("\n", " ").replace("\t", " ")
    t = _drop_links(t, re.compile(r"https*://"))
    t = _drop_links(t, re.compile(r"www"))
    t = "".join(ch if (ch.isalpha() or ch.isdigit() or ch in KEEP) else " " for ch in t)
    toks = []
    word = []
    for ch in t:
        if ch in SEPS or ch == " ":
            if word:
                toks.append("".join(word))
                word = []
            if ch in SEPS:
                toks.append(ch)
        else:
            word.append(ch)
    if word:
        toks.append("".join(word))
    return toks


def ngrams(toks, n):
    out = []
    for i in range(len(toks) - n + 1):
        window = toks[i : i + n]
        if not any(w in SEPS for w in window):
            out.append("_".join(window))
    return out


def sanitize(text):
    toks = tokens(text)
    if toks is None:
        return None
    return (
        " ".join(toks),
        " ".join(ngrams(toks, 1)),
        " ".join(ngrams(toks, 2)),
        " ".join(ngrams(toks, 3)),
    )


def term_bag(text):
    toks = tokens(text)
    if toks is None:
        return None
    return ngrams(toks, 1) + ngrams(toks, 2) + ngrams(toks, 3)
