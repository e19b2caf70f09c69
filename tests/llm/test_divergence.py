"""Differences between made-up sources, against exact arithmetic in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from starloom.llm import divergence
from starloom.llm.divergence import source_divergence


def plain(rows, min_docs):
    texts = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))) for text, lang, source in rows]
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, words in texts:
        docs[lang].update(set(words))
        counts[lang, source].update(words)
        counts[lang, None].update(words)
    kept = {lang: [t for t, n in found.items() if n >= min_docs] for lang, found in docs.items()}

    def shares(lang, source):
        total = sum(counts[lang, source][t] for t in kept[lang])
        return {t: 1 + 10**9 * (counts[lang, source][t] + 2) // (total + 2 * len(kept[lang])) for t in kept[lang]}

    def difference(p, q):
        return (p - q) ** 2 // (p + q)

    found, p = set(), {group: shares(*group) for group in counts}
    for lang, source in counts:
        if source is None:
            continue
        own, every = p[lang, source], p[lang, None]
        pairs = [(-sum(difference(own[t], p[lang, other][t]) for t in own), other.encode()) for x, other in counts if x == lang and other not in (None, source)]
        terms = [(-difference(own[t], every[t]), t.encode()) for t in own if counts[lang, source][t] and own[t] > every[t]]
        for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
            found |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return found


@pytest.mark.parametrize("part", [1_000_000, 7])
def test_equals_exact_arithmetic(spark, monkeypatch, part):
    monkeypatch.setattr(divergence, "PART", part)
    monkeypatch.setattr(divergence, "PASS", 3 * part)
    monkeypatch.setattr(divergence, "TERMS", part)
    draw = random.Random(1)
    words = ["Haus", "haus", "Été", "été", "a1b", "x", "zebra", "zebu", "ze", "né", "日本", *(f"w{c}" for c in "abcdefghijklmno")]
    rows = [
        (" ".join(draw.choices(words[i % 5 :], k=draw.randint(0, 40))), draw.choice(["de", "fr", None]), draw.choice(["s1", "s2", "s10", None]))
        for i in range(150)
    ]
    rows += [(None, "de", "empty"), ("Haus " * 30_000, "de", "s1"), ("only once", "it", "a"), (None, "it", "b"), ("only once", "it", "a")]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "text string, lang string, source string, number int")
    got = [tuple(r) for r in source_divergence(docs).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows, 10)


def test_without_documents(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
