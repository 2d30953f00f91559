"""The source audit against a plain count of every word in every source."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from cabflow.llm import source_audit
from cabflow.llm.source_audit import audit_sources

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_audit(rows, least_docs, most_terms):
    """Every word of every pair of sources, one after the other."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = ["".join(c.lower() if c < "\x7f" else c for c in w) for w in WORD.findall(text or "")]
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    kept = {lang: [w for w, n in c.items() if n >= least_docs] for lang, c in docs.items()}

    def shares(lang, count):
        size = sum(count[w] for w in kept[lang]) + len(kept[lang])
        return {w: 1 + 10**9 * (count[w] + 1) // size for w in kept[lang]}

    out = []
    for (lang, source), count in counts.items():
        mine = shares(lang, count)
        whole = shares(lang, sum((c for (la, _), c in counts.items() if la == lang), Counter()))
        pairs = []
        for la, other in counts:
            if la == lang and other != source:
                q = shares(lang, counts[la, other])
                pairs.append((other, sum((mine[w] - q[w]) ** 2 // q[w] for w in mine)))
        terms = [(w, (mine[w] - whole[w]) ** 2 // whole[w]) for w in mine if count[w] and mine[w] > whole[w]]
        for part, found, most in (("pair", pairs, None), ("term", terms, most_terms)):
            for rank, (item, value) in enumerate(sorted(found, key=lambda x: (-x[1], x[0].encode()))[:most], 1):
                out.append((lang, source, part, item, value, rank))
    return sorted(out)


@pytest.mark.parametrize("held", [4_000_000, 12])
def test_audit_equals_a_plain_count(spark, monkeypatch, held):
    monkeypatch.setattr(source_audit, "HELD_CELLS", held)
    pick = random.Random(4)
    words = ["the", "The", "taxi", "Éa", "éa", "ΣΑΣ", "车", "x_y", "co-op", "n0w", "don't", "\u2003wide", "İ"] + [f"w{chr(97 + i)}" for i in range(12)]
    rows = [
        (" ".join(pick.choices(words[: 5 + i % 20], k=pick.randrange(30))), ["en", "fr", None, ""][i % 4], ["a", "b", None, "é", "hot", "hot"][i % 6])
        for i in range(200)
    ]
    rows += [rows[0]] * 3 + [(None, "en", "no words"), ("12 34", "alone", "x"), ("rare", "alone", "y"), ("long " * 40_000, "en", "a")]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, item int")
    got = sorted(tuple(r) for r in audit_sources(frame.repartition(5), most_terms=4).collect())
    assert got == plain_audit(rows, 3, 4)


def test_no_rows(spark):
    assert audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
