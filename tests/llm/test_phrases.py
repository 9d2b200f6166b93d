"""Strong phrases against a count of everything."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from cablecube.llm import phrases


def by_brute_force(rows, top, least=10):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, count in counts.items():
        strong = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in strong.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in strong.items()):
                continue
            score, k = min((1000000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Invented text with fixed phrases, line breaks, marks, odd spaces and letters outside ASCII."""
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 3))) for _ in range(60)]
    fixed = ["new york city", "New York", "ad hoc", "vis à vis", "a\x1cb c"]
    say = lambda: "".join(draw.choice(words + fixed * 3) + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b"]) for _ in range(draw.randint(0, 400)))
    return [(draw.choice(["en", "en", "en", "de", None, "und"]), say()) for _ in range(150)] + [("en", None), (None, ""), ("fr", "one two"), ("en", "x y " * 3000)]


@pytest.mark.parametrize("top", [5, 40, 2000])
def test_phrases_equal_brute_force(spark, rows, top):
    documents = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, score string").repartition(6)
    assert sorted(map(tuple, phrases.find_phrases(documents, top=top).collect())) == by_brute_force(rows, top)


def test_counting_in_small_blocks(spark, rows, monkeypatch):
    monkeypatch.setattr(phrases, "SPAN", 500)
    documents = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    assert sorted(map(tuple, phrases.find_phrases(documents, top=30).collect())) == by_brute_force(rows, 30)


def test_no_documents(spark):
    assert phrases.find_phrases(spark.createDataFrame([], "lang string, text string")).isEmpty()
