"""Importance weights against plain sums, and the draw."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from cablecube.llm import resampling


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return Counter(zlib.crc32(run.encode()) % 10000 for run in runs), len(words)


def expected(documents, target, percent=5):
    counts = {i: features(text) for i, text in documents}
    s, t = Counter(), Counter()
    for found, _ in counts.values():
        s.update(found)
    for text in target:
        t.update(features(text)[0])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    rows = {}
    for i, (found, n_words) in counts.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(n * gain(b) for b, n in found.items())
        rows[i] = [found.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    fit = sorted((i for i in rows if counts[i][1] >= 20), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(fit[: percent * len(fit) // 100], 1):
        rows[i][3] = rank
    return rows


def test_weights_and_draw_equal_plain_sums(spark, monkeypatch):
    draw = random.Random(5)
    words = ["Éclair", "ab", "X9", "don't", "cat-dog", "été", "z", "the", "naïve", "\x7fq"]
    documents = [(i, " ".join(draw.choices(words, k=draw.randint(0, 90)))) for i in range(300)]
    documents += [(500, None), (501, ""), (502, "... ---"), (503, "one"), (504, "the cat " * 9000), (505, documents[0][1])]
    target = ["the cat-dog ab", "été naïve été", None, ""]
    frame = spark.createDataFrame([(*d, "x", 0) for d in documents], "doc_id long, text string, rank string, n_words int").repartition(4)
    found = resampling.resample_documents(frame, spark.createDataFrame([(t,) for t in target], "text string"), percent=7)
    assert {r.doc_id: list(r[1:]) for r in found.collect()} == expected(documents, target, 7)


def test_long_texts_are_counted_in_spans(monkeypatch):
    text = " ".join(f"w{i % 37}" for i in range(1000))
    whole = resampling.bucket_counts(text)
    monkeypatch.setattr(resampling, "SPAN", 7)
    parts = resampling.bucket_counts(text)
    assert (whole[0] == parts[0]).all() and whole[1] == parts[1] == 1000 and whole[0].sum() == 2997


def test_sliced_sums():
    draw = np.random.default_rng(1)
    for gains in (draw.integers(-9000, 9000, resampling.BUCKETS), np.zeros(resampling.BUCKETS, np.int64)):
        counts = draw.integers(0, 3000, resampling.BUCKETS) * draw.integers(0, 2, resampling.BUCKETS)
        assert resampling.SlicedGains(gains).weight(counts) == int(counts @ gains)


def test_odd_tables(spark):
    target = spark.createDataFrame([("some words",)], "text string")
    assert resampling.resample_documents(spark.createDataFrame([], "doc_id long, text string"), target).isEmpty()
    long = "a b c d " * 10
    rows = spark.createDataFrame([(None, long), (1, long), (1, long)], "doc_id long, text string")
    found = resampling.resample_documents(rows, target.limit(0), percent=100).collect()
    assert sorted((r.doc_id or 0, r["rank"] or 0) for r in found) == [(0, 0), (1, 1), (1, 2)]
