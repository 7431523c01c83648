"""Importance resampling and hard negatives against brute force on small made-up tables."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from orderfeed.llm import hard_negatives, resampling
from orderfeed.llm.grams import Grams, GramTable

PICK = random.Random(4)
WORDS = ["".join(PICK.choices("aeinrst", k=PICK.randint(1, 12))) for _ in range(60)]
PROSE = [" ".join(PICK.choices(WORDS, k=PICK.randint(5, 60))) for _ in range(80)]
ODD = [None, "", "...", "One", "ÉTÉ été, A1-b2\n" * 15, "zero " * 30_000, PROSE[0], PROSE[0]]


def features(text):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", bytes(b + 32 if 65 <= b < 91 else b for b in (text or "").encode()))
    return words, words + [a + b" " + b for a, b in zip(words, words[1:])]


@pytest.mark.parametrize("run_bytes", [100, 1 << 20])
def test_resampling(spark, monkeypatch, run_bytes):
    monkeypatch.setattr(resampling, "RUN_BYTES", run_bytes)
    texts, target = [*PROSE, *ODD], PROSE[::7] + [None]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, weight string, rank int")
    goal = spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string")
    got = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in resampling.resample(docs, goal).collect()}
    raw, wanted = (Counter(crc32(f) % 10_000 for t in some for f in features(t)[1]) for some in (texts, target))
    size, aim = sum(raw.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (size + 10_000) / ((raw[b] + 1) * (aim + 10_000))))
    plain, able = {}, []
    for i, text in enumerate(texts):
        words, found = features(text)
        weight = sum(gain(crc32(f) % 10_000) for f in found) // max(len(found), 1)
        chance = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        plain[i] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log((chance + 0.5) / 4294967296))))
        able += [i] * (len(words) >= 20)
    order = sorted(able, key=lambda i: (-plain[i][2], i))[: 25 * len(able) // 100]
    assert got == {i: (*plain[i], order.index(i) + 1 if i in order else None) for i in plain}
    assert resampling.resample(docs.limit(0), goal).count() == 0
    again = resampling.resample(docs.unionByName(docs), goal.limit(0)).collect()  # every row twice, nothing to resemble
    assert sorted(r["rank"] for r in again if r["rank"]) == list(range(1, 2 * len(able) * 25 // 100 + 1))


def test_equal_hashes_are_told_apart(monkeypatch):
    monkeypatch.setattr("orderfeed.llm.grams.xxh64_intdigest", lambda value: len(value) % 3)
    import pyarrow as pa

    texts = [" ".join(PICK.choices(WORDS, k=30)) for _ in range(5)]
    table = GramTable(Grams.of(pa.array([t.encode() for t in texts], pa.large_binary())), 10_000)
    counts = Counter(f for t in texts for f in features(t)[1])
    assert sorted(table.count) == sorted(counts.values()) and len(table.owner) == len(counts)


@pytest.mark.parametrize("blocks", [(7, 16, 3), (1 << 14, 1 << 15, 32)])
def test_hard_negatives(spark, monkeypatch, blocks):
    for name, size in zip(("ANCHOR_BLOCK", "ROW_BLOCK", "TILE"), blocks):
        monkeypatch.setattr(hard_negatives, name, size)
    middle = [[PICK.gauss(0, 1) for _ in range(6)] for _ in range(3)]
    rows = [(i, [m + PICK.gauss(0, 0.5) for m in middle[i % 3]], PICK.choice([i % 3, i % 3, 1]), "x") for i in range(160)]
    rows += [(160, rows[0][1], 1, "x"), (170, rows[0][1], 0, "x"), (180, [0.0] * 6, 2, "x"), (190, [1.0], 0, "x"), (200, None, 1, "x"),
             (210, [1.0, None], 1, "x"), (220, [float("inf")] * 6, 1, "x"), (230, rows[1][1], None, "x"), (None, rows[1][1], 1, "x"), rows[20]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, score string")
    got = hard_negatives.mine_negatives(vectors, vectors.where("vec_id % 10 = 0"))
    able = {i: ([math.floor(256 * x) for x in v], label) for i, v, label, _ in rows if i is not None and i not in (200, 210, 220, 230)}
    want = []
    for anchor in (i for i in able if i % 10 == 0):
        v, label = able[anchor]
        ranked = sorted((-sum(a * b for a, b in zip(v, w)), i, other == label) for i, (w, other) in able.items() if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2]][:5]:
            inside = [(i, -s) for s, i, same in ranked if not same and 80 * -score <= 100 * -s <= 100 * -score][:5]
            want += [(anchor, positive, rank, i, -score, s) for rank, (i, s) in enumerate(inside, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 100
    assert hard_negatives.mine_negatives(vectors.limit(0), vectors.limit(0)).count() == 0


def test_products_modulo_primes_are_exact():
    numbers = np.random.default_rng(1).integers(-(1 << 21), 1 << 21, (2, 40, 300)).astype(float)
    residues = hard_negatives.Residues.for_products(300, 300 << 42)
    assert (residues.products(*map(residues.split, numbers)) == numbers[0].astype(int) @ numbers[1].astype(int).T).all()
