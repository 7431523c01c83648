"""Corpus operators on small made-up tables, against plain statements of what they return."""

import hashlib
import math
import os
import random
import textwrap
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderfeed.llm import (class_ngrams, cutting_stock, decontamination, licences, near_duplicates, nearest, packing, quality,
                           sharding, token_files, url_trust)

SCHEMA = "doc_id long, text string, size string, word string"
RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("aeiounrst", k=RANDOM.randint(2, 7))) for _ in range(400)]
PROSE = [" ".join(RANDOM.choices(WORDS, k=n)) for n in (60, 80, 200, 3000, 7)]
EDITED = PROSE[2].split()
EDITED[100] = "changed"
TEXTS = [*PROSE, PROSE[0], PROSE[0].upper() + "!", " ".join(EDITED), "", "", None, "one", "Released under the MIT Licence.\nmore text"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows among prose: null, empty and very long texts, copies, a row repeated whole, columns with clashing names."""
    rows = [(i, t, "x", "y") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[1]], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_licences(spark, docs, none):
    known = licences.known_licences(spark)
    got = {r.doc_id: r for r in licences.licence_scan(docs, known).collect()}
    assert got[12].notices == ["MIT"] and got[12].licence is None and not got[0].notices
    mit = known.where("licence = 'MIT'").orderBy("text").collect()[0].text
    whole = spark.createDataFrame([(1, "Copyright (c) 2020 Someone\n\n" + mit.upper(), "", "")], SCHEMA)
    assert licences.licence_scan(whole, known).first().licence == "MIT"
    assert licences.licence_scan(none, known).count() == 0


@pytest.mark.parametrize("licence, last", [("Apache-2.0", "END OF TERMS AND CONDITIONS"), ("GPL-2.0", None), ("GPL-3.0", None),
                                           ("LGPL-3.0", None), ("MPL-2.0", None), ("CC0-1.0", None)])
def test_whole_licences_are_known(spark, licence, last):
    known = licences.known_licences(spark)
    whole = max((r.text for r in known.where(F.col("licence") == licence).collect()), key=len)
    assert len(whole) > 5000
    texts = [whole, whole[: whole.index(last) + len(last)] if last else whole.upper()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.licence for r in licences.licence_scan(docs, known).collect()] == [licence, licence]


def test_licences_are_known_at_any_width(spark):
    known = licences.known_licences(spark)
    permissive = [r for r in known.where("licence in ('MIT', 'BSD-2-Clause', 'BSD-3-Clause', 'ISC') and length(text) > 400").collect()]
    wrapped = [(r.licence, "Copyright (c) 2020 Someone\n\n" + "\n\n".join(textwrap.fill(p, width) for p in r.text.split("\n\n")))
               for r in permissive for width in range(50, 101)]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(wrapped)], "doc_id long, text string")
    got = {r.doc_id: r.licence for r in licences.licence_scan(docs, known).collect()}
    assert len(wrapped) > 100 and [got[i] for i in range(len(wrapped))] == [licence for licence, _ in wrapped]


def test_the_apache_header_is_a_notice(spark):
    header = '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except in compliance'
    docs = spark.createDataFrame([(1, header)], "doc_id long, text string")
    assert licences.licence_scan(docs, licences.known_licences(spark)).first().notices == ["Apache-2.0"]


def test_cutting_stock_uses_up_the_histogram():
    histogram = {s: RANDOM.randint(1, 40) for s in RANDOM.sample(range(1, 65), 30)}
    used = dict.fromkeys(histogram, 0)
    sequences = 0
    for pattern, copies in cutting_stock.solve(histogram, 64):
        assert sum(s * n for s, n in pattern.items()) <= 64
        sequences += copies
        for s, n in pattern.items():
            used[s] += n * copies
    assert used == histogram
    assert sequences <= 1.03 * sum(s * n for s, n in histogram.items()) / 64 + 1


def test_packing_places_every_token_once(docs, none):
    rows = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), length=256).collect()
    lengths, places = {}, {}
    for r in rows:
        lengths.setdefault((r.doc_id, r.doc_tokens), []).append(r.length)
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert all(sum(n) == (2 if doc == 1 else 1) * total for (doc, total), n in lengths.items())
    assert {doc for doc, _ in lengths} == set(range(len(TEXTS)))
    for held in places.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 256
    assert packing.pack_documents(none, tokenizer("word_bpe_49k.json")).count() == 0


def test_token_files_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    plain, path = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, tokenizer("byte_bpe_50k.json"))
    read = sorted((r.key, r.start, bytes(r.ids)) for r in token_files.read_token_files(spark, path).collect())
    at = 0
    for (key, start, ids), i in zip(read, sorted([*range(len(TEXTS)), 1]), strict=True):
        want = np.array([*plain.encode(TEXTS[i] or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert (key, start, ids) == (i, at, want)
        at += len(want) // 4
    assert [r.key for r in token_files.read_token_files(spark, path, keys=[3]).collect()] == [3]


def test_class_model_beats_word_counts(docs, none):
    got = {r.doc_id: r for r in class_ngrams.score_documents(docs, docs).collect()}
    every = [w for t in [*TEXTS, TEXTS[1]] for w in [*(t or "").lower().split(), ""]]
    total, distinct = len(every), len(set(every))
    for i, text in enumerate(TEXTS):
        words = [*(text or "").lower().split(), ""]
        base = sum(math.log10((every.count(w) + 0.1) / (total + 0.1 * (distinct + 1))) for w in set(words) for _ in range(words.count(w)))
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), len(words), total)
        assert abs(got[i].base_score - base) < 1e-6 * max(1, -base)
    assert sum(r.score for r in got.values()) > sum(r.base_score for r in got.values())
    assert {r.n_known for r in class_ngrams.score_documents(docs, none).collect()} == {0}


def test_rare_words_take_the_class_of_their_neighbours(spark, monkeypatch):
    """Words with few occurrences, all spelled alike, come in two kinds that only their places tell apart."""
    monkeypatch.setattr(class_ngrams, "FREQUENT", 5)
    nouns, verbs = ([f"{kind}{i:02}" for i in range(40)] for kind in ("xa", "xb"))
    pick = random.Random(3).choice
    texts = [" ".join(f"the {pick(nouns)} {pick(verbs)} to" for _ in range(8)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model, others = class_ngrams.fit(docs, "text")
    ids = spark.createDataFrame([(w,) for w in nouns + verbs], "name string").withColumn("name_bytes", F.col("name").cast("binary"))
    of = {r.name: r["class"] for r in ids.join(others, class_ngrams.word_id("name_bytes") == F.col("word")).collect()}
    rare = [{of[w] for w in words if w in of} for words in (nouns, verbs)]
    assert len(of) >= 75 and all(rare) and not rare[0] & rare[1]
    assert model.sizes.sum() == model.tokens == 60 * (8 * 4 + 1)


def test_only_words_that_are_not_common_are_joined(spark, docs, monkeypatch):
    """Texts whose words are all common give one row each, and scores do not depend on how many words are common."""
    monkeypatch.setattr(class_ngrams, "FREQUENT", 5)
    rows = docs.select(F.col("doc_id").alias("key"), "text")
    assert class_ngrams._scored(rows, class_ngrams.fit(docs, "text")[0]).count() == docs.count()
    learned = docs.where("doc_id <> 3")
    scores = []
    for common in (1 << 20, 40, 0):
        monkeypatch.setattr(class_ngrams, "COMMON", common)
        scores.append([r[1:] for r in sorted(class_ngrams.score_documents(docs, learned).collect())])
    assert len(scores[0]) == len(TEXTS)
    np.testing.assert_allclose(scores[1], scores[0], rtol=1e-9)
    np.testing.assert_allclose(scores[2], scores[0], rtol=1e-9)


def test_top_products_equal_brute_force(spark):
    rows = [(i, [RANDOM.gauss(0, 1) for _ in range(12)]) for i in range(300)]
    rows += [(300, rows[7][1]), (301, None), (302, [1.0, None]), (303, [float("nan")] * 12), (304, []), (305, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest.top_products(vectors, vectors.where("vec_id % 50 = 0")).collect()}
    able = {i: [math.floor(256 * x) for x in v] for i, v in rows if i not in (301, 302, 303)}
    for query in range(0, 301, 50):
        scores = sorted((-sum(a * b for a, b in zip(able[query], v)), i) for i, v in able.items() if i != query)
        assert [got[query, r] for r in range(1, 6)] == [(i, -s) for s, i in scores[:5]]
    assert nearest.top_products(vectors.limit(0), vectors.limit(0)).count() == 0


def test_url_rules_and_trust(spark):
    pages = spark.createDataFrame([
        (1, "http://Good.org/x?q#f", '<a href="https://friend.net/a">'), (2, "https://friend.net/", None), (3, "x://bad.com/de/1", ""),
        (4, "http://fan.net/a", "<a href='//bad.com/de/1'>"), (5, None, None), (6, "no scheme", ""), (7, "http://far.net", ""),
    ], "page_id long, url string, html string")
    rules = [url_trust.Rule("allow", "org", "/"), url_trust.Rule("block", "com", "/de/")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_trust.judge_urls(pages, rules).collect()}
    assert got == {
        1: ("good.org", "/x", "org/", "allow"), 2: ("friend.net", "/", None, "allow"), 3: ("bad.com", "/de/1", "com/de/", "block"),
        4: ("fan.net", "/a", None, "block"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("far.net", "", None, "allow"),
    }
    assert url_trust.judge_urls(pages.limit(0), rules).count() == 0


def test_trust_equals_plain_page_ranks(spark):
    """A chain of 20 hosts that ends at a blocked page, and random links among ten others; repeated rows, a clashing column."""
    names = [f"c{i}.net" for i in range(20)] + [f"r{i}.net" for i in range(10)]
    ends = [(i, i + 1) for i in range(19)] + [(20 + RANDOM.randrange(10), 20 + RANDOM.randrange(10)) for _ in range(25)]
    seeds = {names[19]: (0, 1), names[20]: (1, 0), names[21]: (0, 1)}
    rows = [(i, f"http://{a}/", "".join(f'<a href="//{names[y]}/">' for x, y in ends if names[x] == a), "x") for i, a in enumerate(names)]
    rows += [(100 + i, f"http://{a}/{'good' if good else 'bad'}/", "", "x") for i, (a, (good, _)) in enumerate(seeds.items())]
    pages = spark.createDataFrame([*rows, rows[0], rows[0]], "page_id long, url string, html string, host string")
    rules = [url_trust.Rule("allow", "net", "/good/"), url_trust.Rule("block", "net", "/bad/")]
    got = url_trust.judge_urls(pages, rules).where("rule is null").collect()
    size, of = len(names), {a: i for i, a in enumerate(names)}
    links = {(x, y) for x, y in ends if x != y}
    ranks = []
    for back, total in ((0, 1), (1, 2)):
        start = np.array([seeds.get(a, (0, 0))[back] / total for a in names])
        step = np.zeros((size, size))
        for x, y in links:
            a, b = (y, x) if back else (x, y)
            step[b, a] = 1 / sum((q if back else p) == a for p, q in links)
        ranks.append(np.linalg.solve(np.eye(size) - 0.85 * step, 0.15 * start))
    assert len(got) == size + 2
    for r in got:
        good, bad = ranks[0][of[r.host]], ranks[1][of[r.host]]
        want = good / (good + bad) if good + bad > 0 else 1
        assert abs(r.trust - want) < 0.02 and (abs(want - 0.5) < 0.02 or r.verdict == ("block" if want < 0.5 else "allow")), r
    assert {r.verdict for r in got if r.host.startswith("c")} == {"block"}


def test_near_duplicates(docs, none):
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert got == {**{i: i for i in range(len(TEXTS))}, 5: 0, 6: 0, 7: 2, 9: 8}
    kept = near_duplicates.one_of_each_class(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4, 8, 10, 11, 12] and kept.columns == docs.columns
    assert near_duplicates.duplicate_classes(none).count() == 0


def test_a_run_repeated_many_times_counts_each_time(spark):
    rows = spark.createDataFrame([(1, "zero " * 20_000), (2, "zero " * 20_001), (3, "zero " * 12_000)], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(rows).collect()} == {1: 1, 2: 1, 3: 3}


def test_every_bit_of_the_filter_is_found(docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FILTER_BITS", 1)
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert (got[6], got[7]) == (0, 2)


def test_another_text_with_the_key_of_a_copy_stays(spark):
    rows = spark.createDataFrame([(1, PROSE[0]), (5, PROSE[0]), (5, PROSE[1])], "doc_id long, text string")
    assert sorted(near_duplicates.one_of_each_class(rows).collect()) == [(1, PROSE[0]), (5, PROSE[1])]


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    """Each text differs from the next in one word, so only neighbours are similar and the chain must not break."""
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 4)
    words, rows = PROSE[2].split(), []
    for i in range(30):
        words[5 * i] = f"new{i}"
        rows.append((i, " ".join(words), "", ""))
    assert {r.class_id for r in near_duplicates.duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()} == {0}


def test_benchmark_passages(spark, docs, none):
    items = [("a", " ".join(PROSE[0].split()[10:30])), ("b", "One"), ("c", None), ("d", "..."), ("e", "never seen at all")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.passage_hits(docs, benchmark).collect()}
    assert got[0] == got[5] == got[6] == (60, 20, ["a"]) and got[11] == (1, 1, ["b"]) and got[10] == got[8] == (0, 0, [])
    assert len(got) == len(TEXTS)
    kept = {r.doc_id for r in decontamination.without_benchmark(docs, benchmark).collect()}
    assert kept == set(range(len(TEXTS))) - {0, 5, 6, 11}
    assert decontamination.passage_hits(none, benchmark).count() == 0
    assert {r.n_hit for r in decontamination.passage_hits(docs, benchmark.limit(0)).collect()} == {0}


def test_shards_are_the_smallest_possible(docs, none):
    rows = sharding.shard_documents(docs, shards=3).collect()
    digest = lambda t: hashlib.md5((t or "").encode()).hexdigest()
    sizes, groups = {}, {}
    for r in rows:
        size = len((r.text or "").encode()) + 1
        sizes[r.shard] = sizes.get(r.shard, 0) + size
        groups[digest(r.text)] = groups.get(digest(r.text), 0) + size
    assert len(rows) == len(TEXTS) + 1 and len({(digest(r.text), r.shard) for r in rows}) == len(groups)
    order = [groups[d] for d in sorted(groups)]
    best = min(max(sum(order[:i]), sum(order[i:j]), sum(order[j:])) for i in range(len(order) + 1) for j in range(i, len(order) + 1))
    assert max(sizes.values()) == best
    for shard in sizes:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert sharding.shard_documents(none).count() == 0


def test_quality_is_learned_and_held_out(spark, docs, none):
    good = [(i, " ".join(RANDOM.choices(WORDS, k=80)) + ".") for i in range(0, 400, 2)]
    bad = [(i, " | ".join(RANDOM.choices(WORDS, k=60))) for i in range(1, 401, 2)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(300)] + [(399, None)], "doc_id long, quality int")
    scores = quality.score_quality(table, quality.learn_quality(table, labels)).where("doc_id >= 300").collect()
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 0) for r in scores) and len(scores) == 100
    unlabelled = quality.learn_quality(docs, labels.limit(0))
    assert {r.score for r in quality.score_quality(docs, unlabelled).collect()} == {0.5}
    assert quality.good_documents(none, labels).count() == 0


def test_training_sequences_hold_their_tokens(spark, docs):
    rows = corpus_pipeline.pack(spark, docs, "").collect()
    assert rows and all(len(r.ids) == 4 * r.length and crc32(r.ids) == r.ids_crc32 for r in rows)


def test_crc_of_ids_is_that_of_their_bytes(docs):
    row = packing.pack_documents(docs.where("doc_id = 8"), tokenizer("word_bpe_49k.json"), with_ids=True).first()
    assert bytes(row.ids) == b"\1\0\0\0" and row.ids_crc32 == crc32(b"\1\0\0\0")
