"""Periodic runs, parity-sketch links and hard negatives against plain versions, on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from caclens.llm import hard_negatives, parity_join, runs
from pyspark.sql import functions as F


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(24, 3 * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted((start, length, q) for (start, length), q in found.items())


@pytest.mark.parametrize("seed", range(6))
def test_runs_of_any_period_are_found(seed):
    rng = random.Random(seed)
    texts = []
    for _ in range(40):
        words = []
        for _ in range(rng.randint(1, 5)):
            unit = [rng.randint(0, rng.choice([1, 3, 500])) for _ in range(rng.choice([1, 2, 7, 16, 17, 18, 25, 60, 133]))]
            words += (unit * rng.randint(1, 7))[:rng.randint(1, 800)]
            words += [rng.randint(0, 500) for _ in range(rng.randint(0, 30))]
        texts.append(np.array(words, np.int32))
    texts += [np.zeros(0, np.int32), np.zeros(5000, np.int32), np.array([1] * 23), np.array([1] * 24)]
    assert runs.find_runs(texts) == [plain_runs(t.tolist()) for t in texts]


def test_repeated_lines_collapse(table):
    line = "all rights are reserved by the owner\n"
    docs = table([(1, "Start " + line * 9 + " end"), (2, None), (3, ""), (4, "a b"), (4, "a b")])
    found = sorted((tuple(r) for r in runs.without_repeats(docs).collect()), key=str)
    assert found[0] == (1, [(1, 63, 7)], "Start all rights are reserved by the owner end")
    assert found[1:] == [(2, [], ""), (3, [], ""), (4, [], "a b"), (4, [], "a b")]
    digests = {r.doc_id: r for r in runs.run_digests(docs).collect()}
    assert (digests[1].n_runs, digests[1].start, digests[1].exponent_milli) == (1, 1, 9000)
    assert digests[2].start is None and digests[2].runs_sha256 == digests[3].collapsed_sha256


def shingled(text, n=4):
    words = (text or "").lower().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def plain_components(rows, percent):
    sets = [(i, shingled(t)) for i, t in rows]
    roots = {i: i for i, _ in rows}
    for _ in rows:
        for i, x in sets:
            for j, y in sets:
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    roots[i] = roots[j] = min(roots[i], roots[j])
    return {(i, len(x), roots[i]) for i, x in sets}


@pytest.mark.parametrize("percent", [85, 70])
def test_links_equal_all_pairs(table, percent):
    rng = random.Random(percent)
    word = lambda: f"w{rng.randint(0, 3000)}"
    shared, rows = " ".join(word() for _ in range(70)), []
    for i in range(12):  # originals and copies with more and more changed words, some sharing a long passage
        words = [word() for _ in range(rng.choice([3, 9, 40, 150]))] + (shared.split() if i % 3 == 0 else [])
        for _ in range(9):
            rows.append((len(rows) + 10, " ".join(words)))
            words = [*words]
            words[rng.randrange(len(words))] = word()
    rows += [(1, None), (2, ""), (3, " \n"), (4, "One two"), (5, "one TWO"), (6, "one")]
    rng.shuffle(rows)
    found = parity_join.linked_texts(table(rows), percent=percent).collect()
    assert {tuple(r) for r in found} == plain_components(rows, percent) and len(found) == len(rows)


def test_a_crowd_of_near_copies_is_one_group(table):
    words = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join([*words[:i % 100], f"own{i}", *words[i % 100:]])) for i in range(1500)]
    found = parity_join.linked_texts(table(rows))
    assert found.select("component").distinct().collect() == [(0,)]


def test_repeated_rows_and_missing_ids(table):
    text = "one two three four five six"
    rows = [(7, text), (7, text), (None, text), (7, "another text of six words here"), (None, "nothing like it anywhere at all")]
    found = sorted((tuple(r) for r in parity_join.linked_texts(table(rows)).collect()), key=str)
    assert found == [(7, 3, 7), (7, 3, 7), (7, 3, 7), (None, 3, 7), (None, 3, None)]
    assert parity_join.linked_texts(table(rows).limit(0)).count() == 0


def test_sketches_never_overstate_a_difference():
    rng = np.random.default_rng(1)
    for size in (1, 5, 64, 65, 700):
        x = rng.integers(0, 1 << 63, size).astype(np.uint64)
        for changed in (0, 1, size // 2, size):
            y = np.concatenate([x[changed:], rng.integers(0, 1 << 63, changed + size // 9).astype(np.uint64)])
            apart = len(np.setxor1d(x, y))
            assert parity_join.sketch_distance(parity_join.parity_sketch(x), parity_join.parity_sketch(y)) <= apart


def test_hard_negatives_equal_all_scores(spark):
    rng = np.random.default_rng(3)
    rows = [(i, int(rng.integers(0, 4)), (rng.integers(-9, 30, 8) * rng.integers(1, 4)).astype(float).tolist()) for i in range(900)]
    rows += [(1000, None, rows[0][2]), (1001, 1, None), (1002, 1, [1.0, None] * 4), (1003, 1, [float("nan")] * 8),
             (1004, 1, [0.0] * 8), (1005, 2, [5.0]), rows[5], rows[10]]
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<double>").withColumn("id", F.lit("own"))
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()

    usable = [r for r in rows[:900]] + [rows[904]]
    x, want = np.array([r[2] for r in usable]), []
    ids, labels = np.array([r[0] for r in usable]), np.array([r[1] for r in usable])
    for a in np.flatnonzero(ids % 10 == 0):
        scores = x @ x[a]
        order = np.lexsort([ids, -scores])
        for p in [b for b in order if labels[b] == labels[a] and b != a][:5]:
            near = [b for b in order if labels[b] != labels[a] and 50 * scores[p] <= 100 * scores[b] <= 95 * scores[p]][:3]
            want += [(ids[a], ids[p], i + 1, ids[b], scores[p], scores[b]) for i, b in enumerate(near)]
    assert sorted(tuple(r) for r in found) == sorted(want)
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0
