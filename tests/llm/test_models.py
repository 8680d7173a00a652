"""Urls, licences, token counts, nearest neighbours and the language model on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from functools import cache
from itertools import accumulate
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caclens.llm import language_model, licences, neighbours, token_counts
from caclens.llm.recurrent import CLASSES, MEMBERS, GatedModel


def test_dice_counts_repeats():
    a, b = licences.bigrams("a b a b".split()), licences.bigrams("a b c".split())
    assert licences.dice(a, b) == 2 * 1 / 5


def test_token_counts_equal_all_segmentations(table):
    """Distinct sums of powers of two, so that no two segmentations tie."""
    pieces = ["▁", "▁a", "a", "b", "ab", "aba", "ba", "▁ab", "bb", "c"]
    vocabulary = [(p, -1.5 - 2.0 ** -(i + 1)) for i, p in enumerate(pieces)]
    scores = dict(vocabulary)
    unknown = min(scores.values()) - token_counts.UNKNOWN_PENALTY

    @cache
    def best(text):
        if not text:
            return 0.0, 0
        ways = [(s + best(text[len(p):])[0], 1 + best(text[len(p):])[1]) for p, s in vocabulary if text.startswith(p)]
        if text[0] not in scores:
            ways.append((unknown + best(text[1:])[0], len(text[0].encode()) + best(text[1:])[1]))
        return max(ways)

    rng = random.Random(3)
    texts = ["".join(rng.choice("aabbc é") for _ in range(rng.randrange(12))) for _ in range(200)]
    found = {r.id: r.n_tokens for r in token_counts.token_counts(table(list(enumerate([*texts, None]))), vocabulary).collect()}
    assert found == {**{i: best("▁" + t.replace(" ", "▁"))[1] if t else 0 for i, t in enumerate(texts)}, 200: 0}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer's vocabulary")
def test_token_counts_of_a_public_vocabulary():
    """The same as another implementation of unigram tokenizers, and close to the model's own merges."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, models

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = token_counts.read_vocabulary(path)
    own, merges = token_counts.UnigramCounter(vocabulary), SentencePieceProcessor(model_file=path)
    spare = [(f"<0x{i:02X}>", -1.0) for i in range(256)]
    unigram = Tokenizer(models.Unigram([("<unk>", -1.0), *spare, *vocabulary], unk_id=0, byte_fallback=True))
    text = ("It was the best of times, it was the worst of times; we had everything before us. " * 3
            + "def area(width, height):  return width * height  # naïve 𓀀𓀁 x")
    for part in (text, text.upper(), text[::-1], "one", " ", "  a   b "):
        assert own.count(part) == len(unigram.encode("▁" + part.replace(" ", "▁")).ids)
    assert own.count(text) == pytest.approx(len(merges.encode(text)), rel=0.1)


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((40, 24))
    x = (centres[rng.integers(0, 40, 2_000)] + 0.4 * rng.standard_normal((2_000, 24))).astype(np.float32)
    x[5] = x[3] = x[0]  # ties go to the smaller id
    odd = [(9_000, None), (9_050, [0.0] * 24), (9_100, [float("nan")] * 24), (9_150, [None] * 24), (9_200, []), (None, [1.0] * 24)]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + odd + [(7, x[7].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("id", F.lit("own"))
    found = neighbours.nearest(vectors, F.col("vec_id") % 50 == 0).collect()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    near, hits = unit @ unit.T, 0
    own = {}
    for r in found:
        own.setdefault(r.query_id, {})[r.rank] = r.vec_id
        assert r.score == pytest.approx(near[r.query_id, r.vec_id], abs=1e-12)
    assert set(own) == set(range(0, 2_000, 50)) and all(set(v) == {1, 2, 3, 4, 5} for v in own.values())
    assert (own[0][1], own[0][2]) == (3, 5)
    for q, ranks in own.items():
        near[q, q] = -2
        hits += len(set(np.argsort(-near[q], kind="stable")[:5]) & set(ranks.values()))
    assert hits / (5 * len(own)) >= 0.9


def test_few_vectors_are_all_found(spark):
    rows = spark.createDataFrame([(i, [float(i == k) + 0.1 for k in range(4)]) for i in range(4)], "vec_id long, embedding array<float>")
    assert neighbours.nearest(rows, F.col("vec_id") == 0).count() == 3
    assert neighbours.nearest(rows.limit(0), F.col("vec_id") == 0).isEmpty()


def test_recurrent_probabilities_sum_to_one():
    model = GatedModel(np.ones(CLASSES * MEMBERS))
    model.train([np.array([7, 9, 7, 9, 0], np.int32)] * 50)
    score = lambda *symbols: model.score([np.array(symbols, np.int32)])[0]
    ends = np.array([score(7, 9, k) for k in range(CLASSES * MEMBERS)])
    assert np.exp(ends - score(7, 9)).sum() == pytest.approx(1, abs=1e-3)


@pytest.mark.parametrize("task_words", [None, 80_000])
def test_language_model_learns_from_all_texts(table, monkeypatch, task_words):
    """Texts so short that order is learned only from many thousands of them, in one task or in several."""
    if task_words:
        monkeypatch.setattr(language_model, "TASK_WORDS", task_words)
    rng = random.Random(6)
    def text():
        return " ".join(f"w{at % 50}" for at in accumulate([rng.randrange(50), *(rng.randrange(1, 5) for _ in range(7))]))
    texts = [text() for _ in range(30_000)]
    found = [r for r in language_model.text_scores(table(list(enumerate(texts)))).collect() if r.held_out]
    assert sum(r.score for r in found) > 0.9 * sum(r.base_score for r in found)


def language_model_words(text):
    import re
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_language_model_with_nothing_to_train_on(table):
    held = next(i for i in range(100) if zlib.crc32(str(i).encode()) % 10 == 0)
    row = language_model.text_scores(table([(held, "some words")])).first()
    assert row.train_tokens == row.n_known == 0 and row.score == row.base_score
    assert language_model.text_scores(table([(1, "x")]).limit(0)).isEmpty()
