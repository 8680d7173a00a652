"""Periodic runs in texts: the same words coming round again, found over multi-scale minimizers.

A run is a stretch of words with a smallest period q (words q apart are the
same) that is as long as it can be with that period.  Only runs of at least
``LEAST_WORDS`` words and ``LEAST_TURNS`` periods count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caclens.llm.common import Tokens, map_texts, pieces

LEAST_WORDS, LEAST_TURNS = 24, 3
#: Periods up to this are found by comparing the text with itself at each lag.
SHORT_PERIODS = 16

#: Words are compared as they are written.
AS_WRITTEN = np.arange(256, dtype=np.uint8)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class Grams:
    """Hashes of all stretches of a given number of words, put together from those of 1, 2, 4, ... words."""

    def __init__(self, codes: np.ndarray):
        self.levels = [_mixed(codes.astype(np.uint64) + np.uint64(1))]

    def of(self, words: int) -> np.ndarray:
        level = words.bit_length() - 1
        while len(self.levels) <= level:
            last, step = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(_mixed(last[:-step] * np.uint64(3) + last[step:]))
        half, rest = self.levels[level], words - (1 << level)
        return _mixed(half[:len(half) - rest] * np.uint64(5) + half[rest:]) if rest else half


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The places that hold the smallest value, the first of equals, of some ``width`` neighbours."""
    least, at, size = values, np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        first = least[:-step] <= least[step:]
        least, at = np.where(first, least[:-step], least[step:]), np.where(first, at[:-step], at[step:])
        size += step
    return at[np.concatenate([[True], at[1:] != at[:-1]])] if len(at) else at


def _first_difference(codes: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words from ``a`` and ``b`` on, forwards or backwards, are the same."""
    same, size = 0, 64
    most = len(codes) - b if step > 0 else a + 1
    while same < most:
        size = min(size, most - same)
        x, y = (codes[a + same:a + same + size], codes[b + same:b + same + size]) if step > 0 else \
            (codes[a - same - size + 1:a - same + 1][::-1], codes[b - same - size + 1:b - same + 1][::-1])
        if not (equal := x == y).all():
            return same + int(np.argmin(equal))
        same, size = same + size, size * 2
    return same


def _short(codes: np.ndarray) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, min(SHORT_PERIODS, len(codes) - 1) + 1):
        same = np.concatenate([[False], codes[q:] == codes[:-q], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        starts, lengths = edges[::2], edges[1::2] - edges[::2] + q
        keep = lengths >= max(LEAST_WORDS, LEAST_TURNS * q)
        found += [(s, n, q) for s, n in zip(starts[keep].tolist(), lengths[keep].tolist())]
    return found


def _scale(codes: np.ndarray, grams: Grams, low: int, high: int) -> list[tuple[int, int, int]]:
    """Runs with a period from ``low`` to ``high``, which is at most half as much again.

    Stretches of ``high`` words are hashed and the smallest hash of every
    ``width`` neighbours marked.  Inside a run the marks repeat one period on,
    so two equal marks that follow each other give the period and a seed; marks
    of one run are close together, and the first of them stands for all.
    """
    width = low // 2 + 1
    hashes = grams.of(high)
    marks = window_minima(hashes, width)
    order = np.lexsort([marks, hashes[marks]])
    marks = marks[order]
    equal = hashes[marks[1:]] == hashes[marks[:-1]]
    at, lag = marks[:-1][equal], np.diff(marks)[equal]
    at, lag = at[keep := (lag >= low) & (lag <= high)], lag[keep]
    order = np.lexsort([at, lag])
    at, lag = at[order], lag[order]
    new = np.concatenate([[True], (lag[1:] != lag[:-1]) | (np.diff(at) > high)]) if len(at) else np.zeros(0, bool)
    found = []
    for m, q in zip(at[new].tolist(), lag[new].tolist()):
        start = m - _first_difference(codes, m - 1, m + q - 1, -1)
        length = m + q + _first_difference(codes, m, m + q, 1) - start
        if length >= max(LEAST_WORDS, LEAST_TURNS * q):
            found.append((start, length, q))
    return found


def find_runs(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """Each text's runs as (start, length, period), in this order; a text is an array of word codes.

    Texts are searched end to end with a code of its own between any two, so
    no run crosses; each scale looks only at the texts long enough for it.
    """
    found: list[set] = [set() for _ in texts]
    alive = [i for i, t in enumerate(texts) if len(t) >= LEAST_WORDS]
    low, top = SHORT_PERIODS + 1, max((len(t) for t in texts), default=0) // LEAST_TURNS
    last, between = 0, 1 + max((int(t.max(initial=0)) for t in texts), default=0)
    while alive and (last == 0 or low <= top):
        if not last or last > len(alive):
            parts, starts, at = [], [], 0
            for k, i in enumerate(alive):
                parts += [texts[i], [between + k]]
                starts.append(at)
                at += len(texts[i]) + 1
            codes = np.concatenate(parts).astype(np.int64)
            grams = Grams(codes)
        if not last:
            runs = _short(codes)
        else:
            high = max(low, low * 3 // 2 - 1)
            runs = _scale(codes, grams, low, high)
            low = high + 1
        owners = np.searchsorted(starts, [s for s, _, _ in runs], side="right") - 1 if runs else []
        for (start, length, period), k in zip(runs, owners):
            found[alive[k]].add((start - starts[k], length, period))
        last = len(alive)
        alive = [i for i in alive if len(texts[i]) >= LEAST_TURNS * low]
    # a stretch also repeats at multiples of its period; the smallest is the one that counts
    least = [{} for _ in texts]
    for own, runs in zip(least, found):
        for start, length, period in runs:
            own[start, length] = min(period, own.get((start, length), period))
    return [sorted((s, n, q) for (s, n), q in own.items()) for own in least]


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's ``id``, ``runs`` (start, length, period, counted in words) and ``collapsed`` text.

    ``collapsed`` keeps one period of each run and all words outside runs,
    joined by single spaces.  NULL and empty texts have no runs and an empty
    ``collapsed``; repeated rows each come back; runs may overlap.
    """
    def work(batch):
        for part in pieces(batch, 1):
            tokens = Tokens(part.column(1), AS_WRITTEN)
            texts = [tokens.codes[a:b] for a, b in zip(tokens.bounds, tokens.bounds[1:])]
            runs = find_runs(texts)
            keep = np.ones(len(tokens.codes), bool)
            for a, own in zip(tokens.bounds.tolist(), runs):
                for start, length, period in own:
                    keep[a + start + period:a + start + length] = False
            ends = np.concatenate([[0], np.cumsum(keep)])[tokens.bounds]
            kept = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), tokens.words.take(pa.array(tokens.codes[keep])).cast(pa.string()))
            yield pa.RecordBatch.from_arrays([
                part.column(0),
                pa.array([[dict(zip(("start", "length", "period"), r)) for r in own] for own in runs],
                         pa.list_(pa.struct([(k, pa.int64()) for k in ("start", "length", "period")]))),
                pc.binary_join(kept, " ")], ["id", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_texts(rows, f"id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string", work)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the run with most turns, and digests of all runs and of the collapsed text.

    Among runs with equally many turns the first wins, then the shortest
    period.  A document without runs has NULL in the four columns of that run.
    """
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    turns = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("turns"), (-r["start"]).alias("first"),
                                                   (-r["period"]).alias("short"), r.alias("run")))
    best = F.array_max(turns)["run"]
    return without_repeats(docs).withColumn("best", best).select(
        F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform("runs", lambda r: F.concat(line(r), F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
