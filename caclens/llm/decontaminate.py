"""Passages of benchmark items inside documents, by SimHash of item-sized windows."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caclens.llm.common import LETTERS, Tokens, map_texts, pieces, read

SHINGLE = 5
SIMILARITY = 0.8
#: Shingles at a similarity of 0.8 put fingerprints 9 bits apart on average; 20 leaves room for short items.
RADIUS = 20
#: Items whose index is sent to the tasks at once; more items take further passes.
ITEMS_PER_PASS = 20_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` words, from the words' own hashes."""
    count = max(0, len(words) - width + 1)
    mixed = np.zeros(count, np.uint64)
    for i in range(width):
        mixed = (mixed ^ words[i:i + count]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return mixed


def simhash(hashes: np.ndarray) -> int:
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.uint64)[0])


def weighted_similarity(a: list, b: list, width: int) -> float:
    """Weighted Jaccard similarity of two word sequences' shingles; a shingle weighs as often as it occurs."""
    x, y = (Counter(zip(*(words[i:] for i in range(width)))) for words in (a, b))
    return sum((x & y).values()) / max(1, sum((x | y).values()))


class HammingBlocks:
    """Finds all fingerprints within ``radius`` bits: cut into radius + 1 blocks, one block must agree."""

    def __init__(self, fingerprints: list[int], radius: int):
        self.fingerprints, self.radius = fingerprints, radius
        edges = [64 * i // (radius + 1) for i in range(radius + 2)]
        self.blocks = [(a, (1 << (b - a)) - 1) for a, b in zip(edges, edges[1:])]
        self.listed = defaultdict(list)
        for i, bits in enumerate(fingerprints):
            for k, (shift, mask) in enumerate(self.blocks):
                self.listed[k, bits >> shift & mask].append(i)

    def near(self, bits: int) -> list[int]:
        shared = {i for k, (shift, mask) in enumerate(self.blocks) for i in self.listed.get((k, bits >> shift & mask), ())}
        return sorted(i for i in shared if (self.fingerprints[i] ^ bits).bit_count() <= self.radius)


def crowded_windows(at: np.ndarray, bounds: np.ndarray, size: int, width: int) -> list[tuple[int, int, int]]:
    """(text, start, end) of every window of ``size`` words with enough of the shingles at the places ``at``.

    Windows may reach over either end of a text and are cut there.  With c of a
    window's n shingles shared, its similarity to an item of m shingles is
    c / (n + m - c) at most.
    """
    shingles = size - width + 1
    least = max(1, int(np.ceil(SIMILARITY * shingles - 1e-9)))
    if len(at) < least:
        return []
    text = np.searchsorted(bounds, at, side="right") - 1
    low, high, text, other = at[:len(at) - least + 1], at[least - 1:], text[:len(at) - least + 1], text[least - 1:]
    near = (text == other) & (high - low < shingles)
    # a window with all of these places starts between `high - shingles + 1` and `low`; each start is taken once
    low, high, text = low[near], high[near], text[near]
    start = high - shingles + 1
    start[1:] = np.where(text[1:] == text[:-1], np.maximum(start[1:], low[:-1] + 1), start[1:])
    count = low - start + 1
    start = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
    text = np.repeat(text, count)
    a, b = np.maximum(start, bounds[text]), np.minimum(start + size, bounds[text + 1])
    held = np.searchsorted(at, b - width, side="right") - np.searchsorted(at, a)
    enough = (1 + SIMILARITY) * held >= SIMILARITY * (b - a - width + 1 + shingles) - 1e-9
    return sorted(set(zip(text[enough].tolist(), a[enough].tolist(), b[enough].tolist())))


class ItemIndex:
    """Benchmark items by size in words: their fingerprints in Hamming blocks, and the sizes that hold each shingle."""

    def __init__(self, ids: list, texts: list[str | None]):
        tokens = Tokens(pa.array(texts, pa.large_string()), LETTERS)
        words, hashes = tokens.words.to_pylist(), word_hashes(tokens)
        self.items: dict[int, list] = defaultdict(list)
        sizes = defaultdict(set)
        prints = defaultdict(list)
        for i, (a, b) in enumerate(zip(tokens.bounds, tokens.bounds[1:])):
            size, width = int(b - a), min(SHINGLE, int(b - a))
            if not size:
                continue
            own = shingle_hashes(hashes[a:b], width)
            self.items[size].append((ids[i], [words[c] for c in tokens.codes[a:b]]))
            prints[size].append(simhash(own))
            for h in own.tolist():
                sizes[width, h].add(size)
        self.blocks = {size: HammingBlocks(x, RADIUS) for size, x in prints.items()}
        self.known = {}
        for width in {w for w, _ in sizes}:
            known = sorted(h for w, h in sizes if w == width)
            listed = [sorted(sizes[width, h]) for h in known]
            self.known[width] = (np.array(known, np.uint64), np.cumsum([0, *map(len, listed)]), np.concatenate(listed))

    def shared(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(size, places in order) of the shingles that texts share with any item of a size."""
        for width, (known, starts, sizes) in self.known.items():
            found = shingle_hashes(hashes, width)
            slot = np.minimum(np.searchsorted(known, found), len(known) - 1)
            at = np.flatnonzero(known[slot] == found)
            at = at[at + width <= bounds[np.searchsorted(bounds, at, side="right")]]
            first, count = starts[slot[at]], np.diff(starts)[slot[at]]
            own = sizes[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]
            at = np.repeat(at, count)
            for size in np.unique(own).tolist():
                yield size, at[own == size]

    def find(self, texts: pa.Array) -> Iterator[tuple[int, object, float, int, int]]:
        """(text's position, item id, similarity, first word, words) of the best window for each text and item.

        Only windows with enough shingles of items of their size can be as
        similar as asked.  All of those are fingerprinted.
        """
        tokens = Tokens(texts, LETTERS)
        hashes = word_hashes(tokens)
        windows = [(text, a, b, size) for size, at in self.shared(hashes, tokens.bounds)
                   for text, a, b in crowded_windows(at, tokens.bounds, size, min(SHINGLE, size))]
        best: dict = {}
        words = tokens.words
        for text, a, b, size in sorted(windows):
            width = min(SHINGLE, size)
            if b - a < width:
                continue
            for i in self.blocks[size].near(simhash(shingle_hashes(hashes[a:b], width))):
                item, own = self.items[size][i]
                similarity = weighted_similarity(words.take(pa.array(tokens.codes[a:b])).to_pylist(), own, width)
                if similarity >= SIMILARITY and similarity > best.get((text, i, size), (0,))[0]:
                    best[text, i, size] = (similarity, a - int(tokens.bounds[text]), b - a, item)
        for (text, _, _), (similarity, first, count, item) in sorted(best.items(), key=lambda x: x[0]):
            yield text, item, similarity, first, count


def word_hashes(tokens: Tokens) -> np.ndarray:
    own = np.array([xxhash.xxh64_intdigest(w) for w in tokens.words.cast(pa.large_binary()).to_pylist()], np.uint64)
    return own[tokens.codes] if len(own) else np.empty(0, np.uint64)


def item_indexes(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> Iterator[ItemIndex]:
    """The items' indexes, one for each pass over the documents; each holds a bounded number of items."""
    rows = items.select(id_col, text_col).where(F.col(text_col).isNotNull()).toLocalIterator()
    ids, texts = [], []
    for row in rows:
        ids.append(row[0])
        texts.append(row[1])
        if len(ids) == ITEMS_PER_PASS:
            yield ItemIndex(ids, texts)
            ids, texts = [], []
    if ids:
        yield ItemIndex(ids, texts)


def leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          item_col: str = "item_id") -> DataFrame:
    """Each document and benchmark item that share a passage.

    Returns ``id``, ``item``, ``similarity`` and the passage's place in words
    (letters and digits; case and punctuation don't count).  A passage counts
    when a window of the item's size has a weighted five-word-shingle
    similarity of at least 0.8 with it; an item under five words must occur
    whole.  Items or texts that are NULL or without words match nothing;
    repeated documents or items each come back.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = (f"id {rows.schema['id'].dataType.simpleString()}, item {items.schema[item_col].dataType.simpleString()}, "
              "similarity double, first_word long, n_words long")
    names = ["id", "item", "similarity", "first_word", "n_words"]

    def scan(index: ItemIndex) -> DataFrame:
        def work(batch):
            for part in pieces(batch, 1):
                if found := list(index.find(part.column(1))):
                    text, item, similarity, first, count = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array(text)), pa.array(item), pa.array(similarity, pa.float64()),
                         pa.array(first, pa.int64()), pa.array(count, pa.int64())], names)

        return map_texts(rows, schema, work)

    passes = [scan(index) for index in item_indexes(items, item_col)]
    return reduce(DataFrame.union, passes) if passes else docs.sparkSession.createDataFrame([], schema)


def without_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a passage of an item; all columns stay as they are."""
    at = docs.columns.index(text_col)
    for index in item_indexes(items):
        def work(batch, index=index):
            for part in pieces(batch, at):
                clean = np.ones(part.num_rows, bool)
                clean[[found[0] for found in index.find(part.column(at))]] = False
                yield part.filter(pa.array(clean))

        docs = map_texts(docs, docs.schema, work)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that hold a passage of a benchmark item: doc_id, item_id, similarity and place."""
    found = leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.withColumnsRenamed({"id": "doc_id", "item": "item_id"})
