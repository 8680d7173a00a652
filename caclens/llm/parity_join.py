"""Texts that share most of their word shingles, found by a join on parity sketches.

A parity sketch has one bit per slot, set when an odd number of a text's
shingles fall into the slot.  Two sketches differ in no more bits than the two
sets have shingles of their own, so a few differing shingles leave most pieces
of a sketch equal.  Texts are joined on equal pieces and then verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caclens.llm.common import Tokens, join_copies, map_texts, pieces, read, settle, text_bytes
from caclens.llm.simhash import components

SEED = 42
#: Sizes of one band grow by this factor; each band has a layout of its own.
BAND = 1.25
#: Parts of a piece: a piece with one damaged part is still found by the others.
PARTS = 3
#: Slots of the joined sketch per shingle, at least.
SLOTS = 16
#: Texts around one hub that are compared in one group.
GROUP_ROWS = 1024


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``words`` words in lower case, as sorted 64-bit hashes.

    A shorter text is one shingle, and one without words an empty set.
    """
    tokens = Tokens(texts)
    hashed = np.fromiter((xxhash.xxh3_64_intdigest(w, SEED) for w in tokens.words.cast(pa.large_binary()).to_pylist()), np.uint64, len(tokens.words))
    hashes = hashed[tokens.codes] if len(hashed) else np.zeros(0, np.uint64)
    total = max(0, len(hashes) - words + 1)
    shingles = np.full(total, words, np.uint64)
    for i in range(words):
        shingles = _mixed(shingles + hashes[i:i + total])
    found = []
    for a, b in zip(tokens.bounds.tolist(), tokens.bounds[1:].tolist()):
        if b - a >= words:
            found.append(np.unique(shingles[a:b - words + 1]))
        else:
            whole = np.full(min(1, b - a), b - a, np.uint64)
            for i in range(a, b):
                whole = _mixed(whole + hashes[i])
            found.append(whole)
    return found


def set_name(shingles: np.ndarray) -> int:
    """A 64-bit name of a set; with some billions of different texts, two may come to share one."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes(), SEED)).view(np.int64))


def parity_sketch(shingles: np.ndarray) -> bytes:
    """The parity of each of a power of two of slots, two to four for each shingle."""
    bits = 64 << (max(0, len(shingles) - 1) // 32).bit_length()
    slots = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits(slots & 1 == 1, bitorder="little").tobytes()


def sketch_distance(a: bytes, b: bytes) -> int:
    """Differing bits of two sketches, the longer one folded: never more than the sets' differing shingles."""
    x, y = int.from_bytes(a, "little"), int.from_bytes(b, "little")
    n, m = len(a), len(b)
    while n > m:
        n //= 2
        x = (x >> (8 * n)) ^ (x & ((1 << (8 * n)) - 1))
    while m > n:
        m //= 2
        y = (y >> (8 * m)) ^ (y & ((1 << (8 * m)) - 1))
    return (x ^ y).bit_count()


def bands(most: int = 1 << 40) -> np.ndarray:
    """The least size of each band."""
    edges = [1]
    while edges[-1] < most:
        edges.append(max(edges[-1] + 1, int(edges[-1] * BAND)))
    return np.array(edges)


EDGES = bands()


def piece_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The join keys of a set: equal for two sets of the asked similarity in at least one place.

    A set is listed in the layout of its own size band and of those bands
    above in which it can have partners.  With at most d differing shingles
    for sets of a band, d // 2 + 1 pieces hold one with no more than one
    difference.  Each piece has ``PARTS`` parts and gives a key for each part
    left out, so one of its keys is equal.
    """
    size, found = len(shingles), []
    first, last = np.searchsorted(EDGES, [size, size * 100 // percent], side="right") - 1
    for band in range(int(first), int(last) + 1):
        largest = int(EDGES[band + 1]) - 1
        count = (2 * largest * (100 - percent) // (100 + percent)) // 2 + 1
        bits = (SLOTS * largest).bit_length()
        slot = shingles & np.uint64((1 << bits) - 1)
        part = ((slot * np.uint64(count * PARTS)) >> np.uint64(bits)).astype(np.int64)
        # the parity of all slots of a part in one number: hashes of slots hit twice cancel out
        order = np.argsort(part, kind="stable")
        starts = np.flatnonzero(np.diff(part[order], prepend=-1))
        parity = np.zeros(count * PARTS, np.uint64)
        parity[part[order][starts]] = np.bitwise_xor.reduceat(_mixed(slot[order] + np.uint64(1)), starts)
        parts = _mixed(parity + np.arange(count * PARTS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).reshape(count, PARTS)
        whole = np.bitwise_xor.reduce(parts, axis=1)
        places = np.arange(count * PARTS, dtype=np.uint64) + np.uint64(band << 40)
        found.append(_mixed((whole[:, None] ^ parts).ravel() ^ _mixed(places)))
    return np.concatenate(found)


def _listed(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """``key`` and ``node`` of every set; copies that a task meets again are listed once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for piece in pieces(batch, 0, 2 << 20):
                keys, nodes = [], []
                for shingles in shingle_sets(piece.column(0), words):
                    if len(shingles) and (name := set_name(shingles)) not in seen:
                        seen.add(name)
                        keys.append(piece_keys(shingles, percent))
                        nodes.append(name)
                if nodes:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)),
                                                      pa.array(np.repeat(np.array(nodes, np.int64), [len(k) for k in keys]))], ["key", "node"])

    return rows.select("text").mapInArrow(run, "key long, node long")


def _may_link(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose sketches are no further apart than linked sets can be."""
    side = lambda name: sketches.select(F.col("node").alias(name), F.col("size").alias(f"{name}_size"), F.col("sketch").alias(f"{name}_sketch"))

    def run(batches):
        for batch in batches:
            a, b, n, x, m, y = (batch.column(name).to_pylist() for name in ("a", "b", "a_size", "a_sketch", "b_size", "b_sketch"))
            near = [(100 + percent) * sketch_distance(x[i], y[i]) <= (100 - percent) * (n[i] + m[i]) for i in range(len(a))]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, "a long, b long")


def _crowds(rows: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets around one ``hub`` that may link and aren't joined yet, from ``hub``, ``node`` and ``root``.

    The sets around a hub are dealt into groups of bounded size, and each two
    groups meet in a task.
    """
    around = Window.partitionBy("hub")
    parts = F.ceil(F.count("*").over(around) / GROUP_ROWS).cast("int")
    dealt = rows.select("hub", "node", "root").withColumn("parts", parts) \
        .withColumn("low", F.min("root").over(around)).withColumn("high", F.max("root").over(around)).where("low < high") \
        .withColumn("i", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")).withColumn("j", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.select("hub", F.least("i", "j").alias("x"), F.greatest("i", "j").alias("y"), "node", "root").join(sketches, "node")

    def compare(group):
        nodes, roots, sizes, sketches = group
        if len(nodes) <= 16:
            for i, k in combinations(range(len(nodes)), 2):
                if roots[i] != roots[k] and (100 + percent) * sketch_distance(sketches[i], sketches[k]) <= (100 - percent) * (sizes[i] + sizes[k]):
                    yield max(nodes[i], nodes[k]), min(nodes[i], nodes[k])
            return
        width = min(map(len, sketches))
        folded = np.array([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, width // 8), axis=0) for s in sketches])
        roots, sizes = np.array(roots), np.array(sizes)
        for i in range(len(nodes) - 1):
            apart = np.bitwise_count(folded[i + 1:] ^ folded[i]).sum(axis=1, dtype=np.int64)
            near = ((100 + percent) * apart <= (100 - percent) * (sizes[i + 1:] + sizes[i])) & (roots[i + 1:] != roots[i])
            for k in (np.flatnonzero(near) + i + 1).tolist():
                yield max(nodes[i], nodes[k]), min(nodes[i], nodes[k])

    def run(batches):
        at, group = None, ([], [], [], [])
        for batch in batches:
            places = list(zip(*(batch.column(c).to_pylist() for c in ("hub", "x", "y"))))
            columns = [batch.column(c).to_pylist() for c in ("node", "root", "size", "sketch")]
            found = []
            for place, row in zip(places, zip(*columns)):
                if place != at:
                    found += compare(group)
                    at, group = place, ([], [], [], [])
                for column, value in zip(group, row):
                    column.append(value)
            yield _pairs(found)
        yield _pairs(list(compare(group)))

    return dealt.repartition("hub", "x", "y").sortWithinPartitions("hub", "x", "y").mapInArrow(run, "a long, b long").distinct()


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*found) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def text_name(text: bytes) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(text)).view(np.int64))


def _verified(pairs: DataFrame, sets: DataFrame, rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs whose shingle sets have the asked share in common, by the texts that ``sets`` names."""
    def first_copies(batches):
        seen = set()
        for batch in batches:
            names = [text_name(t) for t in text_bytes(batch.column(0))]
            new = [name not in seen and not seen.add(name) for name in names]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), batch.column(0)], ["name", "text"]).filter(pa.array(new, pa.bool_()))

    pairs = settle(pairs)
    used = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(sets.select("node", "name"), "node")
    texts = settle(rows.select("text").mapInArrow(first_copies, "name long, text string").join(used, "name").dropDuplicates(["node"]))
    both = pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("b_text")), "b") \
        .join(texts.select(F.col("node").alias("a"), F.col("text").alias("a_text")), "a")

    def work(batch):
        for piece in pieces(batch, 3, 2 << 20):
            linked = []
            for x, y in zip(shingle_sets(piece.column(2), words), shingle_sets(piece.column(3), words)):
                common = len(x) + len(y) - len(np.union1d(x, y))
                linked.append(100 * common >= percent * (len(x) + len(y) - common))
            yield piece.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return map_texts(both.select("a", "b", "a_text", "b_text"), "a long, b long", work)


def linked_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, percent: int = 85) -> DataFrame:
    """Every row's ``id``, ``size`` (distinct shingles) and ``component`` (the smallest id chained to it, its own included).

    Texts link when they have ``percent`` of the shingles of both in common.
    Equal sets are one node, however many texts have them.  All sets of one
    join key are first tried against its hub, the smallest of them, which joins
    large groups of near copies in a few steps; sets around one hub that are
    still apart after that are tried pair by pair.  Texts without words link with nothing; repeated
    rows each come back; a NULL id is the smallest only if there is no other.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def describe(batch):
        for piece in pieces(batch, 1):
            sets = shingle_sets(piece.column(1), words)
            yield pa.RecordBatch.from_arrays([
                piece.column(0), pa.array([set_name(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()), pa.array([parity_sketch(s) for s in sets], pa.binary()),
                pa.array(map(text_name, text_bytes(piece.column(1))), pa.int64())], ["id", "node", "size", "sketch", "name"])

    described = settle(map_texts(rows, f"id {kind}, node long, size long, sketch binary, name long", describe))
    sets = settle(described.where("node is not null").groupBy("node").agg(
        F.min("id").alias("least"), F.count("*").alias("copies"), F.min("name").alias("name"),
        F.min("size").alias("size"), F.min("sketch").alias("sketch")))

    listed = _listed(rows, words, percent).withColumn("hub", F.min("node").over(Window.partitionBy("key")))
    around = settle(listed.where("node > hub").select("node", "hub").distinct())

    sketches = sets.select("node", "size", "sketch")
    first = _may_link(around.select(F.col("node").alias("a"), F.col("hub").alias("b")), sketches, percent)
    links = settle(_verified(first, sets, rows, words, percent))
    joined = around.join(components(links), "node", "left").select("hub", "node", F.coalesce("root", "node").alias("root"))
    rest = _crowds(joined, sketches, percent)
    links = links.union(_verified(rest, sets, rows, words, percent))
    roots = sets.select("node", "least").join(components(links), "node").select("node", "root", "least")
    smallest = roots.groupBy("root").agg(F.min("least").alias("smallest"))
    known = sets.select("node", "least", "copies").join(roots.select("node", "root").join(smallest, "root"), "node", "left") \
        .select("node", "copies", F.coalesce("smallest", "least").alias("component"))
    return join_copies(described.where("node is not null"), known, "node").select("id", "size", "component") \
        .unionByName(described.where("node is null").select("id", "size", F.col("id").alias("component")))


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles: doc_id, n_shingles and component_id."""
    return linked_texts(read(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))
