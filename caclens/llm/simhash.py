"""Near-duplicate texts by SimHash, linked over shared fingerprint blocks."""

from __future__ import annotations

import re
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caclens.llm.common import map_texts, read, settle, text_bytes

SEED = 42
#: Blocks with more fingerprints than this are linked by flipped bits instead of pair by pair.
PAIRED_BLOCK = 64

_words = re.compile(rb"[^\x20\x09-\x0D]+").findall


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, 0 for a text without words."""
    words = _words(text.lower())
    if not words:
        return 0
    spans = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    count = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, spans), repeat(SEED)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for part in range(0, count, 1 << 16):
        rows = hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``id`` and ``bits`` (the fingerprint as a signed long) of every row."""
    def work(batch):
        found = np.array([fingerprint(t, shingle) for t in text_bytes(batch.column(1))], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "bits"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_texts(rows, f"id {rows.schema['id'].dataType.simpleString()}, bits long", work)


def links(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs (a, b) whose chains join all fingerprints within ``max_bits`` of each other.

    A fingerprint is cut into ``max_bits + 2`` parts.  Two that differ in at
    most ``max_bits`` bits agree in two parts at least, so each pair of parts
    is a block to join on, and the joined pairs are verified bit by bit.
    A block of very many fingerprints is not expanded into pairs: there each
    fingerprint is listed under the values that any close one shares with it,
    and those listed under one value link to the smallest of them.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    parts = max_bits + 2
    edges = [64 * i // parts for i in range(parts + 1)]
    masks = [((1 << edges[i + 1]) - (1 << edges[i])) for i in range(parts)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    blocks = F.array(*(F.struct(F.lit(k).alias("part"), F.col("bits").bitwiseAND(F.lit(signed(masks[i] | masks[j]))).alias("value"))
                       for k, (i, j) in enumerate(combinations(range(parts), 2))))
    listed = distinct.select("bits", F.explode(blocks).alias("block")).select("bits", "block.part", "block.value")
    shared = listed.groupBy("part", "value").agg(F.count("*").alias("n")).where("n > 1")
    shared = settle(listed.join(shared, ["part", "value"]))

    small = shared.where(F.col("n") <= PAIRED_BLOCK)
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    pairs = small.withColumnRenamed("bits", "a").join(small.withColumnRenamed("bits", "b"), ["part", "value"]) \
        .where((F.col("a") > F.col("b")) & near).select("a", "b")

    crowded = shared.where(F.col("n") > PAIRED_BLOCK).select("bits").distinct()
    bit = [F.lit(signed(1 << i)) for i in range(64)]
    if max_bits == 2:  # two bits apart: both are one flip away from the same value
        values = [F.struct(F.lit(0).alias("slot"), F.col("bits").bitwiseXOR(x).alias("value")) for x in (F.lit(0).cast("long"), *bit)]
    else:  # one bit apart: equal once that bit is set
        values = [F.struct(F.lit(i).alias("slot"), F.col("bits").bitwiseOR(x).alias("value")) for i, x in enumerate(bit)]
    listed = crowded.select("bits", F.explode(F.array(*values)).alias("at")).select("bits", "at.slot", "at.value")
    least = listed.groupBy("slot", "value").agg(F.min("bits").alias("b"), F.count("*").alias("n")).where("n > 1")
    stars = listed.join(least, ["slot", "value"]).where(F.col("bits") > F.col("b")).select(F.col("bits").alias("a"), "b")
    return pairs.union(stars).distinct()


def components(pairs: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is chained to) of every node in ``pairs`` (a > b).

    Each turn hangs a node's neighbours under the smallest of them, first the
    larger ones and then the smaller ones, until nothing moves.
    """
    pairs = settle(pairs)
    before = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        pairs = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = pairs.groupBy("a").agg(F.min("b").alias("m"))
        pairs = pairs.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("p")) \
            .select("p.*").where("a > b").distinct()
        pairs = settle(pairs)
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")) \
                .union(pairs.select("b", "b").distinct())
        before = now


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """Every row's ``id``, ``bits`` and ``component`` (the smallest id chained to it, its own included).

    Texts link when their fingerprints differ in at most ``max_bits`` bits.
    Texts without words share fingerprint 0; repeated rows each come back; a
    NULL id is never the smallest unless its component has no other.  Copies
    meet as one fingerprint before any join, so their number does not matter.
    """
    rows = settle(fingerprints(docs, id_col, text_col, shingle))
    distinct = rows.groupBy("bits").agg(F.min("id").alias("least"))
    roots = components(links(distinct.select("bits"), max_bits))
    linked = distinct.join(roots, distinct.bits == roots.node).select("bits", "root", "least")
    smallest = linked.groupBy("root").agg(F.min("least").alias("smallest"))
    chained = linked.join(smallest, "root").select("bits", "smallest")
    known = distinct.join(chained, "bits", "left").select("bits", F.coalesce("smallest", "least").alias("component"))
    return rows.join(known, "bits", "left").select("id", "bits", "component")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: doc_id, fingerprint (hex) and component_id."""
    found = near_duplicates(read(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id.

    ``docs`` must be read from files, whose names and row numbers tell
    repeated rows apart.  A NULL doc_id sorts last.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("doc"),
                   F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), row.alias("row"))
    kept = near_duplicates(keyed, "row", "doc.text", shingle, max_bits).where("id = component").select("id.file", "id.at")
    return keyed.select("doc", "row.file", "row.at").join(kept, ["file", "at"], "left_semi").select("doc.*")
