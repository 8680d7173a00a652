"""Mixing sources to target weights in equal-token blocks, by Sainte-Laguë apportionment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caclens.llm.common import WORD, read, settle

#: Pieces that a source is dealt into, and blocks that the whole mix is made of.  Both are fixed, so
#: that the tables of quotas stay small at any size.
SHARDS, BLOCKS = 4_096, 32_768
#: Blocks that a shard wins on average: a source with few blocks has its pieces joined to few shards.
SHARD_BLOCKS = 8


def words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words that each source should give: ``source``, ``source_size`` and ``target``.

    The sources, ordered by name with NULL last, take the weights in turn and
    share ``share`` times all words.  None gives more than ``most`` times its
    own words: what lies above goes to the others by weight.  Sources full at
    the final level are those with the lowest capacity per weight, so running
    sums in that order find the level at once.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    weighted = sources.withColumn("weight", turn).withColumn("room", most * F.col("source_size"))
    full_first = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").isNull(), "source")
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    rest = full_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # what a unit of weight gets if this source and all after it are not full
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    return weighted.withColumn("level", level) \
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("room"), F.col("level"))).over(everything)) \
        .select("source", "source_size", F.least("room", F.coalesce(F.col("level") * F.col("weight"), "room")).alias("target"))


def apportion(parties: DataFrame, votes: str, seats: str, within: list[str], seat_size: Column) -> DataFrame:
    """Add ``quota``: how many of the ``seats`` in each group ``within`` go to a party.

    The k-th seat of a party has the quotient votes / (2k - 1); the highest
    quotients win, ties by the party's order.  A party's list of quotients
    ends well beyond the seats its share of the votes can win.
    """
    listed = parties.withColumn("k", F.explode(F.sequence(F.lit(1), (F.ceil(2 * F.col(votes) / seat_size) + 2).cast("int"))))
    best = Window.partitionBy(*within).orderBy((F.col(votes) / (2 * F.col("k") - 1)).desc(), "party", "k")
    won = listed.withColumn("place", F.row_number().over(best)).where(F.col("place") <= F.col(seats)) \
        .groupBy("party").agg(F.count("*").alias("quota"))
    return parties.join(won, "party", "left").withColumn("quota", F.coalesce("quota", F.lit(0)))


def mix(docs: DataFrame, carry: list[str], id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """Decide how many words of each document a mix of sources takes.

    Returns ``doc`` (a struct of the ``carry`` columns), ``size``,
    ``source_size``, ``target`` and ``taken``, where a taken count above the
    size means that the document repeats.  The mix is made of blocks of about
    equal numbers of words.  Sources win blocks by their targets, and the
    shards of a source win its blocks by their sizes; what a shard cannot give
    goes to others of its source, so every source meets its target.  Within a
    shard the documents stand in a seeded order, and its blocks are taken from
    the start, going round again when they exceed the shard.  The order depends
    on ids and texts only, so reruns agree; rows equal in both are
    interchangeable.  A NULL source is a source; a text without words gives
    none.
    """
    rows = docs.select(F.struct(*carry).alias("doc"), F.col(source_col).alias("source"), words(F.col(text_col)).alias("size"),
                       F.xxhash64(F.lit(seed), id_col, text_col).alias("order"))
    rows = rows.withColumn("piece", F.pmod(F.xxhash64("order"), F.lit(SHARDS)))
    pieces = settle(rows.groupBy("source", "piece").agg(F.sum("size").alias("piece_size")))
    aims = targets(pieces.groupBy("source").agg(F.sum("piece_size").alias("source_size")), weights, share, most)
    total = F.sum("target").over(Window.partitionBy(F.lit(1)))
    aims = aims.withColumn("block", F.greatest(F.lit(1.0), total / BLOCKS)).withColumn("party", F.struct(F.col("source").isNull(), "source")) \
        .withColumn("seats", F.round(total / F.col("block")))
    aims = apportion(aims, "target", "seats", [], F.col("block"))
    # whole blocks miss a source's target by up to half a block; its blocks stretch to meet it
    aims = aims.withColumn("seats", F.greatest("quota", F.when(F.col("target") > 0, 1).otherwise(0))) \
        .withColumn("block", F.col("target") / F.greatest("seats", F.lit(1))).drop("party", "quota")
    count = F.least(F.lit(SHARDS), F.greatest(F.lit(1), F.floor(F.col("seats") / SHARD_BLOCKS)))
    pieces = pieces.withColumnRenamed("source", "s").join(aims, F.col("s").eqNullSafe(F.col("source"))).drop("s") \
        .withColumn("party", F.struct(F.col("source").isNull(), "source", F.floor(F.col("piece") * count / SHARDS).alias("shard")))
    pieces = settle(pieces)
    shards = pieces.groupBy("party", "source", "source_size", "target", "seats", "block").agg(F.sum("piece_size").alias("shard_size")) \
        .withColumn("votes", F.col("target") * F.col("shard_size") / F.greatest("source_size", F.lit(1)))
    room = F.floor(most * F.col("shard_size")) - F.col("words")
    own = Window.partitionBy("source")
    earlier = own.orderBy("party").rowsBetween(Window.unboundedPreceding, -1)
    quotas = apportion(shards, "votes", "seats", ["source"], F.greatest("block", F.lit(1e-9))) \
        .withColumn("words", F.least(F.floor(F.col("quota") * F.col("block")), F.floor(most * F.col("shard_size")))) \
        .withColumn("room", room).withColumn("left", F.round("target") - F.sum("words").over(own) - F.coalesce(F.sum("room").over(earlier), F.lit(0))) \
        .select("party", "shard_size", (F.col("words") + F.greatest(F.lit(0), F.least("room", "left"))).cast("long").alias("words"))
    quotas = pieces.join(quotas, "party") \
        .select(F.col("source").alias("s"), F.col("piece").alias("n"), "party.shard", "source_size", "target", "shard_size", "words")
    placed = rows.join(quotas, F.col("source").eqNullSafe(F.col("s")) & (F.col("piece") == F.col("n")))
    before = F.sum("size").over(Window.partitionBy("source", "shard").orderBy("order", "size")
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    rounds = F.floor(F.col("words") / F.greatest("shard_size", F.lit(1)))
    last = F.col("words") - rounds * F.col("shard_size") - before
    return placed.select("doc", "size", "source_size", "target",
                         (rounds * F.col("size") + F.greatest(F.lit(0), F.least("size", last))).cast("long").alias("taken"))


def mixed(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars", **options) -> DataFrame:
    """The mix itself: ``docs`` with a row for each time a document is taken, in whole or in part.

    A document at the edge of a block gives its first words, joined by single spaces.
    """
    found = mix(docs, docs.columns, text_col=text_col, **options).where("taken > 0")
    turns = F.sequence(F.lit(0), F.floor((F.col("taken") - 1) / F.col("size")).cast("int"))
    found = found.withColumn("turn", F.explode(turns)) \
        .withColumn("part", F.least("size", F.col("taken") - F.col("turn") * F.col("size")).cast("int"))
    text = F.col("doc").getField(text_col)
    cut = F.when(F.col("part") == F.col("size"), text) \
        .otherwise(F.array_join(F.slice(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lit(1), F.col("part")), " "))
    found = found.withColumn("cut", cut)
    own = {text_col: F.col("cut"), length_col: F.length("cut").cast("long")}
    return found.select(*(own.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    return mix(read(spark, folder, "documents"), ["doc_id"]).select("doc.doc_id", "size", "source_size", "target", "taken")
