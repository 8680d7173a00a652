"""Credit for signups among the marketing touches that came before them.

A path is the series of one prospect's touches.  One shared computer can hold a
hundredth of all touches, so paths are worked on day by day: each step of this
module groups by prospect and day, and then joins up the days, of which a path
has few.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caclens.functions import clean_channel, ratio, utc_date
from caclens.operators.current_state import exact_distinct
from caclens.schemas import CHANNELS
from caclens.session import checkpoint_root

START, SIGNUP, NONE = "(start)", "(signup)", "(none)"


def path_touches(touches: DataFrame) -> DataFrame:
    """Distinct touches in a known channel, with the day they fall on."""
    return (exact_distinct(touches).withColumn("channel", clean_channel("channel")).where(F.col("channel").isNotNull())
            .withColumn("day", utc_date("touched_at")))


def signup_paths(path: DataFrame, signups: DataFrame) -> DataFrame:
    """``prospect_id`` of each path that names a provider who signed up."""
    known = signups.select("therapist_id").distinct()
    return path.select("prospect_id", "therapist_id").distinct().join(known, "therapist_id", "left_semi").select("prospect_id").distinct()


def path_steps(path: DataFrame, ended: DataFrame) -> DataFrame:
    """How often paths go from one channel to the next: ``source``, ``target`` and ``n``.

    Every path begins at ``START`` and ends in ``SIGNUP`` or ``NONE``.
    """
    order = ["touched_at", "touch_id", "channel"]
    within = Window.partitionBy("prospect_id", "day").orderBy(*order)
    steps = path.select(F.lag("channel").over(within).alias("source"), F.col("channel").alias("target")).where("source is not null")
    at = F.struct(*order)
    days = path.groupBy("prospect_id", "day").agg(F.min(at)["channel"].alias("first"), F.max(at)["channel"].alias("last"))
    between = Window.partitionBy("prospect_id").orderBy("day")
    days = days.withColumn("before", F.lag("last", 1, START).over(between)).withColumn("final", F.lead("day").over(between).isNull())
    ends = days.where("final").join(ended.withColumn("signed", F.lit(True)), "prospect_id", "left").select(
        F.col("last").alias("source"), F.when(F.col("signed"), SIGNUP).otherwise(NONE).alias("target"))
    return (steps.union(days.select("before", "first")).union(ends).groupBy("source", "target").agg(F.count(F.lit(1)).alias("n")))


def removal_effects(steps: dict[tuple[str, str], int]) -> tuple[float, dict[str, float]]:
    """The probability of a signup, and the share of it that is lost without each channel.

    ``steps`` counts moves between channels; a path goes on from a channel as
    all paths do on average.  Without a channel, steps into it end in nothing.
    """
    channels = sorted({a for a, _ in steps} - {START})
    places = {name: i for i, name in enumerate([START, *channels])}
    moves, signed = np.zeros((len(places), len(places))), np.zeros(len(places))
    for (source, target), n in steps.items():
        if target in places:
            moves[places[source], places[target]] = n
        elif target == SIGNUP:
            signed[places[source]] = n
    leaving = np.zeros(len(places))
    for (source, _), n in steps.items():
        leaving[places[source]] += n
    moves, signed = moves / np.maximum(leaving, 1)[:, None], signed / np.maximum(leaving, 1)

    def reached(without: int | None = None) -> float:
        open_moves = moves.copy()
        if without is not None:
            open_moves[:, without] = 0
        return float(np.linalg.solve(np.eye(len(places)) - open_moves, signed)[0])

    whole = reached()
    return whole, {name: 1 - reached(places[name]) / whole for name in channels} if whole > 0 else {}


def channel_path_attribution(touches: DataFrame, signups: DataFrame) -> DataFrame:
    """Signups credited to each channel by what would be lost without it, beside the count of last touches.

    Steps are counted in Spark; only the table of channels by channels, a few
    rows at any size, is solved here.
    """
    path = path_touches(touches)
    steps = {(r.source, r.target): r.n for r in path_steps(path, signup_paths(path, signups)).collect()}
    chance, effects = removal_effects(steps)
    total, signed = sum(effects.values()), sum(n for (_, target), n in steps.items() if target == SIGNUP)
    rows = [(c, steps.get((c, SIGNUP), 0), effects.get(c), signed * effects[c] / total if chance > 0 else None)
            for c in sorted({a for a, _ in steps} - {START})]
    credit = path.sparkSession.createDataFrame(
        rows, "channel string, last_touch_signups bigint, removal_effect double, attributed_signups double")
    present = path.select("channel", "prospect_id").distinct().groupBy("channel").agg(F.count(F.lit(1)).alias("n_paths"))
    return present.join(F.broadcast(credit), "channel").select(
        "channel", "n_paths", "last_touch_signups", "removal_effect", "attributed_signups")


def needed_touches(path: str, most: int) -> str:
    """``path`` without touches that no sequence of up to ``most`` channels on it needs.

    A touch stays if the shortest sequences that single it out from both ends
    are together short enough; a long path shrinks to a length that depends on
    ``most`` and the number of channels alone.
    """
    after, left = dict.fromkeys(path, 1), []
    for letter in path:
        left.append(after[letter])
        after = {other: min(n, left[-1] + 1) if other != letter else left[-1] + 1 for other, n in after.items()}
    after, kept = dict.fromkeys(path, 1), []
    for letter, depth in zip(reversed(path), reversed(left)):
        if depth + after[letter] <= most + 1:
            kept.append(letter)
            last = after[letter] + 1
            after = {other: min(n, last) if other != letter else last for other, n in after.items()}
    return "".join(reversed(kept))


def _paths(path: DataFrame, signups: DataFrame) -> tuple[DataFrame, int]:
    """``channels`` (one character each) of every path and whether it ``signed``, and the longest sequence that can be common.

    A sequence is common if one in a hundred signup paths holds it, so it is no
    longer than the shortest of the longest hundredth of them.
    """
    signed = signup_paths(path, signups).withColumn("signed", F.lit(True))
    sizes = path.groupBy("prospect_id").agg(F.count(F.lit(1)).alias("size")).join(signed, "prospect_id")
    sizes = {r.size: r.n for r in sizes.groupBy("size").agg(F.count(F.lit(1)).alias("n")).collect()}
    left, most = -(-sum(sizes.values()) // 100), 0
    for most in sorted(sizes, reverse=True):
        left -= sizes[most]
        if left <= 0:
            break

    @F.pandas_udf("string")
    def shortened(paths: pd.Series) -> pd.Series:
        return paths.map(lambda p: needed_touches(p, most))

    def short(rows: DataFrame) -> DataFrame:
        long = F.length("channels") > most
        return rows.where(~long).unionByName(rows.where(long).withColumn("channels", shortened("channels")))

    code = F.array_position(F.lit(list(CHANNELS)), F.col("channel")).cast("string")
    joined = lambda items: F.array_join(F.transform(F.array_sort(F.collect_list(items)), lambda t: t["part"]), "").alias("channels")
    days = short(path.groupBy("prospect_id", "day").agg(joined(F.struct("touched_at", "touch_id", "channel", code.alias("part")))))
    whole = short(days.groupBy("prospect_id").agg(joined(F.struct("day", F.col("channels").alias("part")))))
    return whole.join(signed, "prospect_id", "left").select("channels", F.coalesce("signed", F.lit(False)).alias("signed")), most


def channel_sequences(touches: DataFrame, signups: DataFrame) -> DataFrame:
    """Sequences of channels on at least one in a hundred signup paths, with how often other paths hold them.

    The channels of a sequence may have other touches between them.  ``lift``
    above 1 means that paths with the sequence end in a signup more often.
    """
    spark = touches.sparkSession
    rows, most = _paths(path_touches(touches), signups)
    checkpoint_root(spark)
    rows = rows.groupBy("channels", "signed").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    totals = {r.signed: r.n for r in rows.groupBy("signed").agg(F.sum("n").alias("n")).collect()}
    signed, others = totals.get(True, 0), totals.get(False, 0)
    schema = "sequence string, n_channels int, signup_paths bigint, other_paths bigint, lift double"
    if not signed:
        return spark.createDataFrame([], schema)
    steps = F.transform(F.split("channels", ""), lambda c: F.array(c))
    sequences = rows.where("signed").select(F.explode(F.array_repeat(steps, F.col("n").cast("int"))).alias("sequence"))
    needed = -(-signed // 100)
    common = PrefixSpan(minSupport=(needed - 0.5) / signed, maxPatternLength=most).findFrequentSequentialPatterns(sequences)
    common = common.select(F.array_join(F.flatten("sequence"), "").alias("codes"), F.col("freq").alias("signup_paths")).checkpoint()
    # a path holds so many sequences at most, and a hundred times that many can be common, whatever the number of paths
    known = {r.codes for r in common.select("codes").toLocalIterator()}

    def held(batches):
        counts = Counter()
        for batch in batches:
            for path, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = [("", 0)]
                while found:  # all common sequences on the path, each by its first fit
                    codes, start = found.pop()
                    for letter in set(path[start:]):
                        if codes + letter in known:
                            counts[codes + letter] += n
                            found.append((codes + letter, path.index(letter, start) + 1))
        yield pa.RecordBatch.from_pydict({"codes": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

    other = rows.where("not signed").select("channels", "n").mapInArrow(held, "codes string, n long").groupBy("codes").agg(F.sum("n").alias("other"))
    names = F.transform(F.split("codes", ""), lambda c: F.element_at(F.lit(list(CHANNELS)), c.cast("int")))
    found = common.join(other, "codes", "left").withColumn("other_paths", F.coalesce("other", F.lit(0)).cast("bigint"))
    share = F.col("signup_paths") / (F.col("signup_paths") + F.col("other_paths"))
    return found.select(F.array_join(names, " > ").alias("sequence"), F.length("codes").alias("n_channels"), "signup_paths", "other_paths",
                        (share / F.lit(signed / (signed + others))).alias("lift"))


def last_touch(touches: DataFrame) -> DataFrame:
    """Per provider the latest touch of a named campaign; ties by touch, campaign and channel."""
    order = ["touched_at", "touch_id", "campaign", "channel"]
    return (touches.where(F.col("therapist_id").isNotNull() & F.col("campaign").isNotNull()).groupBy("therapist_id")
            .agg(F.max(F.struct(*order)).alias("t")).select("therapist_id", *(f"t.{c}" for c in order)))


def spend_efficiency_by_campaign(spend: DataFrame, touches: DataFrame, providers: DataFrame) -> DataFrame:
    """Spend per retained, insurance-accepting provider of each campaign, ranked within its channel.

    Providers count for the campaign that touched them last.  Campaigns that
    run in several channels, or in none that is known, are left out.
    """
    channel = clean_channel("channel")
    campaigns = (exact_distinct(spend).where(F.col("campaign").isNotNull()).groupBy("campaign")
                 .agg(F.min(channel).alias("channel"), F.max(channel).alias("other"), F.sum("spend_usd").cast("decimal(22,2)").alias("total_spend_usd"))
                 .where("channel = other").drop("other"))
    credited = (providers.select("therapist_id", "insurance_accepted", "active_6m").join(last_touch(touches).select("therapist_id", "campaign"), "therapist_id")
                .groupBy("campaign").agg(F.count(F.lit(1)).alias("attributed_signups"),
                                         F.count_if(F.col("insurance_accepted") & F.col("active_6m")).alias("retained_and_insurance")))
    none = F.lit(0).cast("bigint")
    rows = campaigns.join(credited, "campaign", "left").select(
        "channel", "campaign", "total_spend_usd", F.coalesce("attributed_signups", none).alias("attributed_signups"),
        F.coalesce("retained_and_insurance", none).alias("retained_and_insurance"))
    rows = rows.withColumn("cac_mission_adjusted", ratio("total_spend_usd", "retained_and_insurance", 0))
    place = F.rank().over(Window.partitionBy("channel").orderBy(F.asc_nulls_last("cac_mission_adjusted")))
    return rows.withColumn("rank_in_channel", F.when(F.col("cac_mission_adjusted").isNotNull(), place).cast("int"))


def acquisition_cost_by_provider(spend: DataFrame, touches: DataFrame, signups: DataFrame) -> DataFrame:
    """Each provider's share of what its campaigns cost in the weeks in which they touched it.

    A campaign's spend of a week is shared equally by its touches of providers
    in that week.  One row without a provider holds what no touch took.
    """
    week = lambda day: F.trunc(day, "week").alias("week")
    known = signups.select("therapist_id").where(F.col("therapist_id").isNotNull()).distinct()
    touched = (exact_distinct(touches).groupBy("therapist_id", "campaign", week(utc_date("touched_at"))).agg(F.count(F.lit(1)).alias("n"))
               .join(known, "therapist_id"))
    shares = touched.groupBy("campaign", "week").agg(F.sum("n").alias("all"))
    spent = exact_distinct(spend).groupBy("campaign", week("spend_date")).agg(F.coalesce(F.sum("spend_usd"), F.lit(0)).cast("double").alias("usd"))
    priced = spent.join(shares, ["campaign", "week"], "left")
    cost = touched.join(priced.where(F.col("all").isNotNull()), ["campaign", "week"], "left").groupBy("therapist_id").agg(
        F.sum("n").alias("n_touches"), F.sum(F.col("usd") * F.col("n") / F.col("all")).alias("cost_usd"))
    providers = known.join(cost, "therapist_id", "left").select(
        "therapist_id", F.coalesce("n_touches", F.lit(0)).cast("bigint").alias("n_touches"), F.coalesce("cost_usd", F.lit(0.0)).alias("cost_usd"))
    rest = priced.agg(F.coalesce(F.sum(F.when(F.col("all").isNull(), F.col("usd"))), F.lit(0.0)).alias("cost_usd"))
    return providers.unionByName(rest.select(F.lit(None).cast("string").alias("therapist_id"), F.lit(0).cast("bigint").alias("n_touches"), "cost_usd"))
