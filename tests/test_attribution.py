"""Credit for signups, and the reports around it, against plain versions on small rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from caclens.operators import acquisition, attribution, engagement
from caclens.plans import marts
from caclens.schemas import CHANNELS, CONTACTS, SESSIONS, SIGNUPS, SPEND
from caclens.sources.tables import TableStore
from caclens.streaming.attribution import signup_attribution_streaming

TOUCH_COLUMNS = "touch_id long, prospect_id long, therapist_id string, channel string, campaign string, touched_at timestamp, loaded_at timestamp"


def made_up_touches(seed: int = 4, prospects: int = 160, long_path: int = 400):
    """Rows of touches; prospect 0 is a computer shared by many people."""
    rng, rows = random.Random(seed), []
    for p in range(prospects):
        signed = f"t{p}" if p % 2 else None
        for _ in range(long_path if p == 0 else rng.randint(1, 7)):
            at = datetime(2024, 3, 1) + timedelta(hours=rng.randint(0, 900))
            channel = rng.choice([*CHANNELS, CHANNELS[0], " Organic", "PAID-search", "display", None])
            rows.append((len(rows), p, signed if rng.random() < 0.8 else None, channel, rng.choice(["c1", "c2", None]), at, at))
    return rows + rows[::7]


def paths(rows):
    """Channels of each path and whether it ends in a signup; every provider named here has signed up."""
    clean, found = lambda c: (c or "").strip().lower().replace("-", "_"), defaultdict(list)
    for touch, prospect, therapist, channel, _, at, _ in set(rows):
        if clean(channel) in CHANNELS:
            found[prospect].append((at, touch, clean(channel), therapist))
    return [([t[2] for t in sorted(own, key=lambda t: t[:3])], any(t[3] for t in own)) for own in found.values()]


@pytest.fixture(scope="module")
def touches(spark):
    rows = made_up_touches()
    signups = spark.createDataFrame([(f"t{i}",) for i in range(200)], "therapist_id string")
    return rows, spark.createDataFrame(rows, TOUCH_COLUMNS).repartition(5), signups


def test_removal_effects_equal_a_walk_over_all_paths(touches):
    rows, table, signups = touches
    steps = Counter()
    for path, signed in paths(rows):
        steps.update(zip(["start", *path], [*path, signed]))
    leaving = Counter()
    for (a, _), n in steps.items():
        leaving[a] += n

    def reached(without=None):
        """Chance of a signup, summed over paths of one step, two steps and so on."""
        at, total = {"start": 1.0}, 0.0
        for _ in range(2000):
            after = defaultdict(float)
            for (a, b), n in steps.items():
                if a in at and b != without:
                    after[b] += at[a] * n / leaving[a]
            total += after.pop(True, 0)
            after.pop(False, None)
            at = after
        return total

    effects = {c: 1 - reached(c) / reached() for c in CHANNELS}
    signed = sum(s for _, s in paths(rows))
    for r in attribution.channel_path_attribution(table, signups).collect():
        assert r.n_paths == sum(r.channel in p for p, _ in paths(rows))
        assert r.last_touch_signups == sum(s and p[-1] == r.channel for p, s in paths(rows))
        assert r.removal_effect == pytest.approx(effects[r.channel])
        assert r.attributed_signups == pytest.approx(signed * effects[r.channel] / sum(effects.values()))


def test_no_signups_give_no_credit(touches):
    _, table, signups = touches
    found = attribution.channel_path_attribution(table, signups.limit(0)).collect()
    assert len(found) == 5 and all(r.removal_effect is None and r.attributed_signups is None for r in found)
    assert attribution.channel_sequences(table, signups.limit(0)).count() == 0


def test_sequences_equal_all_subsequences(spark):
    """The shared computer's path signs up here, so that its length matters."""
    rows = [(*r[:2], "t1" if r[1] == 0 else r[2], *r[3:]) for r in made_up_touches(5, prospects=300, long_path=90)]
    signups = spark.createDataFrame([(f"t{i}",) for i in range(400)], "therapist_id string")
    counts, totals = {True: Counter(), False: Counter()}, Counter(s for _, s in paths(rows))
    for path, signed in paths(rows):
        counts[signed].update({c for n in range(1, 4 if len(path) > 20 else 8) for c in combinations(path, n)})
    needed = -(-totals[True] // 100)
    found = {tuple(r.sequence.split(" > ")): r for r in attribution.channel_sequences(spark.createDataFrame(rows, TOUCH_COLUMNS), signups).collect()}
    short = {s for s in found if len(s) <= 3}
    assert short == {s for s, n in counts[True].items() if len(s) <= 3 and n >= needed}
    for s in short:
        here, there = counts[True][s], counts[False][s]
        assert (found[s].n_channels, found[s].signup_paths, found[s].other_paths) == (len(s), here, there)
        assert found[s].lift == pytest.approx(here / (here + there) / (totals[True] / totals.total()))
    assert all(s[:i] + s[i + 1:] in found for s in found if len(s) > 1 for i in range(len(s)))


def test_a_long_path_keeps_all_short_sequences():
    rng = random.Random(1)
    for _ in range(300):
        path, most = "".join(rng.choices("123", k=rng.randint(1, 11))), rng.randint(1, 5)
        held = lambda p: {c for n in range(1, most + 1) for c in combinations(p, n)}
        assert held(attribution.needed_touches(path, most)) == held(path)
    assert len(attribution.needed_touches("".join(rng.choices("12345", k=20_000)), 8)) < 100


def test_restatements_end_in_the_monthly_report(spark, odd):
    from caclens.plans import reports

    rows = reports.cac_restatements(spark, odd).collect()
    last = max(r.as_of_month for r in rows)
    now = {(r.channel, r.signup_month): (r.total_spend_usd, r.therapists_acquired, r.cac_all) for r in rows if r.as_of_month == last}
    monthly = reports.cac_by_channel_monthly(spark, odd).collect()
    assert now == {(r.channel, r.signup_month): (r.total_spend_usd, r.therapists_acquired, r.cac_all) for r in monthly}
    acquired = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.as_of_month):
        acquired[r.channel, r.signup_month].append(r.therapists_acquired)
    assert all(a == sorted(a) for a in acquired.values())


def test_waiting_providers_count_until_last_seen(spark):
    day = lambda n: date(2024, 12, 1) + timedelta(days=n)
    providers = [("a", day(0), "organic"), ("b", day(0), "Organic "), ("c", day(27), "organic"), ("d", day(0), None), ("e", None, "organic"), ("f", day(0), "organic")]
    contacts = [("a", day(2), True), ("a", day(9), True), ("b", day(5), True), ("b", day(1), False), ("c", day(3), True), ("d", day(0), True), ("f", day(40), True)]
    found = engagement.time_to_first_booking(spark.createDataFrame(providers, "therapist_id string, signup_date date, referral_source string"),
                                             spark.createDataFrame(contacts * 2, "therapist_id string, request_date date, converted boolean"), "2024-12-31")
    # c was seen for three days only, so it is no longer at risk on day 5
    assert {tuple(r) for r in found.collect()} == {("organic", 2, 4, 1, 0.75), ("organic", 5, 2, 1, 0.375), (None, 0, 1, 1, 0.0)}


def test_every_subtotal_equals_its_own_query(spark, odd):
    signups, spend = marts.staged(spark, odd, SIGNUPS), marts.staged(spark, odd, SPEND)
    totals = acquisition.executive_totals(signups, spend)
    by_channel = totals.where("by_channel and not by_state and not by_month").select(
        "channel", "total_spend_usd", "total_signups", "insurance_accepting", "retained_6m", "retained_and_insurance", "cac_mission_adjusted")
    want = acquisition.channel_summary(signups, spend).select(by_channel.columns)
    assert {tuple(r) for r in by_channel.collect()} == {tuple(r) for r in want.collect()}
    assert totals.where("not (by_channel or by_state or by_month)").first().total_signups == signups.count()


def test_failed_checks_leave_the_marts_alone(spark, scratch_dir, odd):
    store = TableStore(spark, f"{scratch_dir}/checked")
    delivered = {name: marts.staged(spark, odd, name) for name in (SIGNUPS, SESSIONS, CONTACTS, SPEND)}
    good = {SIGNUPS: delivered[SIGNUPS].where("referral_source = 'organic' and insurance_accepted").dropDuplicates(["therapist_id"]).limit(20).checkpoint(),
            CONTACTS: delivered[CONTACTS].dropDuplicates(["request_id"]), SPEND: delivered[SPEND].where("spend_usd is not null").dropDuplicates(["spend_id"])}
    good[SESSIONS] = delivered[SESSIONS].dropDuplicates(["session_id"]).join(good[SIGNUPS].select("therapist_id"), "therapist_id", "left_semi")
    marts.refresh_checked_marts(store, good)
    before = {name: store.read(name).collect() for name in marts.MART_ORDER}
    assert all(before.values())
    bad = {**good, SPEND: good[SPEND].withColumn("spend_usd", F.lit(None).cast("decimal(12,2)")), SIGNUPS: good[SIGNUPS].union(good[SIGNUPS])}
    with pytest.raises(marts.FailedChecks, match="marketing_spend.spend_usd not_null.*therapist_signups.therapist_id unique") as error:
        marts.refresh_checked_marts(store, bad)
    assert len(error.value.failed) == 2
    assert {name: store.read(name).collect() for name in marts.MART_ORDER} == before


@pytest.mark.parametrize("files", [1, 3])
def test_streamed_attribution_survives_a_stop(spark, tmp_path, touches, files):
    """Touches and signups land in any order, before and after a restart."""
    rows, table, _ = touches
    at = datetime(2024, 5, 1)
    signups = spark.createDataFrame([(f"t{i}", None, None, None, None, None, at) for i in range(40)],
                                    "therapist_id string, signup_date date, referral_source string, state string, insurance_accepted boolean, active_6m boolean, loaded_at timestamp")
    folders = [f"{tmp_path}/{name}" for name in ("touches", "signups", "out", "checkpoint")]
    run = lambda: {r.therapist_id: (r.touch_id, r.campaign, r.touched_at) for r in signup_attribution_streaming(spark, *folders, files_per_batch=files).collect()}
    table.where("touch_id % 2 = 0").repartition(4).write.parquet(folders[0])
    signups.where("therapist_id < 't3'").write.parquet(folders[1])
    first = run()
    table.repartition(3).write.mode("append").parquet(folders[0])
    signups.repartition(2).write.mode("append").parquet(folders[1])
    best = {}
    for touch, _, therapist, _, campaign, touched, _ in rows:
        if therapist and campaign:
            best[therapist] = max(best.get(therapist, (touched, touch, campaign)), (touched, touch, campaign))
    want = {f"t{i}": (best[f"t{i}"][1], best[f"t{i}"][2], best[f"t{i}"][0]) if f"t{i}" in best else (None,) * 3 for i in range(40)}
    assert 0 < len(first) < 40 and run() == want and run() == want
