"""Item sets, recommendations, alternatives, full periods, telling words and forecasts,
each against SQL or a plain version over small made-up rows."""

from __future__ import annotations

import itertools
import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from tally.operators import alternatives, itemsets, periods, text
from tally.plans import baskets
from tally.plans import text as texts


def sets_by_hand(owners: dict, n_owners: int, share: tuple[int, int]) -> dict:
    found, size = {}, 1
    while True:
        items = sorted(set().union(*owners.values()))
        level = {s: sum(set(s) <= held for held in owners.values()) for s in itertools.combinations(items, size)}
        level = {s: n for s, n in level.items() if n * share[1] >= share[0] * n_owners}
        if not level:
            return found
        found |= level
        size += 1


@pytest.mark.parametrize("seed", [1, 2])
def test_item_sets_of_any_size(spark, seed):
    pick = random.Random(seed)
    owners = {f"u{i}": {x for x in ["", "a", "b", "c", "d", "e", "é", "Z"] if pick.random() < 0.7} for i in range(60)}
    # Many owners with the same items, and some without any.
    owners |= {f"v{i}": {"a", "b", "c"} for i in range(30)}
    table = spark.createDataFrame([(o, i) for o, items in owners.items() for i in items], "owner string, item string")
    found = {tuple(r["items"]): r.freq for r in itemsets.frequent_itemsets(table, 100, 0.1).collect()}
    expected = sets_by_hand(owners, 100, (1, 10))
    assert max(map(len, expected)) > 3
    assert found == expected


def test_item_sets_agree_with_pair_counts(spark, sf001):
    found = baskets.frequent_itemsets(spark, sf001).collect()
    pairs = {f"{r.item_a},{r.item_b}": r.freq for r in baskets.basket_unordered_pair_counts(spark, sf001).collect()}
    two = {r.itemset: r.freq for r in found if r.n_items == 2}
    n_owners = baskets.basket_distinct_items(spark, sf001).count()
    assert two == {k: n for k, n in pairs.items() if n * 100 >= n_owners}
    assert all(r.support == r.freq / n_owners for r in found)
    assert itemsets.frequent_itemsets(spark.createDataFrame([], "owner string, item string"), 0).collect() == []


def metres(a, b) -> int:
    (lon_a, lat_a), (lon_b, lat_b) = [[math.radians(x) for x in p] for p in (a, b)]
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return math.floor(2 * 6371000 * math.asin(min(1, math.sqrt(h))) + 0.5)


def test_alternatives_anywhere_on_earth(spark):
    pick = random.Random(4)
    # Stations across the date line, around a pole, in one town, and anywhere.
    places = [(pick.choice([-1, 1]) * (180 - pick.random() / 50), pick.random()) for _ in range(25)]
    places += [(pick.uniform(-180, 180), 90 - pick.random()) for _ in range(25)]
    places += [(2.1 + pick.random() / 20, 41.4) for _ in range(40)] + [(2.1, 41.4)] * 3
    places += [(pick.uniform(-180, 180), pick.uniform(-80, 80)) for _ in range(30)]
    table = spark.createDataFrame([(str(i), *p) for i, p in enumerate(places)], "station_id string, longitude double, latitude double")
    slots = [(str(i), day, 7, 5, pick.choice([0, 1, 2, 5])) for i in range(len(places)) for day in ("Monday", "Sunday")]
    # On Friday every station is critical; station "x" has no coordinates.
    slots += [("3", "Friday", 7, 5, 5), ("4", "Friday", 7, 5, 2), ("x", "Friday", 7, 5, 0)]
    counted = spark.createDataFrame(slots, "station_id string, weekday string, hour int, n_readings long, n_full long")
    counted = counted.withColumn("criticality", F.col("n_full") / F.col("n_readings"))
    found = alternatives.nearest_alternatives(counted, table).collect()

    expected = {}
    for station, day, _, _, full in slots:
        if full >= 2:
            near = [
                (metres(places[int(station)], places[int(s)]), s) for s, d, _, _, n in slots if d == day and n < 2 and s != "x"
            ]
            expected[station, day] = min(near, default=(None, None))
    assert {(r.station_id, r.weekday): (r.distance_m, r.alternative_id) for r in found} == expected
    assert all(r.alternative_criticality is None or r.alternative_criticality < 0.4 for r in found)


def test_full_periods_across_days(spark):
    pick = random.Random(9)
    rows, start = [], datetime(2024, 3, 30, 22)
    for station in ("a", "b", "c", "d"):
        full = False
        for i in range(300):
            # Long stretches, some of several days without another reading.
            full = full if pick.random() < 0.85 else not full
            at = start + timedelta(hours=i * (1 if station < "c" else 11))
            rows += [(station, at, 3, 0 if full else 2)] * pick.choice([1, 1, 2])
            if pick.random() < 0.1:
                rows.append((station, at, 1, 4))
    clean = spark.createDataFrame(rows, "station_id string, ts timestamp_ntz, used_slots int, free_slots int")
    found = {(r.station_id, r.started_at): r[2:] for r in periods.full_periods(clean.repartition(7)).collect()}

    expected = {}
    for station in ("a", "b", "c", "d"):
        moments: dict = {}
        for s, at, _, free in rows:
            if s == station:
                moments[at] = moments.get(at, True) and free == 0
        order = sorted(moments)
        for is_full, run in itertools.groupby(range(len(order)), key=lambda i: moments[order[i]]):
            run = list(run)
            if is_full:
                end = order[run[-1] + 1] if run[-1] + 1 < len(order) else None
                seconds = int((end - order[run[0]]).total_seconds()) if end else None
                expected[station, order[run[0]]] = (order[run[-1]], end, len(run), seconds)
    assert found == expected


def test_collocations_need_more_than_chance(spark):
    # "new york" always together; "the x" as often as chance has it.
    counts = [("new york", 20)] + [(f"the w{i}", 10) for i in range(30)] + [(f"a w{i}", 10) for i in range(30)]
    found = text.collocations(spark.createDataFrame(counts, "term string, freq long")).collect()
    assert [r.term for r in found] == ["new york"] and found[0].strength > 10.83
