"""Basket parsing and pair counting."""

from __future__ import annotations

import itertools

import pytest

from oracle import assert_matches_sql
from tally.operators import baskets as ops
from tally.plans import baskets as plans

# Owners and products below are made up for the test.
LINES = ["u1,A,B,C", "u2,A,A,B", "u3,C", "u4", "u5,B,C,,", "", "u1,D", "u6,X,,Y", "u6, x,X"]


def parsed(spark, lines=LINES):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "line_id bigint, line string")
    return ops.parse_baskets(df)


def brute_ordered(lines):
    out = {}
    for line in lines:
        fields = line.rstrip(",").split(",")
        items = fields[1:]
        for i, j in itertools.permutations(range(len(items)), 2):
            if items[i] != items[j]:
                key = (items[i], items[j])
                out[key] = out.get(key, 0) + 1
    return out


def brute_unordered(lines):
    sets = {}
    for line in lines:
        fields = line.rstrip(",").split(",")
        sets.setdefault(fields[0], set()).update(fields[1:])
    out = {}
    for items in sets.values():
        for a, b in itertools.combinations(sorted(items), 2):
            out[(a, b)] = out.get((a, b), 0) + 1
    return out


def test_parse(spark):
    got = {r.line_id: (r.basket_id, r.items) for r in parsed(spark).collect()}
    assert got[2] == ("u3", ["C"])
    assert got[3] == ("u4", [])
    assert got[4] == ("u5", ["B", "C"])
    assert got[5] == ("", [])
    assert got[7] == ("u6", ["X", "", "Y"])
    assert got[8] == ("u6", [" x", "X"])


def test_ordered_pairs_known_answer(spark):
    lines = ["u1,A,B,C", "u2,A,A,B", "u3,C", "u4", "u5,B,C,,"]
    got = {(r.item_a, r.item_b): r.freq for r in ops.ordered_pair_counts(parsed(spark, lines)).collect()}
    assert got == {("A", "B"): 3, ("B", "A"): 3, ("B", "C"): 2, ("C", "B"): 2, ("A", "C"): 1, ("C", "A"): 1}
    top = plans.top_pairs(ops.ordered_pair_counts(parsed(spark, lines)), 3).orderBy("pos").collect()
    assert [(r.item_a, r.item_b, r.pos) for r in top] == [("B", "A", 1), ("A", "B", 2), ("C", "B", 3)]


def test_ordered_pairs_match_brute_force(spark):
    got = {(r.item_a, r.item_b): r.freq for r in ops.ordered_pair_counts(parsed(spark)).collect()}
    assert got == brute_ordered(LINES)


def test_unordered_pairs_match_brute_force(spark):
    got = ops.unordered_pair_counts(ops.basket_owner_items(parsed(spark)))
    assert {(r.item_a, r.item_b): r.freq for r in got.collect()} == brute_unordered(LINES)


def test_unordered_is_half_of_ordered_without_repeats(spark):
    lines = ["u1,A,B,C", "u2,A,D,B", "u3,C,D"]
    ordered = {(r.item_a, r.item_b): r.freq for r in ops.ordered_pair_counts(parsed(spark, lines)).collect()}
    unordered = ops.unordered_pair_counts(ops.basket_owner_items(parsed(spark, lines)))
    assert {(r.item_a, r.item_b): r.freq for r in unordered.collect()} == {k: v for k, v in ordered.items() if k[0] < k[1]}


def test_frequent_pairs_order(spark):
    counts = spark.createDataFrame(
        [("a", "b", 2), ("a", "c", 5), ("b", "c", 2), ("c", "d", 1), ("a", "d", 2)],
        "item_a string, item_b string, freq bigint",
    )
    got = [(r.item_a, r.item_b, r.pos) for r in plans.frequent_pairs(counts).orderBy("pos").collect()]
    assert got == [("a", "c", 1), ("a", "b", 2), ("a", "d", 3), ("b", "c", 4)]


CASES = [
    (plans.basket_records, plans.BASKET_RECORDS_SQL),
    (plans.basket_pair_counts, plans.BASKET_PAIR_COUNTS_SQL),
    (plans.basket_top_pairs, plans.TOP_PAIRS_SQL),
    (plans.basket_distinct_items, plans.BASKET_DISTINCT_ITEMS_SQL),
    (plans.basket_unordered_pair_counts, plans.BASKET_UNORDERED_PAIR_COUNTS_SQL),
    (plans.basket_frequent_pairs, plans.BASKET_FREQUENT_PAIRS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, query, sql):
    base = f"{data_root}/{folder}"
    assert_matches_sql(query(spark, base), base, sql)


def test_large_baskets_are_split_into_blocks(spark):
    import random

    rng = random.Random(3)
    # A few baskets far above the block size, with repeats and an empty item.
    lines = [",".join(["big"] + [f"P{rng.randrange(40)}" for _ in range(150)] + ["", "P1"]) for _ in range(2)]
    lines += ["u9,P1,P2,P2", "u8,P3"]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "line_id bigint, line string")
    got = ops.ordered_pair_counts(ops.parse_baskets(df), key="line_id", block=16)
    assert {(r.item_a, r.item_b): r.freq for r in got.collect()} == brute_ordered(lines)
    no_key = ops.ordered_pair_counts(ops.parse_baskets(df), block=16)
    assert {(r.item_a, r.item_b): r.freq for r in no_key.collect()} == brute_ordered(lines)


def test_large_owners_are_split_into_blocks(spark):
    # One owner holds a third of the rows and far more items than a block.
    lines = [f"hot,{','.join(f'Q{j}' for j in range(i, i + 30))}" for i in range(0, 90, 3)]
    lines += [f"o{i},Q{i},Q{i + 1},Q{i * 7 % 50}" for i in range(60)]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "line_id bigint, line string")
    got = ops.unordered_pair_counts(ops.basket_owner_items(ops.parse_baskets(df)), block=8)
    assert {(r.item_a, r.item_b): r.freq for r in got.collect()} == brute_unordered(lines)


def test_pairs_are_dealt_to_tasks_by_their_number(spark):
    lines = [f"o{i},{','.join(f'Q{i * j % 40}' for j in range(1, 30))}" for i in range(60)]
    got = ops.unordered_pair_counts(ops.basket_owner_items(parsed(spark, lines)), task_pairs=500)
    made = sum(len({i for i in line.split(",")[1:]}) ** 2 / 2 for line in lines)
    assert f", {int(made // 500) + 1}), REPARTITION_BY_NUM" in got._jdf.queryExecution().executedPlan().toString()
    assert {(r.item_a, r.item_b): r.freq for r in got.collect()} == brute_unordered(lines)
