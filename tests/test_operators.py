"""Tests that compare the generic operators with brute-force results, including on skewed data."""

import random
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import count, desc, spark_partition_id

from tallystar.operators import constraints
from tallystar.operators.components import connected_components
from tallystar.operators.grouping import (
    get_first_rows,
    get_first_values,
    summarise_sets,
)
from tallystar.operators.joins import merge_aggregates, lookup, measure_join_impact
from tallystar.operators.numbering import (
    PositionIndexer,
    with_running_totals,
    with_surrogate_key,
    with_blocks,
)
from tallystar.operators.ranking import top_k
from tests.helpers import physical_plan, rows
from tests.samples import make_df


def skewed(spark):
    """Return 9,000 skewed rows: one third with key 7 and another third with a null key."""
    return spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(shuffling_spark, how):
    dim_df = make_df(
        shuffling_spark,
        [(7, "a"), (7, "b"), (4, "c"), (None, "d"), (5, "e")],
        "key bigint, value string",
    )
    fact_df = skewed(shuffling_spark)
    assert rows(lookup(fact_df, dim_df, ["key"], how)) == rows(
        fact_df.join(dim_df, "key", how)
    )


def test_salted_lookup_matches_int_and_bigint_keys(shuffling_spark):
    dim_df = make_df(shuffling_spark, [(7,)], "key int")
    assert lookup(skewed(shuffling_spark), dim_df, ["key"], "inner").count() == 3001


def test_lookup_distributes_skewed_keys_across_partitions(shuffling_spark):
    dim_df = shuffling_spark.range(9000).selectExpr("id AS key", "id AS value")
    joined_df = lookup(skewed(shuffling_spark), dim_df, ["key"])
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id(), "value").collect()
    )
    assert max(partition_sizes.values()) < 9000 / 4


def test_lookup_broadcasts_small_table(spark):
    joined_df = lookup(
        skewed(spark), make_df(spark, [(7,)], "key bigint"), ["key"], "inner"
    )
    assert "BroadcastHashJoin" in physical_plan(joined_df)
    assert "hashpartitioning" not in physical_plan(joined_df)


def test_join_impact_is_computed_from_per_key_totals(spark):
    totals_df = make_df(
        spark,
        [("a", 2, 10), ("b", 3, 1), ("c", 5, 1), (None, 7, 1)],
        "key string, lines int, sales int",
    )
    dim_df = make_df(spark, [("a",), ("a",), ("b",), ("z",), (None,)], "key string")
    assert rows(
        measure_join_impact(totals_df, dim_df, ["key"], "lines", ["sales"])
    ) == [(17, 19, 2, 12, 13, 23, False)]


def test_merge_aggregates_keeps_unmatched_and_null_keys(spark):
    left_df = make_df(spark, [("a", 1), (None, 2)], "key string, x int")
    right_df = make_df(spark, [("b", 3), (None, 4)], "key string, y int")
    assert rows(merge_aggregates([left_df, right_df], ["key"])) == [
        (None, 2, 4),
        ("a", 1, None),
        ("b", None, 3),
    ]


def test_running_totals_span_range_partitions(shuffling_spark):
    values = [
        (key, random.Random(key).choice([5, 5, 5, -2, 9, 0])) for key in range(500)
    ]
    df = make_df(shuffling_spark, values, "key int, value int")
    result = with_running_totals(
        df, [desc("value"), "key"], {"place": "1", "so_far": "value"}
    )
    ordered = sorted(values, key=lambda pair: (-pair[1], pair[0]))
    totals = accumulate(value for _, value in ordered)
    assert rows(result) == sorted(
        (*pair, rank, total)
        for rank, (pair, total) in enumerate(zip(ordered, totals), 1)
    )
    assert "SinglePartition" not in physical_plan(result)


def test_surrogate_keys_use_code_point_order(shuffling_spark):
    names = ["b", "", "B", "é", "é", "￮", "\U0001f3ea"]
    keyed_df = with_surrogate_key(
        make_df(shuffling_spark, [(name,) for name in names], "name string"),
        "key",
        ["name"],
        after=10,
    )
    assert rows(keyed_df) == list(enumerate(sorted(names), 11))


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_indexer_assigns_consecutive_keys_to_sparse_positions(request, session):
    positions = [
        *range(-5000, 45_000),
        *(2**power + 1 for power in range(16, 63)),
        -(2**63),
        2**63 - 1,
    ]
    random.Random(1).shuffle(positions)
    df = with_blocks(
        make_df(
            request.getfixturevalue(session), [(pos,) for pos in positions], "at bigint"
        ),
        "at",
    )
    indexed_df = PositionIndexer(df.groupBy("block").count(), after=3).assign(
        df, "at", "key"
    )
    assert rows(indexed_df.select("key", "at")) == list(enumerate(sorted(positions), 4))
    assert indexed_df.select(spark_partition_id()).distinct().count() > 1


def test_first_rows_keep_nulls_and_first_values_ignore_nulls(spark):
    values = [(1, 9, "x", "y"), (1, 2, None, "z"), (None, 3, "n", "n")]
    df = make_df(spark, values, "key int, at int, a string, b string")
    assert rows(get_first_rows(df, ["key"], ["a", "b"], "at")) == [
        (None, "n", "n", 3),
        (1, None, "z", 2),
    ]
    assert rows(get_first_values(df, "key", ["a", "b"], "at")) == [(1, "x", "z", 2)]


def test_grouping_sets_distinguish_subtotals_from_null_values(spark):
    df = make_df(spark, [("x", None), ("x", "y"), (None, None)], "a string, b string")
    grouping_sets = {"a": ["a"], "same": ["a"], "both": ["b", "a"], "b": ["b"]}
    summary = summarise_sets(df, grouping_sets, [count("*").alias("count")])
    for name, columns in grouping_sets.items():
        assert rows(summary[name]) == rows(df.groupBy(*columns).count())


def test_top_k_applies_group_limit_before_shuffle(spark):
    top_df = top_k(
        skewed(spark).filter("key <=> 7 OR key IS NULL"),
        [desc("id")],
        2,
        "place",
        per=["key"],
    )
    assert rows(top_df) == [
        (8994, 7, 2),
        (8996, None, 2),
        (8997, 7, 1),
        (8999, None, 1),
    ]
    assert "2, Partial" in physical_plan(top_df)


def test_connected_components_handles_long_chain_and_high_degree_node(spark):
    chain = random.Random(2).sample(range(100, 400), 300)
    edges = [
        *pairwise(chain),
        *((9999, leaf) for leaf in range(1000, 1300)),
        (1, 1),
        (3, 2),
        (2, 3),
    ]
    expected = (
        {node: 100 for node in range(101, 400)}
        | {node: 1000 for node in [*range(1001, 1300), 9999]}
        | {3: 2}
    )
    assert rows(
        connected_components(make_df(spark, edges, "a bigint, b bigint"), "a", "b")
    ) == sorted(expected.items())


def test_dense_keys_are_counted_exactly(spark):
    keys = [*range(-70, 200), 63, -64, 2**40, 2**40, None]
    counts_df = constraints.check_dense_key(
        make_df(spark, [(key,) for key in keys], "key bigint"), "key"
    )
    assert rows(counts_df) == [(274, 271)]


def test_composite_keys_containing_delimiters_do_not_collide(spark):
    df = make_df(
        spark,
        [("a|b", "c"), ("a", "b|c"), ('a","b', "c"), ("a", None), ("a", None)],
        "x string, y string",
    )
    assert rows(constraints.check_unique({"key": df})) == [("key", 3, 3, 0, True)]


def test_null_foreign_keys_are_not_violations(spark):
    tables = {
        "child": skewed(spark),
        "parent": spark.range(1, 9000, 3).filter("id != 7"),
    }
    report = constraints.check_foreign_keys(
        [constraints.ForeignKey("child", "key", "parent", "id")], tables, tables
    )
    assert rows(report) == [("child", "parent", 9000, 3001, 1, False)]
