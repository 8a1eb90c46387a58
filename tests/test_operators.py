"""Tests for generic operators against brute-force results on skewed and edge-case synthetic data."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, groupby

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from starreel.operators.edits import find_one_edit_pairs
from starreel.operators.graphs import connected_components, page_rank
from starreel.operators.groups import find_duplicate_rows, summarize_histogram
from starreel.operators.joins import lookup
from starreel.operators.numbering import number_rows, build_rank_index
from starreel.operators.periods import build_validity_periods
from starreel.operators.substrings import find_substring_matches
from starreel.sources.scratch import materialize
from tests.support.tables import collect_rows, sorted_rows


@pytest.fixture
def rng():
    return random.Random(7)


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def word(rng, alphabet: str, max_length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "threshold", ["10m", "100k", "-1"], ids=["table", "rows", "neither"]
)
def test_lookup_matches_join_across_broadcast_thresholds(
    shuffling_spark, threshold, how
):
    spark = shuffling_spark
    df = spark.range(4000).selectExpr(
        "id", "nullif(if(id % 5 < 3, id % 5, id), 2) AS key"
    )
    lookup_df = spark.range(0, 60_000, 3).selectExpr("id AS key", "-id AS value")
    expected = sorted_rows(df.join(lookup_df, "key", how))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted_rows(lookup(df, lookup_df, "key", row_id="id", how=how)) == expected


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_distributes_hot_key_across_partitions(shuffling_spark, hot_key):
    df = shuffling_spark.range(300_000).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    lookup_df = shuffling_spark.range(300_000).selectExpr("id AS key", "-id AS value")
    assert largest_task_share(df.join(lookup_df, "key", "left")) > 1 / 3
    assert largest_task_share(lookup(df, lookup_df, "key", row_id="id")) < 1 / 6


def test_number_rows_follows_position_order_across_partitions(shuffling_spark, rng):
    positions = {-(2**63), 2**63 - 1, *range(-20, 20), *range(2**14 - 9, 2**14 + 9)}
    positions |= {
        rng.randrange(-(2**62), 2**62) >> rng.randrange(50) for _ in range(500)
    }
    df = shuffling_spark.createDataFrame([(p,) for p in positions], "position bigint")
    numbered_df = number_rows(df.repartition(5), "position", "number", after=100)
    assert sorted_rows(numbered_df, "number", "position") == list(
        enumerate(sorted(positions), 101)
    )


def test_number_rows_with_rank_index_follows_position_order(spark, rng):
    positions = {-(2**63), 2**63 - 1, *range(-70, 70), *range(2**14 - 9, 2**14 + 9)}
    positions |= {
        rng.randrange(-(2**62), 2**62) >> rng.randrange(60) for _ in range(500)
    }
    df = spark.createDataFrame(
        [(p,) for p in positions], "position bigint"
    ).repartition(5)
    rank_index = build_rank_index(df, "position")
    assert rank_index is not None
    numbered_df = number_rows(df, "position", "number", after=100, ranks=rank_index)
    assert sorted_rows(numbered_df, "number", "position") == list(
        enumerate(sorted(positions), 101)
    )


@pytest.mark.parametrize("position", ["id % 9", "nullif(id, 3)"])
def test_rank_index_is_none_for_duplicate_or_null_positions(spark, position):
    assert (
        build_rank_index(spark.range(10).selectExpr(f"{position} AS place"), "place")
        is None
    )


def test_row_numbering_is_distributed_across_partitions(shuffling_spark):
    numbered_df = number_rows(shuffling_spark.range(2_000_000), "id", "number")
    assert largest_task_share(numbered_df.filter("number = id + 1")) < 1 / 4


def test_duplicates_are_numbered_across_blocks(shuffling_spark, rng):
    positions = rng.sample(range(10**5), 300)
    rows = [(p, rng.choice(["hot", "hot", None, str(p % 40)])) for p in positions]
    key_counts, expected = Counter(), []
    for position, key in sorted(rows):
        key_counts[key] += 1
        if key_counts[key] > 1:
            expected.append((position, key, key_counts[key]))
    df = shuffling_spark.createDataFrame(rows, "position bigint, key string")
    assert sorted_rows(find_duplicate_rows(df, ["key"], "position", "copy")) == expected


def test_hot_key_duplicates_are_distributed_across_partitions(shuffling_spark):
    df = shuffling_spark.range(2_000_000).withColumn("key", expr("id div 10000000"))
    assert largest_task_share(find_duplicate_rows(df, ["key"], "id", "copy")) < 1 / 4


def test_histogram_percentiles_are_not_interpolated(spark):
    histogram_df = spark.createDataFrame(
        [("a", -1, 5), ("a", 3, 4), ("a", 9, 1), ("b", 2, 1)],
        "g string, value int, count bigint",
    )
    percentiles_df = summarize_histogram(
        histogram_df, ["g"], "value", {"p50": 50, "p90": 90, "p91": 91}
    )
    assert sorted_rows(percentiles_df) == [("a", -1, 3, 9), ("b", 2, 2, 2)]


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_substring_search_matches_brute_force(request, session, rng):
    spark = request.getfixturevalue(session)
    rows = list(
        enumerate([word(rng, "aab é星%_,", 14) for _ in range(300)] + ["", ",", None])
    )
    names = {word(rng, "aab é星%_", 6) for _ in range(300)} | {""}
    matches_df = find_substring_matches(
        spark.createDataFrame(rows, "id int, text string"),
        "id",
        "text",
        spark.createDataFrame([(name,) for name in names], "name string"),
        "name",
    )
    expected = [
        (key, n) for key, text in rows for n in names if text is not None and n in text
    ]
    assert sorted_rows(matches_df, "id", "name") == sorted(expected)


def is_one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


@pytest.mark.parametrize(
    "groups", [[0], [0, 0, 0, None, *range(40)]], ids=["one", "many"]
)
def test_one_edit_pairs_match_brute_force(shuffling_spark, rng, groups):
    texts = dict.fromkeys(
        (rng.choice(groups), word(rng, "aa🎬b", 7)) for _ in range(900)
    )
    rows = [(key, group, text) for key, (group, text) in enumerate(texts)]
    df = materialize(
        shuffling_spark.createDataFrame(rows, "id int, g int, text string")
    )
    expected = [
        (a[0], b[0])
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and is_one_edit(a[2], b[2])
    ]
    group_cols = ["g"] if len(groups) > 1 else []
    assert sorted_rows(find_one_edit_pairs(df, "id", "text", group_cols)) == expected


def expected_components(edges) -> list[tuple]:
    labels = {node: node for a, b in edges if a != b for node in (a, b)}
    while unmerged_edges := [
        (a, b) for a, b in edges if a != b and labels[a] != labels[b]
    ]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return sorted(labels.items())


def test_connected_components_of_chains_stars_and_self_loops(spark, rng):
    chain = rng.sample(range(1000, 2000), 60)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(400, 480)), (7, 7)]
    edges += [(node, node + 1) for node in range(3000, 3060)]
    edges += [(rng.randrange(100, 160), rng.randrange(100, 160)) for _ in range(40)] * 2
    edges_df = spark.createDataFrame(edges, "source bigint, target bigint")
    assert sorted_rows(connected_components(edges_df)) == expected_components(edges)


def test_page_rank_with_hub_node(shuffling_spark, rng):
    weights = {(0, leaf): rng.randint(1, 3) for leaf in range(1, 3000)}
    weights |= {(leaf, leaf + 1): 2 for leaf in range(1, 3200, 2)}
    edges = [
        (*edge, weight)
        for pair, weight in weights.items()
        for edge in (pair, pair[::-1])
    ]
    total_weights = Counter()
    for source, _, weight in edges:
        total_weights[source] += weight
    scores = dict.fromkeys(total_weights, 1.0)
    for _ in range(7):
        contributions = defaultdict(float)
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / total_weights[source]
        scores = {
            node: 0.2 + 0.8 * contribution
            for node, contribution in contributions.items()
        }

    edges_df = shuffling_spark.createDataFrame(
        edges, "source int, target int, weight bigint"
    )
    actual = collect_rows(page_rank(edges_df, 7, 0.8), "node", "total_weight", "score")
    assert {node: total for node, total, _ in actual} == total_weights
    assert {node: score for node, _, score in actual} == pytest.approx(scores)


def test_validity_periods_distribute_hot_key_burst_across_partitions(shuffling_spark):
    timestamp_expr = "timestampadd(MICROSECOND, id, TIMESTAMP_NTZ '2025-01-01') AS at"
    burst_df = shuffling_spark.range(50_000).selectExpr(
        "id", "'hot' AS key", timestamp_expr
    )
    assert (
        largest_task_share(build_validity_periods(burst_df, "key", "at", col("id")))
        < 1 / 4
    )


@pytest.mark.parametrize("slice_bits", [1, 5, 10])
def test_validity_periods_span_time_slices(
    shuffling_spark, rng, monkeypatch, slice_bits
):
    monkeypatch.setattr("starreel.operators.periods.SLICE_BITS", slice_bits)
    start = datetime(1969, 12, 31, 12)
    rows = sorted(
        (key, start + timedelta(minutes=minute), rng.choice(values))
        for key, values in {
            "flips": "ab",
            "steady": "aaaaaaaaaaaab",
            "constant": "a",
        }.items()
        for minute in rng.sample(range(1500), 150)
    )
    expected = []
    for key, history in groupby(rows, lambda row: row[0]):
        start_times = [next(run)[1] for _, run in groupby(history, lambda row: row[2])]
        intervals = zip(start_times, [*start_times[1:], None])
        expected += [
            (key, version, *interval) for version, interval in enumerate(intervals, 1)
        ]

    df = shuffling_spark.createDataFrame(
        rows, "key string, at timestamp_ntz, value string"
    )
    periods_df = build_validity_periods(df, "key", "at", col("value"))
    assert (
        sorted_rows(periods_df, "key", "version", "valid_from", "valid_to") == expected
    )
