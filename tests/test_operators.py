"""Tests comparing the generic operators with brute-force Python reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import median_low
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardwatch.operators import graph
from cardwatch.operators.bloom import build_bloom_filter, probe_bloom_filter
from cardwatch.operators.graph import connected_components, nearest_sources
from cardwatch.operators.joins import lookup_join, skew_join
from cardwatch.operators.lookback import Lookback
from cardwatch.operators.median import lower_median
from cardwatch.operators.neighbours import with_neighbours
from cardwatch.operators.timelines import resolve_version_overlaps
from cardwatch.schemas import DAY, LONG, TEXT, TIME, build_schema
from cardwatch.sources.literals import create_local_df
from tests.support import parse_timestamp, to_multiset, march

EDGE_SCHEMA = build_schema(a=LONG, b=LONG, length=LONG)
few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def rows_strategy(*column_strategies):
    return st.lists(st.tuples(*column_strategies), min_size=30, max_size=80)


@few_examples
@given(rows_strategy(st.sampled_from("ab"), st.integers(0, 60)))
def test_neighbours_match_full_sort_per_key(spark, rows):
    offsets = {"second_before": -2, "before": -1, "after": 1}
    df = create_local_df(spark, rows, build_schema(key=TEXT, place=LONG))
    result_df = with_neighbours(
        df, ["key"], ["place"], F.expr("place DIV 10"), ["place"], offsets
    )

    expected = []
    for key in "ab":
        positions = dict(
            enumerate(sorted(position for row_key, position in rows if row_key == key))
        )
        expected += [
            (key, position, *[positions.get(i + offset) for offset in offsets.values()])
            for i, position in positions.items()
        ]
    assert to_multiset(
        result_df.select("key", "place", *[f"{name}.place" for name in offsets])
    ) == to_multiset(expected)


@few_examples
@given(
    rows_strategy(
        st.sampled_from("ab"),
        st.integers(-30, 30),
        st.integers(-1, 1),
        st.integers(-9, 9),
    )
)
def test_rolling_sum_and_max_match_self_join(spark, samples):
    duration = timedelta(minutes=5)
    rows = [
        (
            key,
            parse_timestamp("00:00") + timedelta(minutes=minute, microseconds=jitter),
            n,
        )
        for key, minute, jitter, n in samples
    ]
    lookback = Lookback(["key"], "time", duration, reaches=1)
    bucketed_df = lookback.spread(
        create_local_df(spark, rows, build_schema(key=TEXT, time=TIME, n=LONG))
    )
    result_df = lookback.gather(
        bucketed_df.withColumns(
            {"sum": lookback.sum("n", duration), "max": lookback.max("n")}
        )
    )

    windows = [
        [
            n
            for other_key, other_time, n in rows
            if other_key == key and time - duration <= other_time <= time
        ]
        for key, time, _ in rows
    ]
    assert to_multiset(result_df) == to_multiset(
        (*row, sum(window), max(window))
        for row, window in zip(rows, windows, strict=True)
    )


def test_lookback_rejects_aggregations_unsupported_by_its_time_buckets(spark):
    lookback = Lookback(["key"], "time", timedelta(minutes=5))
    with pytest.raises(ValueError, match="cannot look back"):
        lookback.sum("n", timedelta(minutes=6))
    with pytest.raises(ValueError, match="one reach wide"):
        lookback.max("n")


@few_examples
@given(
    rows_strategy(
        st.sampled_from("abcdef"),
        st.sampled_from(["x", "y", None]),
        st.integers(1, 20),
        st.integers(1, 20),
    )
)
def test_overlap_resolution_picks_latest_version_per_day_and_merges_equal_runs(
    spark, rows
):
    schema = build_schema(key=TEXT, state=TEXT, effective_from=DAY, effective_to=DAY)
    versions_df = create_local_df(
        spark,
        [
            (key, state, march(start_day), march(end_day))
            for key, state, start_day, end_day in rows
        ],
        schema,
    )

    intervals = []
    for key in "abcdef":
        for day in range(1, 21):
            if active_versions := [
                (start_day, state or "")
                for row_key, state, start_day, end_day in rows
                if row_key == key and start_day <= day <= end_day
            ]:
                state = max(active_versions)[1] or None
                extends_previous = (
                    intervals
                    and intervals[-1][:2] == (key, state)
                    and intervals[-1][3].day == day - 1
                )
                intervals.append(
                    (
                        key,
                        state,
                        intervals.pop()[2] if extends_previous else march(day),
                        march(day),
                    )
                )
    assert to_multiset(
        resolve_version_overlaps(versions_df, "key", ["state"])
    ) == to_multiset(intervals)


@few_examples
@given(
    rows_strategy(st.sampled_from("abcde"), st.integers(-10_000, 10_000) | st.just(7))
)
def test_lower_median_is_exact(spark, rows):
    result_df = lower_median(
        create_local_df(spark, rows, build_schema(key=TEXT, n=LONG)), ["key"], "n"
    )
    assert dict(result_df.collect()) == {
        key: median_low(n for row_key, n in rows if row_key == key) for key, _ in rows
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, how):
    keys = (
        ["hot"] * 300
        + [None] * 50
        + ["unmatched"] * 50
        + [str(number) for number in range(300)]
    )
    skewed_df = create_local_df(
        spark, [(key, n) for n, key in enumerate(keys)], build_schema(key=TEXT, n=LONG)
    )
    lookup_df = create_local_df(
        spark,
        [("hot", 1), ("hot", 2), ("7", 3), (None, 4)],
        build_schema(key=TEXT, detail=LONG),
    )
    assert to_multiset(
        lookup_join(skewed_df, lookup_df, ["key"], how, salt_by="n")
    ) == to_multiset(skewed_df.join(lookup_df, "key", how))


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="cast id"):
        skew_join(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(40_000).select(
        F.col("id").cast("string").alias("text"), (F.col("id") < 20_000).alias("stored")
    )
    probed_df = probe_bloom_filter(
        ids_df, "text", build_bloom_filter(ids_df.filter("stored"), "text"), "maybe"
    )
    positive_counts = dict(
        probed_df.groupBy("stored").agg(F.count_if("maybe")).collect()
    )
    assert positive_counts[True] == 20_000
    assert positive_counts[False] < 200
    assert (
        probe_bloom_filter(
            ids_df, "text", build_bloom_filter(ids_df.limit(0), "text"), "maybe"
        )
        .filter("maybe")
        .isEmpty()
    )


@pytest.fixture(scope="module")
def edges():
    """Return weighted edges for a long path, a star, two cycles, a self-loop, a parallel edge and a random subgraph."""
    rng = random.Random(0)
    pairs = (
        [(n, n + 1) for n in range(600)]
        + [(1000, 1001 + n) for n in range(200)]
        + [(5000, 5000), (1, 0)]
    )
    pairs += [
        (start + n, start + (n + 1) % 9) for start in (2000, 2100) for n in range(9)
    ]
    pairs += [(rng.randrange(3000, 3060), rng.randrange(3000, 3060)) for _ in range(60)]
    return [(a, b, rng.randint(1, 2)) for a, b in pairs]


def compute_expected_shortest_paths(edges, sources):
    nearest_by_node = {source: (0, source) for source in sources}
    adjacency = defaultdict(list)
    for a, b, length in edges:
        adjacency[a].append((b, length))
        adjacency[b].append((a, length))
    queue = list(sources)
    for node in queue:
        for neighbour, length in adjacency[node]:
            candidate = nearest_by_node[node][0] + length, nearest_by_node[node][1]
            if (
                neighbour not in nearest_by_node
                or candidate < nearest_by_node[neighbour]
            ):
                nearest_by_node[neighbour] = candidate
                queue.append(neighbour)
    return nearest_by_node


def test_connected_components_match_reachable_node_sets(spark, edges):
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        create_local_df(spark, edges, EDGE_SCHEMA)
    ).collect():
        nodes_by_component[component].add(node)
    expected = {
        frozenset(compute_expected_shortest_paths(edges, [a]))
        for a, b, _ in edges
        if a != b
    }
    assert Counter(map(frozenset, nodes_by_component.values())) == Counter(expected)


def test_finds_nearest_source_for_every_reachable_node(spark, edges):
    sources = [3, 41, 1005, 1009, 2004, 3001, 3002, 9999]
    result_df = nearest_sources(
        create_local_df(spark, edges, EDGE_SCHEMA),
        create_local_df(spark, zip(sources), build_schema(node=LONG)),
    )
    assert to_multiset(result_df) == to_multiset(
        (node, *nearest)
        for node, nearest in compute_expected_shortest_paths(edges, sources).items()
    )


CHAIN_EDGES = [(n, n + 1) for n in range(300)]
LONG_GRAPHS = {
    "side_branches": CHAIN_EDGES
    + [(n, 1000 + n) for n in range(300)]
    + [(1000 + n // 2, 2000 + n) for n in range(300)],
    "detours": CHAIN_EDGES
    + [(n + end, 1000 + n) for n in range(300) for end in (0, 1)],
    "fan": CHAIN_EDGES[1:] + [(0, n) for n in range(1, 301)],
}


@pytest.mark.parametrize("shape", LONG_GRAPHS)
def test_nearest_sources_converges_in_few_iterations_on_long_paths(spark, shape):
    edges = [(a, b, 1 + (a + b) % 3) for a, b in LONG_GRAPHS[shape]]

    def materialize_with_call_limit(*args, original_materialize=graph.materialize):
        assert mock_materialize.call_count <= 25
        return original_materialize(*args)

    with patch.object(
        graph, "materialize", side_effect=materialize_with_call_limit
    ) as mock_materialize:
        result_df = nearest_sources(
            create_local_df(spark, edges, EDGE_SCHEMA),
            create_local_df(spark, [(0,)], build_schema(node=LONG)),
        )
    assert to_multiset(result_df) == to_multiset(
        (node, *nearest)
        for node, nearest in compute_expected_shortest_paths(edges, [0]).items()
    )
