"""Tests comparing the generic operators with plain Spark and brute-force reference implementations."""

import random
import statistics
from datetime import datetime, timedelta
from itertools import combinations, groupby, product
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldledger.operators import joins, sieves, similarity
from fieldledger.operators.distances import find_nearest_origin
from fieldledger.operators.graph import connected_components
from fieldledger.operators.history import build_state_periods
from fieldledger.operators.joins import find_hot_keys, spread_join, spread_many_to_many
from fieldledger.operators.lookups import decode_columns
from fieldledger.operators.ordering import flag_median_rows, with_global_position
from fieldledger.operators.packing import pack_rows, thin_out, unpack_rows
from fieldledger.operators.repeats import count_distinct_ids, mark_duplicate_ids
from fieldledger.operators.rollup import distinct_rollup, aggregate_member_flags
from fieldledger.operators.similarity import find_near_duplicate_pairs
from fieldledger.workspace import Scratch
from tests import brute_force
from tests.comparing import assert_same_rows, largest_partition_fraction


@pytest.mark.parametrize(
    "join, how",
    [
        *product([spread_join], ["inner", "left", "semi", "anti"]),
        *product([spread_many_to_many], ["inner", "left"]),
    ],
)
@pytest.mark.parametrize(
    "left_type, right_type", [("int", "int"), ("int", "bigint"), ("bigint", "int")]
)
def test_spread_join_matches_plain_join(
    spark, as_if_large, join, how, left_type, right_type
):
    left_keys = [1] * 30 + [2] * 30 + [None] * 20 + [8] * 20 + [3, 4, 5]
    right_keys = [1] * 20 + [3] * 20 + [None] * 20 + [9] * 20 + [2, 4, 4]
    left_df = spark.createDataFrame(
        list(enumerate(left_keys)), f"a int, key {left_type}"
    )
    right_df = spark.createDataFrame(
        list(enumerate(right_keys)), f"b int, key {right_type}"
    )
    joined_df = join(left_df, right_df, "key", how)
    assert joined_df.columns == left_df.join(right_df, "key", how).columns
    assert_same_rows(joined_df, left_df.join(right_df, "key", how))


@pytest.mark.parametrize("hot_key", [7, None])
def test_spread_join_distributes_identical_rows_across_partitions(
    spark, as_if_large, uncoalesced, hot_key
):
    key = F.when(F.col("id") % 2 == 1, F.col("id")).otherwise(hot_key)
    skewed_df = spark.range(0, 32_000, 1, 32).select(key.alias("id"))
    lookup_df = spark.range(32_000)
    assert largest_partition_fraction(skewed_df.join(lookup_df, "id", "left")) > 0.5
    assert (
        largest_partition_fraction(spread_join(skewed_df, lookup_df, "id", "left"))
        < 0.25
    )


def test_many_to_many_join_distributes_right_side_hot_key(
    spark, as_if_large, uncoalesced
):
    right_df = spark.range(0, 32_000, 1, 32).select(
        F.when(F.col("id") % 2 == 1, F.col("id")).otherwise(7).alias("id")
    )
    assert (
        largest_partition_fraction(
            spread_many_to_many(spark.range(32_000), right_df, "id", "left")
        )
        < 0.25
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_inaccurate_hot_key_estimate_does_not_drop_rows(spark, as_if_large, how):
    left_df = spark.range(4)
    right_df = spark.range(2, 6).withColumn("found", F.lit(True))
    proxy_df = spark.range(8)
    assert_same_rows(
        spread_join(left_df, right_df, "id", how, like=proxy_df),
        left_df.join(right_df, "id", how),
    )
    many_to_many_df = spread_many_to_many(
        left_df, right_df, "id", how, like=proxy_df, other_like=proxy_df
    )
    assert_same_rows(many_to_many_df, left_df.join(right_df, "id", how))


def test_only_hot_keys_are_collected(spark, as_if_large):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    assert list(find_hot_keys(spark.range(9000), key).values()) == [[-1]]
    assert (
        find_hot_keys(spark.range(9000), F.col("id"))
        == find_hot_keys(spark.range(0), key)
        == {}
    )


def test_hot_keys_are_cached_across_joins(spark, as_if_large):
    with mock.patch.object(joins, "find_hot_keys", wraps=find_hot_keys) as hot_keys_spy:
        for size in (3, 4):
            spread_join(spark.range(9001), spark.range(size), "id")
    assert hot_keys_spy.call_count == 1


@pytest.mark.parametrize("cells, most_passing", [(sieves.SIEVE_CELLS, 101), (1, 3000)])
def test_bitmap_filter_has_no_false_negatives(spark, monkeypatch, cells, most_passing):
    monkeypatch.setattr(sieves, "SIEVE_CELLS", cells)
    splits = sieves.split_by_bitmap_filter(spark.range(3000), spark.range(100), "id")
    passed, rejected = ({row.id for row in df.collect()} for df in splits)
    assert (
        passed >= set(range(100))
        and len(passed) <= most_passing
        and rejected == set(range(3000)) - passed
    )


def test_packing_deduplicates_rows_within_batch(spark):
    values = [(1, 5, "a"), (1, 5, "a"), (1, 6, None), (None, 5, "b"), (2, None, None)]
    df = spark.createDataFrame(values * 3, "key int, number int, text string").coalesce(
        1
    )
    packed_df = pack_rows(df, ["key"])
    assert packed_df.count() == 3
    assert_same_rows(unpack_rows(packed_df, ["number", "text"]), set(values))
    assert_same_rows(thin_out(df), set(values))


def test_count_distinct_ids_matches_builtin_count_distinct(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (1, "b"), (2, "a"), (3, None)], "id int, kind string"
    )
    counts_df = mark_duplicate_ids(df, "id").groupBy("kind").agg(count_distinct_ids())
    assert_same_rows(counts_df, df.groupBy("kind").agg(F.count_distinct("id")))


def test_decode_fans_out_on_duplicate_codes_and_keeps_unmatched_rows(spark):
    df = spark.createDataFrame(
        [("1", "1"), ("2", None), ("9", "1")], "a string, b string"
    )
    entries = [
        ("a", "1", "x"),
        ("a", "1", "y"),
        ("a", "2", None),
        ("b", "1", "z"),
        ("b", "1", "z"),
        ("b", None, "n"),
    ]
    codes_df = spark.createDataFrame(
        entries, "column_name string, code string, value string"
    )
    decoded_df = decode_columns(df, codes_df, {"a": "a_label", "b": "b_label"}).select(
        "a", "a_label", "b_label"
    )
    assert_same_rows(
        decoded_df,
        [("1", "x", "z"), ("1", "y", "z"), ("9", None, "z")] * 2 + [("2", None, None)],
    )


small_ids = st.none() | st.integers(0, 4)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    links=st.lists(st.tuples(small_ids, small_ids), max_size=30),
    members=st.lists(
        st.tuples(st.integers(0, 3), st.none() | st.booleans()), max_size=10
    ),
)
def test_distinct_rollup_matches_sql_case_and_filter_aggregates(spark, links, members):
    links = spark.createDataFrame(links, "key int, member int")
    members = spark.createDataFrame(members, "id int, young boolean")
    flags_df = aggregate_member_flags(
        members,
        F.col("id").alias("member"),
        {"everyone": F.lit(True), "youth": F.col("young")},
    )
    counts = distinct_rollup(links, ["key"], "member", flags_df).collect()
    for youth_expr in (
        "count(DISTINCT CASE WHEN young THEN id END)",
        "count(DISTINCT id) FILTER (WHERE young)",
    ):
        joined_df = links.join(members, links.member == members.id, "left")
        assert_same_rows(
            counts,
            joined_df.groupBy("key").agg(F.count_distinct("id"), F.expr(youth_expr)),
        )


def test_global_positions_are_consecutive_and_ties_span_partitions(spark, uncoalesced):
    key = F.when(F.col("id") % 2 == 0, 5).when(F.col("id") % 7 != 0, F.col("id") % 11)
    numbered_df = with_global_position(
        spark.range(0, 4000, 1, 16).select(key.alias("key")),
        [F.desc_nulls_first("key")],
        "place",
    )
    keys, positions = zip(*numbered_df.orderBy("place").collect())
    assert list(positions) == list(range(4000))
    assert list(keys) == sorted(
        keys, key=lambda value: (value is not None, -(value or 0))
    )
    assert largest_partition_fraction(numbered_df) < 0.25


def test_flagged_median_rows_average_to_exact_median(spark, uncoalesced):
    rng = random.Random(1)
    sizes = {"a": 1, "b": 2, "c": 301, None: 40}
    groups = {
        name: [rng.randint(0, 30) for _ in range(size)] for name, size in sizes.items()
    }
    df = spark.createDataFrame(
        [(name, value) for name in groups for value in groups[name]],
        "name string, value int",
    )
    medians_df = (
        flag_median_rows(df, ["name"], "value", "middle")
        .filter("middle")
        .groupBy("name")
        .avg("value")
    )
    assert dict(medians_df.collect()) == {
        name: statistics.median(values) for name, values in groups.items()
    }


def test_state_periods_span_hour_boundaries(spark):
    rng, rows, expected = random.Random(2), [], []
    for key, stay_probability in enumerate([0.3, 0.8, 0.97, 1.0]):
        state, observations = None, []
        for minute in sorted(rng.sample(range(1500), 150)):
            state = (
                state
                if rng.random() < stay_probability
                else rng.choice([None, "a", "b"])
            )
            observations.append(
                (key, datetime(2024, 3, 9, 12) + timedelta(minutes=minute), state)
            )
        starts = [next(run) for _, run in groupby(observations, key=lambda row: row[2])]
        ends = [start[1] for start in starts[1:]] + [None]
        expected += [
            (key, n, start[2], start[1], end)
            for n, (start, end) in enumerate(zip(starts, ends), start=1)
        ]
        rows += observations
    rng.shuffle(rows)
    observations_df = spark.createDataFrame(
        rows, "key int, seen timestamp_ntz, tag string"
    )
    assert_same_rows(
        build_state_periods(observations_df, "key", "seen", ["tag"]), expected
    )


def make_edge_case_links(chain_length: int) -> list[tuple[int, int | None]]:
    """Build (node, hub) links for a shuffled chain, a large hub, random clusters, a single-node hub and a null hub."""
    rng = random.Random(3)
    chain = rng.sample(range(1000, 2000), chain_length)
    return [
        *(
            (node, hub)
            for position, node in enumerate(chain)
            for hub in (position, position + 1)
        ),
        *((node, 5000) for node in range(-50, 0)),
        *((rng.randrange(100), rng.randrange(6000, 6080)) for _ in range(130)),
        (500, 7000),
        (500, 7000),
        (501, None),
    ]


@pytest.mark.parametrize("in_many_tasks", [False, True])
def test_connected_components_with_long_chains_and_large_hubs(
    spark, request, in_many_tasks
):
    if in_many_tasks:
        request.getfixturevalue("uncoalesced")
    links = make_edge_case_links(300)
    adjacency = brute_force.build_adjacency(links)
    reachable = {
        node: brute_force.distances_from(node, adjacency) for node in list(adjacency)
    }
    expected = [
        (node, min(nodes), len(nodes))
        for node, nodes in reachable.items()
        if len(nodes) > 1
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(links, "n long, h long"), "n", "h"),
        expected,
    )


def test_nearest_origin_matches_brute_force_including_ties(spark):
    links = make_edge_case_links(15)
    origins = [links[0][0], links[28][0], -7, -3, -3, 1, 2, 3, 501]
    routes_df = find_nearest_origin(
        spark.createDataFrame(links, "n long, h long"),
        "n",
        "h",
        spark.createDataFrame(origins, "long").toDF("n"),
    )
    expected = brute_force.find_nearest_origins(
        origins, brute_force.build_adjacency(links)
    )
    assert_same_rows(routes_df, [(node, *route) for node, route in expected.items()])


def test_nearest_origin_with_cycles_and_chains_of_unequal_length(spark):
    rng, links = random.Random(5), []
    chains = [
        (rng.randrange(6), rng.randrange(6), rng.randint(0, 7)) for _ in range(12)
    ]
    chains += [(7, 7, 5), (8, 8, 4)]
    for chain_id, (start, end, num_inner_hubs) in enumerate(chains, start=1):
        hubs = [start, *range(100 * chain_id, 100 * chain_id + num_inner_hubs), end]
        links += [
            (100 * chain_id + n, hub)
            for n in range(num_inner_hubs + 1)
            for hub in hubs[n : n + 2]
        ]
    origins = [100, 500, 1400]
    routes_df = find_nearest_origin(
        spark.createDataFrame(links, "n long, h long"),
        "n",
        "h",
        spark.createDataFrame(origins, "long").toDF("n"),
    )
    expected = brute_force.find_nearest_origins(
        origins, brute_force.build_adjacency(links)
    )
    assert_same_rows(routes_df, [(node, *route) for node, route in expected.items()])


def test_nearest_origin_traverses_long_chain_in_few_iterations(spark):
    links_df = spark.range(5000).select(
        "id", F.explode(F.array("id", F.col("id") + 1)).alias("hub")
    )
    with mock.patch.object(
        Scratch, "copy", autospec=True, side_effect=Scratch.copy
    ) as copy_spy:
        assert_same_rows(
            find_nearest_origin(links_df, "id", "hub", spark.range(1)),
            [(n, n, 0) for n in range(5000)],
        )
    plans = [
        call.args[1]._jdf.queryExecution().analyzed().toString()
        for call in copy_spy.mock_calls
    ]
    assert 13 < len(plans) < 25 and not any(
        "Repartition 1" in plan or "Arrow" in plan for plan in plans
    )


@pytest.mark.parametrize("crowded_from", [0, 12, 10_000])
def test_near_duplicate_pairs_match_brute_force(spark, monkeypatch, crowded_from):
    monkeypatch.setattr(similarity, "CROWDED_BLOCK", crowded_from)
    rng, alphabet = random.Random(4), "abé😀 "

    def add_typos(text: str) -> str:
        for _ in range(rng.randint(0, 3)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", *alphabet])
                + text[position + rng.randint(0, 1) :]
            )
        return text

    lengths = [
        0,
        1,
        2,
        3,
        4,
        7,
        12,
        *range(similarity.SHORT_TEXT - 1, similarity.SHORT_TEXT + 4),
        60,
    ]
    texts = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    records = [
        (rng.randrange(400), rng.choice("xxxy"), add_typos(text))
        for text in texts
        for _ in range(16)
    ]
    expected = {}
    for (a, block_a, text_a), (b, block_b, text_b) in combinations(sorted(records), 2):
        if a != b and block_a == block_b and abs(len(text_a) - len(text_b)) <= 2:
            expected[a, b] = min(
                brute_force.edit_distance(text_a, text_b), expected.get((a, b), 9)
            )
    pairs_df = find_near_duplicate_pairs(
        spark.createDataFrame(records, "id long, block string, text string")
    )
    assert_same_rows(
        pairs_df,
        [(*pair, distance) for pair, distance in expected.items() if distance <= 2],
    )


def test_near_duplicate_search_scales_to_names_with_long_common_prefix(spark):
    suffix = F.translate(
        F.substring(F.sha2((F.col("id") % 5_990).cast("string"), 256), 1, 12),
        "0123456789",
        "ghijklmnop",
    )
    name = F.concat_ws(
        "",
        F.lit("one very long family name that everyone has "),
        suffix,
        F.when(F.col("id") < 10, "s"),
    )
    records_df = spark.range(6_000).select(
        "id", F.lit("village").alias("block"), name.alias("text")
    )
    assert_same_rows(
        find_near_duplicate_pairs(records_df), [(n, n + 5_990, 1) for n in range(10)]
    )
