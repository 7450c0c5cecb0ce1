"""Test the generic operators against built-in Spark operations and brute-force references."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from adtally.operators import similarity
from adtally.operators.components import connected_components
from adtally.operators.joins import (
    BROADCAST_BYTES_SETTING,
    fits_broadcast,
    join_lookup,
    join_on,
    join_skewed,
    materialise_unless_small,
)
from adtally.operators.ranking import top_per_group, with_positions
from adtally.operators.similarity import close_pairs, closest_pairs
from adtally.operators.sizes import planned_bytes
from adtally.sources.workspace import materialize
from tests.support.brute_force import component_roots, edit_distance
from tests.support.compare import assert_same_rows
from tests.support.sessions import get_final_plan, session_with


def make_skewed_rows(spark, num_rows=3000):
    """Build a skewed DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN NULL ELSE id % 500 END"
    return spark.range(num_rows, numPartitions=12).selectExpr(
        "id", f"{key_expr} AS key", "id * 37 % 11 AS value"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_join_matches_unsalted_join(scaled_spark, how, match_nulls):
    left_df = make_skewed_rows(scaled_spark)
    right_df = scaled_spark.range(400).selectExpr(
        "nullif(id % 300, 7) AS key", "id AS label"
    )
    salted_df = join_skewed(left_df, right_df, ["key"], how, match_nulls=match_nulls)
    assert_same_rows(
        salted_df,
        join_on(left_df, right_df, ["key"], how, match_nulls=match_nulls).select(
            *salted_df.columns
        ),
    )


def test_salting_distributes_identical_rows_across_partitions(scaled_spark):
    duplicates_df = scaled_spark.range(2400, numPartitions=24).selectExpr(
        "id DIV 10000 AS key"
    )
    joined_df = join_skewed(
        duplicates_df,
        scaled_spark.range(3).selectExpr("id AS key", "id AS label"),
        ["key"],
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2400 and max(partition_sizes) <= 1200


def test_lookup_is_broadcast_only_when_size_is_verified(spark):
    session = session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookup_df = session.range(5_000_000).selectExpr("id % 3 AS key").distinct()
    assert not fits_broadcast(lookup_df)
    assert "Broadcast" not in get_final_plan(
        join_lookup(make_skewed_rows(session), lookup_df, ["key"], "inner")
    )
    assert "Broadcast" in get_final_plan(
        join_lookup(
            make_skewed_rows(session),
            materialise_unless_small(lookup_df),
            ["key"],
            "inner",
        )
    )


@pytest.mark.parametrize(
    ("rows", "value", "fits"),
    [
        (2_000_000, "7", False),
        (100, "array(named_struct('name', repeat('x', 50000)))", False),
        (100, "'x'", True),
    ],
)
def test_broadcast_check_uses_uncompressed_size(spark, rows, value, fits):
    session = session_with(spark, {BROADCAST_BYTES_SETTING: "200000"})
    materialized_df = materialize(
        session.range(rows, numPartitions=1).selectExpr(f"{value} AS value")
    )
    assert planned_bytes(materialized_df) < 200_000
    assert fits_broadcast(materialized_df) == fits


@pytest.mark.parametrize("group_by", [[], ["key"]])
def test_with_positions_matches_window_functions(scaled_spark, group_by):
    df = make_skewed_rows(scaled_spark)
    order_by = [F.desc("value"), "id"]
    window = Window.partitionBy(*group_by)
    expected_df = df.select(
        "id",
        F.row_number().over(window.orderBy(*order_by)),
        F.count("*").over(window),
        F.sum("value").over(window.orderBy(*order_by)),
        F.sum("value").over(window),
    )
    ranked_df = with_positions(df, group_by, order_by, summing=["value"])
    assert_same_rows(
        ranked_df.select(
            "id", "position", "group_rows", "running_value", "total_value"
        ),
        expected_df,
    )


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = top_per_group(make_skewed_rows(spark), ["key"], [F.desc("id")], 2)
    assert_same_rows(
        top_df.filter("key = 0").select("id", "place"), [(2997, 1), (2994, 2)]
    )
    assert "row_number(), 2, Partial" in get_final_plan(top_df)


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(-500, 1500), 900)
    edges = list(zip(nodes[:150], nodes[1:150]))
    edges += [(nodes[150], node) for node in nodes[150:500]] * 2
    edges += [tuple(rng.choices(nodes[500:], k=2)) for _ in range(220)]
    edges_df = spark.createDataFrame(pa.table(dict(zip("ab", zip(*edges)))))
    expected = [
        (node, root) for node, root in component_roots(edges).items() if node != root
    ]
    assert_same_rows(connected_components(edges_df, "a", "b"), expected)


def misspell(rng: random.Random, text: str, alphabet: str) -> str:
    """Return ``text`` with up to three random synthetic typos."""
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("bucket_size", [2, 64])
@pytest.mark.parametrize("edits", [1, 2])
def test_close_pairs_matches_brute_force(spark, bucket_size, edits):
    rng, alphabet = random.Random(5), "abя𐐨"
    stems = [
        "".join(rng.choices(alphabet, k=length))
        for length in (1, 2, 3, 4, 5, 6, 7, 9, 13, 25, 60)
    ]
    candidates = {misspell(rng, stem, alphabet) for stem in stems * 8}
    candidates |= {f"{'longsharedprefix' * 2}{i:02d}" for i in range(70)}
    probes = {
        misspell(rng, name, alphabet) for name in rng.sample(sorted(candidates), 70)
    }
    matches_df = close_pairs(
        spark.createDataFrame(pa.table({"probe": sorted(probes)})),
        spark.createDataFrame(pa.table({"candidate": sorted(candidates)})),
        within=[],
        bucket_size=bucket_size,
        edits=edits,
    )
    candidate_pairs = [
        (a, b) for a in probes for b in candidates if abs(len(a) - len(b)) <= 2
    ]
    expected = [
        (a, b, distance)
        for a, b in candidate_pairs
        if (distance := edit_distance(a, b)) <= edits
    ]
    assert_same_rows(matches_df.select("probe", "candidate", "distance"), expected)


def test_numbered_names_match_at_minimum_distance_with_few_materialized_rows(
    spark, monkeypatch
):
    names = [f"springsalecampaign{i:04d}" for i in range(3000)]
    misspelt = {"springsalecampaig0123": 1, "sprngsalecampagn0456": 2}
    probes_by_edits, materialized_dfs = {}, []

    def spy_close_pairs(probes_df, *args, edits):
        probes_by_edits[edits] = {row.probe for row in probes_df.collect()}
        return close_pairs(probes_df, *args, edits=edits)

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(similarity, "close_pairs", spy_close_pairs)
    monkeypatch.setattr(similarity, "materialize", spy_materialize)
    probes_df = spark.createDataFrame(pa.table({"probe": [*names[::30], *misspelt]}))
    matches_df = closest_pairs(
        probes_df, spark.createDataFrame(pa.table({"candidate": names})), within=[]
    )
    expected = [(name, name, 0) for name in names[::30]]
    expected += [
        (name, names[int(name[-4:])], distance) for name, distance in misspelt.items()
    ]
    assert_same_rows(matches_df.select("probe", "candidate", "distance"), expected)
    assert probes_by_edits == {1: set(misspelt), 2: {"sprngsalecampagn0456"}}
    assert sum(df.count() for df in materialized_dfs) < 5 * len(names)
