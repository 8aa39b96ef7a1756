"""Test the skew-safe operators against plain Spark or Python on heavily skewed data."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimspark.operators import running
from claimspark.operators.grouping import find_frequent_keys
from claimspark.operators.joins import fits_broadcast, join_dimension
from claimspark.operators.quantiles import exact_quantiles
from claimspark.operators.ranks import RankSpec, with_ranks
from claimspark.operators.sampling import stratified_sample
from claimspark.operators.skew import HotKeys
from tests.comparing import assert_same_rows, collect_rows


def make_skewed_df(spark, num_rows):
    """Build a DataFrame with key 0 in half the rows, null in a sixth and small keys in the rest."""
    return spark.range(num_rows).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 != 0 THEN id % 97 END AS key",
        "pmod(xxhash64(id), 1000) * 997 - 300000 AS value",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(scattered, how):
    facts = make_skewed_df(scattered, 60_000)
    dimension = scattered.range(50).selectExpr("id AS key", "id * 2 AS attribute")
    salted = join_dimension(facts, dimension, ["key"], how, spread_by="id")
    assert Counter(collect_rows(salted)) == Counter(
        collect_rows(facts.join(dimension, "key", how))
    )


@pytest.mark.parametrize("key", [0, None])
def test_salted_join_spreads_hot_key_across_partitions(scattered, key):
    dimension = scattered.range(50).selectExpr("nullif(id, 1) AS key")
    facts = make_skewed_df(scattered, 90_000)
    joined = join_dimension(facts, dimension, ["key"], spread_by="id", match_nulls=True)
    rows = collect_rows(joined.select("key", F.spark_partition_id()))
    partition_counts = Counter(
        partition_id for row_key, partition_id in rows if row_key == key
    )
    assert partition_counts.total() == facts.filter(facts.key.eqNullSafe(key)).count()
    assert max(partition_counts.values()) < partition_counts.total() / 2


@pytest.mark.parametrize("planning", ["spark", "scattered"])
def test_join_rejects_mismatched_key_types(request, planning):
    session = request.getfixturevalue(planning)
    dimension = session.range(5).selectExpr("int(id) AS key")
    with pytest.raises(TypeError, match="same types"):
        join_dimension(make_skewed_df(session, 10), dimension, ["key"], spread_by="id")


def test_fits_broadcast_accepts_only_small_tables(spark):
    assert fits_broadcast(spark.range(100))
    assert not fits_broadcast(spark.range(10**9))


def test_only_hot_keys_are_salted_and_bucket_count_grows_with_key_size(scattered):
    df = make_skewed_df(scattered, 90_000)
    bucket_counts = dict(
        collect_rows(df.selectExpr("key", HotKeys.of(df, ["key"]).pieces).distinct())
    )
    assert bucket_counts.pop(0) > bucket_counts.pop(None) > 1
    assert set(bucket_counts.values()) == {1}
    assert not HotKeys.of(scattered.range(90_000), ["id"])


@pytest.mark.parametrize(
    "groups, only_hot", [([], False), (["key"], False), (["key"], True)]
)
def test_window_columns_match_native_window_functions(scattered, groups, only_hot):
    df = make_skewed_df(scattered, 24_000).selectExpr(
        "*", "IF(id % 9000 = 2, id, NULL) AS rare"
    )
    actual = running.with_window_columns(
        df,
        HotKeys.of(df, groups) if only_hot else groups,
        [F.desc("value"), "id"],
        place=running.row_number(),
        so_far=running.running_sum("value"),
        total=running.group_sum("value"),
        before=running.lag_value("id"),
        after=running.lead_value("id"),
        last_rare=running.forward_fill("rare"),
    )
    partition_clause = "PARTITION BY key" if groups else ""
    over_clause = f"OVER ({partition_clause} ORDER BY value DESC, id)"
    expected = df.selectExpr(
        "*",
        f"row_number() {over_clause}",
        f"sum(value) {over_clause}",
        f"sum(value) OVER ({partition_clause})",
        f"lag(id) {over_clause}",
        f"lead(id) {over_clause}",
        f"last(rare, true) {over_clause}",
    )
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def test_row_numbers_are_correct_after_shuffle_output_loss(scattered):
    numbered = running.with_window_columns(
        scattered.range(5000), [], ["id"], place=running.row_number()
    )
    numbered.collect()
    # Simulate executor loss by unregistering its map outputs, as Spark does.
    spark_env = scattered._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(numbered.collect()) == [(i, i + 1) for i in range(5000)]


def test_ranks_handle_ties_and_skip_nulls(scattered):
    df = make_skewed_df(scattered, 2000).selectExpr(
        "id", "key", "nullif(value % 40, 3) AS score"
    )
    ranked = with_ranks(
        df,
        "id",
        overall=RankSpec("score", descending=True),
        in_key=RankSpec("score", within="key"),
    )
    expected = df.selectExpr(
        "*",
        "IF(score IS NULL, NULL, rank() OVER (ORDER BY score DESC))",
        "IF(score IS NULL, NULL, rank() OVER (PARTITION BY key ORDER BY score NULLS LAST))",
    )
    assert_same_rows(collect_rows(ranked), collect_rows(expected))


@pytest.mark.parametrize("session", ["spark", "scattered"])
def test_exact_quantiles_match_numpy(request, session):
    df = make_skewed_df(request.getfixturevalue(session), 700)
    df = df.withColumn("value", F.expr("IF(id % 11 = 0, NULL, value)"))
    probabilities = {"least": 0, "third": 0.33, "median": 0.5, "most": 1}
    rows = collect_rows(df.dropna(subset="value"))
    quantiles = collect_rows(exact_quantiles(df, ["key"], "value", probabilities))
    assert {row[0] for row in quantiles} == {row[1] for row in rows}
    for key, *actual in quantiles:
        values = [value for _, row_key, value in rows if row_key == key]
        assert actual == pytest.approx(
            np.quantile(values, list(probabilities.values()))
        )


def test_frequent_keys_are_exact_at_the_threshold(spark):
    df = spark.range(10_000).selectExpr(
        "CASE WHEN id < 100 THEN -1 WHEN id < 199 THEN -2 WHEN id >= 500 THEN id END AS key"
    )
    actual = find_frequent_keys(df, ["key"], 0.01).select("key", "count", "total")
    assert_same_rows(collect_rows(actual), [(-1, 100, 10_000), (None, 301, 10_000)])


def test_stratified_sample_has_exact_sizes_regardless_of_partitioning(spark, scattered):
    df = make_skewed_df(spark, 200_001)
    sizes = dict(collect_rows(df.groupBy("key").count()))
    sample = collect_rows(stratified_sample(df, ["key"], "id", one_in=100, seed=1))

    assert Counter(row[1] for row in sample) == {
        k: math.ceil(n / 100) for k, n in sizes.items()
    }
    assert len({row[0] for row in sample}) == len(sample)
    assert all(
        weight == sizes[k] / math.ceil(sizes[k] / 100) for _, k, _, weight in sample
    )
    standard_error = 200_001 / math.sqrt(12 * len(sample))
    assert abs(np.mean([row[0] for row in sample]) - 100_000) < 5 * standard_error

    repartitioned = make_skewed_df(scattered, 200_001).repartition(7)
    assert_same_rows(
        collect_rows(stratified_sample(repartitioned, ["key"], "id", 100, seed=1)),
        sample,
    )
