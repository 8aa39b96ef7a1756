"""Test physical plan properties that matter at scale but are not visible in small results."""

import re

import pytest
from claimspark.operators.joins import anti_join_on_keys
from claimspark.plans import queries
from claimspark.sources.tables import read_table, read_tables


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_report_prunes_columns_and_avoids_decimal_sums(spark, tiny_dir, plan_of):
    plan = plan_of(queries.readmissions_by_age(spark, tiny_dir))
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", schema) == [
        "total_discharges",
        "avg_total_payments",
        "readmitted_30day",
        "patient_age_group",
    ]
    (partial_sums,) = re.findall(r"Functions.*partial_sum.*", plan)
    assert "decimal" not in partial_sums


def test_claims_are_aggregated_by_provider_before_join(scattered, tiny_dir, plan_of):
    tree = plan_of(queries.state_summary(scattered, tiny_dir)).partition("\n\n")[0]
    below_join = tree.partition("Join")[2]
    assert below_join.count("HashAggregate") == 2
    assert below_join.count("Exchange") == 2


def test_providers_are_broadcast_only_below_threshold(
    spark, scattered, tiny_dir, plan_of
):
    assert "BroadcastHashJoin" in plan_of(queries.claims_flat(spark, tiny_dir))
    assert "Broadcast" not in plan_of(queries.claims_flat(scattered, tiny_dir))


def test_top_n_limit_is_applied_before_shuffle(scattered, tiny_dir, plan_of):
    assert "TakeOrderedAndProject" in plan_of(
        queries.top_cost_providers(scattered, tiny_dir)
    )
    assert "10, Partial" in plan_of(queries.top_providers_per_drg(scattered, tiny_dir))


def test_full_claim_rows_are_shuffled_only_for_duplicate_hashes(
    spark, scattered, tiny_dir, plan_of
):
    for session in (spark, scattered):
        tree = plan_of(queries.duplicate_claim_groups(session, tiny_dir))
        above_claims_scan = tree.partition("Scan parquet")[0]
        assert "BroadcastHashJoin" in above_claims_scan.rpartition("- Exchange")[2]


def test_anti_join_prefilters_stored_claims_before_shuffle(
    scattered, tiny_dir, plan_of
):
    claims, feed = read_tables(scattered, tiny_dir, "claims", "claim_feed")
    tree = plan_of(anti_join_on_keys(claims, feed, "claim_id")).partition("\n\n")[0]
    above_passthrough_scan, _, above_candidate_scan, *_ = tree.split("Scan parquet")
    assert "- Exchange" not in above_passthrough_scan
    assert "BroadcastHashJoin" in above_candidate_scan.rpartition("- Exchange")[2]


@pytest.mark.parametrize("threshold", ["-1", "32m"])
def test_anti_join_on_a_million_keys_uses_one_small_broadcast(
    spark, plan_of, threshold
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    odd_ids = anti_join_on_keys(
        session.range(2_000_000), session.range(0, 2_000_000, 2), "id"
    )
    totals = odd_ids.selectExpr("count(*)", "sum(id)")
    assert totals.collect() == [(10**6, 10**12)]
    tree = plan_of(totals).partition("== Initial Plan ==")[0]
    (broadcast_mib,) = set(
        re.findall(r"BroadcastQueryStage.*sizeInBytes=([\d.]+) MiB", tree)
    )
    assert float(broadcast_mib) < 20
    assert tree.count("BroadcastExchange") == 1
