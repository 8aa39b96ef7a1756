"""Boundary tests for the additional analyses, with hand-computed expected results."""

import pytest

from claimspark.plans import (
    changes,
    charges,
    episodes,
    feed_health,
    markets,
    readmissions,
    repairs,
    trends,
)
from claimspark.session import create_small_df
from tests.builders import (
    make_provider_change,
    claim,
    day_timestamp,
    drg,
    make_message,
    provider,
    table,
)
from tests.comparing import assert_same_rows, collect_rows


def make_claims_df(spark, columns: str, *rows: tuple):
    """Build claims C1, C2, ... from default values, overriding the space-separated ``columns``."""
    records = [
        claim(f"C{n}", **dict(zip(columns.split(), row)))
        for n, row in enumerate(rows, 1)
    ]
    return table(spark, "claims", records)


@pytest.fixture(scope="module")
def providers(spark):
    return table(spark, "providers", [provider("P1"), provider("P2")])


def test_cost_drivers_end_at_claim_reaching_80_percent_cumulative_share(spark):
    claims = make_claims_df(spark, "avg_total_payments", (0.1,), (0.7,), (0.1,), (0.1,))
    assert_same_rows(
        collect_rows(charges.provider_cost_driver_claims(claims)),
        [("C2", "P1", 1, 7.0, 70.0), ("C1", "P1", 2, 1.0, 80.0)],
    )


def test_charge_equal_to_iqr_upper_bound_is_not_an_outlier(spark):
    rows = [("on", charge) for charge in (0.1, 0.1, 0.2, 0.3, 0.6)]
    rows += [("over", charge) for charge in (0.1, 0.1, 0.2, 0.3, 0.61)]
    claims = make_claims_df(spark, "drg_code avg_covered_charges", *rows)
    outliers = charges.claim_charge_outliers(claims)
    assert collect_rows(outliers) == [
        ("C10", "P1", "over", 2023, 0.61, 0.1, 0.3, "high")
    ]


def test_year_without_claims_ends_hotspot_streak(spark, providers):
    high_rate_years = [2015, 2016, 2017, 2019, 2020]
    claims = make_claims_df(
        spark,
        "provider_id discharge_year readmitted_30day",
        *(("P1", year, 5) for year in high_rate_years),
        *(("P2", year, 1) for year in range(2015, 2022)),
        ("P1", 2021, 1),
    )
    streaks = readmissions.persistent_readmission_hotspots(claims, providers)
    assert collect_rows(streaks) == [("P1", 2015, 2017, 30, 50.0)]


def test_as_of_join_includes_change_at_same_timestamp_even_with_null_value(
    spark, providers
):
    messages = [
        make_message(1, "A", at=0.9),
        make_message(2, "B", at=1),
        make_message(3, "C", provider_id="P3"),
    ]
    provider_changes = [
        make_provider_change(1, "P1", 1, state=None),
        make_provider_change(2, "P3", 1),
    ]
    result = changes.claims_as_of_provider(
        table(spark, "claim_feed", messages),
        providers,
        table(spark, "provider_feed", provider_changes),
    )
    assert_same_rows(
        collect_rows(result.select("message_id", "state", "source")),
        [(1, "OH", "stored"), (2, None, "feed"), (3, None, "unknown")],
    )


def test_shift_to_costlier_drgs_is_attributed_to_mix_not_price(spark):
    claims = make_claims_df(
        spark,
        "drg_code discharge_year total_discharges avg_total_payments",
        ("cheap", 2022, 9, 100.0),
        ("costly", 2022, 1, 1000.0),
        ("cheap", 2023, 1, 110.0),
        ("costly", 2023, 9, 1100.0),
    )
    effects = trends.payment_growth_drivers(claims)
    assert_same_rows(
        collect_rows(effects), [(2023, 1900.0, 10010.0, 0.0, 910.0, 7200.0)]
    )
    assert_same_rows(
        collect_rows(trends.payment_price_index(claims)), [(2023, 2, 1.1, 1.1, 1.1)]
    )


def test_penalties_are_capped_and_never_negative(spark, providers):
    claims = make_claims_df(
        spark,
        "provider_id total_discharges readmitted_30day",
        ("P1", 100, 30),
        ("P2", 100, 10),
    )
    assert_same_rows(
        collect_rows(readmissions.readmission_penalties(claims, providers)),
        [("P1", 20000.0, 1, 10000.0, 3.0, 600.0), ("P2", 20000.0, 1, 0.0, 0.0, 0.0)],
    )


def test_market_concentration(spark, providers):
    claims = make_claims_df(
        spark, "provider_id total_discharges", ("P1", 20), ("P1", 10), ("P2", 10)
    )
    result = markets.state_market_concentration(claims, providers)
    assert collect_rows(result) == [("OH", "Bones", 2, 40, 75.0, 75.0**2 + 25.0**2)]


def test_single_small_cell_triggers_complementary_suppression(spark, providers):
    claims = make_claims_df(
        spark, "drg_code total_discharges", ("a", 10), ("b", 11), ("c", 12)
    )
    assert_same_rows(
        collect_rows(markets.public_state_drg_summary(claims, providers)),
        [
            ("OH", "a", None, None, None, "small"),
            ("OH", "b", None, None, None, "complement"),
            ("OH", "c", 12, 300.0, 200.0, None),
        ],
    )


def test_repairs_only_keys_that_match_reference_data_after_normalization(spark):
    claims = make_claims_df(
        spark,
        "provider_id drg_code diagnosis_category",
        (" p1\xa0", "70 ", "bones"),
        ("p2", "070", "Bones"),
        ("p3", "71", "bones"),
    )
    known_providers = table(spark, "providers", map(provider, ["P1", "P2", "p2"]))
    repaired = repairs.repair_claims(
        claims, known_providers, table(spark, "drg_catalog", [drg("070")])
    )
    columns = ("provider_id", "drg_code", "diagnosis_category", "repaired_columns")
    assert_same_rows(
        collect_rows(repaired.select(*columns)),
        [
            ("P1", "070", "Bones", "provider_id,drg_code,diagnosis_category"),
            ("p2", "070", "Bones", None),
            ("p3", "71", "bones", None),
        ],
    )


def test_repairs_leading_zeros_only_when_match_is_unambiguous(spark):
    keys = [("P77", "0470"), ("P00077", "470"), ("P8", "47"), ("P08", "4700")]
    known_providers = table(spark, "providers", map(provider, ["P0077", "P08", "P008"]))
    catalog = table(spark, "drg_catalog", [drg("470")])
    claims = make_claims_df(spark, "provider_id drg_code", *keys)
    repaired = repairs.repair_claims(claims, known_providers, catalog)
    repaired_keys = collect_rows(
        repaired.orderBy("claim_id").select("provider_id", "drg_code")
    )
    assert repaired_keys == [("P0077", "470"), ("P0077", "470"), *keys[2:]]


def test_overlapping_stays_merge_into_one_episode(spark):
    def to_dates(*days):
        return [day_timestamp(day).date() for day in days]

    stays = [(5, 1, 0, 9), (3, 1, 1, 2), (4, 1, 1, 2), (6, 1, 9, 10), (7, 1, 11, 11)]
    stays += [(8, 1, 41, 41), (9, 1, 72, 72), (1, 2, 5, 5), (2, None, 5, 5)]
    schema = "stay_id long, patient_id long, admitted_on date, discharged_on date"
    stays_df = create_small_df(
        spark, [(*stay[:2], *to_dates(*stay[2:])) for stay in stays], schema
    )
    assert sorted(collect_rows(episodes.derive_readmissions(stays_df))) == [
        (1, 2, 1, *to_dates(5, 5), None, 0),
        (3, 1, 4, *to_dates(0, 10), 1, 1),
        (7, 1, 1, *to_dates(11, 11), 30, 1),
        (8, 1, 1, *to_dates(41, 41), 31, 0),
        (9, 1, 1, *to_dates(72, 72), None, 0),
    ]


def test_sender_quality_distinguishes_redeliveries_from_resends(spark):
    original = make_message(1, "C1")
    resent = original | {"message_id": 2, "received_at": day_timestamp(1.5)}
    at_late_threshold = make_message(3, None, received_at=day_timestamp(1))
    feed = table(
        spark, "claim_feed", [original, original, original, resent, at_late_threshold]
    )
    assert collect_rows(feed_health.sender_quality(feed)) == [
        ("P1", 3, 2, 1, 1, 1, 33.33)
    ]


def test_drift_is_detected_only_in_shifted_column(spark):
    claims = table(spark, "claims", [claim(f"C{n}") for n in range(50)])
    high_charge_messages = [
        make_message(n, f"N{n}", avg_covered_charges=9000.0) for n in range(20)
    ]
    drift = feed_health.feed_drift(
        claims, table(spark, "claim_feed", high_charge_messages)
    )
    drift_by_column = {column: score for column, _, score in collect_rows(drift)}
    assert drift_by_column.pop("avg_covered_charges") > 0.25
    assert list(drift_by_column.values()) == pytest.approx([0] * 5)
