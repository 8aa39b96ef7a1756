"""End-to-end tests of registered queries on small inputs, with hand-computed expected values."""

import math

import pytest

from claimspark.registry import discover_queries
from tests.builders import (
    make_provider_change,
    claim,
    drg,
    make_message,
    provider,
    write_data_dir,
)
from tests.comparing import assert_same_rows, collect_rows

TEACHING = "Teaching Hospital"


@pytest.fixture
def check(spark, tmp_path):
    def assert_query(
        name: str, expected: list[tuple], ordered: bool = False, **tables: list[dict]
    ) -> None:
        result = discover_queries()[name](spark, write_data_dir(tmp_path, **tables))
        assert_same_rows(collect_rows(result), expected, ordered)

    return assert_query


def make_claims(columns: str, *rows: tuple) -> list[dict]:
    """Build claims C1, C2, ..., overriding the defaults for the space-separated `columns`."""
    return [
        claim(f"C{n}", **dict(zip(columns.split(), row)))
        for n, row in enumerate(rows, 1)
    ]


def make_providers(columns: str, *rows: tuple) -> list[dict]:
    """Build providers P1, P2, ..., overriding the defaults for the space-separated `columns`."""
    return [
        provider(f"P{n}", **dict(zip(columns.split(), row)))
        for n, row in enumerate(rows, 1)
    ]


def test_billed_vs_paid_panel(check):
    check(
        "panel_billed_vs_paid",
        [
            ("b", "Avg Billed", 68500.0, "$68K"),
            ("b", "Avg Medicare Paid", 1500.0, "$2K"),
            (None, "Avg Billed", 0.02, "$0K"),
            (None, "Avg Medicare Paid", 2500.01, "$3K"),
            ("a", "Avg Billed", None, None),
            ("a", "Avg Medicare Paid", 1234567.0, "$1235K"),
        ],
        ordered=True,
        claims=make_claims(
            "diagnosis_category avg_covered_charges avg_medicare_payment",
            ("a", None, 1234567.0),
            ("b", 68500.0, 1500.0),
            (None, 0.01, None),
            (None, 0.02, 2500.01),
        ),
    )


def test_provider_rates_panel(check):
    check(
        "panel_provider_rates",
        [
            ("z", 12.25, "12.2%"),
            (None, 12.35, "12.3%"),
            ("a", 0.13, "0.1%"),
            ("b", None, None),
        ],
        ordered=True,
        claims=make_claims(
            "provider_id readmitted_30day total_discharges avg_covered_charges",
            ("P1", 49, 400, 9.0),
            ("P2", 247, 2000, 5.0),
            ("P3", 1, 800, 5.0),
            ("P4", 1, 0, None),
            ("P9", 1, 1, 99.0),
        ),
        providers=make_providers(
            "provider_type", ("z",), (None,), ("a",), ("b",), ("idle",)
        ),
    )


def test_primary_key_violations(check):
    check(
        "primary_key_violations",
        [("claim_feed", "", 2), ("claim_feed", None, 1), ("provider_feed", "P1", 2)],
        claim_feed=[
            make_message(n, k, is_void=not n)
            for n, k in enumerate(["", "", None, "a", "A"])
        ],
        provider_feed=[
            make_provider_change(1, "P1", 0),
            make_provider_change(1, "P1", 0),
            make_provider_change(2, "P1 ", 0),
        ],
    )


def test_label_conflicts(check):
    check(
        "drg_label_conflicts",
        [
            ("70", "Joint", "Bones", 1, None, None, "unknown_code"),
            ("070", None, "Bones", 2, "Joint", "Bones", "description"),
            ("070", "Joint", "bones", 1, "Joint", "Bones", "category"),
            ("070", "", None, 1, "Joint", "Bones", "both"),
        ],
        claims=make_claims(
            "drg_code drg_description diagnosis_category",
            *[("070", "Joint", "Bones"), (None, "x", "y"), ("70", "Joint", "Bones")],
            *[("070", None, "Bones")] * 2,
            *[("070", "Joint", "bones"), ("070", "", None)],
        ),
        drg_catalog=[drg("070")],
    )


def test_duplicate_claim_groups(check):
    check(
        "duplicate_claim_groups",
        [
            ("C10", "C9", "P1", "470", 2023, 3, 4000.0),
            ("N1", "N2", None, "470", 2023, 2, None),
        ],
        claims=[
            *map(claim, ["C2", "C9", "C10"]),
            claim("C3", drg_description="Joint "),
            *(
                claim(key, provider_id=None, avg_total_payments=None)
                for key in ("N1", "N2")
            ),
            # Spark's hash functions skip nulls, so these two distinct rows cause a hash collision.
            claim("H1", drg_description="x", diagnosis_category=None),
            claim("H2", drg_description=None, diagnosis_category="x"),
        ],
    )


def test_column_profile(check):
    check(
        "claims_column_profile",
        [
            ("claim_id", 0, 3, 0, 2, None, None),
            ("provider_id", 1, 2, 1, 3, None, None),
            ("drg_code", 3, 0, 0, None, None, None),
            ("drg_description", 0, 1, 0, 5, None, None),
            ("diagnosis_category", 0, 1, 0, 5, None, None),
            ("total_discharges", 0, 2, None, None, -2.0, 7.0),
            ("avg_covered_charges", 3, 0, None, None, None, None),
            ("avg_total_payments", 0, 1, None, None, 200.0, 200.0),
            ("avg_medicare_payment", 0, 1, None, None, 100.0, 100.0),
            ("readmitted_30day", 0, 1, None, None, 1.0, 1.0),
            ("patient_age_group", 0, 1, 0, 5, None, None),
            ("discharge_year", 0, 1, None, None, 2023.0, 2023.0),
        ],
        claims=make_claims(
            "provider_id total_discharges drg_code avg_covered_charges",
            ("é🏥 ", 7, None, None),
            ("", 7, None, None),
            (None, -2, None, None),
        ),
    )


def test_reconciliation(check):
    check(
        "report_reconciliation",
        [
            (2023, "matched", 1, 799, 159800.0, 99.88),
            (2023, "unknown_provider", 1, 1, 200.0, 0.13),
            (2023, "no_provider", 1, None, None, None),
            (None, "matched", 2, 0, 0.0, None),
        ],
        claims=make_claims(
            "provider_id total_discharges discharge_year",
            *[("P1", 799, 2023), ("p1", 1, 2023), (None, None, 2023)],
            *[("P1", 5, None), ("P1", -5, None)],
        ),
        providers=[provider("P1")],
    )


def test_claim_rule_violations(check):
    check(
        "claim_rule_violations",
        [
            ("null", "missing_value", "P1"),
            ("zero", "no_discharges", "P1"),
            ("zero", "readmissions_out_of_range", "P1"),
            ("minus", "readmissions_out_of_range", "P1"),
            ("refund", "negative_amount", "P1"),
            ("refund", "medicare_above_total", "P1"),
        ],
        claims=[
            claim(
                "edge",
                drg_description="",
                readmitted_30day=10,
                avg_medicare_payment=200.0,
            ),
            claim("cheap", avg_covered_charges=0.0),
            claim("null", total_discharges=None),
            claim("zero", total_discharges=0),
            claim("minus", readmitted_30day=-1),
            claim("refund", avg_total_payments=-0.01),
        ],
    )


def test_change_log(check):
    check(
        "claim_change_log",
        [
            ("C1", "update", "provider_id,avg_total_payments", 0.1),
            ("C2", "delete", None, -2000.0),
            ("C4", "update", "total_discharges", -2000.0),
            ("N1", "insert", None, 2000.0),
        ],
        claims=list(map(claim, ["C1", "C2", "C3", "C4"])),
        claim_feed=[
            make_message(1, "C1", at=1, is_void=True),
            make_message(2, "C1", at=1, provider_id=None, avg_total_payments=200.01),
            make_message(3, "C2", at=1, is_void=True),
            make_message(4, "C2", at=0, total_discharges=5),
            make_message(5, "C3"),
            make_message(6, "C4", total_discharges=None),
            make_message(7, "N1"),
            make_message(8, "N2", is_void=True),
        ],
    )


def test_scorecard(check):
    check(
        "provider_scorecard",
        [
            ("P1", "OH", "a", 2, 20, 1.01, 10.0, 1, 1, 2),
            ("P2", None, "a", 1, 10, 1.01, 0.0, 1, 1, 1),
            ("P3", "OH", None, 1, 10, 1.0, 50.0, 3, 2, 1),
            ("P4", "OH", "a", 0, None, None, None, None, None, None),
        ],
        claims=make_claims(
            "provider_id avg_covered_charges readmitted_30day",
            *[
                ("P1", 1.0, 2),
                ("P1", 1.01, None),
                ("P2", 1.01, 0),
                ("P3", 1.0, 5),
                ("P9", 7.0, 0),
            ],
        ),
        providers=make_providers(
            "state provider_type", ("OH", "a"), (None, "a"), ("OH", None), ("OH", "a")
        ),
    )


def test_top_providers_per_drg(check):
    tied_ids = ["P1", "P10", "P11", "P2", "P3", "P4", "P5", "P6", "P7"]
    check(
        "top_providers_per_drg",
        [
            ("470", 1, "P12", "Mercy", "OH", 2, 300.01),
            *(
                ("470", rank, key, "Mercy", "OH", 1, 300.0)
                for rank, key in enumerate(tied_ids, 2)
            ),
            ("70", 1, "P1", "Mercy", "OH", 1, -5.0),
        ],
        claims=make_claims(
            "provider_id drg_code avg_covered_charges",
            *((f"P{n}", "470", 300.0) for n in range(1, 13)),
            *[
                ("P12", "470", 300.01),
                ("P1", "70", -5.0),
                ("P1", "70", None),
                ("P1", None, 9.0),
            ],
        ),
        providers=make_providers("", *[()] * 12),
    )


def test_cost_outliers(check):
    # One average charge of 16 and fifteen of 0 give a mean of 1 and a standard deviation of 4.
    check(
        "provider_cost_outliers",
        [
            *((f"P{n}", None, 0.0, 16, 1.0, 4.0, False) for n in range(1, 16)),
            ("P16", None, 16.0, 16, 1.0, 4.0, True),
            ("P17", "alone", 99.0, 1, 99.0, None, False),
        ],
        claims=make_claims(
            "provider_id avg_covered_charges",
            *((f"P{n}", 0.0) for n in range(1, 16)),
            *[("P16", 15.0), ("P16", 17.0), ("P17", 99.0), ("P18", None)],
        ),
        providers=make_providers(
            "provider_type", *[(None,)] * 16, ("alone",), ("alone",)
        ),
    )


def test_catalog_benchmark(check):
    check(
        "provider_catalog_benchmark",
        [("P1", 4, 125.0, 2.0, 0.8), ("P2", 5, 0.0, None, None)],
        claims=make_claims(
            "provider_id drg_code total_discharges avg_covered_charges avg_total_payments",
            *[("P1", "a", 1, 260.0, 130.0), ("P1", "b", 3, 780.0, 130.0)],
            *[
                ("P1", "b", 9, None, 1.0),
                ("P1", "b", -1, 1.0, 1.0),
                ("P2", "free", 5, 1.0, 1.0),
            ],
        ),
        providers=make_providers("provider_type", (TEACHING,), (None,)),
        drg_catalog=[
            drg("a", "x", 100, 50),
            drg("b", "x", 300, 150),
            drg("free", "x", 0, 0),
        ],
    )


def test_year_over_year(check):
    check(
        "provider_year_over_year",
        [
            ("P1", 2018, 0.0, 33.33, None, None),
            ("P1", 2019, 24.0, 66.67, None, 33.34),
            ("P1", 2020, 23.97, None, -0.13, None),
            ("P1", 2022, 3.0, 0.0, None, None),
        ],
        claims=make_claims(
            "discharge_year total_discharges avg_total_payments readmitted_30day",
            *[
                (2018, 3, 0.0, 1),
                (2019, 3, 8.0, 2),
                (2020, 3, 7.99, None),
                (2022, 3, 1.0, 0),
            ],
            (None, 3, 1.0, 1),
        ),
        providers=[provider("P1")],
    )


def test_excess_readmissions(check):
    # At a 50% readmission rate, 100 discharges give a standard deviation of 5, so 65 and 35 fall
    # exactly on the control limits.
    check(
        "provider_excess_readmissions",
        [
            ("P1", 100, 66, 50.0, 1.32, "high"),
            ("P2", 100, 65, 50.0, 1.3, "as_expected"),
            ("P3", 100, 35, 50.0, 0.7, "as_expected"),
            ("P4", 100, 34, 50.0, 0.68, "low"),
            ("P5", 7, 0, 0.0, None, "as_expected"),
        ],
        claims=make_claims(
            "provider_id total_discharges readmitted_30day patient_age_group",
            *(
                (f"P{n}", 100, count, "85+")
                for n, count in enumerate((66, 65, 35, 34), 1)
            ),
            *[("P5", 7, 0, None), ("P5", 7, 8, None), ("P9", 100, 100, "85+")],
        ),
        providers=make_providers("", *[()] * 5),
    )


def test_payment_concentration(check):
    check(
        "payment_concentration",
        [("P10", 30.0, 1, 60.0), ("P2", 30.0, 2, 120.0), ("P1", -10.0, 3, 100.0)],
        claims=make_claims(
            "provider_id avg_total_payments",
            *[
                ("P2", 1.0),
                ("P2", 2.0),
                ("P10", 3.0),
                ("P1", -1.0),
                ("P3", None),
                ("P99", 9.0),
            ],
        ),
        providers=make_providers("", *[()] * 10),
    )


def test_bed_size_performance(check):
    bed_counts = (99, 100, 299, 300, 500, 0, None)
    check(
        "bed_size_performance",
        [
            ("Specialty", "1-99", 1, 99, 20, 0.2, 300.0, 10.0),
            ("Specialty", "100-299", 2, 399, 20, 0.05, 300.0, 10.0),
            ("Specialty", "300-499", 1, 300, 10, 0.03, 300.0, 10.0),
            ("Specialty", "500+", 1, 500, 10, 0.02, 300.0, 10.0),
            ("Specialty", "unknown", 2, None, 20, None, 300.0, 10.0),
        ],
        claims=make_claims("provider_id", ("P1",), *((f"P{n}",) for n in range(1, 8))),
        providers=make_providers(
            "bed_count", *((count,) for count in (*bed_counts, 50))
        ),
    )


def test_teaching_uplift(check):
    check(
        "teaching_uplift_by_drg",
        [
            ("a", "Bones", 2, 1, 0.02, 0.01, 1.5),
            ("b", "Bones", 1, 1, 5.0, 0.0, None),
            ("c", "Bones", 0, 0, None, None, None),
        ],
        claims=make_claims(
            "provider_id drg_code avg_covered_charges",
            *[
                ("P1", "a", 0.01),
                ("P1", "a", 0.02),
                ("P2", "a", 0.01),
                ("P9", "a", 9.0),
            ],
            *[("P1", "b", 5.0), ("P2", "b", 0.0), ("P2", "c", None)],
        ),
        providers=make_providers("provider_type", (TEACHING,), (None,)),
        drg_catalog=list(map(drg, "abc")),
    )


def test_charge_spread(check):
    check(
        "drg_charge_spread",
        [
            ("a", 4, 20.0, 30.0, math.sqrt(200), 10.0, 15.0, 25.0, 37.0),
            ("b", 1, 7.0, 7.0, None, 7.0, 7.0, 7.0, 7.0),
        ],
        claims=make_claims(
            "drg_code avg_covered_charges total_discharges",
            *[("a", 10.0, 1), ("a", 10.0, 1), ("a", 20.0, 1), ("a", 40.0, 5)],
            *[("b", 7.0, 1), ("b", 0.0, 1), ("b", 9.0, 0), (None, 9.0, 1)],
        ),
    )


def test_state_year_matrix(check):
    check(
        "state_year_rate_matrix",
        [("OH", 3.13, *[None] * 5, 50.0, 10.0), (None, *[None] * 8)],
        claims=make_claims(
            "provider_id discharge_year readmitted_30day total_discharges",
            *[
                ("P1", 2018, 1, 32),
                ("P1", 2024, 1, 2),
                ("P1", None, 1, 3),
                ("P1", 2204, 1, 3),
            ],
            ("P2", 2020, 1, 0),
        ),
        providers=make_providers("state", ("OH",), (None,)),
    )


def test_age_standardized_rates(check):
    # The standard population (both states combined) has 300 "young" and 100 "old" discharges.
    check(
        "age_standardized_state_rates",
        [("OH", 200, 2, 30.0, 20.0), (None, 200, 1, 5.0, 5.0)],
        claims=make_claims(
            "provider_id patient_age_group readmitted_30day total_discharges",
            *[
                ("P1", "young", 10, 100),
                ("P1", "old", 50, 100),
                ("P2", "young", 10, 200),
            ],
            *[("P2", None, 1, 1), ("P2", "old", 2, 1), ("P9", "old", 0, 900)],
        ),
        providers=make_providers("state", ("OH",), (None,)),
    )
