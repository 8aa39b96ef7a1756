"""Test the standard reports against hand-computed results for eight claims."""

import pytest
from claimspark.operators.totals import aggregate_totals
from claimspark.plans import dashboard, reports
from claimspark.schemas import CLAIMS, PROVIDERS
from claimspark.session import create_small_df
from tests.builders import claim, provider, table
from tests.comparing import collect_rows


@pytest.fixture(scope="module")
def providers(spark):
    rows = [
        ("P1", "One", "OH", "Teaching Hospital", 500),
        ("P2", "Two", "OH", "Specialty", 120),
        ("P3", "Three", "MA", "Critical Access", 50),
        ("P4", "Without Claims", "TX", "Specialty", 300),
        ("P5", "Five", "NY", "General", 800),
        ("P6", "Six", "CA", "General", 250),
    ]
    return create_small_df(spark, rows, PROVIDERS)


@pytest.fixture(scope="module")
def claims(spark):
    """Return claims that cover rounding, null and join edge cases.

    C1 produces half-cent averages, C4 has a null payment and a 3.125% readmission rate, C6 has
    zero discharges, and C7 has no matching provider.
    """
    rows = [
        (
            "C1",
            "P1",
            "247",
            "",
            "Heart",
            100,
            110000.01,
            88000.0,
            70000.0,
            25,
            "85+",
            2021,
        ),
        (
            "C2",
            "P1",
            "470",
            "",
            "Bones",
            10,
            20000.0,
            15000.0,
            12000.0,
            1,
            "65-74",
            2022,
        ),
        (
            "C3",
            "P2",
            "291",
            "",
            "Heart",
            50,
            35000.0,
            28000.0,
            22000.0,
            6,
            "75-84",
            2022,
        ),
        ("C4", "P3", "470", "", "Bones", 32, 15000.0, 12000.0, None, 1, "65-74", 2023),
        (
            "C5",
            "P3",
            "871",
            "",
            "Sepsis",
            168,
            45000.0,
            38000.0,
            30000.0,
            39,
            "85+",
            2023,
        ),
        (
            "C6",
            "P5",
            "682",
            "",
            "Renal",
            0,
            32000.0,
            25000.0,
            20000.0,
            0,
            "75-84",
            2021,
        ),
        (
            "C7",
            "P9",
            "871",
            "",
            "Sepsis",
            40,
            50000.0,
            40000.0,
            32000.0,
            4,
            "75-84",
            2021,
        ),
        (
            "C8",
            "P6",
            "193",
            "",
            "Lung",
            300,
            28000.0,
            22000.0,
            18000.0,
            20,
            "65-74",
            2022,
        ),
    ]
    return create_small_df(spark, rows, CLAIMS)


def test_state_reports(claims, providers):
    assert collect_rows(reports.readmissions_by_state(claims, providers)) == [
        ("MA", 2, 200, 40, 20.0, 25000.0),
        ("OH", 3, 160, 32, 20.0, 43666.67),
        ("CA", 1, 300, 20, 6.67, 22000.0),
        ("NY", 1, 0, 0, None, 25000.0),
    ]
    ohio = collect_rows(reports.state_summary(claims, providers))[1]
    assert ohio == ("OH", 3, 160, 32, 20.0, 55000.0, 34666.67, 43666.67)


def test_cost_by_diagnosis(claims):
    assert collect_rows(reports.cost_by_diagnosis(claims)) == [
        ("Heart", 150, 72500.01, 46000.0, 26500.01, 20.67),
        ("Sepsis", 208, 47500.0, 31000.0, 16500.0, 20.67),
        ("Renal", 0, 32000.0, 20000.0, 12000.0, None),
        ("Lung", 300, 28000.0, 18000.0, 10000.0, 6.67),
        ("Bones", 42, 17500.0, 12000.0, 5500.0, 4.76),
    ]


def test_provider_type_performance(claims, providers):
    assert collect_rows(reports.provider_type_performance(claims, providers)) == [
        ("Teaching Hospital", 1, 110, 65000.01, 41000.0, 23.64),
        ("Specialty", 1, 50, 35000.0, 22000.0, 12.0),
        ("Critical Access", 1, 200, 30000.0, 30000.0, 20.0),
        ("General", 2, 300, 30000.0, 19000.0, 6.67),
    ]


def test_readmissions_by_age(claims):
    assert collect_rows(reports.readmissions_by_age(claims)) == [
        ("85+", 268, 64, 23.88, 63000.0),
        ("75-84", 90, 10, 11.11, 31000.0),
        ("65-74", 342, 22, 6.43, 16333.33),
    ]


def test_yearly_trends_match_for_raw_and_preaggregated_claims(claims):
    expected = [
        (2021, 140, 10.4, 40666.67, 20.71),
        (2022, 360, 8.15, 17333.33, 7.5),
        (2023, 200, 6.77, 30000.0, 20.0),
    ]
    assert collect_rows(reports.yearly_trends(claims)) == expected
    preaggregated = aggregate_totals(claims, "discharge_year", "provider_id")
    assert collect_rows(reports.yearly_trends(preaggregated)) == expected


def test_claims_flat(claims, providers):
    flat = reports.claims_flat(claims, providers)
    assert collect_rows(
        flat.select("claim_id", "cost_gap", "readmission_rate_pct")
    ) == [
        ("C1", 40000.01, 25.0),
        ("C2", 8000.0, 10.0),
        ("C3", 13000.0, 12.0),
        ("C4", None, 3.13),
        ("C5", 15000.0, 23.21),
        ("C6", 12000.0, None),
        ("C8", 10000.0, 6.67),
    ]


def test_top_cost_providers_returns_ten_rows_despite_ties(spark):
    ids = [f"P{i:02d}" for i in range(12)]
    top = reports.top_cost_providers(
        table(
            spark,
            "claims",
            [claim(f"C{provider_id}", provider_id=provider_id) for provider_id in ids],
        ),
        table(spark, "providers", map(provider, reversed(ids))),
    )
    assert [row[0] for row in collect_rows(top)] == ids[:10]


def test_age_panel(claims):
    assert collect_rows(
        dashboard.panel_age_distribution(reports.readmissions_by_age(claims))
    ) == [
        ("85+", 268, 38.3, 23.88, "85+\n(23.88% readmit)"),
        ("75-84", 90, 12.9, 11.11, "75-84\n(11.11% readmit)"),
        ("65-74", 342, 48.9, 6.43, "65-74\n(6.43% readmit)"),
    ]


def test_headline_findings(claims, providers):
    findings = dashboard.headline_findings(
        reports.readmissions_by_state(claims, providers),
        reports.cost_by_diagnosis(claims),
        reports.provider_type_performance(claims, providers),
        reports.yearly_trends(claims),
    )
    assert collect_rows(findings) == [
        ("readmission_hotspot", "MA", 20.0, "20.0%"),
        ("costliest_diagnosis", "Heart", 72500.01, "$72,500"),
        ("best_provider_type", "General", 6.67, "6.67%"),
        ("peak_payment_year", "2021", 10.4, "$10.4M"),
    ]


def test_findings_break_ties_deterministically(spark):
    tied_claims = table(
        spark,
        "claims",
        [
            claim("C1", discharge_year=2022),
            claim(
                "C2", discharge_year=999, provider_id="P2", avg_covered_charges=900.0
            ),
        ],
    )
    providers_df = table(
        spark, "providers", [provider("P1"), provider("P2", provider_type="Teaching")]
    )
    best = dashboard.best_provider_type(
        reports.provider_type_performance(tied_claims, providers_df)
    )
    assert collect_rows(best) == [("Teaching", 10.0)]
    assert collect_rows(
        dashboard.peak_payment_year(reports.yearly_trends(tied_claims))
    ) == [(999, 0.0)]


@pytest.mark.parametrize("bill", [1e17, -1e17, 2.0**70])
def test_reports_handle_charges_that_overflow_int64_cents(spark, providers, bill):
    rows = [
        claim("C1", avg_covered_charges=bill),
        claim("C2", diagnosis_category="Lung"),
    ]
    claims = table(spark, "claims", rows)
    report = reports.cost_by_diagnosis(claims).orderBy("diagnosis_category")
    overflow_row, normal_row = collect_rows(report.select("avg_billed", "avg_cost_gap"))
    assert overflow_row == pytest.approx(
        (bill, bill - 100), rel=1e-15
    ) and normal_row == (300.0, 200.0)
    gaps = [
        gap
        for (gap,) in collect_rows(
            reports.claims_flat(claims, providers).select("cost_gap")
        )
    ]
    assert gaps == pytest.approx([bill - 100, 200.0], rel=1e-15)
