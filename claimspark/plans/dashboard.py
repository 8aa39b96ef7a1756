"""Datasets for the four dashboard charts and the four headline findings.

Each is derived from one of the standard reports, so charts, findings and reports always agree.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.functions.labels import format_label, format_measure
from claimspark.operators.ordering import row_with_max, row_with_min, sort_rows
from claimspark.operators.summaries import compare_to_mean, share_of_total


def panel_state_rates(by_state: DataFrame) -> DataFrame:
    """Compare each state's readmission rate with the mean of the state rates, lowest first."""
    rate_col = "readmission_rate_pct"
    compared = compare_to_mean(by_state.select("state", rate_col), rate_col)
    panel = compared.withColumn("label", format_measure(rate_col, "short_percent"))
    return sort_rows(panel, rate_col, ties=["state"], descending=False)


def panel_billed_vs_paid(by_diagnosis: DataFrame) -> DataFrame:
    """Unpivot mean charges and Medicare payment into two series, highest charges first."""
    series = by_diagnosis.selectExpr(
        "diagnosis_category",
        "avg_billed",
        """stack(2, 'Avg Billed', avg_billed, 'Avg Medicare Paid', avg_medicare_paid)
           AS (series, amount)""",
    )
    return (
        sort_rows(series, "avg_billed", ties=["diagnosis_category", "series"])
        .withColumn("label", format_measure("amount", "thousands"))
        .drop("avg_billed")
    )


def panel_provider_rates(by_provider_type: DataFrame) -> DataFrame:
    """Return the readmission rate of each provider type, sorted by mean charges."""
    return sort_rows(by_provider_type, "avg_charges", ties=["provider_type"]).select(
        "provider_type",
        "readmit_rate_pct",
        format_measure("readmit_rate_pct", "short_percent").alias("label"),
    )


def panel_age_distribution(by_age: DataFrame) -> DataFrame:
    """Return each age group's share of all patients, labelled with its readmission rate."""
    formatted_rate = format_measure("readmit_rate_pct", "percent")
    label = format_label("{}\n({} readmit)", F.col("patient_age_group"), formatted_rate)
    panel = share_of_total(by_age, "total_patients").select(
        "patient_age_group",
        "total_patients",
        "share_pct",
        "readmit_rate_pct",
        label.alias("label"),
    )
    return sort_rows(panel, "readmit_rate_pct", ties=["patient_age_group"])


def readmission_hotspot(by_state: DataFrame) -> DataFrame:
    """Return the state with the highest readmission rate, and the mean of the state rates."""
    rates = compare_to_mean(by_state, "readmission_rate_pct")
    return row_with_max(rates, "readmission_rate_pct", ties=["state"]).select(
        "state", "readmission_rate_pct", "mean_rate"
    )


def costliest_diagnosis(by_diagnosis: DataFrame) -> DataFrame:
    """Return the category with the highest mean charges, with its Medicare payment and cost gap."""
    return row_with_max(by_diagnosis, "avg_billed", ties=["diagnosis_category"]).select(
        "diagnosis_category", "avg_billed", "avg_medicare_paid", "avg_cost_gap"
    )


def best_provider_type(by_provider_type: DataFrame) -> DataFrame:
    """Return the provider type with the lowest readmission rate; ties go to higher charges."""
    tiebreakers = [F.desc_nulls_last("avg_charges"), "provider_type"]
    return row_with_min(by_provider_type, "readmit_rate_pct", tiebreakers).select(
        "provider_type", "readmit_rate_pct"
    )


def peak_payment_year(by_year: DataFrame) -> DataFrame:
    """Return the year with the largest total payments; ties go to the earlier year."""
    return row_with_max(by_year, "total_payments_M", ties=["discharge_year"]).select(
        "discharge_year", "total_payments_M"
    )


def build_detailed_findings(
    by_state: DataFrame,
    by_diagnosis: DataFrame,
    by_provider_type: DataFrame,
    by_year: DataFrame,
) -> dict[str, DataFrame]:
    """Return the four findings keyed by name, each with all its measures."""
    return {
        "readmission_hotspot": readmission_hotspot(by_state),
        "costliest_diagnosis": costliest_diagnosis(by_diagnosis),
        "best_provider_type": best_provider_type(by_provider_type),
        "peak_payment_year": peak_payment_year(by_year),
    }


def headline_findings(
    by_state: DataFrame,
    by_diagnosis: DataFrame,
    by_provider_type: DataFrame,
    by_year: DataFrame,
) -> DataFrame:
    """Return the four findings as rows of ``finding, subject, value, label``.

    A finding is omitted if its measure is null for every group.
    """
    findings = build_detailed_findings(
        by_state, by_diagnosis, by_provider_type, by_year
    )
    styles = ("percent", "dollars", "percent", "millions")
    return reduce(
        DataFrame.union, map(_build_headline_row, findings, findings.values(), styles)
    )


def _build_headline_row(name: str, winner: DataFrame, style: str) -> DataFrame:
    subject_col, value_col = winner.columns[:2]
    return winner.selectExpr(
        f"'{name}' AS finding",
        f"CAST({subject_col} AS STRING) AS subject",
        f"{value_col} AS value",
    ).withColumn("label", format_measure("value", style))
