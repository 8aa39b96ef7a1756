"""The standard reports.

String keys are grouped without normalization, and null forms its own group. Zero and negative
values are included as is. Reports that join providers exclude claims whose provider is null or
unknown, so their totals can be lower; ``quality.report_reconciliation`` accounts for the gap.

In every summary, ``claims`` may also be totals pre-aggregated at a finer grain (see
``operators.totals``).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.operators.columns import add_cost_gap, add_readmission_rate
from claimspark.operators.joins import fits_broadcast, join_providers
from claimspark.operators.ordering import sort_rows, top_k
from claimspark.operators.totals import (
    measure_column,
    provider_totals,
    build_total_aggregates,
    aggregate_totals,
    aggregate_totals_by_attribute,
)

FLAT_COLUMNS = (
    "claim_id",
    "drg_code",
    "drg_description",
    "diagnosis_category",
    "total_discharges",
    "avg_covered_charges",
    "avg_total_payments",
    "avg_medicare_payment",
    "cost_gap",
    "readmission_rate_pct",
    "readmitted_30day",
    "patient_age_group",
    "discharge_year",
    "provider_id",
    "provider_name",
    "state",
    "provider_type",
    "bed_count",
)


def readmissions_by_state(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Return volume, 30-day readmission rate and mean payment per state, highest rate first."""
    return state_readmissions(aggregate_totals_by_attribute(claims, providers, "state"))


def state_readmissions(state_totals: DataFrame) -> DataFrame:
    """Build the ``readmissions_by_state`` report from totals already aggregated by state."""
    report = state_totals.select(
        "state",
        measure_column("total_claims"),
        measure_column("total_patients"),
        measure_column("total_readmissions"),
        measure_column("readmit_rate_pct", "readmission_rate_pct"),
        measure_column("avg_payment"),
    )
    return sort_rows(report, "readmission_rate_pct", ties=["state"])


def state_summary(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Build the state table for BI tools: ``readmissions_by_state`` with all three mean amounts."""
    report = aggregate_totals_by_attribute(claims, providers, "state").select(
        "state",
        measure_column("total_claims"),
        measure_column("total_patients"),
        measure_column("total_readmissions"),
        measure_column("readmit_rate_pct", "readmission_rate_pct"),
        measure_column("avg_billed"),
        measure_column("avg_medicare_paid"),
        measure_column("avg_payment", "avg_total_payment"),
    )
    return sort_rows(report, "readmission_rate_pct", ties=["state"])


def cost_by_diagnosis(claims: DataFrame) -> DataFrame:
    """Return mean amounts, cost gap and readmission rate per category, highest charges first."""
    report = aggregate_totals(claims, "diagnosis_category").select(
        "diagnosis_category",
        measure_column("total_patients"),
        measure_column("avg_billed"),
        measure_column("avg_medicare_paid"),
        measure_column("avg_cost_gap"),
        measure_column("readmit_rate_pct"),
    )
    return sort_rows(report, "avg_billed", ties=["diagnosis_category"])


def provider_type_performance(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Return active provider count, volume, amounts and rate per type, highest charges first."""
    totals = provider_totals(claims, providers)
    report = (
        totals.groupBy("provider_type")
        .agg(F.count("*").alias("num_providers"), *build_total_aggregates(totals))
        .select(
            "provider_type",
            "num_providers",
            measure_column("total_patients"),
            measure_column("avg_billed", "avg_charges"),
            measure_column("avg_medicare_paid", "avg_medicare"),
            measure_column("readmit_rate_pct"),
        )
    )
    return sort_rows(report, "avg_charges", ties=["provider_type"])


def readmissions_by_age(claims: DataFrame) -> DataFrame:
    """Return volume, readmissions, rate and mean payment per age group, highest rate first."""
    report = aggregate_totals(claims, "patient_age_group").select(
        "patient_age_group",
        measure_column("total_patients"),
        measure_column("total_readmissions", "readmissions"),
        measure_column("readmit_rate_pct"),
        measure_column("avg_payment"),
    )
    return sort_rows(report, "readmit_rate_pct", ties=["patient_age_group"])


def yearly_trends(claims: DataFrame) -> DataFrame:
    """Return volume, payments in millions, mean Medicare payment and rate, ordered by year."""
    report = aggregate_totals(claims, "discharge_year").select(
        "discharge_year",
        measure_column("total_patients"),
        measure_column("total_payments_M"),
        measure_column("avg_medicare_paid", "avg_medicare_payment"),
        measure_column("readmit_rate_pct"),
    )
    return report.orderBy("discharge_year")


def top_cost_providers(
    claims: DataFrame, providers: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` providers with the highest mean charges, regardless of volume."""
    report = provider_totals(claims, providers).select(
        "provider_id",
        "provider_name",
        "state",
        "provider_type",
        measure_column("total_claims"),
        measure_column("total_patients"),
        measure_column("avg_billed"),
        measure_column("readmit_rate_pct"),
    )
    return top_k(report, "avg_billed", k, ties=["provider_id"])


def claims_flat(
    claims: DataFrame, providers: DataFrame, ordered: bool = True
) -> DataFrame:
    """Build the main BI table: each claim with its provider, cost gap and readmission rate.

    Ordering by ``claim_id`` adds a full shuffle; pass ``ordered=False`` if the consumer does not
    need sorted output.
    """
    if ordered and fits_broadcast(providers):
        # A broadcast join preserves range partitioning, so sample and shuffle before rows widen.
        claims = claims.repartitionByRange("claim_id")
    flat = select_flat_columns(join_providers(claims, providers))
    return flat.orderBy("claim_id") if ordered else flat


def select_flat_columns(joined: DataFrame, *leading_cols: str) -> DataFrame:
    """Select ``leading_cols``, then the flat table's columns, from claims joined to providers."""
    return add_readmission_rate(add_cost_gap(joined)).selectExpr(
        *leading_cols, *FLAT_COLUMNS
    )
