"""Small named queries, each applying one operator or function to a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.functions import aggregates, labels, scalars
from claimspark.functions.draws import DEFAULT_SEED
from claimspark.operators import (
    columns,
    grouping,
    joins,
    ordering,
    pricing,
    sampling,
)
from claimspark.plans import reports
from claimspark.schemas import AMOUNT_COLUMNS
from claimspark.sources.synthetic import DRAFT_DISTRIBUTIONS
from claimspark.sources.tables import read_table, read_tables


def seeded_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a reproducible random age group, discharge count and charge factor per claim."""
    distributions = {
        "drawn_age_group": DRAFT_DISTRIBUTIONS["patient_age_group"],
        "drawn_discharges": DRAFT_DISTRIBUTIONS["total_discharges"],
        "drawn_factor": DRAFT_DISTRIBUTIONS["charge_factor"],
    }
    claim_ids = read_table(spark, data_dir, "claims").select("claim_id")
    return sampling.seeded_draws(claim_ids, "claim_id", DEFAULT_SEED, distributions)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each claim's counts and amounts under readable aliases."""
    aliases = {
        "claim": "claim_id",
        "stays": "total_discharges",
        "readmitted_stays": "readmitted_30day",
        "billed_per_stay": "avg_covered_charges",
        "paid_per_stay": "avg_total_payments",
    }
    return columns.project_columns(read_table(spark, data_dir, "claims"), aliases)


def claim_cost_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return charges minus Medicare payment for every claim, regardless of provider."""
    claims = read_table(spark, data_dir, "claims")
    return columns.add_cost_gap(claims).select("claim_id", "cost_gap")


def claim_readmission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readmissions per 100 discharges for every claim, regardless of provider."""
    claims = read_table(spark, data_dir, "claims")
    return columns.add_readmission_rate(claims).select(
        "claim_id", "readmission_rate_pct"
    )


def join_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join claims to providers, dropping unmatched claims."""
    return joins.join_providers(*read_tables(spark, data_dir, "claims", "providers"))


def attach_drg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join draft claims to their DRG labels and base prices, dropping unmatched drafts."""
    return joins.attach_drg(
        *read_tables(spark, data_dir, "claim_drafts", "drg_catalog")
    )


def price_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three amount columns for each draft claim."""
    providers = read_table(spark, data_dir, "providers")
    drafts = joins.join_providers(attach_drg(spark, data_dir), providers)
    return pricing.price_claims(drafts).select("claim_id", *AMOUNT_COLUMNS)


def estimate_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the readmission count for each draft claim."""
    estimates_df = pricing.estimate_readmissions(attach_drg(spark, data_dir))
    return estimates_df.select("claim_id", "total_discharges", "readmitted_30day")


def group_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total discharges per DRG."""
    total_patients = aggregates.group_total("total_discharges").alias("total_patients")
    return read_table(spark, data_dir, "claims").groupBy("drg_code").agg(total_patients)


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean payment per DRG."""
    avg_payment = aggregates.group_mean("avg_total_payments").alias("avg_payment")
    return read_table(spark, data_dir, "claims").groupBy("drg_code").agg(avg_payment)


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct providers that bill each DRG."""
    num_providers = aggregates.distinct_count("provider_id").alias("num_providers")
    return read_table(spark, data_dir, "claims").groupBy("drg_code").agg(num_providers)


def pooled_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pooled readmission rate per DRG."""
    rate = aggregates.pooled_rate("readmitted_30day", "total_discharges").alias(
        "readmit_rate_pct"
    )
    return read_table(spark, data_dir, "claims").groupBy("drg_code").agg(rate)


def mean_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean charges minus mean Medicare payment per DRG."""
    cost_gap = aggregates.mean_difference(
        "avg_covered_charges", "avg_medicare_payment"
    ).alias("avg_cost_gap")
    return read_table(spark, data_dir, "claims").groupBy("drg_code").agg(cost_gap)


def weighted_total_millions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total payments per DRG, in millions of dollars."""
    payments = aggregates.weighted_total_millions(
        "avg_total_payments", "total_discharges"
    )
    claims = read_table(spark, data_dir, "claims")
    return claims.groupBy("drg_code").agg(payments.alias("total_payments_M"))


def group_with_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each billed DRG's catalog attributes with its claim count and mean charges."""
    claims, catalog = read_tables(spark, data_dir, "claims", "drg_catalog")
    measures = [
        F.count("*").alias("total_claims"),
        aggregates.group_mean("avg_covered_charges").alias("avg_billed"),
    ]
    return grouping.group_with_attributes(claims, catalog, "drg_code", measures)


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all claims by charges in descending order."""
    claims = read_table(spark, data_dir, "claims")
    return ordering.sort_rows(claims, "avg_covered_charges", ties=["claim_id"])


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten claims with the highest charges."""
    claims = read_table(spark, data_dir, "claims")
    return ordering.top_k(claims, "avg_covered_charges", 10, ties=["claim_id"])


def row_with_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim with the highest payment per discharge."""
    claims = read_table(spark, data_dir, "claims")
    return ordering.row_with_max(claims, "avg_total_payments", ties=["claim_id"])


def row_with_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim with the lowest payment per discharge."""
    claims = read_table(spark, data_dir, "claims")
    return ordering.row_with_min(claims, "avg_total_payments", ties=["claim_id"])


def round_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each draft claim's list price, rounded to cents and excluding the teaching uplift."""
    list_price = scalars.round_cents(F.col("base_charge") * F.col("charge_factor"))
    return attach_drg(spark, data_dir).select(
        "claim_id", list_price.alias("list_price")
    )


def percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's readmissions per 100 beds."""
    readmissions = aggregates.group_total("readmitted_30day").alias("readmissions")
    claims, providers = read_tables(spark, data_dir, "claims", "providers")
    return grouping.group_with_attributes(
        claims, providers, "provider_id", [readmissions]
    ).select(
        "provider_id",
        scalars.percent("readmissions", "bed_count").alias("per_100_beds"),
    )


def format_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format a receipt number for each delivery of a claim message."""
    receipt = labels.format_id("R", F.col("message_id"), width=3).alias("receipt")
    return read_table(spark, data_dir, "claim_feed").select(
        "message_id", "claim_id", receipt
    )


def format_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format a display name for each provider, including its state and bed count."""
    providers = read_table(spark, data_dir, "providers")
    label = labels.format_label(
        "{} ({}, {} beds)",
        providers.provider_name,
        providers.state,
        providers.bed_count,
    )
    return providers.select("provider_id", label.alias("label"))


def format_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each claim's charges and readmission rate as display strings."""
    claims = columns.add_readmission_rate(read_table(spark, data_dir, "claims"))
    return claims.select(
        "claim_id",
        labels.format_measure("avg_covered_charges", "dollars").alias("bill"),
        labels.format_measure("avg_covered_charges", "thousands").alias("short_bill"),
        labels.format_measure("readmission_rate_pct", "short_percent").alias("rate"),
    )
