"""Transformations that convert unpriced claim drafts into priced claims."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimspark.functions.scalars import round_cents
from claimspark.operators.joins import attach_drg, join_providers
from claimspark.schemas import CLAIMS, conform_to_schema

# Pricing rules: the teaching hospital uplift and the 30-day readmission risks.
TEACHING_HOSPITAL = "Teaching Hospital"
TEACHING_UPLIFT_FACTOR = 1.3
HIGH_RISK_CATEGORIES = ("Cardiovascular", "Infectious")
HIGH_READMISSION_RISK = 0.20
DEFAULT_READMISSION_RISK = 0.10


def uplift() -> Column:
    """Return the multiplier applied to catalog prices for a row's ``provider_type``."""
    return F.when(
        F.col("provider_type") == TEACHING_HOSPITAL, TEACHING_UPLIFT_FACTOR
    ).otherwise(1.0)


def price_claims(drafts: DataFrame) -> DataFrame:
    """Add charge, total payment and Medicare payment to drafts with provider type and base prices.

    The Medicare payment is a share of the rounded total payment. Null factors yield null amounts.
    """
    uplift_factor = uplift()
    return drafts.withColumns(
        {
            "avg_covered_charges": round_cents(
                drafts.base_charge * uplift_factor * drafts.charge_factor
            ),
            "avg_total_payments": round_cents(
                drafts.base_pay * uplift_factor * drafts.pay_factor
            ),
        }
    ).withColumn(
        "avg_medicare_payment",
        round_cents(F.expr("avg_total_payments * medicare_share")),
    )


def estimate_readmissions(drafts: DataFrame) -> DataFrame:
    """Add ``readmitted_30day``: discharges * category risk * ``readmit_factor``, truncated."""
    is_high_risk = drafts.diagnosis_category.isin(*HIGH_RISK_CATEGORIES)
    risk = F.when(is_high_risk, HIGH_READMISSION_RISK).otherwise(
        DEFAULT_READMISSION_RISK
    )
    estimate = drafts.total_discharges * risk * drafts.readmit_factor
    return drafts.withColumn("readmitted_30day", estimate.cast("bigint"))


def finalize_drafts(drafts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Convert drafts that have ``provider_type`` into claims, dropping those with unknown DRGs."""
    return conform_to_schema(
        estimate_readmissions(price_claims(attach_drg(drafts, catalog))), CLAIMS
    )


def build_claims_from_drafts(
    drafts: DataFrame, providers: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Build one priced claim for each draft with a known provider and DRG."""
    enriched_drafts = join_providers(
        drafts, providers.select("provider_id", "provider_type")
    )
    return finalize_drafts(enriched_drafts, catalog)
