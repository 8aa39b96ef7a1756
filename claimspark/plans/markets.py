"""State-level market analyses by diagnosis category and DRG."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.functions.aggregates import group_total, weighted_mean
from claimspark.operators.joins import join_providers


def state_market_concentration(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Compute provider market concentration by stays, per state and diagnosis category.

    ``hhi`` is the Herfindahl-Hirschman index, the sum of the squared percentage shares: 10,000
    for a single provider, and near zero for many small ones.
    """
    return (
        claims.filter("total_discharges > 0")
        .groupBy("provider_id", "diagnosis_category")
        .agg(group_total("total_discharges").alias("stays"))
        .join(providers, "provider_id")
        .groupBy("state", "diagnosis_category")
        .agg(
            F.expr("count(*) AS num_providers"),
            F.expr("sum(stays) AS total_patients"),
            F.expr("100 * max(stays) / sum(stays) AS largest_share_pct"),
            F.expr("10000 * sum(pow(stays, 2)) / pow(sum(stays), 2) AS hhi"),
        )
    )


def public_state_drg_summary(
    claims: DataFrame, providers: DataFrame, min_patients: int = 11
) -> DataFrame:
    """Summarize stays and mean amounts per state and DRG, suppressing small cells for publication.

    A cell with fewer than ``min_patients`` could identify individuals and is suppressed as
    'small'. If it is the only such cell in its state, it could be derived from the state total, so
    the next smallest is suppressed as its 'complement'. Totals per DRG are not protected.
    """
    claims_with_discharges = claims.filter("total_discharges > 0")
    measures = {
        "total_patients": group_total("total_discharges"),
        "avg_billed": weighted_mean("avg_covered_charges", "total_discharges"),
        "avg_payment": weighted_mean("avg_total_payments", "total_discharges"),
    }
    is_small = f"total_patients < {min_patients}"
    suppression_expr = f"""
        CASE WHEN {is_small} THEN 'small'
             WHEN count_if({is_small}) OVER (PARTITION BY state) = 1
              AND row_number() OVER (PARTITION BY state ORDER BY total_patients, drg_code) = 2
             THEN 'complement' END AS suppression"""
    return (
        join_providers(claims_with_discharges, providers.select("provider_id", "state"))
        .groupBy("state", "drg_code")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .selectExpr("*", suppression_expr)
        .withColumns(
            {
                name: F.expr(f"IF(suppression IS NULL, {name}, NULL)")
                for name in measures
            }
        )
    )
