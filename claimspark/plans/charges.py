"""Distribution of charges and payments: spread, outliers and concentration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.functions import exact
from claimspark.functions.aggregates import sample_stddev
from claimspark.functions.scalars import to_cents, to_dollars
from claimspark.operators.joins import join_dimension
from claimspark.operators.quantiles import exact_quantiles
from claimspark.operators.running import (
    group_sum,
    row_number,
    running_sum,
    with_window_columns,
)
from claimspark.operators.skew import HotKeys
from claimspark.operators.totals import measure_column, provider_totals
from claimspark.sources.scratch import materialize


def drg_charge_spread(claims: DataFrame) -> DataFrame:
    """Return unrounded means, standard deviation and exact quantiles of positive charges by DRG."""
    charges_df = claims.filter(
        "drg_code IS NOT NULL AND avg_covered_charges > 0 AND total_discharges > 0"
    ).withColumn("bill_cents", to_cents("avg_covered_charges"))
    stats_df = charges_df.groupBy("drg_code").agg(
        F.count("*").alias("claim_count"),
        F.avg("avg_covered_charges").alias("mean_billed"),
        F.expr(
            "sum(avg_covered_charges * total_discharges) / sum(total_discharges)"
        ).alias("weighted_mean_billed"),
        sample_stddev("avg_covered_charges").alias("stddev_billed"),
    )
    quantiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
    quantiles_df = exact_quantiles(charges_df, ["drg_code"], "bill_cents", quantiles)
    return stats_df.join(quantiles_df, "drg_code").withColumns(
        {p: to_dollars(p) for p in quantiles}
    )


def claim_charge_outliers(claims: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return claims whose charges fall outside Tukey's fences for the same DRG and year.

    The fences are ``iqr_multiplier`` interquartile ranges beyond the quartiles. Quartiles are
    multiples of a quarter cent, so comparing in cents is exact.
    """
    group_keys = ["drg_code", "discharge_year"]
    charges_df = claims.dropna(subset=[*group_keys, "avg_covered_charges"]).withColumn(
        "bill_cents", to_cents("avg_covered_charges")
    )
    quartiles_df = materialize(
        exact_quantiles(charges_df, group_keys, "bill_cents", {"q1": 0.25, "q3": 0.75})
    )
    margin = f"{iqr_multiplier} * (q3 - q1)"
    return (
        join_dimension(charges_df, quartiles_df, group_keys)
        .filter(f"bill_cents > q3 + {margin} OR bill_cents < q1 - {margin}")
        .selectExpr(
            "claim_id",
            "provider_id",
            *group_keys,
            "avg_covered_charges",
            "q1 / 100 AS q1",
            "q3 / 100 AS q3",
            "IF(bill_cents > q3, 'high', 'low') AS side",
        )
    )


def payment_concentration(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Rank providers with payments by descending total and add their cumulative payment share."""
    payments_df = (
        provider_totals(claims, providers)
        .select("provider_id", measure_column("payment_cents"))
        .filter("payment_cents IS NOT NULL")
    )
    return _with_cumulative_payments(
        payments_df, groups=[], tie="provider_id"
    ).selectExpr(
        "provider_id", "payments AS total_payments", "place", "cumulative_share_pct"
    )


def provider_cost_driver_claims(claims: DataFrame, share_pct: int = 80) -> DataFrame:
    """Return the largest claims that together reach ``share_pct`` of each provider's payments."""
    payments_df = claims.filter(
        "provider_id IS NOT NULL AND avg_total_payments > 0 AND total_discharges > 0"
    ).selectExpr(
        "claim_id", "provider_id", f"{exact.CLAIM_PAYMENT_CENTS} AS payment_cents"
    )
    return (
        _with_cumulative_payments(
            payments_df, groups=HotKeys.of(payments_df, ["provider_id"]), tie="claim_id"
        )
        .filter(f"100 * (running_cents - payment_cents) < {share_pct} * group_cents")
        .select("claim_id", "provider_id", "place", "payments", "cumulative_share_pct")
    )


def _with_cumulative_payments(
    payments_df: DataFrame, groups: list[str] | HotKeys, tie: str
) -> DataFrame:
    """Add row number, running total and cumulative share per group, largest payment first."""
    # Wide decimals are slow to compare, so sort by the double and use the decimal to break ties.
    return with_window_columns(
        payments_df.withColumn("payments", to_dollars("payment_cents")),
        groups,
        [F.desc("payments"), F.desc("payment_cents"), tie],
        place=row_number(),
        running_cents=running_sum("payment_cents"),
        group_cents=group_sum("payment_cents"),
    ).selectExpr(
        "*",
        "100 * try_divide(double(running_cents), double(group_cents)) AS cumulative_share_pct",
    )
