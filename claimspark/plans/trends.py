"""Year-over-year trends in payments and readmission rates."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimspark.functions.aggregates import group_total, pooled_rate, total_cents
from claimspark.functions.scalars import percent, to_cents, to_dollars
from claimspark.operators.joins import join_providers
from claimspark.operators.totals import measure_column, provider_totals

_YEARLY_METRIC_COLUMNS = ("cents", "stays", "prior_cents", "prior_stays")


def state_year_rate_matrix(
    claims: DataFrame, providers: DataFrame, years: Iterable[int]
) -> DataFrame:
    """Pivot readmission rates to one row per state and one ``rate_<year>`` column per year.

    ``rate_all`` covers all of the state's claims, including those whose year is null or not in
    ``years``.
    """
    state_year_totals = (
        join_providers(claims, providers.select("provider_id", "state"))
        .groupBy("state", "discharge_year")
        .agg(
            group_total("readmitted_30day").alias("readmissions"),
            group_total("total_discharges").alias("patients"),
        )
    )
    yearly_rates = [
        pooled_rate(
            f"IF(discharge_year = {year}, readmissions, NULL)",
            f"IF(discharge_year = {year}, patients, NULL)",
        ).alias(f"rate_{year}")
        for year in years
    ]
    overall_rate = pooled_rate("readmissions", "patients").alias("rate_all")
    return state_year_totals.groupBy("state").agg(*yearly_rates, overall_rate)


def provider_year_over_year(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Return each provider's yearly payments and readmission rate with year-over-year changes.

    The changes are null if the prior year has no claims. Payment growth is also null unless the
    prior year's payments are positive.
    """
    dated_claims = claims.filter("discharge_year IS NOT NULL")
    yearly_totals = provider_totals(dated_claims, providers, "discharge_year").select(
        "provider_id",
        "discharge_year",
        measure_column("payment_cents"),
        measure_column("readmit_rate_pct"),
    )
    window = Window.partitionBy("provider_id").orderBy("discharge_year")
    has_prior_year = F.lag("discharge_year").over(window) + 1 == F.col("discharge_year")
    with_prior = yearly_totals.withColumns(
        {
            "prior_cents": F.when(has_prior_year, F.lag("payment_cents").over(window)),
            "prior_rate": F.when(
                has_prior_year, F.lag("readmit_rate_pct").over(window)
            ),
        }
    )
    growth = percent(
        "payment_cents - prior_cents", "IF(prior_cents > 0, prior_cents, NULL)"
    )
    return with_prior.select(
        "provider_id",
        "discharge_year",
        to_dollars("payment_cents").alias("total_payments"),
        "readmit_rate_pct",
        growth.alias("payment_growth_pct"),
        (to_cents("readmit_rate_pct - prior_rate") / 100).alias("rate_change"),
    )


def payment_growth_drivers(claims: DataFrame) -> DataFrame:
    """Decompose each year's change in payments into volume, price and mix effects.

    The volume effect is the change in stays valued at the prior year's mean price. The price
    effect is each DRG's price change weighted by the current year's stays. The mix effect is the
    residual, which reflects shifts between DRGs.
    """
    return (
        _with_prior_year(claims)
        .groupBy("discharge_year")
        .agg(
            *(F.sum(name).alias(name) for name in _YEARLY_METRIC_COLUMNS),
            F.expr("coalesce(sum((price - prior_price) * stays), 0) AS price_effect"),
        )
        .filter("stays IS NOT NULL AND prior_stays IS NOT NULL")
        .selectExpr(
            "discharge_year",
            "double(prior_cents) / 100 AS prior_payments",
            "double(cents) / 100 AS total_payments",
            "prior_payments * (stays - prior_stays) / prior_stays AS volume_effect",
            "price_effect",
            "double(cents - prior_cents) / 100 - volume_effect - price_effect AS mix_effect",
        )
    )


def payment_price_index(claims: DataFrame) -> DataFrame:
    """Compute year-over-year price indices of payment per stay for a fixed basket of DRGs.

    The Laspeyres index is weighted by the prior year's stays and the Paasche index by the current
    year's; the Fisher index is their geometric mean. The basket includes only DRGs with positive
    payments in both years.
    """
    return (
        _with_prior_year(claims)
        .filter("price > 0 AND prior_price > 0")
        .groupBy("discharge_year")
        .agg(
            F.expr("count(*) AS basket_drgs"),
            F.expr(
                "sum(price * prior_stays) / sum(prior_price * prior_stays) AS laspeyres"
            ),
            F.expr("sum(price * stays) / sum(prior_price * stays) AS paasche"),
        )
        .selectExpr("*", "sqrt(laspeyres * paasche) AS fisher")
    )


def _with_prior_year(claims: DataFrame) -> DataFrame:
    """Return payments in cents, stays and price per DRG and year, with prior-year values."""
    drg_year_totals = (
        claims.filter("total_discharges > 0")
        .dropna(subset=["avg_total_payments", "drg_code", "discharge_year"])
        .groupBy("drg_code", "discharge_year")
        .agg(
            total_cents("avg_total_payments", "total_discharges").alias("cents"),
            group_total("total_discharges").alias("stays"),
        )
    )
    # Emit each row for its own year and as the next year's prior; a self-join would scan twice.
    stack_expr = f"""stack(2, discharge_year, cents, stays, NULL, NULL,
                              try_add(discharge_year, 1), NULL, NULL, cents, stays)
                     AS (discharge_year, {", ".join(_YEARLY_METRIC_COLUMNS)})"""
    return (
        drg_year_totals.selectExpr("drg_code", stack_expr)
        .groupBy("drg_code", "discharge_year")
        .agg(*(F.sum(name).alias(name) for name in _YEARLY_METRIC_COLUMNS))
        .selectExpr(
            "*",
            "double(cents) / 100 / stays AS price",
            "double(prior_cents) / 100 / prior_stays AS prior_price",
        )
    )
