"""One-year-ahead payment forecasts per DRG."""

import math
from collections.abc import Mapping
from itertools import combinations
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.functions.aggregates import weighted_total
from claimspark.operators.joins import attach_drg
from claimspark.sources.scratch import materialize

# Exponential decay factor per year, applied when computing a code's share of payments.
_YEARLY_DISCOUNT = 0.85


def forecast_drg_payments(
    claims: DataFrame, catalog: DataFrame, years: range
) -> DataFrame:
    """Forecast each catalog code's payments in the year after ``years``, from those years only.

    A single code's yearly payments are too noisy to fit a trend to. The trend is fitted to the
    total of all codes, and each code is allocated its recency-weighted share of the forecast total.
    Payments for the last training year and actuals for the forecast year are included for
    evaluation.
    """
    first_year, last_year = years[0], years[-1]
    paid_claims = claims.filter(
        f"discharge_year BETWEEN {first_year} AND {last_year + 1}"
    ).dropna(subset=["avg_total_payments", "total_discharges"])
    yearly_payments = materialize(
        attach_drg(paid_claims, catalog, "left_semi")
        .groupBy("drg_code", F.col("discharge_year").alias("year"))
        .agg(weighted_total("avg_total_payments", "total_discharges").alias("payments"))
    )
    totals = dict(
        yearly_payments.filter(f"year <= {last_year}")
        .groupBy("year")
        .sum("payments")
        .collect()
    )
    discounted_total = sum(
        _YEARLY_DISCOUNT ** (last_year - year) * totals[year] for year in sorted(totals)
    )
    scale = (
        extrapolate_trend(totals, last_year + 1) / discounted_total
        if discounted_total > 0
        else 0.0
    )

    training_filter = f"FILTER (WHERE year <= {last_year})"
    return (
        yearly_payments.groupBy("drg_code")
        .agg(
            F.expr(f"sum(IF(year = {last_year}, payments, 0)) AS prior_payments"),
            F.expr(f"sum(IF(year > {last_year}, payments, 0)) AS actual_payments"),
            F.expr(
                f"sum(payments * pow({_YEARLY_DISCOUNT}, {last_year} - year)) {training_filter} AS recent"
            ),
        )
        .filter("recent IS NOT NULL")
        .selectExpr(
            "* EXCEPT (recent)", f"greatest(recent, 0) * {scale}D AS forecast_payments"
        )
    )


def extrapolate_trend(totals: Mapping[int, float], year: int) -> float:
    """Fit a log-linear trend to the positive totals and extrapolate it to ``year``.

    The Theil-Sen estimator uses medians, so it is robust to a single outlier year.
    """
    log_totals = {
        past_year: math.log(total) for past_year, total in totals.items() if total > 0
    }
    if not log_totals:
        return 0.0
    slopes = [
        (log_totals[a] - log_totals[b]) / (a - b)
        for a, b in combinations(log_totals, 2)
    ]
    growth = median(slopes) if slopes else 0.0
    return math.exp(
        median(
            value + growth * (year - past_year)
            for past_year, value in log_totals.items()
        )
    )
