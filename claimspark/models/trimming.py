"""Recalibration of catalog base charges from claims, with iterative outlier trimming."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from claimspark.session import create_small_df
from claimspark.sources.catalog import get_catalog_values
from claimspark.sources.scratch import materialize

_RESULT_SCHEMA = "drg_code string, kept_claims long, removed_claims long, rounds long, new_base_charge double"

# Prevents floating-point error from removing a charge that lies exactly on an outlier fence.
_FENCE_TOLERANCE = 1e-12
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_BILLS = 50


class _TrimRange(NamedTuple):
    """Trimming state for one DRG code. Retained charges always form an interval in log space."""

    low: float = -math.inf
    high: float = math.inf
    center: float = 10.0
    removals: int = 0


def trimmed_drg_base_charges(
    claims: DataFrame, catalog: DataFrame, num_stddevs: float = 3
) -> DataFrame:
    """Compute a new base charge for each billed catalog code as the trimmed mean of its charges.

    Applies sigma clipping: log charges more than ``num_stddevs`` standard deviations from the mean
    of those remaining are removed until convergence. ``rounds`` counts the iterations that removed
    at least one charge.

    Iterations run on pre-aggregated bins, where the central 90% of a common code's charges is a
    single bin. In the rare case that an outlier fence falls inside that bin, the code is
    reprocessed with one bin per distinct amount, so the result is always exact.
    """
    charges = claims.filter("avg_covered_charges > 0").selectExpr(
        "drg_code", "avg_covered_charges AS bill"
    )
    codes = get_catalog_values(catalog, "drg_code")
    central_ranges_df = (
        charges.sample(_SAMPLE_FRACTION, seed=0)
        .groupBy("drg_code")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("bill", [0.05, 0.95], 200).alias("ends"),
        )
        .filter(f"n >= {_MIN_SAMPLED_BILLS}")
        .join(catalog, "drg_code", "left_semi")
    )
    central_ranges = {row.drg_code: row.ends for row in central_ranges_df.collect()}
    results = _trim_outliers(
        _aggregate_log_moments(
            charges, {code: central_ranges.get(code) for code in codes}
        ),
        codes,
        num_stddevs,
    )
    if retry_codes := [code for code in central_ranges if code not in results]:
        results |= _trim_outliers(
            _aggregate_log_moments(charges, dict.fromkeys(retry_codes)),
            retry_codes,
            num_stddevs,
        )
    trimmed_df = create_small_df(claims.sparkSession, results.values(), _RESULT_SCHEMA)
    return trimmed_df.join(catalog.select("drg_code", "base_charge"), "drg_code")


def _aggregate_log_moments(
    charges: DataFrame, central_ranges: dict[str, list[float] | None]
) -> DataFrame:
    """Aggregate log-charge moments per code and amount, with one bin for each central range."""
    ranges_df = create_small_df(
        charges.sparkSession,
        central_ranges.items(),
        "drg_code string, ends array<double>",
    )
    return materialize(
        charges.join(ranges_df, "drg_code")
        .withColumn("log_bill", F.log("bill"))
        .groupBy(
            "drg_code",
            F.expr("IF(bill BETWEEN ends[0] AND ends[1], NULL, bill) AS amount"),
        )
        .agg(
            F.expr("count(*) AS size"),
            F.expr("sum(bill) AS billed"),
            F.expr("min(log_bill) AS lowest"),
            F.expr("max(log_bill) AS highest"),
            F.expr("avg(log_bill) AS mean"),
            F.expr("var_pop(log_bill) AS variance"),
        )
    )


def _trim_outliers(
    bins: DataFrame, codes: list[str], num_stddevs: float
) -> dict[str, tuple]:
    """Trim outliers until convergence and return the result rows, keyed by code.

    Codes with no charges, or with a fence that falls inside a bin, are omitted. Each iteration is
    a single pass that collects one row per unconverged code.
    """
    in_range_filter = "FILTER (WHERE highest >= low AND lowest <= high)"
    moment_exprs = [
        F.expr("sum(size) AS claims"),
        F.expr(f"sum(size) {in_range_filter} AS kept"),
        F.expr(f"sum(billed) {in_range_filter} AS billed"),
        F.expr(f"sum(size * (mean - center)) {in_range_filter} AS first_moment"),
        F.expr(
            f"sum(size * (pow(mean - center, 2) + variance)) {in_range_filter} AS second_moment"
        ),
        F.expr(f"min(lowest) {in_range_filter} AS lowest"),
        F.expr(f"max(highest) {in_range_filter} AS highest"),
    ]
    results = {}
    ranges = dict.fromkeys(codes, _TrimRange())
    while ranges:
        ranges_df = create_small_df(
            bins.sparkSession,
            [(code, *trim_range) for code, trim_range in ranges.items()],
            "drg_code string, low double, high double, center double, removals long",
        )
        prev_ranges, ranges = ranges, {}
        for row in (
            bins.join(ranges_df, "drg_code")
            .groupBy("drg_code")
            .agg(*moment_exprs)
            .collect()
        ):
            code, current = row.drg_code, prev_ranges[row.drg_code]
            if row.lowest < current.low or row.highest > current.high:
                continue
            if next_range := _next_range(current, row, num_stddevs):
                ranges[code] = next_range
            else:
                removed_count = row.claims - row.kept
                results[code] = (
                    code,
                    row.kept,
                    removed_count,
                    current.removals,
                    row.billed / row.kept,
                )
    return results


def _next_range(
    current: _TrimRange, moments: Row, num_stddevs: float
) -> _TrimRange | None:
    """Return the range for the next iteration, or None if no outliers remain."""
    if moments.lowest == moments.highest:
        return None
    offset = moments.first_moment / moments.kept
    mean = current.center + offset
    variance = moments.second_moment / moments.kept - offset**2
    if offset**2 > 1000 * variance:
        # Moments centered this far from the mean lose precision; recenter and recompute them.
        return current._replace(center=mean)
    half_width = num_stddevs * math.sqrt(variance) + _FENCE_TOLERANCE
    low = max(moments.lowest, mean - half_width)
    high = min(moments.highest, mean + half_width)
    if (low, high) == (moments.lowest, moments.highest):
        return None
    return _TrimRange(low, high, mean, current.removals + 1)
