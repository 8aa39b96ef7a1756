"""Multivariate anomaly scoring to rank providers for audit."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.operators.grouping import with_group_measures
from claimspark.operators.joins import attach_drg, join_dimension
from claimspark.operators.running import row_number, with_window_columns
from claimspark.plans.readmissions import aggregate_readmission_counts
from claimspark.sources.scratch import materialize


def _log_ratio(amount: str, base: str) -> str:
    """Return SQL for a soft-clipped log ratio.

    It saturates beyond about sevenfold, so one misplaced decimal point cannot dominate a mean.
    """
    return f"2 * tanh(ln(try_divide({amount}, {base})) / 2)"


# Per-claim signal expressions; null where the claim's values are implausible.
SIGNALS = {
    "billed_price": _log_ratio("avg_covered_charges", "base_charge"),
    "paid_price": _log_ratio("avg_total_payments", "base_pay"),
    "case_mix": "ln(base_pay)",
    "medicare_share": """IF(avg_medicare_payment BETWEEN 0 AND avg_total_payments,
                            try_divide(avg_medicare_payment, avg_total_payments), NULL)""",
    "readmissions": """IF(readmitted_30day BETWEEN 0 AND total_discharges,
                          readmitted_30day / total_discharges - expected_rate, NULL)""",
}

# Sample size at which an estimate gets 50% weight: claims per provider, or providers per type.
_SHRINKAGE_STRENGTH = 5
_IQR_OF_STANDARD_NORMAL = 1.349


def billing_anomaly_scores(
    claims: DataFrame, providers: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Score each provider with a priced stay; the highest ``anomaly_score`` has ``audit_rank`` 1.

    Each of ``SIGNALS`` is averaged per provider, compared with providers of the same type, shrunk
    if the provider has few claims and reported as a robust z-score ``<signal>_z``. The score is the
    Mahalanobis distance of these, so a rare combination counts even when no single signal is
    extreme. ``leading_signal`` names the largest absolute z-score, as an auditor's starting point.
    """
    z_scores = _compute_peer_z_scores(
        _compute_provider_signals(claims, providers, catalog)
    )
    signal_structs = ", ".join(
        f"struct(abs({name}_z) AS size, '{name}' AS name)" for name in SIGNALS
    )
    scored = z_scores.selectExpr(
        "*",
        f"{_mahalanobis_distance(z_scores)} AS anomaly_score",
        f"greatest({signal_structs}).name AS leading_signal",
    )
    order = [F.desc("anomaly_score"), "provider_id"]
    return with_window_columns(scored, [], order, audit_rank=row_number())


def _compute_provider_signals(
    claims: DataFrame, providers: DataFrame, catalog: DataFrame
) -> DataFrame:
    case_keys = ["drg_code", "patient_age_group"]
    counts = aggregate_readmission_counts(claims, *case_keys)
    expected_rates = materialize(
        counts.selectExpr(*case_keys, "readmissions / patients AS expected_rate")
    )
    priced_claims = attach_drg(
        claims.filter("total_discharges > 0"),
        catalog.select("drg_code", "base_charge", "base_pay"),
    )
    return (
        join_dimension(
            priced_claims, expected_rates, case_keys, "left", match_nulls=True
        )
        .selectExpr(
            "provider_id", *(f"{expr} AS {name}" for name, expr in SIGNALS.items())
        )
        .groupBy("provider_id")
        .agg(
            F.count("*").alias("claim_count"),
            *(F.expr(f"avg({name}) AS {name}") for name in SIGNALS),
            *(F.expr(f"count({name}) AS {name}_claims") for name in SIGNALS),
        )
        .join(providers.select("provider_id", "provider_type"), "provider_id")
    )


def _compute_peer_z_scores(signals: DataFrame) -> DataFrame:
    """Standardise each signal by the median and robust spread of the provider's type.

    Providers with a null type form one heterogeneous group, so their spread is wide. Statistics for
    a type with few providers are unreliable, and are shrunk towards those of all providers.
    """
    stat_exprs = {}
    for name in SIGNALS:
        quartiles = f"percentile_approx({name}, array(0.25, 0.5, 0.75), 1000)"
        q1, median, q3 = (f"{quartiles}[{index}]" for index in range(3))
        robust_spread = f"nullif({q3} - {q1}, 0) / {_IQR_OF_STANDARD_NORMAL}"
        stat_exprs[f"{name}_median"] = median
        stat_exprs[f"{name}_spread"] = f"coalesce({robust_spread}, stddev_pop({name}))"
    measures = [F.expr(f"{expr} AS {column}") for column, expr in stat_exprs.items()]
    with_peer_stats = with_group_measures(
        signals,
        ["provider_type"],
        [F.count("*").alias("peers"), *measures],
        "provider_id",
    )
    global_stats = with_peer_stats.agg(*measures).first()

    def shrink_to_global(column: str) -> str:
        prior = f"{_SHRINKAGE_STRENGTH} * {global_stats[column] or 0.0}D"
        return f"(peers * {column} + {prior}) / (peers + {_SHRINKAGE_STRENGTH})"

    def z_score(name: str) -> str:
        deviation = f"({name} - {shrink_to_global(f'{name}_median')})"
        spread = f"greatest({shrink_to_global(f'{name}_spread')}, 1e-6)"
        credibility = f"{name}_claims / ({name}_claims + {_SHRINKAGE_STRENGTH})"
        return f"coalesce({deviation} / {spread} * {credibility}, 0) AS {name}_z"

    return with_peer_stats.selectExpr(
        "provider_id", "provider_type", "claim_count", *map(z_score, SIGNALS)
    )


def _mahalanobis_distance(z_scores: DataFrame) -> str:
    """Return SQL for the Mahalanobis distance of a row's z-scores from the origin.

    The covariance is estimated from clipped scores, so outliers cannot mask themselves, and is
    shrunk towards the identity matrix, so it is always invertible.
    """
    z_columns = [f"{name}_z" for name in SIGNALS]
    clipped = [f"least(greatest({name}, -3), 3)" for name in z_columns]
    pairs = list(combinations_with_replacement(range(len(z_columns)), 2))
    moments = z_scores.selectExpr(
        *(f"avg({clipped[i]} * {clipped[j]})" for i, j in pairs)
    ).first()
    covariance = np.zeros((len(z_columns), len(z_columns)))
    for (i, j), moment in zip(pairs, moments):
        covariance[i, j] = covariance[j, i] = moment or 0.0
    whitening = np.linalg.inv(
        np.linalg.cholesky(0.9 * covariance + 0.1 * np.eye(len(z_columns)))
    )
    whitened = [
        " + ".join(f"{w}D * {name}" for w, name in zip(row, z_columns))
        for row in whitening
    ]
    return f"sqrt({' + '.join(f'pow({component}, 2)' for component in whitened)})"
