"""Readmission rate uncertainty: confidence intervals for states and shrinkage for providers."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.functions.draws import DEFAULT_SEED
from claimspark.models.beta_binomial import fit_beta_prior
from claimspark.plans.readmissions import aggregate_readmission_counts
from claimspark.session import get_shuffle_partitions
from claimspark.sources.scratch import materialize

# CDF of the Poisson(1) distribution at 0, 1, ..., 11.
_POISSON_CDF = tuple(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(12))
)


def state_rate_intervals(
    claims: DataFrame,
    providers: DataFrame,
    num_resamples: int = 500,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each state's readmission rate with a 95% cluster bootstrap confidence interval.

    Providers are resampled with all their claims, since claims from the same provider are not
    independent. Each resample gives every provider a Poisson(1) weight, which approximates
    sampling with replacement and can be computed independently per provider.
    """
    provider_counts = (
        aggregate_readmission_counts(claims, "provider_id")
        .join(providers.select("provider_id", "state"), "provider_id")
        # Small now but about to be exploded; an explicit partition count preserves parallelism.
        .repartition(
            get_shuffle_partitions(claims.sparkSession), "provider_id", "state"
        )
        .withColumn("key", F.expr(f"xxhash64({seed}, provider_id)"))
    )
    when_clauses = " ".join(
        f"WHEN draw < {cum_prob}D THEN {n}" for n, cum_prob in enumerate(_POISSON_CDF)
    )
    # Resample 0 is the original data and gives the point estimate.
    resampled_rates = (
        provider_counts.selectExpr(
            "*", f"explode(sequence(0, {num_resamples})) AS resample"
        )
        .selectExpr(
            "*", f"shiftrightunsigned(xxhash64(key, resample), 11) / {2**53} AS draw"
        )
        .selectExpr(
            "*", f"CASE WHEN resample = 0 THEN 1 {when_clauses} ELSE 12 END AS times"
        )
        .groupBy("state", "resample")
        .agg(
            F.expr("count(*) AS providers"),
            F.expr(
                "try_divide(100 * sum(times * readmissions), sum(times * patients)) AS rate"
            ),
        )
    )
    return (
        resampled_rates.groupBy("state")
        .agg(
            F.expr("max(providers) AS num_providers"),
            F.expr("max(rate) FILTER (WHERE resample = 0) AS rate_pct"),
            F.expr(
                "percentile(rate, array(0.025, 0.975)) FILTER (WHERE resample > 0) AS ends"
            ),
        )
        .selectExpr("* EXCEPT (ends)", "ends[0] AS low_pct", "ends[1] AS high_pct")
    )


def smoothed_provider_rates(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Return provider readmission rates shrunk toward an empirical Bayes beta prior.

    The prior is fitted on all providers, and those with fewer patients are shrunk more. If sampling
    noise explains all variation between providers, every provider gets the pooled rate.
    """
    counts = materialize(
        aggregate_readmission_counts(claims, "provider_id").join(
            providers, "provider_id", "left_semi"
        )
    )
    prior = fit_beta_prior(counts, "readmissions", "patients")
    excess_readmissions = counts.readmissions - counts.patients * prior.mean
    smoothed_rate = (
        excess_readmissions / (counts.patients + prior.strength) + prior.mean
    )
    return counts.select(
        "provider_id",
        counts.patients.alias("total_patients"),
        "readmissions",
        (smoothed_rate * 100).alias("smoothed_rate_pct"),
        F.lit(prior.mean * 100).alias("prior_rate_pct"),
    )
