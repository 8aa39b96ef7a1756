"""Claim-level regression models for charge drivers, readmission risk and Medicare payment share."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.functions.scalars import round_cents
from claimspark.models.additive import add_effects, fit_additive, get_intercept
from claimspark.operators.columns import filter_valid_counts
from claimspark.operators.joins import join_providers
from claimspark.sources.scratch import materialize
from claimspark.sources.store import Store

CHARGE_FACTORS = (
    "diagnosis_category",
    "provider_type",
    "state",
    "patient_age_group",
    "discharge_year",
)


@dataclass(frozen=True)
class ClaimModel:
    """An additive model of a claim-level target, fitted in three steps.

    The claim factors are fitted first. Their residuals are then aggregated per provider and
    regressed on the provider factors. The remaining residual is the provider-specific effect,
    shrunk toward zero as if the provider had an extra ``penalty`` weight of zero-residual claims.
    No step shuffles individual claims, and provider effects are stored in a table, so the model
    scales to any number of providers.
    """

    target: str
    weight: str
    claim_factors: tuple[str, ...]
    provider_factors: tuple[str, ...]
    penalty: float
    untrained_estimate: float

    def fit(
        self, claims: DataFrame, providers: DataFrame, years: range, model_dir: str
    ) -> None:
        """Fit the model on claims from ``years`` and save it as tables under ``model_dir``."""
        train_df = claims.filter(f"discharge_year BETWEEN {years[0]} AND {years[-1]}")
        effects = fit_additive(
            train_df, self.claim_factors, self.target, self.weight, self.penalty
        )
        intercept = get_intercept(effects, self.untrained_estimate)
        baseline_df = train_df.withColumn("estimate", F.lit(intercept))
        fitted_df = add_effects(baseline_df, effects, self.claim_factors, "estimate")
        Store(claims.sparkSession, model_dir).publish(
            {
                "claim_effects": effects,
                "provider_effects": self._provider_effects(fitted_df, providers),
            },
            intercept=intercept,
            last_year=years[-1],
        )

    def predict(self, claims: DataFrame, model_dir: str) -> DataFrame:
        """Add ``estimate`` from a saved model, capping years at the last training year."""
        store = Store(claims.sparkSession, model_dir)
        baseline_df = join_providers(
            claims, store.read("provider_effects"), "left"
        ).withColumns(
            {
                "discharge_year": F.least(
                    "discharge_year", F.lit(store.notes["last_year"])
                ),
                "estimate": F.zeroifnull("provider_effect") + store.notes["intercept"],
            }
        )
        return add_effects(
            baseline_df, store.read("claim_effects"), self.claim_factors, "estimate"
        )

    def _provider_effects(
        self, fitted_df: DataFrame, providers: DataFrame
    ) -> DataFrame:
        """Estimate an effect for every provider in ``providers``, the training claims, or both."""
        factors = self.provider_factors
        residuals = materialize(
            fitted_df.filter("provider_id IS NOT NULL")
            .groupBy("provider_id")
            .agg(
                F.expr(f"sum({self.weight}) AS volume"),
                F.expr(
                    f"sum({self.weight} * ({self.target} - estimate)) AS unexplained"
                ),
            )
            .join(providers.select("provider_id", *factors), "provider_id", "full")
        )
        active_providers = residuals.filter("volume IS NOT NULL")
        effects = fit_additive(
            active_providers, factors, "unexplained / volume", "volume", self.penalty
        )
        baseline_df = residuals.withColumn(
            "expected", F.lit(get_intercept(effects, 0.0))
        )
        shrunk_residual = (
            f"(unexplained - volume * expected) / (volume + {self.penalty})"
        )
        return add_effects(
            baseline_df, effects, factors, "expected", "provider_id"
        ).selectExpr(
            "provider_id",
            f"expected + coalesce({shrunk_residual}, 0) AS provider_effect",
        )


# The target is the log-odds of readmission; a 0.5 continuity correction keeps it finite.
READMISSION_MODEL = ClaimModel(
    target="ln((readmitted_30day + 0.5D) / (total_discharges - readmitted_30day + 0.5D))",
    weight="total_discharges",
    claim_factors=(
        "drg_code",
        "diagnosis_category",
        "patient_age_group",
        "discharge_year",
    ),
    provider_factors=("provider_type", "state"),
    penalty=200.0,
    untrained_estimate=-1.75,
)

MEDICARE_SHARE_MODEL = ClaimModel(
    target="avg_medicare_payment / avg_total_payments",
    weight="1",
    claim_factors=("diagnosis_category", "patient_age_group"),
    provider_factors=("provider_type",),
    penalty=2.0,
    untrained_estimate=0.8,
)


def charge_driver_model(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Estimate a charge multiplier for each factor level, controlling for the other factors.

    Fits a ridge regression of log charges on the claims where all five factors are non-null. The
    intercept's multiplier represents a typical charge.
    """
    train_df = join_providers(
        claims.filter("avg_covered_charges > 0"),
        providers.select("provider_id", "provider_type", "state"),
    ).dropna(subset=CHARGE_FACTORS)
    effects = fit_additive(train_df, CHARGE_FACTORS, "ln(avg_covered_charges)")
    return effects.selectExpr(
        "factor",
        "level",
        "CAST(weight AS BIGINT) AS claim_count",
        "exp(effect) AS multiplier",
    )


def fit_readmission_risk(
    claims: DataFrame, providers: DataFrame, years: range, model_dir: str
) -> None:
    """Fit and save the readmission risk model on claims from ``years`` with valid counts."""
    READMISSION_MODEL.fit(filter_valid_counts(claims), providers, years, model_dir)


def score_readmission_risk(claims: DataFrame, model_dir: str) -> DataFrame:
    """Score each claim with its per-discharge readmission probability, strictly within (0, 1)."""
    return READMISSION_MODEL.predict(claims, model_dir).selectExpr(
        "claim_id",
        "total_discharges",
        "readmitted_30day",
        "1 / (1 + exp(-least(greatest(estimate, -20), 20))) AS risk",
    )


def fit_medicare_share(
    claims: DataFrame, providers: DataFrame, years: range, model_dir: str
) -> None:
    """Fit and save the Medicare payment share model on claims whose share is within [0, 1]."""
    labelled_claims = claims.filter(
        "avg_total_payments > 0 AND avg_medicare_payment BETWEEN 0 AND avg_total_payments"
    )
    MEDICARE_SHARE_MODEL.fit(labelled_claims, providers, years, model_dir)


def impute_medicare_payment(claims: DataFrame, model_dir: str) -> DataFrame:
    """Predict the Medicare payment for every paid claim and impute it where it is null."""
    paid_claims = claims.filter("avg_total_payments > 0")
    predicted_payment = round_cents(
        F.expr("avg_total_payments * least(greatest(estimate, 0), 1)")
    )
    return (
        MEDICARE_SHARE_MODEL.predict(paid_claims, model_dir)
        .withColumn("predicted_payment", predicted_payment)
        .selectExpr(
            "claim_id",
            "predicted_payment",
            "avg_medicare_payment IS NULL AS is_imputed",
            "coalesce(avg_medicare_payment, predicted_payment) AS filled_payment",
        )
    )
