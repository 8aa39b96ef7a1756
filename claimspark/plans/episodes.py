"""Derive readmissions from individual stays, for sources without readmission counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def derive_readmissions(stays: DataFrame) -> DataFrame:
    """Return one row per episode of care, with the days until the patient's next episode.

    ``stays`` has ``stay_id``, ``patient_id`` and the dates ``admitted_on`` and ``discharged_on``;
    rows with a null patient id or date are dropped. A patient's stays that overlap by at least a
    day, such as transfers, are merged into one episode, identified by its smallest stay id.
    ``readmitted_30day`` is 1 if the next episode begins at most 30 days after the discharge.

    Stays are pre-aggregated by patient and admission date to limit skew. Even for a placeholder
    id with a third of all stays, the window partition has at most one row per calendar day.
    """
    daily_stays = (
        stays.dropna(subset=["patient_id", "admitted_on", "discharged_on"])
        .groupBy("patient_id", "admitted_on")
        .agg(
            F.min("stay_id").alias("stay_id"),
            F.count("*").alias("stays"),
            F.max("discharged_on").alias("discharged_on"),
        )
    )
    window = Window.partitionBy("patient_id").orderBy("admitted_on")
    max_prior_discharge = F.max("discharged_on").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_stays.withColumn(
            "begins",
            F.coalesce(F.col("admitted_on") > max_prior_discharge, F.lit(True)),
        )
        .withColumn("episode", F.count_if("begins").over(window))
        .groupBy("patient_id", "episode")
        .agg(
            F.min("stay_id").alias("episode_id"),
            F.sum("stays").alias("stay_count"),
            F.min("admitted_on").alias("admitted_on"),
            F.max("discharged_on").alias("discharged_on"),
        )
        .withColumn(
            "gap", F.datediff(F.lead("admitted_on").over(window), "discharged_on")
        )
        .selectExpr(
            "episode_id",
            "patient_id",
            "stay_count",
            "admitted_on",
            "discharged_on",
            "bigint(gap) AS days_to_next",
            "IF(gap <= 30, 1L, 0L) AS readmitted_30day",
        )
    )
