"""Replace PII with realistic surrogates, using only DataFrame operations."""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.llm.entities import (
    female_lead,
    extract_full_names,
    classify_mention,
    may_contain_mentions,
    build_mention_pattern,
    extract_name_roles,
    normalize_mention,
)
from claimspark.llm.rewriting import unwrap_row, wrap_row
from claimspark.llm.surrogates import assign_surrogates, match_mention_format
from claimspark.sources.scratch import materialize

SURROGATE_KEY_CONF = "spark.claimspark.surrogate.secret"
_INSECURE_DEFAULT_KEY = "not a secret"


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's ``SURROGATE_KEY_CONF``, or an insecure default for testing only."""
    key = spark.conf.get(SURROGATE_KEY_CONF, None)
    if not key:
        warnings.warn(
            f"Set {SURROGATE_KEY_CONF}, or anyone can test guesses against the surrogates."
        )
    return key or _INSECURE_DEFAULT_KEY


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add the replacement count as ``n_replaced``.

    Email, IP and street addresses and phone, card, account and social security numbers are detected
    by pattern. Names, including middle and second family names, are detected by a preceding title
    or a common given name, and then wherever they recur in the same text; initials are preserved.
    An uncommon word is treated as a given name if it appears between a title and another name part
    and never ends a name anywhere in the table. Its gender is inferred by majority vote of its
    titles, falling back to its suffix.

    Across the table, each entity maps to one surrogate regardless of spelling, surrogates are
    unique, and none equals a real value in the data. A surrogate preserves the gender, script, case
    and separators of its mention and has valid check digits; it is longer only if its format has
    no unused values left. It is derived from the secret ``key``, which never appears in a query
    plan, and on a collision also depends on the other entities.

    Null and empty texts are unchanged. Rows with null or duplicate ids are rewritten individually,
    and empty input returns no rows. Other columns are preserved, except that an existing
    ``n_replaced`` is overwritten. Texts ruled out by a cheap prefilter are not shuffled.
    """
    if not key:
        raise ValueError("Surrogates need a secret key.")
    wrapped = wrap_row(docs)
    is_candidate = F.expr(may_contain_mentions("row.text"))
    candidates = (
        wrapped.filter(is_candidate)
        .selectExpr(
            "row",
            "unhex(sha2(concat_ws(':', hash(row.doc_id), row.text), 256)) AS document",
            f"{extract_full_names('row.text')} AS full_names",
        )
        .withColumn("pattern", F.expr(build_mention_pattern("full_names")))
    )
    mentions = materialize(_extract_mentions(candidates))
    surrogates = assign_surrogates(materialize(_aggregate_entities(mentions)), key)
    replacements = (
        mentions.join(surrogates, ["kind", "value"])
        .withColumn("replacement", F.expr(match_mention_format()))
        .groupBy("document")
        .agg(
            F.expr(
                "sort_array(collect_set(struct(place, replacement))).replacement AS fillings"
            )
        )
    )
    segments_expr = "zip_with(split(row.text, pattern), fillings, (gap, next) -> concat_ws('', gap, next))"
    rewritten = unwrap_row(
        candidates.join(replacements, "document", "left"),
        text=F.expr(f"if(fillings IS NULL, row.text, array_join({segments_expr}, ''))"),
        n_replaced=F.expr("bigint(coalesce(array_size(fillings), 0))"),
    )
    return rewritten.union(
        unwrap_row(wrapped.filter(~is_candidate), n_replaced=F.expr("0L"))
    )


def _extract_mentions(candidates: DataFrame) -> DataFrame:
    """Return one row per mention, with its entity and the name role and gender cues in its text."""
    matches = candidates.withColumn(
        "roles", F.expr(extract_name_roles("full_names"))
    ).selectExpr(
        "*", "posexplode(regexp_extract_all(row.text, pattern, 0)) AS (place, mention)"
    )
    return matches.selectExpr(
        "document",
        "place",
        "mention",
        f"{classify_mention('mention')} AS kind",
        "array_contains(roles.last, mention) AS ends_a_name",
        f"{female_lead('roles', 'mention')} AS female_lead",
    ).withColumn("value", F.expr(normalize_mention("kind", "mention")))


def _aggregate_entities(mentions: DataFrame) -> DataFrame:
    gender_vote_expr = "if(bool_or(ends_a_name), NULL, sum(female_lead)) AS female_lead"
    return mentions.groupBy("kind", "value").agg(F.expr(gender_vote_expr))
