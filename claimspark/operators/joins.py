"""Many-to-one joins between fact rows and a table that may be too large to broadcast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.operators.skew import HotKeys
from claimspark.session import estimate_size_bytes

# Bitmaps get one 64-bit word per this many bytes of stored keys, clamped to 8-32 MB in total.
_KEY_BYTES_PER_WORD = 32
_MIN_BITMAP_WORDS = 1 << 20
_BITMAP_WORDS = 1 << 22
# Pack many bitmap words into each broadcast row to amortize the per-row overhead of several words.
_WORDS_PER_ROW = 32
# A key that takes 5 bytes in a compressed file takes about 80 in a broadcast hash table.
_KEY_EXPANSION = 16


def join_providers(
    claims: DataFrame, providers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join claims to providers. An inner join drops claims with a null or unknown provider."""
    return join_dimension(claims, providers, ["provider_id"], how)


def attach_drg(claims: DataFrame, catalog: DataFrame, how: str = "inner") -> DataFrame:
    """Join claims to the DRG catalog. An inner join drops claims with an unknown code."""
    return join_dimension(claims, catalog, ["drg_code"], how)


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str = "claim_id",
    match_nulls: bool = False,
    typical_facts: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension on ``keys`` with a skew-tolerant inner, left, semi or anti join.

    If the dimension is within the session's broadcast threshold, Spark broadcasts it and the facts
    are not shuffled. Otherwise a shuffle join is used and hot keys are salted: their fact rows are
    distributed across partitions by a hash of ``spread_by``, and only their dimension rows are
    replicated. Set ``match_nulls`` for a null-safe join.

    If ``facts`` is streaming or expensive to compute, pass ``typical_facts``, a table with the
    same hot keys, to be sampled instead.
    """
    keys = list(keys)
    if any(
        facts.schema[key].dataType != dimension.schema[key].dataType for key in keys
    ):
        raise TypeError(
            f"To be hashed alike, {keys} must have the same types on both sides."
        )
    if not fits_broadcast(dimension):
        hot_keys = HotKeys.of(facts if typical_facts is None else typical_facts, keys)
        if hot_keys:
            facts = facts.selectExpr(
                "*", f"pmod(hash({spread_by}), {hot_keys.pieces}) AS _salt"
            )
            dimension = dimension.selectExpr(
                "*", f"explode(sequence(0, {hot_keys.pieces} - 1)) _salt"
            )
            keys.append("_salt")
    if match_nulls:
        return null_safe_join(facts, dimension, keys, how).drop("_salt")
    return facts.join(dimension, keys, how).drop("_salt")


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to their group aggregates in a way that lets Spark split skewed partitions.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    An aggregate is already partitioned by its keys and would not be shuffled again, so the keys
    are recomputed with a no-op expression to force a shuffle.
    """
    return df.join(
        summary.withColumns({key: F.greatest(key, key) for key in keys}), [*keys], how
    )


def semi_join_on_hashes(df: DataFrame, hashes: DataFrame, hash_col: str) -> DataFrame:
    """Return the rows of ``df`` whose 64-bit hash is in ``hashes``, which must be distinct.

    If ``hashes`` is too large to broadcast, ``df`` is first prefiltered with a bounded-size bitmap
    of the hashes, so few non-matching rows are shuffled.
    """
    if not fits_broadcast(hashes):
        df, _ = _split_by_hash_bitmap(df, hashes, hash_col)
    return df.join(hashes, hash_col)


def anti_join_on_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Anti join ``df`` against ``keys_df`` without shuffling most of ``df``.

    If ``keys_df`` is too large to broadcast, ``df`` is scanned twice and only the rows that match
    a bitmap of the keys are shuffled.
    """
    keys_df = keys_df.select(F.col(key).cast(df.schema[key].dataType).alias(key))
    if fits_broadcast(keys_df, _KEY_EXPANSION):
        return df.join(keys_df, key, "left_anti").select(df.columns)
    candidates_df, unmatched_df = _split_by_hash_bitmap(df, keys_df, f"xxhash64({key})")
    flagged_keys_df = keys_df.withColumn("_is_listed", F.lit(True)).hint("merge")
    # Use an outer join because Spark would push an anti join down below the bitmap filter.
    joined_df = candidates_df.join(flagged_keys_df, key, "left")
    return unmatched_df.union(joined_df.filter("_is_listed IS NULL").select(df.columns))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating nulls as equal, as ``groupBy`` does."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def fits_broadcast(df: DataFrame, expansion_factor: int = 1) -> bool:
    """Check if Spark's size estimate times ``expansion_factor`` fits the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) * expansion_factor <= threshold


def _split_by_hash_bitmap(
    df: DataFrame, keys_df: DataFrame, hash_expr: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose hash may be in ``keys_df`` and rows whose hash is definitely not.

    The bitmap is capped at ``_BITMAP_WORDS`` words regardless of the size of ``keys_df``. Both
    outputs use the same join, so a query that reads both broadcasts the bitmap only once.
    """
    target_words = max(
        estimate_size_bytes(keys_df) // _KEY_BYTES_PER_WORD, _MIN_BITMAP_WORDS
    )
    word_index = f"pmod(shiftright({hash_expr}, 6), {min(target_words, _BITMAP_WORDS)})"
    block_expr = f"{word_index} div {_WORDS_PER_ROW} AS _block"
    word_offset = f"int({word_index} % {_WORDS_PER_ROW})"
    bit_mask = f"shiftleft(1L, int({hash_expr} & 63))"
    word_aggs = ", ".join(
        f"bit_or(IF(_place = {n}, _bit, 0L))" for n in range(_WORDS_PER_ROW)
    )
    bitmap = (
        keys_df.selectExpr(
            block_expr, f"{word_offset} AS _place", f"{bit_mask} AS _bit"
        )
        .groupBy("_block")
        .agg(F.expr(f"array({word_aggs}) AS _words"))
    )
    joined_df = df.selectExpr("*", block_expr).join(
        F.broadcast(bitmap), "_block", "left"
    )
    is_candidate = F.expr(f"(coalesce(_words[{word_offset}], 0L) & {bit_mask}) != 0")
    return joined_df.filter(is_candidate).select(df.columns), joined_df.filter(
        ~is_candidate
    ).select(df.columns)
