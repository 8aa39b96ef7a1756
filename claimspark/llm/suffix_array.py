"""A distributed suffix array with longest common prefixes (LCP), using only DataFrame operations."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimspark.operators.running import lag_value, row_number, with_window_columns
from claimspark.sources.scratch import materialize

# Sorting is the expensive step, so the prefix length is doubled three times between sorts.
_PREFIX_GROWTH_FACTOR = 2**3
_END_SENTINEL = -1


def suffix_array(sequences: DataFrame) -> DataFrame:
    """Sort all suffixes of ``sequences`` (unique ``sequence`` id, non-negative ``symbols``).

    Returns one row per suffix: ``sequence``, 0-based ``offset``, 1-based ``rank``, and ``lcp``, the
    length of its common prefix with the previous suffix in rank order. Suffixes end with their
    sequence, and one that is a prefix of another sorts first. ``sequences`` is read three times.
    """
    ranked = with_window_columns(
        _compute_prefix_ranks(sequences),
        [],
        ["names", "sequence", "offset"],
        rank=row_number(),
        neighbour=lag_value(F.struct("sequence", "offset", "names", "preceding")),
    )
    return _with_lcp(ranked, sequences)


def _compute_prefix_ranks(sequences: DataFrame) -> DataFrame:
    """Rank the prefixes of every suffix by prefix doubling.

    ``names[k]`` is a rank that sorts like the first ``_PREFIX_GROWTH_FACTOR ** k`` symbols. A longer
    prefix is represented by the tuple of its parts' ranks, and sorting the distinct tuples gives
    the next ranks. A sequence leaves the active set once the prefix length covers all of it.
    """
    max_length = sequences.selectExpr("coalesce(max(size(symbols)), 0)").first()[0]
    active = sequences.selectExpr(
        "*", "posexplode(symbols) AS (offset, name)"
    ).selectExpr(
        "sequence",
        "offset",
        "size(symbols) AS length",
        "get(symbols, offset - 1) AS preceding",
        "array(name) AS names",
    )
    sequence_window = Window.partitionBy("sequence").orderBy("offset")
    part_cols = [f"part_{i}" for i in range(_PREFIX_GROWTH_FACTOR)]
    finished, prefix_len = [], 1
    while prefix_len < max_length:
        finished.append(active.filter(f"length <= {prefix_len}"))
        current_rank = F.element_at("names", -1)
        with_parts = active.filter(f"length > {prefix_len}").withColumns(
            {
                part_col: F.lead(current_rank, i * prefix_len, _END_SENTINEL).over(
                    sequence_window
                )
                for i, part_col in enumerate(part_cols)
            }
        )
        # Range partition boundaries are sampled, so materialize the ranks before using them.
        ranks = materialize(
            with_parts.select(part_cols)
            .distinct()
            .repartitionByRange(*part_cols)
            .sortWithinPartitions(*part_cols)
            .withColumn("name", F.monotonically_increasing_id())
        )
        reranked = with_parts.join(ranks, part_cols).withColumn(
            "names", F.expr("names || array(name)")
        )
        active, prefix_len = (
            materialize(reranked.select(active.columns)),
            prefix_len * _PREFIX_GROWTH_FACTOR,
        )
    return reduce(DataFrame.union, finished, active).drop("length")


def _with_lcp(ranked: DataFrame, sequences: DataFrame) -> DataFrame:
    """Add ``lcp``, comparing symbols only for irreducible LCP values.

    If a suffix and its neighbour have the same preceding symbol, the LCP is one less than at the
    previous offset. The remaining values sum to O(n log n) (Kärkkäinen, Manzini and Puglisi,
    2009). The first prefix rank that differs bounds the number of symbols to compare.
    """
    pairs = ranked.selectExpr(
        "sequence",
        "offset",
        "rank",
        "coalesce(neighbour.sequence, sequence) AS other",
        "coalesce(neighbour.offset, 0) AS other_offset",
        f"""CASE WHEN neighbour IS NULL THEN 0 WHEN preceding = neighbour.preceding THEN NULL
            ELSE int(power({_PREFIX_GROWTH_FACTOR}, {_common_prefix_length("names", "neighbour.names")})) END reach""",
    )
    with_neighbour_slice = _with_symbols(
        pairs, sequences, "other", "other_offset", "theirs"
    )
    with_both_slices = _with_symbols(
        with_neighbour_slice, sequences, "sequence", "offset", "ours"
    )
    compared = with_both_slices.withColumn(
        "lcp", F.expr(_common_prefix_length("ours", "theirs"))
    )
    match_end = "last(offset + lcp, true) OVER (PARTITION BY sequence ORDER BY offset)"
    return compared.selectExpr(
        "sequence", "offset", "rank", f"int({match_end} - offset) AS lcp"
    )


def _with_symbols(
    df: DataFrame,
    sequences: DataFrame,
    sequence_col: str,
    offset_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, a slice of ``reach`` symbols of a sequence starting at ``offset_col``.

    The ``explode`` makes Spark evaluate the slice in the join's generated code. If it were collapsed
    into the comparison, the whole sequence would first be copied for each of its suffixes.
    """
    joined = df.join(
        sequences.selectExpr(f"sequence AS {sequence_col}", "symbols"), sequence_col
    )
    slice_expr = (
        f"explode(array(slice(symbols, {offset_col} + 1, reach))) AS {output_col}"
    )
    return joined.selectExpr(*df.columns, slice_expr)


def _common_prefix_length(left: str, right: str) -> str:
    """Return SQL for the length of the common prefix of two arrays."""
    matches = f"zip_with({left}, {right}, (one, another) -> one <=> another)"
    return f"(array_position({matches} || array(false), false) - 1)"
