"""Deduplication of repeated runs of lines, using only DataFrame operations.

1. Lines are mapped to ids. A unique line cannot be part of a repeat, so only the *segments* of
   repeated lines between unique lines are processed further, and identical segments only once.
2. A suffix array over the segments groups runs by common prefix. Suffixes that share their first
   ``depth`` lines form an interval in which the longest common prefix (LCP) is at least ``depth``.
3. In each interval the earliest suffix is the original and the rest are duplicates. Together their
   lines cover the maximal repeated runs.
4. Runs below the minimum length are filtered by frequency instead. Each line of a frequent run is
   at least as frequent as the run, so counting individual lines finds them all.

Only hashes and numbers are shuffled until a final join attaches the line numbers to delete to each
document.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.llm.rewriting import unwrap_row, wrap_row
from claimspark.llm.suffix_array import suffix_array
from claimspark.operators.joins import join_summary
from claimspark.operators.running import forward_fill, with_window_columns
from claimspark.sources.scratch import materialize

# ``version`` is a hash of the text, which distinguishes different texts with the same id.
_DOCUMENT_KEY = ["doc_id", "version"]


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 50, min_count: int = 10
) -> DataFrame:
    """Remove duplicate runs of lines, keeping the first occurrence, and add ``n_lines_removed``.

    A run is a sequence of consecutive lines in one document totalling at least ``min_chars``
    characters. It is a duplicate if the same lines also start earlier, ordered by ``doc_id`` and
    then line number. A line that occurs at least ``min_count`` times in the corpus is boilerplate
    and counts as a run regardless of length. A repeat is therefore kept only if it is both short
    and rare, and so likely coincidental. Lines are split on line feeds and compared with
    surrounding whitespace trimmed. Blank lines are not counted and are kept or removed with the
    preceding line. Removing the last line also removes the line breaks before it.

    Null and empty texts are unchanged, and a text may become empty. Rows with a null id pass
    through without being compared. Rows with the same id and text count as one document; different
    texts with the same id are ordered by hash. Other columns are preserved, except that an existing
    ``n_lines_removed`` column is overwritten.
    """
    if min_chars < 1:
        raise ValueError("A run needs at least one character.")
    if min_count < 2:
        raise ValueError("Boilerplate occurs at least twice.")
    rows = wrap_row(docs).selectExpr(
        "row", "row.doc_id", "xxhash64(row.text) AS version"
    )
    all_segments = materialize(_group_consecutive_lines(_find_repeated_lines(rows)))
    segments = all_segments.filter(f"total_chars >= {min_chars}")
    start = F.struct(*_DOCUMENT_KEY, F.col("numbers")[0].alias("number"))
    distinct_segments = materialize(
        segments.groupBy("symbols", "chars")
        .agg(F.min(F.struct(start.alias("start"), "numbers")).alias("first"))
        .selectExpr(
            "monotonically_increasing_id() AS sequence", "symbols", "chars", "first.*"
        )
    )
    duplicate_segments = (
        segments.join(distinct_segments.select("symbols", "start"), "symbols")
        .filter(start != F.col("start"))
        .select(*_DOCUMENT_KEY, "numbers")
    )
    lines_to_delete = (
        duplicate_segments.union(
            _find_duplicate_run_lines(distinct_segments, min_chars)
        )
        .union(_find_short_boilerplate(all_segments, min_chars, min_count))
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.array_distinct(F.flatten(F.collect_list("numbers"))).alias("deleted"))
    )
    return _remove_deleted_lines(rows.join(lines_to_delete, _DOCUMENT_KEY, "left"))


def _trim_line(line: str) -> str:
    return rf"btrim({line}, ' \t\r')"


def _find_repeated_lines(rows: DataFrame) -> DataFrame:
    """Return the lines that occur more than once.

    ``number`` is the index among a document's non-blank lines, and ``symbol`` is the content id.
    """
    lines = f"filter(transform(split(row.text, '\n'), l -> {_trim_line('l')}), l -> l != '')"
    hashed = materialize(
        rows.filter("doc_id IS NOT NULL")
        .selectExpr(*_DOCUMENT_KEY, f"posexplode({lines}) AS (number, line)")
        .selectExpr(
            *_DOCUMENT_KEY,
            "number",
            "length(line) AS chars",
            "xxhash64(line) AS hash",
            "xxhash64(0, line) AS second_hash",
        )
    )
    hash_cols = ["hash", "second_hash"]
    repeated = hashed.groupBy(*hash_cols).count().filter("count > 1")
    ids = materialize(
        repeated.selectExpr(*hash_cols, "monotonically_increasing_id() AS symbol")
    )
    return hashed.join(ids, hash_cols)


def _group_consecutive_lines(lines: DataFrame) -> DataFrame:
    """Group consecutive lines into segments (gaps and islands).

    Each segment has ``numbers``, ``symbols`` and ``chars`` arrays and a ``total_chars`` sum.
    """
    line_rank = (
        f"dense_rank() OVER (PARTITION BY {', '.join(_DOCUMENT_KEY)} ORDER BY number)"
    )
    return (
        lines.withColumn("gaps_before", F.expr(f"number - {line_rank}"))
        .groupBy(*_DOCUMENT_KEY, "gaps_before")
        .agg(F.expr("sort_array(collect_set(struct(number, symbol, chars))) AS lines"))
        .selectExpr(
            *_DOCUMENT_KEY,
            "lines.number AS numbers",
            "lines.symbol AS symbols",
            "lines.chars",
        )
        .selectExpr(
            "*", "aggregate(chars, 0L, (total, more) -> total + more) AS total_chars"
        )
    )


def _find_short_boilerplate(
    segments: DataFrame, min_chars: int, min_count: int
) -> DataFrame:
    """Return the ``numbers`` of duplicates of short lines that occur at least ``min_count`` times.

    Lines are counted over the segments, so a document with duplicate rows is counted only once.
    """
    lines = segments.selectExpr(
        *_DOCUMENT_KEY,
        "inline(arrays_zip(numbers, symbols, chars)) AS (number, symbol, size)",
    ).filter(f"size < {min_chars}")
    position = F.struct(*_DOCUMENT_KEY, "number")
    frequent = (
        lines.groupBy("symbol")
        .agg(F.count("*").alias("count"), F.min(position).alias("original"))
        .filter(f"count >= {min_count}")
    )
    return (
        join_summary(lines, frequent, ["symbol"])
        .filter(position != F.col("original"))
        .selectExpr(*_DOCUMENT_KEY, "array(number) AS numbers")
    )


def _find_shortest_runs(segments: DataFrame, min_chars: int) -> DataFrame:
    """Return ``offset`` and ``depth`` of the shortest runs starting and ending at each line.

    Every line of a repeated run is covered by one of these runs within it, so LCP intervals are
    only needed at these depths.
    """
    window = "PARTITION BY sequence ORDER BY"
    ahead = f"{window} before RANGE BETWEEN CURRENT ROW AND {min_chars - 1} FOLLOWING"
    behind = f"{window} through RANGE BETWEEN {min_chars - 1} PRECEDING AND CURRENT ROW"
    return (
        segments.selectExpr("sequence", "posexplode(chars) AS (offset, size)")
        .selectExpr("*", f"sum(size) OVER ({window} offset) AS through")
        .selectExpr("*", "through - size AS before")
        .selectExpr(
            "sequence",
            "offset AS line",
            f"if(sum(size) OVER ({ahead}) >= {min_chars}, count(*) OVER ({ahead}), NULL) ahead",
            f"if(sum(size) OVER ({behind}) >= {min_chars}, count(*) OVER ({behind}), NULL) behind",
        )
        .selectExpr(
            "sequence",
            "stack(2, line, ahead, line + 1 - int(behind), behind) AS (offset, depth)",
        )
        .filter("depth IS NOT NULL")
        .distinct()
    )


def _find_duplicate_run_lines(segments: DataFrame, min_chars: int) -> DataFrame:
    """Return the line ``numbers`` in each segment's first occurrence that repeat an earlier run."""
    runs = suffix_array(segments).join(
        _find_shortest_runs(segments, min_chars), ["sequence", "offset"]
    )
    runs = materialize(runs.join(segments.select("sequence", "start"), "sequence"))
    interval_start = F.when(F.col("lcp") < F.col("depth"), F.col("rank"))
    interval_runs = materialize(
        with_window_columns(
            runs, ["depth"], ["rank"], interval=forward_fill(interval_start)
        )
    )
    position = F.struct("start", "offset")
    originals = interval_runs.groupBy("depth", "interval").agg(
        F.min(position).alias("original")
    )
    offsets = (
        join_summary(interval_runs, originals, ["depth", "interval"])
        .filter(position != F.col("original"))
        .selectExpr(
            "sequence", "explode(sequence(offset, offset + int(depth) - 1)) AS offset"
        )
        .groupBy("sequence")
        .agg(F.collect_set("offset").alias("offsets"))
    )
    return join_summary(segments, offsets, ["sequence"]).selectExpr(
        "start.doc_id",
        "start.version",
        "transform(offsets, offset -> numbers[offset]) AS numbers",
    )


def _remove_deleted_lines(rows: DataFrame) -> DataFrame:
    # Each piece is one non-blank line plus the blank lines that follow it.
    pieces = r"regexp_extract_all(row.text, r'\G[ \t\r\n]*+[^\n]++(?:[ \t\r\n]*(?:\n|\z))?', 0)"
    kept_indices = "array_except(sequence(0, size(pieces) - 1), deleted)"
    trim_chars = r"if(array_contains(deleted, size(pieces) - 1), '\r\n', '')"
    kept_text = f"trim(TRAILING {trim_chars} FROM array_join(transform({kept_indices}, n -> pieces[n]), ''))"
    # Bind the pieces to a lambda variable. As a column, they would be recomputed for every line
    # when a downstream filter on the new text inlines the expression.
    text = f"if(deleted IS NULL, row.text, transform(array({pieces}), pieces -> {kept_text})[0])"
    n_removed = F.expr("bigint(coalesce(array_size(deleted), 0))")
    return unwrap_row(rows, text=F.expr(text), n_lines_removed=n_removed)
