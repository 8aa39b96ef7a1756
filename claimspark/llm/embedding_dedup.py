"""Near-duplicate detection for embeddings, using binary codes and multi-index hashing.

1. Identical vectors are collapsed into one *point*, which is encoded as several hash keys.
2. Each key indexes one hash table. Points in the same bucket are a candidate pair if their full
   codes are within the Hamming radius and they did not collide in an earlier table, so each pair
   is checked only once.
3. Only points with a candidate are joined back to their vectors and verified by exact cosine.

Buckets are split into tiles of bounded size. A tile emits a link count and one edge per point
rather than every pair, so a large cluster of near duplicates spreads its computation over many
tasks and produces few rows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.functions.draws import DEFAULT_SEED, hash_uniform
from claimspark.llm.binary_codes import Quantiser
from claimspark.llm.components import connected_components, merge_labels
from claimspark.llm.tasks import map_tiles, ship_library
from claimspark.llm.vectors import (
    IS_VALID_EMBEDDING,
    as_matrix,
    group_by_dimension,
    normalize_rows,
)
from claimspark.operators.joins import join_summary
from claimspark.sources.scratch import materialize

_POINTS_PER_BUCKET = 4


def embedding_duplicate_groups(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    within: str | None = "label",
    recall: float = 0.999,
    sample_size: int = 4096,
    tile_size: int = 512,
) -> DataFrame:
    """Group near duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked when they have the same dimension, the same value in the ``within``
    column (if given) and a cosine similarity of at least ``min_cosine``. There are no false
    positives. The binary codes are trained on at most ``sample_size`` distinct vectors and sized to
    reach ``recall`` for pairs exactly at the threshold, validated on an equally large holdout set.
    ``n_links`` counts the other rows directly linked to a row, ``component_id`` is the smallest id
    in its connected component, and ``kept`` is true only for the row with that id.

    A row is kept without links if its id or ``within`` value is null, or if its vector is null,
    empty, all zeros, or contains a null or non-finite element. Duplicate rows are linked to each
    other, and rows with the same id belong to the same component. Empty input returns no rows, and
    other columns are ignored. ``tile_size`` controls the work per task without changing the result.
    """
    label = vectors[within] if within else F.lit(0)
    rows = vectors.select(
        F.expr("bigint(vec_id) vec_id"), "embedding", label.alias("label")
    )
    is_valid = f"""vec_id IS NOT NULL AND label IS NOT NULL AND {IS_VALID_EMBEDDING}
        AND (array_min(embedding) < 0 OR array_max(embedding) > 0)"""
    content_key = "xxhash64(label, size(embedding)) AS scope, xxhash64(embedding), hash(embedding)"
    rows = rows.withColumn(
        "content", F.expr(f"if({is_valid}, struct({content_key}), NULL)")
    )
    valid_rows = rows.filter("content IS NOT NULL")
    points = materialize(
        valid_rows.groupBy("content")
        .agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.any_value("embedding").alias("embedding"),
        )
        .withColumn("point", F.monotonically_increasing_id())
    )
    invalid_rows = rows.filter("content IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id", "true AS kept"
    )
    if not (n_points := points.count()):
        return invalid_rows

    key_bits = min(max((n_points // _POINTS_PER_BUCKET).bit_length(), 8), 31)
    quantiser = Quantiser.fit(
        _sample_unit_vectors(points, n_points, 2 * sample_size),
        min_cosine,
        recall,
        key_bits,
    )
    tiled = _assign_tiles(_encode_binary_codes(points, quantiser), tile_size)
    candidates = map_tiles(
        tiled,
        partial(_filter_rows_with_candidates, quantiser.radius),
        tiled.schema.toDDL(),
    )
    matches = materialize(
        map_tiles(
            candidates.join(points.drop("content"), "point"),
            partial(_rerank, quantiser.radius, min_cosine),
            "point bigint, node bigint, root bigint, links bigint",
        )
    )
    point_results = (
        points.drop("embedding")
        .join(
            matches.groupBy("point").agg(F.sum("links").alias("links")), "point", "left"
        )
        .join(connected_components(matches.select("node", "root")), "node", "left")
    )
    grouped = valid_rows.join(point_results, "content").selectExpr(
        "vec_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(root, node) AS component_id",
        "vec_id = coalesce(root, node) AS kept",
    )
    return grouped.union(invalid_rows)


def _sample_unit_vectors(points: DataFrame, n_points: int, size: int) -> np.ndarray:
    """Sample by content hash and return the unit vectors of the most common dimension."""
    hashed = points.select(
        hash_uniform("content", DEFAULT_SEED, "sample").alias("lot"), "embedding"
    )
    sample = (
        hashed.filter(F.col("lot") < 2 * (size + 20) / n_points)
        .orderBy("lot")
        .limit(size)
    )
    matrices = [matrix for _, matrix in group_by_dimension(sample.toArrow())]
    return normalize_rows(max(matrices, key=len))


def _encode_binary_codes(points: DataFrame, quantiser: Quantiser) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in group_by_dimension(pa.Table.from_batches([batch])):
                keys = quantiser.keys(normalize_rows(matrix)).astype(np.int32)
                code = pa.FixedSizeListArray.from_arrays(keys.ravel(), quantiser.tables)
                code = code.cast(pa.list_(pa.int32()))
                yield from rows.drop("embedding").append_column(
                    "code", code
                ).to_batches()

    ship_library(points.sparkSession)
    rows = points.select("point", "content.scope", "embedding")
    return materialize(
        rows.mapInArrow(encode, "point bigint, scope bigint, code array<int>")
    )


def _assign_tiles(codes: DataFrame, tile_size: int) -> DataFrame:
    """Split each bucket into parts and assign one tile to every pair of parts.

    Two different parts get ``side`` -1 and 1. A part paired with itself gets ``side`` 0.
    """
    postings = codes.selectExpr("*", "posexplode(code) AS (table, key)").selectExpr(
        "xxhash64(scope, table, key) AS bucket", "table", "point", "code"
    )
    buckets = postings.groupBy("bucket").count().filter("count > 1")
    part_counts = buckets.selectExpr(
        "bucket", f"int(ceil(count / {tile_size})) AS parts"
    )
    return (
        join_summary(postings, part_counts, ["bucket"])
        .selectExpr(
            "*", "pmod(hash(point), parts) own", "explode(sequence(0, parts - 1)) met"
        )
        .selectExpr(
            "xxhash64(bucket, least(own, met), greatest(own, met)) AS tile",
            "int(sign(own - met)) AS side",
            "table",
            "point",
            "code",
        )
    )


def _generate_candidate_pairs(
    seats: pa.Table, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of candidate pairs across all tiles, one batch per row offset."""
    tiles, sides, tables = (
        seats[name].to_numpy() for name in ("tile", "side", "table")
    )
    codes = as_matrix(seats["code"])
    tile_ends = np.searchsorted(tiles, tiles, side="right")
    indices, offset = np.arange(len(seats)), 1
    while len(indices := indices[indices + offset < tile_ends[indices]]):
        left = indices[sides[indices] == -sides[indices + offset]]
        diff_bits = codes[left] ^ codes[left + offset]
        is_first_collision = diff_bits.argmin(axis=1) == tables[left]
        distances = np.bitwise_count(diff_bits[is_first_collision]).sum(axis=1)
        if len(left := left[is_first_collision][distances <= radius]):
            yield left, left + offset
        offset += 1


def _filter_rows_with_candidates(radius: int, seats: pa.Table) -> pa.Table:
    has_candidate = np.zeros(len(seats), bool)
    for left, right in _generate_candidate_pairs(seats, radius):
        has_candidate[left] = has_candidate[right] = True
    return seats.filter(has_candidate)


def _rerank(radius: int, min_cosine: float, seats: pa.Table) -> pa.Table:
    """Verify candidate pairs by exact cosine similarity.

    For each tile row with a match, returns the number of input rows it links to and the smallest
    node of its component within the tile.
    """
    results = []
    for rows, matrix in group_by_dimension(
        seats.sort_by([("tile", "ascending"), ("node", "ascending")])
    ):
        unit_vectors = normalize_rows(matrix)
        copies = rows["copies"].to_numpy()
        labels = np.arange(len(rows))
        n_links = np.zeros(len(rows), np.int64)
        for left, right in _generate_candidate_pairs(rows, radius):
            is_match = (
                np.einsum("ij,ij->i", unit_vectors[left], unit_vectors[right])
                >= min_cosine
            )
            left, right = left[is_match], right[is_match]
            n_links[left] += copies[right]
            n_links[right] += copies[left]
            merge_labels(labels, left, right)
        edges = rows.select(["point", "node"]).append_column(
            "root", rows["node"].take(labels)
        )
        results.append(
            edges.append_column("links", pa.array(n_links)).filter(n_links > 0)
        )
    return pa.concat_tables(results)
