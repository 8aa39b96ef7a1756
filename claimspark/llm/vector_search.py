"""Exact top-k search by inner product over a vector-approximation file (Weber et al., 1998).

The index is a table of pages. For each of its vectors, a page stores the quantization cell of every
component, a few bits each, and in another column the exact vector. Cells give lower and upper
bounds on a score. The filter phase scans only the cells, in tiles that pair a block of queries with
a group of pages, and computes a lower bound (``floor``) on each query's k-th score. The refinement
phase reads only pages that can reach this threshold, and scores their exact vectors in descending
order of upper bound until no remaining vector can enter the top k.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimspark.llm.tasks import map_tiles, find_equal_runs, ship_library
from claimspark.llm.vectors import IS_VALID_EMBEDDING, as_matrix, group_by_dimension
from claimspark.session import get_shuffle_partitions
from claimspark.sources.scratch import materialize

# Approximate number of query components and of quantization cells per tile.
_QUERY_COMPONENTS_PER_TILE = 1 << 19
_CELLS_PER_TILE = 1 << 24
_BOUNDS_PER_BATCH = 1 << 20
_MAX_INTEGER_SCORE = 9.2e18

_CELL_COLUMNS = ("page", "vec_ids", "marks", "cells")
_SCORE_BOUNDS_SCHEMA = pa.schema(
    {
        "query": pa.int64(),
        "page": pa.int64(),
        "best": pa.float64(),
        "sure": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class ApproximationFile:
    """An index of all valid vectors. ``pages`` is a regular DataFrame and can be persisted."""

    pages: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, bits: int = 6, page_size: int = 2048
    ) -> "ApproximationFile":
        """Index ``vec_id`` and ``embedding`` in one pass without a shuffle.

        Each page quantizes every dimension into ``2 ** bits`` equal-frequency cells. Rows with a
        null id are dropped, as are vectors that are null, empty, or contain a null or non-finite
        component. Rows are not deduplicated, and other columns are ignored.
        """
        if not 1 <= bits <= 8:
            raise ValueError("A cell number takes from 1 to 8 bits.")
        valid_df = _filter_valid_vectors(vectors)
        embedding_type = valid_df.schema["embedding"].dataType.simpleString()
        schema = f"dims int, vec_ids array<bigint>, marks binary, cells binary, exact {embedding_type}"
        ship_library(vectors.sparkSession)
        pages = valid_df.mapInArrow(partial(_write_pages, bits, page_size), schema)
        return cls(
            materialize(pages.withColumn("page", F.monotonically_increasing_id()))
        )

    def search(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` hits per query.

        ``queries`` has ``vec_id`` and ``embedding``; it is filtered like the index and
        deduplicated. Candidates are the vectors with the same dimension and a different id. Ties go
        to the smaller id. Integer vectors give exact integer scores, clamped to +/-9.2e18, and
        others give doubles. The result is empty if there are no queries or no vectors.

        A large group of queries with the same embedding (a ``crowd``) is searched once, with a null
        id. Only the members that appear in that result, at most ``k``, need a separate search to
        exclude their self-match.
        """
        if k < 1:
            raise ValueError("Ask for at least one result.")
        query_df = _filter_valid_vectors(queries).distinct()
        query_df = materialize(
            query_df.withColumn("query", F.monotonically_increasing_id())
        )
        groups = query_df.groupBy("embedding").agg(
            F.expr("min(query) crowd"), F.expr("count(*) size")
        )
        large_groups = materialize(groups.filter(f"size > {k + 1}").drop("size"))
        if large_groups.isEmpty():
            return self._best(query_df, k).drop("query")

        ungrouped = query_df.join(large_groups, "embedding", "left_anti")
        group_queries = large_groups.selectExpr(
            "bigint(NULL) AS vec_id", "embedding", "crowd AS query"
        )
        hits = materialize(
            self._best(materialize(ungrouped.unionByName(group_queries)), k)
        )
        group_hits = hits.filter("query_id IS NULL").withColumnRenamed("query", "crowd")
        members = query_df.join(large_groups, "embedding")
        self_matched = materialize(
            members.join(group_hits, ["crowd", "vec_id"], "left_semi").drop("crowd")
        )
        other_members = members.join(self_matched, "query", "left_anti").selectExpr(
            "crowd", "vec_id query_id"
        )
        direct_hits = (
            hits.filter("query_id IS NOT NULL")
            .union(self._best(self_matched, k))
            .drop("query")
        )
        return direct_hits.unionByName(
            other_members.join(group_hits.drop("query_id"), "crowd").drop("crowd")
        )

    def _best(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` hits for materialized queries, keyed by the unique ``query``."""
        queries = queries.withColumn("dims", F.size("embedding"))
        num_components = queries.selectExpr("coalesce(sum(dims), 1)").first()[0]
        blocks = math.ceil(num_components / _QUERY_COMPONENTS_PER_TILE)
        queries = queries.withColumn("block", F.expr(f"pmod(hash(query), {blocks})"))

        scored = self._read_exactly(queries, self._pages_to_open(queries, blocks, k), k)
        rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        ranked = scored.withColumn("rank", F.row_number().over(rank_window)).filter(
            f"rank <= {k}"
        )
        return ranked.select("query", "query_id", "rank", "vec_id", "score")

    def _pages_to_open(self, queries: DataFrame, blocks: int, k: int) -> DataFrame:
        """Return each ``query``, its score threshold ``floor``, and each ``page`` not pruned."""
        num_cells = self.pages.selectExpr(
            "coalesce(sum(size(vec_ids) * dims), 1)"
        ).first()[0]
        num_partitions = get_shuffle_partitions(queries.sparkSession)
        num_page_buckets = math.ceil(
            max(num_cells / _CELLS_PER_TILE, num_partitions / blocks)
        )
        pages = self.pages.selectExpr(
            *_CELL_COLUMNS,
            "dims",
            f"pmod(hash(page), {num_page_buckets}) AS lane",
            f"explode(sequence(0, {blocks - 1})) AS block",
        )
        tile_queries = queries.join(
            pages.select("dims", "block", "lane").distinct(), ["dims", "block"]
        )
        tiles = tile_queries.unionByName(pages, allowMissingColumns=True)
        score_bounds = materialize(
            map_tiles(
                tiles.withColumn("tile", F.xxhash64("dims", "block", "lane")),
                partial(_scan_cells, k),
                "query bigint, page bigint, best double, sure array<double>",
            )
        )
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("floor")))
        lower_bounds = score_bounds.selectExpr(
            "query", "explode(sure) AS floor"
        ).withColumn("place", rank)
        with_threshold = score_bounds.join(lower_bounds.filter(f"place = {k}"), "query")
        return with_threshold.filter("best >= floor").select("query", "page", "floor")

    def _read_exactly(
        self, queries: DataFrame, candidate_pages: DataFrame, k: int
    ) -> DataFrame:
        """Compute the exact scores of each query's top ``k`` in each of its candidate pages."""
        tile_queries = candidate_pages.join(queries, "query")
        pages = self.pages.join(tile_queries.select("page", "block").distinct(), "page")
        tiles = tile_queries.unionByName(pages, allowMissingColumns=True)
        dtypes = dict(tiles.dtypes)
        score_type = (
            "bigint"
            if dtypes["embedding"] == dtypes["exact"] == "array<bigint>"
            else "double"
        )
        return map_tiles(
            tiles.withColumn("tile", F.xxhash64("page", "block")),
            partial(_refine_tiles, k),
            f"query bigint, query_id bigint, vec_id bigint, score {score_type}",
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    element_type = vectors.schema["embedding"].dataType.elementType.simpleString()
    wide_type = "bigint" if element_type.endswith("int") else "double"
    cast_df = vectors.selectExpr(
        "bigint(vec_id) vec_id", f"embedding::array<{wide_type}> AS embedding"
    )
    return cast_df.filter(f"vec_id IS NOT NULL AND {IS_VALID_EMBEDDING}")


def _write_pages(
    bits: int, page_size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, matrix in group_by_dimension(pa.Table.from_batches([batch])):
            for indices in np.array_split(
                np.arange(len(rows)), math.ceil(len(rows) / page_size)
            ):
                yield _build_page(
                    rows["vec_id"].to_numpy()[indices], matrix[indices], bits
                )


def _build_page(vec_ids: np.ndarray, vectors: np.ndarray, bits: int) -> pa.RecordBatch:
    """Quantize vectors into a single page.

    Cell ``c`` of dimension ``d`` spans ``marks[0, c, d]`` to ``marks[1, c, d]``.
    """
    order = np.argsort(vectors, axis=0)
    cell_size = math.ceil(len(vectors) / 2**bits)
    cell_starts = np.arange(2**bits) * cell_size
    sorted_values = np.take_along_axis(vectors, order, 0).astype(np.float64)
    cell_edges = sorted_values.take(
        [cell_starts, cell_starts + cell_size - 1], axis=0, mode="clip"
    )
    cells = np.empty(vectors.shape, np.uint8)
    np.put_along_axis(cells, order, np.arange(len(vectors))[:, None] // cell_size, 0)
    cell_bits = np.unpackbits(cells.reshape(-1, 1), axis=1)[:, -bits:]
    return pa.record_batch(
        {
            "dims": pa.array([vectors.shape[1]], pa.int32()),
            "vec_ids": [vec_ids],
            "marks": [cell_edges.tobytes()],
            "cells": [np.packbits(cell_bits).tobytes()],
            "exact": [vectors.ravel()],
        }
    )


class _PageCells:
    """The quantization cells of one page, decoded into a bounding box per vector."""

    def __init__(self, page: pa.Table):
        self.vec_ids = page["vec_ids"][0].values.to_numpy()
        dims = page["dims"][0].as_py()
        cell_edges = np.frombuffer(page["marks"][0].as_buffer(), np.float64).reshape(
            2, -1, dims
        )
        bits = (cell_edges.shape[1] - 1).bit_length()
        packed = np.frombuffer(page["cells"][0].as_buffer(), np.uint8)
        cell_bits = np.unpackbits(
            packed, count=len(self.vec_ids) * dims * bits
        ).reshape(-1, bits)
        cells = (cell_bits @ (1 << np.arange(bits)[::-1])).reshape(-1, dims)
        low, high = (np.take_along_axis(edges, cells, 0) for edges in cell_edges)
        self._centres = (low + high) / 2
        # The margin far exceeds the rounding error that can accumulate in a sum of doubles.
        self._radii = (high - low) / 2 + 1e-10 * (np.abs(low) + np.abs(high))

    def bounds(
        self, queries: pa.Table
    ) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
        """Yield batches of queries with the lower and upper score bounds for each vector."""
        batch_size = max(_BOUNDS_PER_BATCH // len(self.vec_ids), 1)
        for start in range(0, len(queries), batch_size):
            batch = queries.slice(start, batch_size)
            query_matrix = as_matrix(batch["embedding"])
            midpoint = query_matrix @ self._centres.T
            max_error = np.abs(query_matrix * 1.0) @ self._radii.T
            lower = midpoint - max_error
            upper = midpoint + max_error
            if query_matrix.dtype.kind == "i":
                lower = np.minimum(lower, _MAX_INTEGER_SCORE)
                upper = np.maximum(upper, -_MAX_INTEGER_SCORE)
            is_self_match = (
                batch["vec_id"].fill_null(0).to_numpy()[:, None] == self.vec_ids
            )
            is_self_match &= batch["vec_id"].is_valid().to_numpy()[:, None]
            lower[is_self_match] = upper[is_self_match] = -np.inf
            yield batch, lower, upper


def _iter_queries_and_pages(
    rows: pa.Table,
) -> Iterator[tuple[pa.Table, list[pa.Table]]]:
    for start, stop in find_equal_runs(rows["tile"].to_numpy()):
        tile = rows.slice(start, stop - start)
        queries, pages = tile.filter(tile["query"].is_valid()), tile.filter(
            tile["query"].is_null()
        )
        if len(queries):
            yield queries, [pages.slice(row, 1) for row in range(len(pages))]


def _top_k_per_row(k: int, *matrices: np.ndarray) -> np.ndarray:
    """Return each row's ``k`` largest values, padded with -inf, with the smallest in column 0."""
    stacked = np.hstack([np.full((len(matrices[0]), k), -np.inf), *matrices])
    return np.partition(stacked, -k, axis=1)[:, -k:].copy()


def _scan_cells(k: int, rows: pa.Table) -> pa.Table:
    """Compute score bounds for each query and candidate page.

    ``best`` is the highest upper bound, and ``sure`` holds the ``k`` highest lower bounds.
    """
    results = [_SCORE_BOUNDS_SCHEMA.empty_table()]
    for queries, pages in _iter_queries_and_pages(rows):
        top_k = np.empty((len(queries), 0))
        candidates = []
        for page in pages:
            bounds = _PageCells(page).bounds(queries)
            batch_bounds = [
                (_top_k_per_row(k, lower), upper.max(axis=1))
                for _, lower, upper in bounds
            ]
            top_lower, max_upper = map(np.concatenate, zip(*batch_bounds))
            top_k = _top_k_per_row(k, top_k, top_lower)
            query_idx = np.flatnonzero(max_upper >= top_k[:, 0])
            candidates.append(
                (
                    page["page"][0].as_py(),
                    query_idx,
                    max_upper[query_idx],
                    top_lower[query_idx],
                )
            )
        for page, query_idx, max_upper, top_lower in candidates:
            columns = [
                queries["query"].take(query_idx),
                np.full(len(max_upper), page),
                max_upper,
                list(top_lower),
            ]
            results.append(
                pa.table(columns, schema=_SCORE_BOUNDS_SCHEMA).filter(
                    max_upper >= top_k[query_idx, 0]
                )
            )
    return pa.concat_tables(results)


def _refine_tiles(k: int, rows: pa.Table) -> pa.Table:
    results = []
    for queries, (page,) in _iter_queries_and_pages(rows):
        cells = _PageCells(page)
        exact = as_matrix(page["exact"]).reshape(len(cells.vec_ids), -1)
        for batch, _, upper in cells.bounds(queries):
            results.append(_refine(k, batch, upper, cells.vec_ids, exact))
    return pa.concat_tables(results)


def _refine(
    k: int, queries: pa.Table, upper: np.ndarray, vec_ids: np.ndarray, exact: np.ndarray
) -> pa.Table:
    """Score vectors by descending upper bound, in growing batches, until none can make top k."""
    query_matrix = as_matrix(queries["embedding"])
    thresholds = queries["floor"].to_numpy().copy()
    query_idx, vector_idx = np.nonzero(
        (upper >= thresholds[:, None]) & (upper > -np.inf)
    )
    order = np.lexsort((-upper[query_idx, vector_idx], query_idx))
    query_idx = query_idx[order]
    vector_idx = vector_idx[order]
    pair_upper = upper[query_idx, vector_idx]
    bound_rank = _rank_within_groups(query_idx)

    scores = np.zeros(len(query_idx), np.result_type(query_matrix, exact))
    pending = np.arange(len(query_idx))
    top_k = np.arange(0)
    rank_limit = 0
    while len(
        pending := pending[pair_upper[pending] >= thresholds[query_idx[pending]]]
    ):
        rank_limit += min(
            rank_limit + k, max(_BOUNDS_PER_BATCH // query_matrix.size, 1)
        )
        batch = pending[bound_rank[pending] < rank_limit]
        pending = pending[bound_rank[pending] >= rank_limit]
        scores[batch] = _inner_products(
            query_matrix[query_idx[batch]], exact[vector_idx[batch]]
        )
        top_k = np.concatenate([top_k, batch])
        top_k = top_k[
            np.lexsort((vec_ids[vector_idx[top_k]], -scores[top_k], query_idx[top_k]))
        ]
        ranks = _rank_within_groups(query_idx[top_k])
        kth = top_k[ranks == k - 1]
        top_k = top_k[ranks < k]
        thresholds[query_idx[kth]] = np.maximum(thresholds[query_idx[kth]], scores[kth])

    hits = queries.select(["query", "vec_id"]).rename_columns(["query", "query_id"])
    hits = hits.take(query_idx[top_k]).append_column(
        "vec_id", pa.array(vec_ids[vector_idx[top_k]])
    )
    return hits.append_column("score", pa.array(scores[top_k]))


def _rank_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group in a sorted array."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    scores = np.einsum("ij,ij->i", left, right)
    if scores.dtype.kind == "i":
        float_scores = np.einsum("ij,ij->i", left, right, dtype=np.float64)
        out_of_range = np.abs(float_scores) > _MAX_INTEGER_SCORE
        scores[out_of_range] = np.copysign(
            _MAX_INTEGER_SCORE, float_scores[out_of_range]
        )
    return scores
