"""Group near-duplicate documents using bottom-k MinHash sketches.

1. Sketch every text in one pass. Texts with identical shingle sets are linked by fingerprint, and
   only the one with the smallest id is processed further.
2. Build an inverted index of sketch values to find overlapping documents. Prefix filtering keeps a
   document only in its shortest posting lists, just enough to find every match, so boilerplate
   does not cause skew.
3. Compare documents in tiles of bounded size: filter on the sketch of the union, then verify with
   the full shingle sets. A tile emits at most one edge per document rather than all its pairs.
4. The first round of tiles groups documents by *family*, the smallest document id in their posting
   lists. This connects even a very large group of near duplicates in linear time. Only lists that
   still span several components are then compared exhaustively.
"""

from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from claimspark.llm.components import connected_components
from claimspark.llm.sketches import SimilarityLinker, SimilarityRule
from claimspark.llm.tasks import (
    map_slices,
    map_tiles,
    find_equal_runs,
    iter_slices,
    select_text_bytes,
)
from claimspark.operators.joins import join_summary
from claimspark.sources.scratch import materialize

# Per-document overhead added to the text size, so the document count per tile is bounded too.
_BYTES_PER_DOCUMENT = 1024


def near_duplicate_groups(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule(), tile_bytes: int = 1 << 20
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the connected component of matches under ``rule``, and
    only that document is ``kept``. A null text, or one without words, has no shingles and matches
    nothing. A row with a null id matches nothing and is kept. Rows that share an id are treated as
    one document with the union of their matches. Empty input returns no rows, and other columns are
    ignored. ``tile_bytes`` controls task size and does not affect the result.
    """
    texts = select_text_bytes(docs)
    schema = (
        "doc_id bigint, n_shingles bigint, fingerprint binary, sketch array<bigint>"
    )
    sketches = materialize(map_slices(texts, partial(_compute_sketches, rule), schema))
    eligible = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    representatives = eligible.groupBy("fingerprint").agg(
        F.min("doc_id").alias("original"), F.any_value("sketch").alias("sketch")
    )
    exact_edges = join_summary(eligible, representatives, ["fingerprint"]).select(
        "doc_id", "original"
    )

    candidates = materialize(
        _build_inverted_list_memberships(
            representatives.selectExpr("original AS doc_id", "sketch"), rule
        )
        .join(texts, "doc_id")
        .dropDuplicates(["doc_id", "text"])
        .withColumn("weight", F.length("text") + _BYTES_PER_DOCUMENT)
    )
    find_edges = partial(
        _find_links_in_tiles, texts=candidates.select("doc_id", "text"), rule=rule
    )
    components = connected_components(
        exact_edges.union(find_edges(_assign_family_tiles(candidates, tile_bytes)))
    )
    unresolved = materialize(_find_unresolved_memberships(candidates, components))
    if not unresolved.isEmpty():
        extra_edges = find_edges(_assign_exhaustive_tiles(unresolved, tile_bytes))
        components = connected_components(components.union(extra_edges))

    return _attach_component(sketches, components).selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` keeps, with all their columns.

    Rows that contain words are also deduplicated on ``doc_id`` and ``text``.
    """
    groups = near_duplicate_groups(docs, rule).filter(
        "doc_id IS NOT NULL AND n_shingles > 0"
    )
    duplicates = materialize(
        groups.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    join_condition = docs["doc_id"] == duplicates["doc_id"]
    repeated_ids = duplicates.filter("kept")
    unique_docs = docs.join(duplicates, join_condition, "left_anti")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        docs.join(repeated_ids, join_condition, "semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _compute_sketches(rule: SimilarityRule, rows: pa.RecordBatch) -> pa.RecordBatch:
    shingle_sets = rule.shingle_sets(rows["text"])
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "fingerprint": [xxh3_128_digest(shingles) for shingles in shingle_sets],
            "sketch": [
                shingles[: rule.sketch_size].view(np.int64) for shingles in shingle_sets
            ],
        }
    )


def _build_inverted_list_memberships(
    sketches: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return the posting ``lists`` to probe and the ``family`` of each candidate document.

    Uses prefix filtering: matching documents share at least ``needed`` values, so if each drops its
    ``needed - 1`` longest lists, both still keep the shortest list they have in common.
    """
    postings = sketches.selectExpr(
        "doc_id", "size(sketch) AS size", "explode(sketch) AS list"
    )
    list_stats = postings.groupBy("list").agg(
        F.expr("count(*) length"), F.expr("min(doc_id) head")
    )
    shared_lists = (
        join_summary(postings, list_stats.filter("length > 1"), ["list"])
        .groupBy("doc_id")
        .agg(
            F.expr("sort_array(collect_list(struct(length, list, head))) AS shared"),
            F.expr(
                f"least({rule.min_overlap}, ceil(min(size) * {rule.min_percent} / 100)) AS needed"
            ),
        )
    )
    return (
        shared_lists.filter("size(shared) >= needed")
        .selectExpr(
            "doc_id", "slice(shared, 1, size(shared) - int(needed) + 1) AS shortest"
        )
        .selectExpr(
            "doc_id", "shortest.list AS lists", "array_min(shortest.head) AS family"
        )
    )


def _attach_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("root", "doc_id")).drop("root")


def _count_group_splits(
    rows: DataFrame, group_col: str, tile_bytes: int, output_col: str
) -> DataFrame:
    """Return the number of splits each group needs for one split to fit in a tile."""
    return rows.groupBy(group_col).agg(
        F.expr(f"int(ceil(sum(weight) / {tile_bytes})) AS {output_col}")
    )


def _assign_family_tiles(candidates: DataFrame, tile_bytes: int) -> DataFrame:
    """Assign one tile per family, splitting oversized families across several tiles.

    In a split family, each document is hashed to two tiles so that the overlap connects the tiles.
    """
    family_splits = _count_group_splits(candidates, "family", tile_bytes, "parts")
    return join_summary(candidates, family_splits, ["family"]).selectExpr(
        """explode(array_distinct(transform(
            array(1, 2), draw -> xxhash64(family, pmod(xxhash64(doc_id, draw), parts))))) tile""",
        "doc_id",
        "doc_id AS component",
        "true AS is_host",
        "true AS is_guest",
    )


def _find_unresolved_memberships(
    candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Restrict the candidates to the posting lists that still span multiple components."""
    postings = _attach_component(candidates, components).withColumn(
        "list", F.explode("lists")
    )
    list_status = postings.groupBy("list").agg(
        F.expr("min(component) < max(component) AS is_open")
    )
    return (
        join_summary(postings, list_status.filter("is_open"), ["list"])
        .groupBy("doc_id", "component", "family")
        .agg(F.max("weight").alias("weight"), F.collect_set("list").alias("lists"))
    )


def _assign_exhaustive_tiles(unresolved: DataFrame, tile_bytes: int) -> DataFrame:
    """Assign tiles that cover every pair of unconnected documents sharing a posting list.

    Each document is on the build side (``is_host``) of one group (``house``): its component if that
    exceeds a tile, otherwise its family. It is on the probe side (``is_guest``) of its own family
    group and of every larger group it shares a list with, so a very large component is replicated
    only once per full tile of probe documents. Within a group, every build split is paired with
    every probe split.
    """
    component_splits = _count_group_splits(unresolved, "component", tile_bytes, "parts")
    keyed = join_summary(unresolved, component_splits, ["component"]).withColumn(
        "name", F.expr("xxhash64(parts > 1, if(parts > 1, component, family))")
    )
    group_weights = keyed.groupBy("name").agg(
        F.expr("struct(sum(weight) AS weight, name) AS house")
    )
    build_side = materialize(join_summary(keyed, group_weights, ["name"]))
    columns = ["house", "doc_id", "component", "weight"]
    postings = build_side.select(*columns, F.explode("lists").alias("list"))
    list_groups = postings.select("list", "house").distinct()
    largest_groups = list_groups.groupBy("list").agg(F.max("house").alias("heaviest"))
    probe_postings = materialize(
        join_summary(postings, largest_groups, ["list"]).filter("house < heaviest")
    )
    probe_side = (
        probe_postings.withColumnRenamed("house", "home")
        .join(list_groups, "list")
        .filter("home < house")
        .select(columns)
        .distinct()
        .union(build_side.filter("parts = 1").select(columns))
    )
    members = materialize(
        build_side.selectExpr(*columns, "true AS is_host").union(
            probe_side.selectExpr("*", "false")
        )
    )
    group_splits = _count_group_splits(
        members.filter("is_host"), "house", tile_bytes, "host_parts"
    ).join(
        _count_group_splits(
            members.filter("NOT is_host"), "house", tile_bytes, "guest_parts"
        ),
        "house",
    )
    return (
        join_summary(members, group_splits, ["house"])
        .selectExpr(
            "*",
            "pmod(hash(doc_id), if(is_host, host_parts, guest_parts)) AS own",
            "explode(sequence(0, if(is_host, guest_parts, host_parts) - 1)) AS met",
        )
        .selectExpr(
            "if(is_host, xxhash64(house, own, met), xxhash64(house, met, own)) AS tile",
            "doc_id",
            "component",
            "is_host",
            "NOT is_host AS is_guest",
        )
    )


def _find_links_in_tiles(
    seats: DataFrame, texts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    tiled_docs = seats.join(texts, "doc_id")
    return map_tiles(
        tiled_docs, partial(_compare_tiles, rule), "node bigint, root bigint"
    )


def _compare_tiles(rule: SimilarityRule, seats: pa.Table) -> pa.Table:
    """Return edges from each component to the smallest component it connects to in its tile."""
    seats = seats.sort_by([("tile", "ascending"), ("is_host", "descending")])
    tiles, components, is_build, is_probe = (
        seats[name].to_numpy() for name in ("tile", "component", "is_host", "is_guest")
    )
    shingle_sets = (
        shingles
        for batch in iter_slices(seats.select(["text"]), "text")
        for shingles in rule.shingle_sets(batch["text"])
    )
    roots = components.copy()
    for start, stop in find_equal_runs(tiles):
        tile_components = components[start:stop]
        _, first_indices, inverse = np.unique(
            tile_components, return_index=True, return_inverse=True
        )
        linker = SimilarityLinker(
            rule, list(islice(shingle_sets, stop - start)), first_indices[inverse]
        )
        num_build_rows = is_build[start:stop].sum()
        for probe_index in np.flatnonzero(is_probe[start:stop]):
            linker.link(probe_index, min(probe_index, num_build_rows))
        np.minimum.at(roots[start:stop], linker.labels, tile_components)
        roots[start:stop] = roots[start:stop][linker.labels]
    return pa.table({"node": components, "root": roots}).filter(components != roots)
