"""Exact Jaccard similarity self-join on word shingles, using prefix trees.

Exact duplicates, and near-duplicates that no other set can distinguish, are collapsed into one set. Each set is sorted
rarest shingle first for prefix filtering: two sets can only be similar if their prefixes share a shingle.

To avoid replicating a set for every prefix shingle, each set is assigned one *anchor*, a shingle that its
near-duplicates are likely to pick too. Sets are grouped by anchor pair: a set's anchor is paired with itself and with
every other anchor whose sets overlap its prefix. Any two sets are compared in at most one group, and oversized groups
are split into *cells* of bounded size. A task joins two cells using a trie and returns link counts and clusters,
never individual pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugecast.llm.components import connected_components
from gaugecast.llm.frames import wrap_rows_in_struct, skew_aware_join
from gaugecast.llm.prefix_tree import find_similar_sets
from gaugecast.llm.shingles import HASH_BITS, build_ordered_shingle_sets
from gaugecast.llm.words import lengths_to_offsets
from gaugecast.relational import (
    aggregate,
    derive_columns,
    project,
    repartition_for_compute,
    top_n_per_key,
)
from gaugecast.sources.scratch import Materializer, temp_tables, materialize

SHINGLES_PER_CELL = 1 << 20
N_SALTS = 1024

# Row identity key. Sorts by ascending id, with null ids last.
_MEMBER_KEY = "struct(doc_id IS NULL AS unnamed, bigint(doc_id) AS doc_id, xxhash64(text) AS content)"


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 5,
    percent: int = 80,
    block_bytes: int = 8 << 20,
    cell_sets: int = 2048,
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets have a Jaccard similarity of at least ``percent``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``n_links`` (the number of other rows linked to it). Shingles are ``shingle_size`` words long, with
    ASCII letters lowercased; a shorter text is a single shingle. A text that is null or has no words has no shingles
    and no links. Repeated rows are treated like any other duplicates. Rows with a null id are included, and a cluster's
    id is null only if all of its rows have null ids.

    A task holds about ``block_bytes`` of text, or two cells of about ``cell_sets`` sets (fewer for large sets).
    Neither setting changes the result.
    """
    clusters = _assign_clusters(docs, shingle_size, percent, block_bytes, cell_sets)
    return clusters.selectExpr(
        "member.doc_id", "n_shingles", "root.doc_id AS component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 5,
    percent: int = 80,
    block_bytes: int = 8 << 20,
    cell_sets: int = 2048,
) -> DataFrame:
    """Return the document with the smallest id in each ``cluster_near_duplicates`` cluster, unchanged.

    Rows with the same id and text are deduplicated even if the text has no words.
    """
    roots = (
        _assign_clusters(docs, shingle_size, percent, block_bytes, cell_sets)
        .filter("member = root")
        .select("member")
    )
    root_docs = wrap_rows_in_struct(docs, F.expr(_MEMBER_KEY).alias("member")).join(
        roots.hint("shuffle_hash"), "member", "semi"
    )
    with_tiebreaker = root_docs.withColumn(
        "other_columns", F.to_json(F.col("row").dropFields("text"))
    )
    return top_n_per_key(with_tiebreaker, ["member"], "other_columns", 1).select(
        "row.*"
    )


def _assign_clusters(
    docs: DataFrame, shingle_size: int, percent: int, block_bytes: int, cell_sets: int
) -> DataFrame:
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    block_sets = materialize(
        build_ordered_shingle_sets(
            project(docs, "text", member=_MEMBER_KEY),
            shingle_size,
            percent,
            block_bytes,
        )
    )
    with temp_tables(docs) as store:
        sets = aggregate(
            block_sets.filter("shingles IS NOT NULL"),
            ["digest", "n_shingles"],
            node="min(array_min(members))",
            copies="sum(size(members))",
            shingles="first(shingles)",
        )
        sets = store(sets)
        assignments = _assign_cell_pairs(
            store(_assign_anchors(sets, percent, cell_sets)), store
        )
        linked = materialize(
            _merge_local_clusters(
                sets, _join_cells(assignments.join(sets, "digest"), percent), store
            )
        )
    labelled = skew_aware_join(block_sets.drop("shingles"), linked, "digest", "copies")
    rows = project(
        labelled,
        "n_shingles",
        "members",
        root="coalesce(root, array_min(members))",
        n_links="IF(n_shingles = 0, 0, coalesce(n_links, size(members) - 1))",
    )
    rows = project(rows, "n_shingles", "root", "n_links", member="explode(members)")
    return derive_columns(rows, root="IF(n_shingles = 0, member, root)")


def _assign_anchors(sets: DataFrame, percent: int, cell_sets: int) -> DataFrame:
    """Assign each set its ``anchor``, its ``load`` (fraction of a cell) and each ``other`` anchor to compare with."""
    sets = derive_columns(
        sets, prefix=f"int(size(shingles) - ({percent} * n_shingles + 99) DIV 100 + 1)"
    )
    last_level = f"shiftright(element_at(shingles, prefix), {HASH_BITS})"
    sets = derive_columns(
        sets,
        anchor=f"filter(slice(shingles, 1, prefix), s -> shiftright(s, {HASH_BITS}) = {last_level})[0]",
        load=f"greatest(size(shingles) / {SHINGLES_PER_CELL}, 1 / {cell_sets})",
        salt=f"pmod(hash(digest), {N_SALTS})",
        n_shared="size(shingles)",
    )
    postings = sets.selectExpr(
        "*", "posexplode(slice(shingles, 1, prefix)) AS (place, shingle)"
    )
    # Positional filter: the maximum size of a similar set if this is the first shingle the two have in common.
    postings = derive_columns(
        postings,
        reach=f"(n_shared - place) * {100 + percent}L DIV {percent} - n_shingles",
    )
    anchor_stats = aggregate(
        postings,
        ["shingle", "anchor"],
        smallest="min(n_shingles)",
        farthest="max(reach)",
        salts="collect_set(salt)",
    )
    other_stats = project(
        anchor_stats,
        "shingle",
        other="anchor",
        other_smallest="smallest",
        other_farthest="farthest",
    )
    anchor_pairs = anchor_stats.join(other_stats, "shingle").filter(
        "anchor != other AND farthest >= other_smallest AND other_farthest >= smallest"
    )
    cross_anchor = postings.join(
        derive_columns(anchor_pairs, salt="explode(salts)").drop("salts"),
        ["shingle", "anchor", "salt"],
    )
    cross_anchor = cross_anchor.filter(
        "reach >= other_smallest AND other_farthest >= n_shingles"
    )
    same_anchor = project(sets, "digest", "load", "anchor", other="anchor")
    return same_anchor.unionByName(cross_anchor.select(same_anchor.columns).distinct())


def _assign_cell_pairs(anchored_sets: DataFrame, store: Materializer) -> DataFrame:
    """Assign each set to its pairs of ``cells``, flagging whether it is in the first cell, the second or both."""
    anchored_sets = derive_columns(
        anchored_sets,
        meeting="struct(least(anchor, other) AS low, greatest(anchor, other) AS high)",
    )
    group_sizes = aggregate(
        anchored_sets,
        ["meeting"],
        n_visits="count(*)",
        low_cells="ceil(sum(load) FILTER (WHERE anchor <= other))",
        high_cells="ceil(sum(load) FILTER (WHERE anchor >= other))",
    )
    anchored_sets = skew_aware_join(
        anchored_sets,
        store(group_sizes.filter("low_cells > 1 OR high_cells > 1")),
        "meeting",
        "n_visits",
    )
    assignments = project(
        anchored_sets,
        "digest",
        "other",
        own="array(anchor, pmod(xxhash64(digest), coalesce(IF(anchor <= other, low_cells, high_cells), 1)))",
        part="explode(sequence(0L, coalesce(IF(anchor <= other, high_cells, low_cells), 1) - 1))",
    )
    assignments = derive_columns(
        assignments, cells="array_sort(array(own, array(other, part)))"
    )
    return project(
        assignments,
        "digest",
        "cells",
        in_first="own = cells[0]",
        in_second="own = cells[1]",
    )


def _join_cells(assigned_sets: DataFrame, percent: int) -> DataFrame:
    """Return the link count and smallest reachable node of each linked set within each cell pair."""

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.concat_batches(
                [_join_cell_pair(sets.values, percent) for sets in batch["sets"]]
            )

    collect_expr = "collect_list(struct(node, digest, n_shingles, copies, in_first, in_second, shingles))"
    pairs = aggregate(
        repartition_for_compute(assigned_sets, ["cells"]), ["cells"], sets=collect_expr
    )
    pairs = pairs.filter(
        "size(sets) > 1 AND array_max(sets.in_first) AND array_max(sets.in_second)"
    )
    node_type = assigned_sets.schema["node"].dataType.simpleString()
    return pairs.select("sets").mapInArrow(
        join_partition,
        f"digest binary, reached {node_type}, at_home boolean, n_links long",
    )


def _join_cell_pair(assigned_sets: pa.StructArray, percent: int) -> pa.RecordBatch:
    nodes = assigned_sets.field("node")
    assigned_sets = assigned_sets.take(
        pc.sort_indices(nodes, [(name, "ascending") for name in nodes.type.names])
    )
    sizes, copies, in_first, in_second = (
        assigned_sets.field(name).to_numpy(zero_copy_only=False)
        for name in ("n_shingles", "copies", "in_first", "in_second")
    )
    shingles = assigned_sets.field("shingles")
    sets = np.split(
        shingles.flatten().to_numpy(),
        lengths_to_offsets(shingles.value_lengths().to_numpy())[1:-1],
    )
    in_both = in_first & in_second
    n_links = np.zeros(len(sets), np.int64)
    labels = np.arange(len(sets))
    for set_idx, matches in find_similar_sets(
        sets, sizes, np.flatnonzero(in_first), np.flatnonzero(in_second), percent
    ):
        if in_both[set_idx]:
            matches = matches[matches < set_idx]
        n_links[set_idx] += copies[matches].sum()
        n_links[matches] += copies[set_idx]
        linked_labels = labels[np.append(matches, set_idx)]
        if linked_labels.min() < linked_labels.max():
            labels[np.isin(labels, linked_labels)] = linked_labels.min()
    columns = [
        assigned_sets.field("digest"),
        assigned_sets.field("node").take(labels),
        in_both,
        n_links,
    ]
    return pa.record_batch(columns, ["digest", "reached", "at_home", "n_links"]).filter(
        n_links > 0
    )


def _merge_local_clusters(
    sets: DataFrame, local_clusters: DataFrame, store: Materializer
) -> DataFrame:
    """Compute each set's ``root`` and ``n_links``. Merges only per-cell clusters, which are far fewer than sets."""
    local_clusters = aggregate(
        local_clusters,
        ["digest"],
        home="min(reached) FILTER (WHERE at_home)",
        reached="collect_set(reached)",
        n="sum(n_links)",
    )
    sets = project(
        sets.join(local_clusters, "digest", "left"),
        "digest",
        "copies",
        "reached",
        child="coalesce(home, node)",
        n_links="coalesce(n, 0) + copies - 1",
    )
    sets = store(sets.filter("n_links > 0"))
    roots = connected_components(
        project(sets, one="child", other="explode(reached)"), store
    )
    return project(
        sets.join(roots, "child", "left"),
        "digest",
        "copies",
        "n_links",
        root="coalesce(parent, child)",
    )
