"""Connect the matching members of arbitrarily large groups without enumerating all pairs.

A task only holds a bounded subset of a group, called a *cell*, and emits at most one edge per member.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tierwise.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from tierwise.operators.skew import repeat_rows
from tierwise.session import checkpoint

# Takes the indices of a member and of candidates in its cell; returns a mask of matching candidates.
MatchFn = Callable[[int, np.ndarray], np.ndarray]
# Builds a MatchFn from the payloads of a cell.
MatcherFactory = Callable[[pa.Array], MatchFn]
# Reassigns members to new groups such that matching members still share a group.
RegroupFn = Callable[[DataFrame], DataFrame]

# Target load of a hub cell; each member has a load of at least one.
CELL_LOAD = 64
# Unmatched members are compared in slices this many times a cell's size, as slices are replicated.
_CELLS_PER_SLICE = 8
# With at most this many slices of unmatched members, the work stays linear in the group size.
_FEW_SLICES = 4
# Number of cells for which a single task replicates a hub.
_HUB_COPIES = 256

_ASSIGNMENT_COLUMNS = ["group", "cell", "doc_id", "anchored", "split_load", "payload"]
_EDGE_COLUMNS = ["doc_id", "linked_id"]


def find_spanning_edges(
    members: DataFrame,
    payloads: DataFrame,
    matcher_factory: MatcherFactory,
    cell_load: int = CELL_LOAD,
    regroup: RegroupFn | None = None,
) -> DataFrame:
    """Return (``doc_id``, ``linked_id``) edges with the same connected components as all matches.

    ``members`` has ``group``, ``doc_id``, ``load`` and ``centrality``; ``payloads`` has ``doc_id``
    and the ``payload`` passed to ``matcher_factory``.

    A small group is a single cell. A large group is hash-partitioned into cells, and its most
    central member, the hub, is replicated to each. Members connected to the hub in their own cell
    are *anchored* and need not be compared with each other, so a group of near-duplicates takes
    linear work. Only the remaining *unmatched* members are compared with the rest of their group,
    one pair of slices at a time, so no match is missed. Groups with enough unmatched members to
    make this quadratic are passed to ``regroup``, if provided.
    """
    linked_members = checkpoint(
        _link_within_cells(
            _assign_hub_cells(members, payloads, cell_load), matcher_factory
        )
    )
    split_members = linked_members.filter(col("split_load").isNotNull())
    slice_counts = checkpoint(
        _count_slices(split_members, cell_load * _CELLS_PER_SLICE).filter("strays > 0")
    )
    edges = linked_members.select(_EDGE_COLUMNS)
    if slice_counts.isEmpty():
        return edges
    oversized_groups = slice_counts.filter(col("strays") > _FEW_SLICES)
    if regroup and not oversized_groups.isEmpty():
        regrouped = regroup(
            members.join(oversized_groups, "group", "semi").drop("group").distinct()
        )
        edges = linked_members.join(oversized_groups, "group", "anti").select(
            _EDGE_COLUMNS
        )
        edges = edges.union(
            find_spanning_edges(regrouped, payloads, matcher_factory, cell_load)
        )
        slice_counts = slice_counts.filter(col("strays") <= _FEW_SLICES)
    return edges.union(
        _link_within_cells(
            _assign_unmatched_cells(split_members, payloads, slice_counts),
            matcher_factory,
        ).select(_EDGE_COLUMNS)
    )


def _hash_bucket(num_buckets: Column) -> Column:
    return pmod(xxhash64("group", "doc_id"), num_buckets)


def _assign_hub_cells(
    members: DataFrame, payloads: DataFrame, cell_load: int
) -> DataFrame:
    """Assign each member to one cell, and replicate the hub of a split group to all of its cells.

    Hubs are joined with their payloads before replication to avoid a hot key in the join.
    """
    groups = checkpoint(
        members.groupBy("group").agg(
            ceil(F.sum("load") / cell_load).alias("cells"),
            F.max(struct("centrality", "doc_id"))["doc_id"].alias("hub"),
        )
    )
    is_split = col("cells") > 1
    is_hub = col("doc_id") == col("hub")
    assignment_exprs = {
        "cell": _hash_bucket(col("cells")),
        "anchored": is_hub,
        "split_load": when(is_split, col("load")),
    }
    assignments = (
        members.join(groups, "group")
        .filter(~(is_split & is_hub))
        .withColumns(assignment_exprs)
    )
    hubs = (
        groups.filter(is_split)
        .withColumnRenamed("hub", "doc_id")
        .join(payloads, "doc_id")
    )
    hub_replicas = repeat_rows(hubs, "cells", _HUB_COPIES).withColumns(
        {"cell": col("copy") - 1, "anchored": lit(True), "split_load": lit(None)}
    )
    return (
        assignments.join(payloads, "doc_id")
        .select(_ASSIGNMENT_COLUMNS)
        .union(hub_replicas.select(_ASSIGNMENT_COLUMNS))
    )


def _count_slices(members: DataFrame, slice_load: int) -> DataFrame:
    """Count each group's slices of unmatched (``strays``) and anchored (``others``) members."""

    def count_slices_where(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("split_load")).otherwise(0)) / slice_load)

    return members.groupBy("group").agg(
        count_slices_where(~col("anchored")).alias("strays"),
        count_slices_where(col("anchored")).alias("others"),
    )


def _assign_unmatched_cells(
    members: DataFrame, payloads: DataFrame, slice_counts: DataFrame
) -> DataFrame:
    """Assign cells that pair each unmatched slice with itself and every other slice of its group."""
    is_anchored = col("anchored")
    unmatched_slices = col("strays")
    anchored_slices = col("others")
    slice_id = when(
        is_anchored, unmatched_slices + _hash_bucket(anchored_slices)
    ).otherwise(_hash_bucket(unmatched_slices))
    num_partners = when(is_anchored, unmatched_slices).otherwise(
        unmatched_slices + anchored_slices
    )
    cell_id = least(slice_id, col("partner")) * (
        unmatched_slices + anchored_slices
    ) + greatest(slice_id, col("partner"))
    return (
        members.join(slice_counts, "group")
        .join(payloads, "doc_id")
        .withColumn("partner", explode(sequence(lit(0).cast("long"), num_partners - 1)))
        .withColumns({"cell": cell_id, "split_load": lit(None)})
        .select(_ASSIGNMENT_COLUMNS)
    )


def _link_within_cells(
    assignments: DataFrame, matcher_factory: MatcherFactory
) -> DataFrame:
    """Link each member to a root in its cell, keeping self-links only where ``split_load`` is set."""

    def link_to_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, is_anchored, loads, payloads = batch["seats"].flatten().flatten()
            is_anchored = is_anchored.to_numpy(zero_copy_only=False)
            offsets = lengths_to_offsets(batch["seats"].value_lengths().to_numpy())
            roots = np.arange(len(doc_ids))
            for start, end in pairwise(offsets.tolist()):
                roots[start:end] = start + _find_roots(
                    matcher_factory(payloads[start:end]), is_anchored[start:end]
                )
            is_split = loads.is_valid().to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                {
                    "group": batch["group"].take(offsets_to_row_indices(offsets)),
                    "doc_id": doc_ids,
                    "linked_id": doc_ids.take(roots),
                    "anchored": is_anchored[roots],
                    "split_load": loads,
                }
            ).filter(is_split | (roots != np.arange(len(doc_ids))))

    member_struct = struct(
        "doc_id", "anchored", col("split_load").cast("double"), "payload"
    )
    return (
        assignments.groupBy("group", "cell")
        .agg(sort_array(collect_list(member_struct)).alias("seats"))
        .mapInArrow(
            link_to_roots,
            "group long, doc_id long, linked_id long, anchored boolean, split_load double",
        )
    )


def _find_roots(match_fn: MatchFn, is_anchored: np.ndarray) -> np.ndarray:
    """Return each member's root index by traversing the match graph, anchored members first."""
    roots = np.arange(len(is_anchored))
    frontier = roots[is_anchored].tolist()
    unvisited = roots[~is_anchored]
    while len(unvisited):
        if frontier:
            member = frontier.pop()
            is_match = match_fn(member, unvisited)
            roots[unvisited[is_match]] = roots[member]
            frontier += unvisited[is_match].tolist()
            unvisited = unvisited[~is_match]
        else:
            frontier = [unvisited[0]]
            unvisited = unvisited[1:]
    return roots
