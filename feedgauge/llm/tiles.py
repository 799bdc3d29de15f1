"""Tiled matching that connects a group's members without materializing all pairs or loading the group in one task."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.batches import Batches, rebatch_by_group
from feedgauge.llm.components import merge_labels
from feedgauge.llm.tables import skew_join, stored

# Takes a batch of members and returns a predicate that maps two arrays of row indices to a mask of matching pairs.
Matcher = Callable[[pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]]

# Approximate number of members of an oversized group that are replicated to all of its blocks.
ANCHORS = 16


def find_spanning_edges(
    members: DataFrame, matcher: Matcher, block_weight: int
) -> DataFrame:
    """Return edges (``id``, ``root``) with the same connected components as the matching pairs within each ``group``.

    `members` is a materialized table of ``group``, ``id``, ``weight`` and any columns `matcher` reads. A group whose
    total weight exceeds `block_weight` is hash-partitioned into blocks, which are matched independently and connected
    through a few replicated anchor rows. This resolves a large cluster of near duplicates in linear time. Only members
    outside the largest component are then compared with all others, two blocks at a time, so no match is missed.
    """
    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("rows"),
        _count_blocks(F.lit(True), block_weight).alias("blocks"),
    )
    oversized_groups = stored(
        group_sizes.filter((F.col("blocks") > 1) & (F.col("rows") > 2))
    )
    members_with_sizes = skew_join(members, oversized_groups, ["group"], "rows", "left")
    num_anchors = F.least(F.lit(ANCHORS), F.ceil(F.col("rows") / F.col("blocks")))
    is_anchor = F.col("blocks").isNotNull() & (
        _assign_hash_bucket("anchor", F.col("rows")) < num_anchors
    )
    own_block = F.array(_assign_hash_bucket("block", F.ifnull("blocks", F.lit(1))))
    block_id = F.explode(
        F.when(is_anchor, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
            own_block
        )
    )
    blocks = members_with_sizes.select(
        *members.columns, block_id.alias("tile"), is_anchor.alias("leads")
    )
    edges = _match_within_tiles(
        blocks.withColumns({"settled": F.lit(False), "side": F.lit(0)}), matcher
    )
    if not oversized_groups.isEmpty():
        oversized_group_members = members_with_sizes.filter(
            F.col("blocks").isNotNull()
        ).select(*members.columns)
        oversized_group_edges = skew_join(
            edges, oversized_groups, ["group"], "rows", "semi"
        )
        edges = edges.union(
            _match_within_tiles(
                _build_unresolved_tiles(
                    oversized_group_members, oversized_group_edges, block_weight
                ),
                matcher,
            )
        )
    return edges.select("id", "root")


def _build_unresolved_tiles(
    members: DataFrame, edges: DataFrame, block_weight: int
) -> DataFrame:
    """Build tiles that cover every pair of members in a group, except pairs within its largest connected component."""
    component_sizes = edges.groupBy("group", "root").count()
    largest_components = (
        component_sizes.groupBy("group")
        .agg(F.max(F.struct("count", "root")).alias("part"))
        .select("group", "part.*")
    )
    resolved_edges = skew_join(
        edges, stored(largest_components), ["group", "root"], "count"
    )
    endpoints = F.explode(F.array("id", "root")).alias("id")
    resolved_ids = resolved_edges.select(
        "group", endpoints, F.lit(True).alias("settled")
    ).distinct()
    flagged_members = stored(
        members.join(resolved_ids, ["group", "id"], "left").fillna(False, ["settled"])
    )
    is_resolved = F.col("settled")
    unresolved_blocks = F.col("loose_blocks")
    own_block = F.col("block")
    other_block = F.col("other_block")
    block_counts = flagged_members.groupBy("group").agg(
        _count_blocks(~is_resolved, block_weight).alias("loose_blocks"),
        _count_blocks(is_resolved, block_weight).alias("settled_blocks"),
        F.count("*").alias("rows"),
    )
    total_blocks = unresolved_blocks + F.col("settled_blocks")
    block_id = F.when(
        is_resolved,
        unresolved_blocks + _assign_hash_bucket("tile", F.col("settled_blocks")),
    ).otherwise(_assign_hash_bucket("tile", unresolved_blocks))
    paired_block_ids = F.sequence(
        F.lit(0), F.when(is_resolved, unresolved_blocks).otherwise(total_blocks) - 1
    )
    return (
        skew_join(flagged_members, stored(block_counts), ["group"], "rows")
        .filter(unresolved_blocks > 0)
        .select(
            "*",
            block_id.alias("block"),
            F.explode(paired_block_ids).alias("other_block"),
        )
        .select(
            *flagged_members.columns,
            (
                F.least(own_block, other_block) * total_blocks
                + F.greatest(own_block, other_block)
            ).alias("tile"),
            is_resolved.alias("leads"),
            F.signum(own_block - other_block).cast("int").alias("side"),
        )
    )


def _match_within_tiles(tiles: DataFrame, matcher: Matcher) -> DataFrame:
    """Link each member to the first member of its connected component in its ``tile``, sorting ``leads`` rows first.

    Members flagged ``settled`` are treated as already connected. Two members with the same ``side`` are compared only
    if it is 0.
    """

    def match_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch, bounds in rebatch_by_group(batches, ["group", "tile"]):
            is_match = matcher(batch)
            ids = batch["id"].to_numpy()
            side = batch["side"].to_numpy()
            is_resolved = batch["settled"].to_numpy(zero_copy_only=False)
            starts = np.repeat(bounds[:-1], np.diff(bounds))
            ends = np.repeat(bounds[1:], np.diff(bounds))
            active = np.arange(batch.num_rows)
            labels = np.where(is_resolved, starts, active)
            # Vectorize each offset across all tiles, skipping pairs that are already connected.
            for offset in range(1, np.diff(bounds).max()):
                active = active[active + offset < ends[active]]
                is_comparable = side[active] * side[active + offset] <= 0
                left = active[
                    is_comparable & (labels[active] != labels[active + offset])
                ]
                if len(left):
                    left = left[is_match(left, left + offset)]
                    labels = merge_labels(labels, left, left + offset)
            edges = pa.record_batch(
                {"group": batch["group"], "id": ids, "root": ids[labels]}
            )
            yield edges.filter(pa.array(~is_resolved & (ids != ids[labels])))

    sorted_tiles = tiles.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", F.desc("leads"), "id"
    )
    return stored(
        sorted_tiles.mapInArrow(match_batches, "group long, id long, root long")
    )


def _count_blocks(condition: Column, block_weight: int) -> Column:
    return F.ceil(F.sum(F.when(condition, F.col("weight")).otherwise(0)) / block_weight)


def _assign_hash_bucket(salt: str, num_buckets: Column) -> Column:
    return F.pmod(
        F.xxhash64(F.lit(salt), "group", "id"), F.greatest(num_buckets, F.lit(1))
    )
