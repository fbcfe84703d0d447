"""Partition documents into balanced shards that co-locate linked ones, using only the DataFrame API.

Implements balanced label propagation (Ugander and Backstrom, 2013). Linked documents are first
assigned round-robin. In each iteration they propose a move to the shard that holds most of their
neighbours, and a quota per shard pair accepts the best moves that fit within capacity. Unlinked
documents skip propagation and fill the remaining capacity at the end.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    get,
    inline,
    isnull,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from feedloom.llm.relational import nested_literal, intermediate_tables, with_position
from feedloom.operators.joins import join_group_aggregates
from feedloom.storage.workspace import materialise

_log = logging.getLogger(__name__)

Route = tuple[int, int]


def links_within_groups(docs: DataFrame, group_column: str) -> DataFrame:
    """Link each document to the smallest id in its group. Null groups produce no links."""
    min_id = F.min("doc_id").alias("other_id")
    linked = join_group_aggregates(
        docs.select("doc_id", group_column), [group_column], ["doc_id"], [min_id]
    )
    return linked.filter(col("doc_id") != col("other_id")).select("doc_id", "other_id")


def assign_shards(
    docs: DataFrame, links: DataFrame, n_shards: int, max_iterations: int = 12
) -> DataFrame:
    """Return one row per document: `doc_id`, `shard` and `slot` (contiguous from 0 in each shard).

    Shard sizes differ by at most one row. Neighbours never move in the same iteration, so every
    move reduces the edge cut. Ties are broken by hashing the ids, so the result does not depend on
    row order. A group that is larger than a shard is split.

    Documents are deduplicated by id, and null ids are dropped. Duplicate links count once;
    self-links and links to null or unknown ids are ignored. Text and other columns are not read.
    Empty input returns no rows.

    Args:
        docs: Rows with a `doc_id`.
        links: Undirected pairs of `doc_id` and `other_id`.
        n_shards: The number of shards. The quota table has at most `n_shards ** 2` rows.
        max_iterations: The maximum number of iterations if the assignment has not converged.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    with intermediate_tables(docs.sparkSession) as store:
        edges = store(_build_edges(links))
        nodes = store(_build_nodes(docs, edges))
        is_linked = size("salts") > 0
        n_total, n_linked = nodes.agg(F.count("*"), count_if(is_linked)).first()
        capacity = _even_shard_sizes(n_total, n_shards)
        load = _even_shard_sizes(n_linked, n_shards)
        free_slots = [limit - used for limit, used in zip(capacity, load)]

        round_robin_shard = (col("position") % n_shards).cast("int").alias("shard")
        indexed_nodes = with_position(nodes.filter(is_linked), ["node"])
        assignments = store(indexed_nodes.select(*nodes.columns, round_robin_shard))
        for iteration in range(max_iterations):
            proposals = store(_propose_moves(assignments, edges, free_slots, iteration))
            if proposals.isEmpty():
                break
            moves = store(_resolve_move_conflicts(proposals, edges))
            counts = moves.groupBy("shard", "target").count().collect()
            demand = {(source, target): count for source, target, count in counts}
            quotas, free_slots = allocate_move_quotas(demand, free_slots)
            _log.info("sweep %d moves %d documents", iteration, sum(quotas.values()))
            if not any(quotas.values()):
                break
            accepted = moves if quotas == demand else _apply_move_quotas(moves, quotas)
            with_targets = assignments.join(
                accepted.select("node", "target"), "node", "left"
            )
            assignments = store(
                with_targets.withColumn("shard", coalesce("target", "shard")).drop(
                    "target"
                )
            )

        linked_slots = with_position(
            assignments.select("node", "shard"), ["node"], by=["shard"]
        )
        unlinked_slots = _fill_shards(
            nodes.filter(~is_linked).select("node"), capacity, free_slots
        )
        return materialise(
            linked_slots.union(unlinked_slots).toDF("doc_id", "shard", "slot"), "shards"
        )


def allocate_move_quotas(
    demand: Mapping[Route, int], free_slots: Sequence[int]
) -> tuple[dict[Route, int], list[int]]:
    """Return the move quota per (source, target) pair and the remaining free slots per shard.

    Equal numbers of documents can always swap. Additional moves need free slots in the target,
    including any that other moves have just freed.
    """
    quotas = {
        route: min(count, demand.get(route[::-1], 0)) for route, count in demand.items()
    }
    free_slots = list(free_slots)
    routes = sorted(demand)
    for _ in free_slots:
        previous = list(free_slots)
        for source, target in routes:
            extra = min(
                demand[source, target] - quotas[source, target], free_slots[target]
            )
            quotas[source, target] += extra
            free_slots[target] -= extra
            free_slots[source] += extra
        if free_slots == previous:
            break
    return quotas, free_slots


def _even_shard_sizes(n_rows: int, n_shards: int) -> list[int]:
    return [
        n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)
    ]


def _lookup_by_shard(values: Sequence[int], shard: Column) -> Column:
    return nested_literal(list(values), "array<bigint>")[shard]


def _build_edges(links: DataFrame) -> DataFrame:
    """Emit each link in both directions, salted to spread high-degree nodes across all tasks."""
    n_salts = 8 * int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    endpoints = col("doc_id"), col("other_id")
    directions = (
        struct(a.alias("node"), b.alias("neighbour"))
        for a, b in (endpoints, endpoints[::-1])
    )
    edges = (
        links.filter(endpoints[0] != endpoints[1])
        .select(inline(array(*directions)))
        .distinct()
    )
    return edges.withColumn("salt", pmod(F.hash("neighbour"), lit(n_salts)))


def _build_nodes(docs: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row per distinct document, with the `salts` of its edges."""
    doc_nodes = docs.select(
        col("doc_id").alias("node"), lit(None).alias("salt")
    ).dropna("all")
    grouped = doc_nodes.union(edges.select("node", "salt")).groupBy("node")
    is_known = bool_or(isnull("salt")).alias("known")
    nodes = grouped.agg(collect_set("salt").alias("salts"), is_known)
    return nodes.filter("known").drop("known")


def _send_to_neighbours(nodes: DataFrame, edges: DataFrame, column: str) -> DataFrame:
    """Propagate each node's `column` value to its neighbours, with the recipient as `node`."""
    salted = nodes.select("node", explode("salts").alias("salt"), column)
    return edges.join(salted, ["node", "salt"]).select(
        col("neighbour").alias("node"), column
    )


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, free_slots: Sequence[int], iteration: int
) -> DataFrame:
    """Return nodes that have more neighbours in another shard, with `target`, `gain` and `priority`."""
    neighbour_counts = (
        _send_to_neighbours(assignments, edges, "shard")
        .groupBy("node", "shard")
        .count()
    )
    candidate = struct(
        "count",
        (_lookup_by_shard(free_slots, col("shard")) > 0).alias("has_room"),
        xxhash64("node", "shard", lit(iteration)).alias("draw"),
        "shard",
    )
    # The collected list is bounded: a node has at most one candidate per shard.
    candidates = neighbour_counts.groupBy("node").agg(
        collect_list(candidate).alias("options")
    )
    best = array_max("options")
    current = get(
        F.filter("options", lambda option: option["shard"] == col("shard")), 0
    )
    gain = (best["count"] - zeroifnull(current["count"])).alias("gain")
    priority = struct(best["has_room"], gain, best["draw"], "node").alias("priority")
    proposals = assignments.join(candidates, "node").select(
        *assignments.columns, best["shard"].alias("target"), gain, priority
    )
    return proposals.filter(col("gain") > 0)


def _resolve_move_conflicts(proposals: DataFrame, edges: DataFrame) -> DataFrame:
    """Keep proposals that outrank all neighbouring ones, so linked nodes do not swap indefinitely."""
    messages = _send_to_neighbours(proposals, edges, "priority")
    neighbour_priorities = messages.groupBy("node").agg(
        F.max("priority").alias("rival")
    )
    has_top_priority = col("rival").isNull() | (col("priority") > col("rival"))
    moves = proposals.join(neighbour_priorities, "node", "left").filter(
        has_top_priority
    )
    return moves.select("node", "shard", "target", "gain")


def _apply_move_quotas(moves: DataFrame, quotas: Mapping[Route, int]) -> DataFrame:
    """Keep the highest-gain moves, up to the quota of each route."""
    records = [
        {"shard": source, "target": target, "quota": quota}
        for (source, target), quota in quotas.items()
    ]
    quota_array = nested_literal(
        records, "array<struct<shard: int, target: int, quota: bigint>>"
    )
    route_quotas = moves.sparkSession.range(1, numPartitions=1).select(
        inline(quota_array)
    )
    ranked = with_position(
        moves, ["node"], by=["shard", "target"], first=[-col("gain")]
    )
    return ranked.join(broadcast(route_quotas), ["shard", "target"]).filter(
        "position < quota"
    )


def _fill_shards(
    nodes: DataFrame, capacity: Sequence[int], free_slots: Sequence[int]
) -> DataFrame:
    """Index the nodes and assign them to the free slots at the end of each shard."""
    ends = list(accumulate(free_slots))
    position = col("position")
    shard = size(
        F.filter(nested_literal(ends, "array<bigint>"), lambda end: end <= position)
    )
    slot_offsets = [limit - end for limit, end in zip(capacity, ends)]
    assignments = with_position(nodes, ["node"]).withColumn("shard", shard)
    return assignments.select(
        "node", "shard", position + _lookup_by_shard(slot_offsets, col("shard"))
    )
