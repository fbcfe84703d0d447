"""Cluster near-duplicates using SimHash (Charikar, 2002) and the generalised pigeonhole principle.

If two fingerprints differ in at most d bits, and m bit partitions have thresholds that sum to
d - m + 1, then at least one partition differs by no more than its threshold (Qin et al., 2018).
Thresholds may be unequal, and -1 skips a partition. They are allocated per fingerprint to avoid
the partitions that would generate many candidates for it. The search is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from feedloom.llm.components import UnionFind, connected_components
from feedloom.llm.hamming import (
    ROUTE_SCHEMA,
    TILE_COLUMNS,
    HashTable,
    bits_for_cells,
    repartition_for_probing,
    bit_flip_masks,
    assign_tiles,
)
from feedloom.llm.relational import Materialiser, intermediate_tables, join_lookup
from feedloom.llm.texts import map_text_batches
from feedloom.operators.joins import join_group_aggregates
from feedloom.storage.workspace import materialise

BITS = 64

_SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1

# Candidate counts are estimated from exact histograms over blocks of at most this many bits.
_BLOCK_BITS = 11


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit fingerprint, setting each bit set in over half of the shingle hashes.

    Text is split on ASCII whitespace, A-Z is lowercased, and shingles are hashed with XXH64. A text
    shorter than `shingle_words` forms a single shingle, and one with no words has fingerprint 0.
    """
    normalised = b" ".join(text.lower().split())
    if not normalised:
        return 0
    boundaries = np.flatnonzero(
        np.frombuffer(b" " + normalised + b" ", np.uint8) == ord(" ")
    )
    width = min(shingle_words, len(boundaries) - 1)
    starts = boundaries[:-width]
    ends = boundaries[width:] - 1
    bit_counts = np.zeros(BITS, np.int64)
    for offset in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch = slice(offset, offset + _SHINGLE_BATCH_SIZE)
        shingles = [
            normalised[a:b]
            for a, b in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED)))
        bit_counts += (
            np.unpackbits(np.frombuffer(hashes, np.uint8))
            .reshape(-1, BITS)
            .sum(0, np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(starts)).tobytes(), "big", signed=True
    )


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add each text's `simhash` as `fingerprint`."""

    def fingerprint_batch(texts: list[bytes]) -> tuple[list[int]]:
        return ([simhash(text, shingle_words) for text in texts],)

    return map_text_batches(docs, lambda: fingerprint_batch, "fingerprint bigint")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each input row.

    Documents are linked if their fingerprints are within Hamming distance `max_distance`. Each
    connected component is identified by its smallest `doc_id`, so the result is deterministic.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Texts are never
    truncated. Duplicate rows and rows with a null id are all assigned a component, whose id is null
    only if every member's id is null. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = with_fingerprints(docs.select("doc_id", "text"), shingle_words).drop(
        "text"
    )
    return group_fingerprints(materialise(fingerprints, "fingerprints"), max_distance)


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = 16384
) -> DataFrame:
    """Add `component_id` to a materialised DataFrame of `doc_id` and `fingerprint`.

    Fingerprints are deduplicated before the search. `tile_rows` bounds memory per task and does not
    affect the result.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must lie between 0 and {BITS - 1}")
    with intermediate_tables(fingerprints.sparkSession) as store:
        by_fingerprint = fingerprints.groupBy(col("fingerprint").alias("node"))
        nodes = store(
            by_fingerprint.agg(
                F.min("doc_id").alias("first_id"), count("*").alias("copies")
            )
        )
        links = _spanning_links(nodes.select("node"), max_distance, tile_rows, store)
        component_ids = materialise(
            _assign_component_ids(nodes, connected_components(links, store)), "groups"
        )
    component = coalesce("component_id", "doc_id").alias("component_id")
    return join_lookup(fingerprints, component_ids, "fingerprint", "doc_id").select(
        *fingerprints.columns, component
    )


def group_correlated_bits(
    cooccurrence: np.ndarray, total: int, n_partitions: int
) -> list[np.ndarray]:
    """Partition the bits evenly, given their co-occurrence counts over `total` fingerprints.

    Each partition starts from the most skewed unassigned bit and greedily adds the bit most
    correlated with those already selected. This concentrates the skew in a few partitions, which
    the search can then skip for a given fingerprint.
    """
    mean = np.diag(cooccurrence) / total
    stddev = np.sqrt(mean * (1 - mean)).clip(min=1e-6)
    correlation = np.abs(cooccurrence / total - np.outer(mean, mean)) / np.outer(
        stddev, stddev
    )
    unassigned, partitions = list(range(BITS)), []
    for width in _partition_widths(n_partitions):
        affinity, selected = -stddev, []
        for _ in range(width):
            selected.append(max(unassigned, key=affinity.__getitem__))
            unassigned.remove(selected[-1])
            affinity = correlation[selected].sum(axis=0)
        partitions.append(np.array(selected))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds, shaped (partition, fingerprint), by dynamic programming.

    `costs[partition, units, fingerprint]` is the cost of the threshold `units - 1`, for 0 to d + 1
    units. The pigeonhole principle requires d + 1 units in total.
    """
    units = costs.shape[1] - 1
    fingerprint_indices = np.arange(costs.shape[2])
    min_costs, choices = costs[0], []
    for partition_costs in costs[1:]:
        splits = [
            partition_costs[: total + 1] + min_costs[total::-1]
            for total in range(units + 1)
        ]
        min_costs = np.array([split.min(axis=0) for split in splits])
        choices.append(np.array([split.argmin(axis=0) for split in splits]))
    remaining = np.full(len(fingerprint_indices), units)
    allocated = []
    for choice in reversed(choices):
        allocated.append(choice[remaining, fingerprint_indices])
        remaining = remaining - allocated[-1]
    return np.array([remaining, *reversed(allocated)]) - 1


@dataclass(frozen=True)
class _BitPartition:
    """A subset of the fingerprint bits and its hash table.

    `near[block][d, value]` is the fraction of fingerprints whose block is at Hamming distance d
    from `value`.
    """

    bits: np.ndarray
    table: HashTable
    entries: int
    near: list[np.ndarray]

    def costs(self, bits: np.ndarray) -> np.ndarray:
        """Estimate probe cost plus candidate count, indexed by (threshold + 1, fingerprint).

        Assumes that the blocks are independent.
        """
        n_distances = len(self.near[0])
        distance_probs = np.zeros((n_distances, len(bits)))
        distance_probs[0] = 1
        for block, distribution in zip(_split_into_blocks(self.bits), self.near):
            block_probs = distribution[:, _pack_bits(bits, block)]
            distance_probs = np.array(
                [
                    (distance_probs[: d + 1] * block_probs[d::-1]).sum(axis=0)
                    for d in range(n_distances)
                ]
            )
        probe_costs = np.array(
            [[self.table.effort(radius)] for radius in range(n_distances)], float
        )
        return np.pad(
            probe_costs + self.entries * distance_probs.cumsum(axis=0), ((1, 0), (0, 0))
        )


def _spanning_links(
    nodes: DataFrame, max_distance: int, tile_rows: int, store: Materialiser
) -> DataFrame:
    """Return links with the same connectivity as all matching pairs, at most one per tile row."""
    partitions = _plan_bit_partitions(nodes, max_distance, tile_rows)

    def route_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["node"].to_numpy()
            bits = _unpack_bits(fingerprints)
            thresholds = allocate_thresholds(
                np.array([part.costs(bits) for part in partitions])
            )
            for part, radii in zip(partitions, thresholds):
                for rows, columns in part.table.route(
                    _pack_bits(bits, part.bits), radii
                ):
                    yield pa.record_batch({"node": fingerprints[rows], **columns})

    def verify_candidates(tile: pa.Table) -> pa.Table:
        fingerprints, keys, radii = (
            tile[name].to_numpy() for name in ("node", "key", "radius")
        )
        distinct, node_indices = np.unique(fingerprints, return_inverse=True)
        forest = UnionFind(len(distinct))
        unsigned = fingerprints.view(np.uint64)
        for probes, entries in partitions[tile["table"][0].as_py()].table.probe(
            keys, radii
        ):
            is_match = (
                np.bitwise_count(unsigned[probes] ^ unsigned[entries]) <= max_distance
            )
            forest.link(node_indices[probes[is_match]], node_indices[entries[is_match]])
        non_root = distinct != distinct[forest.roots]
        return pa.table(
            {"node": distinct[non_root], "other": distinct[forest.roots[non_root]]}
        )

    routed = repartition_for_probing(nodes).mapInArrow(
        route_fingerprints, f"node bigint, {ROUTE_SCHEMA}"
    )
    tiles = assign_tiles(routed, tile_rows, store).groupBy(*TILE_COLUMNS)
    return tiles.applyInArrow(verify_candidates, "node bigint, other bigint")


def _assign_component_ids(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Return the `component_id` of each duplicated or linked `fingerprint`."""
    roots = members.select(col("component").alias("node"), "component").distinct()
    grouped = nodes.join(members.union(roots), "node", "left").filter(
        (col("copies") > 1) | col("component").isNotNull()
    )
    min_id = F.min("first_id").alias("least_id")
    return join_group_aggregates(grouped, ["component"], ["node"], [min_id]).select(
        col("node").alias("fingerprint"),
        coalesce("least_id", "first_id").alias("component_id"),
    )


def _plan_bit_partitions(
    nodes: DataFrame, max_distance: int, tile_rows: int
) -> list[_BitPartition]:
    """Choose the bit partitions and compute their statistics over all distinct fingerprints."""
    total = max(1, nodes.count())
    cell_bits = bits_for_cells(total, tile_rows)

    def build_tables(n_partitions: int) -> list[HashTable]:
        return [
            HashTable(index, width, cell_bits)
            for index, width in enumerate(_partition_widths(n_partitions))
        ]

    def estimate_uniform_cost(tables: list[HashTable]) -> float:
        units = np.array_split(range(max_distance + 1), len(tables))
        return sum(
            table.cost(len(table_units) - 1, total)
            for table, table_units in zip(tables, units)
        )

    def count_bit_pairs(bits: np.ndarray) -> np.ndarray:
        return bits.T.astype(float) @ bits

    # With d + 1 partitions, skipping a skewed one would multiply a fingerprint's candidate count.
    tables = min(
        map(build_tables, range(2, max(2, max_distance) + 1)), key=estimate_uniform_cost
    )
    groups = group_correlated_bits(
        _sum_bit_counts(nodes, count_bit_pairs), total, len(tables)
    )
    blocks = [block for bits in groups for block in _split_into_blocks(bits)]

    def build_histograms(bits: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.bincount(_pack_bits(bits, b), minlength=1 << _BLOCK_BITS)
                for b in blocks
            ]
        )

    values = np.arange(1 << _BLOCK_BITS)
    neighbours_by_distance = [
        values ^ bit_flip_masks(_BLOCK_BITS, distance)[:, None]
        for distance in range(max_distance + 1)
    ]
    distributions = (
        np.array(
            [counts[neighbours].sum(axis=0) for neighbours in neighbours_by_distance]
        )
        / total
        for counts in _sum_bit_counts(nodes, build_histograms)
    )
    return [
        _BitPartition(
            bits, table, total, [next(distributions) for _ in _split_into_blocks(bits)]
        )
        for bits, table in zip(groups, tables)
    ]


def _sum_bit_counts(
    nodes: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply `count_fn` to each batch's unpacked bits and sum the resulting fixed-shape arrays."""
    sums = count_fn(np.zeros((0, BITS), np.uint8)).astype(np.int64)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(_unpack_bits(batch["node"].to_numpy())) for batch in batches),
            sums,
        ).ravel()
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {"at": nonzero, "count": counts[nonzero].astype(np.int64)}
        )

    totals = (
        nodes.mapInArrow(aggregate_batches, "at bigint, count bigint")
        .groupBy("at")
        .sum("count")
    )
    for index, total in totals.collect():
        sums.flat[index] = total
    return sums


def _partition_widths(n_partitions: int) -> list[int]:
    return [len(bits) for bits in np.array_split(range(BITS), n_partitions)]


def _split_into_blocks(bits: np.ndarray) -> list[np.ndarray]:
    return np.array_split(bits, -(-len(bits) // _BLOCK_BITS))


def _unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        fingerprints.astype("<i8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def _pack_bits(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))
