"""Distributed hash tables over substrings of binary codes, probed within a Hamming radius.

Entries are partitioned into cells by the leading bits of their key. A probe is replicated to each
cell within its radius, where it searches the other bits with the remaining radius. Skewed cells are
split into tiles of bounded size, so that each probe-entry pair occurs in exactly one tile. Pairs
are generated only within a task, in bounded batches.

Each row has a `node`, a `table`, a `cell`, the `key` within the cell, and a `radius`, which is set
to `ENTRY` for index entries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from feedloom.llm.relational import Materialiser
from feedloom.operators.joins import hint_by_size

ENTRY = -1
ROUTE_SCHEMA = "table int, cell bigint, key bigint, radius tinyint"
TILE_COLUMNS = ("table", "cell", "entry_part", "probe_part")

# Cost of shuffling one row, relative to one lookup or code comparison.
_ROW_COST = 100
_PAIR_BATCH_SIZE = 1 << 18


def hamming_ball_size(num_bits: int, radius: int) -> int:
    """Count the `num_bits`-bit keys within Hamming distance `radius` of a given key."""
    return sum(math.comb(num_bits, distance) for distance in range(radius + 1))


def bit_flip_masks(num_bits: int, num_flips: int) -> np.ndarray:
    """Return all masks with exactly `num_flips` of the lowest `num_bits` bits set."""
    powers = [1 << bit for bit in range(num_bits)]
    return np.array(
        [sum(subset) for subset in combinations(powers, num_flips)], np.int64
    )


def bits_for_cells(num_entries: int, tile_rows: int) -> int:
    """Return the number of bits needed to partition entries into cells of at most half a tile."""
    return (2 * num_entries // tile_rows).bit_length()


@dataclass(frozen=True)
class HashTable:
    """Hash table `number`, with `width`-bit keys partitioned by up to `cell_bits` leading bits."""

    number: int
    width: int
    cell_bits: int

    @property
    def inner_bits(self) -> int:
        """The number of key bits searched within a cell."""
        return max(0, self.width - self.cell_bits)

    def effort(self, radius: int) -> float:
        """Estimate the shuffle and lookup cost of one probe, excluding candidate comparisons."""
        num_cells = hamming_ball_size(self.width - self.inner_bits, radius)
        return _ROW_COST * num_cells + hamming_ball_size(self.width, radius)

    def cost(self, radius: int, num_entries: int) -> float:
        """Estimate the cost of one entry, one probe and its candidates, assuming uniform keys."""
        expected_candidates = (
            num_entries * hamming_ball_size(self.width, radius) / 2**self.width
        )
        return _ROW_COST + self.effort(radius) + expected_candidates

    def route(
        self, keys: np.ndarray, radii: np.ndarray, upwards: bool = False
    ) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray]]]:
        """Yield entry and probe rows as indices into `keys` with their `ROUTE_SCHEMA` columns.

        A radius of -1 emits no probe. If all probes share a radius, use `upwards` to skip cells
        below a key's own cell, since probes from those cells find the same pairs.
        """
        cells, inner_keys = np.divmod(keys.astype(np.int64), 1 << self.inner_bits)

        def build_routes(
            row_indices: np.ndarray, mask: int, remaining_radii: np.ndarray
        ) -> tuple[np.ndarray, dict]:
            return row_indices, {
                "table": np.full(len(row_indices), self.number, np.int32),
                "cell": cells[row_indices] ^ mask,
                "key": inner_keys[row_indices],
                "radius": remaining_radii.astype(np.int8),
            }

        yield build_routes(np.arange(len(keys)), 0, np.full(len(keys), ENTRY))
        for distance in range(radii.max(initial=-1) + 1):
            probes = np.flatnonzero(radii >= distance)
            for mask in bit_flip_masks(self.width - self.inner_bits, distance):
                row_indices = (
                    probes[cells[probes] ^ mask >= cells[probes]] if upwards else probes
                )
                yield build_routes(row_indices, mask, radii[row_indices] - distance)

    def probe(
        self, keys: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of probes and their matching entries within one tile."""
        entries = np.flatnonzero(radii == ENTRY)
        entries = entries[np.argsort(keys[entries])]
        bucket_keys, offsets, sizes = np.unique(
            keys[entries], return_index=True, return_counts=True
        )
        for distance in range(radii.max() + 1 if len(entries) else 0):
            probes = np.flatnonzero(radii >= distance)
            probes = probes[np.argsort(keys[probes])]
            for mask in bit_flip_masks(self.inner_bits, distance):
                lookup_keys = keys[probes] ^ mask
                bucket_indices = np.searchsorted(bucket_keys, lookup_keys).clip(
                    max=len(bucket_keys) - 1
                )
                is_hit = bucket_keys[bucket_indices] == lookup_keys
                yield from _iter_candidate_pairs(
                    probes[is_hit],
                    offsets[bucket_indices[is_hit]],
                    sizes[bucket_indices[is_hit]],
                    entries,
                )


def repartition_for_probing(nodes: DataFrame) -> DataFrame:
    """Repartition by node, since Spark would size tasks by the small input, not the probe fan-out."""
    num_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return nodes.repartition(num_partitions, "node")


def assign_tiles(routed: DataFrame, tile_rows: int, store: Materialiser) -> DataFrame:
    """Salt skewed cells so each `TILE_COLUMNS` group has up to about `tile_rows` rows per side."""
    is_entry = col("radius") == ENTRY
    part_counts = routed.groupBy("table", "cell").agg(
        ceil(count_if(is_entry) / tile_rows).alias("entry_parts"),
        ceil(count_if(~is_entry) / tile_rows).alias("probe_parts"),
    )
    skewed_cells = hint_by_size(
        store(part_counts.filter("entry_parts > 1 OR probe_parts > 1"))
    )
    entry_parts, probe_parts = (
        greatest(name, lit(1)) for name in part_counts.columns[2:]
    )
    salt = pmod(xxhash64("node"), when(is_entry, entry_parts).otherwise(probe_parts))
    other_side_salts = sequence(
        lit(0), when(is_entry, probe_parts).otherwise(entry_parts) - 1
    )
    replicated = routed.join(skewed_cells, ["table", "cell"], "left").withColumn(
        "other", explode(other_side_salts)
    )
    return replicated.select(
        *routed.columns,
        when(is_entry, salt).otherwise(col("other")).alias("entry_part"),
        when(is_entry, col("other")).otherwise(salt).alias("probe_part"),
    )


def _iter_candidate_pairs(
    probes: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, entries: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each probe with `entries[offset : offset + size]`, in batches."""
    batch_starts = np.flatnonzero(
        np.diff(np.cumsum(sizes) // _PAIR_BATCH_SIZE, prepend=-1)
    )
    for batch_slice in map(slice, batch_starts, [*batch_starts[1:], len(probes)]):
        counts = sizes[batch_slice]
        shifts = np.repeat(offsets[batch_slice] - (np.cumsum(counts) - counts), counts)
        yield np.repeat(probes[batch_slice], counts), entries[
            np.arange(len(shifts)) + shifts
        ]
