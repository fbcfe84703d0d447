"""Cluster near-duplicate embeddings using multi-index hashing and exact cosine similarity.

Vectors are encoded as binary codes by iterative quantisation. Substrings of each code are the keys
of several Hamming tables (Norouzi et al., 2012). Candidate search uses only the codes. Each vector
is then shuffled only to the tiles where it has a candidate, and compared in double precision.

Each label is partitioned into cells according to its own size, and small labels share cells. The
cost per vector therefore scales with the size of its label rather than the whole dataset.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    forall,
    isnotnull,
    lit,
    percentile,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from feedloom.llm.components import UnionFind, connected_components
from feedloom.llm.hamming import (
    ROUTE_SCHEMA,
    TILE_COLUMNS,
    HashTable,
    bits_for_cells,
    repartition_for_probing,
    assign_tiles,
)
from feedloom.llm.quantisation import WORD_BITS, Quantiser, fit_quantiser
from feedloom.llm.relational import (
    Materialiser,
    intermediate_tables,
    join_lookup,
    sample_per_label,
)
from feedloom.llm.texts import as_list
from feedloom.operators.joins import hint_by_size
from feedloom.storage.workspace import materialise

_log = logging.getLogger(__name__)

_CODE_WORDS = 4
_KEY_WIDTHS = (8, 10, 12, 16, 21, 32)
_TRIAL_PAIRS = 4000

# Maximum vector components per tile or sample, and per batch of cosine computations.
_COMPONENTS_HELD = 1 << 22
_COMPONENTS_AT_ONCE = 1 << 18


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    *,
    recall: float = 0.99,
    max_sample: int = 4096,
    tile_rows: int = 16384,
    seed: int = 0,
) -> DataFrame:
    """Cluster near duplicates and return `vec_id`, `n_links`, `component_id` and `kept` per row.

    Vectors with the same label and dimension are linked if the search finds them and their cosine
    similarity is at least `min_cosine`. Exact duplicates are always linked. `n_links` counts direct
    links. A component's smallest id breaks all ties: it is the `component_id` and is marked `kept`.

    A row has no links if its id, label or vector is null, or if the vector is empty, zero or
    non-finite. Repeated rows count as ordinary duplicates, and different vectors with the same
    id share a component. Extra columns are ignored, and empty input produces an empty result.

    Args:
        embeddings: Input with `vec_id`, `embedding` and `label` columns.
        min_cosine: Minimum cosine similarity for a link, in (0, 1].
        recall: Target recall for pairs at exactly `min_cosine`, used to size the hash tables and
            estimated on a held-out half of the sample. More similar pairs have higher recall.
        max_sample: Maximum sample size for training and validation. All vectors are indexed.
        tile_rows: Bounds the vectors held per task. High dimensions reduce this and `max_sample`.
        seed: Random seed for the rotations.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall must lie between 0 and 1")
    hashed_rows = _with_digests(embeddings)
    with intermediate_tables(embeddings.sparkSession) as store:
        duplicate_groups = hashed_rows.filter(col("digest").isNotNull()).groupBy(
            "digest", "label", "embedding"
        )
        nodes = duplicate_groups.agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
        dim = F.size("embedding")
        nodes = store(
            nodes.withColumns({"kind": xxhash64("label", dim), "length": dim})
        )
        kind_counts = nodes.groupBy("kind", "length").count()
        index = _fit_index(
            nodes, kind_counts, min_cosine, recall, max_sample, tile_rows, seed
        )
        matches = store(_search_tiles(nodes, kind_counts, index, min_cosine, store))

        link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
        components = connected_components(matches.select("node", "other"), store)
        clustered_nodes = nodes.join(link_counts, "node", "left").join(
            components, "node", "left"
        )
        results = clustered_nodes.select(
            "digest",
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
            coalesce("component", "node").alias("component_id"),
        )
        results = materialise(results.filter(col("n_links") > 0), "vector-groups")

    component_id = coalesce("component_id", "vec_id")
    digests = materialise(hashed_rows.select("vec_id", "digest"), "vector-digests")
    return join_lookup(digests, results, "digest", "vec_id").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


@dataclass(frozen=True)
class _HammingIndex:
    """An index for finding pairs within `radius` in any table and `max_distance` on the full code."""

    quantiser: Quantiser
    tables: int
    width: int
    radius: int
    max_distance: int
    vectors: int
    tile_rows: int

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the `embedding` column with its binary `code`."""
        for batch in filter(len, batches):
            codes = self.quantiser.encode(
                _to_unit_vectors(batch["embedding"], len(self.quantiser.mean))
            )
            packed = pa.array(list(map(bytes, codes)), pa.binary())
            yield batch.drop_columns("embedding").append_column("code", packed)

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield entry and probe rows for every vector in every hash table."""
        for batch in batches:
            kind_sizes = batch["count"].to_pylist()
            required_bits = np.array(
                [bits_for_cells(size, self.tile_rows) for size in kind_sizes]
            )
            for cell_bits in np.unique(required_bits).tolist():
                yield from self._route(
                    batch.filter(required_bits == cell_bits), cell_bits
                )

    def _route(self, batch: pa.RecordBatch, cell_bits: int) -> Iterator[pa.RecordBatch]:
        kinds = batch["kind"].to_numpy()
        radii = np.full(len(batch), self.radius)
        # The label hash supplies the cell bits not taken from the key, and prefixes the in-cell key.
        prefix_bits = bits_for_cells(self.vectors, self.tile_rows) - cell_bits
        cell_prefixes = kinds % (1 << prefix_bits) << cell_bits
        key_prefixes = kinds >> 32 << 32
        for table_idx, keys in enumerate(
            _split_into_keys(_decode_codes(batch), self.width)[: self.tables]
        ):
            table = HashTable(table_idx, self.width, cell_bits)
            for row_indices, columns in table.route(keys, radii, upwards=True):
                # Use separate table ids for labels with different cell counts.
                columns["table"] += cell_bits * self.tables
                columns["cell"] |= cell_prefixes[row_indices]
                columns["key"] |= key_prefixes[row_indices]
                node_columns = {
                    name: batch[name].take(row_indices) for name in ("node", "code")
                }
                yield pa.record_batch(node_columns | columns)

    def candidates(self, tile: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the tile's candidate pairs. Each is emitted once, by the first table to find it."""
        cell_bits, table_idx = divmod(tile["table"][0].as_py(), self.tables)
        table = HashTable(table_idx, self.width, cell_bits)
        codes = _decode_codes(tile)
        keys = _split_into_keys(codes, self.width)
        _, node_indices = np.unique(tile["node"].to_numpy(), return_inverse=True)
        sort_keys = keys[table.number].astype(np.int64) * len(tile) + node_indices
        for left, right in table.probe(
            tile["key"].to_numpy(), tile["radius"].to_numpy()
        ):
            left, right = _filter_pairs(sort_keys[left] < sort_keys[right], left, right)
            for earlier_keys in keys[: table.number]:
                outside_radius = (
                    np.bitwise_count(earlier_keys[left] ^ earlier_keys[right])
                    > self.radius
                )
                left, right = _filter_pairs(outside_radius, left, right)
            distances = np.bitwise_count(codes[left] ^ codes[right]).sum(axis=1)
            yield _filter_pairs(distances <= self.max_distance, left, right)

    def screen(self, tile: pa.Table) -> pa.Table:
        """Filter a tile to rows that appear in at least one candidate pair."""
        is_candidate = np.zeros(len(tile), bool)
        for left, right in self.candidates(tile):
            is_candidate[left] = is_candidate[right] = True
        return tile.filter(is_candidate)

    def rerank(self, tile: pa.Table, min_cosine: float) -> pa.Table:
        """Return each linked node's link count and smallest connected node within the tile."""
        vectors = _to_unit_vectors(tile["embedding"].combine_chunks())
        dims = tile["embedding"].combine_chunks().value_lengths().to_numpy()
        labels = tile["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        nodes, node_indices = np.unique(tile["node"].to_numpy(), return_inverse=True)
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros_like(nodes)
        union_find = UnionFind(len(nodes))
        batch_size = max(1, _COMPONENTS_AT_ONCE // vectors.shape[1])
        for left_indices, right_indices in self.candidates(tile):
            for start in range(0, len(left_indices), batch_size):
                left = left_indices[start : start + batch_size]
                right = right_indices[start : start + batch_size]
                is_similar = (
                    np.einsum("ij,ij->i", vectors[left], vectors[right]) >= min_cosine
                )
                is_same_kind = (labels[left] == labels[right]) & (
                    dims[left] == dims[right]
                )
                left, right = _filter_pairs(is_similar & is_same_kind, left, right)
                np.add.at(link_counts, node_indices[left], copies[right])
                np.add.at(link_counts, node_indices[right], copies[left])
                union_find.link(node_indices[left], node_indices[right])
        results = pa.table(
            {"node": nodes, "other": nodes[union_find.roots], "links": link_counts}
        )
        return results.filter(link_counts > 0)


def _search_tiles(
    nodes: DataFrame,
    kind_counts: DataFrame,
    index: _HammingIndex,
    min_cosine: float,
    store: Materialiser,
) -> DataFrame:
    """Find and rerank candidates in all tiles. `kind` is a hash of the label and dimension."""
    large_kinds = store(
        kind_counts.filter(2 * col("count") >= index.tile_rows).drop("length")
    )
    vectors = nodes.select("node", "kind", "embedding")
    codes = store(
        vectors.mapInArrow(index.encode, "node bigint, kind bigint, code binary")
    )
    codes_with_counts = codes.join(hint_by_size(large_kinds), "kind", "left")
    schema = f"node bigint, code binary, {ROUTE_SCHEMA}"
    routed = repartition_for_probing(codes_with_counts.fillna({"count": 0})).mapInArrow(
        index.route, schema
    )
    tiles = assign_tiles(routed, index.tile_rows, store)
    candidates = tiles.groupBy(*TILE_COLUMNS).applyInArrow(
        lambda tile: index.screen(tile), tiles.schema
    )
    candidate_vectors = store(candidates).join(nodes.drop("digest"), "node")
    return candidate_vectors.groupBy(*TILE_COLUMNS).applyInArrow(
        lambda tile: index.rerank(tile, min_cosine),
        "node bigint, other bigint, links bigint",
    )


def _decode_codes(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(as_list(rows["code"])), "<u8").reshape(
        -1, _CODE_WORDS
    )


def _split_into_keys(codes: np.ndarray, width: int) -> np.ndarray:
    """Split codes into `width`-bit keys, returning an array of shape (table, vector)."""
    shifts = np.arange(0, WORD_BITS - width + 1, width, dtype=np.uint64)[:, None]
    return np.vstack([word >> shifts for word in codes.T]) & np.uint64((1 << width) - 1)


def _with_digests(embeddings: DataFrame) -> DataFrame:
    """Add a 128-bit `digest` of the label and vector, or null for rows that cannot be linked."""
    vector = col("embedding")
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid_vector = is_finite & exists(vector, lambda value: value != 0)
    is_valid_row = isnotnull("vec_id") & isnotnull("label") & is_valid_vector
    hashes = (
        xxhash64(lit(half), "label", vector).alias(half) for half in ("high", "low")
    )
    typed_rows = embeddings.select(
        col("vec_id").cast("bigint"), col("label").cast("string"), vector
    )
    return typed_rows.withColumn("digest", when(is_valid_row, struct(*hashes)))


def _fit_index(
    nodes: DataFrame,
    kind_counts: DataFrame,
    min_cosine: float,
    recall: float,
    max_sample: int,
    tile_rows: int,
    seed: int,
) -> _HammingIndex:
    """Fit the quantiser and select the cheapest index that reaches `recall` on validation pairs."""
    count = col("count")
    num_vectors, num_pairs, max_dim, median_dim = kind_counts.agg(
        F.sum(count),
        F.sum(F.pow(count, 2)),
        F.max("length"),
        percentile("length", 0.5, count),
    ).first()
    max_vectors = max(16, _COMPONENTS_HELD // (max_dim or 1))
    tile_rows, sample, expected_kind_size = min(tile_rows, max_vectors), np.eye(2), 0
    if num_vectors:
        expected_kind_size = round(num_pairs / num_vectors)
        rows = nodes.select(
            col("node").alias("doc_id"), lit("any").alias("label"), "embedding"
        )
        sampled_rows = sample_per_label(
            rows, {"any": num_vectors}, max(16, min(max_sample, max_vectors))
        ).toArrow()
        vectors = sampled_rows.sort_by("doc_id")["embedding"].combine_chunks()
        sample = _to_unit_vectors(vectors, max(2, math.ceil(median_dim)))

    rng = np.random.default_rng(seed)
    # Rotations push training vectors away from bit boundaries, so measure recall on held-out data.
    quantiser = fit_quantiser(sample[::2], _CODE_WORDS, rng)
    holdout = np.resize(
        sample[1::2] if len(sample) > 1 else sample, (_TRIAL_PAIRS, sample.shape[1])
    )
    bit_diffs = quantiser.encode(holdout) ^ quantiser.encode(
        _perturb_to_cosine(holdout, min_cosine, rng)
    )
    max_distance = int(np.bitwise_count(bit_diffs).sum(axis=1).max())

    configs = []
    for width in _KEY_WIDTHS:
        typical_table = HashTable(
            0, width, bits_for_cells(expected_kind_size, tile_rows)
        )
        min_distances = np.minimum.accumulate(
            np.bitwise_count(_split_into_keys(bit_diffs, width))
        )
        radii = np.quantile(min_distances, recall, axis=1, method="higher").tolist()
        configs += [
            (
                num_tables * typical_table.cost(radius, expected_kind_size),
                num_tables,
                width,
                radius,
            )
            for num_tables, radius in enumerate(radii, 1)
        ]
    _, num_tables, width, radius = min(configs)
    _log.info("%d tables of %d bits, radius %d", num_tables, width, radius)
    return _HammingIndex(
        quantiser, num_tables, width, radius, max_distance, num_vectors or 0, tile_rows
    )


def _perturb_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector to the given cosine similarity, in a direction drawn from the data."""
    directions = (
        vectors[rng.permutation(len(vectors))] - vectors[rng.permutation(len(vectors))]
    )
    directions += rng.normal(0, 1e-3, directions.shape)
    directions -= vectors * np.einsum("ij,ij->i", directions, vectors)[:, None]
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * directions


def _to_unit_vectors(vectors: pa.Array, target_dim: int | None = None) -> np.ndarray:
    """L2-normalise vectors in double precision, then zero-pad or wrap them to `target_dim`."""
    dims = vectors.value_lengths().to_numpy()
    target_dim = target_dim or int(dims.max())
    values = vectors.flatten().to_numpy().astype(np.float64)
    offsets = np.cumsum(dims) - dims
    row_indices = np.repeat(np.arange(len(dims)), dims)
    # Scale by the largest component first to avoid overflow when squaring.
    values /= np.maximum.reduceat(np.abs(values), offsets)[row_indices]
    values /= np.sqrt(np.add.reduceat(values * values, offsets))[row_indices]
    flat_indices = (
        row_indices * target_dim
        + (np.arange(len(values)) - offsets[row_indices]) % target_dim
    )
    return np.bincount(flat_indices, values, len(dims) * target_dim).reshape(
        -1, target_dim
    )


def _filter_pairs(
    mask: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return left[mask], right[mask]
