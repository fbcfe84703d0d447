"""SimHash fingerprints, Hamming search and connected components, checked against brute force."""

import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, count_if, explode, lit

from feedloom.llm import jobs
from feedloom.llm.components import connected_components
from feedloom.llm.hamming import ENTRY, TILE_COLUMNS, assign_tiles
from feedloom.llm.relational import intermediate_tables
from feedloom.llm.simhash import (
    allocate_thresholds,
    group_correlated_bits,
    group_fingerprints,
    near_duplicates,
    simhash,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    components_of,
    make_documents,
    make_edge_case_documents,
)
from tests.support import make_df, run_sql, values


def reference_simhash(text, width=4):
    words = (text or "").encode().lower().split()
    shingles = [
        words[i : i + width] for i in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    edges = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return components_of(fingerprints, edges)


@pytest.mark.parametrize("width", [1, 4])
def test_simhash_sets_bits_by_strict_majority_of_shingles(width):
    for text in [*EDGE_CASE_TEXTS, "one Two THREE four five", "same " * 70_000]:
        assert simhash((text or "").encode(), width) % 2**64 == reference_simhash(
            text, width
        )


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.pad(
        np.random.default_rng(1).random((3, 5, 50)).cumsum(axis=1),
        ((0, 0), (1, 0), (0, 0)),
    )
    feasible = [
        thresholds
        for thresholds in product(range(-1, 5), repeat=3)
        if sum(thresholds) == 4 - 3 + 1
    ]
    for i, allocation in enumerate(allocate_thresholds(costs).T):
        assert tuple(allocation) == min(
            feasible,
            key=lambda thresholds: costs[range(3), np.add(thresholds, 1), i].sum(),
        )


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(2)
    noise = rng.random((2000, 64)) < 0.2
    bits = rng.integers(2, size=(2000, 4))[:, np.arange(64) % 4] ^ noise
    partitions = group_correlated_bits(bits.T @ bits, len(bits), 4)
    assert sorted(map(sorted, partitions)) == [
        list(range(first_bit, 64, 4)) for first_bit in range(4)
    ]


@pytest.mark.parametrize(
    ("max_distance", "tile_rows"), [(0, 16384), (4, 64), (7, 16384)]
)
def test_search_is_exact_on_skewed_fingerprints(spark, max_distance, tile_rows):
    rng = random.Random(max_distance)

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    fingerprints = [
        rng.getrandbits(64) & rng.choice([2**64 - 1, 2**34 - 1]) for _ in range(250)
    ]
    fingerprints += [
        flip_bits(value, max_distance + i % 2) for i, value in enumerate(fingerprints)
    ]
    fingerprints += [flip_bits(2**63, rng.randint(0, 3)) for _ in range(300)]
    for _ in range(12):
        fingerprints.append(flip_bits(fingerprints[-1], max_distance))
    rows = [
        {"doc_id": n, "fingerprint": (value ^ 2**63) - 2**63}
        for n, value in enumerate(fingerprints)
    ]
    df = make_df(spark, rows, "doc_id bigint, fingerprint bigint")
    actual = values(
        group_fingerprints(df, max_distance, tile_rows), "doc_id", "component_id"
    )
    assert dict(actual) == reference_components(
        dict(enumerate(fingerprints)), max_distance
    )


def test_skewed_cell_is_split_into_small_tiles_covering_each_pair_once(spark):
    radius_col = explode(lit([ENTRY, 0])).alias("radius")
    df = spark.range(600).select(col("id").alias("node"), radius_col)
    with intermediate_tables(spark) as store:
        tiles_df = assign_tiles(
            df.withColumns({"table": lit(0), "cell": lit(0)}), 100, store
        )
        sizes = tiles_df.groupBy(*TILE_COLUMNS).agg(
            *(count_if(col("radius") == r) for r in (ENTRY, 0))
        )
        sizes = [tuple(row)[-2:] for row in sizes.collect()]
    assert max(map(max, sizes)) < 140
    assert sum(entries * probes for entries, probes in sizes) == 600 * 600


def test_finds_components_larger_than_per_task_edge_limit(spark):
    rng = random.Random(3)
    path = rng.sample(range(-40, 40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 160)),
        (7000, 7000),
    ]
    rows = [{"a": a, "b": b} for a, b in [*edges, *edges[:5], (None, 1)]]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    with intermediate_tables(session) as store:
        components_df = connected_components(
            make_df(session, rows, "a int, b int"), store, links_at_once=16
        )
        actual = values(components_df, "node", "component")
    expected = components_of({node for edge in edges for node in edge}, edges)
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_assigns_component_to_every_edge_case_row(spark):
    actual = values(
        near_duplicates(make_edge_case_documents(spark)), "doc_id", "component_id"
    )
    blanks = [(n, 0) for n in range(4)]
    singletons = [(n, n) for n in range(4, len(EDGE_CASE_TEXTS))]
    assert actual == [(None, None), *blanks, (4, 4), *singletons]
    assert near_duplicates(make_documents(spark, [])).isEmpty()


def test_job_assigns_component_to_every_document(spark, sample_dir):
    docs = run_sql(sample_dir, "FROM documents").to_pylist()
    fingerprints = {doc["doc_id"]: reference_simhash(doc["text"]) for doc in docs}
    expected = [
        (n, f"{fingerprints[n]:016x}", root)
        for n, root in reference_components(fingerprints, 4).items()
    ]
    components_df = jobs.document_near_copies(spark, sample_dir)
    assert values(components_df, *components_df.columns) == sorted(expected)
