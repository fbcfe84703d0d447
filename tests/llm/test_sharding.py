"""Balanced label propagation: balanced shard sizes, contiguous slots and a small edge cut."""

import random
import zlib
from collections import defaultdict

from hypothesis import given, strategies

from feedloom.llm import jobs
from feedloom.llm.sharding import (
    assign_shards,
    allocate_move_quotas,
    links_within_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    with_conflicting_columns,
    without_python,
)
from tests.support import collect_dicts, make_df, run_sql

EDGE_STRATEGY = strategies.tuples(*[strategies.integers(0, 3)] * 2).filter(
    lambda edge: edge[0] != edge[1]
)


def make_links(spark, pairs):
    rows = [{"doc_id": src, "other_id": dst} for src, dst in pairs]
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, other_id bigint")
    )


def validate_and_get_shards(rows, num_shards):
    """Assert that shards are balanced with contiguous slots, and return each document's shard."""
    slots_by_shard = [
        sorted(row["slot"] for row in rows if row["shard"] == shard)
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    assert (
        sum(map(len, slots_by_shard))
        == len(rows)
        == len({row["doc_id"] for row in rows})
    )
    return {row["doc_id"]: row["shard"] for row in rows}


@given(
    strategies.dictionaries(EDGE_STRATEGY, strategies.integers(1, 9)),
    strategies.lists(strategies.integers(0, 4), min_size=4, max_size=4),
)
def test_quotas_respect_shard_capacity_and_always_allow_swaps(demand, free_capacity):
    quotas, remaining_capacity = allocate_move_quotas(demand, free_capacity)
    for (source, target), quota in quotas.items():
        requested = demand[source, target]
        assert min(requested, demand.get((target, source), 0)) <= quota <= requested
        free_capacity[source] += quota
        free_capacity[target] -= quota
    assert free_capacity == remaining_capacity
    assert min(remaining_capacity) >= 0


def test_swaps_reduce_edge_cut_when_shards_are_full(spark):
    rng = random.Random(1)
    pairs = [(n, rng.randrange(n % 2, 120, 2)) for n in range(120) for _ in range(3)]
    docs = make_documents(spark, [""] * 120)
    links = make_links(spark, pairs)
    cut_sizes = []
    for sweeps in (0, 5):
        shards = validate_and_get_shards(
            collect_dicts(assign_shards(docs, links, 2, sweeps)), 2
        )
        cut_sizes.append(sum(shards[src] != shards[dst] for src, dst in pairs))
    assert cut_sizes[1] < 0.6 * cut_sizes[0]


def test_oversized_group_mostly_fills_a_shard_and_small_groups_are_not_split(spark):
    texts = (
        ["hot"] * 100
        + [f"pair {n // 2}" for n in range(40)]
        + list(map(str, range(160)))
    )
    docs = make_documents(spark, texts)
    shards = validate_and_get_shards(
        collect_dicts(assign_shards(docs, links_within_groups(docs, "text"), 6)), 6
    )
    assert sum(shards[n] == shards[0] for n in range(100)) > 35
    assert all(shards[n] == shards[n + 1] for n in range(100, 140, 2))


def test_ignores_invalid_and_duplicate_rows_and_links(spark):
    links = make_links(
        spark, [(1, 2), (2, 1), (1, 2), (3, 3), (4, None), (None, None), (5, 404)]
    )
    shards = validate_and_get_shards(
        collect_dicts(assign_shards(make_edge_case_documents(spark), links, 3)), 3
    )
    assert sorted(shards) == list(range(len(EDGE_CASE_TEXTS)))
    assert shards[1] == shards[2]


def test_handles_fewer_documents_than_shards(spark):
    for texts in ([], ["same", "same"]):
        docs = make_documents(spark, texts)
        shards = validate_and_get_shards(
            collect_dicts(assign_shards(docs, links_within_groups(docs, "text"), 4)), 4
        )
        assert len(shards) == len(texts)


def test_job_colocates_identical_texts_without_python_udfs(spark, sample_dir):
    with without_python() as dfs:
        dfs.append(jobs.document_shards(spark, sample_dir))
    rows = collect_dicts(dfs[-1])
    shards = validate_and_get_shards(rows, 16)
    shards_by_text = defaultdict(set)
    rows_by_id = {row["doc_id"]: row for row in rows}
    for doc in run_sql(sample_dir, "FROM documents").to_pylist():
        row, text = rows_by_id.pop(doc["doc_id"]), doc["text"].encode()
        assert (row["size"], row["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        assert (row["law"], row["grown_shard"]) == ("rows", None)
        shards_by_text[text].add(shards[doc["doc_id"]])
    assert not rows_by_id
    assert {len(shard_ids) for shard_ids in shards_by_text.values()} == {1}
