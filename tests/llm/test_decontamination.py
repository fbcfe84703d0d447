"""Tests for benchmark decontamination against a dynamic programming edit distance reference."""

import random

import pytest
from hypothesis import given, strategies

from feedloom.llm import jobs
from feedloom.llm.decontamination import (
    find_closest_passage,
    drop_contaminated,
    find_benchmark_items,
)
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, run_sql, values

WORD_STRATEGY = strategies.integers(0, 3)
QUESTION = "Which of the four rivers runs through the old café district, and why?"


def make_benchmark_items(spark, texts):
    rows = [{"item_id": item_id, "text": text} for item_id, text in enumerate(texts)]
    return with_conflicting_columns(make_df(spark, rows, "item_id bigint, text string"))


def edit_distances_by_end(pattern, text):
    row = [0] * (len(text) + 1)
    for prefix_length, pattern_word in enumerate(pattern, 1):
        previous_row, row = row, [prefix_length]
        for end, text_word in enumerate(text):
            row.append(
                min(
                    previous_row[end] + (pattern_word != text_word),
                    previous_row[end + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


@given(
    strategies.lists(WORD_STRATEGY, min_size=1, max_size=80),
    strategies.lists(WORD_STRATEGY, max_size=100),
)
def test_bit_parallel_distance_matches_reference(pattern, text):
    distances = edit_distances_by_end(pattern, text)
    assert find_closest_passage(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


@pytest.mark.parametrize(
    ("error_rate", "block_bytes"), [(0, 4000), (0.2, 4000), (0.34, 150)]
)
def test_search_matches_brute_force(spark, error_rate, block_bytes):
    rng = random.Random(5)
    items = [rng.choices("abcd", k=rng.randint(4, 20)) for _ in range(12)]
    docs = [rng.choices("abcde", k=rng.randint(0, 60)) for _ in range(60)]
    for doc in docs[::2]:
        position = rng.randint(0, len(doc))
        doc[position:position] = [
            word for word in rng.choice(items) if rng.random() > 0.1
        ]
    expected = [
        (doc_id, item_id, distance)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if (distance := min(edit_distances_by_end(item, doc)))
        <= int(error_rate * len(item))
    ]
    matches = find_benchmark_items(
        make_documents(spark, map(" ".join, docs)),
        make_benchmark_items(spark, map(" ".join, items)),
        error_rate,
        block_bytes=block_bytes,
    )
    assert len(expected) > 10
    assert values(matches, "doc_id", "item_id", "distance") == expected


def test_locates_edited_item_at_end_of_long_text(spark):
    edited = "WHICH of the 4 rivers—runs through\nthe very old CAFÉ district and why"
    midpoint = len(QUESTION) // 2
    texts = [
        f"😀 {generate_text(1, 50_000)} “{edited}”",
        QUESTION[:midpoint],
        QUESTION[midpoint:],
        None,
    ]
    docs = make_documents(spark, texts)
    matches = find_benchmark_items(docs, make_benchmark_items(spark, [QUESTION]))
    ((doc_id, distance, start, end),) = values(
        matches, "doc_id", "distance", "start", "end"
    )
    assert (doc_id, distance, texts[0][start:end]) == (0, 2, edited)
    assert values(drop_contaminated(docs, matches), "doc_id") == [1, 2, 3]


def test_handles_edge_case_documents_and_items(spark):
    items = make_benchmark_items(
        spark, [None, "", "!!!", "a", "no id", "long text " * 5, "long text " * 5]
    )
    docs = make_edge_case_documents(spark)
    assert values(find_benchmark_items(docs, items), "doc_id", "item_id", "start") == [
        (12, 5, 0),
        (12, 6, 0),
    ]
    short_matches = find_benchmark_items(docs, items.filter("item_id < 5"), min_words=1)
    assert values(short_matches, "doc_id") == [None, 4, 4, 9, 10]
    assert find_benchmark_items(docs, make_benchmark_items(spark, [])).isEmpty()
    assert find_benchmark_items(make_documents(spark, []), items).isEmpty()


def test_job_flags_documents_containing_benchmark_items(spark, sample_dir):
    expected = run_sql(
        sample_dir,
        """SELECT doc_id, bool_or(contains(lower(documents.text), lower(benchmark.text))) AS quotes
        FROM documents, benchmark GROUP BY ALL ORDER BY ALL""",
    ).to_pydict()
    actual = values(
        jobs.benchmark_contamination(spark, sample_dir), "doc_id", "contaminated"
    )
    assert any(expected["quotes"])
    assert actual == list(zip(*expected.values()))
