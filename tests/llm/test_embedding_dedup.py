"""Tests for binary quantisation and near-duplicate search against a brute-force reference."""

import math

import numpy as np
import pytest

from feedloom.llm import jobs
from feedloom.llm.embedding_dedup import near_duplicate_vectors
from feedloom.llm.quantisation import fit_quantiser, learn_rotation
from tests.llm.support import components_of, with_conflicting_columns
from tests.support import make_df, run_sql, values

SCHEMA = "vec_id bigint, embedding array<double>, label int"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def make_embeddings(spark, vectors, labels):
    rows = [
        {"vec_id": vec_id, "embedding": vector, "label": label}
        for vec_id, (vector, label) in enumerate(zip(vectors, labels))
    ]
    return with_conflicting_columns(make_df(spark, rows, SCHEMA))


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalise(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors, labels):
    adjacency = (
        l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.93
    ) & np.equal.outer(labels, labels)
    roots = components_of(range(len(vectors)), np.argwhere(adjacency).tolist())
    return [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_learned_rotation_reduces_quantisation_error_and_bits_are_balanced():
    points = np.random.default_rng(0).normal(size=(2000, 16)) * np.geomspace(3, 0.1, 16)
    initial, learned = (
        learn_rotation(points, np.random.default_rng(1), steps) for steps in (0, 30)
    )
    assert learned.T @ learned == pytest.approx(np.eye(16), abs=1e-9)
    assert np.abs(points @ learned).sum() > np.abs(points @ initial).sum()

    codes = fit_quantiser(points + 5, 2, np.random.default_rng(2)).encode(points + 5)
    assert np.unpackbits(codes.view(np.uint8), axis=1).mean(axis=0) == pytest.approx(
        [0.5] * 128, abs=0.05
    )


@pytest.mark.parametrize(
    ("length", "offset"), [(64, 0.0), (200, 1.0)], ids=["even", "in a cone"]
)
def test_high_recall_and_no_false_positives_near_threshold(spark, length, offset):
    rng = np.random.default_rng(3)
    base_vectors = l2_normalise(rng.normal(size=(800, length)) + offset)
    vectors = np.vstack(
        [
            base_vectors,
            make_vectors_at_cosine(base_vectors[:500], 0.9301, rng),
            make_vectors_at_cosine(base_vectors[500:], 0.9299, rng),
        ]
    )
    result_df = near_duplicate_vectors(
        make_embeddings(spark, vectors.tolist(), [1] * 1600), max_sample=500
    )
    link_counts = np.array(
        [count for _, count in values(result_df, "vec_id", "n_links")]
    )
    exact_counts = np.array(
        [count for _, count, *_ in brute_force_dedup(vectors, [1] * 1600)]
    )
    assert (link_counts <= exact_counts).all()
    assert link_counts.sum() >= 0.95 * exact_counts.sum() == 950


def test_skewed_group_is_counted_exactly_across_tiles(spark):
    rng = np.random.default_rng(4)
    base_vectors = l2_normalise(rng.normal(size=(200, 32)))
    near_duplicates = make_vectors_at_cosine(
        np.repeat(base_vectors[:1], 150, axis=0), 0.999, rng
    )
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                near_duplicates,
                np.repeat(near_duplicates[:2], 40, axis=0),
                3 * near_duplicates[:5],
            ]
        )
    )
    labels = rng.choice([1] * 20 + [2] * 5 + [3, 4, 5], len(vectors)).tolist()
    result_df = near_duplicate_vectors(
        make_embeddings(spark, vectors.tolist(), labels), tile_rows=64
    )
    assert values(result_df, *RESULT_COLUMNS) == brute_force_dedup(vectors, labels)


def test_invalid_vectors_never_match_even_exact_duplicates(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    valid = [
        [1.0, 2.0],
        [1e300, 2e300],
        [1e-300, 2e-300],
        [1.0, 2.0, 0.0],
        [-1.0, -2.0],
        [5.0],
    ]
    df = make_embeddings(
        spark, [*valid, *invalid, valid[0], valid[0]], [1] * 18 + [None] * 2
    )
    null_id_df = make_df(spark, [{"embedding": valid[0], "label": 1}], SCHEMA)
    df = df.union(df.filter("vec_id = 5")).unionByName(
        null_id_df, allowMissingColumns=True
    )
    assert values(near_duplicate_vectors(df), *RESULT_COLUMNS) == [
        (None, 0, None, True),
        *((vec_id, 2, 0, vec_id == 0) for vec_id in range(3)),
        *(
            (vec_id, int(vec_id == 5), vec_id, True)
            for vec_id in (3, 4, 5, *range(5, 20))
        ),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(make_embeddings(spark, [], [])).isEmpty()


def test_job_reports_every_vector(spark, sample_dir):
    embeddings = run_sql(sample_dir, "FROM embeddings ORDER BY vec_id").to_pydict()
    expected = brute_force_dedup(np.array(embeddings["embedding"]), embeddings["label"])
    assert (
        values(jobs.embedding_near_copies(spark, sample_dir), *RESULT_COLUMNS)
        == expected
    )
