"""Vector operators against brute force on made-up vectors."""

import numpy as np
import pytest

from starloom.llm.components import connected_components
from starloom.llm.near_vectors import near_vector_groups
from starloom.llm.topk import top_products

SCHEMA = "vec_id bigint, embedding array<float>, value string"


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(1)
    centres = draw.standard_normal((60, 16))
    near = centres[draw.integers(60, size=140)] + 0.02 * draw.standard_normal((140, 16))
    return np.vstack([centres, near, near[:20]]).astype(np.float32)


@pytest.fixture(scope="module")
def rows(spark, vectors):
    odd = [(900, None, "x"), (901, [0.0] * 16, "x"), (902, [float("nan")] * 16, "x"), (903, [None] * 16, "x")]
    return spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)] + odd, SCHEMA)


def test_near_vectors(rows, vectors):
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    got = {r.vec_id: r for r in near_vector_groups(rows).collect()}
    assert [got[i].n_links for i in range(len(vectors))] == (linked.sum(axis=1) - 1).tolist()
    reached = np.linalg.matrix_power(linked.astype(float), 4) > 0
    assert [got[i].component_id for i in range(len(vectors))] == reached.argmax(axis=1).tolist()
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(900, 904))
    assert near_vector_groups(rows.limit(0)).count() == 0


def test_near_vectors_in_a_dense_group(spark):
    """Far more different vectors lie close together than a pass would leave in one place if they were spread."""
    draw = np.random.default_rng(2)
    dense = draw.standard_normal(16) + 0.01 * draw.standard_normal((3000, 16))
    made = np.vstack([dense, draw.standard_normal((500, 16))]).astype(np.float32)
    frame = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(made)], SCHEMA)
    got = {r.vec_id: r for r in near_vector_groups(frame, block=700).collect()}
    assert all((got[i].n_links, got[i].component_id) == (2999, 0) for i in range(3000))


def test_near_vectors_among_many(spark):
    """Groups of all densities; nearly every link that brute force finds is there, and no other."""
    draw = np.random.default_rng(3)
    centres, spread = draw.standard_normal((400, 24)), draw.uniform(0.05, 0.35, 400)
    of = np.minimum(draw.zipf(1.3, 9000) - 1, 399)
    made = (centres[of] + spread[of, None] * draw.standard_normal((9000, 24))).astype(np.float32)
    unit = made / np.linalg.norm(made.astype(float), axis=1, keepdims=True)
    wanted = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    frame = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(made)], SCHEMA)
    got = {r.vec_id: r.n_links for r in near_vector_groups(frame, block=1000).collect()}
    found = np.array([got[i] for i in range(9000)])
    assert (found <= wanted).all() and found.sum() >= 0.999 * wanted.sum() > 0


@pytest.mark.parametrize("block", [7, 4096])
def test_top_products(rows, vectors, block):
    whole = np.floor(64 * vectors.astype(float))
    got = {}
    for r in top_products(rows.where("vec_id < 900"), rows.where("vec_id % 20 = 0"), k=5, block=block).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    for query in range(0, len(vectors), 20):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(len(scores)), -scores)) if i != query][:5]
        assert sorted(got[query]) == [(rank, i, scores[i]) for rank, i in enumerate(best, 1)]


def test_top_products_with_few_rows(rows):
    few = rows.where("vec_id < 3")
    assert top_products(few, few, k=5).count() == 6
    assert top_products(few.limit(0), few, k=5).count() == 0


def test_components(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(100, 200), (200, 300), (300, 300)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 200: 100, 300: 100}
