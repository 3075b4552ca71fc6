import numpy as np

from facturo.llm.embedding_dedup import similar_vectors
from tests.test_components import smallest_reachable


def test_recall_and_no_false_links(spark, root_mid):
    rows = spark.read.parquet(f"{root_mid}/embeddings.parquet").collect()
    unit = np.array([r.embedding for r in rows], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label, ids = np.array([r.label for r in rows]), np.array([r.vec_id for r in rows])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label[None, :])
    np.fill_diagonal(near, False)
    got = {r.vec_id: r for r in similar_vectors(spark.read.parquet(
        f"{root_mid}/embeddings.parquet")).collect()}
    n = dict(zip(ids.tolist(), near.sum(axis=1).tolist()))
    assert all(got[i].n_links <= n[i] for i in n)
    assert sum(r.n_links for r in got.values()) >= 0.98 * sum(n.values())
    part = smallest_reachable([(int(ids[i]), int(ids[j])) for i, j in np.argwhere(near)])
    assert sum(r.component_id == part.get(i, i) for i, r in got.items()) >= 0.99 * len(got)
    assert all(r.kept == (r.component_id == i) for i, r in got.items())


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, -0.0], 1), (3, [1.0, 0.0], 1), (4, [1.0, 0.0], 2),
            (5, [1.0, 0.0], None), (6, None, 1), (7, [0.0, 0.0], 1), (8, [nan, 1.0], 1),
            (9, [inf, 1.0], 1), (10, [], 1), (11, [1.0, 0.0, 0.0], 1), (12, [1.0, None], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(table).collect()}
    assert got == {1: (2, 1), 2: (2, 1), 3: (2, 1)} | {i: (0, i) for i in range(4, 13)}
    assert similar_vectors(table.limit(0)).collect() == []


def test_all_links_of_a_large_group_count(spark):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=16) + 0.11 * rng.normal(size=(2500, 16))
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    table = spark.createDataFrame([(i, r.tolist(), 1) for i, r in enumerate(rows)],
                                  "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in similar_vectors(table).collect()}
    assert near.max() > 1000 and sum(got.values()) >= 0.999 * near.sum()
    assert all(got[i] <= n for i, n in enumerate(near.tolist()))
