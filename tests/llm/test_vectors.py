"""Near-duplicate vectors against all pairs, on vectors made up for the test."""

import numpy as np

from stockyard.llm.near_vectors import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, kept string"


def test_links_and_components(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(120, 16))
    x[40:80] = x[40] + 0.05 * rng.normal(size=(40, 16))
    x[90:95] = x[90]
    x = x.astype(np.float32)
    label = np.arange(120) % 2
    odd = [(200, None, 1, "x"), (201, [0.0] * 16, 1, "x"), (202, [float("nan")] + [1.0] * 15, 1, "x"), (203, x[40].tolist(), None, "x"),
           (204, [None] + [1.0] * 15, 0, "x"), (5, x[5].tolist(), 1, "x")]
    table = spark.createDataFrame([(i, v.tolist(), int(k), "x") for i, (v, k) in enumerate(zip(x, label))] + odd, SCHEMA)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    low = np.arange(120)
    for _ in range(120):
        low = np.minimum(low, np.where(near, low, 999).min(1))
    got = near_vectors(table).collect()
    assert len(got) == 126
    for r in got:
        links, component = (near[r.vec_id].sum(), low[r.vec_id]) if r.vec_id < 120 else (0, r.vec_id)
        assert (r.n_links, r.component_id, r.kept) == (links, component, component == r.vec_id)
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
