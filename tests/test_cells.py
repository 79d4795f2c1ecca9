"""The approximate search keeps its recall in segments of different sizes with one setting."""

import numpy as np
import pytest

from cohortrec.operators.similarity import approx_item_neighbours, item_vectors


@pytest.mark.parametrize("items", [1, 200, 2000, 20_000])
def test_cells_find_nearly_all_neighbours(spark, items):
    # Made-up vectors that lean one way, as rating factors do.
    vectors = np.random.default_rng(items).normal(0.2, 0.7, (items, 10)).astype("float32")
    table = spark.createDataFrame([("s", i, v.tolist()) for i, v in enumerate(vectors)],
                                  "segment_id string, item_id bigint, features array<float>")
    asked = range(0, items, -(-items // 500))
    rows = approx_item_neighbours(item_vectors(table)).where(f"item_id % {asked.step} = 0").collect()
    found = {(r.item_id, r.other_item_id): r.similarity for r in rows}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    wanted = set()
    for i in asked:
        cosine = unit @ unit[i]
        cosine[i] = -1
        wanted |= {(i, int(j)) for j in np.argsort(-cosine)[:20] if cosine[j] > 0}
    assert len(wanted & set(found)) >= 0.9 * len(wanted)
    assert all(s == pytest.approx(unit[i] @ unit[j], rel=1e-9) for (i, j), s in found.items())
