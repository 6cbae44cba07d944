"""Near-duplicate embeddings against a comparison of all vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from martkit.llm.neighbours import near_duplicate_vectors


def plain_links(vectors, least=0.95):
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= least
    np.fill_diagonal(close, False)
    return close


def plain_groups(close, ids):
    group = list(ids)
    changed = True
    while changed:
        changed = False
        for n, row in enumerate(close):
            least = min([group[n], *(group[m] for m in np.flatnonzero(row))])
            changed |= least != group[n]
            group[n] = least
    return group


def made_up_vectors(rng, size, groups, spread):
    """Single vectors and groups around common centres, some of their members equal."""
    vectors = rng.normal(size=(size, 32))
    for start in range(0, size // 2, size // 2 // groups):
        centre = vectors[start].copy()
        for n in range(start, start + size // 2 // groups):
            vectors[n] = centre + spread * rng.normal(size=32) * rng.choice([0.1, 0.5, 1.0])
    vectors[5], vectors[6] = vectors[4], 3 * vectors[4]
    return vectors


@pytest.mark.parametrize("block", [1024, 16])
def test_links_and_groups_of_all_vectors(spark, block):
    vectors = made_up_vectors(np.random.default_rng(7), 600, 6, 0.2)
    ids = np.random.default_rng(1).permutation(600).tolist()
    close = plain_links(vectors)
    found = {r.vec_id: r for r in near_duplicate_vectors(spark, spark.createDataFrame(list(zip(ids, vectors.tolist())), "vec_id long, embedding array<double>"), block=block).collect()}
    assert len(found) == 600
    counted = np.array([found[i].n_links for i in ids])
    assert (counted <= close.sum(axis=1)).all() and counted.sum() >= 0.95 * close.sum() > 1000
    assert [found[i].component_id for i in ids] == plain_groups(close, ids)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_spread_links_are_found(spark):
    """Pairs at the least cosine itself, the hardest to bring together."""
    rng = np.random.default_rng(3)
    base = rng.normal(size=(2000, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    side = rng.normal(size=base.shape)
    side -= (side * base).sum(axis=1, keepdims=True) * base
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    vectors = np.vstack([base, 0.9501 * base + math.sqrt(1 - 0.9501**2) * side])
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    linked = near_duplicate_vectors(spark, rows).where("n_links > 0").count()
    assert linked >= 0.95 * len(vectors)


def test_odd_rows(spark):
    good = [1.0, 2.0, 3.0]
    rows = [(8, good), (3, [2.0, 4.0, 6.0]), (None, good), (5, good), (5, good), (6, None), (7, []), (1, [0.0, 0.0, 0.0]), (2, [1.0, None, 3.0]), (4, [math.nan, 2.0, 3.0]), (9, [1e300, 2e300, 3e300]), (10, [1.0, 2.0]), (11, [3.0, -2.0, 0.0])]
    table = spark.createDataFrame([(i, v, 1, True) for i, v in rows], "vec_id long, embedding array<double>, node int, kept boolean")
    found = near_duplicate_vectors(spark, table).collect()
    linked = [(i, 5, 3, i == 3) for i in (8, 3, None, 5, 5, 9)]
    alone = [(i, 0, i, True) for i in (6, 7, 1, 2, 4, 10, 11)]
    assert sorted(map(tuple, found), key=str) == sorted(linked + alone, key=str)
    assert near_duplicate_vectors(spark, table.limit(0)).collect() == []
    assert [tuple(r) for r in near_duplicate_vectors(spark, table.where("vec_id = 8")).collect()] == [(8, 0, 8, True)]
