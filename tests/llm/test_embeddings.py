"""Links and groups of made-up vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.test_simhash import slow_components
from walletlake.llm.embeddings import CoverTree, link_similar, near_pairs


def made_up_vectors(rng, clusters, copies, width, spread):
    centres = rng.normal(size=(clusters, width))
    return np.repeat(centres, copies, axis=0) + spread * rng.normal(size=(clusters * copies, width))


@pytest.mark.parametrize("width, spread", [(3, 0.3), (16, 0.15), (32, 0.2)])
def test_dual_traversal_finds_all_pairs(width, spread):
    rng = np.random.default_rng(width)
    x = made_up_vectors(rng, 60, 12, width, spread)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    ids = np.arange(len(x))
    a, b = CoverTree.build(x[:400], ids[:400], ids[:400]), CoverTree.build(x[400:], ids[400:], ids[400:])
    assert all((np.diff(first) > 0).all() for _, _, first in a.levels)
    for left, right in ((a, b), (a, a)):
        found = {(left.ids[i], right.ids[j]) for p, q in near_pairs(left, right, 0.95) for i, j in zip(p, q)}
        near = x[np.sort(left.ids)] @ x[np.sort(right.ids)].T >= 0.95
        assert found == {(left.ids.min() + i, right.ids.min() + j) for i, j in zip(*np.nonzero(near))}


def test_matches_all_pairs(spark):
    rng = np.random.default_rng(8)
    x = made_up_vectors(rng, 40, 8, 12, 0.12)
    x[5:40:7] = x[5]
    rows = [(int(i), [float(v) for v in row]) for i, row in zip(rng.permutation(1000), x)]
    odd = [(2000, None), (2001, [0.0] * 12), (2002, [float("nan")] * 12), (2003, [1.0, None]), (2004, []), (2005, [float("inf"), 1.0])]
    ids, m = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    near = (m @ m.T >= 0.95) & ~np.eye(len(m), dtype=bool)
    group = slow_components(ids.tolist(), [(ids[i], ids[j]) for i, j in zip(*np.nonzero(near))])
    expected = {int(i): (int(n), int(group[i])) for i, n in zip(ids, near.sum(axis=1))} | {i: (0, i) for i, _ in odd}
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(4)
    for cell_rows in (8192, 30):
        got = link_similar(frame, cell_rows=cell_rows).collect()
        assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == expected
        assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)
    assert link_similar(frame.limit(0)).count() == 0
    assert link_similar(frame.filter("vec_id >= 2000")).count() == len(odd)


def test_unrelated_vectors_are_parted_at_the_top():
    """Evenly spread vectors with a few near copies: hardly any two nodes are worth a closer look, and none hides unrelated vectors."""
    x = made_up_vectors(np.random.default_rng(3), 900, 1, 64, 0)
    x = np.r_[x, x[:60] + 0.02 * np.random.default_rng(4).normal(size=(60, 64))]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    tree = CoverTree.build(x, np.arange(960), np.ones(960))
    assert len(tree.levels[-1][0]) == 900
    assert tree.levels[-1][1].max() < 0.1


def test_cells_meet_in_blocks(spark, monkeypatch):
    """Few blocks of several cells find what single cells find."""
    x = made_up_vectors(np.random.default_rng(5), 50, 6, 12, 0.12)
    frame = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "vec_id long, embedding array<double>")
    whole = sorted(link_similar(frame).collect())
    monkeypatch.setattr("walletlake.llm.embeddings._BLOCKS", 3)
    assert sorted(link_similar(frame, cell_rows=10).collect()) == whole
