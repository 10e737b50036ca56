"""Find all pairs of embeddings above a cosine similarity, exactly.

On unit vectors a cosine of at least s is a distance of at most sqrt(2 - 2 s), so covering-radius
bounds hold. Equal vectors are merged first. The rest is dealt to cells around pivots, and every cell
becomes a cover tree of three nested levels with halving radii. Two cells, and then two nodes, are
compared only if their centres are no further apart than both covering radii and the
distance sought; what is left at the leaves is checked in double precision.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlake.llm.components import connected_components
from walletlake.llm.frames import stored

# Nodes of a wider radius rarely part: unrelated vectors are about 1.4 from each other.
_RADII = (0.125, 0.25, 0.5)
_SLACK = 1e-5
_MAX_PAIRS = 1 << 21
# Cells meet in blocks, so that each tree is sent to few tasks: this many blocks, of up to so many cells each.
_BLOCKS, _BLOCK_CELLS = 24, 16


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))


def _cover(points: np.ndarray, radius: float, block: int = 1024) -> tuple[np.ndarray, np.ndarray]:
    """Centres no closer than ``radius`` to each other, and for every point the centre within it."""
    least, centres, owner = 1 - radius**2 / 2, np.empty(0, np.int64), np.empty(len(points), np.int64)
    for at in range(0, len(points), block):
        own = np.arange(at, min(at + block, len(points)))
        if len(centres):
            near = points[own] @ points[centres].T
            best = near.argmax(axis=1)
            owner[own] = best
            own = own[near[np.arange(len(own)), best] < least]
        near, free, fresh = points[own] @ points[own].T >= least, np.ones(len(own), bool), []
        for i in range(len(own)):
            if free[i]:
                taken = free & near[i]
                taken[i] = True
                owner[own[taken]] = len(centres) + len(fresh)
                fresh.append(own[i])
                free &= ~taken
        centres = np.r_[centres, np.array(fresh, np.int64)]
    return centres, owner


@dataclass
class CoverTree:
    """Points in the order of their leaves; for each level, finest first, the nodes' centres (as
    points), covering radii, and where each node's children begin on the level below."""

    points: np.ndarray
    ids: np.ndarray
    copies: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, points: np.ndarray, ids: np.ndarray, copies: np.ndarray) -> CoverTree:
        centres, parents = [np.arange(len(points))], []
        for radius in _RADII:
            found, owner = _cover(points[centres[-1]], radius)
            centres.append(centres[-1][found])
            parents.append(owner)
        order, orders = np.arange(len(centres[-1])), []
        for owner in parents[::-1]:  # from the top: children next to each other, in their parents' order
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            orders.append((order, place[owner]))
            order = np.argsort(place[owner], kind="stable")
        leaves, levels = order, []
        new_place = np.empty(len(leaves), np.int64)
        new_place[leaves] = np.arange(len(leaves))
        points = points[leaves]
        top_of_leaf = np.arange(len(points))
        for (node_order, parent), below, nodes in zip(orders[::-1], [leaves, *[o for o, _ in orders[::-1]]], centres[1:]):
            first = np.searchsorted(parent[below], np.arange(len(node_order) + 1))
            centre = new_place[nodes[node_order]]
            top_of_leaf = parent[below][top_of_leaf]
            apart = _distance(np.einsum("ij,ij->i", points, points[centre][top_of_leaf]))
            radius = np.zeros(len(node_order))
            np.maximum.at(radius, top_of_leaf, apart)
            levels.append((centre, radius, first))
        return cls(points, ids[leaves], copies[leaves], levels)


def near_pairs(a: CoverTree, b: CoverTree, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of a point of ``a`` and one of ``b`` with at least the similarity, by dual traversal."""
    reach, top = float(_distance(np.float64(similarity))) + _SLACK, len(_RADII) - 1
    # Nodes may hold a pair if cos >= 1 - (ra + rb + reach)^2 / 2. As both sides are sums of products of a
    # number of a's and one of b's, one matrix product with three more columns tells it.
    (x, ra), (y, rb) = [(t.points[t.levels[top][0]], t.levels[top][1]) for t in (a, b)]
    ra = ra + reach
    x = np.c_[x, ra**2 / 2 - 1, ra, np.ones(len(x))].astype(np.float32)
    y = np.c_[y, np.ones(len(y)), rb, rb**2 / 2].astype(np.float32)
    rows = max(1, _MAX_PAIRS // max(1, len(y)))
    for at in range(0, len(x), rows):
        left, right = np.divmod(np.flatnonzero(x[at:at + rows] @ y.T >= -_SLACK), len(y))
        waiting = [(top, left + at, right)]
        while waiting:
            level, left, right = waiting.pop()
            if level < 0:
                close = np.einsum("ij,ij->i", a.points[left], b.points[right]) >= similarity
                yield left[close], right[close]
                continue
            centre_a, radius_a, first_a = a.levels[level]
            centre_b, radius_b, first_b = b.levels[level]
            if level < top:
                apart = _distance(np.einsum("ij,ij->i", a.points[centre_a[left]], b.points[centre_b[right]]))
                keep = apart <= radius_a[left] + radius_b[right] + reach
                left, right = left[keep], right[keep]
            wide, high = np.diff(first_b)[right], np.diff(first_a)[left]
            sizes = wide * high
            for part in np.split(np.arange(len(left)), np.flatnonzero(np.diff(np.cumsum(sizes) // (_MAX_PAIRS >> 3))) + 1):
                pair = np.repeat(part, sizes[part])
                place = np.arange(len(pair)) - np.repeat(np.cumsum(sizes[part]) - sizes[part], sizes[part])
                waiting.append((level - 1, first_a[left[pair]] + place // wide[pair], first_b[right[pair]] + place % wide[pair]))


def _roots(n: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Smallest place reachable from each of ``n`` places over the links."""
    root = np.arange(n)
    for left, right in links:
        while True:
            low = np.minimum(root[left], root[right])
            open_ones = (root[left] != low) | (root[right] != low)
            if not open_ones.any():
                break
            left, right, low = left[open_ones], right[open_ones], low[open_ones]
            np.minimum.at(root, root[left], low)
            np.minimum.at(root, root[right], low)
            while (root[root] != root).any():
                root = root[root]
    return root


def _read_vectors(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Unit vectors as bytes, with a digest; null where a vector has no direction."""
    for batch in batches:
        units, digests = [], []
        for values in batch.column(1).to_pylist():
            vector = np.zeros(width)
            if values is not None:
                vector[:len(values)] = [np.nan if v is None else v for v in values]
            most = np.abs(vector).max(initial=0)
            if most > 0 and np.isfinite(most):
                vector /= most
                units.append((vector / np.linalg.norm(vector)).tobytes())
                digests.append(hashlib.blake2b(units[-1], digest_size=16).hexdigest())
            else:
                units.append(None), digests.append(None)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.string()), pa.array(units, pa.binary())], ["id", "digest", "vector"])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, width)


def link_similar(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", similarity: float = 0.95, cell_rows: int = 8192) -> DataFrame:
    """For every vector: ``id_col``, ``n_links`` (other vectors with at least the cosine ``similarity``), ``component_id`` (the smallest
    id reachable over links, itself included) and ``kept`` (whether that is its own).

    Vectors that are null, zero or hold a null or non-finite component link with nothing. Shorter vectors
    count as padded with zeros. Ids are integers without nulls; rows that share an id are counted as
    vectors of their own, and share a component if they are linked.

    Cells hold about ``cell_rows`` vectors; a crowded one is split. Where bounds can't part the cells,
    as for evenly spread vectors of many dimensions, all cells meet, each pair of blocks of cells in a task of its own.
    """
    spark, id_type = vectors.sparkSession, "long"
    source = vectors.select(F.col(f"`{id_col}`").cast(id_type).alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("v"))
    width = max(1, source.agg(F.max(F.size("v"))).first()[0] or 1)
    read = stored(source.mapInArrow(lambda b: _read_vectors(b, width), "id long, digest string, vector binary"), "vectors")
    distinct = stored(read.filter("digest IS NOT NULL").groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "distinct-vectors")
    count = distinct.count()
    pivots = _matrix(distinct.select("digest", "vector").orderBy("digest").limit(count // cell_rows + 1).toArrow()["vector"], width)
    send = spark.sparkContext.broadcast(pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = (_matrix(batch.column("vector"), width) @ send.value.T) if len(batch) else np.empty((0, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near.argmax(axis=1)), pa.array(_distance(near.max(axis=1, initial=-1)))], [*batch.schema.names, "pivot", "apart"])

    placed = distinct.mapInArrow(assign, "digest string, id long, copies long, vector binary, pivot long, apart double")
    cells = placed.groupBy("pivot").agg(F.count("*").alias("rows"), F.max("apart").alias("radius")).orderBy("pivot").collect()
    parts = {r["pivot"]: r["rows"] // (2 * cell_rows) + 1 for r in cells}
    numbered = [(r["pivot"], part, r["radius"]) for r in cells for part in range(parts[r["pivot"]])]
    first = {}
    for number, (pivot, _, _) in enumerate(numbered):
        first.setdefault(pivot, number)
    at, radius = np.array([p for p, _, _ in numbered], np.int64), np.array([r for _, _, r in numbered])
    reach = float(_distance(np.float64(similarity))) + _SLACK
    block_cells = min(_BLOCK_CELLS, len(numbered) // _BLOCKS + 1)
    layout = spark.sparkContext.broadcast((first, parts, at, radius))

    def number_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin, split, _, _ = layout.value
        for batch in batches:
            cell = [begin[p] + int(d[:8], 16) % split[p] for p, d in zip(batch.column("pivot").to_pylist(), batch.column("digest").to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(cell, pa.int64()), *[batch.column(c) for c in ("id", "copies", "vector")]], ["cell", "id", "copies", "vector"])

    def partners(cell: int) -> np.ndarray:
        """The cells that may hold a vector near one of this cell's."""
        _, _, pivot, wide = layout.value
        return np.flatnonzero(_distance(send.value[pivot] @ send.value[pivot[cell]]) <= wide + wide[cell] + reach)

    def plant(table: pa.Table) -> pa.Table:
        """A cell's tree, with the blocks of cells that it has to meet."""
        cell = table["cell"][0].as_py()
        tree = CoverTree.build(_matrix(table["vector"], width), table["id"].to_numpy(), table["copies"].to_numpy())
        others = np.unique(partners(cell) // block_cells)
        return pa.table({"cell": [cell], "others": pa.array([others.tolist()], pa.list_(pa.int64())), "tree": pa.array([pickle.dumps(tree)], pa.binary())})

    def meet(table: pa.Table) -> pa.Table:
        """Links between the cells of two blocks, or within one."""
        trees = {cell: pickle.loads(tree.as_py()) for cell, tree in zip(table["cell"].to_pylist(), table["tree"])}
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        begin = dict(zip(trees, np.cumsum([0, *[len(t.ids) for t in trees.values()]]).tolist()))
        ids, copies = [np.concatenate([getattr(t, name) for t in trees.values()]) for name in ("ids", "copies")]
        links = np.zeros(len(ids), np.int64)

        def pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for a in trees:
                for b in partners(a):
                    if a // block_cells == low and b // block_cells == high and b in trees and (low < high or a <= b):
                        for left, right in near_pairs(trees[a], trees[b], similarity):
                            apart = (left != right) if a == b else slice(None)
                            left, right = left[apart] + begin[a], right[apart] + begin[b]
                            np.add.at(links, left, copies[right])
                            if a != b:
                                np.add.at(links, right, copies[left])
                            yield left, right

        root = _roots(len(ids), pairs())
        linked = np.flatnonzero(links)
        return pa.table({"id": ids[linked], "links": links[linked], "root": ids[root[linked]]})

    cells = placed.mapInArrow(number_cells, "cell long, id long, copies long, vector binary")
    trees = stored(cells.groupBy("cell").applyInArrow(plant, "cell long, others array<long>, tree binary"), "trees")
    block, other = F.floor(F.col("cell") / block_cells), F.col("other")
    trees = trees.withColumn("other", F.explode("others")).select(F.least(block, other).alias("low"), F.greatest(block, other).alias("high"), "cell", "tree")
    met = stored(trees.groupBy("low", "high").applyInArrow(meet, "id long, links long, root long"), "links")
    groups = connected_components(met.select(F.col("id").alias("a"), F.col("root").alias("b")))
    totals = met.groupBy("id").agg(F.sum("links").alias("links")).withColumnRenamed("id", "node")
    known = (distinct.select("digest", "id", "copies").join(totals, F.col("id") == F.col("node"), "left").drop("node")
             .join(groups, F.col("id") == F.col("node"), "left")
             .select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    out = read.select("id", "digest").join(known, "digest", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return out.withColumn("kept", F.col(f"`{id_col}`") == F.col("component_id"))
