"""Exact top-k search by inner product with cover trees over queries and candidates.

The leaves of a cover tree over a sample divide space into regions. Candidates of one region that are
about as far from its centre form a cell, and a cell is cut into blocks of bounded size. Every query
first searches one promising block. Its k-th score there and the covering radii of the cells then show
which other blocks may hold something better, and only those are sent to it. For each pair of blocks
a task indexes both sides and walks the two trees together: a pair of nodes is left out when their
centres and covering radii show that no candidate below the one can beat the worst k-th score among
the queries below the other.
"""

from __future__ import annotations

import heapq
import itertools
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cairn.llm.staging import stage

CANDIDATE_ROWS = 8192
QUERY_ROWS = 2048
#: Candidates that the regions are made from, about; every candidate is then placed in one.
SAMPLE_ROWS = 8192
MOST_REGIONS = 256
LEAF = 128
_LEVELS = 64
_LOWEST = np.iinfo(np.int64).min
_NO_ID = np.iinfo(np.int64).max
_FOUND = "query_id long, copy int, vec_id long, score long"


@dataclass
class Node:
    """Points within `radius` of `centre`: `rows` of a leaf, else those of the children."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, leaf: int = LEAF) -> Node:
    """Every level halves the radius that its centres cover; centres lie further apart than that.

    Where points are so spread that centres cover next to nothing, the rest goes into leaves.
    """

    def node(centre: np.ndarray, rows: np.ndarray) -> Node:
        away = np.linalg.norm(points[rows] - centre, axis=1)
        made = Node(centre, float(away.max()), rows)
        if len(rows) <= leaf or made.radius == 0:
            return made
        left, thin = rows, 0
        while len(left) > leaf and thin < 8:
            from_centre = np.linalg.norm(points[left] - centre, axis=1)
            near = from_centre <= made.radius / 2
            thin = thin + 1 if near.sum() < leaf / 4 else 0
            if near.any():
                made.children.append(node(centre, left[near]))
            left = left[~near]
            if len(left):
                centre = points[left[np.argmax(from_centre[~near])]]
        for part in np.array_split(left, -(-len(left) // leaf)) if len(left) else []:
            made.children.append(node(points[part].mean(axis=0), part))
        return made

    return node(points.mean(axis=0), np.arange(len(points)))


def search(queries: np.ndarray, query_ids: np.ndarray, bar: np.ndarray, candidates: np.ndarray, ids: np.ndarray,
           k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of each query's k best candidates that reach its bar, a row each; _NO_ID fills up.

    Vectors are whole numbers. Candidates with the query's own id are left out; among equal
    scores the smaller id is better.
    """
    largest = [float(np.abs(x).max(initial=0)) for x in (queries, candidates)]
    exact = np.float64 if largest[0] * largest[1] * queries.shape[1] < 2**53 else np.int64
    left, right = queries.astype(exact), candidates.astype(exact)
    scores, found = np.full((len(queries), k), _LOWEST), np.full((len(queries), k), _NO_ID)
    slack = 1e-9 * (1 + largest[0] * largest[1] * queries.shape[1])

    def bound(a: Node, b: Node) -> float:
        sizes = np.linalg.norm(a.centre), np.linalg.norm(b.centre)
        return float(a.centre @ b.centre) + a.radius * sizes[1] + b.radius * sizes[0] + a.radius * b.radius + slack

    def worst(a: Node) -> int:
        return int(np.maximum(scores[a.rows, -1], bar[a.rows]).min())

    def compare(a: Node, b: Node) -> None:
        new = (left[a.rows] @ right[b.rows].T).astype(np.int64)
        new[query_ids[a.rows][:, None] == ids[b.rows][None, :]] = _LOWEST
        new[new < bar[a.rows][:, None]] = _LOWEST
        some = new.max(axis=1) >= np.maximum(scores[a.rows, -1], _LOWEST + 1)
        rows = a.rows[some]
        if not len(rows):
            return
        all_scores = np.hstack([scores[rows], new[some]])
        all_ids = np.hstack([found[rows], np.where(new[some] == _LOWEST, _NO_ID, ids[b.rows][None, :])])
        best = np.lexsort((all_ids, -np.maximum(all_scores, _LOWEST + 1)), axis=-1)[:, :k]
        scores[rows], found[rows] = np.take_along_axis(all_scores, best, 1), np.take_along_axis(all_ids, best, 1)

    order = itertools.count()
    roots = cover_tree(queries.astype(float)), cover_tree(candidates.astype(float))
    heap = [(-bound(*roots), next(order), *roots)]
    while heap:
        most, _, a, b = heapq.heappop(heap)
        if -most < worst(a):
            continue
        if not a.children and not b.children:
            compare(a, b)
        else:
            for x, y in itertools.product(a.children or [a], b.children or [b]):
                if (limit := bound(x, y)) >= worst(x):
                    heapq.heappush(heap, (-limit, next(order), x, y))
    return found, scores


def region_centres(sample: np.ndarray, regions: int) -> np.ndarray:
    """Centres of up to four times `regions` regions, neighbours in a row: means of the fuller leaves of a cover tree."""
    if not len(sample):
        return np.zeros((1, 1))
    leaf = -(-len(sample) // regions)
    leaves, open_nodes = [], [cover_tree(sample, leaf)]
    while open_nodes:
        node = open_nodes.pop()
        open_nodes += reversed(node.children)
        if not node.children:
            leaves.append(node.rows)
    full = [rows for rows in leaves if len(rows) >= leaf / 4] or [np.arange(len(sample))]
    return np.stack([sample[rows].mean(axis=0) for rows in full])


def place(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cell of each point and its distance from the centre of the cell's region.

    A region has a cell for every doubling of the distance, so a few far points don't widen the others' radius.
    """
    points, centres = _as_wide(points.astype(float), centres)
    nearest = np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)
    away = np.linalg.norm(points - centres[nearest], axis=1)
    return nearest * _LEVELS + np.minimum(np.log2(away + 1), _LEVELS - 1).astype(int), away


@dataclass
class Cells:
    """All cells that hold candidates: number, covering radius, rows, first block and number of blocks of each."""

    centres: np.ndarray
    cell: np.ndarray
    radius: np.ndarray
    rows: np.ndarray

    def __post_init__(self):
        self.blocks = -(-self.rows // CANDIDATE_ROWS)
        self.first = np.cumsum(self.blocks) - self.blocks

    def promising(self, queries: np.ndarray, k: int) -> np.ndarray:
        """The block that each query searches first: of the cell whose centre scores best, among those with over k rows if any."""
        points, centres = _as_wide(queries.astype(float), self.centres)
        scores = (points @ centres.T)[:, self.cell // _LEVELS]
        if (self.rows > k).any():
            scores[:, self.rows <= k] = -np.inf
        return self.first[np.argmax(scores, axis=1)]

    def worthwhile(self, queries: np.ndarray, bar: np.ndarray) -> list[np.ndarray]:
        """The blocks that may hold a candidate that reaches each query's bar."""
        points, centres = _as_wide(queries.astype(float), self.centres)
        reach = np.linalg.norm(points, axis=1)[:, None] * self.radius
        sizes = np.linalg.norm(points, axis=1)[:, None] * np.linalg.norm(centres, axis=1)[self.cell // _LEVELS]
        most = (points @ centres.T)[:, self.cell // _LEVELS] + reach + 1e-9 * (1 + reach + sizes)
        block_cells = np.repeat(np.arange(len(self.cell)), self.blocks)
        return [np.flatnonzero(can[block_cells]) for can in most >= bar[:, None]]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """The k vectors with the highest inner product for each query: `query_id, rank, vec_id, score`.

    Both tables have `vec_id` and `embedding`. Components turn into floor(scale * x), so scores are
    whole numbers and exact. Rows with the query's own id are no candidates; ties go to the
    smaller id. Null vectors and those with a null or non-finite component take no part, and
    shorter vectors count as filled up with zeros. Repeated candidates each take a rank. Query rows
    that share an id are searched apart: each of them gives k rows, ranked from 1.
    """
    spark, whole = vectors.sparkSession, _whole(vectors, scale)
    n = whole.count()
    regions = min(MOST_REGIONS, max(1, -(-n // CANDIDATE_ROWS)))
    sample = whole.filter(F.rand(0) <= SAMPLE_ROWS / max(n, 1)).select("vector").toPandas()["vector"]
    centres = region_centres(_matrix(sample).astype(float), regions)

    @F.pandas_udf("cell int, away double")
    def placed(column: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("cell", "away"), place(_matrix(column), centres))))

    row = F.monotonically_increasing_id().alias("row")
    data = stage(whole.select("vec_id", "vector", row, placed("vector").alias("at")).select("*", "at.*").drop("at"), "candidates")
    copy = F.row_number().over(Window.partitionBy("vec_id").orderBy("vector"))
    asked = stage(_whole(queries, scale).withColumn("copy", copy).select("*", row, placed("vector")["cell"].alias("cell")), "queries")

    # At most 64 cells a region, so these tables are small however many rows there are.
    held = data.groupBy("cell").agg(F.max("away").alias("radius"), F.count("*").alias("rows")).orderBy("cell").toPandas()
    if held.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    cells = Cells(centres, *(held[c].to_numpy() for c in ("cell", "radius", "rows")))
    first = spark.createDataFrame(pd.DataFrame({"cell": cells.cell, "first": cells.first, "blocks": cells.blocks}), "cell int, first long, blocks long")
    data = data.join(F.broadcast(first), "cell").select("vec_id", "vector", (F.col("first") + _deal("row", F.col("blocks"))).alias("block"))
    # Queries of neighbouring regions share a group of about QUERY_ROWS.
    sizes = asked.groupBy("cell").agg(F.count("*").alias("n")).orderBy("cell").toPandas()
    before = spark.createDataFrame(sizes.assign(before=sizes["n"].cumsum() - sizes["n"]), "cell int, n long, before long")
    group = F.floor((F.col("before") + _deal("row", F.col("n"))) / QUERY_ROWS)
    asked = asked.join(F.broadcast(before), "cell").select("vec_id", "copy", "vector", group.alias("group"))

    @F.pandas_udf("long")
    def promising(column: pd.Series) -> pd.Series:
        return pd.Series(cells.promising(_matrix(column), k))

    @F.pandas_udf("array<long>")
    def worthwhile(column: pd.Series, bar: pd.Series) -> pd.Series:
        steps = range(0, len(column), 256)
        return pd.Series([b for i in steps for b in cells.worthwhile(_matrix(column[i:i + 256]), bar[i:i + 256].to_numpy())], dtype=object)

    def matched(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "copy": [], "vec_id": [], "score": []}, dtype="int64")
        a, b = _as_wide(_matrix(left["vector"]), _matrix(right["vector"]))
        query_ids = left["vec_id"].to_numpy()
        found, scores = search(a, query_ids, left["bar"].to_numpy(), b, right["vec_id"].to_numpy(), k)
        real = found != _NO_ID
        return pd.DataFrame({"query_id": np.repeat(query_ids, k)[real.ravel()], "copy": np.repeat(left["copy"].to_numpy(), k)[real.ravel()], "vec_id": found[real], "score": scores[real]})

    def against(some: DataFrame) -> DataFrame:
        pairs = some.select(F.col("group").alias("asking"), F.col("block").alias("asked")).distinct()
        sent = data.join(pairs, F.col("block") == F.col("asked")).select("asking", "asked", "vec_id", "vector")
        return some.groupBy("group", "block").cogroup(sent.groupBy("asking", "asked")).applyInPandas(matched, _FOUND)

    asked = stage(asked.withColumn("block", promising("vector")).withColumn("bar", F.lit(_LOWEST + 1)), "first-blocks")
    found = stage(against(asked), "first-found")
    if cells.blocks.sum() > 1:
        # What the other blocks find must reach the k-th score of the first.
        bars = found.groupBy(F.col("query_id").alias("vec_id"), "copy").agg(F.when(F.count("*") >= k, F.min("score")).alias("reached"))
        barred = asked.join(bars, ["vec_id", "copy"], "left").withColumn("bar", F.coalesce("reached", "bar"))
        others = F.array_remove(worthwhile("vector", "bar"), F.col("block"))
        found = found.union(against(barred.select("vec_id", "copy", "vector", "group", "bar", F.explode(others).alias("block"))))
    rank = F.row_number().over(Window.partitionBy("query_id", "copy").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows, filled up with zeros."""
    rows = np.zeros((len(vectors), max(map(len, vectors), default=0)), dtype=np.int64)
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    return rows


def _as_wide(*tables: np.ndarray) -> list[np.ndarray]:
    width = max(t.shape[1] for t in tables)
    return [np.pad(t, ((0, 0), (0, width - t.shape[1]))) for t in tables]


def _deal(column: str, n: Column) -> Column:
    return F.pmod(F.xxhash64(column), n)


def _whole(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows whose vectors are complete, with whole-number components."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).filter(F.coalesce(sound, F.lit(False)))
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector")))
