"""Nearest vectors by inner product, found through a few projected numbers per vector.

Vectors are scaled to a length of at most 1 and get one more number that makes all of
them equally long, so the largest inner product with a query belongs to the nearest
vector. A random projection to PROJECTED normal numbers keeps distances in this sense:
the squared projected distance, divided by the true one, follows a chi-square law. A
kd-tree over the projected numbers brings a query to its nearest leaves first, where
all vectors are verified. The search leaves out a leaf once the test holds that its
vectors are too far: for a vector as near as the k-th best so far, a projected distance
like that to the leaf has a probability below 1 - CONFIDENCE.

The upper levels of the tree are fitted to a sample of about SAMPLE_VALUES numbers and cut
the table into cells, one task each; every row is indexed. The sample also gives each query
a first bound, so that it visits only the cells it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.common import table

PROJECTED = 8
CONFIDENCE = 0.95
#: Numbers in all sampled vectors together, and in those of one cell.
SAMPLE_VALUES = 1_000_000
CELL_VALUES = 4_000_000
#: Small tables are cut into this many cells, so that several tasks share the work.
MIN_CELLS = 16
LEAF_ROWS = 512
#: Queries that a task answers at once.
QUERIES_AT_ONCE = 1024
#: Products of scaled vectors in single precision differ from the exact ones by less.
ROUNDING = 1e-5

FOUND = "array<struct<score:double,vec_id:long>>"


def chi_square_limit(degrees: int, confidence: float) -> float:
    """The value below which a chi-square number falls with this probability (Wilson and Hilferty)."""
    spread = 2 / (9 * degrees)
    return degrees * (1 - spread + NormalDist().inv_cdf(confidence) * spread**0.5) ** 3


@dataclass(frozen=True)
class Cells:
    """The upper levels of the tree and what projects vectors into it.

    Node i of a level has the children 2i + 1 and 2i + 2. Rows that equal a split's value
    are told apart by their tie number, so copies of one vector don't fill one cell.
    """

    longest: float
    projection: np.ndarray
    axes: np.ndarray
    values: np.ndarray
    ties: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sample: np.ndarray

    def project(self, scaled: np.ndarray, rest: np.ndarray | float = 0.0) -> np.ndarray:
        return (scaled @ self.projection[:-1] + np.multiply.outer(rest, self.projection[-1])).astype("float32")

    def project_rows(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        return self.project(scaled, np.sqrt(np.maximum(0, 1 - np.einsum("ij,ij->i", scaled, scaled))))

    def cell_of(self, projected: np.ndarray, ties: np.ndarray) -> np.ndarray:
        node = np.zeros(len(projected), dtype="int64")
        for _ in range(len(self.low).bit_length() - 1):
            value, split = projected[np.arange(len(node)), self.axes[node]], self.values[node]
            node = 2 * node + 1 + ((value > split) | ((value == split) & (ties > self.ties[node])))
        return node - len(self.axes)


def _gaps(projected: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distances from each point to each box."""
    total = np.zeros((len(projected), len(low)))
    for i in range(projected.shape[1]):
        point = projected[:, i, None]
        total += np.maximum(np.maximum(low[:, i] - point, point - high[:, i]), 0) ** 2
    return total


def _fit_cells(sample: np.ndarray, ties: np.ndarray, longest: float, levels: int, seed: int) -> Cells:
    projection = np.random.default_rng(seed).standard_normal((sample.shape[1] + 1, PROJECTED))
    nodes = 2**levels - 1
    axes, values, tied = np.zeros(nodes, dtype="int64"), np.zeros(nodes, dtype="float32"), np.zeros(nodes, dtype="int64")
    cells = Cells(longest, projection, axes, values, tied, np.full((nodes + 1, PROJECTED), -np.inf), np.full((nodes + 1, PROJECTED), np.inf), sample)
    projected = cells.project_rows(sample)
    low, high = np.full((2 * nodes + 1, PROJECTED), -np.inf), np.full((2 * nodes + 1, PROJECTED), np.inf)
    members = {0: np.arange(len(sample))}
    for node in range(nodes):
        rows = members.pop(node)
        low[2 * node + 1] = low[2 * node + 2] = low[node]
        high[2 * node + 1] = high[2 * node + 2] = high[node]
        if len(rows):
            axis = int(np.ptp(projected[rows], axis=0).argmax())
            rows = rows[np.lexsort((ties[rows], projected[rows, axis]))]
            middle = rows[(len(rows) - 1) // 2]
            axes[node], values[node], tied[node] = axis, projected[middle, axis], ties[middle]
            high[2 * node + 1, axis] = low[2 * node + 2, axis] = values[node]
        half = (len(rows) + 1) // 2
        members[2 * node + 1], members[2 * node + 2] = rows[:half], rows[half:]
    cells.low[:], cells.high[:] = low[nodes:], high[nodes:]
    return cells


def _vectors(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype("float64")


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _deal(shared, k: int) -> Callable:
    """Give each row its cell, and each query the cells to visit and a first bound."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells: Cells = shared.value
        limit = chi_square_limit(PROJECTED, CONFIDENCE)
        sample = (cells.sample / cells.longest).astype("float32")
        for batch in batches:
            vectors = _vectors(batch["vector"], cells.sample.shape[1])
            own = cells.cell_of(cells.project_rows(vectors), batch["tie"].to_numpy())
            asking = np.flatnonzero(batch["asks"].to_numpy(zero_copy_only=False))
            bounds = np.full(len(vectors), -np.inf)
            visits = [[] for _ in own]
            for part in np.array_split(asking, len(asking) // QUERIES_AT_ONCE + 1):
                units = _unit(vectors[part])
                if len(sample) > k:
                    # the query itself may be in the sample, so one more than k
                    bounds[part] = np.partition(units.astype("float32") @ sample.T, -k - 1, axis=1)[:, -k - 1] - ROUNDING
                near = _gaps(cells.project(units), cells.low, cells.high) <= limit * (2 - 2 * bounds[part, None])
                for row, cells_near in zip(part, near, strict=True):
                    visits[row] = np.flatnonzero(cells_near)
            columns = [batch["id"], batch["vector"], pa.array(own), pa.array(visits, pa.list_(pa.int64())), pa.array(bounds)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "vector", "own", "visits", "bound"])

    return run


def _leaves(projected: np.ndarray) -> list[np.ndarray]:
    """Rows of each leaf of a kd-tree with at most LEAF_ROWS rows a leaf."""
    done, open_nodes = [], [np.arange(len(projected))]
    while open_nodes:
        rows = open_nodes.pop()
        if len(rows) <= LEAF_ROWS:
            done.append(rows)
            continue
        axis = int(np.ptp(projected[rows], axis=0).argmax())
        middle = len(rows) // 2
        rows = rows[np.argpartition(projected[rows, axis], middle)]
        open_nodes += [rows[:middle], rows[middle:]]
    return done


class _Cell:
    """The vectors of one cell in a tree of leaves."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, cells: Cells, k: int):
        # of equal vectors only the k + 1 lowest ids can be among the k nearest of a query
        _, same = np.unique(np.ascontiguousarray(vectors).view(f"V{vectors.itemsize * vectors.shape[1]}").ravel(), return_inverse=True)
        order = np.lexsort((ids, same))
        ids, same, vectors = ids[order], same[order], vectors[order]
        new = np.append(True, (same[1:] != same[:-1]) | (ids[1:] != ids[:-1]))
        ids, same, vectors = ids[new], same[new], vectors[new]
        kept = np.arange(len(ids)) - np.searchsorted(same, same) <= k
        ids, vectors = ids[kept], vectors[kept]
        projected = cells.project_rows(vectors)
        leaves = _leaves(projected)
        order = np.concatenate(leaves)
        self.cells, self.k = cells, k
        self.ids, self.vectors = ids[order], vectors[order]
        self.scaled = (self.vectors / cells.longest).astype("float32")
        self.ends = np.cumsum([0, *map(len, leaves)])
        self.low = np.array([projected[rows].min(axis=0) for rows in leaves])
        self.high = np.array([projected[rows].max(axis=0) for rows in leaves])

    def search(self, ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the nearest vectors found, best first, padded with minus infinity."""
        k, limit = self.k, chi_square_limit(PROJECTED, CONFIDENCE)
        lengths = np.linalg.norm(queries, axis=1) * self.cells.longest
        units = _unit(queries)
        single = units.astype("float32")
        gaps = _gaps(self.cells.project(units), self.low, self.high)
        scores, found = np.full((len(ids), k), -np.inf), np.zeros((len(ids), k), dtype="int64")
        bounds = bounds.copy()

        def verify(asking: np.ndarray, leaf: int) -> None:
            start, end = self.ends[leaf], self.ends[leaf + 1]
            at, to = np.nonzero(single[asking] @ self.scaled[start:end].T >= (bounds[asking, None] - ROUNDING).astype("float32"))
            at, to = asking[at], to + start
            other = self.ids[to] != ids[at]
            at, to = at[other], to[other]
            if not len(at):
                return
            exact = np.einsum("ij,ij->i", queries[at], self.vectors[to])
            changed = np.unique(at)
            at = np.concatenate([np.repeat(changed, k), at])
            exact = np.concatenate([scores[changed].ravel(), exact])
            named = np.concatenate([found[changed].ravel(), self.ids[to]])
            order = np.lexsort((named, -exact, at))
            firsts = np.searchsorted(at[order], changed)
            best = order[firsts[:, None] + np.arange(k)]
            scores[changed], found[changed] = exact[best], named[best]
            bounds[changed] = np.maximum(bounds[changed], scores[changed, -1] / lengths[changed])

        nearest = gaps.argmin(axis=1)
        for leaf in np.unique(nearest):
            verify(np.flatnonzero(nearest == leaf), leaf)
        for leaf in np.argsort(gaps.sum(axis=0)):
            asking = np.flatnonzero((gaps[:, leaf] <= limit * (2 - 2 * bounds)) & (nearest != leaf))
            if len(asking):
                verify(asking, leaf)
        return scores, found


def _search(shared, k: int) -> Callable:
    """Answer queries; the rows of a cell come first, then the queries that visit it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells: Cells = shared.value
        size = cells.sample.shape[1]
        rows: list[tuple[np.ndarray, np.ndarray]] = []
        current, tree = None, None
        for batch in batches:
            groups = 2 * batch["cell"].to_numpy() + batch["asks"].to_numpy(zero_copy_only=False)
            for start, end in pairwise([0, *(np.flatnonzero(np.diff(groups)) + 1), len(groups)]):
                cell, asks = divmod(int(groups[start]), 2)
                part = batch.slice(start, end - start)
                ids, vectors = part["id"].to_numpy(), _vectors(part["vector"], size)
                if cell != current:
                    current, tree, rows = cell, None, []
                if not asks:
                    rows.append((ids, vectors))
                    continue
                if tree is None and rows:
                    tree = _Cell(np.concatenate([i for i, _ in rows]), np.concatenate([v for _, v in rows]), cells, k)
                    rows = []
                if tree is None:
                    continue
                bounds = part["bound"].to_numpy()
                for at in range(0, len(ids), QUERIES_AT_ONCE):
                    some = slice(at, at + QUERIES_AT_ONCE)
                    scores, found = tree.search(ids[some], vectors[some], bounds[some])
                    known = np.isfinite(scores)
                    fields = pa.StructArray.from_arrays([pa.array(scores[known]), pa.array(found[known])], names=["score", "vec_id"])
                    lists = pa.ListArray.from_arrays(pa.array(np.append(0, known.sum(axis=1).cumsum()), pa.int32()), fields)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[some]), lists], names=["query_id", "found"])

    return run


def nearest_vectors(
    vectors: DataFrame, asks: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", seed: int = 7
) -> DataFrame:
    """The k nearest other rows of each row for which ``asks`` is true: ``query_id, rank, vec_id, score``.

    ``score`` is the exact inner product; ties go to the smaller id. Vectors that are NULL,
    zero or hold a NULL or non-finite number take no part, nor do rows without an id and
    vectors of another length than most (of equally frequent lengths, the greatest counts).
    Exact repeats of a row count once. Different rows that share an id aren't neighbours
    of each other, and as queries they share one list. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    square = F.aggregate(F.col(vector_col), F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks"), square.alias("square"))
    rows = rows.filter("id is not null and square > 0 and square < double('infinity')").withColumn("tie", F.xxhash64("id"))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max("square").alias("square"))
    common = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.filter(F.size("vector") == common["size"])
    every = max(1, common["n"] * common["size"] // SAMPLE_VALUES)
    sample = rows.filter(F.pmod("tie", F.lit(every)) == 0).select("vector", "tie").orderBy("tie", "vector").toArrow()
    ties, first = np.unique(sample["tie"].to_numpy(), return_index=True)
    drawn = np.zeros((0, common["size"])) if not len(ties) else _vectors(sample["vector"].combine_chunks(), common["size"])[first]
    cells = max(MIN_CELLS, common["n"] * common["size"] // CELL_VALUES)
    levels = int(cells - 1).bit_length()
    fitted = _fit_cells(drawn, ties, common["square"] ** 0.5, levels, seed)
    shared = spark.sparkContext.broadcast(fitted)
    kind = rows.schema["vector"].dataType.simpleString()
    dealt = rows.select("id", "vector", "asks", "tie").mapInArrow(
        _deal(shared, k), f"id long, vector {kind}, own long, visits array<long>, bound double"
    )
    own = F.array(F.struct(F.col("own").alias("cell"), F.lit(False).alias("asks")))
    visits = F.transform("visits", lambda cell: F.struct(cell.alias("cell"), F.lit(True).alias("asks")))
    placed = dealt.select("id", "vector", "bound", F.inline(F.concat(own, visits)))
    by_cell = placed.repartitionById(2**levels, F.col("cell").cast("int")).sortWithinPartitions("cell", "asks")
    found = by_cell.mapInArrow(_search(shared, k), f"query_id long, found {FOUND}")
    best = F.array_sort(
        F.array_distinct(F.flatten(F.collect_list(F.transform("found", lambda f: F.struct((-f["score"]).alias("far"), f["vec_id"], f["score"])))))
    )
    lists = found.groupBy("query_id").agg(F.slice(best, 1, k).alias("best"))
    ranked = lists.select("query_id", F.posexplode("best").alias("place", "one"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), F.col("one.vec_id").alias("vec_id"), F.col("one.score").alias("score"))


def neighbours_of_every_twentieth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of each embedding whose id is divisible by 20."""
    return nearest_vectors(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
