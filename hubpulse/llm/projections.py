"""Nearest neighbours by inner product, from a few stable projections in a kd-tree.

Vectors get one more component that gives all the same length, so the largest
inner product is the smallest distance.  A few random normal projections then
shrink a distance d to a length whose square is d^2 times a chi-square
variable.  Neighbours are taken in order of their projected distance and
measured in full, until the next projected distance is so large that, by the
chi-square distribution, anything as near as the k-th neighbour found so far
would have come before it with the wanted confidence.

On Spark the top of the kd-tree cuts all vectors into parts, one of which fits
a task.  A query first searches its own part.  The k-th neighbour there then
tells, by the same test, which other parts it has to visit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, exp, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from hubpulse.llm.vectors import matrix, usable
from hubpulse.session import checkpoint_root

PROJECTIONS = 8  # an even number
CONFIDENCE = 0.95
SAMPLE = 20_000  # vectors that decide where the tree's top is cut
PART_ROWS = 200_000  # about as many vectors are held by a task
LEAST_PARTS = 16  # so that small tables use several tasks, too
LEAF_ROWS = 256
QUERY_BLOCK = 256
SLACK = 1e-9  # for rounding, relative to the squared length of the longest vector


def chi_square_limit(confidence: float, freedom: int) -> float:
    """The value that a chi-square variable of an even number of degrees of freedom stays under with ``confidence``."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        term, tail = 1.0, 0.0
        for i in range(freedom // 2):
            tail += term
            term *= middle / 2 / (i + 1)
        low, high = (middle, high) if 1 - exp(-middle / 2) * tail < confidence else (low, middle)
    return high


@dataclass(frozen=True)
class Space:
    """The projections, and the squared length that all vectors are brought to."""

    axes: np.ndarray  # (dimensions + 1, projections)
    length: float
    limit: float

    def places(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.length - np.einsum("ij,ij->i", vectors, vectors), 0))
        return vectors @ self.axes[:-1] + rest[:, None] * self.axes[-1]

    def query_places(self, queries: np.ndarray) -> np.ndarray:
        return queries @ self.axes[:-1]

    def reach(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Squared projected distance up to which vectors of at least these inner products are expected."""
        apart = self.length + np.einsum("ij,ij->i", queries, queries) - 2 * scores
        return self.limit * np.maximum(apart, 0) + SLACK * self.length


def box_distances(places: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of every place to every box."""
    total = np.zeros((len(places), len(low)))
    for axis in range(places.shape[1]):
        p = places[:, axis, None]
        total += np.maximum(np.maximum(low[:, axis] - p, p - high[:, axis]), 0) ** 2
    return total


@dataclass(frozen=True)
class Top:
    """The upper levels of the kd-tree: node i has the children 2i + 1 and 2i + 2."""

    axis: np.ndarray
    value: np.ndarray
    depth: int

    def cells(self, places: np.ndarray) -> np.ndarray:
        node, row = np.zeros(len(places), np.int64), np.arange(len(places))
        for _ in range(self.depth):
            node = 2 * node + 1 + (places[row, self.axis[node]] > self.value[node])
        return node - len(self.axis)


def top_of_tree(places: np.ndarray, depth: int) -> Top:
    """Cut at the median of the widest axis, ``depth`` times over."""
    axis, value = np.zeros(2**depth - 1, np.int64), np.zeros(2**depth - 1)
    held = [places]
    for node in range(len(axis)):
        here = held[node]
        if len(here):
            axis[node] = np.ptp(here, 0).argmax()
            value[node] = np.median(here[:, axis[node]])
        right = here[:, axis[node]] > value[node]
        held += [here[~right], here[right]]
    return Top(axis, value, depth)


class Part:
    """The vectors of one part, ordered by the leaves of their kd-tree."""

    def __init__(self, space: Space, ids: np.ndarray, vectors: np.ndarray, k: int):
        # Of equal vectors only the k + 1 smallest ids can be among the k nearest of anything.
        _, kind = np.unique(np.ascontiguousarray(vectors).view(f"V{8 * vectors.shape[1]}").ravel(), return_inverse=True)
        order = np.lexsort((ids, kind))
        ids, kind = ids[order], kind[order]
        new = np.append(True, (ids[1:] != ids[:-1]) | (kind[1:] != kind[:-1]))
        order, kind = order[new], kind[new]
        copy = np.arange(len(kind)) - np.searchsorted(kind, kind)
        keep = order[copy <= k]
        places = space.places(vectors[keep])
        ids = ids[np.flatnonzero(new)[copy <= k]]

        leaves, waiting = [], [np.arange(len(keep))]
        while waiting:
            rows = waiting.pop()
            if len(rows) <= LEAF_ROWS:
                leaves.append(rows)
                continue
            here = places[rows]
            line = here[:, np.ptp(here, 0).argmax()]
            cut = np.argpartition(line, len(rows) // 2)
            waiting += [rows[cut[: len(rows) // 2]], rows[cut[len(rows) // 2 :]]]
        order = np.concatenate(leaves)
        self.space, self.k = space, k
        self.ids, self.vectors = ids[order], vectors[keep][order]
        self.starts = np.cumsum([0, *map(len, leaves)])
        self.low = np.stack([places[rows].min(0) for rows in leaves])
        self.high = np.stack([places[rows].max(0) for rows in leaves])

    def search(self, ids: np.ndarray, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, ...]:
        """Row of the query, id and score of the up to k nearest vectors with at least the given scores."""
        apart = box_distances(self.space.query_places(queries), self.low, self.high)
        order, rows = np.argsort(apart, 1, kind="stable"), np.arange(len(queries))
        asked, found, scores = np.empty(0, np.int64), np.empty(0, self.ids.dtype), np.empty(0)
        least, slack = least.copy(), SLACK * self.space.length
        for turn in range(len(self.low)):
            leaf = order[:, turn]
            going = np.flatnonzero(apart[rows, leaf] <= self.space.reach(queries, least))
            if not len(going):
                break
            going = going[np.argsort(leaf[going], kind="stable")]
            hits = []
            for group in np.split(going, np.flatnonzero(np.diff(leaf[going])) + 1):
                start, end = self.starts[leaf[group[0]]], self.starts[leaf[group[0]] + 1]
                who, what = np.nonzero(queries[group] @ self.vectors[start:end].T >= least[group, None] - slack)
                hits.append((group[who], start + what))
            who, what = map(np.concatenate, zip(*hits))
            # Measured pair by pair, so that equal vectors have equal scores.
            exact = np.einsum("ij,ij->i", queries[who], self.vectors[what])
            fits = (exact >= least[who]) & (self.ids[what] != ids[who])
            asked = np.concatenate([asked, who[fits]])
            found, scores = np.concatenate([found, self.ids[what[fits]]]), np.concatenate([scores, exact[fits]])
            best = np.lexsort((found, -scores, asked))
            place = np.arange(len(best)) - np.searchsorted(asked[best], asked[best])
            best = best[place < self.k]
            asked, found, scores = asked[best], found[best], scores[best]
            last = place[place < self.k] == self.k - 1
            least[asked[last]] = scores[last]
        return asked, found, scores


def _search(space: Space, rows: DataFrame, k: int, dimensions: int) -> DataFrame:
    """(query_id, mark, vec_id, score) from rows of vectors and queries, dealt out by part.

    ``least`` is NULL for vectors; for queries, a score below which nothing is wanted.
    """
    kind = rows.schema["vec_id"].dataType.simpleString()

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, part, index = [], None, None
        for batch in batches:
            if not len(batch):
                continue
            parts, asks = batch["part"].to_numpy(), np.asarray(batch["least"].is_valid())
            vectors, ids = matrix(batch["embedding"], dimensions, np.float64), batch["vec_id"].to_numpy()
            least, marks = batch["least"].to_numpy(zero_copy_only=False), batch["mark"].to_numpy()
            cuts = np.flatnonzero((np.diff(parts) != 0) | (np.diff(asks.view(np.int8)) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(parts)]):
                if parts[start] != part:
                    held, part, index = [], parts[start], None
                if not asks[start]:
                    held.append((ids[start:end], vectors[start:end]))
                    continue
                if index is None:
                    index = Part(space, *map(np.concatenate, zip(*held)), k)
                for i in range(start, end, QUERY_BLOCK):
                    block = slice(i, min(end, i + QUERY_BLOCK))
                    asked, found, scores = index.search(ids[block], vectors[block], least[block])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[block][asked]), pa.array(marks[block][asked]), pa.array(found), pa.array(scores)],
                        ["query_id", "mark", "vec_id", "score"])

    dealt = rows.repartition("part").sortWithinPartitions("part", F.col("least").isNotNull())
    return dealt.mapInArrow(runs, f"query_id {kind}, mark long, vec_id {kind}, score double")


def neighbours(vectors: DataFrame, is_query: Column, k: int = 20, dimensions: int = 64,
               confidence: float = CONFIDENCE, part_rows: int = PART_ROWS, seed: int = 5) -> DataFrame:
    """The ``k`` vectors of largest inner product for every query: query_id, rank, vec_id, score.

    Needs ``vec_id`` (a whole number) and ``embedding``; other columns are
    ignored.  Queries are the rows where ``is_query`` holds; candidates are
    all rows but those with the query's own id.  A true neighbour is found
    with at least about ``confidence``; what is returned has exact scores.
    Ties go to the smaller id.  With fewer than ``k`` candidates all are
    returned.

    Rows without an id, and vectors that are NULL, zero, of another length or
    hold a NULL or non-finite component take no part.  Equal rows count once.
    An id with several vectors gets a list for each.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    length = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"), dimensions)).where(length > 0)
    rows = rows.select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("asks"))
    total = rows.agg(F.count("*").alias("n"), F.max(length).alias("length")).first()
    if not total.n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    axes = np.random.default_rng(seed).normal(size=(dimensions + 1, PROJECTIONS))
    space = Space(axes, total.length, chi_square_limit(confidence, PROJECTIONS))

    chosen = F.pmod(F.xxhash64("vec_id"), F.lit(2**40)) < int(2**40 * min(1.0, SAMPLE / total.n))
    sample = matrix(rows.where(chosen).select("embedding").toArrow()["embedding"].combine_chunks(), dimensions, np.float64)
    top = top_of_tree(space.places(sample), ceil(log2(max(LEAST_PARTS, total.n / part_rows))))
    names = [f"p{i}" for i in range(PROJECTIONS)]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = space.places(matrix(batch["embedding"], dimensions, np.float64))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(top.cells(places).astype(np.int32)), *map(pa.array, places.T.copy())],
                [*batch.schema.names, "cell", *names])

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    placed = rows.mapInArrow(place, f"{types}, cell int, {', '.join(f'{n} double' for n in names)}").checkpoint()
    cells = placed.groupBy("cell").agg(
        F.count("*").alias("n"), F.array(*map(F.min, names)).alias("low"), F.array(*map(F.max, names)).alias("high"),
    ).orderBy("cell").collect()
    # A cell that holds very many vectors, such as copies of one, is shared out over several parts.
    shares = np.ones(2**top.depth, np.int64)
    shares[[c.cell for c in cells]] = [ceil(c.n / (2 * part_rows)) for c in cells]
    first = np.cumsum(shares) - shares
    low, high = np.array([c.low for c in cells]), np.array([c.high for c in cells])
    visited = [np.arange(first[c.cell], first[c.cell] + shares[c.cell]) for c in cells]

    table = spark.createDataFrame([(c.cell, int(first[c.cell]), int(shares[c.cell])) for c in cells],
                                  "cell int, first int, shares int")
    part = (F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("shares"))).cast("int")
    dealt = placed.join(F.broadcast(table), "cell").select(
        part.alias("part"), "vec_id", "embedding", F.xxhash64("embedding").alias("mark"), "asks")
    held = dealt.select("part", "vec_id", "embedding", "mark", F.lit(None).cast("double").alias("least"))
    queries = dealt.where("asks").drop("asks").distinct()
    at_home = _search(space, held.unionByName(queries.withColumn("least", F.lit(float("-inf")))), k, dimensions).checkpoint()

    bounds = at_home.groupBy(F.col("query_id").alias("vec_id"), "mark").agg(
        F.when(F.count("*") >= k, F.min("score")).alias("bound"))
    bounded = queries.join(bounds, ["vec_id", "mark"], "left").select(
        "part", "vec_id", "embedding", "mark", F.coalesce("bound", F.lit(float("-inf"))).alias("least"))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), QUERY_BLOCK):
                block = batch.slice(i, QUERY_BLOCK)
                asked, least = matrix(block["embedding"], dimensions, np.float64), block["least"].to_numpy()
                near = box_distances(space.query_places(asked), low, high) <= space.reach(asked, least)[:, None]
                home = block["part"].to_numpy()
                others = [np.concatenate([visited[c] for c in np.flatnonzero(row)] or [home[:0]]) for row in near]
                others = [o[o != h] for o, h in zip(others, home)]
                again = pa.array(np.repeat(np.arange(len(home)), list(map(len, others))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(others).astype(np.int32)), *(c.take(again) for c in block.columns[1:])],
                    block.schema.names)

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in bounded.schema)
    elsewhere = _search(space, held.unionByName(bounded.mapInArrow(visit, schema)), k, dimensions)
    nearest = Window.partitionBy("query_id", "mark").orderBy(F.desc("score"), "vec_id")
    return (
        at_home.unionByName(elsewhere).withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
