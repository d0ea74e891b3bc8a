"""Approximate nearest neighbours by an inverted multi-index.

Vectors are cut into two halves, each with its own codebook, and filed in
the cell of their centroid pair.  A query visits cells in the order of the
summed distances of the two halves until it has seen enough entries; what it
finds is ranked by the exact inner product.  How many entries are enough is
measured: some trial queries are compared with every vector, and the number
is the smallest that would have found the wanted part of their neighbours.
Cells grow in number with the table, so that number grows far slower.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.workspace import Workspace


@dataclass(frozen=True)
class SearchSettings:
    """Settings of the index and the search.

    A half has between ``fewest_centroids`` and ``most_centroids``, so that a
    cell holds about ``cell`` vectors.  The codebooks are fitted on
    ``sample`` vectors per centroid, at least 8000; every vector is indexed.
    Vectors are compared in blocks of about ``block`` entries and at most
    about ``block`` queries.
    """

    neighbours: int = 20
    cell: int = 64
    fewest_centroids: int = 24
    most_centroids: int = 1024
    sample: int = 32
    trial_queries: int = 300
    recall: float = 0.97
    block: int = 8192


def _nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(1) - 2 * vectors @ centroids.T).argmin(1)


def fit_codebook(vectors: np.ndarray, size: int, steps: int = 12) -> np.ndarray:
    """Lloyd's k-means from randomly chosen vectors."""
    centroids = vectors[np.random.default_rng(5).permutation(len(vectors))[:size]].copy()
    for _ in range(steps):
        at = _nearest(vectors, centroids)
        for i in range(len(centroids)):
            if (at == i).any():
                centroids[i] = vectors[at == i].mean(0)
    return centroids


@dataclass
class MultiIndex:
    """Two codebooks and the number of entries in every cell."""

    halves: tuple[np.ndarray, np.ndarray]
    cells: np.ndarray

    def cell(self, vectors: np.ndarray) -> np.ndarray:
        cut = self.halves[0].shape[1]
        return _nearest(vectors[:, :cut], self.halves[0]) * len(self.halves[1]) + _nearest(vectors[:, cut:], self.halves[1])

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Cells by summed distance of the halves, nearest first: a heap holds the border of the visited pairs."""
        cut = self.halves[0].shape[1]
        distances = [((c - part) ** 2).sum(1) for c, part in zip(self.halves, (query[:cut], query[cut:]), strict=True)]
        order = [np.argsort(d, kind="stable") for d in distances]
        first, second = (d[o] for d, o in zip(distances, order, strict=True))
        border = [(first[0] + second[0], 0, 0)]
        while border:
            _, i, j = heapq.heappop(border)
            yield int(order[0][i] * len(second) + order[1][j])
            if j + 1 < len(second):
                heapq.heappush(border, (first[i] + second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(border, (first[i + 1] + second[0], i + 1, 0))

    def probe(self, query: np.ndarray, entries: float) -> list[int]:
        """The nearest cells that together hold ``entries`` vectors."""
        seen, visited = 0, []
        for cell in self.traverse(query):
            if self.cells[cell]:
                visited.append(cell)
                seen += self.cells[cell]
                if seen >= entries:
                    break
        return visited


def _entries_for_recall(index: MultiIndex, queries: np.ndarray, cells: list[np.ndarray], recall: float) -> int:
    """Fewest entries to visit that find the wanted part of the true neighbours, which lie in ``cells`` per query."""
    needed = [np.zeros(0)]
    for query, own in zip(queries, cells, strict=True):
        order = list(index.traverse(query))
        seen = np.empty(len(index.cells))
        seen[order] = np.cumsum(index.cells[order])
        needed.append(seen[own])
    found = np.concatenate(needed)
    return int(np.quantile(found, recall)) if len(found) else 1


def _best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """Each query's k best by exact inner product, ties to the smaller id, itself left out."""
    rows = []
    for at in range(0, len(queries), 256):
        rough = queries[at : at + 256] @ vectors.T
        for q, own, scores in zip(queries[at : at + 256], query_ids[at : at + 256], rough, strict=True):
            scores[ids == own] = -np.inf
            size = min(k, len(scores))
            limit = np.partition(scores, len(scores) - size)[len(scores) - size]
            near = np.flatnonzero((scores >= limit - 1e-9 * max(1.0, abs(limit) if np.isfinite(limit) else 1.0)) & np.isfinite(scores))
            exact = (vectors[near] * q).sum(1)  # summed alike for every row, so equal vectors tie
            rows += [(own, ids[near[i]], exact[i]) for i in np.lexsort((ids[near], -exact))[:k]]
    return rows


def nearest_neighbours(
    vectors: DataFrame, is_query: F.Column, settings: SearchSettings = SearchSettings(), *, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Nearest other rows of the rows that ``is_query`` selects, by inner product in double precision.

    Returns ``query_id``, ``rank`` (from 1), the neighbour's id as
    ``vec_id`` and ``score``; ties go to the smaller id, and a query with
    fewer candidates than ``settings.neighbours`` gets all of them.  Vectors
    that are NULL, zero, of another length than most or hold a NULL or
    non-finite component take no part, nor do rows without an id.  Rows that
    repeat an id count once.
    """
    spark = vectors.sparkSession
    space = Workspace(spark, "vector-search")
    result = "query_id long, rank int, vec_id long, score double"
    usable = (
        vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), is_query.alias("asks"))
        .where("id is not null and exists(vector, x -> x <> 0) and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
        .dropDuplicates(["id"])
    )
    sizes = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    if not sizes:
        return spark.createDataFrame([], result)
    width, total = sizes[0]
    usable = usable.where(F.size("vector") == width)
    centroids = int(np.clip(np.sqrt(total / settings.cell), settings.fewest_centroids, settings.most_centroids))
    wanted = max(8000, settings.sample * centroids)
    share = int(min(1.0, wanted / total) * (1 << 20))
    drawn = usable.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) <= share).select("id", "vector").limit(2 * wanted).toPandas()
    if len(drawn) < 2:
        drawn = usable.select("id", "vector").limit(2).toPandas()
    sample, cut = np.stack(drawn["vector"]), max(1, width // 2)
    index = MultiIndex((fit_codebook(sample[:, :cut], centroids), fit_codebook(sample[:, cut:], centroids)), np.zeros(0))
    books = spark.sparkContext.broadcast(index.halves)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = MultiIndex(books.value, np.zeros(0))
        for batch in batches:
            if batch.num_rows:
                rows = np.stack(batch.column(1).to_numpy(zero_copy_only=False))
                yield pa.record_batch([*batch.columns, pa.array(codes.cell(rows), pa.int64())], ["id", "vector", "asks", "cell"])

    filed = space.save(usable.mapInArrow(file, "id long, vector array<double>, asks boolean, cell long"), "filed")
    index.cells = np.zeros(len(index.halves[0]) * len(index.halves[1]), np.int64)
    for row in filed.groupBy("cell").count().collect():  # one row per cell of the index
        index.cells[row["cell"]] = row["count"]

    trials = drawn.sort_values("id").sample(min(settings.trial_queries, len(drawn)), random_state=6)
    trial_vectors, trial_ids = np.stack(trials["vector"]), trials["id"].to_numpy()
    shared = spark.sparkContext.broadcast((trial_vectors, trial_ids))

    def try_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best of every batch for each trial query."""
        queries, ids = shared.value
        for batch in batches:
            if batch.num_rows:
                own, cells = batch.column(0).to_numpy(), batch.column(2).to_numpy()
                found = pd.DataFrame(_best(queries, ids, np.stack(batch.column(1).to_numpy(zero_copy_only=False)), own, settings.neighbours), columns=["query", "id", "score"])
                order = np.argsort(own)
                found["cell"] = cells[order[np.searchsorted(own[order], found["id"])]]
                yield pa.RecordBatch.from_pandas(found.astype({"query": "int64", "id": "int64", "score": "float64"}), preserve_index=False)

    best = filed.select("id", "vector", "cell").mapInArrow(try_all, "query long, id long, score double, cell long")
    best = best.selectExpr("query", "cell", "row_number() over (partition by query order by score desc, id) as place")
    true_cells = best.where(F.col("place") <= settings.neighbours).groupBy("query").agg(F.collect_list("cell").alias("cells")).collect()
    true_cells = {row["query"]: np.array(row["cells"]) for row in true_cells}
    visit = _entries_for_recall(index, trial_vectors, [true_cells.get(i, np.zeros(0, np.int64)) for i in trial_ids], settings.recall)

    # Neighbouring small cells share a block; a large cell is cut into several.
    start = (np.cumsum(index.cells) - index.cells) // settings.block
    parts = -(-index.cells // settings.block)
    full = spark.sparkContext.broadcast((index, start, parts))

    def shelve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Entries go to their block."""
        _, start, parts = full.value
        for batch in batches:
            ids, cells = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            at = start[cells] + ids % np.maximum(parts[cells], 1)
            yield pa.record_batch([pa.array(at), *batch.columns[:2]], ["block", "id", "vector"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Queries go to the blocks of the cells that they visit."""
        index, start, parts = full.value
        for batch in batches:
            to, row = [], []
            for i, query in enumerate(batch.column(1).to_numpy(zero_copy_only=False)):
                mine = {int(start[c] + p) for c in index.probe(query, visit) for p in range(parts[c])}
                to += sorted(mine)
                row += [i] * len(mine)
            yield pa.record_batch([pa.array(to, pa.int64()), *(column.take(pa.array(row, pa.int64())) for column in batch.columns[:2])], ["block", "id", "vector"])

    def compare(queries: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or entries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        found = _best(np.stack(queries["vector"]), queries["id"].to_numpy(), np.stack(entries["vector"]), entries["id"].to_numpy(), settings.neighbours)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    shape = "block long, id long, vector array<double>"
    rows = filed.select("id", "vector", "cell")
    asked = space.save(filed.where("asks").select("id", "vector").mapInArrow(send, shape), "asked")
    # A block that very many queries visit meets them in several crowds.
    crowds = space.save(asked.groupBy("block").agg(F.ceil(F.count("*") / settings.block).cast("int").alias("crowds")), "crowds")
    visitors = asked.join(crowds, "block").select("block", F.pmod(F.xxhash64("id"), F.col("crowds")).cast("int").alias("crowd"), "id", "vector")
    entries = rows.mapInArrow(shelve, shape).join(crowds, "block").select("block", F.explode(F.expr("sequence(0, crowds - 1)")).alias("crowd"), "id", "vector")
    found = visitors.groupBy("block", "crowd").cogroup(entries.groupBy("block", "crowd")).applyInPandas(compare, "query_id long, vec_id long, score double")
    ranked = found.selectExpr("query_id", "row_number() over (partition by query_id order by score desc, vec_id) as rank", "vec_id", "score")
    return ranked.where(F.col("rank") <= settings.neighbours)
