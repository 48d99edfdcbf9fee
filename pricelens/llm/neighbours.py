"""Approximate nearest neighbours by inner product, with multiprobe p-stable hashing.

Vectors are indexed in bands of similar length. Within a band, each hash cuts the line onto
which a random Gaussian direction projects the vectors' directions; the band and the cells of
all hashes together name a bucket. Exact neighbours of some queries show how often a
neighbour lies in each cell, and how many buckets must be visited for the wanted share of
them. Clustered data need few buckets; where distances hardly differ, most are visited.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.session import new_work_dir

#: Vectors that place the bands and cuts; all vectors are indexed.
SAMPLE = 4096
#: Queries whose exact neighbours are looked up to learn where neighbours lie.
PROBES = 512
#: Share of those neighbours that the visited buckets must hold.
WANTED = 0.98
BLOCK_ROWS = 2048
CELLS = 3
BANDS = 8
#: Queries with similar projections share one estimate; so many groups for each hash.
GROUPS = 8
_PAIRS = 1 << 17


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass
class Hashes:
    """Gaussian ``directions``, cut into three cells in each band of lengths.

    Without ``shares`` every query visits all buckets.
    """

    directions: np.ndarray
    edges: np.ndarray  # least length of every band but the first
    cuts: np.ndarray  # band, direction, two cuts
    groups: np.ndarray | None = None  # direction, edges between groups of queries
    shares: np.ndarray | None = None  # direction, group of queries, band, cell
    bands: np.ndarray | None = None  # share of neighbours in each band
    depth: float = 1.0

    @property
    def size(self) -> int:
        return len(self.cuts) * CELLS ** self.directions.shape[1]

    def places(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's band, and its cell for every direction."""
        band = np.searchsorted(self.edges, np.linalg.norm(vectors, axis=1), side="right")
        return band, ((_unit(vectors) @ self.directions)[:, :, None] >= self.cuts[band]).sum(axis=2)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        band, cells = self.places(vectors)
        return band * CELLS ** cells.shape[1] + cells @ CELLS ** np.arange(cells.shape[1])

    def grouped(self, queries: np.ndarray) -> np.ndarray:
        return ((_unit(queries) @ self.directions)[:, :, None] >= self.groups).sum(axis=2)

    def ranked(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per query all buckets, likeliest first, and the summed chances of those before each."""
        group = self.grouped(queries)
        chance = np.broadcast_to(self.bands[None, :, None], (len(queries), len(self.bands), 1))
        for k in range(group.shape[1]):
            chance = (self.shares[k, group[:, k]][:, :, :, None] * chance[:, :, None, :]).reshape(len(queries), len(self.bands), -1)
        chance = chance.reshape(len(queries), -1)
        order = np.argsort(-chance, axis=1, kind="stable")
        sorted_chance = np.take_along_axis(chance, order, 1)
        return order, np.cumsum(sorted_chance, axis=1) - sorted_chance

    def visits(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(query, bucket)`` for the likeliest buckets of each query."""
        if self.shares is None:
            return np.repeat(np.arange(len(queries)), self.size), np.tile(np.arange(self.size), len(queries))
        order, before = self.ranked(queries)
        query, rank = np.nonzero(before <= self.depth + 1e-9)
        return query, order[query, rank]

    def learn(self, queries: np.ndarray, asked: np.ndarray, found: np.ndarray) -> None:
        """Take chances from half of the ``queries`` and the depth from the other half.

        ``found`` holds the bucket of one exact neighbour of the query numbered ``asked``.
        """
        count = self.directions.shape[1]
        self.groups = np.quantile(_unit(queries) @ self.directions, np.arange(1, GROUPS) / GROUPS, axis=0).T
        group, half = self.grouped(queries), asked % 2 == 0
        band, cells = found // CELLS**count, found[:, None] // CELLS ** np.arange(count) % CELLS
        seen = np.ones((count, GROUPS, len(self.cuts), CELLS))
        for k in range(count):
            np.add.at(seen[k], (group[asked[half], k], band[half], cells[half, k]), 1)
        self.shares = seen / seen.sum(axis=3, keepdims=True)
        self.bands = np.bincount(band[half], minlength=len(self.cuts)) + 1.0
        self.bands /= self.bands.sum()
        before = []
        for query in np.unique(asked[~half]):
            order, sums = self.ranked(queries[query : query + 1])
            before.append(sums[0, np.argsort(order[0])[found[asked == query]]])
        self.depth = float(np.quantile(np.concatenate(before), WANTED, method="higher")) if before else 1.0


def _matrix(column: pa.Array, width: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Rows that hold a usable vector of ``width`` (of any width: the first one's), and the vectors."""
    lists = [None if v is None or None in v else v for v in column.to_pylist()]
    width = width or next((len(v) for v in lists if v), 0)
    rows = np.array([k for k, v in enumerate(lists) if v and len(v) == width], dtype=np.int64)
    vectors = np.array([lists[k] for k in rows], dtype=np.float64).reshape(len(rows), width)
    good = np.isfinite(vectors).all(axis=1) & (vectors != 0).any(axis=1)
    return rows[good], vectors[good]


def fit_hashes(vectors: np.ndarray, total: int) -> Hashes:
    """Hashes for ``total`` vectors, from a sample: a third of each band falls into each cell."""
    lengths = np.linalg.norm(vectors, axis=1)
    edges, last = [], lengths.min()
    for edge in np.quantile(lengths, np.arange(1, BANDS) / BANDS, method="lower"):
        if edge > 1.1 * last:
            edges.append(edge)
            last = edge
    bands = len(edges) + 1
    count = int(np.clip(round(np.log(max(total, 1) / (2 * BLOCK_ROWS * bands)) / np.log(CELLS)), 1, 8 - np.log(bands) / np.log(CELLS)))
    directions = np.random.default_rng(17).normal(size=(vectors.shape[1], count))
    band, projected = np.searchsorted(edges, lengths, side="right"), _unit(vectors) @ directions
    cuts = np.stack([np.quantile(projected[band == k], [1 / 3, 2 / 3], axis=0).T for k in range(bands)])
    return Hashes(directions, np.array(edges), cuts)


def _first(found: pd.DataFrame, neighbours: int) -> pd.DataFrame:
    """The best rows of each ``query``, one for each ``vec_id``."""
    found = found.sort_values(["query", "score", "vec_id"], ascending=[True, False, True])
    return found.drop_duplicates(["query", "vec_id"]).groupby("query").head(neighbours)


def best_of_block(wanted: np.ndarray, asked: np.ndarray, ids: np.ndarray, stored: np.ndarray, neighbours: int) -> pd.DataFrame:
    """``query`` (its row), ``vec_id``, ``score`` and ``at`` (the stored row) of each query's best ids."""
    order = np.argsort(ids, kind="stable")
    ids, stored = ids[order], stored[order]
    products = asked @ stored.T
    products[wanted[:, None] == ids] = -np.inf
    # An id may stand for several vectors; only its best one counts towards the cut.
    starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    tops = products if len(starts) == len(ids) else np.maximum.reduceat(products, starts, axis=1)
    cut = len(starts) - min(neighbours, len(starts))
    slack = 1e-9 * np.linalg.norm(asked, axis=1) * np.linalg.norm(stored, axis=1).max()
    least = np.partition(tops, cut, axis=1)[:, cut] - slack
    # Scores of the few best are summed anew in one fixed order, so that equal vectors tie exactly.
    query, at = np.nonzero((products >= least[:, None]) & np.isfinite(products))
    parts = [slice(k, k + _PAIRS) for k in range(0, len(query), _PAIRS)]
    score = np.concatenate([np.zeros(0), *((asked[query[p]] * stored[at[p]]).sum(axis=1) for p in parts)])
    return _first(pd.DataFrame({"query": query, "vec_id": ids[at], "score": score, "at": order[at]}), neighbours)


def _learn_from_probes(hashes: Hashes, table: DataFrame, probes: pa.Table, width: int, neighbours: int) -> None:
    """Look up the exact neighbours of ``probes`` in the whole ``table`` and learn from their buckets."""
    rows, asked = _matrix(probes["embedding"].combine_chunks(), width)
    wanted = probes["vec_id"].to_numpy()[rows]
    columns = ["query", "vec_id", "score", "bucket"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in batches:
            rows, stored = _matrix(batch.column(1), width)
            if len(rows):
                found = best_of_block(wanted, asked, batch.column(0).to_numpy()[rows], stored, neighbours)
                found["bucket"] = hashes.buckets(stored)[found["at"]]
                best = found if best is None else _first(pd.concat([best, found]), neighbours)
        if best is not None:
            yield pa.RecordBatch.from_arrays([pa.array(best[c].to_numpy()) for c in columns], columns)

    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = table.mapInArrow(search, "query long, vec_id long, score double, bucket long").withColumn("rank", F.row_number().over(order))
    pairs = found.where(F.col("rank") <= neighbours).select("query", "bucket").orderBy("query", "rank").toArrow()
    hashes.learn(asked, pairs["query"].to_numpy(), pairs["bucket"].to_numpy())


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = 20) -> DataFrame:
    """For each row of ``queries`` its ``neighbours`` nearest rows of ``vectors`` by inner product.

    Both have ``vec_id`` and ``embedding``; other columns are ignored. A query is not its own
    neighbour. Result: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score`` in double
    precision; ties go to the smaller ``vec_id``. Vectors that are null, zero, of another
    length than the rest, or hold null or non-finite values take no part, nor do rows
    without ``vec_id``. Repeated rows count once; of several vectors with one ``vec_id`` the
    nearest counts.
    """
    spark = vectors.sparkSession
    usable = "exists(embedding, x -> x <> 0) and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    typed = lambda frame: frame.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    once = lambda frame: frame.where("vec_id is not null").where(usable).select("vec_id", "embedding").distinct()
    result = "query_id long, rank int, vec_id long, score double"
    folder = new_work_dir(spark, "neighbours")
    once(vectors).write.parquet(f"{folder}/vectors")
    vectors, queries = typed(spark.read.parquet(f"{folder}/vectors")), typed(once(queries))
    facts = vectors.agg(F.count("*").alias("n"), F.mode(F.size("embedding")).alias("width")).first()
    if not facts.n:
        return spark.createDataFrame([], result)
    width = facts.width
    some = lambda frame, n: frame.where(F.size("embedding") == width).orderBy(F.xxhash64("vec_id"), "vec_id").limit(n).toArrow()
    hashes = fit_hashes(_matrix(some(vectors, SAMPLE)["embedding"].combine_chunks(), width)[1], facts.n)
    probes = some(queries, PROBES)
    if len(probes) == PROBES:  # fewer queries visit all buckets
        _learn_from_probes(hashes, vectors, probes, width, neighbours)

    def placed(as_queries: bool):
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            step = max(_PAIRS // hashes.size, 1) if as_queries else _PAIRS
            for batch in batches:
                rows, matrix = _matrix(batch.column(1), width)
                for k in range(0, len(rows), step):
                    part = matrix[k : k + step]
                    of, bucket = hashes.visits(part) if as_queries else (np.arange(len(part)), hashes.buckets(part))
                    raw = [v.tobytes() for v in part]
                    ids = batch.column(0).take(pa.array(rows[k + of]))
                    yield pa.RecordBatch.from_arrays([pa.array(bucket), ids, pa.array([raw[n] for n in of], pa.binary())], ["bucket", "id", "vector"])

        return place

    def blocks(frame: DataFrame, as_queries: bool, name: str) -> DataFrame:
        rows = frame.mapInArrow(placed(as_queries), "bucket long, id long, vector binary")
        number = F.row_number().over(Window.partitionBy("bucket").orderBy("id")) - 1
        return (
            rows.withColumn("block", F.floor(number / BLOCK_ROWS)).groupBy("bucket", "block")
            .agg(F.collect_list(F.struct("id", "vector")).alias(name)).drop("block")
        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = lambda s: (s.field(0).to_numpy(), np.frombuffer(b"".join(s.field(1).to_pylist())).reshape(len(s), width))
        columns = ["query", "vec_id", "score"]
        packed = lambda best: pa.RecordBatch.from_arrays([pa.array(best[c].to_numpy()) for c in columns], ["query_id", "vec_id", "score"])
        # What several blocks found for a query is merged here, before it is shuffled.
        held, size = [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                ids, stored = unpack(batch.column(0)[row].values)
                wanted, asked = unpack(batch.column(1)[row].values)
                best = best_of_block(wanted, asked, ids, stored, neighbours)[columns]
                held.append(best.assign(query=wanted[best["query"]]))
                size += len(best)
                if size > 8 * _PAIRS:
                    held = [_first(pd.concat(held), neighbours)]
                    size = len(held[0])
                    if size > 4 * _PAIRS:
                        yield packed(held.pop())
                        size = 0
        if held:
            yield packed(_first(pd.concat(held), neighbours))

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        blocks(vectors, False, "stored").join(blocks(queries, True, "asked"), "bucket").select("stored", "asked")
        .mapInArrow(compare, "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` for every ``vec_id`` divisible by 20."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
