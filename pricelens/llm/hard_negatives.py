"""Hard negatives for contrastive training, found with Fagin's threshold algorithm.

Candidates lie in blocks, each of which keeps one list per dimension, sorted by component.
For an anchor the lists are read from the end where their components raise the score, some
rows deeper each time; every row met is scored at once by its integer inner product. No row
not met yet can score above the sum of what the lists last showed, so a block is done as soon
as that sum falls below the worst result still wanted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.session import new_work_dir

#: Components become whole numbers of this fraction.
SCALE = 256
#: Candidates in a block on average, and anchors compared with a block at a time.
BLOCK_ROWS = 4096
ANCHOR_ROWS = 1024
#: Rows read from each list at first; then always four times as many.
FIRST_DEPTH = 32


class CandidateBlock:
    """Rows (id, label, whole-number vector) with their per-dimension sorted lists."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels = ids, labels
        largest = np.abs(vectors).max(initial=0)
        # Sums of this size are exact in single precision, which reads half the memory.
        exact = np.float32 if vectors.shape[1] * float(largest) ** 2 < 2**24 else np.float64
        self.vectors, self.limit = vectors.astype(exact), largest
        self.lists = np.argsort(-vectors.T, axis=1, kind="stable")
        self.falling = np.take_along_axis(vectors.T, self.lists, axis=1).astype(np.float64)

    def search(self, anchor: np.ndarray, partners: np.ndarray, low: np.ndarray, high: np.ndarray, count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per window from ``low`` to ``high`` the ``count`` best partners: their rows and scores.

        ``partners`` marks the rows that may be results. Equal scores go to the smaller id.
        """
        size = len(self.ids)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        exact = self.vectors.dtype if np.abs(anchor).max(initial=0) <= self.limit else np.float64
        weights, left = anchor.astype(exact), partners.copy()
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        depth, deeper = 0, FIRST_DEPTH if len(up) + len(down) else size
        while True:
            deeper = min(deeper, size)
            met = np.zeros(size, dtype=bool)
            met[self.lists[up, depth:deeper]] = True
            met[self.lists[down, size - deeper : size - depth]] = True
            fresh = np.flatnonzero(met & left if deeper < size else left)
            left[fresh] = False
            found = self.vectors[fresh] @ weights
            wanted = found >= low.min()
            rows, scores = np.append(rows, fresh[wanted]), np.append(scores, found[wanted])
            order = np.lexsort((-self.ids[rows], scores))
            rows, scores = rows[order], scores[order]
            ends = np.searchsorted(scores, high, side="right")
            begins = np.maximum(np.searchsorted(scores, low), ends - count)
            if deeper == size:
                break
            # Rows not met yet matter down to the last result of a full window, or to a window's lower end.
            worst = np.where(ends - begins == count, scores[np.minimum(begins, len(scores) - 1)] if len(scores) else low, low)
            unseen = anchor[up] @ self.falling[up, deeper - 1] + anchor[down] @ self.falling[down, size - deeper]
            if (unseen < worst).all() or not left.any():
                break
            depth, deeper = deeper, 4 * deeper
        return [(rows[b:e][::-1], scores[b:e][::-1]) for b, e in zip(begins, ends, strict=True)]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _compared(pairs: DataFrame, count: int, same_label: bool) -> DataFrame:
    """The ``count`` best partners of every window of each anchor, block by block."""
    columns = ["anchor_id", "window_id", "window_score", "vec_id", "score"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stored, asked in zip(batch.column(0), batch.column(1), strict=True):
                stored, asked = stored.values, asked.values
                block = CandidateBlock(stored.field(0).to_numpy(), stored.field(1).to_numpy(), _matrix(stored.field(2)))
                out: list[tuple] = []
                anchors = zip(asked.field(0).to_numpy(), asked.field(1).to_numpy(), _matrix(asked.field(2)).astype(np.float64), asked.field(3), strict=True)
                for anchor_id, label, vector, windows in anchors:
                    windows = windows.values
                    partners = (block.labels == label) & (block.ids != anchor_id) if same_label else block.labels != label
                    ids, best, low, high = (windows.field(k).to_numpy() for k in range(4))
                    for window_id, score, (rows, scores) in zip(ids, best, block.search(vector, partners, low, high, count), strict=True):
                        out.append((np.full(len(rows), anchor_id), np.full(len(rows), window_id), np.full(len(rows), score), block.ids[rows], scores.astype(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(part)) for part in zip(*out, strict=True)], columns)

    return pairs.select("stored", "asked").mapInArrow(compare, ", ".join(f"{c} long" for c in columns))


def _paired(candidates: DataFrame, anchors: DataFrame, group: str) -> DataFrame:
    """Blocks of ``candidates`` beside blocks of ``anchors``, each with each within a ``group``."""
    sizes = candidates.groupBy(group).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    parts = anchors.groupBy(group).agg(F.ceil(F.count("*") / ANCHOR_ROWS).alias("parts"))
    spread = lambda key, among: F.pmod(F.xxhash64(key), F.col(among))
    stored = (
        candidates.join(sizes, group).groupBy(group, spread("vec_id", "blocks").alias("block"))
        .agg(F.collect_list(F.struct("vec_id", "label", "vector")).alias("stored"))
    )
    asked = (
        anchors.join(parts, group).groupBy(group, spread("anchor_id", "parts").alias("part"))
        .agg(F.collect_list(F.struct("anchor_id", "label", "vector", "windows")).alias("asked"))
        .join(sizes, group).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    )
    return stored.join(asked, [group, "block"])


def _ranked(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    most_percent: int = 100,
) -> DataFrame:
    """Other-label rows that score nearly as high with an anchor as its best same-label rows do.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` picks its anchors. A
    score is the inner product after every component x became floor(256 x). Each anchor has as
    positives its best ``positives`` other rows of the same label; each positive gets the best
    ``negatives`` rows of other labels whose score is ``least_percent`` to ``most_percent`` of
    its own. Ties go to the smaller ``vec_id``. Result: ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.

    Rows with a null ``vec_id``, label or vector, with null or non-finite components, or with
    another number of components than most rows take no part. Rows that share a ``vec_id``
    count as one, that of the smallest label, then vector. Other columns are ignored; an empty
    table gives an empty result. Scores are exact below 2**53.
    """
    folder = new_work_dir(vectors.sparkSession, "hard-negatives")
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * SCALE))
    usable = "vec_id is not null and label is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    (
        vectors.where(usable).select(F.col("vec_id").cast("long"), is_anchor.alias("is_anchor"), F.col("label").cast("long"), whole.alias("vector"))
        .groupBy("vec_id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row"))
        .select("vec_id", "row.*").write.parquet(f"{folder}/vectors")
    )
    rows = vectors.sparkSession.read.parquet(f"{folder}/vectors")
    width = rows.agg(F.mode(F.size("vector"))).first()[0]
    rows = rows.where(F.size("vector") == F.lit(width)).withColumn("everything", F.lit(0))
    anchors = rows.where("is_anchor").select(F.col("vec_id").alias("anchor_id"), "label", "vector", "everything")

    window = lambda key, score, low, high: F.struct(key.alias("id"), score.alias("score"), low.cast("double").alias("low"), high.cast("double").alias("high"))
    zero, endless = F.lit(0).cast("long"), F.lit(float("inf"))
    any_score = anchors.withColumn("windows", F.array(window(zero, zero, -endless, endless)))
    best = _ranked(_compared(_paired(rows, any_score, "label"), positives, True), ["anchor_id"], positives)
    best.select("anchor_id", "vec_id", "score").write.parquet(f"{folder}/positives")

    score = F.col("score")
    limits = window(F.col("vec_id"), score, F.ceil(score * least_percent / 100), F.floor(score * most_percent / 100))
    limited = (
        vectors.sparkSession.read.parquet(f"{folder}/positives").where(score * least_percent <= score * most_percent)
        .groupBy("anchor_id").agg(F.collect_list(limits).alias("windows"))
    )
    found = _compared(_paired(rows, anchors.join(limited, "anchor_id"), "everything"), negatives, False)
    return _ranked(found, ["anchor_id", "window_id"], negatives).select(
        "anchor_id", F.col("window_id").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        F.col("window_score").alias("positive_score"), F.col("score").alias("negative_score"),
    )
