"""Quality classifier trained by co-training on two views of a document.

One model sees the words of the text, the other only the page's metadata (language,
source, length). In every round each marks the unlabelled documents it is surest about,
and the other one trains on those marks too. Both are then calibrated on held-out labels
and combined. Training uses a bounded sample on the driver; every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.words import Words, mix, split_words

WORD_BITS = 18
_SHAPES = 1 << WORD_BITS  # features after the words: distinct share, letter share and word length, 16 steps each
TEXT_FEATURES = _SHAPES + 48
METADATA_FEATURES = 1 << 12
#: Documents of the training sample: labelled ones, and unlabelled ones to exchange marks on.
LABELLED_SAMPLE, UNLABELLED_SAMPLE = 12_000, 6_000
ROUNDS = 3
SURE = 0.95
LEAST_DOCUMENTS = 8
PENALTY = 3e-4

_LETTER = np.array([chr(b).isalnum() and b < 128 or b >= 128 for b in range(256)])


def text_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """``(doc, feature)`` of each distinct word of a document and of its shape."""
    count, docs = len(words.first) - 1, words.doc_of_word
    feature = (words.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    new = ~pd.Series(docs * np.int64(1 << WORD_BITS) + feature).duplicated().to_numpy()
    total = np.maximum(np.diff(words.first), 1)
    sizes = words.ends - words.starts
    letters = np.concatenate([[0], np.cumsum(_LETTER[words.data])])
    size = np.maximum(np.bincount(docs, sizes, count), 1)
    shapes = [
        np.bincount(docs[new], minlength=count) / total,
        np.bincount(docs, letters[words.ends] - letters[words.starts], count) / size,
        size / total / 16,
    ]
    steps = [_SHAPES + 16 * k + np.minimum(15 * share, 15).astype(np.int64) for k, share in enumerate(shapes)]
    return np.concatenate([docs[new], *[np.arange(count)] * 3]), np.concatenate([feature[new], *steps])


def metadata_features(lang: list, source: list, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(doc, feature)`` of each document's language, source and length class."""
    columns = [pd.Series(lang, dtype=object), pd.Series(source, dtype=object), pd.Series(np.log2(sizes + 1).astype(int))]
    hashed = [pd.util.hash_array((f"{k}=" + c.fillna("").astype(str)).to_numpy(dtype=object)) for k, c in enumerate(columns)]
    features = np.concatenate([mix(h) for h in hashed]) % np.uint64(METADATA_FEATURES)
    return np.tile(np.arange(len(sizes)), 3), features.astype(np.int64)


@dataclass
class LinearModel:
    """Logistic regression over sets of features."""

    weights: np.ndarray
    bias: float = 0.0

    def margins(self, doc: np.ndarray, feature: np.ndarray, count: int) -> np.ndarray:
        return np.bincount(doc, self.weights[feature], count) + self.bias


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(doc: np.ndarray, feature: np.ndarray, labels: np.ndarray, size: int, steps: int = 200) -> LinearModel:
    """Class-balanced logistic regression by adaptive gradient steps.

    A penalty on absolute weights leaves only features with steady evidence, and those in
    fewer than ``LEAST_DOCUMENTS`` documents none, so rare words do not drown a few telling ones.
    """
    usable = np.bincount(feature, minlength=size) >= LEAST_DOCUMENTS
    doc, feature = doc[usable[feature]], feature[usable[feature]]
    model, squares, bias_squares = LinearModel(np.zeros(size)), np.full(size, 1e-8), 1e-8
    good = max(labels.sum(), 1)
    importance = np.where(labels > 0, 0.5 / good, 0.5 / max(len(labels) - good, 1))
    for _ in range(steps):
        error = importance * (_sigmoid(model.margins(doc, feature, len(labels))) - labels)
        slope = np.bincount(feature, error[doc], size)
        squares += slope**2
        step = 0.3 / np.sqrt(squares)
        moved = model.weights - step * slope
        model.weights = np.sign(moved) * np.maximum(np.abs(moved) - step * PENALTY, 0)
        bias_squares += error.sum() ** 2
        model.bias -= 0.3 * error.sum() / np.sqrt(bias_squares)
    return model


@dataclass
class QualityModel:
    """Both views' models and the weights that join their margins to one calibrated score."""

    text: LinearModel
    metadata: LinearModel
    joint: np.ndarray  # weights of the text margin, the metadata margin and a constant

    def score(self, text_margin: np.ndarray, metadata_margin: np.ndarray) -> np.ndarray:
        return _sigmoid(self.joint[0] * text_margin + self.joint[1] * metadata_margin + self.joint[2])


def _calibrate(columns: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a small logistic regression, by Newton steps; no weight turns a view around."""
    x = np.column_stack([columns, np.ones(len(labels))])
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = _sigmoid(x @ weights)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(weights))
        weights -= np.linalg.solve(hessian, x.T @ (p - labels) + 1e-2 * weights)
    weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def _subset(doc: np.ndarray, feature: np.ndarray, rows: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    place = np.full(count, -1)
    place[rows] = np.arange(len(rows))
    kept = place[doc] >= 0
    return place[doc[kept]], feature[kept]


def co_train(text: tuple, metadata: tuple, labels: np.ndarray, rounds: int = ROUNDS) -> QualityModel:
    """Train on ``labels`` (1 good, 0 bad, -1 unknown); each view is ``(doc, feature)``."""
    count, known = len(labels), np.flatnonzero(labels >= 0)
    if len(np.unique(labels[known])) < 2:
        always = 10.0 if not len(known) or labels[known[0]] else -10.0
        return QualityModel(LinearModel(np.zeros(TEXT_FEATURES)), LinearModel(np.zeros(METADATA_FEATURES)), np.array([0, 0, always]))
    held, unknown = known[::5], np.flatnonzero(labels < 0)
    train = np.setdiff1d(known, held)
    views, sizes = (text, metadata), (TEXT_FEATURES, METADATA_FEATURES)
    marks: list[dict[int, int]] = [{}, {}]
    models: list[LinearModel] = []
    for turn in range(rounds + 1):
        models, margins = [], []
        for view, size, mine in zip(views, sizes, marks, strict=True):
            rows = np.concatenate([train, np.array(list(mine), dtype=np.int64)])
            goals = np.concatenate([labels[train], np.array(list(mine.values()), dtype=np.int64)])
            models.append(fit(*_subset(*view, rows, count), goals, size))
            margins.append(models[-1].margins(*view, count))
        if turn < rounds and len(unknown):
            for of, to in ((0, 1), (1, 0)):
                slope, shift = _calibrate(margins[of][held, None], labels[held])
                p = _sigmoid(slope * margins[of][unknown] + shift)
                for value, sure in ((1, p >= SURE), (0, p <= 1 - SURE)):
                    at = np.flatnonzero(sure)
                    at = at[np.argsort(-np.abs(p[at] - 0.5), kind="stable")][: len(unknown) // 10 * (turn + 1)]
                    marks[to].update(dict.fromkeys(unknown[at].tolist(), value))
    return QualityModel(*models, _calibrate(np.column_stack(margins)[held], labels[held]))


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality``, ``toxic``): good is quality 1 and not toxic.

    The sample holds at most ``LABELLED_SAMPLE`` labelled and ``UNLABELLED_SAMPLE`` other
    documents, picked by a hash of ``doc_id``. Rows with a null label are passed over.
    Without labels of both kinds the model accepts (or rejects) everything.
    """
    draw = F.xxhash64("doc_id")
    good = F.when((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), 1).otherwise(0)
    marked = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min(good).alias("good"))
    chosen = marked.orderBy(draw, "doc_id").limit(LABELLED_SAMPLE)
    others = docs.select("doc_id").where("doc_id is not null").join(marked, "doc_id", "left_anti").distinct()
    chosen = chosen.union(others.orderBy(draw, "doc_id").limit(UNLABELLED_SAMPLE).select("doc_id", F.lit(-1)))
    columns = [F.col(c).cast("string") if c in docs.columns else F.lit(None).cast("string").alias(c) for c in ("text", "lang", "source")]

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(2), fold_case=True):
                count = len(words.first) - 1
                doc, feature = text_features(words)
                order = np.argsort(doc, kind="stable")
                bounds = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=count))]).astype(np.int32)
                part = batch.slice(words.rows.start, count)
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(feature[order].astype(np.int32)))
                sizes = np.diff(words.first).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), part.column(3), part.column(4), pa.array(sizes), lists],
                    ["doc_id", "good", "lang", "source", "size", "features"],
                )

    # The chosen ids are a sample of fixed size.
    sample = docs.select(F.col("doc_id").cast("long"), *columns).join(F.broadcast(chosen), "doc_id")
    schema = "doc_id long, good int, lang string, source string, size long, features array<int>"
    table = sample.select("doc_id", "good", "text", "lang", "source").mapInArrow(features, schema).toArrow().sort_by("doc_id").combine_chunks()
    if not table.num_rows:
        return co_train((np.zeros(0, int),) * 2, (np.zeros(0, int),) * 2, np.zeros(0, int))
    lists = table["features"].combine_chunks()
    doc = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    metadata = metadata_features(table["lang"].to_pylist(), table["source"].to_pylist(), table["size"].to_numpy())
    return co_train((doc, lists.flatten().to_numpy().astype(np.int64)), metadata, table["good"].to_numpy().astype(np.int64))


def _scores(model: QualityModel, batch: pa.RecordBatch, names: list[str]) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    column = lambda name, part: part.column(names.index(name)).to_pylist() if name in names else [None] * part.num_rows
    for words in split_words(batch.column(names.index("text")), fold_case=True):
        count = len(words.first) - 1
        part = batch.slice(words.rows.start, count)
        text = model.text.margins(*text_features(words), count)
        metadata = model.metadata.margins(*metadata_features(column("lang", part), column("source", part), np.diff(words.first)), count)
        yield words.rows, text, metadata, model.score(text, metadata)


def score_documents(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``text_margin``, ``metadata_margin``, ``score`` (0 to 1) and ``keep`` of every document.

    Null and empty texts are scored by their shape and metadata. Missing or null metadata
    counts as empty; further columns are ignored; repeated rows are scored alike.
    """
    names = ["doc_id", "text", *(c for c in ("lang", "source") if c in docs.columns)]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text, metadata, score in _scores(model, batch, names):
                columns = [batch.column(0).slice(rows.start, rows.stop - rows.start), *map(pa.array, (text, metadata, score, score >= threshold))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_margin", "metadata_margin", "score", "keep"])

    typed = docs.select(F.col("doc_id").cast("long"), *(F.col(c).cast("string") for c in names[1:]))
    return typed.mapInArrow(scored, "doc_id long, text_margin double, metadata_margin double, score double, keep boolean")


def keep_good_documents(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, unchanged, whose score reaches ``threshold``."""
    names = docs.columns

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, _, score in _scores(model, batch, names):
                yield batch.slice(rows.start, rows.stop - rows.start).filter(pa.array(score >= threshold))

    return docs.mapInArrow(kept, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all of ``documents`` by a model trained on ``labels``."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    return score_documents(docs, train_quality_model(docs, labels))
