"""Removal of passages that already stand earlier in the corpus.

Every window of ``window`` consecutive words has a Rabin-Karp hash. A window is a repeat
if the same words also start earlier: in a document with a smaller ``doc_id``, or earlier
in its own. Repeats that touch or overlap merge into maximal removal intervals.

Most windows stand only once, and their hashes need not travel. Each window is therefore
first represented by its anchor, the short run of words in it with the smallest hash.
Equal windows have equal anchors, and neighbouring windows mostly share one, so counting
anchors costs a seventh of the rows and loses nothing; only windows whose anchor stands
twice are then hashed, counted and compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.words import joined_words, mix, ranges_mask, split_words, window_hashes, windows_inside
from pricelens.session import new_work_dir

ANCHOR_WORDS = 8
#: Anchor hashes keep 48 bits: a chance match only sends some windows on to the full comparison.
_ANCHOR_BITS = np.uint64(16)


def _anchor_runs(window: int):
    """Rows ``anchor, doc_id, first, windows``: consecutive windows with the same anchor."""
    short = min(ANCHOR_WORDS, window)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(1)):
                valid = np.flatnonzero(windows_inside(words.first, window))
                if not len(valid):
                    continue
                grams = window_hashes(words.hashes, short)
                count = len(words.hashes) - window + 1
                lowest, at = grams[:count].copy(), np.arange(count)
                for step in range(1, window - short + 1):
                    other = grams[step: step + count]
                    smaller = other < lowest
                    np.copyto(lowest, other, where=smaller)
                    np.copyto(at, np.arange(step, step + count), where=smaller)
                at = at[valid]
                new = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
                first = valid[new]
                docs = words.doc_of_word[first]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array((lowest[first] >> _ANCHOR_BITS).astype(np.int64)),
                        batch.column(0).slice(words.rows.start, len(words.first) - 1).take(pa.array(docs)),
                        pa.array((first - words.first[docs]).astype(np.int32)),
                        pa.array(np.diff(np.append(new, len(valid))).astype(np.int32)),
                    ],
                    ["anchor", "doc_id", "first", "windows"],
                )

    return runs


def _listed(column: pa.Array, rows: slice) -> tuple[np.ndarray, pa.Array]:
    """The lists of some rows as one flat array, with the row (from 0) of each element."""
    part = column.slice(rows.start, rows.stop - rows.start)
    sizes = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(part)), sizes), part.flatten()


def _known_later(hashes: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which rows have the hash of another row that is earlier in (id, start) order."""
    order = np.lexsort((starts, ids, hashes))
    hashes, ids, starts = hashes[order], ids[order], starts[order]
    new = np.append(True, hashes[1:] != hashes[:-1])[: len(order)]
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    later = np.empty(len(order), dtype=bool)
    later[order] = (ids != ids[first]) | (starts != starts[first])
    return later


def _candidate_windows(window: int):
    """Rows ``hash, later, doc_id, start``: windows in the listed runs, each hash once a document.

    A passage may stand in a third of all documents. Of the documents read together only the
    first keeps its hash, to be compared with the others; the rest are known to be ``later``,
    and their hashes are mixed with the document's number so that no task gets them all.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(1)):
                row, runs = _listed(batch.column(batch.num_columns - 1), words.rows)
                if not len(row):
                    continue
                total = int(words.first[-1])
                begin = words.first[row] + runs.field(0).to_numpy()
                end = np.minimum(begin + runs.field(1).to_numpy(), total)
                inside = windows_inside(words.first, window)
                starts = np.flatnonzero(ranges_mask(total, np.minimum(begin, end), end)[: len(inside)] & inside)
                hashes, docs = window_hashes(words.hashes, window)[starts], words.doc_of_word[starts]
                new = ~pd.Series(hashes ^ mix(docs.astype(np.uint64) + np.uint64(1))).duplicated().to_numpy()
                hashes, docs, starts = hashes[new], docs[new], starts[new] - words.first[docs[new]]
                ids = batch.column(0).slice(words.rows.start, len(words.first) - 1).take(pa.array(docs))
                later = _known_later(hashes, ids.fill_null(0).to_numpy(), starts)
                hashes[later] ^= mix(docs[later].astype(np.uint64) + np.uint64(1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(later), ids, pa.array(starts.astype(np.int32))],
                    ["hash", "later", "doc_id", "start"],
                )

    return hashed


def _without_repeats(window: int, carried: int):
    """Rows of the result, from texts with the starts of windows that other documents hold earlier."""

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(1)):
                total, count = int(words.first[-1]), len(words.first) - 1
                row, starts = _listed(batch.column(batch.num_columns - 1), words.rows)
                repeats = words.first[row] + starts.to_numpy(zero_copy_only=False).astype(np.int64)
                inside = np.flatnonzero(windows_inside(words.first, window))
                own = window_hashes(words.hashes, window)[inside]
                own = own ^ mix(words.doc_of_word[inside].astype(np.uint64) + np.uint64(1))
                repeats = np.concatenate([repeats[repeats < total], inside[pd.Series(own).duplicated().to_numpy()]])
                removed = ranges_mask(total, repeats, np.minimum(repeats + window, total))
                docs = words.doc_of_word
                edge = np.ones(total + 1, dtype=bool)
                edge[1:total] = (removed[1:] != removed[:-1]) | (docs[1:] != docs[:-1])
                cuts = np.flatnonzero(edge)
                begin = cuts[:-1][removed[cuts[:-1]]] if total else cuts[:0]
                end = cuts[1:][removed[cuts[:-1]]] if total else cuts[:0]
                of = docs[begin]
                bounds = np.searchsorted(of, np.arange(count + 1)).astype(np.int32)
                intervals = pa.StructArray.from_arrays(
                    [pa.array((begin - words.first[of]).astype(np.int32)), pa.array((end - words.first[of]).astype(np.int32))],
                    ["begin", "end"],
                )
                part = batch.slice(words.rows.start, count)
                n_removed = pa.array(np.bincount(docs[removed], minlength=count).astype(np.int64))
                columns = [
                    part.column(0),
                    pa.array(np.diff(words.first).astype(np.int64)),
                    n_removed,
                    pa.ListArray.from_arrays(pa.array(bounds), intervals),
                    joined_words(words, ~removed).cast(pa.string()),
                ]
                if carried:
                    columns[4] = pc.if_else(pc.equal(n_removed, 0), part.column(1), columns[4])
                    columns += [part.column(2 + k) for k in range(carried)]
                names = ["doc_id", "n_words", "n_removed", "removed", "kept_text", *(f"carried_{k}" for k in range(carried))]
                yield pa.RecordBatch.from_arrays(columns, names)

    return cleaned


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word of ``docs`` (``doc_id``, ``text``) that a repeated window covers.

    One row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (intervals of
    word numbers, end exclusive) and ``kept_text`` (the other words joined by one space).
    Windows are judged on the input, not on what is left. Null and blank texts have no
    words; texts shorter than a window lose none; other columns are ignored. Rows that
    share a ``doc_id`` count as versions of one document: a window repeated in one is
    removed at that place in all. Rows without ``doc_id`` are only compared with themselves.
    The session needs a checkpoint folder.
    """
    return _cleaned(docs, window, [])


def _cleaned(docs: DataFrame, window: int, carried: list[str]) -> DataFrame:
    others = [F.col(f"`{c}`").alias(f"carried_{k}") for k, c in enumerate(carried)]
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *others)
    runs = texts.where("doc_id is not null").select("doc_id", "text").mapInArrow(_anchor_runs(window), "anchor long, doc_id long, first int, windows int")
    # As a table, the shared anchors come to the join by a plain scan, and Spark can then
    # split the rows of an anchor that very many documents hold.
    folder = new_work_dir(docs.sparkSession, "shared-anchors")
    runs.groupBy("anchor").count().where("count > 1").select("anchor").write.parquet(folder)
    places = runs.join(docs.sparkSession.read.parquet(folder), "anchor").groupBy("doc_id").agg(F.collect_list(F.struct("first", "windows")).alias("runs"))
    # Both joins read the same two columns, so the texts are shuffled once and used twice.
    windows = texts.join(places, "doc_id", "left").mapInArrow(_candidate_windows(window), "hash long, later boolean, doc_id long, start int")
    order = Window.partitionBy("hash", "later").orderBy("doc_id", "start")
    repeats = (
        windows.withColumn("occurrence", F.rank().over(order))
        .where("later or occurrence > 1")
        .groupBy("doc_id")
        .agg(F.collect_list("start").alias("starts"))
    )
    result = "doc_id long, n_words long, n_removed long, removed array<struct<begin int, end int>>, kept_text string"
    result += "".join(f", carried_{k} {docs.schema[c].dataType.simpleString()}" for k, c in enumerate(carried))
    return texts.join(repeats, "doc_id", "left").mapInArrow(_without_repeats(window, len(carried)), result)


def drop_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """The rows and columns of ``docs``, ``text`` without its repeated passages.

    A text that loses nothing stays as it is; in others the words left are joined by one
    space. ``n_chars``, if present, is counted anew.
    """
    carried = [c for c in docs.columns if c not in ("doc_id", "text")]
    cleaned = _cleaned(docs, window, carried)
    named = {"doc_id": F.col("doc_id"), "text": F.col("kept_text")} | {c: F.col(f"carried_{k}") for k, c in enumerate(carried)}
    if "n_chars" in named:
        named["n_chars"] = F.when(F.col("n_removed") == 0, named["n_chars"]).otherwise(F.length("kept_text"))
    return cleaned.select(*(named[c].cast(docs.schema[c].dataType).alias(c) for c in docs.columns))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All of ``documents`` without their repeated 20-word passages, as counts and a digest."""
    cleaned = remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"), "removed")
