"""Exact join of documents on the Jaccard similarity of their word shingles.

Two sets that are 80 % alike share a token among the first fifth of each, in any fixed
order of all tokens. The order here puts frequent shingles last, so that a passage which
many unrelated documents share seldom becomes a meeting point. Where a document's prefix
still reaches frequent shingles, the prefix is extended and those are indexed as
combinations of two neighbours instead of singly.

Why the extension loses nothing: let ``n`` be the size of a set and let the smallest
shared token be a frequent one; then all shared tokens are. At most ``n / 4`` differences
lie in either set, each can part one pair of shared neighbours, and so some pair stands
undivided in both sets within their first ``2 n / 5 + 2`` tokens.

Copies and large groups are never expanded into all their pairs. Each document is first
compared with the first document at its meeting points; afterwards only documents that
met the same first document and are still in different components are compared, in
blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.components import connected_components
from pricelens.llm.words import Words, mix, split_words, window_hashes, windows_inside
from pricelens.session import new_work_dir

#: A shingle in at least this many documents belongs to the frequent class.
FREQUENT_DOCUMENTS = 20
#: Most frequent shingles sent to all workers (8 MB). The class only steers which tokens
#: are indexed; shingles beyond the list count as rare and results stay the same.
FREQUENT_LISTED = 1 << 20
#: Tokens are 48 bits wide in the index; full hashes decide about a pair.
_INDEX_BITS = np.uint64(16)
#: Documents compared with each other by one task at a time.
BLOCK_DOCUMENTS = 128


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(doc, hash)`` of the documents' distinct shingles, ordered by document and hash.

    Documents of fewer than ``size`` words have their whole sequence as one shingle.
    """
    inside = np.flatnonzero(windows_inside(words.first, size))
    hashes, docs = [window_hashes(words.hashes, size)[inside]], [words.doc_of_word[inside]]
    lengths = np.diff(words.first)
    for short in range(1, size):
        of = np.flatnonzero(lengths == short)
        if len(of):
            hashes.append(mix(window_hashes(words.hashes, short)[words.first[of]] + np.uint64(short)))
            docs.append(of)
    tokens, doc = np.concatenate(hashes), np.concatenate(docs)
    order = np.argsort(tokens)
    order = order[np.argsort(doc[order], kind="stable")]
    tokens, doc = tokens[order], doc[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (doc[1:] != doc[:-1])
    return doc[new], tokens[new]


def _keys(batch: pa.RecordBatch, words: Words, docs: np.ndarray) -> pa.Array:
    return batch.column(0).slice(words.rows.start, len(words.first) - 1).take(pa.array(docs))


def _profiles(size: int):
    """``doc_id, n_shingles, set_low, set_high, counts``: two checksums of the set, tokens per part of the hash range."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(1), fold_case=True):
                count = len(words.first) - 1
                doc, tokens = shingle_sets(words, size)
                sizes = np.bincount(doc, minlength=count)
                low, high = np.zeros(count, np.uint64), np.zeros(count, np.uint64)
                np.add.at(low, doc, tokens)
                np.add.at(high, doc, mix(tokens ^ np.uint64(0x5DEECE66D)))
                bits = np.ceil(np.log2(np.maximum(sizes, 2))).astype(np.int64) - 1
                bounds = np.concatenate([[0], np.cumsum(1 << bits)])
                part = bounds[doc] + np.where(bits[doc] > 0, tokens >> (64 - np.maximum(bits[doc], 1)).astype(np.uint64), 0).astype(np.int64)
                parts = np.minimum(np.bincount(part, minlength=bounds[-1]), 255).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(words.rows.start, count),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(low.view(np.int64)),
                        pa.array(high.view(np.int64)),
                        pa.array([parts[s:e].tobytes() for s, e in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "set_low", "set_high", "counts"],
                )

    return profile


def _prefix_tokens(size: int):
    """The smallest fifth of every set, for counting how frequent its tokens are."""

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(1), fold_case=True):
                doc, hashes = shingle_sets(words, size)
                sizes = np.bincount(doc, minlength=len(words.first) - 1)
                place = np.arange(len(doc)) - (np.cumsum(sizes) - sizes)[doc]
                kept = hashes[place <= sizes[doc] // 5] >> _INDEX_BITS
                yield pa.RecordBatch.from_arrays([pa.array(kept.astype(np.int64))], ["token"])

    return tokens


def _signatures(size: int, frequent: np.ndarray):
    """``signature, doc_id, n``: where documents can meet, by the rule in this module's text."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(1), fold_case=True):
                doc, hashes = shingle_sets(words, size)
                tokens = hashes >> _INDEX_BITS
                if len(frequent):
                    often = frequent[np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)] == tokens
                else:
                    often = np.zeros(len(tokens), dtype=bool)
                order = np.argsort(2 * doc + often, kind="stable")
                tokens, often = tokens[order], often[order]
                sizes = np.bincount(doc, minlength=len(words.first) - 1)
                ends = np.cumsum(sizes)
                place, count = np.arange(len(doc)) - (ends - sizes)[doc], sizes[doc]
                single = (place <= count // 5) & ~often
                reaches = np.zeros(len(sizes), dtype=bool)
                reaches[doc[(place <= count // 5) & often]] = True
                pair = reaches[doc] & often & (place <= 2 * count // 5) & (place + 1 < count)
                first = np.flatnonzero(pair)
                joined = mix(tokens[first] + mix(tokens[np.minimum(first + 1, len(tokens) - 1)])) >> _INDEX_BITS
                at = np.concatenate([np.flatnonzero(single), first])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([tokens[single], joined]).astype(np.int64)),
                        _keys(batch, words, doc[at]),
                        pa.array(count[at].astype(np.int64)),
                    ],
                    ["signature", "doc_id", "n"],
                )

    return index


def _may_link(percent: int):
    """Pairs whose tokens per part of the hash range leave room for the needed overlap."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            sides = (batch.column(k).to_pylist() for k in (2, 3, 4, 5))
            for n_a, n_b, a, b in zip(*sides, strict=True):
                x, y = np.frombuffer(a, np.uint8).astype(np.int64), np.frombuffer(b, np.uint8).astype(np.int64)
                full = bool((x == 255).any() or (y == 255).any())
                if len(x) > len(y):
                    x = x.reshape(len(y), -1).sum(axis=1)
                elif len(y) > len(x):
                    y = y.reshape(len(x), -1).sum(axis=1)
                most = int(np.minimum(x, y).sum())
                kept.append(full or 100 * most >= percent * (n_a + n_b - most))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return check


def _pairs_of_blocks(percent: int):
    """Pairs from two blocks that are in different components and may link, by the same bound."""

    def side(members: pa.StructArray) -> tuple[np.ndarray, ...]:
        ids, sizes, groups = (members.field(k).to_numpy() for k in range(3))
        counts = np.frombuffer(b"".join(members.field(3).to_pylist()), np.uint8).reshape(len(members), -1)
        return ids, sizes, groups, counts.astype(np.uint16), (counts == 255).any(axis=1)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                a, n_a, group_a, x, full_a = side(batch.column(0)[row].values)
                b, n_b, group_b, y, full_b = side(batch.column(1)[row].values)
                y = y.reshape(len(y), x.shape[1], -1).sum(axis=2, dtype=np.uint16)
                for k in range(len(a)):
                    near = (group_b != group_a[k]) & (100 * np.minimum(n_b, n_a[k]) >= percent * np.maximum(n_b, n_a[k]))
                    at = np.flatnonzero(near)
                    most = np.minimum(y[at], x[k]).sum(axis=1, dtype=np.int64)
                    at = at[full_a[k] | full_b[at] | (100 * most >= percent * (n_a[k] + n_b[at] - most))]
                    if len(at):
                        columns = [pa.array(np.maximum(b[at], a[k])), pa.array(np.minimum(b[at], a[k]))]
                        yield pa.RecordBatch.from_arrays(columns, ["a", "b"])

    return pairs


def _linked(size: int, percent: int):
    """Pairs whose whole shingle sets are alike enough, from both texts."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.concat_arrays([batch.column(2), batch.column(3)])
            sets = {}
            kept = np.zeros(batch.num_rows, dtype=bool)
            for words in split_words(texts, fold_case=True):
                doc, tokens = shingle_sets(words, size)
                bounds = np.searchsorted(doc, np.arange(len(words.first)))
                for k in range(len(words.first) - 1):
                    row, mine = words.rows.start + k, tokens[bounds[k]: bounds[k + 1]]
                    if row < batch.num_rows:
                        sets[row] = mine
                        continue
                    other = sets.pop(row - batch.num_rows)
                    shared = len(np.intersect1d(mine, other, assume_unique=True))
                    kept[row - batch.num_rows] = 100 * shared >= percent * (len(mine) + len(other) - shared)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(kept))

    return compare


def similar_groups(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """Link documents whose shingle sets are ``percent`` alike and number their groups.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Letters A-Z are
    compared without case. One row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` reachable by links. Null and blank texts
    have no shingles and link with nothing. Rows that share a ``doc_id`` are one node with
    the links of all its texts; a row without ``doc_id`` links with nothing and has a null
    ``component_id``. ``percent`` must be at least 80. The session needs a checkpoint folder.
    """
    if percent < 80:
        raise ValueError("the index finds all links from 80 percent on")
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "similar-texts")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    fields = "doc_id long, n_shingles long, set_low long, set_high long, counts binary"
    profiles = stored(texts.mapInArrow(_profiles(size), fields), "profiles")
    known = profiles.where("doc_id is not null and n_shingles > 0")
    same = ["n_shingles", "set_low", "set_high"]
    originals = known.groupBy(*same).agg(F.min("doc_id").alias("original"))
    copies = stored(known.select("doc_id", *same).join(originals, same).select("doc_id", "original").distinct(), "copies")
    single = known.join(copies.where("doc_id = original").select("doc_id").distinct(), "doc_id", "left_semi")

    named = texts.where("doc_id is not null")
    often = named.mapInArrow(_prefix_tokens(size), "token long").groupBy("token").count().where(F.col("count") >= FREQUENT_DOCUMENTS)
    listed = often.orderBy(F.desc("count"), "token").limit(FREQUENT_LISTED).select("token").toArrow()
    frequent = np.sort(listed["token"].to_numpy().astype(np.uint64))
    order = Window.partitionBy("signature").orderBy("doc_id")
    meetings = stored(
        named.mapInArrow(_signatures(size, frequent), "signature long, doc_id long, n long")
        .select("*", F.first("doc_id").over(order).alias("first"), F.first("n").over(order).alias("first_n"))
        .where("doc_id <> first"),
        "meetings",
    )

    def links(pairs: DataFrame, name: str) -> DataFrame:
        side = lambda s: single.select(F.col("doc_id").alias(s), F.col("n_shingles").alias(f"n_{s}"), F.col("counts").alias(f"counts_{s}"))
        possible = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "n_a", "n_b", "counts_a", "counts_b")
        possible = stored(possible.mapInArrow(_may_link(percent), "a long, b long"), f"{name}-possible")
        wanted = stored(possible.select("a").union(possible.select("b")).distinct().toDF("doc_id"), f"{name}-wanted")
        needed = named.join(wanted, "doc_id")
        both = possible.join(needed.toDF("a", "text_a"), "a").join(needed.toDF("b", "text_b"), "b")
        return stored(both.select("a", "b", "text_a", "text_b").mapInArrow(_linked(size, percent), "a long, b long"), name)

    near = f"100 * least(n, first_n) >= {percent} * greatest(n, first_n)"
    of = lambda s: copies.select(F.col("doc_id").alias(s), F.col("original").alias(f"{s}_original"))
    first_pairs = (
        meetings.where(near).select("doc_id", "first").distinct()
        .join(of("doc_id"), "doc_id").join(of("first"), "first")
        .select(F.greatest("doc_id_original", "first_original").alias("a"), F.least("doc_id_original", "first_original").alias("b"))
        .where("a <> b").distinct()
    )
    found = links(first_pairs, "first-links")
    groups = connected_components(found)

    grouped = (
        single.select("doc_id").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", F.coalesce("component", "doc_id").alias("component"))
    )
    # Documents that share a signature also share the first document that has it, so the
    # pairs still to be compared lie among those that met the same first document.
    members = (
        meetings.select("first", "doc_id").distinct()
        .join(single.select("doc_id", "n_shingles", "counts"), "doc_id").join(grouped, "doc_id")
    )
    mixed = members.groupBy("first").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    by_size = Window.partitionBy("first", "parts").orderBy("n_shingles", "doc_id")
    blocks = stored(
        members.join(mixed.select("first"), "first", "left_semi")
        .withColumn("parts", F.octet_length("counts"))
        .withColumn("block", F.floor((F.row_number().over(by_size) - 1) / BLOCK_DOCUMENTS))
        .groupBy("first", "parts", "block")
        .agg(
            F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"),
            F.collect_list(F.struct("doc_id", "n_shingles", "component", "counts")).alias("members"),
        ),
        "blocks",
    )
    others = blocks.select("first", *(F.col(c).alias(f"other_{c}") for c in ("parts", "block", "least", "most", "members")))
    ordered = "(parts < other_parts or parts = other_parts and block <= other_block)"
    late_pairs = (
        blocks.join(others, "first")
        .where(f"{ordered} and 100 * most >= {percent} * other_least and 100 * other_most >= {percent} * least")
        .select("members", "other_members")
        .mapInArrow(_pairs_of_blocks(percent), "a long, b long")
        .distinct()
    )
    # Copies follow their original, so only originals are linked. A doc_id with several
    # texts belongs to several sets of copies and joins them.
    owners = copies.groupBy("doc_id").agg(F.min("original").alias("original"), F.count("original").alias("sets"))
    several = copies.join(owners.where("sets > 1").select("doc_id"), "doc_id", "left_semi")
    found = groups.toDF("a", "b").union(links(late_pairs, "late-links")).union(several.toDF("a", "b"))
    groups = connected_components(found).withColumnRenamed("node", "original")
    owners = owners.join(groups, "original", "left").select("doc_id", F.coalesce("component", "original").alias("component"))
    return (
        profiles.select("doc_id", "n_shingles").join(owners, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def keep_one_per_group(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the smallest ``doc_id`` stays.

    Rows that share a ``doc_id`` stay or go together; rows without one stay.
    """
    dropped = similar_groups(docs, percent, size).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*(docs[c] for c in docs.columns))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicates among all of ``documents``: five-word shingles, 80 % alike."""
    return similar_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
