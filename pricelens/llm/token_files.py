"""Token ids of a corpus in compressed, indexed files.

Ids are stored in blocks by patched frame of reference: a block keeps its smallest id,
packs the distances from it at a width that covers most of them, and lists the few that
need more bits as exceptions. Every segment begins with the starts of its blocks, so a
reader can go straight to one. Segments are rows of a Parquet table, which gives them
checksums, atomic commits and any file system that Spark can reach.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.tokens import BatchEncoder, tokenizer_json
from pricelens.session import new_work_dir

BLOCK_IDS = 256
#: Share of a block's ids that its packed width must cover; the others become exceptions.
COVERED = 0.9
#: Ids per segment; a longer document has a segment of its own.
SEGMENT_IDS = 1 << 20
SEGMENT_FIELDS = "part int, ids_before long, doc_ids array<long>, doc_sizes array<long>, data binary"


def _widths(values: np.ndarray) -> np.ndarray:
    return np.where(values > 0, np.floor(np.log2(np.maximum(values, 1))).astype(np.int64) + 1, 0)


def encode_blocks(ids: np.ndarray) -> bytes:
    """Ids (unsigned 32-bit) as a header, the block index, packed blocks and exceptions."""
    count, blocks = len(ids), -(-len(ids) // BLOCK_IDS)
    if not count:
        return struct.pack("<QI", 0, 0)
    grid = np.full(blocks * BLOCK_IDS, ids[-1], dtype=np.int64)
    grid[:count] = ids
    grid = grid.reshape(blocks, BLOCK_IDS)
    lowest = grid.min(axis=1)
    above = (grid - lowest[:, None]).astype("<u4")
    rank = int(np.ceil(COVERED * BLOCK_IDS)) - 1
    widths = _widths(np.partition(above, rank, axis=1)[:, rank]).astype(np.uint8)
    sizes = widths.astype(np.int64) * (BLOCK_IDS // 8)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    packed = np.zeros(int(starts[-1]), dtype=np.uint8)
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        bits = np.unpackbits(above[rows].view(np.uint8).reshape(len(rows), BLOCK_IDS, 4), axis=2, bitorder="little", count=width)
        at = starts[rows][:, None] + np.arange(width * BLOCK_IDS // 8)
        packed[at] = np.packbits(bits.reshape(len(rows), -1), axis=1, bitorder="little")
    block, place = np.nonzero(above.astype(np.int64) >> widths[:, None])
    exceptions = np.concatenate([[0], np.cumsum(np.bincount(block, minlength=blocks))])
    return b"".join([
        struct.pack("<QI", count, blocks),
        lowest.astype("<u4").tobytes(),
        widths.tobytes(),
        starts.astype("<u4").tobytes(),
        exceptions.astype("<u4").tobytes(),
        packed.tobytes(),
        place.astype(np.uint8).tobytes(),
        above[block, place].tobytes(),
    ])


def decode_blocks(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of blocks ``first`` up to ``last`` (exclusive; all by default)."""
    count, blocks = struct.unpack_from("<QI", data)
    if not count:
        return np.zeros(0, dtype="<u4")
    last = blocks if last is None else min(last, blocks)
    at = 12
    lowest = np.frombuffer(data, "<u4", blocks, at)
    at += 4 * blocks
    widths = np.frombuffer(data, np.uint8, blocks, at)
    at += blocks
    starts = np.frombuffer(data, "<u4", blocks + 1, at).astype(np.int64)
    at += 4 * blocks + 4
    exceptions = np.frombuffer(data, "<u4", blocks + 1, at).astype(np.int64)
    at += 4 * blocks + 4
    packed = np.frombuffer(data, np.uint8, int(starts[-1]), at)
    at += int(starts[-1])
    place = np.frombuffer(data, np.uint8, int(exceptions[-1]), at)
    values = np.frombuffer(data, "<u4", int(exceptions[-1]), at + int(exceptions[-1]))
    out = np.zeros((last - first, BLOCK_IDS), dtype="<u4")
    for width in np.unique(widths[first:last]).tolist():
        rows = np.flatnonzero(widths[first:last] == width)
        if width:
            span = starts[rows + first][:, None] + np.arange(width * BLOCK_IDS // 8)
            bits = np.unpackbits(packed[span], axis=1, bitorder="little").reshape(len(rows), BLOCK_IDS, width)
            whole = np.zeros((len(rows), BLOCK_IDS, 4), dtype=np.uint8)
            whole[:, :, : -(-width // 8)] = np.packbits(bits, axis=2, bitorder="little")
            out[rows] = whole.view("<u4")[:, :, 0]
    lo, hi = exceptions[first], exceptions[last]
    block = np.repeat(np.arange(last - first), np.diff(exceptions[first: last + 1]))
    out[block, place[lo:hi]] = values[lo:hi]
    out += lowest[first:last, None]
    return out.reshape(-1)[: count - first * BLOCK_IDS]


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str | None = None, end_id: int = 1) -> None:
    """Write the ids of ``docs`` (``doc_id``, ``text``) to ``path`` in ascending ``doc_id`` order.

    Every document ends with ``end_id``; null texts count as empty. Rows that share a
    ``doc_id`` follow each other; a null ``doc_id`` comes first. ``path`` must be new.
    """
    tokenizer = tokenizer_json(tokenizer_path)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = BatchEncoder(tokenizer), TaskContext.get().partitionId(), 0
        keys: list = []
        sizes: list[np.ndarray] = []
        held: list[np.ndarray] = []
        waiting = 0

        def segment() -> pa.RecordBatch:
            whole = np.concatenate(held)
            row = [[part], [before], [pa.concat_arrays(keys).to_pylist()], [np.concatenate(sizes)], [encode_blocks(whole)]]
            types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            names = ["part", "ids_before", "doc_ids", "doc_sizes", "data"]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types, strict=True)], names)

        for batch in batches:
            for rows, ids, bounds in encoder.encode(batch.column(1), end_id):
                keys.append(batch.column(0).slice(rows.start, rows.stop - rows.start))
                sizes.append(np.diff(bounds))
                held.append(ids)
                waiting += len(ids)
                if waiting >= SEGMENT_IDS:
                    yield segment()
                    before += waiting
                    keys, sizes, held, waiting = [], [], [], 0
        if keys:
            yield segment()

    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    ordered.mapInArrow(segments, SEGMENT_FIELDS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, keep_ids: bool = False) -> DataFrame:
    """Per document of ``path``: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``.

    ``keep_ids`` adds ``token_ids`` (little-endian unsigned 32-bit).
    """
    stored = spark.read.schema(SEGMENT_FIELDS).parquet(path)
    schema = "doc_id long, part int, place long, n_tokens long, ids_crc32 long" + (", token_ids binary" if keep_ids else "")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                raw = memoryview(decode_blocks(row["data"]).tobytes())
                sizes = np.array(row["doc_sizes"], dtype=np.int64)
                ends = np.cumsum(sizes)
                spans = list(zip((4 * (ends - sizes)).tolist(), (4 * ends).tolist(), strict=True))
                columns = [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(np.full(len(sizes), row["part"]), pa.int32()),
                    pa.array(ends - sizes + row["ids_before"]),
                    pa.array(sizes),
                    pa.array([zlib.crc32(raw[s:e]) for s, e in spans], pa.int64()),
                ]
                if keep_ids:
                    columns.append(pa.array([raw[s:e].tobytes() for s, e in spans], pa.binary()))
                names = [field.split()[0] for field in schema.split(", ")]
                yield pa.RecordBatch.from_arrays(columns, names)

    # One row per file, so the running sum and the broadcast are as small as the file list.
    totals = (
        stored.select("part", F.aggregate("doc_sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("ids"))
        .groupBy("part")
        .agg(F.sum("ids").alias("ids"))
    )
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = totals.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("first"))
    kept = ["n_tokens", "ids_crc32"] + (["token_ids"] if keep_ids else [])
    return (
        stored.mapInArrow(documents, schema)
        .join(F.broadcast(first), "part")
        .select("doc_id", (F.col("first") + F.col("place")).alias("start"), *kept)
    )


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All of ``documents`` written as token files and read back."""
    path = new_work_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
    return read_token_files(spark, path)
