"""Packing of tokenised documents into training sequences of fixed size.

Sum-of-squares packing: each piece goes where the squared numbers of open sequences
per remaining gap become smallest, which keeps gaps of every size available for the
pieces still to come.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.tokens import BatchEncoder, tokenizer_json
from pricelens.session import new_work_dir

#: Partitions whose unfilled sequences are packed again by one task.
PACKED_AGAIN = 256
PIECE_FIELDS = "doc_id long, piece int, start long, length long, ids_crc32 long"


class SquaresPacker:
    """Places lengths, one at a time, into sequences of ``capacity``.

    Lengths should come in falling order; ``total`` is the sum of all that will come.
    While the rest fits into what is open, no new sequence is begun unless a piece
    fits nowhere. Memory follows the open sequences, not the pieces.
    """

    def __init__(self, capacity: int, total: int) -> None:
        self.capacity, self.to_come, self.free, self.begun = capacity, total, 0, 0
        self.open_counts = np.zeros(capacity + 1, dtype=np.int64)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset in it that the next piece gets."""
        counts = self.open_counts
        change = np.where(counts[length:] > 0, counts[: self.capacity + 1 - length] - counts[length:] + 1.0, np.inf)
        if counts[length]:
            change[0] = 0.5 - counts[length]
        best = int(change.argmin())
        fits = change[best] < np.inf
        if fits and (self.to_come <= self.free or change[best] <= counts[self.capacity - length] + 0.5):
            gap = best + length
            sequence = self.open[gap].pop()
            counts[gap] -= 1
            self.free -= length
        else:
            gap, sequence = self.capacity, self.begun
            self.begun += 1
            self.free += self.capacity - length
        self.to_come -= length
        if gap > length:
            self.open[gap - length].append(sequence)
            counts[gap - length] += 1
        return sequence, self.capacity - gap


def document_pieces(docs: DataFrame, tokenizer: str, max_tokens: int, end_id: int, keep_ids: bool = False) -> DataFrame:
    """Token counts and checksums of every document's pieces of at most ``max_tokens`` ids."""
    schema = PIECE_FIELDS + (", token_ids binary" if keep_ids else "")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BatchEncoder(tokenizer)
        for batch in batches:
            keys = batch.column(0)
            for rows, ids, bounds in encoder.encode(batch.column(1), end_id):
                sizes = np.diff(bounds)
                pieces = -(-sizes // max_tokens)
                row = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                begin = bounds[:-1][row] + piece * max_tokens
                end = np.minimum(begin + max_tokens, bounds[1:][row])
                raw = memoryview(ids.tobytes())
                spans = list(zip((4 * begin).tolist(), (4 * end).tolist(), strict=True))
                columns = [
                    keys.slice(rows.start, len(sizes)).take(pa.array(row)),
                    pa.array(piece, pa.int32()),
                    pa.array(piece * max_tokens, pa.int64()),
                    pa.array(end - begin, pa.int64()),
                    pa.array([zlib.crc32(raw[s:e]) for s, e in spans], pa.int64()),
                ]
                if keep_ids:
                    columns.append(pa.array([raw[s:e].tobytes() for s, e in spans], pa.binary()))
                names = [field.split()[0] for field in schema.split(", ")]
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_tokens: int = 2048,
    end_id: int = 0,
    keep_ids: bool = False,
) -> DataFrame:
    """Pack every document of ``docs`` (``doc_id``, ``text``) into sequences of ``max_tokens`` ids.

    A document is its ids and ``end_id``; a null or empty text is ``end_id`` alone. Only
    documents longer than a sequence are cut. One row per piece: ``doc_id``, ``piece``,
    ``start`` (ids of the document before it), ``length``, ``ids_crc32``, ``sequence_id``
    and ``offset``; ``keep_ids`` adds ``token_ids`` (little-endian unsigned 32-bit).
    Repeated or null ``doc_id`` values are packed row by row like any others, columns
    besides the two are ignored, and an empty table gives an empty result.

    Pieces are spread evenly over the shuffle partitions, each of which is packed on its own.
    Pieces of sequences that a partition could not fill are packed again, together with those
    of up to ``PACKED_AGAIN`` partitions, so that few sequences stay partly filled in all. With
    ``keep_ids`` that step is left out: it would write and read all ids once more to save at
    most one sequence a partition.
    """
    spark = docs.sparkSession
    pieces = document_pieces(docs, tokenizer_json(tokenizer_path), max_tokens, end_id, keep_ids)
    fields = PIECE_FIELDS + (", token_ids binary" if keep_ids else "")
    names = [field.split()[0] for field in fields.split(", ")]
    schema = f"{fields}, sequence_id long, offset long, filled boolean"

    def placed(rows: DataFrame, again: int) -> DataFrame:
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Numbers of sequences begin with the pass and the task that made them.
            number = (again << 62) + (TaskContext.get().partitionId() << 40)
            # Lengths are a few bytes a piece; they are needed whole for the sum and the order.
            held = [batch for batch in batches if batch.num_rows]
            if not held:
                return
            table = pa.Table.from_batches(held).combine_chunks()
            lengths = table["length"].to_numpy()
            order = np.lexsort((table["ids_crc32"].to_numpy(), table["piece"].to_numpy(), -lengths))
            packer = SquaresPacker(max_tokens, int(lengths.sum()))
            place = np.zeros((2, len(lengths)), dtype=np.int64)
            for row in order.tolist():
                place[:, row] = packer.place(int(lengths[row]))
            filled = ~np.isin(place[0], [sequence for gap in packer.open for sequence in gap])
            for name, column in (("sequence_id", place[0] + number), ("offset", place[1]), ("filled", filled)):
                table = table.append_column(name, pa.array(column))
            yield from table.to_batches(max_chunksize=10_000)

        return rows.select(*names).mapInArrow(place, schema)

    key = F.xxhash64("doc_id", "piece", "ids_crc32")
    if keep_ids:
        return placed(pieces.repartition(key), 0).drop("filled")
    folder = new_work_dir(spark, "packing")
    placed(pieces.repartition(key), 0).write.parquet(folder)
    first = spark.read.schema(schema).parquet(folder)
    tasks = first.where("not filled").agg(F.count_distinct(F.shiftright("sequence_id", 40))).first()[0]
    packed = first.where("filled")
    if tasks:
        packed = packed.unionByName(placed(first.where("not filled").repartition(-(-tasks // PACKED_AGAIN), key), 1))
    return packed.drop("filled")


def packed_documents(spark, tables_dir: str) -> DataFrame:
    """All of ``documents`` packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
