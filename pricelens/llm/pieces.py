"""Encoding texts into the pieces of a SentencePiece vocabulary, and back.

A text is cut before each gap of spaces (written as the mark U+2581). The best pieces of a
marked word have the highest sum of scores. Distinct words are sorted, which lines them up
as a walk through their trie, depth first; a word keeps all forward scores of the prefix
that it shares with the word before it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARK = "▁"
_MARKED = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
REMEMBERED_WORDS = 1 << 19


@dataclass
class Vocabulary:
    """Scores and ids of the pieces; characters without a piece become one id per UTF-8 byte."""

    pieces: dict[str, tuple[float, int]]
    bytes_first: dict[int, int]
    texts: list[bytes]
    unknown: int

    def __post_init__(self) -> None:
        self.longest = max(map(len, self.pieces), default=1)
        self.no_piece = min((s for s, _ in self.pieces.values()), default=0.0) - 10


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """The vocabulary of a SentencePiece model; by default the one in the folder ``TOKENIZER_DIR``."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces, single, texts = {}, {}, []
    for k in range(model.get_piece_size()):
        piece = model.id_to_piece(k)
        if model.is_byte(k):
            single[int(piece[3:-1], 16)] = k
            texts.append(bytes([int(piece[3:-1], 16)]))
        elif model.is_control(k) or model.is_unknown(k) or model.is_unused(k):
            texts.append(b"")
        else:
            pieces[piece] = (model.get_score(k), k)
            texts.append(piece.replace(MARK, " ").encode())
    return Vocabulary(pieces, single, texts, model.unk_id())


def best_pieces(words: list[str], vocabulary: Vocabulary) -> Iterator[list[int]]:
    """Ids of each word; ``words`` must be sorted and distinct. Ties go to the longer last piece."""
    pieces, longest, no_piece = vocabulary.pieces, vocabulary.longest, vocabulary.no_piece
    best, origin, previous = [0.0], [0], ""
    for word in words:
        shared = len(os.path.commonprefix((previous, word)))
        del best[shared + 1:], origin[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            top, start = best[end - 1] + no_piece, end - 1
            for begin in range(max(0, end - longest), end):
                found = pieces.get(word[begin:end])
                if found and best[begin] + found[0] > top:
                    top, start = best[begin] + found[0], begin
            best.append(top)
            origin.append(start)
        ids: list[int] = []
        end = len(word)
        while end:
            part = word[origin[end]: end]
            found = pieces.get(part)
            if found:
                ids.append(found[1])
            else:
                ids += [vocabulary.bytes_first.get(b, vocabulary.unknown) for b in reversed(part.encode("utf-8", "replace"))]
            end = origin[end]
        previous = word
        yield ids[::-1]


def encode_pieces(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id`` and ``piece_ids`` of every row of ``docs`` (``doc_id``, ``text``).

    Null and empty texts have no pieces; repeated rows are encoded alike; other columns are
    ignored. A mark is put before the text, as its spaces are written too.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, bytes] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                cut = [_MARKED.findall(MARK + t.replace(" ", MARK)) if t else [] for t in part.column(1).to_pylist()]
                if len(known) > REMEMBERED_WORDS:
                    known = {}
                new = sorted({w for words in cut for w in words if w not in known})
                known.update(zip(new, (np.array(ids, np.int32).tobytes() for ids in best_pieces(new, vocabulary)), strict=True))
                rows = [b"".join(map(known.__getitem__, words)) for words in cut]
                bounds = np.concatenate([[0], np.cumsum([len(r) // 4 for r in rows])]).astype(np.int32)
                ids = pa.array(np.frombuffer(b"".join(rows), np.int32))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(bounds), ids)], ["doc_id", "piece_ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, piece_ids array<int>")


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with ``text``: the pieces joined, without the mark before the text. Null ids give an empty text."""
    letters = np.frombuffer(b"".join(vocabulary.texts), np.uint8)
    sizes = np.array([len(t) for t in vocabulary.texts], dtype=np.int64)
    starts = np.cumsum(sizes) - sizes

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                ids = part.column(1).flatten().to_numpy()
                ends = np.concatenate([[0], np.cumsum(sizes[ids])])
                raw = letters[np.repeat(starts[ids] - ends[:-1], sizes[ids]) + np.arange(ends[-1])].tobytes()
                counts = part.column(1).value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                bounds = ends[np.concatenate([[0], np.cumsum(counts)])].tolist()
                joined = [raw[s + 1: e].decode("utf-8", "replace") for s, e in zip(bounds, bounds[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(joined, pa.string())], ["doc_id", "piece_ids", "text"])

    return encoded.select("doc_id", "piece_ids").mapInArrow(decode, "doc_id long, piece_ids array<int>, text string")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of all of ``documents``, with a digest of the text decoded from them."""
    vocabulary = read_vocabulary()
    decoded = decode_pieces(encode_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"), vocabulary), vocabulary)
    return decoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
