"""Packed sequences and token files against encoding every text by itself."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricelens.llm.packing import pack_documents
from pricelens.llm.token_files import read_token_files, write_token_files
from pricelens.llm.tokens import tokenizer_json
from tests.llm.odd_rows import documents, sample_texts

ODD = ["it's it'S 'll ''s", "ÀÉ ſß Ŀ·L İi ŉ", "á é", "x1y22 3.14 <a&b>", "\x01 \x1c a\x00b", "naïve—dash…", "日本語 текст", "</w> w</w>"]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    texts = sample_texts() | {3000 + k: t for k, t in enumerate(ODD)}
    return [*texts.items(), (None, "no id"), (2, "a repeated id")]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(tokenizer_json())
    return lambda text, end: [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def _crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_pieces_hold_every_id_and_fill_sequences(spark, rows, encode):
    size = 256
    expected = []
    for doc_id, text in rows:
        ids = encode(text, 0)
        expected += [(doc_id, k // size, k, len(ids[k : k + size]), _crc(ids[k : k + size])) for k in range(0, len(ids), size)]
    packed = pack_documents(documents(spark, rows).repartition(5), max_tokens=size).collect()
    key = lambda r: (r[0] is not None, *map(int, (r[0] or 0, *r[1:])))
    assert sorted((tuple(r)[:5] for r in packed), key=key) == sorted(expected, key=key)
    sequences: dict = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        ends = [offset + length for offset, length in sorted(pieces)]
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= size
    assert len(sequences) <= -(-sum(r.length for r in packed) // size) + 1


def test_token_files_return_every_id(spark, rows, encode, tmp_path):
    write_token_files(documents(spark, rows), f"{tmp_path}/ids")
    found = read_token_files(spark, f"{tmp_path}/ids", keep_ids=True).orderBy("start").collect()
    ids = {doc_id: encode(text, 1) for doc_id, text in rows if doc_id != 2}
    repeated = sorted(encode(text, 1) for doc_id, text in rows if doc_id == 2)
    assert [r.doc_id for r in found] == sorted((doc_id for doc_id, _ in rows), key=lambda k: (k is not None, k or 0))
    start = 0
    for r in found:
        got = np.frombuffer(r.token_ids, "<u4").tolist()
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(got), _crc(got))
        assert got == ids[r.doc_id] if r.doc_id != 2 else got in repeated
        start += len(got)


def test_empty_tables(spark, tmp_path):
    assert pack_documents(documents(spark, [])).collect() == []
    write_token_files(documents(spark, []), f"{tmp_path}/ids")
    assert read_token_files(spark, f"{tmp_path}/ids").collect() == []
