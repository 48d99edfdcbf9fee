"""Piece encoding: the library's own search as the standard, and round trips."""

from __future__ import annotations

import os

from sentencepiece import SentencePieceProcessor

from pricelens.llm.pieces import decode_pieces, encode_pieces, read_vocabulary
from tests.llm.odd_rows import SCHEMA, documents, sample_texts


def test_scores_are_never_below_the_merge_encoding(spark):
    vocabulary = read_vocabulary()
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    score = lambda ids: sum(model.get_score(i) for i in ids)
    for row in encode_pieces(documents(spark, sample_texts()), vocabulary).collect():
        text = sample_texts()[row.doc_id]
        if text and "\n" not in text and "\U0001F600" not in text:
            assert score(row.piece_ids) >= score(model.encode(text)) - 1e-6
            assert model.decode(row.piece_ids) == text


def test_round_trip(spark):
    texts = sample_texts() | {70: "  two  gaps ", 71: "▁", 72: "tab\tline\r\n\x00", 73: "\U0001F600中"}
    vocabulary = read_vocabulary()
    rows = decode_pieces(encode_pieces(documents(spark, texts), vocabulary), vocabulary).collect()
    assert {r.doc_id: r.text for r in rows} == {k: (t or "").replace("▁", " ") for k, t in texts.items()}
    assert encode_pieces(spark.createDataFrame([], SCHEMA), vocabulary).count() == 0
