"""Removal of repeated passages, against a brute-force version."""

from __future__ import annotations

import re

import pytest

from pricelens.llm.substrings import remove_repeated_passages
from tests.llm.odd_rows import SCHEMA, documents, sample_texts


def brute_force(texts: dict[int, str | None], window: int) -> dict[int, tuple[int, int, str]]:
    seen, out = set(), {}
    for key in sorted(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[key] or "")
        gone = set()
        for start in range(len(words) - window + 1):
            piece = tuple(words[start: start + window])
            if piece in seen:
                gone.update(range(start, start + window))
            seen.add(piece)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        out[key] = (len(words), len(gone), kept)
    return out


@pytest.mark.parametrize("window", [4, 20])
def test_matches_brute_force(spark, window):
    texts = sample_texts()
    rows = remove_repeated_passages(documents(spark, texts).repartition(3), window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows} == brute_force(texts, window)
    assert all(sum(i.end - i.begin for i in r.removed) == r.n_removed for r in rows)


def test_stored_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    rows = remove_repeated_passages(docs).collect()
    expected = brute_force({r.doc_id: r.text for r in docs.collect()}, 20)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows} == expected


def test_repeated_and_missing_keys(spark):
    text = " ".join(f"w{k}" for k in range(25))
    rows = remove_repeated_passages(documents(spark, [(1, text), (1, text), (2, text), (None, text), (None, None)])).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in rows) == [(0, 0, 0), (0, 25, 0), (1, 25, 0), (1, 25, 0), (2, 25, 25)]


def test_passage_in_most_documents(spark):
    passage = " ".join(f"p{k}" for k in range(20))
    texts = {k: f"{k} {passage} {-k}" if k % 3 else passage for k in range(1, 4000)}
    rows = remove_repeated_passages(documents(spark, texts).repartition(5)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows} == brute_force(texts, 20)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
