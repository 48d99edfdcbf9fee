"""Fingerprints against exact similarities of small made-up texts."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

from pricelens.llm.fingerprints import edited_likeness
from tests.llm.odd_rows import SCHEMA, documents, sample_texts


def similarity(a: str, b: str) -> float:
    x, y = (Counter(re.findall(r"[^\x20\x09-\x0D]+", t.lower())) for t in (a, b))
    return sum((x & y).values()) / sum((x | y).values()) if x or y else 1.0


def test_matches_exact_similarity(spark):
    texts = {k: t or "" for k, t in sample_texts().items()}
    rows = {r.doc_id: r for r in edited_likeness(documents(spark, texts)).collect()}
    order, errors = sorted(texts), []
    assert sorted(rows) == order
    for k, following in zip(order, order[1:] + order[:1], strict=True):
        text, half = texts[k], len(texts[k]) // 2
        edited = text[: len(text) - half] + texts[following][:half]
        assert (rows[k].n_chars, rows[k].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        errors += [rows[k].near_edited - similarity(text, edited), rows[k].near_next - similarity(text, texts[following])]
    assert abs(sum(errors)) / len(errors) < 0.02 and max(map(abs, errors)) < 0.3
    assert rows[1].fingerprint == rows[3].fingerprint != rows[0].fingerprint


def test_odd_rows(spark):
    rows = edited_likeness(documents(spark, [(None, "a b"), (4, "a b"), (4, "a b"), (4, "c"), (9, None)])).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in rows) == [(0, 3), (4, 1), (4, 3), (4, 3), (9, 0)]
    assert len({r.fingerprint for r in rows if r.n_chars == 3}) == 1
    assert edited_likeness(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_texts_without_a_common_word_are_unlike(spark):
    texts = {k: " ".join(f"{k}-{n}" for n in range(20_000)) for k in range(2)}
    assert all(r.near_next < 0.1 for r in edited_likeness(documents(spark, texts)).collect())
