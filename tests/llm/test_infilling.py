"""Fill-in-the-middle texts against a plain rebuilding of every row."""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricelens.llm.infilling import fill_in_middle, original_text, split_units
from tests.llm.odd_rows import documents, sample_texts


def _expected(doc_id: int | None, text: str | None) -> tuple:
    """The same rule, one row at a time."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    n = len(text)
    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return doc_id, n, "plain", None, None, text, text
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if h4 % 100 < 20:
        return doc_id, n, "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}", text
    return doc_id, n, "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}", text


def test_matches_row_by_row_rule(spark):
    rows = list(sample_texts().items())
    rows += [(200 + k, t) for k, t in enumerate(["a", "<P>", "x<S>y", "<M", "<<P<S<M", "P>S>M>", "é\u0000é😀" * 9, "ab\n" * 50])]
    rows += [(None, "no id"), (None, None), (-5, "below zero"), (2, "a repeated id"), (2, "a repeated id")]
    rows += [(k, f"text {k} <S" + "é" * (k % 7)) for k in range(300, 600)]
    made = fill_in_middle(documents(spark, rows)).withColumn("restored", original_text(F.col("output"), F.col("form")))
    order = lambda r: (r[0] is not None, r[0] or 0, r[5])
    assert sorted(map(tuple, made.collect()), key=order) == sorted((_expected(*r) for r in rows), key=order)
    assert {r.form for r in made.select("form").distinct().collect()} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert fill_in_middle(documents(spark, [])).collect() == []


@pytest.mark.parametrize("unit", ["word", "line"])
def test_words_and_lines_stay_whole(spark, unit):
    rows = [(k, t) for k, t in enumerate(["one  two\nthree ", "\n\n", " a", "é ü\r\nß", "x", *(f"w{k} v{k}\nu{k}" for k in range(80))])]
    made = fill_in_middle(documents(spark, rows), unit=unit, moved=100).withColumn("restored", original_text(F.col("output"), F.col("form")))
    assert {(r.doc_id, r.restored) for r in made.collect()} == set(rows)
    ends = {r.doc_id: r.prefix_chars for r in made.collect() if r.form != "plain"}
    whole = dict(rows)
    for doc_id, end in ends.items():
        text = whole[doc_id]
        assert end in (0, len(text)) or (text[end - 1] == "\n" if unit == "line" else not text[end - 1].isspace() and text[end].isspace())


def test_units_join_to_the_text():
    texts = pa.array(["a b\nc ", "", "é", " \n "], pa.large_string())
    assert split_units(texts, "character").to_pylist() == [list("a b\nc "), [], ["é"], [" ", "\n", " "]]
    assert split_units(texts, "word").to_pylist() == [["a", " b", "\nc", " "], [], ["é"], [" \n "]]
    assert split_units(texts.slice(0, 2), "line").to_pylist() == [["a b\n", "c "], []]
