"""Personal data: patterns against plain regular expressions, and what the tagger adds. All data here is made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from pricelens.llm import personal_data
from pricelens.llm.personal_data import (
    KINDS,
    find_personal_data,
    find_spans,
    mask_personal_data,
    pattern_spans,
    personal_data_report,
    train_tagger,
)
from tests.llm.odd_rows import SCHEMA, documents, sample_texts

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            double = sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(reversed(digits)))
            good = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                "card": 12 <= len(digits) <= 19 and double % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append((m.start(), KINDS.index(kind), m.end()))
    return sorted(out)


def test_patterns_match_plain_expressions():
    rng = random.Random(5)
    pieces = ["@", ".", "a", "b-c", "1", "22", "255.1.2.3", "4111111111111111", "+1 (212) 555-0100", " ", "x@y.zz", "..", "+", "-", "é", "\n", "0256"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randrange(1, 14)))
        assert pattern_spans(text) == plain_spans(text), text
    assert pattern_spans("a" * 300_000 + "1" * 300_000 + "@") == []


def labelled(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randrange(2, 9)))
    make = [
        lambda: f"{word()}.{digits(2)}@{word()}.example.com", lambda: f"10.{rng.randrange(256)}.{rng.randrange(256)}.7",
        lambda: f"+1 ({digits(3)}) 555-{digits(4)}", lambda: f"nr {digits(3)}",
    ]
    return [" ".join([word() for _ in range(8)] + [rng.choice(make)()] + [word() for _ in range(8)]) for _ in range(count)]


def test_tagger_finds_unknown_forms_and_leaves_other_texts_alone():
    tagger = train_tagger([(t, pattern_spans(t)) for t in labelled(1, 500)])
    texts = [t.replace("@", " @ ").replace("+1 ", "1 ") for t in labelled(2, 200)]
    wanted = [" @ " in t or "555-" in t for t in texts]
    found = [any(not p for *_, p in spans) for spans in find_spans(texts, tagger)]
    assert sum(f for f, w in zip(found, wanted, strict=True) if w) > 0.8 * sum(wanted)
    assert sum(f for f, w in zip(found, wanted, strict=True) if not w) <= 0.05 * len(texts)


def test_odd_rows(spark):
    docs = documents(spark, list(sample_texts().items()) + [(None, "x@y.zz"), (90, "x@y.zz"), (90, "x@y.zz")])
    rows = find_personal_data(docs, None).collect()
    assert len(rows) == docs.count() and sum(len(r.found) for r in rows) == 3
    masked = mask_personal_data(docs, None).collect()
    assert [r.text for r in masked] == [r.text and r.text.replace("x@y.zz", "<email>") for r in docs.collect()]
    assert find_personal_data(spark.createDataFrame([], SCHEMA), None).count() == 0


def test_report_counts_every_document(spark, data_root):
    rows = personal_data_report(spark, f"{data_root}/sf0.001").collect()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    assert len(rows) == len(texts)
    for row in rows:
        spans = plain_spans(texts[row.doc_id])
        listed = ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(k == n for _, k, _ in spans) for n in range(4)]


def test_numbers_of_thousands_of_digits():
    assert pattern_spans("0" * 5000 + ".1.1.1") == [(0, 1, 5006)]
    assert pattern_spans("1" * 5000 + ".1.1.1 ") == []


def test_spans_come_out_as_if_every_window_were_decoded(monkeypatch):
    tagger = train_tagger([(t, pattern_spans(t)) for t in labelled(1, 300)])
    rng = random.Random(9)
    texts = [" ".join(rng.choices(["plain", "words", "a.b", "x @ y.org", "10.1.2", "212 555 0100", "long" * 40], k=60)) for _ in range(40)]
    texts += ["name" * 60 + " @ " + "host" * 50 + ".example.org", "", "no signs here " * 50]
    near = find_spans(texts, tagger)
    monkeypatch.setattr(personal_data, "_telling_cores", lambda codes: np.arange(-(-len(codes) // personal_data.CORE)))
    assert find_spans(["", *texts, "one 1"], tagger)[1:-1] == find_spans(texts, tagger)
    # Texts without any digit or at sign are not tagged at all, as no span can be plausible there.
    assert near == find_spans(texts, tagger)
