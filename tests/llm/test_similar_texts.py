"""The similarity join and its groups, against comparing all pairs."""

from __future__ import annotations

import random
import re

from pricelens.llm import similar_texts
from pricelens.llm.components import connected_components
from pricelens.llm.similar_texts import similar_groups
from tests.llm.odd_rows import SCHEMA, documents, sample_texts


def shingles(text: str | None) -> set[tuple[str, ...]]:
    folded = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    return {tuple(words[k: k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets, group = {k: shingles(t) for k, t in texts.items()}, {k: k for k in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k]) for k in texts}


def result(frame) -> dict[int, tuple[int, int]]:
    return {r.doc_id: (r.n_shingles, r.component_id) for r in frame.collect()}


def near_copies(seed: int, groups: int = 12, size: int = 9) -> dict[int, str]:
    """Made-up groups of texts whose members differ in a few words, so that many pairs stand near the limit."""
    rng, out = random.Random(seed), {}
    shared = " ".join(f"licence{k}" for k in range(30))
    for _ in range(groups):
        base = [f"v{rng.randrange(10**6)}" for _ in range(rng.choice((4, 8, 30, 60, 120)))]
        for _ in range(size):
            words = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 20)):
                words[rng.randrange(len(words))] = f"X{rng.randrange(10**6)}"
            out[rng.randrange(10**9)] = " ".join(words) + (f"\n{shared}" if rng.random() < 0.4 else "")
    return out


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "FREQUENT_DOCUMENTS", 4)
    texts = sample_texts() | near_copies(1) | {2_000_000_001: "ONE", 2_000_000_002: "b c", 2_000_000_003: "B C"}
    assert result(similar_groups(documents(spark, texts))) == brute_force(texts)


def test_stored_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    assert result(similar_groups(docs)) == brute_force({r.doc_id: r.text for r in docs.collect()})


def test_repeated_and_missing_keys(spark):
    rows = similar_groups(documents(spark, [(4, "a b c"), (4, "d e f"), (7, "d e f"), (9, "a b c"), (None, "a b c"), (5, None)])).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in rows if r.doc_id) == [(4, 4), (4, 4), (5, 5), (7, 4), (9, 4)]
    assert [r.component_id for r in rows if r.doc_id is None] == [None]


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 200).selectExpr("id * 7 % 1009 as a", "(id + 1) * 7 % 1009 as b")
    rows = connected_components(links).collect()
    assert len(rows) == 200 and len({r.component for r in rows}) == 1 and rows[0].component == min(r.node for r in rows)
