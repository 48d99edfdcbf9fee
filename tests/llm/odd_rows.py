"""Small document tables made up for the tests, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hash long, first string"


def documents(spark: SparkSession, texts: dict[int | None, str | None] | list[tuple]) -> DataFrame:
    """A documents table of the texts, with extra columns whose names operators use inside."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(k, t, "en", "made-up", len(t or ""), 1, None) for k, t in pairs], SCHEMA)


def sample_texts(seed: int = 3) -> dict[int, str | None]:
    """Made-up texts: unrelated ones, copies, near copies, shared passages, blanks, nulls and a very long one."""
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(400)] + ["łódź", "Ünï", "😀", "a-b", "x,"]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage, base = text(45), text(120)
    out: dict[int, str | None] = {k: text(rng.randrange(1, 150)) for k in range(0, 60, 2)}
    out |= {1: base, 3: base, 5: base.replace("w1", "w2", 1), 7: f"{text(30)} {passage}\n{text(12)}", 9: f"{passage} {passage}"}
    out |= {11: None, 13: "", 15: " \n\t ", 17: "same " * 70, 19: "one", 21: text(20), 23: text(30_000), 25: f"{text(3)} {passage}"}
    return out
