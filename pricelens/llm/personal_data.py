"""Personal data in texts: fixed patterns, and a trained tagger for what they miss.

The patterns find e-mail and IP addresses, card and phone numbers. The tagger learns from
spans that the patterns mark in a bounded sample of documents and from the same spans
written differently (spaces around the at sign, no country prefix). It reads overlapping
windows; each character takes its tag from the window that has it nearest to the middle,
and neighbouring tags join to spans over the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.char_tagger import CharTagger, character_classes

KINDS = ("email", "ip", "card", "phone")
WINDOW, CORE = 64, 32
MARGIN = (WINDOW - CORE) // 2
#: Documents whose marked spans train the tagger.
TRAINING_DOCUMENTS = 2_000
#: Excerpts around a digit or an at sign taken from each of them.
TRAINING_EXCERPTS = 4

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behind only skips starts inside a run of digits, which fail or succeed with the run.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")
_TELLING = re.compile(r"[0-9@]")


def _at_most_255(digits: str) -> bool:
    value = digits.lstrip("0")  # int() refuses numbers of thousands of digits
    return len(value) < 4 and int(value or 0) <= 255


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of everything the patterns find, in order."""
    if not _TELLING.search(text):
        return []
    found = [(s, 0, e) for s, e in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(_at_most_255(p) for p in m[0].split("."))]
    for kind, pattern, least, most in ((2, _CARD, 12, 19), (3, _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = "".join(_DIGITS.findall(m[0]))
            if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def _telling_cores(codes: np.ndarray) -> np.ndarray:
    """Numbers of the ``CORE``-character stretches with a digit or an at sign, and of those beside them."""
    telling = np.flatnonzero((codes == 2) | (codes == 4)) // CORE
    cores = np.unique(np.concatenate([telling - 1, telling, telling + 1]))
    return cores[(cores >= 0) & (cores * CORE < len(codes))]


def _windows(codes: np.ndarray, cores: np.ndarray) -> np.ndarray:
    """The window around each of the ``cores``; space stands beyond the text."""
    padded = np.concatenate([np.full(MARGIN, 3), codes, np.full(WINDOW, 3)])
    return padded[cores[:, None] * CORE + np.arange(WINDOW)]


def _rewritten(text: str, spans: list[tuple[int, int, int]], rng: np.random.Generator) -> tuple[str, list[tuple[int, int, int]]]:
    """The text with about half of its spans in a form that the patterns do not know."""
    parts, out, at, size = [], [], 0, 0
    for start, kind, end in spans:
        if start < at:
            continue
        span = text[start:end]
        if rng.random() < 0.5:
            span = {0: span.replace("@", " @ "), 3: span.lstrip("+")}.get(kind, span)
        parts += [text[at:start], span]
        size += start - at
        out.append((size, kind, size + len(span)))
        size, at = size + len(span), end
    return "".join([*parts, text[at:]]), out


def train_tagger(examples: list[tuple[str, list[tuple[int, int, int]]]]) -> CharTagger | None:
    """A tagger for labelled texts; none if they hold no span. Tag 0 is outside, then begin and inside per kind."""
    codes, tags, rng = [], [], np.random.default_rng(11)
    for text, spans in examples:
        for body, marked in ((text, spans), _rewritten(text, spans, rng)):
            of = np.zeros(len(body) + 2 * WINDOW, dtype=np.int64)
            for start, kind, end in reversed(marked):
                of[MARGIN + start: MARGIN + end] = 2 + 2 * kind
                of[MARGIN + start] = 1 + 2 * kind
            classes = character_classes(body)
            cores = _telling_cores(classes)
            codes.append(_windows(classes, cores))
            tags.append(of[cores[:, None] * CORE + np.arange(WINDOW)])
    if not codes or not sum(t.any() for t in tags):
        return None
    tagger = CharTagger(1 + 2 * len(KINDS))
    tagger.train(np.concatenate(codes), np.concatenate(tags))
    return tagger


def _plausible(kind: int, span: str) -> bool:
    """Whether a span can be of its kind; none can without a digit or an at sign."""
    digits = len(_DIGITS.findall(span))
    if kind == 0:
        return "@" in span[1:-1] and "." in span.partition("@")[2].strip(" .")
    return span.count(".") == 3 and digits > 3 if kind == 1 else (12 <= digits <= 19 if kind == 2 else 9 <= digits <= 15)


def _tags(tagger: CharTagger, codes: list[np.ndarray]) -> list[np.ndarray]:
    """The tag of every character that may belong to a plausible span, 0 elsewhere.

    Decoding begins around digits and at signs and goes on, window by window, wherever a span
    reaches the edge of what is decoded, so spans come out as if every window were decoded.
    """
    tags = [np.zeros((-(-len(c) // CORE), CORE), dtype=np.int8) for c in codes]
    known = [np.zeros(len(t) + 2, dtype=bool) for t in tags]  # by core number plus one
    for k in known:
        k[[0, -1]] = True
    wanted = [(n, _telling_cores(c)) for n, c in enumerate(codes)]
    while wanted := [(n, cores) for n, cores in wanted if len(cores)]:
        windows = np.concatenate([_windows(codes[n], cores) for n, cores in wanted])
        decoded = np.concatenate([tagger.decode(windows[k: k + 512])[:, MARGIN: MARGIN + CORE] for k in range(0, len(windows), 512)])
        further, used = [], 0
        for n, cores in wanted:
            tags[n][cores] = part = decoded[used: used + len(cores)]
            used += len(cores)
            known[n][cores + 1] = True
            beside = np.concatenate([cores[part[:, 0] > 0] - 1, cores[part[:, -1] > 0] + 1])
            further.append((n, np.unique(beside[~known[n][beside + 1]])))
        wanted = further
    return [t.ravel()[: len(c)] for t, c in zip(tags, codes, strict=True)]


def _tagged_spans(tagger: CharTagger, texts: list[str]) -> list[list[tuple[int, int, int]]]:
    """What the tagger finds in each text, from all texts' windows decoded together."""
    out = []
    for text, tags in zip(texts, _tags(tagger, [character_classes(t) for t in texts]), strict=True):
        places = np.flatnonzero(tags)
        spans: list[list[int]] = []
        for place, tag in zip(places.tolist(), tags[places].tolist(), strict=True):
            kind, begins = divmod(tag - 1, 2)
            if spans and spans[-1][2] == place and spans[-1][1] == kind and begins:
                spans[-1][2] = place + 1
            else:
                spans.append([place, kind, place + 1])
        out.append([(s, k, e) for s, k, e in spans if _plausible(k, text[s:e])])
    return out


def find_spans(texts: list[str], tagger: CharTagger | None) -> list[list[tuple[int, int, int, bool]]]:
    """``(start, kind, end, by pattern)`` per text; the tagger adds spans that touch no pattern's."""
    found = [pattern_spans(t) for t in texts]
    out = [[(*span, True) for span in spans] for spans in found]
    rows = [k for k, t in enumerate(texts) if tagger and _TELLING.search(t)]
    for row, spans in zip(rows, _tagged_spans(tagger, [texts[k] for k in rows]) if rows else [], strict=True):
        known = found[row]
        out[row] += [(s, k, e, False) for s, k, e in spans if not any(s < end and start < e for start, _, end in known)]
        out[row].sort()
    return out


def train_on_documents(docs: DataFrame) -> CharTagger | None:
    """A tagger trained on pattern spans of at most ``TRAINING_DOCUMENTS`` documents, drawn by hash."""
    near = F.regexp_extract_all(F.col("text").cast("string"), F.lit(r"(?s)(.{0,80}[0-9@].{0,80})"), 1)
    held = docs.where(F.col("text").rlike("[0-9@]")).select(F.slice(near, 1, TRAINING_EXCERPTS).alias("parts"), F.xxhash64("text").alias("draw"))
    rows = held.orderBy("draw").limit(TRAINING_DOCUMENTS).select("parts").toArrow().to_pylist()
    return train_tagger([(part, pattern_spans(part)) for row in rows for part in row["parts"]])


def find_personal_data(docs: DataFrame, tagger: CharTagger | None) -> DataFrame:
    """``doc_id`` and ``found``: kind, start, end (code points, end exclusive) and whether a pattern found it.

    One row per input row, repeated ones alike. Null and empty texts hold nothing; other
    columns are ignored. Without a tagger only the patterns are used.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            rows = [[{"kind": KINDS[k], "start": s, "end": e, "by_pattern": p} for s, k, e, p in spans] for spans in find_spans(texts, tagger)]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["doc_id", "found"])

    fields = "doc_id long, found array<struct<kind string, start long, end long, by_pattern boolean>>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(find, fields)


def mask_personal_data(docs: DataFrame, tagger: CharTagger | None) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in angle brackets; all else unchanged."""
    place = docs.columns.index("text")

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).to_pylist()
            for row, spans in enumerate(find_spans([t or "" for t in texts], tagger)):
                parts, at = [], 0
                for start, kind, end, _ in spans:
                    if start >= at:
                        parts += [texts[row][at:start], f"<{KINDS[kind]}>"]
                    at = max(at, end)
                if spans:
                    texts[row] = "".join([*parts, texts[row][at:]])
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return docs.mapInArrow(mask, docs.schema)


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, a digest and the list of personal data in all of ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = find_personal_data(docs, train_on_documents(docs))
    by_pattern = F.filter("found", lambda s: s["by_pattern"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform(by_pattern, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(by_pattern).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
