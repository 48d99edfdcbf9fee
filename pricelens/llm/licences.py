"""Licences named or quoted in texts, found with a suffix automaton of their wording.

The automaton holds every run of words of all phrases and licence texts. A document's words
stream through it once; at each word the automaton knows the longest run ending there that
some licence holds (the matching statistics). Long runs that follow each other in a document
as they do in a licence text chain into a span, scored by the share of that text it covers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.licence_texts import PHRASES, TEXTS

#: Shortest run of words that counts as quoting a licence text.
RUN_WORDS = 4
#: Words that may stand between two runs of one quotation.
GAP_WORDS = 30
#: Share of a licence text that a span must cover.
COVERED = 0.75
#: Bytes of a text split into words at a time.
PIECE_BYTES = 1 << 20

#: Lower-cases A-Z and turns every ASCII character that is neither letter nor digit into a space.
_FOLD = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def text_words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text, in pieces."""
    folded, at = text.translate(_FOLD), 0
    while at < len(folded):
        end = folded.find(b" ", at + PIECE_BYTES)
        end = len(folded) if end < 0 else end
        yield folded[at:end].split()
        at = end


@dataclass
class Automaton:
    """Suffix automaton of several word sequences; state 0 is the empty run.

    ``ends`` holds ``(sequence, number of its words up to there)`` wherever a state's runs end.
    """

    sequences: list[list[bytes]]
    following: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    length: list[int] = field(default_factory=lambda: [0])
    link: list[int] = field(default_factory=lambda: [-1])
    ends: list[set[tuple[int, int]]] = field(default_factory=lambda: [set()])

    def __post_init__(self) -> None:
        for number, words in enumerate(self.sequences):
            last = 0
            for place, word in enumerate(words, 1):
                last = self._extend(last, word)
                self.ends[last].add((number, place))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            if self.link[state]:
                self.ends[self.link[state]] |= self.ends[state]

    def _state(self, length: int, following: dict[bytes, int], link: int) -> int:
        self.following.append(following)
        self.length.append(length)
        self.link.append(link)
        self.ends.append(set())
        return len(self.link) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of exactly the runs of ``state`` plus ``word``, set apart from longer ones if needed."""
        target = self.following[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.following[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.following[state].get(word) == target:
            self.following[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.following[last]:
            return self._split(last, word)
        new, state = self._state(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.following[state]:
            self.following[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def matching_statistics(self, pieces: Iterator[list[bytes]]) -> Iterator[tuple[int, int, int]]:
        """``(place, state, length)`` of the longest known run ending at each word that has one."""
        known, following, link, lengths = self.following[0], self.following, self.link, self.length
        before, state, length, previous = 0, 0, 0, -1
        for words in pieces:
            for place in [k for k, word in enumerate(words, before) if word in known]:
                if place != previous + 1:
                    state = length = 0
                word = words[place - before]
                while word not in following[state]:
                    state = link[state]
                    length = lengths[state]
                state, length, previous = following[state][word], length + 1, place
                yield place, state, length
            before += len(words)


@dataclass
class _Chain:
    start: int
    end: int
    reached: int
    covered: int


class LicenceScanner:
    """Finds ``phrases`` (text to label) and quotations of ``texts`` (label, wording)."""

    def __init__(self, phrases: dict[str, str], texts: list[tuple[str, str]]) -> None:
        named = [*((label, phrase) for phrase, label in phrases.items()), *texts]
        words = [[w for piece in text_words(text.encode()) for w in piece] for _, text in named]
        self.labels, self.phrases = [label for label, _ in named], len(phrases)
        self.automaton = Automaton(words)
        self.sizes = [len(w) for w in words]
        # Phrases that end wherever a state's runs end: those that it holds whole, and those of the shorter runs behind it.
        link, length = self.automaton.link, self.automaton.length
        self.whole: list[list[tuple[int, int]]] = [[] for _ in link]
        for state in sorted(range(1, len(link)), key=length.__getitem__):
            held = [(place, n) for n, place in self.automaton.ends[state] if n < self.phrases and place == self.sizes[n]]
            self.whole[state] = self.whole[link[state]] + [(size, n) for size, n in held if length[link[state]] < size <= length[state]]
        self.quoted = [sorted((n, place) for n, place in ends if n >= self.phrases) for ends in self.automaton.ends]

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, int, int, float, bool]]]:
        """Number of words, and ``(sequence, start, end, share, is phrase)`` of every span in order."""
        count = 0

        def counted() -> Iterator[list[bytes]]:
            nonlocal count
            for words in text_words(text):
                yield words
                count += len(words)

        spans, chains = [], defaultdict(list)
        last = (-2, 0, 0)
        for place, state, length in self.automaton.matching_statistics(counted()):
            if length <= last[2] or place != last[0] + 1:
                self._add_run(chains, *last)
            last = (place, state, length)
            spans += [(n, place + 1 - size, place + 1, 1.0, True) for size, n in self.whole[state] if size <= length]
        self._add_run(chains, *last)
        quotations = [(n, c.start, c.end, c.covered / self.sizes[n], False) for n, found in chains.items() for c in found]
        free: list[tuple[int, int]] = []
        for span in sorted(quotations, key=lambda s: (-s[3], s[1] - s[2], s[1], s[0])):
            # Licences share wording; of spans that overlap, the best covered one stands.
            if span[3] >= COVERED and all(span[2] <= start or end <= span[1] for start, end in free):
                free.append(span[1:3])
                spans.append(span)
        return count, sorted(spans, key=lambda s: (s[1], s[2], s[0]))

    def _add_run(self, chains: dict[int, list[_Chain]], place: int, state: int, length: int) -> None:
        """Let a run that ends at ``place`` continue each text's latest chain, or begin a new one."""
        if length < RUN_WORDS:
            return
        start, ends = place + 1 - length, defaultdict(list)
        for number, reached in self.quoted[state]:
            ends[number].append(reached)
        for number, reached in ends.items():
            chain = chains[number][-1] if chains[number] else None
            later = [r for r in reached if chain and r > chain.reached]
            if later and start - chain.end <= GAP_WORDS:
                chain.covered += min(length, later[0] - chain.reached, place + 1 - chain.end)
                chain.reached, chain.end = later[0], place + 1
            elif not chain or place + 1 > chain.end:
                if chain and chain.covered < COVERED * self.sizes[number]:
                    chains[number].pop()
                chains[number].append(_Chain(start, place + 1, reached[0], length))


def find_licences(docs: DataFrame, phrases: dict[str, str] = PHRASES, texts: list[tuple[str, str]] = TEXTS) -> DataFrame:
    """Licences in every row of ``docs`` (``doc_id``, ``text``).

    Result: ``doc_id``, ``n_words`` and ``found``: per span its ``label``, ``start`` and
    ``end`` (words from 0, end exclusive), the ``share`` of the licence text that it covers,
    and whether it is a ``phrase``. Words are runs of letters, digits and non-ASCII
    characters. Null and empty texts hold nothing, repeated rows give equal results, other
    columns are ignored, and an empty table gives an empty result.
    """
    span = "label string, start long, end long, share double, phrase boolean"
    kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("share", pa.float64()), ("phrase", pa.bool_())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenceScanner(phrases, texts)
        for batch in batches:
            counts, found = [], []
            for text in batch.column(1):
                count, spans = scanner.scan(text.as_py() or b"")
                counts.append(count)
                found.append([{"label": scanner.labels[n], "start": s, "end": e, "share": share, "phrase": p} for n, s, e, share, p in spans])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(found, kind)], ["doc_id", "n_words", "found"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    return rows.mapInArrow(scan, f"doc_id long, n_words long, found array<struct<{span.replace(' ', ': ').replace(',:', ',')}>>")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of all ``documents``, with the number and outermost places of licence phrases."""
    found = find_licences(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    phrases = F.filter("found", lambda s: s["phrase"])
    starts = F.transform(phrases, lambda s: s["start"])
    listed = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        listed(phrases).alias("base_labels"), listed(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )
