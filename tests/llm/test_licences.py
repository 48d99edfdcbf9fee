"""Licence scans against plain searches for words and runs."""

from __future__ import annotations

import random
import re

from pricelens.llm.licence_texts import PHRASES, TEXTS
from pricelens.llm.licences import Automaton, LicenceScanner, document_licences, find_licences
from tests.llm.odd_rows import documents, sample_texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _places(words: list[str], phrase: str) -> list[int]:
    wanted = phrase.split()
    return [k for k in range(len(words)) if words[k : k + len(wanted)] == wanted]


def _odd_texts() -> dict[int, str | None]:
    texts = sample_texts()
    named = ["MIT License", "the MIT-license and the mit\n\nLICENSE", "mit licenses", "é mit license", "émit license", "mit mit license license"]
    named += ["general general public license public license", "General Public", "GNU General Public License; Apache License, MIT License"]
    return texts | {1000 + k: t for k, t in enumerate(named)} | {2000: "mit license " * 3000}


def test_phrases_stand_where_a_plain_search_finds_them(spark, tmp_path):
    texts = _odd_texts()
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in document_licences(spark, str(tmp_path)).collect()}
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        words, row = _words(text), rows[doc_id]
        found = {phrase: _places(words, phrase) for phrase in PHRASES}
        places = sorted(p for places in found.values() for p in places)
        expected = (len(words), len(places), places[0] if places else None, places[-1] if places else None)
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == expected
        assert row.base_labels == ",".join(sorted({PHRASES[p] for p, at in found.items() if at}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_matching_statistics_equal_brute_force():
    rng = random.Random(4)
    draw = lambda n: [rng.choice([b"a", b"b", b"c"]) for _ in range(n)]
    for _ in range(40):
        sequences = [draw(rng.randrange(1, 9)) for _ in range(rng.randrange(1, 4))]
        text = [rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(30)]
        automaton = Automaton(sequences)
        got = {place: (length, automaton.ends[state]) for place, state, length in automaton.matching_statistics(iter([text[:11], text[11:]]))}
        for place in range(len(text)):
            longest, ends = 0, set()
            for length in range(1, place + 2):
                run = text[place + 1 - length : place + 1]
                at = {(n, k + length) for n, s in enumerate(sequences) for k in range(len(s)) if s[k : k + length] == run}
                if at:
                    longest, ends = length, at
            assert got.get(place, (0, set())) == (longest, ends)


def test_licence_texts_are_found_though_edited(spark):
    rng = random.Random(8)
    filler = lambda n: " ".join(f"word{rng.randrange(900)}" for _ in range(n))
    docs, labels = {}, {}
    for k, (label, text) in enumerate(TEXTS):
        words = text.split()
        edited = [w if i % 25 or len(words) < 20 else "changed" for i, w in enumerate(words, 3)]
        docs[k] = f"{filler(40)} {' '.join(edited)} {filler(40)}"
        docs[100 + k] = f"{filler(30)} {' '.join(words[: len(words) // 3])}"  # a third of the text is no licence
        labels[k] = {label}
    found = {r.doc_id: {s.label for s in r.found if not s.phrase} for r in find_licences(documents(spark, docs)).collect()}
    assert {k: found[k] for k in labels} == labels
    assert all(not found[100 + k] for k in labels)


def test_span_and_share_of_a_whole_text():
    scanner = LicenceScanner({}, [("x", "one two three four five six"), ("y", "one two three four nine ten eleven")])
    assert scanner.scan(b"zero One, two three-four five six seven") == (8, [(0, 1, 7, 1.0, False)])
    assert scanner.scan(b"") == (0, [])


def test_empty_table(spark):
    assert find_licences(documents(spark, [])).collect() == []
