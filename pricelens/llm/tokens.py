"""Token ids of whole Arrow batches.

The tokenizers used here never join text across white space, so a text's ids are the
ids of its space-separated words, one after another. Each distinct word is encoded
once per worker and remembered in a table of bounded size.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa

from pricelens.llm.words import split_words

#: Words remembered by one worker before it starts its table anew.
REMEMBERED_WORDS = 1 << 19
#: New words encoded as one text.
JOINED_WORDS = 512
#: Words of ASCII signs (no apostrophes) and Latin letters fall into tokens by these kinds alone:
#: runs of letters, runs of signs, and single digits.
_PLAIN = re.compile(r"[\x21-\x26\x28-\x7E\xC0-\xD6\xD8-\xF6\xF8-\u012F\u0131-\u017F]+").fullmatch
_LETTER, _SIGN, _DIGIT = 1, 2, 3
_KINDS = np.full(256, _SIGN, dtype=np.uint8)
_KINDS[0x20] = 0
_KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = _LETTER
_KINDS[0x30:0x3A] = _DIGIT


def tokenizer_json(path: str | None = None) -> str:
    """Text of a tokenizer file; by default the word-level BPE of the folder in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


class BatchEncoder:
    """Encodes batches of texts to flat id arrays with document boundaries."""

    def __init__(self, tokenizer: str) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=bool)
        self.ends_word[[number for piece, number in vocabulary.items() if piece.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.zeros(1 << 16, dtype=np.uint32)
        self.bounds = np.zeros(1 << 14, dtype=np.int64)

    def _encode_joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """All words' ids and each word's number of ids, with many words encoded as one text.

        Every token that the pattern cuts out of a word ends in a piece with the end-of-word
        suffix, so counting those pieces finds the words again. None if the counts disagree.
        """
        pieces = []
        for k in range(0, len(words), JOINED_WORDS):
            text = " ".join(words[k : k + JOINED_WORDS])
            pieces.append(np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32))
        ids = np.concatenate(pieces)
        raw = np.frombuffer(" ".join(["", *words]).encode(), np.uint8)
        kind = _KINDS[raw]
        begins = (kind > 0) & ((kind != np.roll(kind, 1)) | (kind == _DIGIT))
        tokens = np.add.reduceat(begins, np.flatnonzero(kind == 0), dtype=np.int64)
        last = np.flatnonzero(self.ends_word[ids])
        if len(last) != tokens.sum() or not tokens.all():
            return None
        return ids, np.diff(last[np.cumsum(tokens) - 1] + 1, prepend=0)

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        plain = [_PLAIN(w) is not None for w in words]
        joined = self._encode_joined([w for w, p in zip(words, plain, strict=True) if p]) if any(plain) else None
        if joined is None:
            self._remember(hashes, *self._encode_single(words))
            return
        self._remember([h for h, p in zip(hashes, plain, strict=True) if p], *joined)
        if not all(plain):
            rest = [w for w, p in zip(words, plain, strict=True) if not p]
            self._remember([h for h, p in zip(hashes, plain, strict=True) if not p], *self._encode_single(rest))

    def _encode_single(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return np.fromiter(chain.from_iterable(encoded), np.uint32, int(sizes.sum())), sizes

    def _remember(self, hashes: list[int], ids: np.ndarray, sizes: np.ndarray) -> None:
        count, used = len(self.known), int(self.bounds[len(self.known)])
        total = used + len(ids)
        if total > len(self.ids):
            self.ids = np.concatenate([self.ids[:used], np.zeros(2 * total - used, np.uint32)])
        if count + len(hashes) + 1 > len(self.bounds):
            self.bounds = np.concatenate([self.bounds[: count + 1], np.zeros(2 * (count + len(hashes)), np.int64)])
        self.ids[used:total] = ids
        self.bounds[count + 1: count + len(hashes) + 1] = used + np.cumsum(sizes)
        self.known.update(zip(hashes, range(count, count + len(hashes)), strict=True))

    def encode(self, texts: pa.Array, end_id: int | None = None) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """``(rows, ids, bounds)`` for runs of texts; text ``r`` has ids ``bounds[r]`` to ``bounds[r + 1]``.

        ``end_id`` is appended to every text. Null texts count as empty.
        """
        for words in split_words(texts):
            inverse, distinct = pd.factorize(words.hashes)
            at = np.zeros(len(distinct), dtype=np.int64)
            at[inverse[::-1]] = np.arange(len(inverse) - 1, -1, -1)
            if len(self.known) > REMEMBERED_WORDS:
                self._forget()
            hashes = distinct.tolist()
            new = [k for k, h in enumerate(hashes) if h not in self.known]
            if new:
                raw, first = words.data.data, at[new]
                spans = zip(words.starts[first].tolist(), words.ends[first].tolist(), strict=True)
                self._learn([hashes[k] for k in new], [str(raw[s:e], "utf-8") for s, e in spans])
            index = np.fromiter(map(self.known.__getitem__, hashes), np.int64, len(hashes))[inverse]
            starts, sizes = self.bounds[index], self.bounds[index + 1] - self.bounds[index]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            ids = self.ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
            bounds = ends[words.first]
            if end_id is not None:
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
            yield words.rows, ids.astype("<u4", copy=False), bounds
