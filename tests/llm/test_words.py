"""Words of whole batches."""

from __future__ import annotations

from types import SimpleNamespace

import pyarrow as pa

from pricelens.llm import words


def test_freed_memory_is_given_back_after_each_batch(monkeypatch):
    released = []
    monkeypatch.setattr(words.pa, "default_memory_pool", lambda: SimpleNamespace(release_unused=lambda: released.append(1)))
    for _ in range(2):
        assert [len(w.hashes) for w in words.split_words(pa.array(["a b", None]))] == [2]
    assert len(released) == 2
