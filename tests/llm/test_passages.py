"""Phrases of the repeated-passage operator."""

import numpy as np

from tessera.llm import passages


def test_phrases_are_the_same_however_the_bytes_are_blocked(monkeypatch):
    rng = np.random.default_rng(5)
    data = rng.integers(97, 101, 20_000, np.uint8)
    data[9_000:14_000] = 97
    ends = np.cumsum([150, 3_000, 0, 199, 200, *[50] * 40, 14_451])
    assert ends[-1] == len(data)
    whole = passages.parse(data, ends)
    monkeypatch.setattr(passages, "BLOCK", 700)
    blocked = passages.parse(data, ends)
    for name, values in whole.items():
        assert np.array_equal(values, blocked[name]), name
    covered = np.concatenate([np.arange(a, b) for a, b in zip(whole["start"], whole["stop"], strict=True)])
    begins = np.concatenate([[0], ends[:-1]])
    fits = [np.arange(a, b - passages.LENGTH + 1) for a, b in zip(begins, ends, strict=True)]
    assert np.array_equal(covered, np.concatenate(fits))


def test_equal_bytes_have_equal_hashes_wherever_they_stand():
    rng = np.random.default_rng(6)
    passage = rng.integers(0, 256, 1_000, np.uint8)
    one, other = (np.concatenate([rng.integers(0, 256, k, np.uint8), passage]) for k in (77, 40_001))
    first, second = (passages.parse(x, np.array([len(x)])) for x in (one, other))
    shared = set(first["whole"].tolist()) & set(second["whole"].tolist())
    inside = first["start"] >= 77 + passages.REACH
    assert set(first["whole"][inside].tolist()) <= shared
