"""Spelling variants against every single-letter edit of every word; the words are made up."""

import random
from collections import Counter

import pytest

from tessera.llm import spelling

DOCS = "doc_id long, text string, word string, n string, range string, root string"
USUAL = ["harbour", "neighbour", "lanterns", "aaaaaaa", "colourful", "éclairage", "ashbourne"]


def edits(word, letters):
    out = set()
    for i in range(len(word) + 1):
        out |= {word[:i] + a + word[i:] for a in letters}
        if i < len(word):
            out |= {word[:i] + a + word[i + 1 :] for a in letters} | {word[:i] + word[i + 1 :]}
    return out - {word}


def by_force(counts):
    words = {w: n for w, n in counts.items() if len(w) >= spelling.LEAST_LETTERS and n >= spelling.LEAST_COUNT}
    letters = set("".join(words))
    near = {w: edits(w, letters) & words.keys() for w in words}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= spelling.FORM_RATIO * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    words = []
    for k, usual in enumerate(USUAL):
        words += [usual] * (250 if k % 2 else 30)
        for _ in range(120):
            word = usual
            for _ in range(pick.randint(1, 2)):
                i = pick.randrange(len(word))
                word = word[:i] + pick.choice(["", "a", "u", "é", word[i] * 2]) + word[i + 1 :]
            words += [word.upper() if pick.random() < 0.3 else word] * pick.choice([1, 2, 20])
    pick.shuffle(words)
    made = [" ".join(words[i::9]) for i in range(8)] + [", ".join(words[8::9]) * 3, None, "", "short words only", "漢字 Ωmega-"]
    return [*made, made[0]]


def test_variants_equal_all_single_edits(spark, texts):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter()
    for text in texts:
        runs = "".join(c if c.isascii() and c.isalpha() or "À" <= c <= "ÿ" else " " for c in text or "")
        counts.update(runs.translate(low).split())
    docs = spark.createDataFrame([(None if i == 2 else i, t, "x", "x", "x", "x") for i, t in enumerate(texts)], DOCS)
    got = [tuple(r) for r in spelling.spelling_variants(spelling.words_in(docs)).collect()]
    expected = by_force(counts)
    assert set(got) == expected and len(got) == len(expected)
    assert any(form and root != form for _, form, root, *_ in got)


def test_no_words_give_no_rows(spark):
    docs = spark.createDataFrame([(1, None, "x", "x", "x", "x")], DOCS)
    assert spelling.spelling_variants(spelling.words_in(docs)).count() == 0
