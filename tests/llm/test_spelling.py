"""Near words and their forms against trying every edit."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from lakeshore.llm.fm_index import Vocabulary
from lakeshore.llm.spelling import spelling_variants, text_runs


def _edits(word: str, letters: str) -> set[str]:
    cuts = range(len(word) + 1)
    found = {word[:i] + c + word[i:] for i in cuts for c in letters} | {word[:i] + word[i + 1 :] for i in cuts}
    return (found | {word[:i] + c + word[i + 1 :] for i in cuts[:-1] for c in letters}) - {word}


def test_index_finds_all_edits_of_the_front():
    random.seed(3)
    for _ in range(60):
        letters = "abcé𝒳"[: random.randint(1, 5)]
        words = sorted({"".join(random.choices(letters, k=random.randint(1, 7))) for _ in range(60)})
        exact = np.array([random.randint(0, len(word)) for word in words])
        found = Vocabulary(words).one_edit_apart(np.arange(len(words)), exact)
        want = set()
        for word, n in zip(words, exact, strict=True):
            front, end = word[: len(word) - n], word[len(word) - n :]
            want |= {(word, new + end) for new in _edits(front, letters)} & {(word, other) for other in words}
        assert {(words[a], words[b]) for a, b in zip(*found, strict=True)} == want


def _plain(counts: Counter, min_length: int, ratio: int) -> set:
    n = {word: c for word, c in counts.items() if word and len(word) >= min_length and c >= 2}
    letters = "".join({c for word in n for c in word})
    near = {word: _edits(word, letters) & n.keys() for word in n}
    form = {word: min(others, key=lambda o: (-n[o], o)) for word, others in near.items() if others}
    form = {word: f for word, f in form.items() if n[f] >= ratio * n[word]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n[w], len(near[w]), n[form[w]] if w in form else None) for w in n}


def test_variants_equal_plain_search(spark):
    random.seed(8)
    counts = Counter({None: 5, "": 3, "aaaa": 400, "aaab": 40, "aabb": 9, "abbb": 2, "y" * 3000: 2, "y" * 2999: 30})
    for _ in range(300):
        counts["".join(random.choices("abc", k=random.randint(3, 6)))] += random.choice([1, 2, 3, 30])
    words = spark.createDataFrame([(word, 1) for word, c in counts.items() for _ in range(c)], "word string, n int")
    rows = spelling_variants(words, min_length=4, ratio=4).collect()
    got = {tuple(row) for row in rows}
    assert len(got) == len(rows) and got == _plain(counts, 4, 4)
    assert spelling_variants(words.limit(0)).collect() == []


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Straßen-ÄPFEL sind ab12cdef"), (2, None), (3, "")], "doc_id int, text string")
    runs = text_runs(docs, "text", "[a-zÀ-ÿ]", 4).select("doc_id", "run").collect()
    assert [tuple(row) for row in runs] == [(1, "straßen"), (1, "Äpfel".replace("Ä", "Ä")), (1, "sind"), (1, "cdef")]
