import random
from itertools import combinations

import pytest

from larder.llm import spelling


def near(u, v):
    """One inserted, deleted or replaced code point, by trying all."""
    if len(u) == len(v):
        return sum(a != b for a, b in zip(u, v)) == 1
    u, v = sorted((u, v), key=len)
    return len(v) == len(u) + 1 and any(v[:i] + v[i + 1 :] == u for i in range(len(v)))


def made_up_words(seed, count=400):
    rng = random.Random(seed)
    return sorted({"".join(rng.choice("abé") for _ in range(rng.randint(6, 9))) for _ in range(count)})


def test_acceptor_is_minimal():
    def states(state, seen):
        if id(state) not in seen:
            seen[id(state)] = state
            for other in state[0].values():
                states(other, seen)
        return seen

    assert len(states(spelling.accept(["tap", "taps", "top", "tops"], {}), {})) == 5
    assert spelling.accept([], {}) == ({}, False)


@pytest.mark.parametrize("group_words", [50_000, 3])
def test_near_words_equal_all_pairs(spark, group_words):
    words = made_up_words(group_words) + ["x" * 3000 + "y", "x" * 3001 + "y", "x" * 3000 + "z"]
    rows = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    found = [(r.word, r.near) for r in spelling.near_words(rows, group_words).collect()]
    expected = {p for u, v in combinations(words, 2) if near(u, v) for p in ((u, v), (v, u))}
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 300


def test_forms_and_roots(spark):
    counts = {"kettle": 500, "ketle": 90, "kettla": 100, "kettba": 20, "kettlé": 100, "bottle": 5, "battle": 25, "buttle": 25, "pebble": 4, "garden": 7}
    text = " ".join(f"{w.upper() if w.isascii() else w}," * n for w, n in counts.items())
    docs = spark.createDataFrame([(1, text, 0), (1, None, 0), (None, "", 0), (2, "É÷é × 12 GARDENgarden", 0)], "doc_id long, text string, word int")
    found = {r.word: tuple(r)[1:] for r in spelling.group_variants(spelling.letter_runs(docs)).collect()}
    assert found == {
        "kettle": (None, "kettle", 500, 2, None),
        "kettla": ("kettle", "kettle", 100, 3, 500),
        "kettlé": ("kettle", "kettle", 100, 2, 500),
        "kettba": ("kettla", "kettle", 20, 1, 100),
        "bottle": ("battle", "battle", 5, 2, 25),
        "battle": (None, "battle", 25, 2, None),
        "buttle": (None, "buttle", 25, 2, None),
        "garden": (None, "garden", 7, 0, None),
    }
    assert spelling.group_variants(spelling.letter_runs(docs.limit(0))).count() == 0


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Ab-cÉD œu×rÿ1z\n")], "doc_id long, text string")
    assert [r.word for r in spelling.letter_runs(docs).collect()] == ["ab", "cÉd", "u×rÿ", "z"]
