import hashlib
import random

import pytest

from larder.llm.periodic_runs import DIRECT, _search, collapse_runs, run_digest, scales


def brute_runs(words):
    """Every maximal stretch by trying all periods."""
    n, found = len(words), {}
    for period in range(1, n // 3 + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(24, 3 * period):
                found.setdefault((i, j + period - i), period)  # a larger period of the same stretch is no smallest
            i = j + 1
    return sorted((s, length, p) for (s, length), p in found.items())


def made_up_text(rng):
    """Words with runs put in, which may touch, nest and break off."""
    words = []
    while len(words) < rng.choice([0, 30, 200, 900]):
        kind = rng.random()
        if kind < 0.4:
            words += [rng.choice("abcdefgh") for _ in range(rng.randint(1, 60))]
        else:
            part = [rng.choice("ab" if kind < 0.6 else "abcdefghijk") for _ in range(rng.randint(1, 90))]
            if kind > 0.9:
                part = part[: rng.randint(1, 12)] * rng.randint(1, 5) + part[:3]
            reps = part * rng.randint(2, 6)
            words += reps[rng.randint(0, 3) : len(reps) - rng.randint(0, len(part))]
    return [w.encode() for w in words]


@pytest.mark.parametrize("seed", range(12))
def test_runs_equal_brute_force(seed):
    rng = random.Random(seed)
    texts = [made_up_text(rng) for _ in range(25)]
    found = _search(texts)
    assert found == [brute_runs(t) for t in texts]
    assert sum(map(len, found)) > 5


def test_scales_leave_no_period_out():
    covered = [q for low, high in scales(1000) for q in range(low, high + 1)]
    assert covered[:992] == list(range(DIRECT + 1, 1001))
    assert all(2 * low - high >= 1 for low, high in scales(10**6))


def test_odd_texts_and_columns(spark):
    line = " ".join(f"w{i}" for i in range(7))
    rows = [(1, None, "x"), (2, "", "x"), (None, "a\t" * 30, "x"), (4, "start " + f"{line}\n" * 5 + "end", "x"), (4, "a " * 500_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, RUNS string")
    found = collapse_runs(docs).collect()
    assert docs.columns[:2] + ["runs", "strongest", "collapsed"] == list(found[0].asDict())
    assert [[tuple(r) for r in row.runs] for row in found] == [[], [], [(0, 30, 1)], [(1, 35, 7)], [(0, 500_000, 1)]]
    assert [row.collapsed for row in found] == ["", "", "a", f"start {line} end", "a"]
    report = run_digest(docs).collect()
    assert tuple(report[0])[:6] == (1, 0, None, None, None, None)
    assert report[0].runs_sha256 == hashlib.sha256(b"").hexdigest() == report[1].collapsed_sha256
    assert tuple(report[3])[1:6] == (1, 1, 35, 7, 5000)
    assert report[3].runs_sha256 == hashlib.sha256(b"1,35,7\n").hexdigest()
    assert run_digest(docs.limit(0)).count() == 0
