"""Find stretches of words that repeat with a fixed period, and cut them to one period.

Candidates come from minimizers at several scales. In a run of period q, the
smallest of neighbouring word sequences lies at places q apart, so two
neighbouring occurrences of such a minimum give the period, and comparing words
around them gives the run. Each scale covers a range of periods with sequences
at least as long as the period and windows short enough that every run holds two
equal ones. Periods too short for that are found by comparing words directly.

Documents of a batch are searched together, longest first: a word between them
that occurs nowhere else keeps runs apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from larder.llm.texts import map_texts

#: A run has at least so many words and so many periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Longest period that direct comparison covers. Every run of such a period is long by LEAST_WORDS alone.
DIRECT = LEAST_WORDS // LEAST_PERIODS

RUN = StructType([StructField(n, LongType()) for n in ("start", "length", "period")])


def scales(longest: int) -> Iterator[tuple[int, int]]:
    """Ranges of periods that one length of word sequence covers, up to the longest period."""
    low = DIRECT + 1
    while low <= longest:
        high = low * 4 // 3
        yield low, high
        low = high + 1


def _stretches(same: np.ndarray) -> np.ndarray:
    """First place and end of each stretch of true values, a row each."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], same.view(np.int8), [0]))))
    return edges.reshape(-1, 2)


def _smallest_period(words: np.ndarray, start: int, end: int, period: int) -> bool:
    """Whether no divisor of a stretch's period is one too. Two periods or more are given."""
    rest, factor = period, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor == 0:
            lag = period // factor
            if np.array_equal(words[start : end - lag], words[start + lag : end]):
                return False
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return True


def _reach(words: np.ndarray, lag: int, at: int, step: int) -> int:
    """How many words from `at` on, in one direction, equal those `lag` further on."""
    found, size = 0, 64
    while True:
        if step > 0:
            a = words[at + found : at + found + size]
            b = words[at + found + lag : at + found + lag + size]
            a = a[: len(b)]
        else:
            low = max(0, at + 1 - found - size)
            a = words[low : at + 1 - found][::-1]
            b = words[low + lag : at + 1 - found + lag][::-1]
        off = a != b
        if off.any():
            return found + int(off.argmax())
        found += len(a)
        if len(a) < size:
            return found
        size *= 2


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Places whose value is the smallest of a window of `width` that holds them."""
    if len(values) < width:
        return np.zeros(0, np.int64)
    least, span = values, 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    # A value is some window's least if it equals the greatest of the minima around it.
    padded = np.concatenate((np.zeros(width - 1, values.dtype), least, np.zeros(width - 1, values.dtype)))
    span = 1
    while span < width:
        step = min(span, width - span)
        padded = np.maximum(padded[:-step], padded[step:])
        span += step
    return np.flatnonzero(padded == values)


def find_runs(words: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, end, period) in texts laid one after the other.

    `words` holds numbers that stand for words, all of them below 2**32, and
    after each text one that occurs nowhere else. `sizes` are the texts'
    lengths with that end, in falling order.
    """
    found: set[tuple[int, int, int]] = set()
    for lag in range(1, DIRECT + 1):
        for a, b in _stretches(words[:-lag] == words[lag:]):
            if b - a + lag >= LEAST_WORDS and _smallest_period(words, a, b + lag, lag):
                found.add((int(a), int(b) + lag, lag))
    # Hash of the words from i to j: (sums[j] - sums[i]) / ODD**i, modulo 2**64.
    odd = 0x9E3779B97F4A7C15
    with np.errstate(over="ignore"):
        mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
        power = np.cumprod(np.full(len(words), odd, np.uint64))
        inverse = np.cumprod(np.full(len(words), pow(odd, -1, 1 << 64), np.uint64))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed * power, dtype=np.uint64)))
    ends = np.cumsum(sizes)
    for low, high in scales((int(sizes[0]) - 1) // LEAST_PERIODS if len(sizes) else 0):
        # Only texts with room for a run of this scale; they come first.
        room = int(np.count_nonzero(sizes > LEAST_PERIODS * low))
        size = int(ends[room - 1])
        with np.errstate(over="ignore"):
            values = (sums[high : size + 1] - sums[: size + 1 - high]) * inverse[: size + 1 - high]
            values ^= values >> np.uint64(32)
            values *= np.uint64(0xD6E8FEB86659FD93)
        places = _window_minima(values, 2 * low - high + 1)
        places = places[np.argsort(values[places], kind="stable")]
        apart = np.diff(places)
        near = (apart >= low) & (apart <= high) & (values[places[1:]] == values[places[:-1]])
        starts, lags = places[:-1][near], apart[near]
        order = np.lexsort((starts, lags))
        starts, lags = starts[order], lags[order]
        i = 0
        while i < len(starts):
            at, lag = int(starts[i]), int(lags[i])
            a = at - _reach(words, lag, at - 1, -1)
            b = at + _reach(words, lag, at, 1) + lag
            if b - a >= LEAST_PERIODS * lag and _smallest_period(words, a, b, lag):
                found.add((a, b, lag))
            # Later places of the same lag within this stretch lead to it again.
            same = int(np.searchsorted(lags, lag, "right"))
            i = max(i + 1, i + int(np.searchsorted(starts[i:same], b - lag)))
    return sorted(found)


def _search(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """Runs of each text as (start, length, period), by start and then period."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    number: dict[bytes, int] = {}
    total = sum(map(len, texts)) + len(texts)
    words, sizes, at = np.empty(total, np.uint32), np.array([len(texts[i]) + 1 for i in order], np.int64), 0
    for n, i in enumerate(order):
        end = at + len(texts[i])
        words[at:end] = [number.setdefault(w, len(number)) for w in texts[i]]
        words[end] = (1 << 32) - 1 - n
        at = end + 1
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    first = np.cumsum(sizes) - sizes
    for a, b, period in find_runs(words, sizes):
        n = int(np.searchsorted(first, a, "right")) - 1
        found[order[n]].append((a - int(first[n]), b - a, period))
    return found


def _kept(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """A text without the words that follow the first period of a run they lie in."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the periodic runs of each text, the strongest one, and the text cut to one period of each.

    Words are runs without ASCII white space. A run is a stretch of words with smallest period q that
    can't be longer, of LEAST_WORDS words and LEAST_PERIODS periods or more;
    `runs` lists them by start, then period. `strongest` repeats most often for
    its length; of equals, the first and then the shorter period; null without
    runs. `collapsed` joins the words that are left by single spaces. A null or
    empty text has no words. Input columns of these names give way. `keep`
    names the columns to carry.
    """

    def prepare():
        def compute(texts: list[bytes | None]) -> list[pa.Array]:
            words = [(t or b"").split() for t in texts]
            found = _search(words)
            run = pa.struct([(n, pa.int64()) for n in RUN.names])
            rows = [[dict(zip(RUN.names, r)) for r in runs] for runs in found]
            best = [min(runs, key=lambda r: (-Fraction(r["length"], r["period"]), r["start"], r["period"])) if runs else None for runs in rows]
            left = pa.array([_kept(w, runs) for w, runs in zip(words, found)], pa.binary())
            return [pa.array(rows, pa.list_(run)), pa.array(best, run), left.cast(pa.string())]

        return compute

    made = StructType([StructField("runs", ArrayType(RUN)), StructField("strongest", RUN), StructField("collapsed", StringType())])
    return map_texts(docs, prepare, made, text, keep)


def run_digest(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per document: number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")))
    return collapse_runs(docs, text, ["doc_id"]).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
