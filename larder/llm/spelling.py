"""Group spelling variants: words of a corpus that differ by one letter.

The vocabulary is a minimised acceptor. Composed with a transducer that makes one
edit, and with the acceptor again, it accepts exactly the pairs of words one edit
apart. The composition is dealt out by the state it starts from: words that agree
before and after the stretch in which the edit lies go to one group, each group
composes only that stretch, and a pair comes up in exactly one of them. Groups
that hold too many words are dealt out again by halves of the stretch.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.workspace import staged

#: Runs of letters: A-Z, a-z and U+00C0 to U+00FF.
LETTERS = "([A-Za-zÀ-ÿ]+)"
#: Shortest word, in code points, and its least number of occurrences.
LEAST_LETTERS = 6
LEAST_COUNT = 5
#: A variant's form occurs at least so many times as often.
FORM_RATIO = 5
#: Words of a group that one acceptor holds.
GROUP_WORDS = 50_000

PAIRS = "word string, n long, near string, near_n long"


def lower_latin(word: Column) -> Column:
    """Lower-case A-Z only."""
    plain = F.octet_length(word) == F.length(word)
    upper = "".join(map(chr, range(65, 91)))
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, upper, upper.lower()))


def letter_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row (doc_id, word) for every run of letters of the texts, A-Z lower-cased. A null text has none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(F.col(text), F.lit(LETTERS), F.lit(1))).alias("word"))
    return runs.withColumn("word", lower_latin(F.col("word")))


def vocabulary(words: DataFrame) -> DataFrame:
    """Words that are long and frequent enough, each with its number of rows (word, n)."""
    counts = words.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= LEAST_COUNT)


# ----- acceptor and composition ---------------------------------------------

#: A state: its arcs by label, and whether a word may end there. Equal states are one object.
State = tuple[dict, bool]


def accept(words: list[str], known: dict) -> State:
    """First state of the minimised acceptor of sorted, distinct words.

    `known` holds finished states, so acceptors built with the same one share them.
    """

    def finish(arcs: dict, final: bool) -> State:
        return known.setdefault((final, *((c, id(s)) for c, s in arcs.items())), (arcs, final))

    # The path of the last word, whose states may still get arcs.
    path: list[tuple[dict, bool]] = [({}, False)]
    last = ""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            arcs, final = path.pop()
            path[-1][0][last[len(path) - 1]] = finish(arcs, final)

    for word in words:
        shared = 0
        while shared < min(len(last), len(word)) and last[shared] == word[shared]:
            shared += 1
        close(shared)
        path += [({}, False) for _ in word[shared:]]
        path[-1] = (path[-1][0], True)
        last = word
    close(0)
    return finish(*path[0])


def _common(p: State, q: State, barred: str = "") -> Iterator[str]:
    """Endings that both states accept, without those that begin with `barred`."""
    stack = [(p, q, None)]
    while stack:
        p, q, way = stack.pop()
        if p[1] and q[1]:
            letters, at = [], way
            while at:
                letters.append(at[0])
                at = at[1]
            yield "".join(reversed(letters))
        for c in p[0].keys() & q[0].keys():
            if way or c != barred:
                stack.append((p[0][c], q[0][c], (c, way)))


def one_edit_apart(words: list[str], longer: list[str], places: int) -> Iterator[tuple[str, str]]:
    """Pairs one edit apart: two of `words`, or one of them and one of `longer`.

    Both lists are sorted. The edit is at one of the first `places` places:
    another letter there, or a letter more. Of equal letters in a row, the last
    is the one that is more, so each pair comes once.
    """
    known: dict = {}
    short, long = accept(words, known), accept(longer, known)
    stack = [("", short, short)]
    while stack:
        before, p, _ = stack.pop()
        labels = sorted(p[0])
        for i, x in enumerate(labels):
            for y in labels[i + 1 :]:
                for rest in _common(p[0][x], p[0][y]):
                    yield before + x + rest, before + y + rest
            if len(before) + 1 < places:
                stack.append((before + x, p[0][x], p[0][x]))
    stack = [("", short, long)]
    while stack:
        before, p, q = stack.pop()
        for y, after in q[0].items():
            for rest in _common(p, after, barred=y):
                yield before + rest, before + y + rest
            if len(before) + 1 < places and y in p[0]:
                stack.append((before + y, p[0][y], after))


# ----- distribution -----------------------------------------------------------


def _keyed(parts: DataFrame) -> DataFrame:
    """Name each row's group: what its words share before place `low` and after the stretch to `high`.

    `size` is the length of the shorter word of a pair, `middle` the stretch itself.
    """
    head = F.substring("word", F.lit(1), F.col("low"))
    behind = F.greatest(F.lit(0), F.col("size") - F.col("high"))
    tail = F.when(behind > 0, F.substring("word", F.length("word") - behind + 1, behind)).otherwise("")
    middle = F.substring("word", F.col("low") + 1, F.length("word") - F.col("low") - behind)
    return parts.withColumns({"key": F.concat_ws(" ", "size", "low", "high", head, tail), "middle": middle})


def _halves(parts: DataFrame) -> DataFrame:
    """Each row twice, for the first and the second half of its stretch."""
    half = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    cut = F.explode(F.array(F.struct("low", half.alias("high")), F.struct(half.alias("low"), "high"))).alias("cut")
    return parts.select("word", "n", "size", cut).select("word", "n", "size", "cut.*")


def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of each group; rows come sorted by group."""

    def rows():
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("key", "middle", "word", "n", "size", "places")))

    names = ["word", "n", "near", "near_n"]
    types = [pa.string(), pa.int64()] * 2
    made: list[tuple] = []
    for _, group in groupby(rows(), key=lambda r: r[0]):
        first = next(group)
        second = next(group, None)
        if second is None:
            continue
        short, long = {}, {}
        for _, middle, word, n, size, _ in (first, second, *group):
            (short if len(word) == size else long)[middle] = (word, n)
        for a, b in one_edit_apart(sorted(short), sorted(long), first[5]):
            u, v = short[a], short[b] if len(a) == len(b) else long[b]
            made += [(*u, *v), (*v, *u)]
            if len(made) >= 20_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), types)], names)
                made = []
    if made:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), types)], names)


def near_words(words: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """All pairs of words one inserted, deleted or replaced code point apart, in both directions.

    `words` holds distinct words with a number each (word, n). An edit lies in
    the first or the second half of the word; groups of more than `group_words`
    words are halved until they are small or the place of the edit is known,
    where a group holds no more words than there are letters.
    """
    size = F.explode(F.array(F.length("word") - 1, F.length("word"))).alias("size")
    whole = words.select("word", "n", size).select("*", F.lit(0).alias("low"), (F.col("size") + 1).alias("high"))
    parts = _keyed(_halves(whole.where("size > 0")))
    while True:
        sizes = parts.where("high - low > 1").groupBy("key").agg(F.count("*").alias("words"))
        large = staged(sizes.where(F.col("words") > group_words).select("key"), "spelling")
        if large.isEmpty():
            break
        cut = _keyed(_halves(parts.join(large, "key", "left_semi")))
        parts = staged(parts.join(large, "key", "left_anti").select(cut.columns).unionAll(cut), "spelling")
    groups = parts.select("key", "middle", "word", "n", "size", (F.col("high") - F.col("low")).alias("places"))
    return groups.repartition("key").sortWithinPartitions("key").mapInArrow(_compose, PAIRS)


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last: (word, root) for every word that has a form.

    Each round doubles the steps taken. A form is FORM_RATIO times as frequent as
    its word, so chains are short and end.
    """
    now = staged(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "spelling")
    while not now.where("moved").isEmpty():
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        now = staged(
            now.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "spelling",
        )
    return now.select("word", "root")


def group_variants(words: DataFrame) -> DataFrame:
    """The vocabulary of `words` (one word a row) with each word's usual form and root.

    Words of LEAST_LETTERS code points and LEAST_COUNT rows count; null is no word.
    A word's form is its most frequent near word (of equals, the first by code
    points), if that is FORM_RATIO times as frequent; `root` follows forms to the
    last and is the word itself without one. No words give no rows.
    """
    known = staged(vocabulary(words), "spelling")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(known).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= FORM_RATIO * F.col("n")
    table = staged(
        known.join(near, "word", "left").select(
            "word",
            F.when(usual, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, -F.col("best.less")).alias("form_n"),
        ),
        "spelling",
    )
    roots = _roots(table.where(F.col("form").isNotNull()))
    return table.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
