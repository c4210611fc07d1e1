"""Find and remove passages of test items in training documents.

The items' words form a generalised suffix automaton. A document streams
through it word by word, and the automaton tells how many of the last words
occur in a row in some item. Where that length reaches the window, the words
are part of an item and count as hit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from larder.llm.texts import WORD_BYTES, alphanumeric_words, map_texts, raw_texts, slices
from larder.workspace import staged

#: Words in a row that make a passage; a shorter item is one passage.
WINDOW = 13
#: A document is contaminated if at least one word in so many is hit.
COVERAGE = 20
#: Words of items in one automaton, which each Python worker holds in memory
#: (about 1 kB a word). More items take further automata, one pass for each; the
#: documents are written between passes, so no task meets two of them.
BLOCK_WORDS = 100_000

HITS = StructType(
    [
        StructField("n_words", LongType()),
        StructField("hit_spans", ArrayType(ArrayType(LongType()))),
        StructField("items", ArrayType(StringType())),
    ]
)


class ItemAutomaton:
    """A generalised suffix automaton over the words of many items."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.ends: dict[int, set[str]] = {}
        self.whole: dict[int, set[str]] = {}
        self.shortest = window
        for name, words in items:
            state = 0
            for word in words:
                state = self._extend(state, self.vocabulary.setdefault(word, len(self.vocabulary)))
                self.ends.setdefault(state, set()).add(name)
            if len(words) < window:
                self.whole.setdefault(state, set()).add(name)
                self.shortest = min(self.shortest, len(words))
        self.children: dict[int, list[int]] = {}
        self.short = [0] * len(self.link)  # nearest state, itself or up the links, that is a whole short item
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.children.setdefault(self.link[state], []).append(state)
            self.short[state] = state if state in self.whole else self.short[self.link[state]]
        self._names: dict[int, frozenset[str]] = {}

    def _add(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.length) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of the string that `state` reaches by `word`, alone in its class."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, 0, {})
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def _containing(self, state: int) -> frozenset[str]:
        """Items that contain the strings of a state."""
        if state not in self._names:
            names, stack = set(), [state]
            while stack:
                at = stack.pop()
                names |= self.ends.get(at, set())
                stack += self.children.get(at, ())
            self._names[state] = frozenset(names)
        return self._names[state]

    def _stream(self, words: list[int], offset: int, spans: list[list[int]], names: set[str]) -> None:
        """Follow known words; add hit spans [start, end) and the items hit."""
        state = matched = 0
        following, link, length, short = self.next, self.link, self.length, self.short
        for i, word in enumerate(words, offset + 1):
            while word not in following[state]:  # every known word leaves the root
                state = link[state]
                matched = length[state]
            state = following[state][word]
            matched += 1
            hit = 0
            if matched >= self.window:
                hit, at = matched, state
                while length[link[at]] >= self.window:
                    at = link[at]
                names |= self._containing(at)
            at = short[state]
            while at > 0:
                if matched >= length[at]:
                    hit = max(hit, length[at])
                    names |= self.whole[at]
                at = short[link[at]]
            if hit:
                start = i - hit
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append([start, i])

    def find(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Hit spans of word positions, and the names of the items found."""
        spans: list[list[int]] = []
        names: set[str] = set()
        if len(words) >= self.shortest:
            ids = np.array(list(map(self.vocabulary.get, words, repeat(-1))), dtype=np.int32)
            unknown = np.concatenate(([-1], np.flatnonzero(ids < 0), [len(ids)]))
            for k in np.flatnonzero(np.diff(unknown) > self.shortest):
                first, last = int(unknown[k]) + 1, int(unknown[k + 1])
                self._stream(ids[first:last].tolist(), first, spans, names)
        return spans, names


def item_blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Items with their words, in blocks of about BLOCK_WORDS words."""
    block, size = [], 0
    rows = benchmark.where(F.col(item_id).isNotNull() & F.col(text).isNotNull())
    for name, body in rows.select(F.col(item_id).cast("string"), text).toLocalIterator():
        if words := alphanumeric_words(body.encode()):
            block.append((name, words))
            size += len(words)
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _search(automaton: Broadcast):
    """For map_texts: what the items of one automaton have in common with each text."""

    def prepare():
        find = automaton.value.find

        def compute(texts: list[bytes | None]) -> list[pa.Array]:
            counts, spans, items = [], [], []
            for raw in texts:
                words = alphanumeric_words(raw or b"")
                where, names = find(words)
                counts.append(len(words))
                spans.append(where)
                items.append(sorted(names))
            return [
                pa.array(counts, pa.int64()),
                pa.array(spans, pa.list_(pa.list_(pa.int64()))),
                pa.array(items, pa.list_(pa.string())),
            ]

        return compute

    return prepare


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    keep: list[str] | None = None,
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    coverage: int = COVERAGE,
) -> DataFrame:
    """Mark what each document shares with test items.

    Adds n_words, hit_spans (pairs of first word and end, counted from 0),
    items (ids of items found, sorted as strings), n_hit, n_items and
    contaminated (n_hit > 0 and n_hit * coverage >= n_words). `keep` names the
    columns to carry along. A null or empty text has no words and is clean;
    repeated rows are judged alike; items without id or words are ignored; with
    no items every document is clean.
    """
    context = docs.sparkSession.sparkContext
    kept = list(docs.columns if keep is None else keep)
    blocks = item_blocks(benchmark, item_id, item_text)
    block, found = next(blocks, []), None
    while block is not None:
        automaton, following = context.broadcast(ItemAutomaton(block, window)), next(blocks, None)
        if found is None:
            found = map_texts(docs, _search(automaton), HITS, text, kept if following is None else [*kept, text])
        else:
            earlier = staged(found, "passages").withColumnsRenamed({"hit_spans": "earlier_spans", "items": "earlier_items"})
            found = (
                map_texts(earlier, _search(automaton), HITS, text)
                .withColumn("hit_spans", _merged(F.concat("earlier_spans", "hit_spans")))
                .withColumn("items", F.array_sort(F.array_union("earlier_items", "items")))
                .drop("earlier_spans", "earlier_items")
            )
        block = following
    carried = [c for c in kept if c.lower() not in {*HITS.names, "n_hit", "n_items", "contaminated"}]
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select(*(f"`{c}`" for c in carried), *HITS.names, n_hit.alias("n_hit")).withColumns(
        {
            "n_items": F.size("items").cast("long"),
            "contaminated": (F.col("n_hit") > 0) & (F.col("n_hit") * coverage >= F.col("n_words")),
        }
    )


def _merged(spans):
    """Join overlapping or touching spans of one document."""

    def add(done, span):
        last = F.try_element_at(done, F.lit(-1))
        joined = F.array(last[0], F.greatest(last[1], span[1]))
        return F.when(
            (F.size(done) > 0) & (last[1] >= span[0]),
            F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined)),
        ).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.expr("cast(array() as array<array<bigint>>)"), add)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Documents that are not contaminated, with their columns as they were."""
    marked = docs.select(F.struct(*(f"`{c}`" for c in docs.columns)).alias("doc"), F.col(text).alias("body"))
    return find_passages(marked, benchmark, "body", ["doc"]).where(~F.col("contaminated")).select("doc.*")


def _without(text: bytes, spans: list[list[int]]) -> bytes:
    """A text without the words of the given spans and what stands between them."""
    inside = np.frombuffer(text.translate(WORD_BYTES), np.uint8) != ord(" ")
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))  # start and end of each word
    parts, at = [], 0
    for first, end in spans:
        parts.append(text[at : edges[2 * first]])
        at = edges[2 * end - 1]
    return b"".join([*parts, text[at:]])


def cut_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """All documents, with passages of test items cut out of their texts.

    For documents that are worth keeping although they quote an item: each span
    of hit words goes, from the first letter of its first word to the last of its
    last, and everything else stays as it was. What a cut brings together is not
    searched again. Other columns are unchanged; null texts stay null.
    """
    rows = docs.select(F.struct(*(f"`{c}`" for c in docs.columns)).alias("doc"), F.col(text).alias("body"))
    found = find_passages(rows, benchmark, "body", ["doc", "body"], window=window).select("doc", "body", "hit_spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "body"):
                rows = zip(raw_texts(part, "body"), part.column("hit_spans").to_pylist())
                texts = pa.array([_without(raw, spans) if spans else raw for raw, spans in rows], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc"), texts.cast(pa.string())], ["doc", "body"])

    made = found.mapInArrow(cut, StructType([found.schema["doc"], found.schema["body"]]))
    return made.select(*(F.col("body").alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns))


def passage_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document: words, words hit by test items, and which items those are."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    found = find_passages(docs, spark.read.parquet(f"{base}/benchmark.parquet"), keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )
