"""Remove passages that occur earlier in the corpus, byte for byte.

A byte goes if a window of 100 bytes around it also starts at an earlier place.
In the order of all suffixes, windows that begin alike stand together, so one
that has an equal neighbour with a smaller position is a later copy (its longest
previous factor is as long as the window).

Sorting every suffix of a large corpus in one place is out of reach, so suffixes
are dealt out by content. Each window has an anchor: of the short strings in it,
the one with the smallest hash. Equal windows have equal anchors in the same
place, so they meet. Neighbouring windows mostly share their anchor and travel as
one run. Runs that are equal as a whole are settled by their hash; only where
runs share an anchor but differ, at the edges of copies, are their suffixes sorted.
An anchor in very many different runs, such as a phrase that much of the corpus
uses, would gather all of them in one task. Its runs are split into single windows,
which are dealt out by their own hashes and settled by them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from larder.llm.texts import slices
from larder.workspace import staged

WINDOW = 100
#: Bytes of an anchor.
ANCHOR = 32
#: Windows worked on at a time, in each Python worker.
BLOCK = 1 << 19
#: Text of which one task gets the runs.
BUCKET_BYTES = 24 << 20
#: Different runs of one anchor whose text one task compares (up to 168 bytes each).
#: With more, the anchor's windows are compared one by one, in many tasks.
ANCHOR_RUNS = 1 << 15
#: Stands for the anchor of such runs.
SPLIT = 0

_RNG = np.random.default_rng(7)
#: A random number for each byte, and powers of an odd number and of its inverse modulo 2**64.
BYTE_VALUES = _RNG.integers(0, 2**64, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
POSITION_BITS = np.uint64(24)

RUNS = "bucket int, anchor binary, run binary, doc binary, start binary, size binary"
TEXTS = f"{RUNS}, text binary"
SPANS = "doc_id long, asked boolean, anchor binary, start binary, size binary"


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate((out, out * np.uint64(pow(base, len(out), 1 << 64))))
    return out[:n]


class Hasher:
    """Hashes of any substring of a block, from sums over its prefixes."""

    up = down = np.ones(0, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(Hasher.up) < len(data) + 1:
            n = max(len(data) + 1, BLOCK + WINDOW)
            Hasher.up, Hasher.down = _powers(BASE, n), _powers(pow(BASE, -1, 1 << 64), n)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * Hasher.up[: len(data)], dtype=np.uint64)))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * Hasher.down[start])

    def every(self, size: int) -> np.ndarray:
        return _mixed((self.sums[size:] - self.sums[:-size]) * Hasher.down[: len(self.sums) - size])


def _mixed(x: np.ndarray) -> np.ndarray:
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _lowest(keys: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` keys in a row."""
    reach = 1
    while reach * 2 <= width:
        keys = np.minimum(keys[:-reach], keys[reach:])
        reach *= 2
    return np.minimum(keys[: len(keys) - (width - reach)], keys[width - reach :]) if width > reach else keys


def runs(data: np.ndarray, usable: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with a common anchor: anchor hash, run hash, start and number of windows.

    `usable` tells for each window of `data` whether it lies within one document.
    """
    found = []
    for at in range(0, len(usable), BLOCK):
        ok = usable[at : at + BLOCK]
        hasher = Hasher(data[at : at + len(ok) + WINDOW - 1])
        keys = hasher.every(ANCHOR)
        # The smallest hash, and of equal ones the first: positions are the low bits.
        keys = keys >> POSITION_BITS << POSITION_BITS | np.arange(len(keys), dtype=np.uint64)
        low = _lowest(keys, WINDOW - ANCHOR + 1)
        first = np.concatenate(([0], np.flatnonzero((low[1:] != low[:-1]) | (ok[1:] != ok[:-1])) + 1))
        size = np.diff(np.concatenate((first, [len(ok)])))
        first, size = first[ok[first]], size[ok[first]]
        low = low[first]
        place = (low & np.uint64((1 << 24) - 1)) - first.astype(np.uint64)
        whole = hasher.of(first, first + size + WINDOW - 1)
        found.append((low >> POSITION_BITS, _mixed(whole + place), first + at, size))
    return tuple(np.concatenate(c) for c in zip(*found))


def _packed(*columns: np.ndarray) -> list[bytes]:
    return [c.tobytes() for c in columns]


def _groups(by: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each stretch of equal values."""
    edges = np.concatenate(([0], np.flatnonzero(by[1:] != by[:-1]) + 1, [len(by)])) if len(by) else np.zeros(1, int)
    return zip(edges[:-1].tolist(), edges[1:].tolist())


def _dealt(n_buckets: int, anchor: np.ndarray, run: np.ndarray, doc: np.ndarray, start: np.ndarray, size: np.ndarray) -> list[list]:
    """A row for each bucket, with the runs whose anchors belong to it.

    Runs come in order of their places. Of equal ones only the first is sent;
    later ones are known to be copies, and go along without an anchor.
    """
    by_run = np.argsort(run, kind="stable")
    later = np.zeros(len(run), bool)
    later[by_run[1:]] = run[by_run[1:]] == run[by_run[:-1]]
    rows = []
    if later.any():
        rows.append([int(doc[0]) % n_buckets, b"", b"", *_packed(doc[later], start[later], size[later])])
    bucket = (anchor % np.uint64(n_buckets)).astype(np.int32)
    sent = np.flatnonzero(~later)
    sent = sent[np.argsort(bucket[sent], kind="stable")]
    brief = (anchor >> np.uint64(8)).astype(np.uint32)
    for i, j in _groups(bucket[sent]):
        one = sent[i:j]
        rows.append([int(bucket[one[0]]), *_packed(brief[one], run[one], doc[one], start[one], size[one])])
    return rows


def _send_runs(n_buckets: int):
    """Deal the runs of each slice of texts out to buckets by anchor.

    A passage that half the corpus shares reaches its bucket once a slice, not
    once a document.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                ids = part.column("doc_id").to_numpy()
                texts = part.column("text").cast(pa.binary()).to_pylist()
                order = [i for i in np.unique(ids, return_index=True)[1].tolist() if len(texts[i]) >= WINDOW]
                if not order:
                    continue
                data = np.frombuffer(b"".join([texts[i] for i in order]), np.uint8)
                ends = np.cumsum([len(texts[i]) for i in order])
                edge = np.zeros(len(data) + 1, np.int8)
                edge[ends - WINDOW + 1] += 1
                edge[ends] -= 1
                anchor, run, start, size = runs(data, np.cumsum(edge[: len(data) - WINDOW + 1], dtype=np.int8) == 0)
                at = np.searchsorted(ends, start, "right")
                doc, start = ids[order][at], (start - np.concatenate(([0], ends))[at]).astype(np.int32)
                yield _batch(_dealt(n_buckets, anchor, run, doc, start, size.astype(np.uint8)), RUNS_SCHEMA)

    return send


RUNS_SCHEMA = pa.schema([("bucket", pa.int32()), *((n, pa.binary()) for n in ("anchor", "run", "doc", "start", "size"))])
SPANS_SCHEMA = pa.schema([("doc_id", pa.int64()), ("asked", pa.bool_()), *((n, pa.binary()) for n in ("anchor", "start", "size"))])
TEXTS_SCHEMA = RUNS_SCHEMA.append(pa.field("text", pa.binary()))


def _batch(rows: list[list], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)] if rows else [pa.array([], t) for t in schema.types], schema=schema)


def _read(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def _by_document(asked: bool, doc: np.ndarray, start: np.ndarray, size: np.ndarray, anchor: np.ndarray | None = None) -> list[list]:
    """A row for each document, with its runs; anchors only for runs that are asked for."""
    anchor = np.zeros(len(doc), np.uint8) if anchor is None else anchor
    order = np.argsort(doc, kind="stable")
    doc, anchor, start, size = doc[order], anchor[order], start[order], size[order]
    return [[int(doc[i]), asked, *_packed(anchor[i:j], start[i:j], size[i:j])] for i, j in _groups(doc)]


def _compare_runs(table: pa.Table) -> pa.Table:
    """Of a bucket's runs: copies of earlier runs, and runs whose text is asked for.

    Text is needed where an anchor has several different runs; the first of each
    will do, since the others are copies as a whole. Where they are more than
    ANCHOR_RUNS, they are asked for under the anchor SPLIT.
    """
    known = table.filter(pc.equal(pc.binary_length(table.column("run")), 0))
    rows = _by_document(False, *(_read(known, n, k) for n, k in (("doc", np.int64), ("start", np.int32), ("size", np.uint8))))
    table = table.filter(pc.greater(pc.binary_length(table.column("run")), 0))
    anchor, run = _read(table, "anchor", np.uint32), _read(table, "run", np.uint64)
    doc, start, size = _read(table, "doc", np.int64), _read(table, "start", np.int32), _read(table, "size", np.uint8)
    # Unique anchors are most; leave them out before sorting by all.
    order = np.argsort(anchor, kind="stable")
    same = anchor[order][1:] == anchor[order][:-1]
    order = order[np.concatenate((same, [False])) | np.concatenate(([False], same))] if len(order) else order
    order = order[np.lexsort((start[order], doc[order], run[order], anchor[order]))]
    anchor, run, doc, start, size = anchor[order], run[order], doc[order], start[order], size[order]
    if len(order):
        head = np.concatenate(([True], (run[1:] != run[:-1]) | (anchor[1:] != anchor[:-1])))
        lead = np.maximum.accumulate(np.where(head, np.arange(len(head)), 0))
        copy = (doc != doc[lead]) | (start != start[lead])  # a repeated row is no copy of itself
        rows += _by_document(False, doc[copy], start[copy], size[copy])
        heads = np.flatnonzero(head)
        _, which, runs_of = np.unique(anchor[heads], return_inverse=True, return_counts=True)
        many = runs_of[which]
        asked, many = heads[many > 1], many[many > 1]
        named = np.where(many > ANCHOR_RUNS, np.uint32(SPLIT), anchor[asked])
        rows += _by_document(True, doc[asked], start[asked], size[asked], named)
    return pa.Table.from_batches([_batch(rows, SPANS_SCHEMA)])


def _each_window(size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every window of runs of given sizes: its run, and its place in it."""
    owner = np.repeat(np.arange(len(size)), size)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)


def _dealt_windows(n_buckets: int, entries: list[tuple[int, int, int, bytes]]) -> list[list]:
    """The windows of runs, each as a run of its own with its hash for an anchor."""
    doc, start, size, text = zip(*sorted(set(entries)))
    doc, start, size = np.array(doc, np.int64), np.array(start, np.int32), np.array(size, np.int64)
    owner, step = _each_window(size)
    first = (np.cumsum(size + WINDOW - 1) - (size + WINDOW - 1))[owner] + step
    window = Hasher(np.frombuffer(b"".join(text), np.uint8)).of(first, first + WINDOW)
    return _dealt(n_buckets, window, window, doc[owner], start[owner] + step.astype(np.int32), np.ones(len(owner), np.uint8))


def _send_texts(n_buckets: int):
    """Deal out the text of the runs that were asked for, by anchor.

    Runs to be split go to as many buckets of their own, window by window.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found: dict[int, list] = {}
                split: list[tuple[int, int, int, bytes]] = []
                columns = (part.column(n).to_pylist() for n in ("doc_id", "anchor", "start", "size"))
                for doc, anchors, starts, sizes, text in zip(*columns, part.column("text").cast(pa.binary()).to_pylist()):
                    numbers = (np.frombuffer(b"".join(c), k).tolist() for c, k in ((anchors, np.uint32), (starts, np.int32), (sizes, np.uint8)))
                    for anchor, start, size in zip(*numbers):
                        to = split if anchor == SPLIT else found.setdefault(anchor % n_buckets, [])
                        to.append((doc, start, size, text[start : start + size + WINDOW - 1]))
                rows = []
                for bucket, entries in found.items():
                    doc, start, size, text = zip(*entries)
                    rows.append([bucket, None, None, *_packed(np.array(doc, np.int64), np.array(start, np.int32), np.array(size, np.uint8)), b"".join(text)])
                yield _batch(rows, TEXTS_SCHEMA)
                few = BLOCK // (2 * WINDOW)
                for i in range(0, len(split), few):
                    rows = _dealt_windows(n_buckets, split[i : i + few])
                    yield _batch([[n_buckets + bucket, *rest, None] for bucket, *rest in rows], TEXTS_SCHEMA)

    return send


def _ranks(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Ranks of pairs of ranks."""
    both = high.astype(np.uint64) << np.uint64(32) | low.astype(np.uint64)
    order = np.argsort(both)
    both = both[order]
    out = np.empty(len(both), np.uint32)
    out[order] = np.cumsum(np.concatenate(([0], both[1:] != both[:-1])), dtype=np.uint32)
    return out


def copied_windows(text: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Which of `windows` (starts, in order) equal an earlier one of them.

    Suffixes are ranked by their first 4 bytes, then by doubling lengths, and by
    two overlapping halves for a window. Equal ranks stand together in suffix
    order; with positions in order, the neighbour before is the earlier match.
    """
    padded = np.concatenate((text, np.zeros(WINDOW, np.uint8))).astype(np.uint32)
    rank = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
    reach = 4
    while reach * 2 <= WINDOW:
        rank = _ranks(rank[:-reach], rank[reach:])
        reach *= 2
    rank = _ranks(rank[windows], rank[windows + WINDOW - reach])
    order = np.argsort(rank, kind="stable")
    copied = np.zeros(len(windows), bool)
    copied[order[1:]] = rank[order[1:]] == rank[order[:-1]]
    return copied


def _compare_texts(table: pa.Table) -> pa.Table:
    """Copies of earlier windows among a bucket's runs, or among single windows."""
    if table.column("text").null_count:
        # Different windows whose anchors agree by chance are asked for; no one needs to answer.
        copies = _compare_runs(table)
        return copies.filter(pc.invert(copies.column("asked")))
    doc, start = _read(table, "doc", np.int64), _read(table, "start", np.int32)
    size, text = _read(table, "size", np.uint8).astype(np.int64), _read(table, "text", np.uint8)
    first = np.cumsum(size + WINDOW - 1) - (size + WINDOW - 1)
    order = np.lexsort((start, doc))
    again = np.concatenate(([False], (np.diff(doc[order]) == 0) & (np.diff(start[order]) == 0)))
    order = order[~again]
    doc, start, size, first = doc[order], start[order], size[order], first[order]
    owner, step = _each_window(size)
    copied = copied_windows(text, first[owner] + step)
    owner, place = owner[copied], (start[owner] + step)[copied]
    head = np.concatenate(([True], (np.diff(owner) != 0) | (np.diff(place) != 1)))[: len(owner)]
    heads = np.flatnonzero(head)
    length = np.diff(np.concatenate((heads, [len(owner)])))
    rows = _by_document(False, doc[owner[heads]], place[heads].astype(np.int32), length.astype(np.uint8))
    return pa.Table.from_batches([_batch(rows, SPANS_SCHEMA)])


KEPT = StructType([StructField("n_bytes", LongType()), StructField("n_removed", LongType()), StructField("n_spans", LongType()), StructField("kept", BinaryType())])


def _cut(text: bytes, starts: list[bytes] | None, sizes: list[bytes] | None) -> tuple[int, int, int, bytes]:
    if not starts:
        return len(text), 0, 0, text
    start, size = np.frombuffer(b"".join(starts), np.int32), np.frombuffer(b"".join(sizes), np.uint8)
    edge = np.zeros(len(text) + 1, np.int32)
    np.add.at(edge, start, 1)
    np.add.at(edge, start + size.astype(np.int32) + WINDOW - 1, -1)
    gone = np.cumsum(edge[:-1]) > 0
    return len(text), int(gone.sum()), int(gone[0]) + int((gone[1:] > gone[:-1]).sum()), np.frombuffer(text, np.uint8)[~gone].tobytes()


def remove_repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Cut every byte covered by a 100-byte string that also starts earlier.

    Earlier means in a document with a smaller id, or further ahead in the same
    one; the first occurrence stays. Returns the id column, n_bytes, n_removed,
    n_spans (stretches removed) and kept, the other bytes of the text in UTF-8; a
    cut may fall inside a character. Null texts are empty. Ids must be unique
    integers: rows that repeat an id and its text count as one document and give
    its result each time; rows without an id are kept whole and match nothing.
    """
    body = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    long = body.where(f"doc_id is not null and octet_length(text) >= {WINDOW}")
    total = long.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    n = total // BUCKET_BYTES + 8
    sent = long.mapInArrow(_send_runs(n), RUNS)
    spans = staged(sent.groupBy("bucket").applyInArrow(_compare_runs, SPANS), "repeats")
    lists = [F.collect_list(c).alias(c) for c in ("anchor", "start", "size")]
    asked = spans.where("asked").groupBy("doc_id").agg(*lists)
    texts = long.join(asked, "doc_id").mapInArrow(_send_texts(n), TEXTS)
    more = texts.groupBy("bucket").applyInArrow(_compare_texts, SPANS)
    copies = spans.where("not asked").unionAll(more).groupBy("doc_id").agg(*lists[1:])
    joined = body.join(copies, "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = zip(part.column("text").cast(pa.binary()).to_pylist(), part.column("start").to_pylist(), part.column("size").to_pylist())
                made = [pa.array(c, t) for c, t in zip(zip(*(_cut(*r) for r in rows)), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *made], ["doc_id", *KEPT.names])

    return joined.mapInArrow(cut, StructType([StructField("doc_id", LongType()), *KEPT])).withColumnRenamed("doc_id", doc_id)


def repeated_passage_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document: bytes, bytes removed, stretches removed, and a digest of the rest."""
    kept = remove_repeated_passages(spark.read.parquet(f"{base}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
