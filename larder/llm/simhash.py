"""Near-duplicate documents by SimHash fingerprints and pivot distances.

Fingerprints that differ in few bits agree in some blocks of bits, which bring
them together. Within such a bucket a table of Hamming distances to reference
fingerprints rules out pairs: by the triangle inequality two fingerprints differ
in at least as many bits as their distances to any one reference do. Only pairs
that pass are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh64_digest

from larder.llm.components import components
from larder.llm.texts import map_texts, spaced_words
from larder.workspace import staged

#: Words in a shingle, and differing bits up to which fingerprints link.
SHINGLE_WORDS = 3
MAX_BITS = 3
#: The seed that Spark's own xxhash64 uses too.
HASH_SEED = 42
#: Reference fingerprints: fixed random bits.
PIVOTS = np.random.default_rng(1).integers(0, 2**64, 16, dtype=np.uint64)
#: The eight bits of every byte, first bit first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
BYTE_OFFSETS = np.arange(8) * 256

FINGERPRINT = StructType([StructField("fingerprint", LongType())])


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash: each bit as in over half of the shingles' hashes."""
    words = spaced_words(text or b"")
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    stops = ends[shingle_words - 1 :] if n > 1 else ends[-1:]
    votes = np.zeros((8, 8), np.int64)
    for k in range(0, n, 1 << 16):
        cuts = zip(starts[k : min(n, k + (1 << 16))].tolist(), stops[k : k + (1 << 16)].tolist())
        hashes = np.frombuffer(b"".join([xxh64_digest(joined[i:j], HASH_SEED) for i, j in cuts]), np.uint8)
        votes += np.bincount((hashes.reshape(-1, 8) + BYTE_OFFSETS).ravel(), minlength=2048).reshape(8, 256) @ BITS
    return int.from_bytes(np.packbits(votes.ravel() * 2 > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, keep: list[str], text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The columns `keep` and each text's fingerprint."""

    def prepare():
        return lambda texts: [pa.array([fingerprint(t, shingle_words) for t in texts], pa.int64())]

    return map_texts(docs, prepare, FINGERPRINT, text, keep)


def block_masks(max_bits: int) -> list[int]:
    """Signed masks of two blocks of bits out of max_bits + 2.

    Bits that differ spoil at most max_bits blocks, so two blocks at least are
    equal, and linked fingerprints agree under one of the masks.
    """
    edges = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    blocks = [(1 << j) - (1 << i) for i, j in zip(edges, edges[1:])]
    return [(a | b) - (1 << 64 if (a | b) >> 63 else 0) for a, b in combinations(blocks, 2)]


def linked(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Positions of links that connect all fingerprints of a bucket that chains of links connect.

    Whatever is linked already needs no further comparison, so thousands of
    near-equal fingerprints give as many links, not their square.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    rest, links = np.arange(len(prints)), []
    while len(rest) > 1:
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            close = np.flatnonzero(np.abs(table[rest] - table[at]).max(axis=1) <= max_bits)
            close = close[np.bitwise_count(prints[rest[close]] ^ prints[at]) <= max_bits]
            found = rest[close].tolist()
            links += [(at, other) for other in found]
            reached += found
            rest = np.delete(rest, close)
    return links


def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Fingerprints and ids of each bucket with two members or more, from rows sorted by bucket."""
    held: list[np.ndarray] = []
    for batch in batches:
        rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        if held and len(rows[0]) and (rows[:2, 0] == held[-1][:2, -1]).all():
            same = int((rows[:2] == rows[:2, :1]).all(axis=0).argmin()) or rows.shape[1]
            held.append(rows[:, :same])
            rows = rows[:, same:]
        if not rows.shape[1]:
            continue
        if held:
            whole = np.concatenate(held, axis=1)
            if whole.shape[1] > 1:
                yield whole[2].view(np.uint64), whole[3]
        starts = np.concatenate(([0], np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1, [rows.shape[1]]))
        for k in np.flatnonzero(np.diff(starts[:-1]) > 1):
            part = rows[:, starts[k] : starts[k + 1]]
            yield np.ascontiguousarray(part[2]).view(np.uint64), part[3]
        held = [rows[:, starts[-2] :]]
    if held:
        whole = np.concatenate(held, axis=1)
        if whole.shape[1] > 1:
            yield whole[2].view(np.uint64), whole[3]


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between ids whose fingerprints differ in up to `max_bits` bits.

    `prints` holds distinct fingerprints and an id for each. The links connect
    exactly what all close pairs would connect, without listing every pair.
    """
    keys = F.array(
        *(F.struct(F.lit(i).cast("long").alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(block_masks(max_bits)))
    )
    keyed = prints.select(F.inline(keys), "fingerprint", "id")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, ids in buckets(batches):
            if pairs := linked(values, max_bits):
                at = np.array(pairs)
                yield pa.RecordBatch.from_arrays([pa.array(ids[at[:, 0]]), pa.array(ids[at[:, 1]])], ["a", "b"])

    return keyed.repartition("mask", "bits").sortWithinPartitions("mask", "bits").mapInArrow(link, "a long, b long")


def _groups(docs: DataFrame, text: str, doc_id: str, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """Every row's key and fingerprint, and for each fingerprint the least key of its group.

    Fingerprints are the nodes of the graph, so a repeated id links nothing.
    """
    keyed = docs.select(_key(text, doc_id).alias("key"), F.col(text).alias("text"))
    prints = staged(fingerprints(keyed, ["key"], "text", shingle_words), "simhash")
    nodes = staged(prints.groupBy("fingerprint").agg(F.min("key").alias("key")), "simhash")
    linked_prints = components(fingerprint_links(nodes.select("fingerprint", F.col("fingerprint").alias("id")), max_bits))
    members = nodes.join(linked_prints.withColumnRenamed("id", "fingerprint"), "fingerprint", "left")
    members = members.select("fingerprint", "key", F.coalesce("component", "fingerprint").alias("component"))
    least = members.groupBy("component").agg(F.min("key").alias("least"))
    return prints, members.join(least, "component").select("fingerprint", "least")


def _key(text: str, doc_id: str) -> Column:
    """Orders rows by id, those without one last, and then by a hash of the text."""
    number = F.col(doc_id).cast("long")
    return F.struct(number.isNull().alias("unnamed"), number.alias("id"), F.xxhash64(text).alias("hash"))


def near_duplicates(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Group documents whose fingerprints chain together by small differences.

    Returns one row per document: the id column, fingerprint (a signed long) and
    component_id, the smallest id of the group. A null or empty text has
    fingerprint 0 and links like any other. Equal fingerprints are one node of
    the graph, however many documents share them. Rows without an id are left
    out; a repeated id gives a row each time.
    """
    named = docs.where(F.col(doc_id).cast("long").isNotNull())
    prints, roots = _groups(named, text, doc_id, shingle_words, max_bits)
    return prints.join(roots, "fingerprint").select(F.col("key.id").alias(doc_id), "fingerprint", F.col("least.id").alias("component_id"))


def keep_one_of_each(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """The document with the smallest id of each group, with its columns as they were.

    Where different texts of a group repeat that id, the smallest hash decides. A
    document without an id is kept if no document of its group has one.
    """
    _, roots = _groups(docs, text, doc_id, shingle_words, max_bits)
    rows = docs.select(F.struct(*(f"`{c}`" for c in docs.columns)).alias("doc"), _key(text, doc_id).alias("key"))
    return rows.join(roots.select(F.col("least").alias("key")), "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def near_duplicate_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and its group of near-duplicates."""
    groups = near_duplicates(spark.read.parquet(f"{base}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
