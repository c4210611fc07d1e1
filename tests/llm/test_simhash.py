"""Fingerprints and groups of near-duplicates, against comparing every pair."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from larder.llm import simhash
from larder.llm.components import components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def test_documents_are_grouped_as_all_pairs_would(spark):
    rng = random.Random(3)
    say = lambda n: [rng.choice("the of and to in is a on it by".split()) + rng.choice(["", "É", "x", "Y"]) for _ in range(n)]
    texts = [None, "", " \n", "One", "one two", "a b c", "A  b\tc", "x " * 40_000]
    for _ in range(12):
        words = say(rng.choice([30, 200, 900]))
        for _ in range(12):
            copy = list(words)
            copy[rng.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    texts += texts[-4:]
    d = spark.createDataFrame([(i + 5, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, fingerprint string")
    got = {r.doc_id: r for r in simhash.near_duplicates(d).collect()}
    prints = {i + 5: plain_fingerprint(t) for i, t in enumerate(texts)}
    want = groups(prints, [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3])
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == want
    kept = simhash.keep_one_of_each(d)
    assert kept.columns == d.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_one_of_each_text_stays_without_ids_and_with_repeated_ones(spark):
    rng = random.Random(8)
    a, b, c = (" ".join(str(rng.randrange(10**6)) for _ in range(40)) for _ in range(3))
    rows = [(1, a), (1, b), (1, a), (5, a), (6, b), (None, c), (None, c), (None, a)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (1, b), (None, c)], key=str)


def test_sparks_hash_is_the_one_used(spark):
    assert spark.range(1).select(F.xxhash64(F.lit("of thé"))).first()[0] % 2**64 == xxh64_intdigest("of thé".encode(), 42)


@pytest.mark.parametrize("flips", [2, 3, 4])
def test_links_of_a_bucket_connect_all_close_fingerprints(flips):
    rng = np.random.default_rng(flips)
    values = [int(rng.integers(2**63)) for _ in range(20)]
    for _ in range(300):
        values.append(values[rng.integers(len(values))] ^ sum(1 << int(b) for b in rng.choice(64, flips, replace=False)))
    close = [(a, b) for a in range(len(values)) for b in range(a) if (values[a] ^ values[b]).bit_count() <= 3]
    assert groups(range(320), simhash.linked(np.array(values, np.uint64), 3)) == groups(range(320), close)


def test_no_documents(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (9, 8), (8, 9)]
    random.Random(1).shuffle(links)
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    want = groups({i for a, b in links if a != b for i in (a, b)}, links[:0] + [x for x in links if x[0] != x[1]])
    assert got == want
