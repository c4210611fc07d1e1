"""Repeated passages, against a table of every window."""

import random

import numpy as np
import pytest

from larder.llm import repeated_passages


def brute(docs, window=100):
    seen, out = set(), {}
    for doc, text in sorted(docs):
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - window + 1):
            piece = data[i : i + window]
            if piece in seen:
                gone |= set(range(i, i + window))
            seen.add(piece)
        spans = sum(i - 1 not in gone for i in gone)
        out[doc] = (len(data), len(gone), spans, bytes(b for i, b in enumerate(data) if i not in gone))
    return out


def corpus(seed):
    rng = random.Random(seed)
    say = lambda n: " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(n))
    shared = [say(rng.randint(5, 90)) for _ in range(12)]
    texts = [None, "", "a" * 700, "a" * 99, "ab" * 400, "x" * 100, "x" * 100]
    for _ in range(70):
        parts = [rng.choice(shared)[rng.randint(0, 9) :] if rng.random() < 0.4 else say(rng.randint(1, 40)) for _ in range(rng.randint(1, 9))]
        texts.append(rng.choice(["\n", " ", ""]).join(parts))
    texts += texts[10:20] + [t[: len(t) // 2] + "!" + t[len(t) // 2 :] for t in texts[20:40]]
    rng.shuffle(texts)
    return list(enumerate(texts, -5))


@pytest.mark.parametrize(
    ("seed", "slice_bytes", "block", "anchor_runs"),
    [(1, 1 << 22, 1 << 19, 1 << 15), (2, 3000, 1 << 19, 1 << 15), (3, 1 << 22, 700, 1 << 15), (4, 3000, 1 << 19, 1), (5, 1 << 22, 700, 3)],
)
def test_same_bytes_are_cut_as_by_brute_force(spark, monkeypatch, seed, slice_bytes, block, anchor_runs):
    monkeypatch.setattr(repeated_passages, "ANCHOR_RUNS", anchor_runs)
    docs = corpus(seed)
    if seed > 1:  # without Spark's workers, so that the changed sizes hold
        want = brute(docs)
        got = in_process(monkeypatch, docs, slice_bytes, block)
    else:
        want = brute(docs)
        table = spark.createDataFrame([*docs, docs[9], (None, "x" * 300)], "doc_id long, text string").withColumnRenamed("doc_id", "id")
        rows = repeated_passages.remove_repeated_passages(table, doc_id="id").collect()
        assert len(rows) == len(docs) + 2
        got = {r.id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows}
        assert got.pop(None) == (300, 0, 0, b"x" * 300)
    assert got == want


def in_process(monkeypatch, docs, slice_bytes, block):
    """The steps between the shuffles, called one after the other."""
    import pyarrow as pa

    from larder.llm import texts

    monkeypatch.setattr(texts, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(repeated_passages, "BLOCK", block)
    long = [(d, t) for d, t in docs if len((t or "").encode()) >= 100]
    batch = pa.RecordBatch.from_arrays([pa.array([d for d, _ in long], pa.int64()), pa.array([t for _, t in long])], ["doc_id", "text"])

    def reduced(batches, compare):
        table = pa.Table.from_batches(batches)
        groups = [table.filter(pa.compute.equal(table["bucket"], b)) for b in set(table["bucket"].to_pylist())]
        return [r for g in groups for r in compare(g).to_pylist()]

    spans = reduced(repeated_passages._send_runs(5)(iter([batch])), repeated_passages._compare_runs)
    asked = {d: [r for r in spans if r["asked"] and r["doc_id"] == d] for d, _ in long}
    columns = {"doc_id": [], "text": [], "anchor": [], "start": [], "size": []}
    for d, t in long:
        if asked[d]:
            for name, value in (("doc_id", d), ("text", t), *((n, [r[n] for r in asked[d]]) for n in ("anchor", "start", "size"))):
                columns[name].append(value)
    spans = [r for r in spans if not r["asked"]]
    spans += reduced(repeated_passages._send_texts(5)(iter([pa.RecordBatch.from_pydict(columns)])), repeated_passages._compare_texts)
    of = lambda d, n: [r[n] for r in spans if r["doc_id"] == d]
    return {d: repeated_passages._cut((t or "").encode(), of(d, "start"), of(d, "size")) for d, t in docs}


def test_no_documents(spark):
    assert repeated_passages.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def phrase_everywhere(n):
    """Documents with one phrase in different surroundings, some of them shared for a while."""
    rng = random.Random(6)
    say = lambda k: "".join(rng.choices("abcdefgh ", k=k))
    near = [say(60) for _ in range(9)]
    letters = say(50_000)
    low = repeated_passages.Hasher(np.frombuffer(letters.encode(), np.uint8)).every(repeated_passages.ANCHOR).argmin()
    phrase = letters[low : low + repeated_passages.ANCHOR]  # the anchor of almost every window that holds it
    return [(i, say(80) + (rng.choice(near) if i % 4 == 0 else say(60)) + phrase + say(90)) for i in range(n)]


def test_a_phrase_in_many_surroundings_is_spread_over_tasks(monkeypatch):
    docs, sizes = phrase_everywhere(1200), {}
    compare = repeated_passages._compare_texts
    monkeypatch.setattr(repeated_passages, "_compare_texts", lambda t: sizes.update({t["bucket"][0].as_py(): t.nbytes}) or compare(t))
    for most in (1 << 15, 50):
        sizes.clear()
        monkeypatch.setattr(repeated_passages, "ANCHOR_RUNS", most)
        assert in_process(monkeypatch, docs, 1 << 22, 1 << 19) == brute(docs)
        largest = max(sizes.values()) / sum(sizes.values())
        assert (largest > 0.6) if most > len(docs) else (largest < 0.3)
