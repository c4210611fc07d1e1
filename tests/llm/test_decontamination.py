"""Passages of test items in documents, against a search of every window."""

import random
import re

from larder.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, window=13):
    doc, hit, names = words(text), set(), set()
    for name, body in items:
        item = words(body)
        size = min(window, len(item))
        for k in range(len(item) - size + 1 if item else 0):
            for i in range(len(doc) - size + 1):
                if doc[i : i + size] == item[k : k + size]:
                    hit |= set(range(i, i + size))
                    names.add(str(name))
    return len(doc), len(hit), sorted(names)


def rows():
    rng = random.Random(5)
    vocabulary = ["a", "b", "C", "é", "d4", "Ünder"]
    say = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, say(rng.choice([3, 9, 13, 20, 30]))) for i in range(12)] + [(90, "..."), (91, None), (None, "x y"), (3, say(15))]
    docs = [None, "", "!?", "a" * 50_000]
    for _ in range(60):
        inside = rng.choice(items)[1] or ""
        docs.append(f"{say(rng.randint(0, 40))}, {inside.replace(' ', '. ')}\n{say(rng.randint(0, 300))}")
    return list(enumerate(docs + docs[-3:])), items


def found(spark, docs, items):
    d = spark.createDataFrame([(i, t, 7) for i, t in docs], "doc_id long, text string, N_Words int")
    b = spark.createDataFrame(items, "item_id int, text string")
    return {r.doc_id: r for r in decontamination.find_passages(d, b).collect()}


def test_matches_a_search_of_every_window(spark):
    docs, items = rows()
    got = found(spark, docs, items)
    for i, text in docs:
        n, hit, names = brute(text, [x for x in items if x[0] is not None])
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (n, hit, names)
        assert got[i].contaminated == (hit > 0 and 20 * hit >= n)


def test_many_blocks_of_items_give_the_same(spark, monkeypatch):
    docs, items = rows()
    whole = found(spark, docs, items)
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 40)
    assert found(spark, docs, items) == whole


def test_no_items_and_no_documents(spark):
    docs, items = rows()
    assert not any(r.contaminated for r in found(spark, docs, []).values())
    assert found(spark, [], items) == {}


def test_removal_keeps_clean_documents_as_they_are(spark):
    item = " ".join(f"w{i}" for i in range(20))
    docs = [(1, f"Before. {item}", "x"), (2, "Nothing here", None), (3, None, "x"), (4, f"{item} " + "z " * 5000, "y")]
    d = spark.createDataFrame(docs, "doc_id long, text string, items string")
    kept = decontamination.remove_contaminated(d, spark.createDataFrame([(1, item)], "item_id int, text string"))
    assert kept.columns == d.columns
    assert sorted(map(tuple, kept.collect())) == docs[1:]


def test_cutting_takes_out_hit_words_only(spark, monkeypatch):
    docs, items = rows()
    d = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, body string")
    b = spark.createDataFrame(items, "item_id int, text string")
    spans = {r.doc_id: r.hit_spans for r in decontamination.find_passages(d, b).collect()}
    want = {}
    for i, text in docs:
        out, at = "", 0
        places = [m.span() for m in WORD.finditer(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]
        for first, end in spans[i]:
            out, at = out + text[at : places[first][0]], places[end - 1][1]
        want[i] = text if text is None else out + text[at:]
    for size in (decontamination.BLOCK_WORDS, 40):
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", size)
        cut = decontamination.cut_passages(d, b)
        assert cut.columns == d.columns
        assert {r.doc_id: r.text for r in cut.collect()} == want


def test_each_task_searches_with_one_automaton(spark, monkeypatch):
    docs, items = rows()
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 40)
    found = decontamination.find_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string")
    )
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
