"""Spans of personal data, against plain patterns. All data here is made up for the test."""

import random
import re

from larder.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or kind == "ip" and all(int(x) <= 255 for x in m[0].split("."))
                or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits)
                or kind == "phone" and 8 <= len(digits) <= 15
            ):
                out.append((kind, m.start(), m.end()))
    return out


def texts():
    rng = random.Random(8)
    pieces = ["4111 1111 1111 1111", "4111111111111112", "10.0.0.255", "1.2.3.4.5", "300.1.1.1", "jo.e@ex-a.co", "@", ".", "+49 (30) 555-0142"]
    pieces += ["a@b.c_d@e.f", "+1", "7", " ", "é𝒳", "-", "word ", "%", "001.002.3.4", "x@y", "(", "\n", "5500-0000-0000-0004"]
    mixed = ["".join(rng.choices(pieces, k=rng.randint(1, 30))) for _ in range(400)]
    return [None, "", "7" * 30_000, "a." * 20_000 + "@b.c", "1." * 10_000, "+1" * 9_000, "9 " * 20_000, *mixed, *mixed[:3]]


def test_strict_spans_are_those_of_the_plain_patterns(spark):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, spans string")
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).select("doc.doc_id", "spans").collect()}
    for i, text in rows:
        assert [(s.kind, s.start, s.end) for s in got[i] if s.strict] == plain_spans(text), text


def test_classifier_adds_other_forms_and_leaves_plain_text(spark):
    say = ["write to jo (at) example (dot) com now", "token = \"0641917ea4e9feb9cda8\"", "phone: (030) 555-0142 today", "mail a.b@example.com"]
    clean = ["see item 12 345 6789 here", "He was at that dot", "in 2024, 10 of 20", "version 1.2", None]
    docs = spark.createDataFrame([(t,) for t in say * 30 + clean * 30], "text string")
    masked = {r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked == {"write to [EMAIL] now", "[SECRET]\"", "phone: [PHONE] today", "mail [EMAIL]", *clean}


def test_masking_keeps_columns_and_counts_code_points(spark):
    docs = spark.createDataFrame([("𝒳é 4111 1111 1111 1111, a@1.2.3.4!", 1), ("", 2)], "text string, body int")
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert sorted(map(tuple, masked.collect())) == [("", 2), ("𝒳é [CARD], [EMAIL]!", 1)]
    assert personal_data.mask_personal_data(docs.limit(0)).count() == 0


def test_a_long_secret_is_masked_to_its_end(spark):
    key = "a1B2c3D4" * 500  # made up for the test
    docs = spark.createDataFrame([(1, f"login with password={key} today")], "doc_id int, text string")
    assert personal_data.mask_personal_data(docs).first().text == "login with [SECRET] today"


def test_thousands_of_spans_in_one_text(spark):
    pieces = ["ann.b@example.com", "10.0.0.255", "jo (at) example (dot) com", "+49 (30) 555-0142", "é𝒳 plain"]  # made up for the test
    marks = ["[EMAIL]", "[EMAIL]", "[EMAIL]", "[PHONE]", "é𝒳 plain"]
    pieces[1], marks[1] = "x@1.2.3.4", "[EMAIL]"  # an address whose host is an ip: two spans, one mark
    rng = random.Random(4)
    order = [rng.randrange(5) for _ in range(20_000)]
    text = "; ".join(pieces[i] for i in order)
    docs = spark.createDataFrame([(1, text)], "doc_id int, text string")
    spans = personal_data.find_personal_data(docs).first().spans
    assert [(s.kind, s.start, s.end) for s in spans if s.strict] == plain_spans(text)
    assert personal_data.mask_personal_data(docs).first().text == "; ".join(marks[i] for i in order)


def test_a_loose_span_gives_way_to_a_strict_one(spark):
    # Made up for the test. The second number also has the loose form, from its fourth character on.
    text = "write to ann@example.com now, or call 555 010 0142 and +1 555 010 0142."
    docs = spark.createDataFrame([(text,)] * 5, "text string")
    always = {name: 0.0 for name in personal_data.FEATURES} | {"bias": 1.0}
    for row in personal_data.find_personal_data(docs, weights=always).collect():
        strict = [(s.start, s.end) for s in row.spans if s.strict]
        loose = [(s.start, s.end) for s in row.spans if not s.strict]
        assert len(strict) == 2 and loose == [(text.index("555 010"), text.index(" and"))]
