"""Main text of pages. All pages here are made up for the test."""

import random

from larder.llm import page_text


def longest(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        before = list(row)
        for j, y in enumerate(b, 1):
            row[j] = before[j - 1] + 1 if x == y else max(row[j - 1], before[j])
    return row[-1]


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(4)
    for _ in range(300):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(12))] for _ in "ab")
        got = [a[i] for i in sorted(page_text.shared_lines(a, b))]
        rest = iter(b)
        assert len(got) == longest(a, b) and all(x in rest for x in got)


def test_long_pages_are_aligned_in_little_memory():
    lines = list(range(20_000))
    assert len(page_text.shared_lines(lines, lines[::-1] + lines)) == 20_000


def shown(page):
    return [line for kind, line in page_text.page_lines(page) if kind != page_text.NEVER]


def test_a_form_around_the_article_does_not_hide_it():
    assert shown("<body><form id='all'><nav>Menu</nav><article><p>Story</p><form>Name</form></article></form></body>") == ["Story"]


def test_an_unclosed_element_hides_no_more_than_the_one_around_it():
    assert shown("<body><div class='ad'>Buy<p>Story</p><p>More</p></body>") == ["Story", "More"]
    assert shown("<section><div class='ad'>Buy<p>this</p></section><p>Story</p>") == ["Story"]
    assert shown("<div class='ad'><div>Buy</div><p>this</p></div><p class='notice'>Old<p>Story") == ["Story"]


def page(n, body):
    return (
        f"<!DOCTYPE html><html><head><title>t{n}</title><style>p{{}}</style><script>var t='</p>';</script></head><body>"
        f"<div>Welcome to our site</div><nav><ul><li><a href='/x'>Menu {n}</a></li></ul></nav><!-- no --><div class=\"ad top\">Buy {n}</div>"
        f"{body}<p>All rights reserved</p><section id='comments'><div>I like <b>it</b></div></section><footer>&copy; {n}</footer></body></html>"
    )


def test_shared_and_outer_lines_go_and_the_article_stays(spark):
    bodies = {
        1: "<article><h1>One &amp; two</h1><p>First\n  <b>bold</b> line.<br><p>Same in both</p></article>",
        2: "<div>Only <i>here</i></div><p>Same in both</p>",
        3: "<article><p>Same in both</p><p>2 &lt; 3&nbsp;!</p><form><p>Name</p></form></article>",
    }
    rows = [(i, f"https://a.example/en/{i}?q=1", page(i, b), "old") for i, b in bodies.items()]
    rows += [(7, "https://b.example/", page(7, "<p>Alone</p>"), None), (8, None, None, None), (9, "::no url", "", "x"), (10, "http://a.example/en/1", "plain <a href=\"x>text", "")]
    rows.append(rows[0])
    df = spark.createDataFrame(rows, "page_id int, url string, html string, text string")
    got = page_text.main_text(df)
    assert got.columns == ["page_id", "url", "text"]
    texts = sorted((r.page_id, r.text) for r in got.collect())
    one = "One & two\nFirst bold line.\nSame in both"
    assert texts == [
        (1, one),
        (1, one),
        (2, "Only here\nSame in both"),
        (3, "Same in both\n2 < 3 !"),
        (7, "Welcome to our site\nAlone\nAll rights reserved"),
        (8, ""),
        (9, ""),
        (10, "plain text"),
    ]


def texts_of(spark, pages):
    return {r.url: r.text for r in page_text.main_text(spark.createDataFrame(pages, "url string, html string")).collect()}


def test_a_page_meets_the_nearest_path(spark):
    sections = {"aaa/x": "", "news/a": "<p>News desk</p>", "news/b": "<p>News desk</p>", "zzz/x": ""}
    got = texts_of(spark, [(f"http://a.example/{s}/index.html", f"<p>Site</p>{notice}<p>Text of {s}</p>") for s, notice in sections.items()])
    assert got["http://a.example/news/a/index.html"] == "Text of news/a"
    assert got["http://a.example/news/b/index.html"] == "Text of news/b"


def test_copies_do_not_delete_each_other(spark):
    copies = [(f"http://{host}.example/en/{i}", f"<p>Site</p><p>Story</p><footer>{i}</footer>") for host in "ab" for i in range(4)]
    got = texts_of(spark, [*copies, ("http://a.example/en/9", "<p>Site</p><p>Other</p>")])
    assert {got[url] for url, _ in copies[:4]} == {"Story"}
    assert {got[url] for url, _ in copies[4:]} == {"Site\nStory"}


def test_versions_of_a_page_do_not_delete_its_text(spark):
    story = "".join(f"<p>Sentence {i} of a story that two pages carry.</p>" for i in range(5))
    pages = [(f"http://a.example/en/{i}", f"<p>Site</p>{story}<p>Updated {day}</p>") for i, day in enumerate(("Monday", "Tuesday"))]
    got = texts_of(spark, pages)
    assert all("Sentence 4" in text for text in got.values())
    got = texts_of(spark, [*pages, ("http://a.example/en/2", "<p>Site</p><p>Quite another story.</p>")])
    assert got["http://a.example/en/1"].startswith("Sentence 0") and got["http://a.example/en/1"].endswith("Tuesday")
    assert got["http://a.example/en/2"] == "Quite another story."


def test_layout_classes_do_not_hide_the_article():
    text = "<div class='content no-sidebar'><p>One</p></div><div class='sidebar'><article class='post comments-open share'><p>Two</p></article></div>"
    shown = [line for kind, line in page_text.page_lines(text + "<div class='left sidebar'>Three</div>") if kind != page_text.NEVER]
    assert shown == ["One", "Two"]


def test_long_pages_and_none(spark):
    long = "<p>" * 50_000 + "<a b='" * 20_000 + "<!--" * 20_000
    df = spark.createDataFrame([(1, "http://a.example/1", long), (2, "http://a.example/2", "<p>x " * 90_000)], "page_id int, url string, html string")
    assert page_text.main_text(df).count() == 2
    assert page_text.main_text(df.limit(0)).count() == 0
