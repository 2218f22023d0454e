"""Main text of web pages; all pages are made up for the tests."""

import random
import time

from fieldpay.llm import html_text
from tests.llm.samples import prose

HEAD = "<!DOCTYPE html><html><head><title>T</title><script>var a='</p><article>';</script></head><body>"
MENU = "<nav><ul><li><a href='/x'>Menu</a><li>More</ul></nav><div class='top-ad'>Buy</div><!-- <p>no</p> -->"


def article(i: int) -> str:
    return (f"{HEAD}{MENU}<article><h1>Title {i}</h1><p>One {i} <b>bo</b>ld&nbsp;&amp;\n\tmore<br>line {i}<p>Two {i} &lt;x&gt;<form>mail</form>"
            f"<section id=comments><p>me too</p></section></article><aside>side</aside><footer>&copy; me</footer>")


def table(i: int) -> str:
    return f"{HEAD}<div class=menu>Menu</div><div class='story' title='a > b'><p>Long story {i} with words</p><ul><li>a{i}<li>b{i}</ul></div><div class='x'>tail</div></body></html>"


def texts(spark, rows):
    return {r.page_id: r.text for r in html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_articles_are_found_for_each_host(spark):
    rows = [(i, f"http://a.example/{i}", article(i)) for i in range(6)] + [(10 + i, f"https://b.example/{i}?q=1", table(i)) for i in range(6)]
    got = texts(spark, rows)
    assert all(got[i] == f"Title {i} One {i} bold & more line {i} Two {i} <x>" for i in range(6))
    assert all(got[10 + i] == f"Long story {i} with words a{i} b{i}" for i in range(6))


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "not a url", "plain  text"), (3, "http://c.example/", ""), (4, "http://[bad", "<p>a</p>b<p title='>c"), (5, "http://d.example", "<b>x</b>y<p>z"),
            (5, "http://d.example", "<b>x</b>y<p>z"), (6, "http://e.example", "<p>" + "w " * 200_000)]
    got = texts(spark, rows)
    assert (got[1], got[2], got[3], got[5]) == ("", "plain text", "", "xy z")
    assert got[4].startswith("a b") and len(got[6]) == 399_999
    assert texts(spark, [(i, "http://a.example", article(i)) for i in range(5)] + [(9, "http://a.example", "<body>No article</body>")])[9] == "No article"
    assert html_text.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_marks_around_the_article_do_not_hide_it(spark):
    def page(i: int, body: str, around: str, tag: str) -> str:
        return (f"<html class=no-sidebar><body class='{body}'><div class='sidebar'>links</div><div class='{around}'><{tag}><p>Long story {i} with many words"
                f"<div class='share'>Share</div></{tag.split()[0]}></div></body></html>")

    kinds = [("has-sidebar", "x", "article"), ("x", "content with-sidebar", "article"), ("x", "content with-sidebar", "section"), ("x", "y", "article class='post no-comments'"),
             ("x", "y", "div id=cookie-story")]
    got = texts(spark, [(10 * k + i, f"http://{k}.example/{i}", page(i, *kind)) for k, kind in enumerate(kinds) for i in range(4)])
    assert got == {10 * k + i: f"Long story {i} with many words" for k in range(len(kinds)) for i in range(4)}
    lone = "<body><div class='content with-sidebar'><p>Another kind of page</div>"
    assert texts(spark, [(i, "http://a.example", article(i)) for i in range(5)] + [(9, "http://a.example", lone)])[9] == "Another kind of page"


def test_texts_of_generated_pages_equal_what_was_put_into_their_slots(spark):
    r, rows, want = random.Random(4), [], {}
    for host in range(6):
        names = [f"{prose(100 * host + k, 1)}{k}" for k in range(6)]
        legal = f"All rights reserved {host}. <a href=x>Sign up</a> for our list."
        for i in range(8):
            parts = [prose(r.random(), r.randint(5, 60)) for _ in range(r.randint(1, 6))]
            body = "".join(f"<div class='elementor-widget w{k}'><p>{p}</p></div>" if host % 2 else f"<p>{p}" for k, p in enumerate(parts))
            story = f"<div class='{names[1]}'><h1>{prose(i, 4)}</h1>{body}<p>{legal}</p></div>"
            aside = f"<div class='{names[2]}'>{prose(r.random(), 3)}</div>"
            rows.append((100 * host + i, f"http://{host}.example/{i}", f"{HEAD}<div class={names[0]}><span>Home</span> {MENU}</div>{aside}{story}<div class={names[3]}>Imprint</div>"))
            want[100 * host + i] = " ".join([prose(i, 4), *parts])
    assert texts(spark, rows) == want


def test_copies_of_a_page_are_not_its_template(spark):
    story = article(1)
    got = texts(spark, [(i, "http://a.example", story) for i in range(20)] + [(50 + i, "http://a.example", article(50 + i)) for i in range(3)])
    assert {got[i] for i in range(20)} == {"Title 1 One 1 bold & more line 1 Two 1 <x>"}


def test_time_grows_with_the_length_of_a_page():
    for tags in ("<font>", "<div>", "<b><p>", "<font>x</b>"):
        start = time.process_time()
        page = html_text.Page("<b><p>" + tags * 10_000 + "text" + "<p>y</p></b>" * 10_000)
        assert page.text(None, []).startswith("x" if "x" in tags else "text") and page.sizes()[0] > 0 and sum(1 for _ in page.series()) > 10_000
        assert time.process_time() - start < 2
