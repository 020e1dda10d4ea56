"""Main text of pages. All pages here are made up for the tests."""

import time
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlens.llm import html

SCHEMA = "page_id long, url string, html string"


def texts_of(spark, pages):
    rows = [(i, url, page) for i, (url, page) in enumerate(pages)]
    found = html.with_main_text(spark.createDataFrame(rows, SCHEMA), "url", "html", "text").collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def spans(tokens, members):
    """First and last place of every run of ``members`` in order, or None if they are out of order."""
    places = [i for i, t in enumerate(tokens) if t in members]
    if [tokens[i] for i in places] != list(members) * (len(places) // len(members)):
        return None
    return [places[i : i + len(members)] for i in range(0, len(places), len(members))]


def nest(a, b):
    """Whether two runs are apart, or one lies between two neighbouring tokens of the other."""
    if a[-1] < b[0] or b[-1] < a[0]:
        return True
    return any(x[i] < y[0] and y[-1] < x[i + 1] for x, y in ((a, b), (b, a)) for i in range(len(x) - 1))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 7), max_size=14), st.lists(st.integers(0, 3), min_size=8, max_size=8))
def test_classes_left_are_in_order_and_nest(tokens, classes):
    broken = html.broken_classes(tokens, range(8), classes)
    left = {c: [m for m in range(8) if classes[m] == c] for c in set(classes) - broken}
    runs = {c: spans(tokens, members) for c, members in left.items()}
    assert None not in runs.values()
    assert all(nest(a, b) for x, y in combinations(runs.values(), 2) for a in x for b in y)


def test_nested_template_keeps_all_classes():
    # One page frame (0 to 3) with a list item (4 and 5) repeated in its second slot.
    assert html.broken_classes([0, 1, 4, 9, 5, 4, 5, 2, 3], [0, 1, 4, 5, 2, 3], [7, 7, 8, 8, 7, 7]) == set()


def test_template_is_dropped_and_slots_stay(spark):
    page = "<body><div>Home of news</div><div id=post-{0}><h2>Title {0}</h2>Story {0}</div><div>All rights reserved</div></body>"
    pages = [("http://a.org/x", page.format(i)) for i in range(12)] + [("http://b.org/x", page.format(1))]
    got = texts_of(spark, pages)
    assert got[:12] == [f"Title {i} Story {i}" for i in range(12)]
    # A host's only page can't tell its template.
    assert got[12] == "Home of news Title 1 Story 1 All rights reserved"


def test_teasers_in_articles_do_not_hide_the_story(spark):
    page = "<article>Next {0}</article><div>A much longer story about number {0}</div>"
    got = texts_of(spark, [("http://a.org/", page.format(i)) for i in range(8)])
    assert got == [f"Next {i} A much longer story about number {i}" for i in range(8)]


def test_copies_keep_their_text(spark):
    pages = [("http://a.org/", "<div>The same story</div>")] * 9 + [("http://b.org/", f"<article><h2>Intro</h2>{i}</article>") for i in range(9)]
    assert texts_of(spark, pages) == ["The same story"] * 9 + [f"Intro {i}" for i in range(9)]


@pytest.mark.parametrize(
    "page",
    [
        "<form><main>Main text</main><input></form>",
        "<article>Main<p class='advert'>Buy</p> text</article>",
        "<article>Main <span class='ad'>Buy <span>it</span><br>now</span>text</article>",
        "<ul><li class=ad>Buy<li>Main text</ul>",
        "<div class=comments><p>Reader</div><p>Main text",
        "<p title='a > b'>Main text</p><form>Your name</form>",
    ],
)
def test_adverts_and_forms(page):
    assert html.slots(page, frozenset()) == "Main text"


@pytest.mark.parametrize("part", ['<a href="x ', "<div>", '<a ">" ', "<", "<!--", "</b", "<div class=ad>", "<p>x"])
def test_broken_tags_take_linear_time(part):
    started = time.monotonic()
    html.read(part * (600_000 // len(part)) + "</x>" * 50_000)
    assert time.monotonic() - started < 20


def test_odd_pages(spark):
    table = spark.createDataFrame([(1, "u", None), (1, "u", None), (2, None, ""), (3, None, "a &lt; b"), (4, "x", "w " * 500_000)], SCHEMA)
    odd = table.selectExpr("page_id", "url", "html", "page_id as host", "'x' as key", "1 as token")
    got = html.with_main_text(odd, "url", "html", "text")
    assert got.columns == [*odd.columns, "text"]
    assert Counter((r.page_id, len(r.text)) for r in got.collect()) == {(1, 0): 2, (2, 0): 1, (3, 5): 1, (4, 999_999): 1}
    assert html.with_main_text(odd.limit(0), "url", "html", "text").count() == 0
