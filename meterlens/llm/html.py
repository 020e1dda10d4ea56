"""Main text of web pages by deducing each site's template from equivalence classes.

A page is a sequence of tokens: start and end tags, known by their path, and blocks of text.
Tokens that occur equally often in every page of a host form an equivalence class. A class
belongs to the host's template if it covers most pages, its tokens keep one order, and it
nests: what opens between two of its tokens also ends there. The template leaves slots open;
their texts, less menus, adverts and other page furniture, are the main text.

Occurrence vectors are summed up as one number that can be added in any order, so a host
with any number of pages is aggregated before it is shuffled.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.functions.joins import size_checked_join
from meterlens.llm.common import stored

REMARK = r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?)"""
# Tags with quoted values; the same where a quote never closes; no tags, since none closes.
PATTERNS = [
    re.compile(REMARK + r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""", re.DOTALL),
    re.compile(REMARK + r"""|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>""", re.DOTALL),
    re.compile(REMARK, re.DOTALL),
]
TAG_START = re.compile(r"</?[a-zA-Z]")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
DIGITS = re.compile(r"\d+")

# Elements whose content is text up to their own end tag, none of it shown as text.
RAW = frozenset("script style textarea title noscript template iframe svg select".split())
# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stand within a line of text, so that no space belongs at their tags.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements that end where the next of their name starts.
ENDED_BY_NEXT = frozenset("li dt dd tr td th".split())
# Elements that never hold main text, and names that mark others as such in class, id or role.
FURNITURE = frozenset("nav header footer aside button dialog menu head".split())
ADVERT_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo ad-banner ad-container ad-slot ad-unit ad-wrapper adsbygoogle".split()
)
FURNITURE_NAMES = ADVERT_NAMES | frozenset(
    "banner nav navigation navbar menu breadcrumb breadcrumbs "
    "header footer sidebar aside related share social comment comments disqus reply replies cookie cookies consent notice "
    "notices alert popup modal newsletter subscribe signup login search form complementary contentinfo "
    "main-nav nav-bar nav-menu site-nav site-header site-footer "
    "side-bar sidebar-left sidebar-right related-posts share-buttons social-links social-share comment-form comment-list "
    "comments-area comments-section cookie-banner cookie-consent cookie-notice newsletter-signup login-form search-form".split()
)
ARTICLE = frozenset(["article", "main"])
# Elements that hold the page's text whatever they are called.
ALWAYS_SHOWN = frozenset(["html", "body", "main"])
# A template covers this share of a host's pages, and at least so many.
COVERS, LEAST_PAGES = 0.8, 5


def token(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def read(page: str) -> tuple[list[int], list[tuple[int, str, bool]]]:
    """All tokens of a page in order, and its shown texts: (place among the tokens, text, in article).

    Character references are decoded and white space is one space. Unclosed elements end
    with the element around them. A furniture name, or a form, hides an element unless it is
    or holds the page's first article or its main element; later articles can be readers'
    comments. The time taken grows with the page's length alone, however broken its tags.
    """
    tokens: list[int] = []
    found: list[tuple[int, str, bool, int]] = []
    parts: list[str] = []
    # Name, path, hidden, in article, and the nearest marked element, of every open element.
    stack: list[tuple[str, int, bool, bool, int]] = [("", 0, False, False, 0)]
    open_names: Counter = Counter()
    # Marked elements by number: the one around each, and whether it holds the main text.
    around, holds = [0], [True]
    first_article = True
    # An advert within a line of text, and how many elements of its name are open.
    advert, nested = "", 0
    patterns = iter(PATTERNS)
    pattern = next(patterns)
    at = start = 0

    def end_text():
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            _, path, hidden, article, mark = stack[-1]
            if not hidden:
                found.append((len(tokens), text, article, mark))
            tokens.append(token(f"{path}\n{text}"))

    def end_element():
        name, path, *_ = stack.pop()
        open_names[name] -= 1
        tokens.append(path ^ 1)

    while (start := page.find("<", start)) >= 0:
        tag = pattern.match(page, start)
        if tag is None:
            if pattern is not PATTERNS[-1] and TAG_START.match(page, start):
                pattern = next(patterns)
            else:
                start += 1
            continue
        if not advert:
            parts.append(page[at:start])
        at = start = tag.end()
        if tag.lastindex is None:
            continue
        name = tag[2].lower()
        names = " ".join("".join(x) for x in NAMES.findall(tag[3])).lower() if tag[3] and not tag[1] else ""
        if name in INLINE:
            if advert:
                nested += (-1 if tag[1] else 1) if name == advert else 0
                advert = advert if nested else ""
            elif names and name not in VOID and not ADVERT_NAMES.isdisjoint(names.split()):
                advert, nested = name, 1
            continue
        end_text()
        if name in VOID:
            continue
        advert = ""
        if tag[1]:
            if open_names[name]:
                while stack[-1][0] != name:
                    end_element()
                end_element()
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(page, at)
            at = start = end.end() if end else len(page)
            continue
        if stack[-1][0] == "p":
            end_element()
        if stack[-1][0] == name and name in ENDED_BY_NEXT:
            end_element()
        _, path, hidden, article, mark = stack[-1]
        hidden = hidden or name in FURNITURE
        if name == "form" or name not in ALWAYS_SHOWN and names and not FURNITURE_NAMES.isdisjoint(names.split()):
            around.append(mark)
            holds.append(False)
            mark = len(holds) - 1
        if not hidden and (name == "main" or name == "article" and first_article):
            first_article = first_article and name != "article"
            holder = mark
            while not holds[holder]:
                holds[holder] = True
                holder = around[holder]
        # Numbers in names, such as a post's, differ from page to page.
        path = token(f"{path}/{name}.{DIGITS.sub('', names)}")
        stack.append((name, path, hidden, article or name in ARTICLE, mark))
        open_names[name] += 1
        tokens.append(path)
    if not advert:
        parts.append(page[at:])
    end_text()
    while len(stack) > 1:
        end_element()
    for mark in range(1, len(holds)):
        holds[mark] = holds[mark] and holds[around[mark]]
    return tokens, [(place, text, article) for place, text, article, mark in found if holds[mark]]


def broken_classes(tokens: Iterable[int], members: Sequence[int], classes: Sequence[int]) -> set[int]:
    """Classes whose tokens a page has out of order, or that overlap another without nesting in it.

    ``members`` are the tokens of all classes in template order, ``classes`` the class of each.
    """
    sizes = Counter(classes)
    seen: Counter = Counter()
    places = {}
    for member, group in zip(members, classes):
        places[member] = group, seen[group]
        seen[group] += 1
    # Classes that have begun and not ended, innermost last, with the place that comes next.
    begun: list[list[int]] = []
    inside: set[int] = set()
    broken: set[int] = set()
    for member in tokens:
        group, place = places.get(member, (None, 0))
        if group is None or group in broken:
            continue
        if place and group in inside:
            while begun[-1][0] != group:
                broken.add(begun[-1][0])
                inside.discard(begun.pop()[0])
        if not place and group not in inside:
            begun.append([group, 0])
            inside.add(group)
        if group not in inside or begun[-1] != [group, place]:
            broken.add(group)
            continue
        begun[-1][1] += 1
        if begun[-1][1] == sizes[group]:
            inside.discard(begun.pop()[0])
    return broken | inside


def host_of(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/@?#]*@)?([^/:?#]*)", 1), F.lit("")))


def _batch(rows: list[tuple], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[str(i) for i in range(len(kinds))])


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, token, share of its vector, first place) of every page; token 0 stands for the page."""
    for batch in batches:
        rows = []
        for host, key, page in zip(*(c.to_pylist() for c in batch.columns)):
            tokens, _ = read(page)
            first = dict(zip(reversed(tokens), range(len(tokens) - 1, -1, -1)))
            rows.append((host, 0, 0, 0))
            rows += [(host, t, (key >> 24) * times, first[t]) for t, times in Counter(tokens).items()]
        yield _batch(rows, [pa.string(), pa.int64(), pa.int64(), pa.int64()])


def _findings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, class, 1, 0) for classes that a page breaks; class null: its open text, and that in articles."""
    for batch in batches:
        rows = []
        for host, page, members, classes in zip(*(c.to_pylist() for c in batch.columns)):
            tokens, texts = read(page)
            broken = broken_classes(tokens, members or (), classes or ())
            rows += [(host, group, 1, 0) for group in broken]
            template = {m for m, group in zip(members or (), classes or ()) if group not in broken}
            sizes = [(len(text), article) for place, text, article in texts if tokens[place] not in template]
            rows.append((host, None, sum(n for n, _ in sizes), sum(n for n, article in sizes if article)))
        yield _batch(rows, [pa.string(), pa.int64(), pa.int64(), pa.int64()])


def templates(pages: DataFrame) -> DataFrame:
    """Template of every ``host``: its ``tokens``, and whether articles hold most of the open text.

    ``pages`` has ``host``, ``key`` (a hash that tells pages apart) and ``html``. Hosts of
    fewer than five pages have no tokens: nothing tells their template from their text.
    """
    found = pages.select("host", "key", "html").mapInArrow(_occurrences, "host string, token long, part long, place long")
    vectors = found.groupBy("host", "token").agg(
        F.sum(F.col("part").cast("decimal(20,0)")).alias("vector"), F.sum("place").alias("place"), F.count("*").alias("pages")
    )
    vectors = stored(vectors.where((F.col("token") == 0) | (F.col("pages") >= LEAST_PAGES)), "tokens")
    sizes = vectors.where("token = 0").select("host", F.col("pages").alias("all_pages"))
    common = vectors.where("token <> 0").join(sizes, "host").where(F.col("pages") >= COVERS * F.col("all_pages"))
    # Tokens of one class occur in the same pages, so the sums of their places keep their order.
    members = common.select("host", F.struct("place", "token", F.xxhash64("vector").alias("class")).alias("member"))
    members = members.groupBy("host").agg(F.array_sort(F.collect_list("member")).alias("m"))
    classes = stored(members.select("host", F.col("m.token").alias("members"), F.col("m.class").alias("classes")), "classes")

    judged = size_checked_join(pages, classes, ["host"], ["key"], "left").select("host", "html", "members", "classes")
    findings = judged.mapInArrow(_findings, "host string, class long, amount long, inside long")
    findings = stored(findings.groupBy("host", "class").agg(F.sum("amount").alias("amount"), F.sum("inside").alias("inside")), "findings")
    broken = findings.where("class is not null").join(sizes, "host").where(F.col("amount") > (1 - COVERS) * F.col("all_pages"))
    broken = broken.groupBy("host").agg(F.collect_list("class").alias("broken"))
    kept = F.filter(F.arrays_zip("members", "classes"), lambda m: ~F.array_contains(F.coalesce("broken", F.array().cast("array<long>")), m["classes"]))
    valid = classes.join(broken, "host", "left").select("host", kept["members"].alias("tokens"))
    texts = findings.where("class is null").select("host", (2 * F.col("inside") >= F.col("amount")).alias("in_articles"))
    return texts.join(valid, "host", "left")


def slots(page: str, template: frozenset[int], in_articles: bool = True) -> str:
    """Main text of a page: the texts in the slots of its template.

    ``in_articles`` tells that the host's articles hold most of the open text: then a page
    with articles has its text there alone. Text within an article stays also where other
    pages share it, and so does that of a page that is a copy, with nothing open at all.
    """
    tokens, texts = read(page)
    inside = [text for _, text, article in texts if article]
    if in_articles and inside:
        return " ".join(inside)
    left = [text for place, text, article in texts if article or tokens[place] not in template]
    return " ".join(left or [text for _, text, _ in texts])


def with_main_text(pages: DataFrame, url: str, page: str, column: str) -> DataFrame:
    """``pages`` with the main text of the HTML in ``page`` in ``column``, empty if there is none.

    Null HTML is empty; pages without a host in ``url`` share one template. Repeated rows
    each get their text.
    """
    host, template, in_articles = (f"_{n}_{'_'.join(pages.columns)}" for n in ("host", "template", "in_articles"))
    content = F.coalesce(F.col(page).cast("string"), F.lit(""))
    named = pages.select(host_of(F.col(url)).alias("host"), F.xxhash64(url, page).alias("key"), content.alias("html"))
    known = stored(templates(named), "templates").select(
        F.col("host").alias(host), F.col("tokens").alias(template), F.col("in_articles").alias(in_articles)
    )

    @F.pandas_udf("string")
    def main_text(contents: pd.Series, known_tokens: pd.Series, articles: pd.Series) -> pd.Series:
        rows = zip(contents, known_tokens, articles)
        return pd.Series([slots(c, frozenset(() if t is None else t.tolist()), bool(a)) for c, t, a in rows], dtype=object)

    joined = size_checked_join(pages.withColumn(host, host_of(F.col(url))), known, [host], [url, page], "left")
    text = main_text(content, F.col(template), F.col(in_articles))
    return joined.withColumn(column, text).select(*[c for c in pages.columns if c != column], column)
