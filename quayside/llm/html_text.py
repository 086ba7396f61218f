"""Main text of web pages, by markup and by differences between neighbouring pages of a site.

Markup names much of what surrounds an article: menus, footers, forms, and elements whose class or id
says so. What it doesn't name repeats from page to page. So the pages of each host are put in order of
their URL paths, each is paired with the next, and the longest common subsequence of their text lines
aligns the two. Shared lines outside the article element are deleted from both.

Pages that share nearly all of their text are versions of one article, which says nothing of the template,
so such a pair deletes nothing.

Defined results: a NULL or empty page has an empty text; a page without a usable address, or the only one
of its host, is cleaned by markup alone; unclosed elements end with the one around them; rows that repeat a
page get equal texts, since copies are never paired; other columns are kept.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from quayside.llm.storage import numbered, stored, unused_name
from quayside.llm.url_rules import split_address

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold text of the article.
SURROUNDINGS = frozenset(
    "aside button dialog fieldset footer form head iframe menu nav noscript object script select style svg template "
    "textarea title".split()
)
ROLES = frozenset("alert banner complementary contentinfo dialog form navigation search".split())
# Words of a class or id that name something else than the article.
NAMED = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|"
    r"masthead|menu|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|related|share|sharing|sidebar|"
    r"social|sponsored|sponsor|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
ARTICLE = frozenset(["article", "main"])
# Two pages that share more of their open text than this are versions of one page.
SAME_PAGE_SHARE = 0.8


class Blocks(HTMLParser):
    """Collects the text blocks of a page as (text, whether it stands in the article element)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, bool]] = []
        self.parts: list[str] = []
        self.open: list[tuple[str, bool, bool]] = []  # tag, whether skipped, whether in the article

    def _state(self) -> tuple[bool, bool]:
        return self.open[-1][1:] if self.open else (False, False)

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts.clear()
        if text:
            self.found.append((text, self._state()[1]))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        skipped, inside = self._state()
        if tag == "p" and self.open and self.open[-1][0] == "p":
            self.open.pop()
        if not skipped:
            given = {name: value or "" for name, value in attrs}
            # Inside an article a header holds its title.
            skipped = (
                tag in SURROUNDINGS
                or (tag == "header" and not inside)
                or "hidden" in given
                or given.get("role", "").lower() in ROLES
                or (tag not in ("html", "body", "article", "main") and bool(NAMED.search(f"{given.get('class', '')} {given.get('id', '')}")))
            )
        self.open.append((tag, skipped, inside or tag in ARTICLE))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place][0] == tag:
                del self.open[place:]
                break

    def handle_data(self, data: str) -> None:
        if not self._state()[0]:
            self.parts.append(data)


def blocks(html: str) -> list[tuple[str, bool]]:
    """Text blocks of a page that markup doesn't set apart, and whether each is in the article element."""
    page = Blocks()
    page.feed(html)
    page.close()
    page.end_block()
    return page.found


def shared_lines(ours: Sequence[int], theirs: Sequence[int]) -> set[int]:
    """Places in ``ours`` of a longest common subsequence of both, in memory of one bit row for each of our lines.

    A bit row marks where among their lines the length of the common subsequence grows.
    """
    at: dict[int, int] = {}
    for place, line in enumerate(theirs):
        at[line] = at.get(line, 0) | 1 << place
    everywhere = (1 << len(theirs)) - 1
    rows = [everywhere]
    for line in ours:
        row = rows[-1]
        met = row & at.get(line, 0)
        rows.append(((row + met) | (row - met)) & everywhere)
    kept, end = set(), len(theirs)

    def length(row: int, end: int) -> int:
        below = (1 << end) - 1
        return end - (row & below).bit_count()

    for place in range(len(ours) - 1, -1, -1):
        if length(rows[place + 1], end) > length(rows[place], end):
            kept.add(place)
            # The line is matched with the last of its places where the length grows.
            while length(rows[place + 1], end - 1) == length(rows[place + 1], end):
                end -= 1
            end -= 1
    return kept


def template(ours: list[int], theirs: list[int] | None, sizes: list[int], chars: int) -> set[int]:
    """Places of the lines that both pages share, unless these are nearly all of our page's ``chars``."""
    if theirs is None or not len(ours):
        return set()
    shared = shared_lines(ours, theirs)
    return shared if sum(sizes[place] for place in shared) <= SAME_PAGE_SHARE * chars else set()


def add_text(pages: DataFrame, to: str = "text") -> DataFrame:
    """Add ``to``: the main text of each page (url, html), its blocks joined by line breaks."""

    @pandas_udf("struct<host:string,path:string,text:array<string>,lines:array<long>,at:array<int>>")
    def read(urls: pd.Series, htmls: pd.Series) -> pd.DataFrame:
        rows = []
        for url, html in zip(urls, htmls):
            found = blocks(html)
            outside = [place for place, (_, inside) in enumerate(found) if not inside]
            lines = [xxhash.xxh3_64_intdigest(found[place][0].encode("utf-8", "replace")) - 2**63 for place in outside]
            rows.append((*split_address(url), [text for text, _ in found], lines, outside))
        return pd.DataFrame(rows, columns=["host", "path", "text", "lines", "at"])

    @pandas_udf("array<int>")
    def deleted(
        ours: pd.Series, at: pd.Series, sizes: pd.Series, chars: pd.Series, before: pd.Series, after: pd.Series
    ) -> pd.Series:
        return pd.Series(
            [
                sorted(places[i] for i in template(line, low, size, n) | template(line, high, size, n))
                for line, places, size, n, low, high in zip(ours, at, sizes, chars, before, after)
            ],
            dtype=object,
        )

    page, row = unused_name(pages, "page"), unused_name(pages, "row")
    kept = [name for name in pages.columns if name.lower() not in ("html", to.lower())]
    parsed = stored(
        pages.select(*kept, read("url", F.coalesce("html", F.lit(""))).alias(page), F.monotonically_increasing_id().alias(row)),
        "page-blocks",
    )
    sizes = F.transform(F.col(f"{page}.at"), lambda place: F.char_length(F.col(f"{page}.text")[place]))
    outside = parsed.where((F.size(f"{page}.lines") > 0) & (F.col(f"{page}.host") != "")).select(
        F.col(row).alias("row"), f"{page}.host", f"{page}.path", f"{page}.lines", f"{page}.at", sizes.alias("sizes"),
        F.char_length(F.array_join(f"{page}.text", "")).alias("chars"),
    )
    ordered = numbered(outside, ["host", "path", "row"], "place")
    near = ordered.select("host", "place", "lines")
    before = near.select("host", (F.col("place") + 1).alias("place"), F.col("lines").alias("before"))
    after = near.select("host", (F.col("place") - 1).alias("place"), F.col("lines").alias("after"))
    paired = ordered.join(before, ["host", "place"], "left").join(after, ["host", "place"], "left")
    gone = paired.select(F.col("row").alias(row), deleted("lines", "at", "sizes", "chars", "before", "after").alias("gone"))
    gone = stored(gone.where(F.size("gone") > 0), "template-lines").withColumnRenamed("gone", unused_name(pages, "gone"))
    gone_name = gone.columns[1]
    left = F.filter(F.col(f"{page}.text"), lambda _, place: ~F.array_contains(F.coalesce(gone_name, F.array().cast("array<int>")), place))
    return parsed.join(gone, row, "left").select(*kept, F.array_join(left, "\n").alias(to))
