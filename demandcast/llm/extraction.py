"""Main text of web pages, by text-to-tag ratio.

The standard library's HTML parser streams a page's events.  They are cut
into lines at block elements, and each line gets the ratio of its text to the
tags it needed.  The ratios are smoothed with a Gaussian, lines above a
threshold form the content clusters.  The content region is the article that
holds nearly all of them, or on a page without one the smallest element that
holds all of them and all main headings.  All of that region's own text is kept, short
lines too; menus, adverts, forms and other furniture inside it are not.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol option p pre section summary table tbody td "
    "tfoot th thead title tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
REGION_TAGS = frozenset("article body div main section table td".split())
HEADINGS = frozenset("h1 h2".split())
FURNITURE_TAGS = frozenset(
    "aside button datalist dialog footer form head iframe menu nav noscript object select script style svg template "
    "textarea title".split()
)
FURNITURE_ROLES = frozenset("alert banner complementary contentinfo dialog form menu navigation search".split())
# Words in an element's class or id that mark it as page furniture.
FURNITURE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|masthead|menu|modal|"
    r"nav|navbar|navigation|newsletter|notice|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|"
    r"sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
# A start tag of the key closes an open element of the same group.
CLOSED_BY_NEXT = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr", "td": "td th", "th": "td th", "option": "option"}

SMOOTHING_WIDTH = 2.0
THRESHOLD_SHARE = 0.5
ARTICLE_SHARE = 0.8


class _Line:
    __slots__ = ("text", "tags", "regions", "heading")

    def __init__(self, text: str, tags: int, regions: tuple[int, ...], heading: bool):
        self.text, self.tags, self.regions, self.heading = text, tags, regions, heading


class _LineParser(HTMLParser):
    """Cuts a page into lines of text outside furniture, each with its tag count and enclosing regions."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.articles: set[int] = set()
        # Open elements: tag, whether inside furniture, enclosing regions.
        self._open: list[tuple[str, bool, tuple[int, ...]]] = [("", False, (0,))]
        self._text: list[str] = []
        self._tags = 0
        self._regions = 0

    def _end_line(self) -> None:
        if self._text:
            text = " ".join("".join(self._text).split())
            if text:
                tag, _, regions = self._open[-1]
                heading = any(entry[0] in HEADINGS for entry in self._open[-3:])
                self.lines.append(_Line(text, self._tags, regions, heading))
                self._tags = 0
            self._text = []

    def _close(self, tags: str | list[str]) -> None:
        """Close the innermost open element among ``tags``, and all inside it; ignore a stray end tag."""
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at][0] in tags:
                del self._open[at:]
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag in BLOCK_TAGS:
            self._end_line()
            if tag in CLOSED_BY_NEXT:
                group = CLOSED_BY_NEXT[tag].split()
                for at in range(len(self._open) - 1, 0, -1):
                    if self._open[at][0] in group:
                        del self._open[at:]
                        break
                    if self._open[at][0] in REGION_TAGS or self._open[at][0] in ("ul", "ol", "dl"):
                        break
        elif tag == "br":
            self._text.append(" ")
        if tag in VOID_TAGS:
            return
        _, furniture, regions = self._open[-1]
        in_article = any(region in self.articles for region in regions)
        furniture = furniture or tag in FURNITURE_TAGS or (tag == "header" and not in_article)
        if not furniture and attrs and tag not in ("html", "body"):
            for name, value in attrs:
                if value and (
                    (name in ("class", "id") and FURNITURE_NAME.search(value))
                    or (name == "role" and value.lower() in FURNITURE_ROLES)
                    or (name == "aria-hidden" and value == "true")
                ):
                    furniture = True
                elif name == "hidden":
                    furniture = True
        if tag in REGION_TAGS:
            self._regions += 1
            regions = (*regions, self._regions)
            if tag in ("article", "main"):
                self.articles.add(self._regions)
        self._open.append((tag, furniture, regions))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in BLOCK_TAGS:
            self._end_line()
        self._close([tag])

    def handle_data(self, data: str) -> None:
        if not self._open[-1][1]:
            self._text.append(data)

    def finish(self) -> list[_Line]:
        self.close()
        self._end_line()
        return self.lines


def _smoothed(ratios: list[float], width: float = SMOOTHING_WIDTH) -> list[float]:
    reach = math.ceil(3 * width)
    kernel = [math.exp(-0.5 * (k / width) ** 2) for k in range(-reach, reach + 1)]
    out = []
    for at in range(len(ratios)):
        low, high = max(0, at - reach), min(len(ratios), at + reach + 1)
        weights = kernel[low - at + reach : high - at + reach]
        out.append(sum(w * r for w, r in zip(weights, ratios[low:high])) / sum(weights))
    return out


def main_text(html: str | None) -> str:
    """The page's main text: one line per block, white space inside a block as one space.

    Character references are decoded.  Null, empty and text-free pages give
    an empty string; unclosed and misplaced tags are tolerated.
    """
    if not html:
        return ""
    parser = _LineParser()
    parser.feed(html)
    lines = parser.finish()
    if not lines:
        return ""
    smooth = _smoothed([len(line.text) / max(1, line.tags) for line in lines])
    threshold = THRESHOLD_SHARE * sum(smooth) / len(smooth)
    content = [line for line, ratio in zip(lines, smooth) if ratio >= threshold]
    held = dict.fromkeys(parser.articles, 0)
    for line in content:
        for region in parser.articles.intersection(line.regions):
            held[region] += len(line.text)
    # Regions are numbered in page order, so of nested ones the innermost has the largest number.
    marked = [r for r, chars in held.items() if chars >= ARTICLE_SHARE * sum(len(line.text) for line in content)]
    if marked:
        region = max(marked)
    else:
        # The headline and short sections may be too short for a cluster; their headings show where they stand.
        content += [line for line in lines if line.heading]
        region = max(set.intersection(*(set(line.regions) for line in content)))
    return "\n".join(line.text for line in lines if region in line.regions)


def _main_texts(html: pd.Series) -> pd.Series:
    return html.map(main_text)


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page; ``pages`` also has ``html``."""
    extract = F.pandas_udf(_main_texts, StringType())
    return pages.select("page_id", "url", extract("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
