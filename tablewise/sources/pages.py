"""Title and price extraction from fetched item pages.

Element boundaries in real pages need a tag stack (unclosed elements end
where their parent ends), which regular expressions cannot follow, so each
page is parsed by the standard library's streaming HTML parser inside an
Arrow-batched pandas UDF. The parse is a per-row helper; the table work
around it stays in Spark.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TITLE_IDS = ("productTitle", "ebooksProductTitle")
PRICE_CLASS = "a-color-price"

# Elements that never have content or a closing tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_NUMBER = re.compile(r"[0-9][0-9,]*(?:\.[0-9]+)?|\.[0-9]+")
_SPACE = re.compile(r"\s+")


class _PageParser(HTMLParser):
    def __init__(self, title_ids, price_class):
        super().__init__(convert_charrefs=True)
        self.title_ids = set(title_ids)
        self.price_class = price_class
        self.stack: list[list] = []  # [tag, kinds, text parts]
        self.title: str | None = None
        self.title_open = False
        self.prices: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag in VOID_TAGS:
            return
        attrs = dict(attrs)
        kinds = set()
        if self.title is None and not self.title_open and attrs.get("id") in self.title_ids:
            kinds.add("title")
            self.title_open = True
        if self.price_class in (attrs.get("class") or "").split():
            kinds.add("price")
        self.stack.append([tag, kinds, []])

    def handle_startendtag(self, tag, attrs):
        pass

    def handle_endtag(self, tag):
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth][0] == tag:
                while len(self.stack) > depth:
                    self._close(self.stack.pop())
                return

    def handle_data(self, data):
        for entry in self.stack:
            if entry[1]:
                entry[2].append(data)

    def _close(self, entry):
        text = "".join(entry[2])
        if "title" in entry[1]:
            self.title = _SPACE.sub(" ", text).strip()
            self.title_open = False
        if "price" in entry[1]:
            self.prices.append(text)

    def finish(self):
        self.close()
        while self.stack:
            self._close(self.stack.pop())


def parse_page(html: str | None, title_ids=TITLE_IDS, price_class=PRICE_CLASS) -> tuple[str | None, float | None]:
    """(title, mean price) of one page; None where absent."""
    if html is None:
        return None, None
    parser = _PageParser(title_ids, price_class)
    parser.feed(html)
    parser.finish()
    values = []
    for text in parser.prices:
        if text.startswith("$"):
            m = _NUMBER.search(text)
            if m:
                values.append(float(m.group(0).replace(",", "")))
    price = sum(values) / len(values) if values else None
    return parser.title, price


_RESULT = T.StructType([T.StructField("title", T.StringType()), T.StructField("price", T.DoubleType())])


@F.pandas_udf(_RESULT)
def _extract(html: pd.Series) -> pd.DataFrame:
    parsed = [parse_page(h) for h in html]
    return pd.DataFrame({"title": [p[0] for p in parsed], "price": [p[1] for p in parsed]})


def extract_products(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add title and price columns parsed from each page's HTML."""
    return pages.withColumn("_tp", _extract(F.col(html))).select(*[c for c in pages.columns if c != html], "_tp.title", "_tp.price")
