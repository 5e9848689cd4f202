"""Main text of web pages: page structure first, then what a host's pages have in common.

Menus, footers, adverts and the like are left out by their elements and class names. What is left may still hold
a site's own phrases, which stand on many of its pages. The words of a host's pages are put in a row, and its
suffix array brings equal runs of words together.

- A page's `article` or `main` element is its text, and others may quote it or be copies of it. So an article only
  loses whole blocks that nearly all articles of the host have, such as a notice without a telling class name.
- A page without such an element keeps all its other blocks as an open question, and loses all runs that stand on
  several such pages.

Hosts with many pages are spread over several arrays. For pages without an article, what is new in one is compared
with the others' by hash, so it makes no difference how a host is spread. Articles are compared within their array.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewatch.llm.common import mixed, random_words, table
from changewatch.llm.suffixes import common_prefixes, suffix_order

#: Words that a run has to have in common with another page to count as the site's.
RUN_WORDS = 6
#: Pages of a host in one suffix array, about.
SHARD_PAGES = 500
#: A block of an article is the site's if this share of the articles has it, of at least so many.
SITE_SHARE, SITE_ARTICLES = 0.8, 20

_RAW = "script|style|noscript|template|svg|iframe|object|textarea|title"
_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b[^>]*+>.*?(?:</\1\s*>|\Z)|<[!?][^>]*+>"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:"[^"]*+"|'[^']*+'|[^"'>])*+)>""",
    re.DOTALL | re.IGNORECASE,
)
_LEFT_OUT = frozenset("nav footer aside form button select dialog menu head".split())
_TEXT = frozenset(("article", "main"))
_INLINE = frozenset("a abbr b bdi bdo cite code del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that end without an end tag where one of these starts, and the elements in which that holds.
_ROWS, _CELLS = frozenset(("tr", "tbody", "thead", "tfoot")), frozenset(("td", "th"))
_ENDS = (
    {"li": ({"li"}, {"ul", "ol", "menu"}), "option": ({"option"}, {"select"}), "body": ({"head"}, set())}
    | dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"}))
    | dict.fromkeys(_CELLS, (_CELLS, {"tr", "table"}))
    | {"tr": (_CELLS | {"tr"}, {"table"})}
    | dict.fromkeys(_ROWS - {"tr"}, (_CELLS | _ROWS, {"table"}))
)

_ATTRIBUTE = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_SITE_PARTS = (
    "ads?|advert(?:s|isements?|ising)?|banner|breadcrumbs?|comments?|complementary|consent|cookies?|disqus|footer|menu|nav|navbar|navigation|"
    "newsletter|notices?|popup|promo(?:s|tions?)?|related|replies|search|share|sharing|sidebar|social|sponsor(?:s|ed)?|subscribe|widgets?"
)
_PLACES = "site|page|main|global|top|bottom|left|right|primary|secondary|mobile|sticky"
#: Whole names of a site's parts: `sidebar`, `site-footer`, `comment-list`, but not `has-sidebar`.
_SITE_PART = re.compile(
    rf"(?:(?:{_PLACES}|article|post|entry|blog|user|reader)[-_]+)*(?:{_SITE_PARTS})"
    rf"(?:[-_]+(?:{_SITE_PARTS}|{_PLACES}|area|bar|block|box|buttons?|container|form|items?|links?|list|posts?|section|signup|slot|unit|wrapper|\d+))*"
)
_SITE_HEADER = re.compile(rf"(?:(?:{_PLACES})[-_]+)*header")
_MARKED = r"(?i)<(article|main)[\s>]"

#: Where a text stands: in the article; in an article that lies in a part of the site; outside; in a part that is left out.
_IN, _WITHIN, _OUT, _SITE, _GONE = range(5)


def _place_in(place: int, name: str, attributes: str) -> int:
    """Where the texts of an element stand that starts at `place`."""
    if place == _GONE or name in ("html", "body"):
        return place
    if name in _TEXT:
        return {_OUT: _IN, _SITE: _WITHIN}.get(place, place)
    names = [part for found in _ATTRIBUTE.finditer(attributes) for part in "".join(filter(None, found.groups())).lower().split()]
    left_out = name in _LEFT_OUT or any(map(_SITE_PART.fullmatch, names))
    if place in (_OUT, _SITE):
        return _SITE if left_out or name == "header" or any(map(_SITE_HEADER.fullmatch, names)) else place
    return _GONE if left_out else place


def page_blocks(html: str) -> list[str]:
    """The text blocks of a page that its structure does not leave out, in page order.

    Elements end where HTML ends them, with or without an end tag. An article in a part of the site that is
    otherwise left out counts if the page has no other text of that length.
    """
    blocks: list[tuple[int, str]] = []
    held: list[str] = []
    inside: list[tuple[str, int]] = []  # open elements, and where their texts stand
    open_names: Counter[str] = Counter()
    place, at = _OUT, 0

    def end_block() -> None:
        text = " ".join(entities.unescape("".join(held)).split())
        if text:
            blocks.append((place, text))
        held.clear()

    def last(names: frozenset | set, within: Callable[[str], bool]) -> int | None:
        """The outermost open element of these names that no element to which `within` applies holds off."""
        found = None
        if any(open_names[name] for name in names):
            for i in range(len(inside) - 1, -1, -1):
                if inside[i][0] in names:
                    found = i
                elif within(inside[i][0]):
                    break
        return found

    def end_elements(first: int | None) -> None:
        nonlocal place
        if first is not None:
            after = inside[first - 1][1] if first else _OUT
            if after != place:
                end_block()
                place = after
            open_names.subtract(name for name, _ in inside[first:])
            del inside[first:]

    for tag in _TAG.finditer(html):
        held.append(html[at : tag.start()])
        at = tag.end()
        if tag[3] is None:
            continue
        name = tag[3].lower()
        inline = name in _INLINE
        if not inline:
            end_block()
        if tag[2]:
            if open_names[name]:
                i = len(inside) - 1
                while inside[i][0] != name and not (inline and inside[i][0] not in _INLINE):
                    i -= 1
                end_elements(i if inside[i][0] == name else None)
        elif name not in _EMPTY:
            if not inline:
                end_elements(last({"p"}, lambda other: other not in _INLINE))
                if name in _ENDS:
                    end_elements(last(_ENDS[name][0], _ENDS[name][1].__contains__))
            new = _place_in(place, name, tag[4])
            if new != place:
                end_block()
                place = new
            inside.append((name, place))
            open_names[name] += 1
    held.append(html[at:])
    end_block()
    sizes = Counter()
    for where, text in blocks:
        sizes[where] += len(text)
    chosen = _IN if sizes[_IN] else max((_OUT, _WITHIN), key=sizes.__getitem__)
    return [text for where, text in blocks if where == chosen]


_PARTS = random_words(51, RUN_WORDS)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces each page by its blocks, one a line."""
    for batch in batches:
        texts = ["\n".join(page_blocks(html or "")) for html in batch.column("html").to_pylist()]
        yield batch.drop_columns(["html"]).append_column("text", pa.array(texts, pa.string()))


def _equal_runs(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of some texts, all their words in a row as numbers of these, and where each text ends in it.

    Then, for each run of words within a text: where it starts, its text, and a number that equal runs share.
    """
    words = pc.split_pattern(texts, " ")
    ends = np.cumsum(pc.list_value_length(words).to_numpy(), dtype=np.int64)
    flat = words.flatten().dictionary_encode()
    tokens = flat.indices.to_numpy().astype(np.int64)
    order, rank = suffix_order(tokens, RUN_WORDS)
    run = np.cumsum(common_prefixes(tokens, order, rank, RUN_WORDS) < RUN_WORDS) - 1
    text = np.searchsorted(ends, order, "right")
    whole = order + RUN_WORDS <= ends[text]
    return flat.dictionary, tokens, ends, order[whole], text[whole], run[whole]


def _own_blocks(rows: pa.Table) -> pa.Table:
    """The articles of some pages of a host, without the blocks that nearly all of them have.

    An article of which more than half would go is a copy of the others and stays whole.
    """
    lines = rows.column("text").combine_chunks()
    texts = pc.replace_substring(lines, "\n", " ")
    page = np.unique(rows.column("key").to_numpy(), return_inverse=True)[1]
    articles = len(np.unique(page[pc.not_equal(lines, "").to_numpy(zero_copy_only=False)]))
    if articles >= SITE_ARTICLES:
        _, tokens, _, start, text, run = _equal_runs(texts)
        holders = np.bincount(np.unique(run * len(lines) + page[text]) // len(lines), minlength=len(tokens))
        edges = np.zeros(len(tokens) + RUN_WORDS, np.int64)
        found = start[holders[run] >= SITE_SHARE * articles]
        edges[found] += 1
        edges[found + RUN_WORDS] -= 1
        blocks = pc.split_pattern(lines, "\n")
        inside = np.repeat(np.arange(len(lines)), pc.list_value_length(blocks).to_numpy())
        sizes = pc.count_substring(blocks.flatten(), " ").to_numpy() + 1
        common = np.add.reduceat(np.cumsum(edges)[: len(tokens)] > 0, np.cumsum(sizes) - sizes, dtype=np.int64) == sizes
        gone = common & (2 * np.bincount(inside, sizes * common) <= np.bincount(inside, sizes))[inside]
        if gone.any():
            kept = np.split(~gone, np.flatnonzero(np.diff(inside)) + 1)
            texts = pa.array([" ".join(compress(own, keep)) for own, keep in zip(blocks.to_pylist(), kept, strict=True)], pa.string())
    return rows.select(["page_id", "url"]).append_column("text", texts)


def _site_runs(group: tuple, rows: pa.Table) -> pa.Table:
    """Of the pages of one shard: where runs start that other pages of it hold; the other runs' hashes."""
    pages = rows.column("key").to_numpy()
    known, tokens, ends, order, page, run_of = _equal_runs(rows.column("text").combine_chunks())
    least, most = np.full(len(tokens), len(pages)), np.full(len(tokens), -1)
    np.minimum.at(least, run_of, page)
    np.maximum.at(most, run_of, page)
    shared = least[run_of] < most[run_of]
    hashed = np.array([int.from_bytes(blake2b(word.encode(), digest_size=8).digest(), "little") for word in known.to_pylist()], np.uint64)[tokens]
    run = sum(hashed[order + k] * _PARTS[k] for k in range(RUN_WORDS)) if len(order) else np.empty(0, np.uint64)
    hosts = pa.array([group[0].as_py()] * len(order), pa.string())
    return pa.table({"host": hosts, "key": pages[page], "at": order - np.r_[0, ends][page], "run": np.where(shared, 0, mixed(run).view(np.int64) | 1)})


def _without_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts").to_pylist(), strict=True):
            words = text.split(" ")
            gone = {start + k for start in starts or () for k in range(RUN_WORDS)}
            texts.append(" ".join(word for i, word in enumerate(words) if i not in gone))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_text(pages: DataFrame, shard_pages: int = SHARD_PAGES) -> DataFrame:
    """The main text of each page (page_id, url, html): page_id, url and text, one row per input row.

    Character references are decoded, white space in a block becomes one space, and blocks are joined
    by one space. A null or empty page, or one with nothing but boilerplate, has an empty text. Pages with
    a null url count as one host. Rows with equal page_id and url count as one page given more than once.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?([^/:?#]*)", 1)), F.lit(""))
    rows = pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string"))
    kinds = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes if name != "html")
    rows = rows.withColumns({"host": host, "key": F.xxhash64("page_id", "url")})
    large = rows.groupBy("host").agg(F.ceil(F.count("*") / F.lit(shard_pages)).alias("shards")).where("shards > 1")
    shard = F.pmod("key", F.coalesce("shards", F.lit(1)))
    marked = F.coalesce(F.col("html").rlike(_MARKED), F.lit(True))
    parsed = lambda which: rows.where(which).mapInArrow(_parse, f"{kinds}, host string, key long, text string")

    articles = parsed(marked).join(F.broadcast(large), "host", "left").withColumn("shard", shard)
    decided = articles.groupBy("host", "shard").applyInArrow(_own_blocks, f"{kinds}, text string")

    unmarked = parsed(~marked).withColumn("text", F.translate("text", "\n", " "))
    spread = unmarked.select("host", "key", "text").distinct().join(F.broadcast(large), "host", "left").withColumn("shard", shard)
    runs = spread.groupBy("host", "shard").applyInArrow(_site_runs, "host string, key long, at long, run long")
    here = runs.where("run = 0").select("key", "at")
    new = runs.where("run <> 0")
    elsewhere = new.groupBy("host", "run").agg(F.min("key").alias("x"), F.max("key").alias("y")).where("x < y").select("host", "run")
    starts = here.union(new.join(elsewhere, ["host", "run"]).select("key", "at")).groupBy("key").agg(F.collect_set("at").alias("starts"))
    cleaned = unmarked.join(starts, "key", "left").select("page_id", "url", "text", "starts").mapInArrow(_without_runs, f"{kinds}, text string")
    return decided.union(cleaned)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
