"""Main text of web pages, without what a site repeats around it.

The words of a host's pages are laid end to end and their suffixes sorted, so passages that several
pages share stand next to each other.  Passages found on enough distinct pages are the site's
boilerplate and go; runs that are a page's own stay.  Markup is evidence: menus, forms, adverts,
comments and the like are never read.  Articles quote each other, so in an article only whole sentences
go that stand on most pages of the host, and an article that other pages repeat nearly in full is a
copy, not boilerplate, and stays.

Large hosts are dealt out in shards of a few hundred pages.  Each shard counts its own passages and the
counts are added up over the host, so no task has to hold a whole host and its size changes no verdict.
What stands on most pages of a host also stands on many of each shard, so of the articles' passages a
shard reports only those.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm.texts import BYTE_CODES, EXACT_SPACED_WORDS, slices, span_hashes, spans, windows
from panelflow.sources.tables import bounded_broadcast

SHARD_PAGES = 256
# Passages of this many words (a power of 2) are boilerplate if they stand on this many pages of the host.
PASSAGE_WORDS, LEAST_PAGES = 8, 3
# In articles they are if they stand on this share of the host's pages.  A shard is a random part of them, so it
# reports what stands on half that share of its own.
SITE_SHARE = 0.5
ARTICLE_PART = -1
# An article with this share of its words in repeated passages is a copy of a text.
COPIED_SHARE = 0.75
# Bytes of a passage's hash that tell it from the others of its host and part.
KEY_BYTES = 5
KEY_BITS = np.uint64(8 * KEY_BYTES)
COUNTED = pa.schema({"host": pa.string(), "part": pa.int32(), "shard": pa.int32(), "pages": pa.int32(), "keys": pa.binary(), "spread": pa.binary()})
SENTENCE_END = re.compile(r"""[.!?…。！？]["'”’»)\]]*\Z""")

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>|<[/!?][^>]*+(?:>|\Z)|<[a-zA-Z][^>]*+(?:>|\Z)""", re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "select", "object", "canvas"}
CHROME = {"head", "nav", "header", "footer", "aside", "form", "button", "dialog", "menu"}
CHROME_NAMES = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo cookie cookies consent notice gdpr popup modal overlay newsletter "
    "subscribe signup login sidebar menu nav navbar navigation breadcrumb breadcrumbs footer header masthead disqus respond share "
    "sharing social related recommended pagination pager toolbar search complementary contentinfo".split())
# Comments differ from page to page and are often marked as articles, so only their names tell them.
COMMENT_NAMES = {"comment", "comments", "comments-area", "comment-list", "comment-body", "comment-respond"}
ARTICLE_NAMES = {"main"}
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())


def page_blocks(page: str | None) -> tuple[list[str], list[bool]]:
    """Text blocks of a page outside elements that never hold its main text, and whether an article holds each.

    Names count whole: "has-sidebar" is no sidebar.  An element around an article is never skipped, whatever
    its name, except for comments.
    """
    texts, inside, pieces = [], [], []
    at, skip, depth, articles = 0, None, 0, []
    page = page or ""
    tags, k, opened, around = list(TAG.finditer(page)), 0, 0, set()

    def close() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            texts.append(text)
            inside.append(bool(articles))

    while k < len(tags):
        tag, k = tags[k], k + 1
        if tag.start() < at:
            continue
        if skip is None:
            pieces.append(page[at : tag.start()])
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        ending = bool(tag[1])
        if skip is not None:
            if name in ("article", "main") and not ending and opened not in around and not comments:
                # Go back and read the element that holds this article.
                around.add(opened)
                at, k, skip = tags[opened].start(), opened, None
            elif name == skip:
                depth += -1 if ending else 1
                skip = skip if depth else None
            elif name in RAW and not ending:
                at = raw_end(page, name, at)
            continue
        if name not in INLINE:
            close()
        elif name == "br":
            pieces.append(" ")
        if ending:
            if articles and name == articles[-1][0]:
                articles[-1][1] -= 1
                if not articles[-1][1]:
                    articles.pop()
            continue
        if name in RAW:
            at = raw_end(page, name, at)
            continue
        if name in VOID or name in ("html", "body"):
            continue
        words = {x for m in NAMED.finditer(tag[3]) for x in (m[1] or m[2] or m[3] or "").lower().split()} if "=" in tag[3] else set()
        comments = bool(words & COMMENT_NAMES)
        chrome = name in CHROME and not (articles and name == "header") or name not in ("article", "main") and words & CHROME_NAMES
        if comments or chrome and k - 1 not in around:
            skip, depth, opened = name, 1, k - 1
        elif articles and name == articles[-1][0]:
            articles[-1][1] += 1
        elif name in ("article", "main") or words & ARTICLE_NAMES:
            articles.append([name, 1])
    if skip is None:
        pieces.append(page[at:])
    close()
    return texts, inside


def raw_end(page: str, name: str, at: int) -> int:
    """Where an element ends whose content is no markup."""
    found = re.compile(rf"</{name}\b[^>]*>?", re.I).search(page, at)
    return found.end() if found else len(page)


def page_words(pages: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word of the pages' blocks, each block's bounds in them, and each page's."""
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, _, data, bounds in slices(pa.array([x for texts in pages for x in texts], pa.string())):
        starts, ends, words = spans(EXACT_SPACED_WORDS[data] > 0, bounds)
        hashes.append(span_hashes(BYTE_CODES[data], starts, ends))
        counts.append(np.diff(words))
    blocks = np.append(0, np.cumsum(np.concatenate(counts)))
    return np.concatenate(hashes), blocks, blocks[np.append(0, np.cumsum([len(texts) for texts in pages], dtype=np.int64))]


def count_passages(words: np.ndarray, bounds: np.ndarray, pages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every distinct passage, and on how many distinct ``pages`` it stands.

    Sorts the suffixes of the joined word streams by their first ``PASSAGE_WORDS`` words, doubling the
    sorted length each time; suffixes with equal beginnings get equal ranks.
    """
    hashes, own, first = windows(words, bounds, PASSAGE_WORDS)
    if not len(hashes):
        return hashes, np.zeros(0, np.int64)
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    length = 1
    while length < PASSAGE_WORDS:
        following = np.append(rank[length:], np.full(length, -1)) + 1
        rank = np.unique(rank * (len(words) + 1) + following, return_inverse=True)[1].astype(np.int64)
        length *= 2
    n_pages = int(pages.max()) + 1
    distinct = np.unique(rank[first] * n_pages + pages[own]) // n_pages
    ranks, at = np.unique(rank[first], return_index=True)
    return hashes[at], np.bincount(distinct, minlength=len(words))[ranks]


def passage_names(hashes: np.ndarray, n_parts: int) -> np.ndarray:
    """The part of the host's passages that each hash falls into, above its key there."""
    part = (hashes >> KEY_BITS) % np.uint64(n_parts)
    return (part << KEY_BITS) | (hashes & ((np.uint64(1) << KEY_BITS) - np.uint64(1)))


def packed(names: np.ndarray) -> bytes:
    """The names' keys, without the part."""
    return names.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    keys = np.zeros((len(data) // KEY_BYTES, 8), np.uint8)
    keys[:, :KEY_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, KEY_BYTES)
    return keys.view("<u8").ravel()


def chosen_blocks(table: pa.Table, article: bool) -> list[list[str]]:
    """Each page's blocks inside or outside its articles."""
    return [[x for x, main in zip(*page) if main == article] for page in zip(table["blocks"].to_pylist(), table["inside"].to_pylist())]


def covered_words(words: np.ndarray, bounds: np.ndarray, n_parts: int, common: np.ndarray) -> np.ndarray:
    """Whether each word lies in a passage with one of the ``common`` names."""
    hashes, _, first = windows(words, bounds, PASSAGE_WORDS)
    starts = first[np.isin(passage_names(hashes, n_parts), common)]
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + PASSAGE_WORDS, -1)
    return np.cumsum(covered)[:-1] > 0


def unique_runs(block: str, covered: np.ndarray, prose: bool = False) -> str:
    """The block without its repeated passages.

    A passage can run on from one block into the next.  A few covered words at the edge of a block with
    words of its own are chance, so there only runs of a whole passage's length go.  Common phrases
    repeat in ``prose`` too, so there only whole sentences go.
    """
    if not covered.any() or covered.all():
        return "" if covered.any() else block
    edges = np.flatnonzero(np.diff(np.concatenate([[0], covered.astype(np.int8), [0]])))
    words = block.split(" ")
    for start, end in zip(edges[-2::-2].tolist(), edges[::-2].tolist()):
        if prose:
            while 0 < start < end and not SENTENCE_END.search(words[start - 1]):
                start += 1
            while start < end < len(covered) and not SENTENCE_END.search(words[end - 1]):
                end -= 1
        if end - start >= PASSAGE_WORDS:
            del words[start:end]
    return " ".join(words)


def main_text(blocks: list[str], inside: list[bool], marks: list[np.ndarray]) -> str:
    """The blocks' text without boilerplate, given whether an article holds each block and its covered words.

    Blocks too short for a passage can't be tested.  Next to articles that hold most of the page's text,
    such blocks are taken for labels and go.
    """
    marked = [m for m, main in zip(marks, inside) if main]
    copied = sum(int(m.sum()) for m in marked) >= COPIED_SHARE * sum(map(len, marked))
    kept = [x if main and copied else unique_runs(x, m, main) for x, m, main in zip(blocks, marks, inside)]
    if any(inside) and not all(inside):
        sizes = [len(x.split()) for x in kept]
        if 2 * sum(n for n, main in zip(sizes, inside) if main) > sum(sizes):
            kept = [x for x, n, main in zip(kept, sizes, inside) if main or n >= PASSAGE_WORDS]
    return "\n".join(x for x in kept if x)


def extract_page_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page: ``id_col``, ``url_col``, ``text``, ``n_chars`` and ``n_repeated``.

    Blocks stand in page order, one per line, with white space inside them turned into single spaces.
    ``n_repeated`` counts the words outside menus and the like that the site repeats.  Null and empty
    pages give an empty text.  Pages without a host in their address count as one host, and repeated
    rows give repeated results.
    """
    source = pages.select(pages[id_col].alias("id"), pages[url_col].alias("url"), pages[html_col].alias("html"),
                          F.coalesce(F.regexp_extract(pages[url_col], "//([^/?#]+)", 1), F.lit("")).alias("host"))
    kind = source.schema["id"].dataType.simpleString()
    large = source.groupBy("host").count().where(F.col("count") > SHARD_PAGES)
    shards = F.ceil(F.coalesce("count", F.lit(1)) / SHARD_PAGES).cast("int")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pages as text blocks, a few at a time."""
        for batch in batches:
            for first in range(0, batch.num_rows, SHARD_PAGES):
                rows = batch.slice(first, SHARD_PAGES)
                found = [page_blocks(x.as_py()) for x in rows["html"]]
                blocks, inside = pa.array([x for x, _ in found], pa.list_(pa.string())), pa.array([x for _, x in found], pa.list_(pa.bool_()))
                yield pa.RecordBatch.from_arrays([rows["id"], rows["url"], rows["host"], blocks, inside], ["id", "url", "host", "blocks", "inside"])

    blocks = source.mapInArrow(read, f"id {kind}, url string, host string, blocks array<string>, inside array<boolean>")
    dealt = blocks.join(bounded_broadcast(large), "host", "left").withColumn("shards", shards).drop("count")
    # Repeated rows of a page share a shard, where they count as one page.
    dealt = dealt.withColumn("shard", F.pmod(F.xxhash64("id", "url"), "shards").cast("int"))

    def count(table: pa.Table) -> pa.Table:
        """The shard's passages, dealt into as many parts as the host has shards, and those of its articles in a part of their own."""
        seen = {}
        pages = np.array([seen.setdefault(x, len(seen)) for x in zip(table["id"].to_pylist(), table["url"].to_pylist())], np.int64)
        host, shard, n_parts = (table[x][0].as_py() for x in ("host", "shard", "shards"))
        rows = []
        for article in (False, True):
            words, _, bounds = page_words(chosen_blocks(table, article))
            hashes, spread = count_passages(words, bounds, pages)
            least = max(LEAST_PAGES if n_parts == 1 else 1, len(seen) * SITE_SHARE / 2 if article else 0)
            hashes, spread = hashes[spread >= least], spread[spread >= least]
            names = passage_names(hashes, 1 if article else n_parts)
            order = np.argsort(names)
            names, spread = names[order], np.minimum(spread[order], 255).astype(np.uint8)
            ends = np.searchsorted(names >> KEY_BITS, np.arange(n_parts + 1).astype(np.uint64))
            # The articles' part always has a row, as it also tells how many pages the shard has.
            for k in [0] if article else np.flatnonzero(np.diff(ends)).tolist():
                a, b = ends[k], ends[k + 1]
                rows.append((host, ARTICLE_PART if article else k, shard, len(seen), packed(names[a:b]), spread[a:b].tobytes()))
        return pa.table([pa.array(x) for x in zip(*rows)], COUNTED.names).cast(COUNTED)

    def add_up(table: pa.Table) -> pa.Table:
        """For each shard, those of its passages that enough pages of the host share."""
        keys = [unpacked(x.as_py()) for x in table["keys"]]
        found, place = np.unique(np.concatenate(keys), return_inverse=True)
        spread = np.frombuffer(b"".join(table["spread"].to_pylist()), np.uint8)
        share = SITE_SHARE * sum(table["pages"].to_pylist()) if table["part"][0].as_py() == ARTICLE_PART else 0
        common = found[np.bincount(place, spread, len(found)) >= max(LEAST_PAGES, share)]
        own = [packed(x[np.isin(x, common)]) for x in keys]
        return table.select(["host", "part", "shard"]).append_column("keys", pa.array(own, pa.binary())).filter(pa.array([len(x) > 0 for x in own], pa.bool_()))

    def extract(table: pa.Table, common: pa.Table) -> pa.Table:
        n_parts, marks = table["shards"][0].as_py() if len(table) else 1, {}
        for article in (False, True):
            words, blocks, bounds = page_words(chosen_blocks(table, article))
            names = [unpacked(keys.as_py()) | np.uint64(max(0, part.as_py())) << KEY_BITS
                     for part, keys in zip(common["part"], common["keys"]) if (part.as_py() == ARTICLE_PART) == article]
            covered = covered_words(words, bounds, 1 if article else n_parts, np.concatenate([np.zeros(0, np.uint64), *names]))
            marks[article] = iter(np.split(covered, blocks[1:-1]))
        texts, repeated = [], []
        for own, inside in zip(table["blocks"].to_pylist(), table["inside"].to_pylist()):
            page = [next(marks[article]) for article in inside]
            repeated.append(int(sum(m.sum() for m in page)))
            texts.append(main_text(own, inside, page))
        return pa.table([table["id"], table["url"], pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64()), pa.array(repeated, pa.int64())],
                        [id_col, url_col, "text", "n_chars", "n_repeated"])

    counted = dealt.groupBy("host", "shard").applyInArrow(count, "host string, part int, shard int, pages int, keys binary, spread binary")
    common = counted.groupBy("host", "part").applyInArrow(add_up, "host string, part int, shard int, keys binary")
    return dealt.groupBy("host", "shard").cogroup(common.groupBy("host", "shard")).applyInArrow(
        extract, f"`{id_col}` {kind}, `{url_col}` string, text string, n_chars bigint, n_repeated bigint")
