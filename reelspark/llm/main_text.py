"""Extract the main text of web pages with wrappers learnt per host.

A page is a tree of elements and text slots.  A host's wrapper is a union-free
regular expression over such trees: pages are aligned one after the other, equal
neighbours become repeated groups, parts that only some pages have become optional
groups, and text becomes slots.  Text that is the same on all pages of a host
belongs to its template.  Which optional groups a page has, and so which slots, is its
layout.  For each layout the article is found by going down the wrapper to the element
around most of the text that varies, but never into a repeated group, which is only one
of the article's parts.  Its slots are read from the pages.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections import defaultdict
from difflib import SequenceMatcher

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.common import prepare, stored
from reelspark.sources.catalog import bounded_broadcast

#: Different page trees that one task aligns; a host with more is aligned in several tasks first.
LOT_TREES = 500
#: Different pages of a host from which text that never changes counts as template.
_TEMPLATE_PAGES = 5
_BROADCAST_ROWS = 20_000
#: Elements nested deeper than this count as part of the one around them.
_DEPTH = 150

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b(?:[^<>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_SPACE = re.compile(r"\s+")
_HUMP = re.compile(r"(?<=[a-z])(?=[A-Z])")
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that do not end a block of text.
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup "
                    "time tt u var wbr".split())
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}
_CLOSE_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p "
                     "pre section table ul".split())
#: Elements, and names in class, id or role, that never hold an article.
_APART = frozenset("nav footer aside form head title button select menu dialog".split())
_APART_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion nav navigation navbar menu breadcrumb "
    "breadcrumbs sidebar footer masthead banner cookie cookies consent notice alert popup modal newsletter subscribe "
    "subscription share sharing social related recommended comment comments reply replies discussion login signup search "
    "toolbar pagination pager complementary contentinfo".split())
#: Last words of a name that only say which part or form of the thing before them is meant, as in ``comment-list``.
_FORM_WORDS = frozenset(
    "area articles author bar block body bottom box button buttons container content copyright count form group header icons "
    "inner item items label left links list media meta outer panel policy posts right row section slot stories text title top "
    "unit widget widgets wrap wrapper".split())
#: First words of names that describe a state of the element, as in ``has-sidebar``.
_STATE_WORDS = frozenset("has hide is no not show with without".split())
#: Elements whose names describe the page around the article, so few or none set them apart.
_AROUND = {"html": frozenset(), "body": frozenset(), "main": frozenset(),
           "article": frozenset("comment comments reply replies ad advert advertisement sponsored".split())}
#: Elements made to hold other elements; all others are blocks of text.
_BOXES = frozenset("html body div section article main center table tbody tr td header figure details".split())


def page_slots(page: str | None) -> tuple[list[tuple[str, str]], list]:
    """Text blocks of a page as ``(path, text)`` in page order, and its tree.

    A path names the elements around a block; a tree node is ``[name, mark,
    children]``, where the mark is empty, ``?``, ``+`` or ``*``.
    """
    page = page or ""
    blocks: list[tuple[str, str]] = []
    root: list = ["", "", []]
    stack: list[tuple[str, str, list]] = [("", "", root)]
    text: list[str] = []

    def end_block() -> None:
        if text:
            joined = _SPACE.sub(" ", html.unescape("".join(text))).strip()
            text.clear()
            if joined:
                blocks.append((stack[-1][1], joined))
                children = stack[-1][2][2]
                if not children or children[-1][0] != "#":
                    children.append(["#", "", []])

    def close(depth: int) -> None:
        while len(stack) > depth:
            node = stack.pop()[2]
            siblings = stack[-1][2][2]
            if len(siblings) > 1 and siblings[-2][0] == node[0]:
                siblings[-2:] = [_repeated(siblings[-2], node)]

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            text.append(page[at:token.start()])
        at = token.end()
        tag = token[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _INLINE:
            continue
        end_block()
        if token[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    close(depth)
                    break
            continue
        if tag in _VOID or len(stack) > _DEPTH:
            continue
        if tag in _CLOSE_P and stack[-1][0] == "p":
            close(len(stack) - 1)
        elif stack[-1][0] in _CLOSES.get(tag, ()):
            close(len(stack) - 1)
        name = tag
        if token[4]:
            names = _HUMP.sub("-", " ".join(a or b or c for a, b, c in _NAMES.findall(token[4]))).lower().split()
            name = ".".join([tag, *sorted({"-".join(re.findall(r"[a-z]+", n)) for n in names} - {""})])
        node = [name, "", []]
        stack[-1][2][2].append(node)
        stack.append((tag, f"{stack[-1][1]}/{name}", node))
    if at < len(page):
        text.append(page[at:])
    end_block()
    close(1)
    return blocks, root


def _mark(a: str, b: str, optional: bool = False, repeated: bool = False) -> str:
    optional |= a in ("?", "*") or b in ("?", "*")
    repeated |= a in ("+", "*") or b in ("+", "*")
    return ("*" if repeated else "?") if optional else ("+" if repeated else "")


def _repeated(a: list, b: list) -> list:
    """Two equal-named neighbours as one repeated group."""
    return [a[0], _mark(a[1], b[1], repeated=True), a[2] if a[2] == b[2] else align(a[2], b[2])]


def align(a: list, b: list) -> list:
    """Align two lists of nodes: common ones are merged, the others become optional."""
    out: list = []

    def add(node: list) -> None:
        if out and out[-1][0] == node[0]:
            out[-1] = _repeated(out[-1], node)
        else:
            out.append(node)

    matcher = SequenceMatcher(None, [n[0] for n in a], [n[0] for n in b], autojunk=False)
    for kind, a1, a2, b1, b2 in matcher.get_opcodes():
        if kind == "equal":
            for x, y in zip(a[a1:a2], b[b1:b2], strict=True):
                add([x[0], _mark(x[1], y[1]), x[2] if x[2] == y[2] else align(x[2], y[2])])
        else:
            for node in a[a1:a2] + b[b1:b2]:
                add([node[0], _mark(node[1], "", optional=True), node[2]])
    return out


def as_pattern(nodes: list) -> str:
    """A wrapper as text, such as ``<ul>(<li>#</li>)+</ul>``; ``#`` is a text slot."""
    out = []
    for name, mark, children in nodes:
        body = "#" if name == "#" else f"<{name}>{as_pattern(children)}</{name.split('.')[0]}>"
        out.append(f"({body}){mark}" if mark else body)
    return "".join(out)


def slots_of(nodes: list, path: str = "") -> list[str]:
    """Paths of all text slots of a wrapper."""
    return sorted({p for name, _, children in nodes
                   for p in ([path] if name == "#" else slots_of(children, f"{path}/{name}"))})


def repeated_boxes(nodes: list, path: str = "") -> list[str]:
    """Paths of all elements of a wrapper that hold other elements and can occur several times in a row."""
    return sorted({p for name, mark, children in nodes if name.split(".")[0] in _BOXES
                   for p in [*([f"{path}/{name}"] if mark in ("+", "*") else []), *repeated_boxes(children, f"{path}/{name}")]})


def _named_thing(name: str) -> str:
    """What a name such as ``post-comment-list`` is about: here ``comment``; nothing for states such as ``has-sidebar``."""
    words = name.split("-")
    if words[0] in _STATE_WORDS:
        return ""
    while len(words) > 1 and words[-1] in _FORM_WORDS:
        words.pop()
    return words[-1]


def _apart(path: str) -> bool:
    """Whether a slot lies in a menu, footer, advert, comment or the like."""
    inside = False
    for step in path.split("/")[1:]:
        tag, *names = step.split(".")
        if tag in _APART or not _AROUND.get(tag, _APART_NAMES).isdisjoint(map(_named_thing, names)) or (tag == "header" and not inside):
            return True
        inside |= tag in ("article", "main")
    return False


def article_slots(chars: dict[str, int], template: set[str], repeated: set[str]) -> list[str]:
    """The slots that hold the article, of those in ``chars``, which gives the length of their text.

    An ``article`` or ``main`` element with a third of the text or more is the
    article.  Else the search goes down from the whole page, as long as one element
    holds two thirds of the text and no text stands beside it.  An element in
    ``repeated`` is one of several equal parts, even on pages that have only one, so
    the article is what surrounds it.

    Template text counts for neither choice, but inside the article it belongs to
    it, as a heading that never changes does.  Only where the article has no element
    of its own is template text left out.
    """
    open_slots = [p for p in chars if not _apart(p)]
    if template.issuperset(open_slots):
        template = set()
    own = {p: chars[p] for p in open_slots if p not in template}
    for tag in ("article", "main"):
        found = [p for p in open_slots if any(step.split(".")[0] == tag for step in p.split("/"))]
        if any(p in own for p in found) and sum(own.get(p, 0) for p in found) * 3 >= sum(own.values()):
            return found
    article = ""
    while True:
        parts: dict[str, int] = defaultdict(int)
        for path, n in own.items():
            if f"{path}/".startswith(f"{article}/"):
                parts["/".join(path.split("/")[:article.count("/") + 2])] += n
        best = max(parts, key=lambda p: (parts[p], p), default=article)
        boxes_only = all(p != article and p.rsplit("/", 1)[-1].split(".")[0] in _BOXES for p in parts)
        if not parts or not boxes_only or best in repeated or parts[best] * 3 < sum(parts.values()) * 2:
            break
        article = best
    whole_page = article.rsplit("/", 1)[-1].split(".")[0] in ("", "html", "body")
    return [p for p in open_slots if f"{p}/".startswith(f"{article}/") and (p in own or not whole_page)]


def layout_slots(paths: frozenset[str], host: dict) -> set[str]:
    """The article slots of pages that have text at ``paths``, by what is known of their host's wrapper."""
    slots = host.get("slots", {})
    chars = {p: slots[p][0] for p in sorted(paths) if p in slots}
    return set(article_slots(chars, {p for p in chars if slots[p][1]}, set(host["repeated"]) if chars else set()))


def text_mark(text: str) -> int:
    """A 64-bit hash of a whole text."""
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def host_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The wrapper of each host: ``(host, wrapper, slots)``.

    ``slots`` is a JSON object.  Its ``slots`` give for the path of each text slot the
    mean length on the pages that have it, and whether it is template text; ``repeated``
    lists the elements that can occur several times in a row.

    All pages take part.  Equal page trees are counted once per host, and a host
    with many different ones is aligned in lots first, so a host that holds most
    pages is spread over many tasks.
    """
    prepare(pages.sparkSession)

    def describe(batches):
        for batch in batches:
            found: dict[tuple[str, str, str], list[int]] = {}
            different: dict[tuple[str, str, str], set[int]] = defaultdict(set)
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                blocks, tree = page_slots(page)
                own: dict[str, list[str]] = defaultdict(list)
                for path, text in blocks:
                    own[path].append(text)
                key = ("tree", host, json.dumps(tree[2], ensure_ascii=False, separators=(",", ":")))
                found.setdefault(key, [0, 0, 0, 0])[0] += 1
                page_mark = text_mark(page or "")
                for path, texts in own.items():
                    mark = text_mark("\n".join(texts))
                    if len(pages_with := different["slot", host, path]) < _TEMPLATE_PAGES:
                        pages_with.add(page_mark)
                    old = found.setdefault(("slot", host, path), [0, 0, mark, mark])
                    old[0] += 1
                    old[1] += sum(map(len, texts))
                    old[2], old[3] = min(old[2], mark), max(old[3], mark)
            rows = [(*k, *v) for k, v in found.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], pa.string() if i < 3 else pa.int64()) for i in range(7)]
                + [pa.array([sorted(different.get(k, ())) for k in found], pa.list_(pa.int64()))],
                ["kind", "host", "key", "n", "chars", "low", "high", "pages"])

    seen = stored(pages.select(host_of(url_col), F.col(html_col)).mapInArrow(
        describe, "kind string, host string, key string, n long, chars long, low long, high long, pages array<long>")
        .groupBy("kind", "host", "key").agg(F.sum("n").alias("n"), F.sum("chars").alias("chars"), F.min("low").alias("low"),
                                            F.max("high").alias("high"),
                                            F.size(F.array_distinct(F.flatten(F.collect_list("pages")))).alias("different")),
                  "main_text/seen")

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["n", "key"], ascending=[False, True])
        wrapper: list | None = None
        for key in part["key"]:
            tree = json.loads(key)
            wrapper = tree if wrapper is None or wrapper == tree else align(wrapper, tree)
        return pd.DataFrame({"host": part["host"].iloc[:1], "lot": part["lot"].iloc[:1], "n": [int(part["n"].sum())],
                             "key": [json.dumps(wrapper, ensure_ascii=False, separators=(",", ":"))]})

    trees = seen.where("kind = 'tree'")
    lots = trees.groupBy("host").agg(F.ceil(F.count("*") / LOT_TREES).alias("lots"))
    schema = "host string, lot long, n long, key string"
    merged = (trees.join(lots, "host").select("host", F.pmod(F.xxhash64("key"), F.col("lots")).alias("lot"), "n", "key")
              .groupBy("host", "lot").applyInPandas(merge, schema)
              .withColumn("lot", F.lit(0).cast("long")).groupBy("host").applyInPandas(merge, schema))
    slots = seen.where("kind = 'slot'").groupBy("host").agg(F.collect_list(F.struct("key", "n", "chars", "low", "high", "different")).alias("stats"))

    @F.udf("wrapper string, slots string")
    def describe_slots(key, stats):
        wrapper = json.loads(key)
        known = {s.key: (-(-s.chars // s.n), s.different >= _TEMPLATE_PAGES and s.low == s.high) for s in stats or []}
        return as_pattern(wrapper), json.dumps({"slots": {p: known[p] for p in slots_of(wrapper) if p in known},
                                                "repeated": repeated_boxes(wrapper)}, ensure_ascii=False)

    return (merged.join(slots, "host", "left").select("host", describe_slots("key", "stats").alias("w"))
            .select("host", "w.wrapper", "w.slots"))


def host_of(url_col: str):
    """Host of a url in lower case; pages without one share the host ``''``."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)).alias("host")


def extract_main_text(pages: DataFrame, wrappers: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """Article text of each page by its host's wrapper: ``(id, url, text, n_chars)``.

    Null and empty pages have an empty text; null urls belong to the host ``''``.
    Repeated rows get one result each.
    """
    def read(batches):
        for batch in batches:
            texts, hosts, layouts = [], {}, {}
            for page, slots in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                blocks = page_slots(page)[0]
                layout = (slots, frozenset(path for path, _ in blocks))
                if layout not in layouts:
                    if slots not in hosts:
                        hosts[slots] = json.loads(slots or "{}")
                    layouts[layout] = layout_slots(layout[1], hosts[slots])
                texts.append(" ".join(text for path, text in blocks if path in layouts[layout]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())], [id_col, url_col, "text", "n_chars"])

    kind = pages.schema[id_col].dataType.simpleString()
    known = bounded_broadcast(wrappers.select("host", "slots"), _BROADCAST_ROWS)
    rows = pages.select(id_col, url_col, html_col, host_of(url_col)).join(known, "host", "left")
    return rows.select(id_col, url_col, html_col, "slots").mapInArrow(
        read, f"`{id_col}` {kind}, `{url_col}` string, text string, n_chars long")


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page, without menus, notices, adverts, comments and markup."""
    prepare(spark)
    pages = spark.read.parquet(f"{root.rstrip('/')}/pages.parquet")
    return extract_main_text(pages, stored(host_wrappers(pages), "main_text/wrappers"))
