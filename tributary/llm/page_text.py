"""Main text of web pages by wrappers induced from pages of the same host.

Pages are read into trees of elements and text blocks. The trees of a host's pages
are aligned one after another by simple tree matching: equal elements in equal
order are laid over each other so that as many nodes as possible meet. A place
whose text is the same on nearly all pages belongs to the host's template; a
place whose text varies is content. Menus, adverts, forms and the like often
vary too, so elements that say what they are are left out as well.

Aligned places hold frequent-items summaries (Misra-Gries), which never lose a text
that most pages share; the texts that may be constant are then counted exactly.

Pages that differ only in blocks that most pages of their host share count once,
so copies of one article are not taken for a template.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.batches import slices
from tributary.llm.url_tree import url_host
from tributary.operators.joins import checked_broadcast
from tributary.session import materialize

MIN_PAGES = 8                 # different articles of a host before anything counts as template
CONSTANT_SHARE = 0.9          # share of them that must have the same text at a place
KEPT_TEXTS = 8                # texts counted at once for each place
FOLDED_TOGETHER = 1_000       # pages of one host that one task aligns
MERGED_TOGETHER = 16          # partial templates of one host that one task aligns

RAW = ("script", "style", "template", "noscript", "textarea", "iframe", "svg", "xmp")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data dfn em font i ins kbd label mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
# Elements that never hold the article, and words in class or id that say the same.
ASIDE_TAGS = frozenset("head title nav footer aside form button select dialog menu".split())
ASIDE_WORDS = frozenset("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
                        "cookies disqus disclaimer footer masthead menu modal nav navbar navigation newsletter notice notices notification "
                        "popup promo promotion related reply replies share sharing sidebar social sponsor sponsored subscribe "
                        "toolbar widget".split())
# Words that only say where or what kind of box an element is.
BOX_WORDS = frozenset("area bar bottom box button buttons center column container content footer form global group header inner item items left "
                      "links list main outer page panel post posts primary right row secondary section site slot small top unit widget "
                      "wide wrap wrapper".split())
MAIN_TAGS = frozenset(("article", "main"))

MAX_DEPTH = 64                # elements told apart around a text; those further in count as one

PARTS = "host string, part long, template string"

# A quote only opens a value after an equals sign. A tag that the page breaks off is no text.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)""", re.S)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_TEXT_KEYS = re.compile(r'"[0-9]+": 1')
_RAW_END = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in RAW}


@dataclass(frozen=True)
class Block:
    path: tuple[str, ...]     # elements around the text, inline ones left out
    main: bool                # inside an article or main element
    text: str

    @property
    def key(self) -> int:
        return xxhash.xxh3_64_intdigest("/".join(self.path) + "\n" + self.text) >> 1


def page_blocks(page: str) -> list[Block]:
    """Text blocks in page order, without those of elements that never hold the article."""
    blocks: list[Block] = []
    stack: list[tuple[str, bool, bool, tuple[str, ...]]] = []   # tag, left out, inside main, path without inline elements
    opened: Counter[str] = Counter()
    parts: list[str] = []

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text and not (stack and stack[-1][1]):
            blocks.append(Block(stack[-1][3] if stack else (), bool(stack) and stack[-1][2], text))

    at = 0
    while (token := _TOKEN.search(page, at)) is not None:
        parts.append(page[at:token.start()])
        at, tag = token.end(), (token[2] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            flush()
        if token[1]:
            if opened[tag]:
                depth = next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag)
                if stack[-1][1]:
                    flush()
                opened.subtract(t[0] for t in stack[depth:])
                del stack[depth:]
        elif tag in RAW:
            end = _RAW_END[tag].search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID:
            if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and any(t[0] == tag for t in stack[-3:]):
                ended = None
                while ended != tag:                        # the next one ends the last, and inline elements left open
                    ended = stack.pop()[0]
                    opened[ended] -= 1
            out, main, path = stack[-1][1:] if stack else (False, False, ())
            aside = tag in ASIDE_TAGS or (tag == "header" and not main) or _says_aside(token[3])
            if aside and tag in INLINE:
                flush()
            if tag not in INLINE:
                path = (*path, tag) if len(path) < MAX_DEPTH else path
            stack.append((tag, out or aside, main or tag in MAIN_TAGS, path))
            opened[tag] += 1
    parts.append(page[at:] if not page[at:].startswith("<") else "")
    flush()
    return blocks


def _says_aside(attributes: str) -> bool:
    """True when a class, id or role has an aside word, and no word that says something else."""
    names = (name for found in _NAMES.findall(attributes) for name in "".join(found).lower().split()) if "=" in attributes else ()
    words = (set(re.split(r"[^a-z]+", name)) - {""} for name in names)
    return any(w & ASIDE_WORDS and w <= ASIDE_WORDS | BOX_WORDS for w in words)


def main_text(blocks: list[Block], template: frozenset[int]) -> str:
    """The page's content: blocks of its article element, or all blocks, that aren't template."""
    own = [b for b in blocks if b.main] or blocks
    return " ".join(b.text for b in own if not template or b.key not in template)


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)``, one row for each row of ``pages``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. Null
    and empty pages have an empty text. Pages without a host share one template
    like pages of a host. Repeated rows get the same text.
    """
    rows = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), F.col("html").cast("string").alias("html"))
    templates = checked_broadcast(materialize(host_templates(rows), "page-templates"))
    id_type = rows.schema["page_id"].dataType.simpleString()
    return (rows.join(templates, "host", "left").select("page_id", "url", "html", "constant")
            .mapInArrow(_extract, f"page_id {id_type}, url string, text string, n_chars long"))


def host_templates(rows: DataFrame) -> DataFrame:
    """``(host, constant)``: keys of the text blocks that belong to each host's template."""
    pages = materialize(rows.select("host", "html").mapInArrow(_trees, "host string, keys array<long>, tree string"), "page-trees")
    trees = materialize(different_pages(pages), "different-pages")
    groups = materialize(trees.groupBy("host").agg(F.ceil(F.count("*") / FOLDED_TOGETHER).alias("groups")), "host-groups")
    dealt = trees.join(checked_broadcast(groups), "host").withColumn("part", F.expr("pmod(digest, groups)"))
    partial = dealt.groupBy("host", "part").applyInPandas(_fold_pages, PARTS)
    templates = merge_parts(partial, groups.agg(F.max("groups")).first()[0] or 0)
    return _constant_texts(trees, templates.mapInPandas(_candidates, "host string, pages long, candidates array<long>"))


def merge_parts(partial: DataFrame, parts: int) -> DataFrame:
    """One template for each host from those of its parts, numbered below ``parts``; no task takes more than a few at once."""
    while parts > 1:
        partial = (materialize(partial, "partial-templates").withColumn("part", F.expr(f"part div {MERGED_TOGETHER}"))
                   .groupBy("host", "part").applyInPandas(_fold_templates, PARTS))
        parts = -(-parts // MERGED_TOGETHER)
    return partial


def different_pages(pages: DataFrame) -> DataFrame:
    """``(host, digest, tree, keys)``: one page for each set of blocks, without those that over half of the host's pages hold.

    An article copied to over half of the pages has an empty set, which counts
    once as well. Hosts with fewer than ``MIN_PAGES`` pages are left out.
    """
    sizes = pages.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= MIN_PAGES)
    sizes = checked_broadcast(materialize(sizes, "host-pages"))
    shared = (pages.select("host", F.explode("keys").alias("key")).groupBy("host", "key").agg(F.count("*").alias("held"))
              .join(sizes, "host").where("2 * held > pages").groupBy("host").agg(F.collect_list("key").alias("shared")))
    shared = checked_broadcast(materialize(sizes.join(shared, "host", "left").select(
        "host", F.coalesce("shared", F.array().cast("array<long>")).alias("shared")), "shared-blocks"))
    return (pages.join(shared, "host").withColumn("digest", F.xxhash64(F.array_except("keys", "shared")))
            .groupBy("host", "digest").agg(F.min(F.struct("tree", "keys")).alias("page")).select("host", "digest", "page.*"))


def _constant_texts(trees: DataFrame, candidates: DataFrame) -> DataFrame:
    """``(host, constant)``: the candidates that at least ``CONSTANT_SHARE`` of the host's pages hold."""
    candidates = checked_broadcast(materialize(candidates.where(F.size("candidates") > 0), "template-candidates"))
    return (trees.join(candidates, "host").select("host", "pages", F.explode(F.array_intersect("keys", "candidates")).alias("key"))
            .groupBy("host", "pages", "key").agg(F.count("*").alias("held")).where(F.col("held") >= CONSTANT_SHARE * F.col("pages"))
            .groupBy("host").agg(F.collect_list("key").alias("constant")))


def _tree(blocks: list[Block]) -> list:
    """Nested ``[label, count, children]``; a text is ``["#", count, {key: count}]``."""
    root: list = ["", 1, []]
    before: tuple[str, ...] = ()
    open_nodes = [root]
    for block in blocks:
        same = 0
        while same < min(len(before), len(block.path)) - 1 and before[same] == block.path[same]:
            same += 1
        del open_nodes[same + 1:]
        for label in block.path[same:]:
            node = [label, 1, []]
            open_nodes[-1][2].append(node)
            open_nodes.append(node)
        open_nodes[-1][2].append(["#", 1, {str(block.key): 1}])
        before = block.path
    return root


@dataclass(frozen=True)
class Form:
    """All that the score of a subtree depends on; equal subtrees share one."""
    label: str
    children: tuple[int, ...]
    texts: frozenset[str]     # those that the other tree has too
    plain: int                # the same form without texts


class TreeMatching:
    """Simple tree matching of two trees: scores of subtrees, and the children that meet.

    Each pair of different forms is scored once, and rows of the alignment table are
    computed as a whole, so that pages with many thousands of blocks can be aligned too.
    """

    def __init__(self, a: list, b: list) -> None:
        self.shared = _text_keys(a) & _text_keys(b)
        self.numbers: dict[tuple, int] = {}
        self.forms: list[Form] = []
        self.scores: dict[tuple[int, int], int] = {}
        self.left, self.right = ([self._form(child) for child in tree[2]] for tree in (a, b))

    def _form(self, node: list) -> int:
        if node[0] == "#":
            return self._number("#", (), self.shared.intersection(node[2]))
        children = tuple(map(self._form, node[2]))
        return self._number(node[0], children, frozenset().union(*(self.forms[c].texts for c in children)))

    def _number(self, label: str, children: tuple[int, ...], texts: frozenset[str]) -> int:
        form = (label, children, texts)
        if form not in self.numbers:
            plain = self._number(label, tuple(self.forms[c].plain for c in children), frozenset()) if texts else len(self.forms)
            self.numbers[form] = len(self.forms)
            self.forms.append(Form(*form, plain))
        return self.numbers[form]

    def score(self, x: int, y: int) -> int:
        """Nodes that meet when one subtree is laid over the other; equal texts count twice."""
        a, b = self.forms[x], self.forms[y]
        if a.label != b.label:
            return 0
        same = not a.texts.isdisjoint(b.texts)
        pair = (x, y) if same else (a.plain, b.plain)
        if pair not in self.scores:
            last = None
            for last in self._rows(a.children, b.children):
                pass
            self.scores[pair] = 1 + (same if a.label == "#" else 0 if last is None else int(last[-1]))
        return self.scores[pair]

    def _rows(self, left: Sequence[int], right: Sequence[int], row: np.ndarray | None = None) -> Iterator[np.ndarray]:
        """Rows of the alignment table after ``row``: the best score of the children so far with each start of ``right``."""
        row = np.zeros(len(right) + 1, dtype=np.int64) if row is None else row
        kinds, kind = np.unique([self.forms[y].plain for y in right], return_inverse=True)
        places: dict[int, list[int]] = {}
        holders: dict[str, set[int]] = {}
        for j, y in enumerate(right):
            places.setdefault(y, []).append(j)
            for text in self.forms[y].texts:
                holders.setdefault(text, set()).add(y)
        for x in left:
            form = self.forms[x]
            gains = np.array([self.score(form.plain, int(k)) for k in kinds], dtype=np.int64)[kind]
            for y in set().union(*(holders.get(text, ()) for text in form.texts)):
                gains[places[y]] = self.score(x, y)
            row = np.concatenate(([0], np.maximum.accumulate(np.maximum(row[1:], row[:-1] + gains)))) if right else row
            yield row

    def steps(self) -> Iterator[tuple[int | None, int | None]]:
        """From the last child to the first: the places of two that meet, or of one that stays alone.

        Only some rows of the table are kept; those between them are computed again.
        """
        every = isqrt(len(self.left)) + 1
        kept = [np.zeros(len(self.right) + 1, dtype=np.int64)]
        kept += [row for i, row in enumerate(self._rows(self.left, self.right), 1) if i % every == 0]
        i, j = len(self.left), len(self.right)
        for block in range(i // every, -1, -1):
            first = block * every
            rows = [kept[block], *self._rows(self.left[first:first + every], self.right, kept[block])]
            while i > first or (j and not first):
                here = rows[i - first]
                if i > first and here[j] == rows[i - first - 1][j]:
                    i -= 1
                    yield i, None
                elif j and here[j] == here[j - 1]:
                    j -= 1
                    yield None, j
                else:
                    i, j = i - 1, j - 1
                    yield i, j


def _text_keys(tree: list) -> frozenset[str]:
    return frozenset(tree[2]) if tree[0] == "#" else frozenset().union(*map(_text_keys, tree[2]))


def merge_trees(a: list, b: list) -> list:
    """Aligns two trees by simple tree matching; nodes that meet are counted together."""
    if a[0] == "#":
        texts = dict(a[2])
        for key, count in b[2].items():
            texts[key] = texts.get(key, 0) + count
        ordered = sorted(texts.items(), key=lambda t: (-t[1], t[0]))
        excess = ordered[KEPT_TEXTS][1] if len(ordered) > KEPT_TEXTS else 0          # taken from all counts, so none loses its lead
        return ["#", a[1] + b[1], {key: count - excess for key, count in ordered if count > excess}]
    left, right, merged = a[2], b[2], []
    if [x[0] for x in left] == [y[0] for y in right]:
        return [a[0], a[1] + b[1], [merge_trees(x, y) for x, y in zip(left, right, strict=True)]]
    for i, j in TreeMatching(a, b).steps():
        merged.append(right[j] if i is None else left[i] if j is None else merge_trees(left[i], right[j]))
    return [a[0], a[1] + b[1], merged[::-1]]


def constant_candidates(template: list) -> list[int]:
    """Keys of all texts that nearly all pages of the template may have at the same place."""
    pages = template[1]

    def walk(node: list) -> Iterator[int]:
        if node[0] == "#":
            missed = (node[1] - sum(node[2].values())) / (KEPT_TEXTS + 1)            # at most, for each text
            yield from (int(key) for key, count in node[2].items() if count + missed >= CONSTANT_SHARE * pages)
        else:
            for child in node[2]:
                yield from walk(child)

    return sorted(set(walk(template))) if pages >= MIN_PAGES else []


def _fold_pages(group: pd.DataFrame) -> pd.DataFrame:
    """Merges pages with the same elements first, which needs no alignment, then one tree for each layout."""
    layouts: dict[str, list] = {}
    for tree in sorted(group["tree"]):
        layout, page = _TEXT_KEYS.sub("", tree), json.loads(tree)
        layouts[layout] = merge_trees(layouts[layout], page) if layout in layouts else page
    template = reduce(merge_trees, (layouts[layout] for layout in sorted(layouts)))
    return pd.DataFrame({"host": group["host"].iloc[:1], "part": group["part"].iloc[:1], "template": [json.dumps(template)]})


def _fold_templates(group: pd.DataFrame) -> pd.DataFrame:
    template = reduce(merge_trees, map(json.loads, sorted(group["template"])))
    return pd.DataFrame({"host": group["host"].iloc[:1], "part": group["part"].iloc[:1], "template": [json.dumps(template)]})


def _candidates(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        templates = [json.loads(text) for text in frame["template"]]
        yield pd.DataFrame({"host": frame["host"], "pages": [t[1] for t in templates],
                            "candidates": [constant_candidates(t) for t in templates]})


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        hosts, keys, trees = [], [], []
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            blocks = page_blocks(page or "")
            if blocks:
                hosts.append(host)
                keys.append(sorted({b.key for b in blocks}))
                trees.append(json.dumps(_tree(blocks)))
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(keys, pa.list_(pa.int64())), pa.array(trees, pa.string())],
                                         ["host", "keys", "tree"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = [main_text(page_blocks(page or ""), frozenset(constant or ()))
                 for page, constant in zip(batch.column("html").to_pylist(), batch.column("constant").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                          pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])
