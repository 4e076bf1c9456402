"""Main text of web pages from flat text blocks and a small decision tree.

A page becomes a flat list of text blocks.  Each is judged by its number of
words and link density, those of its neighbours, and a hint from its
containers (an article, or a menu, advert, form and the like).  Hints mislead on
some pages, for example where one form wraps everything, so a container that
holds the article gives none.  The tree is trained on the labelled table below.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barwise.sources.tables import read_table

BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split())
CONTAINERS = BLOCKS - set("p li dt dd h1 h2 h3 h4 h5 h6 hr td th tr option title".split())
#: Elements whose text is not shown.  A head is none: its tags may be left out, and all that it can hold is listed or empty.
UNSEEN = set("noscript template svg title iframe object select textarea button".split())
#: Without an end tag, the rest of the page is code.
CODE = {"script", "style"}
MAIN = {"article", "main"}
ASIDE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
#: Of these, the ones that some sites put around the whole page.
WRAPPERS = {"header", "form", "dialog"}
#: Containers of the whole page or article; their class names tell what else the page has.
WHOLE = MAIN | {"html", "body"}
#: Class and id names that mark a container as something beside the article.
ASIDE_NAMES = set("ad ads ad-banner ad-container ad-slot advert advertisement banner breadcrumb breadcrumbs comment comments comment-list comments-area consent cookie cookies cookie-banner cookie-consent cookie-notice disqus disqus_thread footer form header login main-menu main-nav menu modal nav nav-menu navbar navigation newsletter newsletter-signup notice pagination popup promo related related-posts replies reply share share-buttons sidebar site-footer site-header social social-links sponsor sponsored subscribe toolbar widget".split())

#: Words that mark a container also as a part of its name, as in ``sidebar-left``.
ASIDE_WORDS = set("ad ads advert advertisement breadcrumb breadcrumbs comment comments cookie cookies disqus footer menu nav navbar navigation newsletter pagination popup promo related replies sidebar social sponsor sponsored subscribe".split())
#: Names that begin so tell what a container has or lacks, not what it is.
STATES = {"has", "with", "no", "without", "is"}
#: Reader comments can be longer than the article, but never hold it.
REPLIES = {"comment", "comments", "disqus", "replies", "reply"}
#: Blocks of so many words and mostly without links count as prose.
PROSE_WORDS = 10

#: Words and link density of a block, of the block before and of the block after,
#: its container (1 article, -1 beside it, 0 unmarked), and whether it is main text.
LABELLED = [
    (60, 0.00, 45, 0.00, 70, 0.00, 1, 1), (8, 0.00, 12, 1.00, 60, 0.00, 1, 1), (1, 0.00, 40, 0.00, 55, 0.00, 1, 1), (3, 0.00, 2, 0.00, 4, 0.00, 1, 1),
    (35, 0.20, 50, 0.05, 44, 0.00, 1, 1), (12, 0.50, 40, 0.00, 38, 0.00, 1, 1), (25, 0.00, 30, 0.00, 9, 0.00, 1, 1), (2, 1.00, 33, 0.00, 41, 0.10, 1, 1),
    (90, 0.02, 0, 0.00, 0, 0.00, 1, 1), (5, 0.00, 1, 1.00, 1, 1.00, 1, 1), (14, 0.00, 9, 0.00, 6, 0.50, 1, 1), (4, 0.00, 80, 0.00, 12, 0.10, 1, 1),
    (7, 0.00, 20, 0.00, 3, 1.00, 1, 1), (3, 0.00, 30, 0.00, 2, 1.00, 1, 1), (12, 0.10, 15, 0.00, 4, 0.90, 1, 1), (10, 0.00, 25, 0.00, 3, 1.00, 1, 1),
    (8, 0.40, 22, 0.00, 5, 1.00, 1, 1), (3, 1.00, 28, 0.00, 2, 0.00, 1, 1), (2, 0.00, 6, 0.00, 4, 0.80, 1, 1), (16, 0.60, 19, 0.10, 3, 0.90, 1, 1),
    (2, 1.00, 2, 1.00, 3, 1.00, 1, 0), (1, 1.00, 1, 1.00, 1, 1.00, 1, 0), (4, 1.00, 50, 0.00, 3, 1.00, 1, 0), (6, 1.00, 5, 1.00, 40, 0.00, 1, 0),
    (6, 1.00, 40, 0.00, 45, 0.00, 1, 1), (9, 1.00, 30, 0.00, 60, 0.00, 1, 1), (7, 0.90, 12, 0.10, 25, 0.00, 1, 1),
    (1, 1.00, 0, 0.00, 1, 1.00, -1, 0), (1, 1.00, 1, 1.00, 1, 1.00, -1, 0), (9, 0.00, 1, 1.00, 10, 0.00, -1, 0), (14, 0.00, 1, 1.00, 7, 0.00, -1, 0),
    (12, 0.10, 60, 0.00, 0, 0.00, -1, 0), (45, 0.00, 30, 0.00, 28, 0.00, -1, 0), (80, 0.00, 60, 0.00, 50, 0.00, -1, 0), (3, 0.00, 5, 0.00, 2, 0.00, -1, 0),
    (22, 0.00, 4, 0.00, 31, 0.00, -1, 0), (6, 0.60, 40, 0.00, 6, 0.60, -1, 0), (150, 0.01, 2, 1.00, 90, 0.00, -1, 0), (18, 0.30, 18, 0.30, 18, 0.30, -1, 0),
    (12, 0.00, 1, 1.00, 60, 0.00, -1, 0), (1, 1.00, 1, 1.00, 55, 0.00, -1, 0), (30, 0.00, 4, 0.00, 70, 0.00, -1, 0), (9, 0.00, 50, 0.00, 40, 0.00, -1, 0),
    (25, 0.10, 60, 0.00, 35, 0.00, -1, 0), (3, 0.00, 45, 0.00, 80, 0.00, -1, 0), (60, 0.00, 38, 0.00, 45, 0.00, -1, 0), (100, 0.00, 20, 0.00, 10, 0.00, -1, 0),
    (40, 0.00, 62, 0.00, 52, 0.00, -1, 0), (26, 0.00, 33, 0.00, 20, 0.00, -1, 0), (90, 0.00, 41, 0.00, 0, 0.00, -1, 0), (70, 0.05, 80, 0.00, 66, 0.00, -1, 0),
    (70, 0.00, 55, 0.00, 64, 0.00, 0, 1), (40, 0.10, 62, 0.00, 35, 0.05, 0, 1), (30, 0.00, 7, 0.00, 48, 0.00, 0, 1), (120, 0.03, 3, 1.00, 2, 1.00, 0, 1),
    (9, 0.00, 52, 0.00, 61, 0.00, 0, 1), (7, 0.00, 3, 1.00, 58, 0.00, 0, 1), (5, 0.00, 36, 0.00, 44, 0.00, 0, 1), (24, 0.00, 40, 0.00, 5, 0.80, 0, 1),
    (2, 1.00, 2, 1.00, 3, 1.00, 0, 0), (4, 1.00, 50, 0.00, 3, 1.00, 0, 0), (6, 0.00, 2, 1.00, 3, 1.00, 0, 0), (15, 0.80, 12, 0.90, 20, 0.70, 0, 0),
    (30, 0.90, 8, 1.00, 25, 0.85, 0, 0), (5, 0.00, 4, 0.00, 2, 1.00, 0, 0), (3, 0.00, 2, 0.00, 4, 0.00, 0, 0), (8, 0.40, 60, 0.00, 5, 1.00, 0, 0),
]


_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>)""", re.DOTALL)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.IGNORECASE)

_UNSEEN_TAG = re.compile(rf"""<(/?)({'|'.join(sorted(UNSEEN))})(?=[\s/>])((?:[^>"']|"[^"]*"|'[^']*')*+)>""", re.IGNORECASE)


def _unseen_ends(html: str) -> dict[int, int]:
    """End of each unseen element by the end of its start tag; elements without an end tag are left out."""
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {name: [] for name in UNSEEN}
    for tag in _UNSEEN_TAG.finditer(html):
        starts = opened[tag[2].lower()]
        if not tag[1] and not tag[3].endswith("/"):
            starts.append(tag.end())
        elif tag[1] and starts:
            ends[starts.pop()] = tag.end()
    return ends


def _mark(tag: str, attributes: str) -> tuple[int, bool]:
    """Hint of one container (1 article, -1 beside it, 0 none) and whether it may wrap the article all the same."""
    if tag in MAIN:
        return 1, False
    names = {name for value in _NAMES.findall(attributes) for name in value.strip("\"'").lower().split()} if attributes and tag not in WHOLE else set()
    parts = {part for name in names if (words := re.split("[-_]+", name))[0] not in STATES for part in words}
    if tag in ASIDE_TAGS:
        return -1, tag in WRAPPERS and not parts & REPLIES
    return (-1, not parts & REPLIES) if names & ASIDE_NAMES or parts & ASIDE_WORDS else (0, False)


class _Containers:
    """Containers of one page in order of their start tags; the first stands for the page itself."""

    def __init__(self) -> None:
        self.parents, self.tags, self.marks, self.prose, self.titled = [0], [""], [(0, False)], [0], [False]
        self.inside = [0]
        self.opened: Counter[str] = Counter()

    def open(self, tag: str, attributes: str) -> None:
        self.parents.append(self.inside[-1])
        self.inside.append(len(self.tags))
        self.tags.append(tag)
        self.marks.append(_mark(tag, attributes))
        self.prose.append(0)
        self.titled.append(tag in MAIN)
        self.opened[tag] += 1

    def close(self, tag: str) -> None:
        while self.opened[tag]:
            last = self.tags[self.inside.pop()]
            self.opened[last] -= 1
            if last == tag:
                break

    def _hints(self, ignored: set[int]) -> list[int]:
        hints = [0]
        for at in range(1, len(self.tags)):
            outer, mark = hints[self.parents[at]], 0 if at in ignored else self.marks[at][0]
            hints.append(-1 if outer < 0 or mark < 0 else mark or outer)
        return hints

    def hints(self) -> list[int]:
        """Hint of each container, its outer ones included.

        If no article lies in the open, the article must be in a container
        marked as something else: one that holds most of the prose, and is a
        wrapper by its tag or has a title or article inside.
        """
        hints = self._hints(set())
        if 1 in hints:
            return hints
        prose, titled = self.prose[:], self.titled[:]
        for at in range(len(prose) - 1, 0, -1):
            prose[self.parents[at]] += prose[at]
            titled[self.parents[at]] |= titled[at]
        wrapping = {at for at, (_, may_wrap) in enumerate(self.marks) if may_wrap and 2 * prose[at] > prose[0] and (titled[at] or self.tags[at] in WRAPPERS)}
        return self._hints(wrapping) if wrapping else hints


def text_blocks(html: str | None) -> list[tuple[str, int, float, int]]:
    """Text blocks of a page in order: ``(text, words, link density, hint of its containers)``."""
    html = html or ""
    found: list[tuple[str, int, float, int]] = []
    containers = _Containers()
    parts: list[str] = []
    linked = links = at = 0
    ends: dict[int, int] | None = None

    def flush() -> None:
        nonlocal linked
        words = unescape("".join(parts)).split()
        if words:
            density, inside = min(1.0, linked / len(words)), containers.inside[-1]
            found.append((" ".join(words), len(words), density, inside))
            if len(words) >= PROSE_WORDS and density < 0.5:
                containers.prose[inside] += len(words)
        parts.clear()
        linked = 0

    while tag := _TAG.search(html, at):
        text = html[at : tag.start()]
        parts.append(text)
        if links:
            linked += len(text.split())
        at = tag.end()
        closing, name, attributes = tag.groups()
        name = (name or "").lower()
        if name in UNSEEN and not closing:
            if not attributes.endswith("/"):
                ends = _unseen_ends(html) if ends is None else ends
                at = ends.get(at, at)
        elif name in CODE and not closing and not attributes.endswith("/"):
            end = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif name == "a":
            links = 0 if closing else 1
        elif name == "br":
            parts.append(" ")
        elif name in BLOCKS:
            flush()
            if name == "h1":
                containers.titled[containers.inside[-1]] = True
            if name in CONTAINERS:
                if closing:
                    containers.close(name)
                else:
                    containers.open(name, attributes)
    parts.append(html[at:])
    flush()
    hints = containers.hints()
    return [(text, words, density, hints[inside]) for text, words, density, inside in found]


def grow_tree(rows: np.ndarray, labels: np.ndarray) -> tuple | int:
    """Decision tree by Gini impurity: ``(feature, threshold, below or equal, above)`` or a label."""
    if labels.min() == labels.max():
        return int(labels[0])
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[:-1] + values[1:]) / 2:
            low = rows[:, feature] <= threshold
            cost = sum(len(part) * part.mean() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            if best is None or cost < best[0] - 1e-12:
                best = (cost, feature, float(threshold), low)
    if best is None:
        return int(labels.mean() >= 0.5)
    _, feature, threshold, low = best
    return feature, threshold, grow_tree(rows[low], labels[low]), grow_tree(rows[~low], labels[~low])


def _judge(tree: tuple | int, row: tuple) -> int:
    while not isinstance(tree, int):
        feature, threshold, low, high = tree
        tree = low if row[feature] <= threshold else high
    return tree


def main_text(html: str | None, tree: tuple | int) -> str:
    """Main text of one page, its blocks joined by a blank line."""
    blocks = text_blocks(html)
    around = [(0, 0.0), *((words, density) for _, words, density, _ in blocks), (0, 0.0)]
    keep = [text for i, (text, _, _, kind) in enumerate(blocks) if _judge(tree, (*around[i + 1], *around[i], *around[i + 2], kind))]
    return "\n\n".join(keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``.

    ``pages`` needs ``page_id``, ``url`` and ``html``.  Null, empty and
    text-free pages give an empty text.  Repeated rows each give their own.  Character references are decoded and
    white space inside a block becomes one space; nothing else is cut.
    """
    table = np.array(LABELLED, float)
    tree = grow_tree(table[:, :-1], table[:, -1])
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html, tree) for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1).cast(pa.string()), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], schema=schema)

    return pages.selectExpr("cast(page_id as bigint) page_id", "cast(url as string) url", "cast(html as string) html").mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint")


def run_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(read_table(spark, base_dir, "pages"))
