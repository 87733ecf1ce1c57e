"""The main text of web pages, chosen by boosted trees over the page's elements.

Every element is judged by its subtree's text, links and markup, its depth
and siblings, and the words in its name, class and id. Decoding then goes
down the tree once: a path from the root may enter the main text and may
leave it again, but never re-enter it. So no element is kept whose ancestor
was dropped from within the text.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscore.llm.batches import map_columns, stored, texts
from revscore.llm.boosted_trees import BoostedTrees, train

#: Pages that the trees learn from, about.
TRAINING_PAGES = 300

EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp "
                   "small span strong sub sup time tt u var wbr".split())
NEVER_TEXT = frozenset("head title script style noscript template form button select textarea "
                       "iframe svg canvas object".split())
CONTENT = frozenset("article main content post story entry text body".split())
SIDE = frozenset(
    "nav navigation menu header masthead footer aside sidebar side ad ads advert advertisement banner "
    "promo sponsor sponsored cookie cookies notice consent alert popup modal share social related "
    "recommended comment comments reply replies discussion respond form login newsletter subscribe "
    "breadcrumb breadcrumbs pagination widget copyright legal tags toolbar".split())

# Common page layouts to learn from. {main} is the text to keep, {links} and {line} are not.
LAYOUTS = (
    "<nav>{links}</nav><div class='ad'>{line}</div><article>{main}</article><footer>{line}</footer>",
    "<div class='ad'>{line}</div><main>{main}<aside>{line}</aside></main><footer>{links}</footer>",
    "<header>{line}{links}</header><div id='content'>{main}</div><div class='sidebar'>{links}</div>",
    "<div id='menu'>{links}</div><div class='post-body'>{main}<div class='share'>{links}</div></div>"
    "<section class='comments'><p>{line}</p><p>{side}</p></section>",
    "<div class='cookie-notice'><p>{side}</p></div><div><div>{main}</div></div><div>{links}</div>",
    "<table><tr><td>{links}</td><td>{main}</td></tr></table><div class='copyright'>{line}</div>",
    "<article>{main}<div class='comment-list'><div class='comment'><p>{side}</p></div>"
    "<div class='comment'><p>{line}</p></div></div><div class='newsletter'>{line}</div></article>",
    "<div class='banner'>{side}</div><section class='entry'>{main}<div class='related'>{links}</div>"
    "</section><div class='legal'><p>{side}</p></div>")


class Page(HTMLParser):
    """A page's elements in order, and its text runs with the block each belongs to."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.words = ["html"], [-1], [frozenset()]
        self.runs: list[tuple[int, int, str]] = []  # block-level element, block, text
        self.linked, self.in_link = [0], False  # letters within links, by element
        self.open, self.block, self.marked = [0], 0, set()
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.runs.append((self.open[-1], self.block, " "))
        if tag == "a":
            self.in_link = True
        if tag in EMPTY or tag in INLINE:
            return
        self.block += 1
        if tag in ("p", "li", "td", "tr"):  # these end an open one of their kind
            limit = {"li": ("ul", "ol"), "td": ("tr",), "tr": ("table",)}.get(
                tag, ("div", "article", "main", "section", "td", "li", "aside"))
            for depth in range(len(self.open) - 1, 0, -1):
                name = self.tags[self.open[depth]]
                if name == tag:
                    del self.open[depth:]
                if name == tag or name in limit:
                    break
        words = {tag}
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                words.update(re.split(r"[^a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", value).lower()))
            elif name == "data-keep":
                self.marked.add(len(self.tags))
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.linked.append(0)
        self.words.append(frozenset(words))
        self.open.append(len(self.tags) - 1)

    def handle_endtag(self, tag):
        if tag == "a":
            self.in_link = False
        if tag in INLINE:
            return
        self.block += 1
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth]] == tag:
                del self.open[depth:]
                break

    def handle_data(self, data):
        self.runs.append((self.open[-1], self.block, data))
        self.linked[self.open[-1]] += len(data) * self.in_link

    def features(self) -> np.ndarray:
        """One row per element: its subtree, place and attribute words."""
        n = len(self.tags)
        size, links, marks, tags = np.zeros(n), np.array(self.linked, float), np.zeros(n), np.ones(n)
        side, content = np.zeros(n), np.zeros(n)
        depth, place, children = np.zeros(n), np.zeros(n), np.zeros(n)
        for i in range(1, n):
            p = self.parents[i]
            depth[i], place[i] = depth[p] + 1, children[p]
            children[p] += 1
            side[i] = side[p] + len(self.words[i] & SIDE)
            content[i] = content[p] + len(self.words[i] & CONTENT)
        for element, _, text in self.runs:
            if self.tags[element] not in NEVER_TEXT:
                size[element] += len(text)
                marks[element] += sum(map(text.count, ".,;!?"))
        for i in range(n - 1, 0, -1):
            for values in (size, links, marks, tags):
                values[self.parents[i]] += values[i]
        siblings = children[np.maximum(self.parents, 0)]
        own_side = [len(w & SIDE) for w in self.words]
        own_content = [len(w & CONTENT) for w in self.words]
        return np.column_stack([
            side, content, own_side, own_content, np.log1p(size), links / (size + 1), size / tags,
            size / (size[0] + 1), marks / (size + 1), depth, siblings, place / (siblings + 1)])

    def main_text(self, chances: np.ndarray) -> str:
        """The text of the elements that decoding puts inside the main text."""
        n = len(self.tags)
        weight = np.zeros(n)
        for element, _, text in self.runs:
            weight[element] += len(text.strip())
        chances = np.clip(chances, 0.02, 0.98)
        kept, dropped = np.log(chances) * weight, np.log(1 - chances) * weight
        never = np.array([t in NEVER_TEXT for t in self.tags])
        kept[never] = -1e12
        # Best totals below each element, if it lies before, in or after the main text.
        before, inside, after = dropped.copy(), kept.copy(), dropped.copy()
        for i in range(n - 1, 0, -1):
            p = self.parents[i]
            after[p] += after[i]
            inside[p] += max(inside[i], after[i])
            before[p] += max(before[i], inside[i])
        state = np.zeros(n, int)  # 0 before, 1 in, 2 after
        state[0] = int(inside[0] > before[0])
        for i in range(1, n):
            above = state[self.parents[i]]
            state[i] = (int(inside[i] > before[i]) if above == 0
                        else 1 + int(after[i] > inside[i]) if above == 1 else 2)
        blocks: dict[int, list[str]] = {}
        for element, block, text in self.runs:
            if state[element] == 1:
                blocks.setdefault(block, []).append(text)
        lines = (" ".join("".join(b).split()) for b in blocks.values())
        return "\n".join(line for line in lines if line)


def labelled_elements(html: str, number: int) -> tuple[np.ndarray, list[float]]:
    """Features and labels of a page's paragraphs, set into one of the layouts."""
    page = Page(html)
    lines = [" ".join(t.split()).replace("<", " ") for e, _, t in page.runs
             if page.tags[e] not in NEVER_TEXT and t.strip()]
    long = [t for i, t in enumerate(lines) if len(t) > 60 or i % 2] or ["text"]
    words = " ".join(lines).split() or ["text"]
    links = "<ul>" + "".join(f"<li><a>{w}</a></li>" for w in words[:number % 7 + 3]) + "</ul>"
    made = Page(LAYOUTS[number % len(LAYOUTS)].format(
        main=f"<h1 data-keep>{' '.join(words[:9])}</h1>" + "".join(
            f"<p data-keep>{t}</p>" for t in long), links=links,
        line=" ".join(words[:8]), side=" ".join(words[-25:])))
    keep = np.zeros(len(made.tags), bool)
    for i in range(1, len(keep)):
        keep[i] = i in made.marked or keep[made.parents[i]]
    judged = sorted({e for e, _, t in made.runs if t.strip()})  # only these decide anything
    return made.features()[judged], keep[judged].astype(float).tolist()


def train_page_model(pages: DataFrame, html_col: str = "html", pages_used: int = TRAINING_PAGES
                     ) -> BoostedTrees | None:
    """Learn from about ``pages_used`` pages, whose paragraphs are set into known layouts."""
    share = min(1.0, pages_used / max(1, pages.count()))
    chosen = pages.select(html_col).where(F.length(html_col) > 0).where(
        F.pmod(F.xxhash64(html_col), F.lit(1_000_000)) < share * 1_000_000)

    def make():
        def label(column):
            made = [labelled_elements(html, 3 * len(html) + k)
                    for html in texts(column) for k in range(len(LAYOUTS))]
            return ([row for rows, _ in made for row in rows.tolist()],
                    [x for _, labels in made for x in labels])
        return label

    return train(stored(map_columns(chosen, "features array<double>, label double", make)))


def main_texts(pages: DataFrame, model: BoostedTrees | None, id_col: str = "page_id",
               html_col: str = "html") -> DataFrame:
    """(id, text) per page: its main text, one line per block.

    A null or empty page, a page without a main text, and every page if there
    is no model, give the empty text. Repeated rows stay repeated.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def make():
        def extract(ids, column):
            parsed = [Page(html) for html in texts(column)]
            if not shared.value or not parsed:
                return ids, [""] * len(parsed)
            rows = [page.features() for page in parsed]
            chances = shared.value.probability(np.concatenate(rows))
            ends = np.cumsum([len(r) for r in rows])[:-1]
            return ids, [p.main_text(c) for p, c in zip(parsed, np.split(chances, ends))]
        return extract

    return map_columns(pages.select(F.col(id_col).cast("long"), html_col),
                       f"`{id_col}` long, text string", make)
