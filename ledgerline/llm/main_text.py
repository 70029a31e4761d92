"""Main text of web pages: a conditional random field over their leaf blocks.

Each block is described by the tags and names around it and by its text; the
best labelling of the whole page (Viterbi) separates the article from menus,
notices, adverts, forms and comments. Elements that hold most of a page's text
are features of their own: what a page's frame is called, or a form around all of
it, says something else than the same name on a small part. The model learns from
labelled pages that are put together here from typical parts of web pages.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.chains import Chain, best_labels, fit
from ledgerline.llm.page_blocks import Block, Element, leaf_blocks

TRAINING_PAGES = 1000
# Marks the article's text in labelled pages; removed before anything is learnt.
_MARK = "\ue000"

# Parts of pages beside the article; {s}: a few words, {l}: a sentence, {a}: links.
_BESIDE = {
    "top": ("<header><div class='logo'>{s}</div></header>", "<nav><ul>{a}</ul></nav>", "<div class='menu'>{a}</div>",
            "<div id='navigation' role='navigation'><ul>{a}</ul></div>", "<div class='cookie notice'><p>{l}</p><button>{s}</button></div>",
            "<div class='ad'>{l}</div>", "<div class='breadcrumb'>{a}</div>", "<div role='banner'><p>{l}</p></div>",
            "<form action='/search'><label>{s}</label><input name='q'><button>{s}</button></form>",
            "<div class='topbar'><span>{s}</span></div>", "<div class='banner consent'>{l}</div>", "<header><h2>{s}</h2><p>{l}</p></header>"),
    "within": ("<aside><p>{l}</p></aside>", "<div class='ad'>{l}</div>", "<div class='advert sponsored'><p>{l}</p></div>",
               "<div class='related'><h3>{s}</h3><ul>{a}</ul></div>", "<div class='share social'>{a}</div>",
               "<form class='newsletter'><p>{l}</p><input><button>{s}</button></form>", "<nav class='toc'><ul>{a}</ul></nav>",
               "<div class='promo'>{l}</div>"),
    "bottom": ("<footer>&copy; {s} &middot; {l}</footer>", "<footer><p>{l}</p><ul>{a}</ul></footer>", "<div class='footer'>{l}</div>",
               "<aside class='sidebar'><h3>{s}</h3><p>{l}</p></aside>", "<div id='sidebar'><ul>{a}</ul><p>{l}</p></div>",
               "<section class='comments'><h3>{s}</h3><div class='comment'><p>{l}</p></div><div class='comment'><p>{l} {l}</p></div></section>",
               "<div id='comments'><p>{l} {l}</p><p>{l}</p></div>", "<ol class='commentlist'><li><p>{l}</p></li><li>{l}</li></ol>",
               "<form><textarea>{l}</textarea><label>{s}</label></form>", "<div class='widget'><p>{l}</p></div>",
               "<div class='ad'>{l}</div>", "<div class='copyright legal'>{s}</div>", "<div class='notice'>{l}</div>"),
}
_AROUND = ("<article>{}</article>", "<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>",
           "<div class='content'>{}</div>", "<div id='content'><div class='post'>{}</div></div>", "<div class='article body'>{}</div>",
           "<div class='entry'>{}</div>", "<div role='main'>{}</div>", "<div>{}</div>", "<section>{}</section>", "{}",
           "<article class='post comment count'>{}</article>", "<main class='sidebar layout'>{}</main>")
# Frames around a whole page; their names tell nothing about its parts.
_FRAMES = ("{}",) * 4 + ("<form id='form'>{}</form>", "<div class='page sidebar right'>{}</div>", "<div id='wrapper' class='menu banner'>{}</div>",
                         "<div class='nav header footer ad'><div class='container'>{}</div></div>", "<section class='comments widget'>{}</section>")
_INSIDE = ("<p>{}</p>",) * 8 + ("<p><b>{}<br>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>",
                                "<p>{}", "<pre>{}</pre>", "<table><tr><td>{}</td></tr></table>", "<div>{}</div>")


def labelled_page(pick: random.Random) -> str:
    """One made-up page whose article text carries the mark."""

    def words(low: int, high: int) -> str:
        return " ".join("".join(pick.choice("aeinorstlu") for _ in range(pick.randint(1, 9)))
                        for _ in range(pick.randint(low, high)))

    def filled(part: str) -> str:
        for slot, make in (("{s}", lambda: words(1, 4)), ("{l}", lambda: words(2, 25).capitalize() + "."),
                           ("{a}", lambda: "".join(f"<li><a href='/'>{words(1, 3)}</a></li>" for _ in range(pick.randint(2, 7))))):
            while slot in part:
                part = part.replace(slot, make(), 1)
        return part

    def beside(place: str, most: int) -> str:
        return "".join(filled(pick.choice(_BESIDE[place])) for _ in range(pick.randint(0, most)))

    article = [f"<h1>{_MARK}{words(1, 12)}</h1>"] if pick.random() < 0.9 else []
    # Some articles are shorter than what is around them.
    brief = pick.random() < 0.3
    for _ in range(pick.randint(1, 2 if brief else 15)):
        text = words(1, 5) if pick.random() < 0.25 else words(5, 15 if brief else 90)
        article.append(pick.choice(_INSIDE).format(_MARK + text.capitalize() + pick.choice(("", ".", ".", "."))))
        if pick.random() < 0.05:
            article.append(filled(pick.choice(_BESIDE["within"])))
    page = beside("top", 5) + pick.choice(_AROUND).format("".join(article)) + beside("bottom", 4)
    page = pick.choice(_FRAMES).format(page)
    return f"<html><head><title>{words(1, 5)}</title></head><body>{page}</body></html>"


def _features(blocks: list[Block], elements: list[Element], known: dict[str, int] | None = None) -> list[list[str]]:
    """The features of each block, of those ``known`` if given."""
    total, around = elements[0].size, [frozenset()]
    for element in elements[1:]:
        wide = "wide " if 2 * element.size >= total else ""
        own = frozenset(f"{wide}{name}" for name in element.names if known is None or f"{wide}{name}" in known)
        above = around[element.parent]
        around.append(above if own <= above else above | own)
    found = []
    for block in blocks:
        size = len(block.text)
        each = [*around[block.element], f"length {min(size.bit_length(), 10)}", f"linked {4 * min(block.linked, size) // size}", "any"]
        if block.text[-1] in ".!?":
            each.append("sentence")
        if "©" in block.text:
            each.append("copyright")
        found.append([x for x in each if known is None or x in known])
    return found


@dataclass(frozen=True)
class PageModel:
    """The chain and the row of each known feature in its weights."""

    chain: Chain
    rows: dict[str, int]

    def main_blocks(self, pages: list[str]) -> list[list[str]]:
        """The texts of each page's blocks that belong to its article."""
        parsed = [leaf_blocks(page) for page in pages]
        lengths = np.array([len(blocks) for blocks, _ in parsed], dtype=np.int64)
        if not lengths.sum():
            return [[] for _ in pages]
        known = [[self.rows[f] for f in each] for blocks, elements in parsed for each in _features(blocks, elements, self.rows)]
        starts = np.cumsum([0] + [len(x) for x in known[:-1]])
        scores = np.add.reduceat(self.chain.emit[np.concatenate(known)], starts)
        labels = iter(best_labels(scores, lengths, self.chain.step).tolist())
        return [[b.text for b in blocks if next(labels)] for blocks, _ in parsed]


@lru_cache(maxsize=1)
def trained(pages: int = TRAINING_PAGES, seed: int = 5) -> PageModel:
    """Learns from ``pages`` labelled pages; the same model every time."""
    pick = random.Random(seed)
    examples = [leaf_blocks(labelled_page(pick)) for _ in range(pages)]
    labels = np.array([_MARK in b.text for blocks, _ in examples for b in blocks], dtype=int)
    for blocks, _ in examples:
        for block in blocks:
            block.text = block.text.replace(_MARK, "") or "-"
    found = [each for example in examples for each in _features(*example)]
    rows = {name: i for i, name in enumerate(sorted({f for each in found for f in each}))}
    dense = np.zeros((len(found), len(rows)))
    for i, each in enumerate(found):
        dense[i, [rows[f] for f in each]] = 1
    return PageModel(fit(dense, labels, np.array([len(x) for x, _ in examples]), turns=300, penalty=1e-5), rows)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Adds ``text``: the article of the page in ``html``, one line a block.

    Replaces a column of that name. A null or empty page, and one without an
    article, gives an empty text.
    """
    model, rest = trained(), pages.drop("text")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.main_blocks([page.as_py() or "" for page in batch.column("html")])
            yield pa.record_batch([*batch.columns, pa.array(["\n".join(x) for x in found], pa.string())],
                                  names=[*batch.schema.names, "text"])

    return rest.mapInArrow(add, rest.withColumn("text", F.lit("")).schema)
