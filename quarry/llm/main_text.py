"""Main text of web pages: flat text blocks, classified by a decision tree on their density and that of their neighbours."""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import whole_text

#: Elements that start and end a text block.
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr legend li main menu nav ol option p pre search section select summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose content is no text of the page.
SILENT = frozenset("head script style noscript template title textarea svg iframe object canvas audio video".split())
#: Elements that may stand in a head; any other one, or text, ends a head that was left open.
IN_HEAD = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements around the main text, and those around everything else.
MAIN = frozenset("article main".split())
ASIDE = frozenset("nav aside footer form menu dialog button select search".split())
#: Words in a class, id or role that mark an element as no part of the main text.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies consent "
    "disclaimer footer header menu modal nav navbar navigation newsletter notice popup promo related share sidebar signup social sponsored subscribe widget".split()
)
#: Parts of a class name that tell what a wrapper has or how it is laid out, such as has-sidebar, not what it is.
STATE_WORDS = frozenset("enabled has is layout no open with without".split())

#: Labelled blocks of typical pages: stands in an aside, stands in the main element, words, share of words in links,
#: then words and share of the block before and of the block after; last, whether the block is main text.
LABELLED_BLOCKS = (
    (0, 1, 60, 0.00, 9, 0.00, 45, 0.00, 1), (0, 1, 45, 0.02, 60, 0.00, 80, 0.05, 1), (0, 1, 9, 0.00, 0, 0.00, 60, 0.00, 1), (0, 1, 1, 0.00, 60, 0.00, 45, 0.00, 1),
    (0, 1, 2, 0.00, 1, 0.00, 2, 0.00, 1), (0, 1, 120, 0.10, 45, 0.02, 0, 0.00, 1), (0, 1, 30, 0.25, 50, 0.00, 4, 1.00, 1), (0, 1, 3, 0.00, 4, 1.00, 6, 1.00, 1),
    (0, 1, 1, 0.00, 6, 1.00, 5, 0.00, 1), (0, 1, 14, 0.40, 30, 0.00, 22, 0.00, 1), (0, 1, 5, 1.00, 80, 0.00, 6, 1.00, 0), (0, 1, 6, 1.00, 5, 1.00, 4, 1.00, 0),
    (0, 1, 2, 1.00, 40, 0.00, 2, 1.00, 0), (0, 1, 8, 0.95, 6, 1.00, 12, 0.00, 0), (1, 0, 1, 1.00, 1, 1.00, 1, 1.00, 0), (1, 0, 12, 0.00, 1, 1.00, 9, 0.00, 0),
    (1, 0, 40, 0.00, 12, 0.00, 9, 0.00, 0), (1, 0, 9, 0.10, 80, 0.00, 0, 0.00, 0), (1, 0, 3, 0.00, 0, 0.00, 3, 0.00, 0), (1, 0, 90, 0.00, 70, 0.00, 80, 0.00, 0),
    (1, 1, 35, 0.00, 80, 0.00, 20, 0.00, 0), (1, 1, 20, 0.05, 35, 0.00, 4, 0.00, 0), (1, 1, 2, 1.00, 60, 0.00, 60, 0.00, 0), (1, 1, 100, 0.00, 60, 0.00, 60, 0.00, 0),
    (0, 0, 70, 0.00, 8, 0.00, 55, 0.00, 1), (0, 0, 55, 0.05, 70, 0.00, 30, 0.00, 1), (0, 0, 30, 0.00, 55, 0.05, 5, 0.50, 1), (0, 0, 12, 0.00, 70, 0.00, 55, 0.00, 1),
    (0, 0, 8, 0.00, 3, 1.00, 70, 0.00, 1), (0, 0, 25, 0.10, 40, 0.00, 40, 0.00, 1), (0, 0, 2, 0.50, 3, 1.00, 4, 1.00, 0), (0, 0, 5, 0.00, 2, 1.00, 3, 0.70, 0),
    (0, 0, 6, 0.80, 30, 0.00, 5, 1.00, 0), (0, 0, 20, 0.90, 4, 1.00, 9, 1.00, 0), (0, 0, 4, 0.00, 5, 0.50, 0, 0.00, 0), (0, 0, 7, 0.00, 0, 0.00, 2, 1.00, 0),
    (0, 0, 60, 0.00, 0, 0.00, 0, 0.00, 1), (0, 0, 80, 0.02, 50, 0.00, 0, 0.00, 1), (0, 0, 55, 0.00, 40, 0.00, 3, 0.00, 1), (0, 0, 40, 0.00, 60, 0.00, 2, 1.00, 1),
    (0, 0, 3, 0.00, 45, 0.00, 70, 0.00, 1), (0, 0, 25, 0.00, 3, 0.00, 0, 0.00, 1), (0, 0, 3, 0.00, 4, 0.00, 2, 1.00, 0), (0, 0, 6, 0.00, 40, 0.00, 0, 0.00, 0),
    (0, 0, 3, 0.00, 0, 0.00, 41, 0.00, 1), (0, 0, 4, 0.00, 12, 0.00, 30, 0.00, 1), (0, 0, 3, 0.00, 30, 0.00, 35, 0.00, 1), (0, 0, 5, 0.00, 60, 0.00, 3, 0.50, 0),
)


def names_aside(value: str) -> bool:
    """Whether one of the class names or ids marks an element as no part of the main text."""
    names = (set(name.split("-")) for name in value.lower().replace("_", "-").split())
    return any(not ASIDE_WORDS.isdisjoint(parts) and STATE_WORDS.isdisjoint(parts) for parts in names)


class BlockReader(HTMLParser):
    """Collects the text blocks of a page: [text, words, words in links, in an aside, in the main element]."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[list] = []
        self.open: list[tuple[str, int, bool]] = []  # element, in an aside (1: by class name or id, or in a form, 2: by element or role), in the main element
        self.text: list[str] = []
        self.linked = self.links = self.silent = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            _, aside, main = self.open[-1] if self.open else ("", 0, False)
            words = text.count(" ") + 1
            self.blocks.append([text, words, min(self.linked, words), aside > 0, main])
        self.text, self.linked = [], 0

    def end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.leave("head")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag in BLOCKS:
            self.end_block()
            if tag == "p" or tag == "li":  # these end the one before
                self.leave(tag, within=BLOCKS - {tag})
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        _, aside, main = self.open[-1] if self.open else ("", 0, False)
        named = any(names_aside(value or "") for name, value in attrs if name in ("class", "id"))
        given, plain = dict(attrs), tag not in MAIN and tag not in ("html", "body") and not (tag == "header" and main)
        if tag in MAIN and aside == 1 and not main and not named:  # the name was that of a wrapper around the main text
            aside = 0
        if tag == "form":  # some frameworks wrap the whole page in one
            aside = max(aside, 1)
        elif tag in ASIDE or (tag == "header" and not main) or "hidden" in given or (plain and names_aside(given.get("role") or "")):
            aside = 2
        elif named and plain:
            aside = max(aside, 1)
        self.open.append((tag, aside, main or tag in MAIN))
        self.silent += tag in SILENT
        self.links += tag == "a"

    def finish(self) -> None:
        self.close()
        self.end_block()

    def leave(self, tag: str, within: frozenset[str] = frozenset()) -> None:
        """Close the innermost open ``tag`` and what is open in it, unless an element of ``within`` stands between."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                for name, _, _ in self.open[i:]:
                    self.silent -= name in SILENT
                    self.links -= name == "a"
                del self.open[i:]
                return
            if self.open[i][0] in within:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        self.leave(tag)

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not self.silent:
            self.text.append(data)
            if self.links:
                self.linked += len(data.split())


def read_blocks(html: str) -> list[list]:
    reader = BlockReader()
    reader.feed(html)
    reader.finish()
    return reader.blocks


def features(blocks: list[list]) -> Iterator[tuple[float, ...]]:
    """As in LABELLED_BLOCKS, without the label."""
    sizes = [(0, 0.0), *((words, linked / words) for _, words, linked, _, _ in blocks), (0, 0.0)]
    for i, (_, _, _, aside, main) in enumerate(blocks):
        yield (float(aside), float(main), *sizes[i + 1], *sizes[i], *sizes[i + 2])


def train_tree(spark: SparkSession, labelled: tuple[tuple[float, ...], ...] = LABELLED_BLOCKS) -> tuple | float:
    """A decision tree as nested (feature, threshold, tree up to it, tree above it); a leaf is its class."""
    rows = [(Vectors.dense(row[:-1]), float(row[-1])) for row in labelled]
    model = DecisionTreeClassifier(maxDepth=5, maxBins=64, seed=1).fit(spark.createDataFrame(rows, ["features", "label"]).coalesce(1))

    def nested(node) -> tuple | float:
        if node.subtreeDepth() == 0:
            return node.prediction()
        return node.split().featureIndex(), node.split().threshold(), nested(node.leftChild()), nested(node.rightChild())

    return nested(model._call_java("rootNode"))


def decide(tree: tuple | float, values: tuple[float, ...]) -> bool:
    while isinstance(tree, tuple):
        feature, threshold, low, high = tree
        tree = low if values[feature] <= threshold else high
    return tree > 0.5


def extract_main_text(pages: DataFrame, text_of: str = "html") -> DataFrame:
    """page_id, url, text, n_chars of every row.

    The main text is what the tree takes for it, one line per block, with
    character references decoded and white space within a block made one space.
    Null or empty pages, and pages without main text, give an empty text.
    Broken markup is read as far as it goes.
    """
    tree = train_tree(pages.sparkSession)

    def extract(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts = []
            for html in part["text"]:
                blocks = read_blocks(html)
                texts.append("\n".join(block[0] for block, values in zip(blocks, features(blocks)) if decide(tree, values)))
            yield part[["page_id", "url"]].assign(text=texts, n_chars=[len(t) for t in texts])

    rows = pages.select(F.col("page_id").cast("long"), "url", whole_text(text_of).alias("text"))
    return rows.mapInPandas(extract, "page_id long, url string, text string, n_chars long")
