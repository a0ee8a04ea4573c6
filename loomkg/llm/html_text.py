"""Extract the main text of web pages with a tree-structured graphical model.

Every block element of a page (inline markup belongs to its block) is main
text or not. What an element looks like - its tag, the words in its class, id
and role, how much text and how many links it holds - speaks for one or the
other, and an element tends to be what its parent is. Both are learned by
counting in labelled pages. Messages passed from the leaves to the root and
back give each element its exact probability under the whole page. Text directly
in the body or in no block at all belongs to the page itself, which then is main
text or not, too.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomkg.llm.batches import by_size
from loomkg.llm.html_examples import LABELLED_PAGES

#: Elements that stand in a line of text; all others are blocks.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Blocks that have no end tag, and ones whose content is never text.
EMPTY = frozenset("area base col embed hr input link meta param source track".split())
NOT_TEXT = ("script", "style", "noscript", "template", "svg", "iframe", "textarea", "select", "object", "canvas")
#: Blocks that end where another of the same kind begins.
NO_NESTING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Ends a paragraph that is still open.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
#: Elements that an end tag inside them doesn't reach across.
SCOPES = frozenset("table td th ul ol".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<(?P<raw>" + "|".join(NOT_TEXT) + r")\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</(?P=raw)\s*>|$)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.I | re.S,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_MAIN = re.compile(r"\bdata-main=\"?([01])", re.I)


class Page:
    """The blocks of a page in order, each after its parent, and the pieces of text between block boundaries."""

    def __init__(self, source: str):
        self.parent, self.tag, self.names, self.label = [-1], ["#page"], [()], [0]
        self.texts: list[tuple[int, str]] = []
        self.letters, self.linked = [0], [0]
        pieces: list[str] = []
        current, at, in_link = 0, 0, False

        def flush() -> None:
            text = " ".join(html.unescape("".join(pieces)).split())
            pieces.clear()
            if text:
                self.texts.append((current, text))

        def add(text: str) -> None:
            if text:
                pieces.append(text)
                n = len(text.strip())
                self.letters[current] += n
                self.linked[current] += n * in_link

        for m in _MARKUP.finditer(source):
            add(source[at : m.start()])
            at = m.end()
            tag = (m["tag"] or "").lower()
            if not tag:
                continue
            if tag in INLINE:
                in_link = not m["end"] if tag == "a" else in_link
                if "data-main" in m["rest"] and (main := _MAIN.search(m["rest"])):
                    self.label[current] = int(main[1])
                if tag == "br":
                    pieces.append(" ")
                continue
            flush()
            if tag in ("html", "body"):  # they are the page itself, whose only other part is the head
                node = current
                while node > 0 and self.tag[node] != "head":
                    node = self.parent[node]
                current = 0 if node > 0 else current
                if main := _MAIN.search(m["rest"]):
                    self.label[0] = int(main[1])
                continue
            if m["end"]:
                node = current
                while node > 0 and self.tag[node] != tag and self.tag[node] not in SCOPES:
                    node = self.parent[node]
                if node > 0 and self.tag[node] == tag:
                    current = self.parent[node]
                continue
            if tag in ENDS_PARAGRAPH and self.tag[current] == "p":
                current = self.parent[current]
            node = current
            while node > 0 and self.tag[node] in NO_NESTING.get(tag, ()):
                node = current = self.parent[node]
            rest = m["rest"]
            names = tuple({w for found in _NAMES.findall(rest) for w in re.findall("[a-z]+", "".join(found).lower())}) if "=" in rest else ()
            main = _MAIN.search(rest) if "data-main" in rest else None
            self.parent.append(current)
            self.tag.append(tag)
            self.names.append(names)
            self.label.append(int(main[1]) if main else self.label[current])
            self.letters.append(0)
            self.linked.append(0)
            if tag not in EMPTY:
                current = len(self.tag) - 1
        add(source[at:] if not source[at:].startswith("<") else "")  # a page may end within a tag
        flush()

    def features(self) -> Iterator[list[str]]:
        for tag, names, letters, linked in zip(self.tag, self.names, self.letters, self.linked):
            size = "none" if not letters else "short" if letters < 40 else "long"
            yield [f"<{tag}>", f"text {size}", f"links {letters and round(2 * linked / letters)}", *names]


class PageModel:
    """Log odds of each feature, and how likely a block is main text given its parent."""

    def __init__(self, pages: Iterable[str]):
        seen, blocks, steps = (Counter(), Counter()), [0, 0], [[1.0, 1.0], [1.0, 1.0]]
        for source in pages:
            page = Page(source)
            for node, (label, features) in enumerate(zip(page.label, page.features())):
                if not node and not page.letters[0]:
                    continue
                blocks[label] += 1
                seen[label].update(features)
                if node:
                    steps[page.label[page.parent[node]]][label] += 1
        self.odds = {
            f: math.log((seen[1][f] + 0.1) / (blocks[1] + 0.2)) - math.log((seen[0][f] + 0.1) / (blocks[0] + 0.2)) for f in {*seen[0], *seen[1]}
        }
        self.steps = [(a / (a + b), b / (a + b)) for a, b in steps]

    def marginals(self, page: Page) -> list[float]:
        """Probability of each block to be main text, by sum-product over the tree."""
        (oo, om), (mo, mm) = self.steps
        n = len(page.tag)
        odds = self.odds
        # Belief in "main" of each block from its own features and all below it.
        below = [1 / (1 + math.exp(-max(-30.0, min(30.0, sum(odds.get(f, 0.0) for f in features))))) for features in page.features()]
        up = [0.5] * n
        for i in range(n - 1, 0, -1):
            b = below[i]
            other, main = oo * (1 - b) + om * b, mo * (1 - b) + mm * b
            up[i] = main / (main + other)
            p = page.parent[i]
            yes, no = below[p] * up[i], (1 - below[p]) * (1 - up[i])
            below[p] = min(max(yes / (yes + no), 1e-12), 1 - 1e-12)
        out = [0.0] * n
        if page.letters[0]:  # without text of its own, the page is more than its main text
            out[0] = below[0]
        for i in range(1, n):
            p = out[page.parent[i]]
            # What the parent believes without this block's own message.
            yes, no = p / up[i], (1 - p) / (1 - up[i])
            p = yes / (yes + no)
            b = below[i]
            main, other = (p * mm + (1 - p) * om) * b, (p * mo + (1 - p) * oo) * (1 - b)
            out[i] = main / (main + other)
        return out

    def main_text(self, source: str | None) -> str:
        """Blocks of main text in page order, one on each line."""
        page = Page(source or "")
        main = self.marginals(page)
        return "\n".join(text for node, text in page.texts if main[node] > 0.5)


def extract_text(pages: DataFrame, labelled: Iterable[str] = LABELLED_PAGES, id_col: str = "page_id", html_col: str = "html", keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """The main text of every page: its id, the columns ``keep`` and ``text``.

    Character references are decoded, white space within a block is one space,
    blocks are joined by line ends. In ``labelled`` pages, ``data-main="1"``
    marks main text and ``data-main="0"`` an exception within it; on an inline
    element, the mark holds for the block that it stands in.

    A null or empty page, or one without main text, gives an empty text. Pages
    may be cut off anywhere. Every row gives one row, repeated ones too; other
    columns are ignored.
    """
    model = PageModel(labelled)
    rows = pages.select(id_col, *keep, F.col(html_col).alias("html"))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("text", T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "html"):
            texts = [model.main_text(source) for source in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=schema.names)

    return rows.mapInArrow(extract, schema)
