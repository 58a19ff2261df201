"""Extract the main text of web pages with a linear-chain conditional random field.

A page is read as the sequence of its leaf blocks: the text between the tags of
block elements. Each block is described by its ancestors' tags and the words in
their class, id and role, and by its text: length, share of links, punctuation.
The field scores descriptions and neighbouring labels together, and Viterbi's
algorithm finds the most likely labelling; blocks labelled as main text are
kept as they are.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.rows import per_value
from strata.llm.samples import different_rows

# Different labelled pages that a model is fitted on, at most.
TRAINING_PAGES = 1_500
PASSES, STEP, SHRINK = 8, 0.3, 1e-4

# An element with this attribute holds main text ("main") or none ("other") in a labelled page.
LABEL_ATTRIBUTE = "data-label"

BLOCKS = frozenset(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table tbody "
    "td tfoot th thead tr ul".split()
)
NO_CONTENT = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head title script style template noscript".split())
# What a head may hold; anything else ends a head that is still open, as its closing tag is optional.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())

# An opening tag of the key's kind ends an open element of these kinds.
ENDS = {tag: {"p"} for tag in BLOCKS} | {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "tr": {"p", "td", "th", "tr"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "option": {"option"},
}
HOLDERS = frozenset("article aside body div footer form header html main nav ol section table ul".split())


@dataclass
class Block:
    """The text between two tags of block elements, its surroundings and the label of the nearest labelled element."""

    text: str
    features: list[str]
    main: bool


class _Reader(HTMLParser):
    """Collects the leaf blocks of a page, also from markup with missing or stray tags.

    The tags and features of open elements are counted as they open and close,
    so that a text doesn't look through all of them.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, frozenset[str], str | None]] = []  # tag, features, label
        self.tags: Counter[str] = Counter()
        self.features: Counter[str] = Counter()
        self.labels: list[str] = []
        self.parts: list[str] = []
        self.linked = 0
        self.blocks: list[Block] = []

    def begin(self, tag: str, features: frozenset[str], label: str | None):
        self.open.append((tag, features, label))
        self.tags[tag] += 1
        self.features.update(features)
        if label:
            self.labels.append(label)

    def end_from(self, at: int):
        """Close the open elements from number ``at`` on."""
        for tag, features, label in self.open[at:]:
            self.tags[tag] -= 1
            for name in features:
                self.features[name] -= 1
                if not self.features[name]:
                    del self.features[name]
            if label:
                self.labels.pop()
        del self.open[at:]

    def end_head(self):
        if self.open and self.open[-1][0] == "head":
            self.end_from(len(self.open) - 1)

    def handle_starttag(self, tag, attrs):
        if tag not in IN_HEAD:
            self.end_head()
        if tag in BLOCKS:
            self.end_block()
            at = len(self.open)
            while at and any(self.tags[ended] for ended in ENDS[tag]):
                at -= 1
                if self.open[at][0] in ENDS[tag]:
                    self.end_from(at)
                elif self.open[at][0] in HOLDERS:
                    break
        elif tag == "br":
            self.parts.append(" ")
        if tag not in NO_CONTENT:
            values = dict(attrs)
            names = " ".join(values.get(name) or "" for name in ("class", "id", "role")).lower()
            features = {f"in {tag}", *(f"named {word}" for word in re.findall("[a-z]+", names))}
            self.begin(tag, frozenset(features), values.get(LABEL_ATTRIBUTE))

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_block()
        if self.tags[tag]:
            at = len(self.open) - 1
            while self.open[at][0] != tag:
                at -= 1
            self.end_from(at)

    def handle_data(self, data):
        if data.strip():
            self.end_head()
        if not any(self.tags[tag] for tag in UNSEEN):
            self.parts.append(data)
            self.linked += len(data) * (self.tags["a"] > 0 or self.tags["button"] > 0)

    def end_block(self):
        text = " ".join("".join(self.parts).split())
        if text:
            features = {"any", *self.features}
            features.add(f"words {min(text.count(' ') + 1, 64).bit_length()}")
            features.add(f"links {round(4 * min(1, self.linked / len(text)))}")
            features.add(f"ends {text[-1] if text[-1] in '.!?:' else 'open'}")
            features.add(f"sentences {sum(1 for _ in islice(re.finditer('[.!?](?= )', text), 3))}")
            if "©" in text:
                features.add("copyright")
            self.blocks.append(Block(text, sorted(features), self.labels[-1:] == ["main"]))
        self.parts, self.linked = [], 0


def read_blocks(html: str | None) -> list[Block]:
    """The leaf blocks of a page in order; none for null and empty pages."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks


@dataclass
class PageModel:
    """Weights of a linear-chain field with the labels 0 (other) and 1 (main text)."""

    weights: dict[str, np.ndarray]
    steps: np.ndarray

    def scores(self, features: list[list[str]]) -> np.ndarray:
        none = np.zeros(2)
        return np.array([sum((self.weights.get(name, none) for name in block), none) for block in features])

    def labels(self, features: list[list[str]]) -> list[int]:
        """The most likely labels of a page's blocks, by Viterbi's algorithm."""
        if not features:
            return []
        scores = self.scores(features)
        best, back = scores[0], []
        for own in scores[1:]:
            paths = best[:, None] + self.steps
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + own
        path = [int(best.argmax())]
        for choice in reversed(back):
            path.append(int(choice[path[-1]]))
        return path[::-1]

    def extract(self, html: str | None) -> str:
        """The blocks of main text, joined by line breaks."""
        blocks = read_blocks(html)
        labels = self.labels([block.features for block in blocks])
        return "\n".join(block.text for block, label in zip(blocks, labels) if label)


def _expected(scores: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probabilities of each block's labels, and the expected numbers of steps between labels."""
    count = len(scores)
    ahead, behind = np.zeros((count, 2)), np.zeros((count, 2))
    ahead[0] = scores[0]
    for i in range(1, count):
        ahead[i] = np.logaddexp(*(ahead[i - 1][:, None] + steps)) + scores[i]
    for i in range(count - 2, -1, -1):
        behind[i] = np.logaddexp(*(steps + scores[i + 1] + behind[i + 1]).T)
    total = np.logaddexp(*ahead[-1])
    pairs = ahead[:-1, :, None] + steps + (scores[1:] + behind[1:])[:, None, :] - total
    return np.exp(ahead + behind - total), np.exp(pairs).sum(axis=0)


def train(labelled: DataFrame, most: int = TRAINING_PAGES) -> PageModel:
    """Fit a model on labelled pages (column html, see LABEL_ATTRIBUTE), on ``most`` rows at most.

    Pages are read and described by Spark; the weights are fitted to the
    descriptions by stochastic gradients. Without pages, nothing is main text.
    """
    describe = per_value(
        lambda: lambda html: [(block.features, block.main) for block in read_blocks(html)],
        "array<struct<features:array<string>,main:boolean>>",
    )
    chosen = different_rows(labelled, most, "html")
    pages = [row.blocks for row in chosen.repartition(8).select(describe("html").alias("blocks")).collect() if row.blocks]
    pages.sort(key=lambda blocks: (len(blocks), blocks))
    model = PageModel({"any": np.array([1e-9, 0.0])}, np.zeros((2, 2)))
    rates: dict[str, np.ndarray] = {}
    step_rate = np.full((2, 2), 1e-6)
    order = np.random.default_rng(1)
    for _ in range(PASSES):
        for at in order.permutation(len(pages)):
            features = [block.features for block in pages[at]]
            truth = np.array([int(block.main) for block in pages[at]])
            shares, steps = _expected(model.scores(features), model.steps)
            gaps = np.eye(2)[truth] - shares
            gap = -steps
            np.add.at(gap, (truth[:-1], truth[1:]), 1)
            step_rate += gap**2
            model.steps = model.steps + STEP * gap / np.sqrt(step_rate)
            sums: dict[str, np.ndarray] = {}
            for names, own in zip(features, gaps):
                for name in names:
                    sums[name] = sums.get(name, 0) + own
            for name, own in sums.items():
                own = own - SHRINK * model.weights.get(name, 0)
                rates[name] = rates.get(name, 1e-6) + own**2
                model.weights[name] = model.weights.get(name, 0) + STEP * own / np.sqrt(rates[name])
    return model


def main_text(html: Column, model: PageModel) -> Column:
    """The main text of a column of whole pages: blocks with single spaces, joined by line breaks; empty if none.

    Character references are decoded. Null and empty pages have no text.
    """
    return per_value(lambda: model.extract, "string")(html)
