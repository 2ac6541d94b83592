"""Main text of web pages: a linear-chain conditional random field over leaf blocks.

Features are a block's ancestor tags, the words of their class and id, and the
shape of its text. The field is trained on labelled pages by maximum likelihood;
the best labelling of a page is found by Viterbi decoding.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from flowlens.llm.page_blocks import Block, blocks_of
from flowlens.session import ship_package

MARK = "data-main"


def path_features(path: tuple[str, ...]) -> set[str]:
    """Ancestor tags, the closest tag, and the words of all class and id names in singular."""
    found = {f"closest {path[-1].split()[0]}"} if path else {"no ancestor"}
    for element in path:
        tag, *names = element.split()
        found.add(f"inside {tag}")
        for name in names:
            found.update(f"named {word.lower().rstrip('s')}" for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name))
    return found


def text_features(block: Block) -> set[str]:
    words = block.text.count(" ") + 1
    found = {f"words {min(6, words.bit_length())}", f"linked {min(3, 4 * block.linked // max(1, len(block.text)))}"}
    if block.text[-1] in ".!?":
        found.add("ends a sentence")
    if "©" in block.text:
        found.add("copyright sign")
    return found


@dataclass
class BlockTagger:
    """Weights for "main" against "other", and scores of label changes [before, after]."""

    weights: dict[str, float]
    moves: np.ndarray
    known: dict[tuple[str, ...], float] = field(default_factory=dict)

    def lean(self, block: Block) -> float:
        if block.path not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[block.path] = sum(self.weights.get(f, 0.0) for f in path_features(block.path))
        return self.known[block.path] + sum(self.weights.get(f, 0.0) for f in text_features(block))

    def tag(self, blocks: list[Block]) -> list[bool]:
        """Viterbi: whether each block is main text, in the likeliest labelling of the page."""
        (stay_other, to_main), (to_other, stay_main) = self.moves.tolist()
        other, main, came = 0.0, 0.0, []
        for k, block in enumerate(blocks):
            if k:
                came.append((main + to_other > other + stay_other, main + stay_main > other + to_main))
                other, main = max(main + to_other, other + stay_other), max(main + stay_main, other + to_main)
            main += self.lean(block)
        labels = [main > other] if blocks else []
        for step in reversed(came):
            labels.append(step[labels[-1]])
        return labels[::-1]

    def extract(self, html: str) -> str:
        blocks = blocks_of(html)
        return "\n".join(block.text for block, main in zip(blocks, self.tag(blocks)) if main)


def train(pages: list[str], steps: int = 300, penalty: float = 0.0001) -> BlockTagger:
    """Fit a tagger on pages in which elements with main text have the attribute ``data-main="1"``."""
    read = [blocks_of(page) for page in pages]
    read = [blocks for blocks in read if blocks]
    if not read:
        return BlockTagger({}, np.zeros((2, 2)))
    marks = [[any(element.endswith(" 1") for element in b.path) for b in blocks] for blocks in read]
    found = [[path_features(b.path) | text_features(b) for b in blocks] for blocks in read]
    names = {name: k for k, name in enumerate(sorted({f for page in found for block in page for f in block}))}
    longest, count = max(map(len, read)), len(read)
    row, column = zip(*((p * longest + t, names[f]) for p, page in enumerate(found) for t, block in enumerate(page) for f in sorted(block)))
    row, column = np.array(row), np.array(column)
    wanted, real = np.zeros((count, longest), int), np.zeros((count, longest), bool)
    for p, labels in enumerate(marks):
        wanted[p, :len(labels)], real[p, :len(labels)] = labels, True
    pairs = real[:, 1:] & real[:, :-1]
    seen = np.zeros((2, 2))
    np.add.at(seen, (wanted[:, :-1][pairs], wanted[:, 1:][pairs]), 1)

    values = np.zeros(len(names) + 4)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, moves = values[:-4], values[-4:].reshape(2, 2)
        lean = np.bincount(row, weights[column], count * longest).reshape(count, longest)
        unary = np.stack([np.zeros_like(lean), lean], axis=2)
        # Forward and backward sums in logarithms; positions past a page's end pass them on unchanged.
        ahead, behind = unary.copy(), np.zeros_like(unary)
        for t in range(1, longest):
            reached = np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1) + unary[:, t]
            ahead[:, t] = np.where(real[:, t, None], reached, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            back = np.logaddexp.reduce(moves + (unary[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(real[:, t + 1, None], back, 0.0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        chance = np.exp(ahead + behind - total[:, None, None])[:, :, 1]
        both = np.exp(ahead[:, :-1, :, None] + moves + (unary + behind)[:, 1:, None, :] - total[:, None, None, None])
        slope = np.concatenate([np.bincount(column, (np.where(real, chance - wanted, 0)).ravel()[row], len(names)),
                                (both[pairs].sum(0) - seen).ravel()]) / real.sum() + penalty * values
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope ** 2 - square)
        values -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return BlockTagger({name: float(values[k]) for name, k in names.items()}, values[-4:].reshape(2, 2).copy())


def extract_pages(pages: DataFrame, tagger: BlockTagger, html: str = "html") -> DataFrame:
    """Add ``text``, the main text of each whole page, and ``n_chars``, its code points.

    Blocks are joined by one line feed in page order. A null or empty page, and one
    without main text, gives an empty text. Rows are independent; columns named
    ``text`` or ``n_chars`` are replaced.
    """
    spark = pages.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(tagger)

    @F.arrow_udf("string")
    def main_text(column: pa.Array) -> pa.Array:
        return pa.array([shared.value.extract(page.as_py() or "") for page in column], pa.string())

    return pages.withColumn("text", main_text(F.col(html).cast("string"))).withColumn("n_chars", F.length("text").cast("long"))
