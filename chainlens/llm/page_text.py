"""The main text of web pages by gradient-boosted trees over the elements of each page.

The trees give every element a probability of being part of the article.  A
decision for the whole page follows by dynamic programming over its tree: from
the page down, a path may enter the article once and leave it once (for an
advert or comments inside it), so no element contradicts those above it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm.common import written
from chainlens.llm.dom import Page
from chainlens.llm.page_samples import sample_page

#: Made pages to train on, and size of the model.
TRAINING_PAGES, TREES, DEPTH = 3_000, 30, 6
#: Cost of entering or leaving the article, as a log probability.
SWITCH = 1.0


@dataclass
class BoostedTrees:
    """Trees as arrays: feature, threshold, and left and right node; a leaf leads to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: list[tuple[int, float]]
    depth: int

    @classmethod
    def from_model(cls, model: GBTClassificationModel) -> BoostedTrees:
        nodes: list[list[float]] = []

        def add(node) -> int:
            at = len(nodes)
            nodes.append([0, np.inf, at, at, node.prediction()])
            if node.subtreeDepth():
                split = node.split()
                nodes[at][:2] = split.featureIndex(), split.threshold()
                nodes[at][2:4] = add(node.leftChild()), add(node.rightChild())
            return at

        roots = [(add(tree._java_obj.rootNode()), weight) for tree, weight in zip(model.trees, model.treeWeights)]
        f, t, a, b, v = map(np.array, zip(*nodes))
        return cls(f.astype(int), t.astype(float), a.astype(int), b.astype(int), v, roots, model.getMaxDepth())

    def probability(self, x: np.ndarray) -> np.ndarray:
        margin, rows = np.zeros(len(x)), np.arange(len(x))
        for root, weight in self.roots:
            at = np.full(len(x), root)
            for _ in range(self.depth):
                at = np.where(x[rows, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
            margin += weight * self.value[at]
        return 1 / (1 + np.exp(-2 * margin))


def train(spark: SparkSession) -> BoostedTrees:
    """Fit the trees on made pages, on the cluster."""
    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, rows = [], []
            for seed in batch.column(0).to_pylist():
                page = Page(sample_page(seed))
                own = [float(page.marks[0] or 0)] * len(page.tags)
                for i in range(1, len(own)):
                    own[i] = own[page.parents[i]] if page.marks[i] is None else float(page.marks[i])
                labels += own
                rows += page.features()
            yield pa.record_batch({"label": pa.array(labels), "x": pa.array(rows, pa.list_(pa.float64()))})

    made = spark.range(0, TRAINING_PAGES, 1, 4).mapInArrow(elements, "label double, x array<double>")
    data = written(made, "page_elements").select("label", array_to_vector("x").alias("features"))
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(data)
    return BoostedTrees.from_model(model)


def consistent(parents: list[int], probability: list[float], follows: list[bool] | None = None) -> list[bool]:
    """The likeliest choice of article elements in which every path enters the article at most once.

    Elements that follow are always decided as their parent is.
    """
    n = len(parents)
    follows = follows or [False] * n
    inside = [-math.log(min(max(p, 1e-4), 1 - 1e-4)) for p in probability]
    outside = [-math.log(1 - min(max(p, 1e-4), 1 - 1e-4)) for p in probability]
    before, within, after = outside[:], inside[:], outside[:]  # least cost of each subtree by the state of its top
    for i in range(n - 1, 0, -1):
        p = parents[i]
        after[p] += after[i]
        within[p] += within[i] if follows[i] else min(within[i], after[i] + SWITCH)
        before[p] += before[i] if follows[i] else min(before[i], within[i] + SWITCH)
    # The page itself may be the article, where nothing but its surroundings is set apart.
    state = [int(within[0] + SWITCH < before[0])] + [0] * (n - 1)
    for i in range(1, n):
        above = state[parents[i]]
        if follows[i]:
            state[i] = above
        elif above == 0:
            state[i] = int(within[i] + SWITCH < before[i])
        else:
            state[i] = 2 if above == 2 or after[i] + SWITCH < within[i] else 1
    return [s == 1 for s in state]


def main_text(pages: DataFrame, trees: BoostedTrees) -> DataFrame:
    """The article of every row of pages (page_id, url, html), one line per block of text.

    Returns page_id, url, text (empty if there is none, as for a null page) and n_chars.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                parsed = [Page(h.as_py() or "") for h in part.column(2)]
                rows = [p.features() for p in parsed]
                chance = trees.probability(np.array([r for own in rows for r in own])).tolist()
                texts, at = [], 0
                for page in parsed:
                    texts.append(page.text(consistent(page.parents, chance[at:at + len(page.tags)], page.follows())))
                    at += len(page.tags)
                yield pa.record_batch({"page_id": part.column(0), "url": part.column(1), "text": pa.array(texts, pa.string()),
                                       "n_chars": pa.array(map(len, texts), pa.int64())})

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html") \
        .mapInArrow(extract, "page_id long, url string, text string, n_chars long")
