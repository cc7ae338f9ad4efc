"""Text quality by histogram gradient-boosted trees over document statistics.

A document is described by numbers that do not depend on its language: its
size, what kinds of characters it is made of, how long its words are and how
much of it repeats.  Training sorts each statistic into a few bins of equal
frequency, so that a tree finds its splits from histograms of the gradients.
All trees have the same depth and are stored as arrays, level by level, so a
batch of texts walks through a tree with one array operation for each level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import tables
from meterline.llm.shingles import gram_hashes, mix

#: Labelled documents that a model learns from at most (a hash picks them).
TRAINING_DOCUMENTS = 20_000
BINS = 64
TREES = 80
DEPTH = 4
LEARNING_RATE = 0.15
#: Pull of the leaves towards zero, in documents.
RIDGE = 5.0
#: Bytes of text described together.
CHUNK_BYTES = 1 << 18
#: Numbers of words whose repetition is measured.
REPEATED_WORDS = (1, 3)

LOWER, UPPER, DIGIT, SPACE, LINE_END, PUNCTUATION, SYMBOL, OTHER_LETTER, REST = range(9)


def byte_kinds() -> np.ndarray:
    """The kind of each UTF-8 byte; bytes that continue a character are REST."""
    kinds = np.full(256, REST)
    for byte in range(128):
        char = chr(byte)
        kinds[byte] = (LOWER if char.islower() else UPPER if char.isupper() else DIGIT if char.isdigit()
                       else LINE_END if char in "\n\r" else SPACE if char.isspace()
                       else PUNCTUATION if char in ".,;:?'\"()-" else SYMBOL if char.isprintable() else REST)
    kinds[0xC0:] = OTHER_LETTER
    return kinds


KINDS = byte_kinds()


def character_statistics(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Statistics of the characters and words of the texts that begin at ``starts``."""
    lengths = np.diff(np.append(starts, len(data)))
    text = np.repeat(np.arange(len(starts)), lengths)
    kind = KINDS[data]
    kinds = np.bincount(text * 9 + kind, minlength=9 * len(starts)).reshape(-1, 9).astype(float)
    characters = kinds[:, :REST].sum(axis=1)
    inside = (kind != SPACE) & (kind != LINE_END)
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | (text[1:] != text[:-1])
    ends[:-1] &= ~inside[1:] | (text[1:] != text[:-1])
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    words = np.bincount(text[begins], minlength=len(starts)).astype(float)
    marked = np.bincount(text[ends], (kind[ends] == PUNCTUATION) | (kind[ends] == SYMBOL), len(starts))
    longest = np.zeros(len(starts))
    np.maximum.at(longest, text[begins], ends - begins + 1)
    some = np.maximum(characters, 1)[:, None]
    return np.column_stack([
        np.log1p(characters), kinds[:, :REST] / some, kinds[:, UPPER] / np.maximum(kinds[:, LOWER] + kinds[:, UPPER], 1),
        characters / np.maximum(words, 1), np.log1p(longest), marked / np.maximum(words, 1)])


def repetition(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How many of each text's n-grams are distinct, and how many are its most frequent one."""
    text = np.repeat(np.arange(len(counts)), counts)
    _, first, times = np.unique(hashes ^ mix(text.astype(np.uint64) + np.uint64(1)), return_index=True, return_counts=True)
    top = np.zeros(len(counts))
    np.maximum.at(top, text[first], times)
    some = np.maximum(counts, 1)
    return np.column_stack([np.bincount(text[first], minlength=len(counts)) / some, top / some])


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each text; an empty text has zeros only."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data, row, found = np.frombuffer(texts.buffers()[2] or b"", np.uint8), 0, []
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        last = min(last, len(texts))
        found.append(character_statistics(data[offsets[row]:offsets[last]], offsets[row:last] - offsets[row]))
        row = last
    repeated = [np.concatenate([repetition(*own) for own in gram_hashes(texts, n)]) for n in REPEATED_WORDS]
    return np.column_stack([np.concatenate(found), *repeated])


@dataclass(frozen=True)
class Trees:
    """Boosted trees of one depth.  Node ``k`` has the children ``2k+1`` and
    ``2k+2``; a text goes to the second if its statistic exceeds the limit."""

    prior: float
    statistic: np.ndarray  # trees x inner nodes
    limit: np.ndarray
    leaf: np.ndarray       # trees x leaves

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(statistics), self.prior), np.arange(len(statistics))
        inner = self.statistic.shape[1]
        for statistic, limit, leaf in zip(self.statistic, self.limit, self.leaf):
            node = np.zeros(len(statistics), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (statistics[rows, statistic[node]] > limit[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def grow_tree(binned: np.ndarray, gradient: np.ndarray, curvature: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One tree: statistic and bin of every split, the leaf values and each row's leaf.

    A node that no split improves sends all its rows to the first child.
    """
    n_statistics = binned.shape[1]
    node, splits, limits = np.zeros(len(binned), np.int64), [], []
    columns = np.arange(n_statistics) * BINS
    for level in range(DEPTH):
        nodes = 1 << level
        place = ((node * n_statistics * BINS)[:, None] + columns + binned).ravel()
        shape = (nodes, n_statistics, BINS)
        g, h = (np.bincount(place, np.repeat(x, n_statistics), nodes * n_statistics * BINS).reshape(shape).cumsum(axis=2)
                for x in (gradient, curvature))
        rest_g, rest_h = g[:, :, -1:] - g, h[:, :, -1:] - h
        gain = g ** 2 / (h + RIDGE) + rest_g ** 2 / (rest_h + RIDGE) - g[:, :, -1:] ** 2 / (h[:, :, -1:] + RIDGE)
        best = np.argmax(gain.reshape(nodes, -1), axis=1)
        improves = gain.reshape(nodes, -1)[np.arange(nodes), best] > 1e-9
        split, limit = best // BINS, np.where(improves, best % BINS, BINS - 1)
        splits.append(split)
        limits.append(limit)
        node = 2 * node + (binned[np.arange(len(binned)), split[node]] > limit[node])
    leaves = 1 << DEPTH
    value = (LEARNING_RATE * np.bincount(node, gradient, leaves) / (np.bincount(node, curvature, leaves) + RIDGE))
    return np.concatenate(splits), np.concatenate(limits), value, node


def boost(statistics: np.ndarray, good: np.ndarray) -> Trees:
    """Fit trees to labels by Newton boosting.  Without rows every score is one half."""
    share = (good.sum() + 1) / (len(good) + 2)
    prior = float(np.log(share / (1 - share)))
    edges = (np.quantile(statistics, np.arange(1, BINS) / BINS, axis=0, method="lower") if len(good)
             else np.zeros((BINS - 1, statistics.shape[1])))
    binned = np.column_stack([np.searchsorted(edge, column) for edge, column in zip(edges.T, statistics.T)])
    limits = np.vstack([edges, np.full(edges.shape[1], np.inf)])
    total, grown = np.full(len(good), prior), []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        split, limit, value, leaf = grow_tree(binned, good - p, p * (1 - p))
        total += value[leaf]
        grown.append((split, limits[limit, split], value))
    return Trees(prior, *map(np.stack, zip(*grown)))


def held_out(column: str) -> F.Column:
    """A third of all documents, chosen by their ids, that no model learns from."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def train(documents: DataFrame, labels: DataFrame) -> Trees:
    """Learn from labelled documents (``labels``: ``doc_id, quality``).

    At most ``TRAINING_DOCUMENTS`` are used.  Their statistics are computed
    where the texts are; only these few numbers reach the driver.  Rows
    without an id or a label are left out.
    """
    picked = (labels.filter("doc_id is not null and quality is not null")
              .select(F.col("doc_id").alias("labelled_id"), (F.col("quality") == 1).cast("double").alias("good"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id", "good").limit(TRAINING_DOCUMENTS))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = text_statistics(batch.column("text")) if len(batch) else np.empty((0, 1))
            rows = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32()), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("good"), rows], names=["good", "statistics"])

    rows = (documents.select("doc_id", tables.text_or_empty("text").alias("text"))
            .join(F.broadcast(picked), F.col("doc_id") == F.col("labelled_id")).select("good", "text")
            .mapInArrow(describe, "good double, statistics array<double>").toPandas())
    # The order of rows would change the last digits of sums.
    rows = rows.assign(order=rows.statistics.map(tuple)).sort_values(["order", "good"])
    width = text_statistics(pa.array([""])).shape[1]
    return boost(np.array(rows.statistics.tolist(), float).reshape(-1, width), rows.good.to_numpy(float))


def score_texts(documents: DataFrame, model: Trees, text_column: str = "text") -> DataFrame:
    """Add ``quality``, from 0 to 1.  Whole texts are read; null counts as
    empty, and an empty text gets the score of its size.  A column named
    ``quality`` is replaced."""

    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probability(text_statistics(pa.array(texts, pa.large_string()))) if len(texts) else [], dtype=float)

    return documents.withColumn("quality", quality(tables.text_or_empty(text_column)))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; ``held_out`` marks those that no label was read for."""
    documents = tables.read(spark, folder, "documents").select("doc_id", "text")
    model = train(documents, tables.read(spark, folder, "labels").filter(~held_out("doc_id")))
    return score_texts(documents, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.5).cast("int").alias("predicted"))
