"""Toxic passages by maximum-scoring segment search.

Training counts how often each word, and each beginning of words, occurs in
toxic and in other documents and turns the counts into log-odds with an
informative Dirichlet prior, so that rare words stay near zero.  A word takes
the score of its most specific listed entry: itself, else its longest listed
beginning, which covers inflected and compound forms.  Words without clear
evidence share one slightly negative score.  A text is then a sequence of scores, and one linear scan
(Ruzzo and Tompa) finds all its maximal segments: the passages whose score
no extension or cut improves.

How high a segment scores by chance follows an extreme-value law: among n
words of clean text about ``k * n * exp(-decay * score)`` segments reach a
score.  A document's evidence is the sum of its segments' log significance,
and a logistic curve turns it into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import tables

WORD = re.compile(r"\w+")

#: Labelled documents that a model learns from at most (a hash picks them).
TRAINING_DOCUMENTS = 10_000
#: Lengths of the word beginnings that can be listed.
BEGINNINGS = (7, 6, 5, 4)
#: Documents whose words are counted together before they are passed on.
COUNTED_TOGETHER = 500
#: Words whose scores a task remembers at most.
REMEMBERED_WORDS = 100_000
#: Evidence a word needs, in standard errors of its log-odds.
LEAST_EVIDENCE = 4.0
#: Weight of the prior, in word occurrences.
PRIOR_WEIGHT = 10_000.0
#: Taken off for every word without a score, so that passages stay short.
GAP_COST = 0.1

RESULT = "score double, passages array<struct<start:int,end:int,score:double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, the constants of chance scores, and the logistic curve."""

    words: dict[str, float]
    decay: float
    log_k: float
    slope: float
    intercept: float

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * np.log1p(evidence) + self.intercept)))


def maximal_segments(hits: list[tuple[int, float]], gap_cost: float = GAP_COST) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first word, word after the last, score).

    ``hits`` are the positions and scores of scored words in order; every word
    between them costs ``gap_cost``.  Each candidate remembers the last earlier
    one that starts from a lower running total, which keeps the scan linear.
    """
    found: list[tuple[float, float, int, int, int]] = []  # total before, total after, start, end, earlier
    total, after = 0.0, 0
    for at, score in hits:
        total -= gap_cost * (at - after)
        after = at + 1
        before, total = total, total + score
        if score <= 0:
            continue
        start, earlier = at, len(found) - 1
        while True:
            while earlier >= 0 and found[earlier][0] >= before:
                earlier = found[earlier][4]
            if earlier < 0 or found[earlier][1] >= total:
                found.append((before, total, start, after, earlier))
                break
            before, _, start, _, following = found[earlier]
            del found[earlier:]
            earlier = following
    return [(start, end, high - low) for low, high, start, end, _ in found]


def lower_case(text: str) -> str:
    """Lower case that keeps every character's place, as some letters would become two."""
    lowered = text.lower()
    return lowered if len(lowered) == len(text) else "".join(c.lower()[0] for c in text)


def entries(word: str) -> list[str]:
    """The entries that can score a word, most specific first."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) > n)]


class WordScores(dict):
    """Scores of words under a list of entries, looked up once for each word;
    None for words that no entry covers."""

    def __init__(self, listed: dict[str, float]) -> None:
        super().__init__()
        self.listed = listed

    def __missing__(self, word: str) -> float | None:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = score = next((self.listed[e] for e in entries(word) if e in self.listed), None)
        return score


def scored_hits(words: list[str], scores: WordScores) -> list[tuple[int, float]]:
    return [(i, s) for i, s in enumerate(map(scores.__getitem__, words)) if s is not None]


def significance(score: float, n_words: int, decay: float, log_k: float) -> float:
    """Minus the log of how many segments this good chance would give."""
    return decay * score - log_k - math.log(n_words)


def word_scores(counts: pd.DataFrame) -> dict[str, float]:
    """Log-odds of the words with clear evidence, from ``toxic`` and ``other``."""
    toxic, other = counts.toxic.to_numpy(float), counts.other.to_numpy(float)
    prior = PRIOR_WEIGHT * (toxic + other) / max(1.0, toxic.sum() + other.sum())
    odds = (np.log((toxic + prior) / (toxic.sum() + PRIOR_WEIGHT))
            - np.log((other + prior) / (other.sum() + PRIOR_WEIGHT)))
    evidence = np.abs(odds) / np.sqrt(1 / (toxic + prior) + 1 / (other + prior))
    return {counts.word.iat[i]: float(odds[i]) for i in np.flatnonzero(evidence >= LEAST_EVIDENCE)}


def chance_decay(counts: pd.DataFrame, words: dict[str, float]) -> float:
    """The decay at which the mean of exp(decay * score) over clean words is 1."""
    counts, known = counts[~counts.word.str.endswith("*")], WordScores(words)
    share = counts.other.to_numpy(float) / max(1.0, counts.other.sum())
    scores = np.array([-GAP_COST if known[w] is None else known[w] for w in counts.word])
    low, high = 1e-3, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if share @ np.exp(np.minimum(middle * scores, 700)) < 1 else (low, middle)
    return low


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept by Newton steps, with a weak pull towards zero."""
    design, beta = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        beta += np.clip(np.linalg.solve(hessian, design.T @ (y - p) - 0.1 * beta), -2, 2)
    return float(beta[0]), float(beta[1])


def train(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the labelled documents (``labels``: ``doc_id, toxic``).

    Rows without a label are left out.  Without any usable label the model
    knows no words and gives every text the same score.
    """
    picked = (labels.filter("doc_id is not null and toxic is not null")
              .select(F.col("doc_id").alias("labelled_id"), (F.col("toxic") == 1).alias("is_toxic"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id", "is_toxic").limit(TRAINING_DOCUMENTS))
    texts = tables.stage(
        documents.select("doc_id", tables.text_or_empty("text").alias("text"))
        .join(F.broadcast(picked), F.col("doc_id") == F.col("labelled_id"))
        .select("text", "is_toxic"), "labelled")

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), COUNTED_TOGETHER):
                part, seen = batch.iloc[start:start + COUNTED_TOGETHER], {True: Counter(), False: Counter()}
                for text, is_toxic in zip(part.text, part.is_toxic):
                    seen[bool(is_toxic)].update(e for w in set(WORD.findall(lower_case(text))) for e in entries(w))
                yield pd.DataFrame([(w, seen[True][w], seen[False][w]) for w in seen[True] | seen[False]],
                                   columns=["word", "toxic", "other"])

    # Entries seen under five times cannot gather enough evidence; one row keeps their sum.
    counts = (texts.mapInPandas(count_words, "word string, toxic long, other long")
              .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
              .groupBy(F.when(F.expr("toxic + other >= 5"), F.col("word")).alias("word"))
              .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))).toPandas()
    counts["word"] = counts.word.fillna("")
    words = word_scores(counts)
    words.pop("", None)
    decay = chance_decay(counts, words)

    def best_scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordScores(words)
        for batch in batches:
            rows = []
            for text, is_toxic in zip(batch.text, batch.is_toxic):
                found = WORD.findall(lower_case(text))
                segments = maximal_segments(scored_hits(found, known))
                rows.append((max(1, len(found)), [s for _, _, s in segments], bool(is_toxic)))
            yield pd.DataFrame(rows, columns=["n_words", "segments", "is_toxic"])

    fitted = texts.mapInPandas(best_scores, "n_words long, segments array<double>, is_toxic boolean").toPandas()
    clean = fitted[~fitted.is_toxic.astype(bool)]
    best = np.array([max(s, default=0.0) for s in clean.segments])
    chance = float((clean.n_words * np.exp(-decay * best)).sum())
    log_k = math.log(max(1, len(clean)) / chance) if chance else 0.0
    evidence = np.array([sum(max(0.0, significance(s, n, decay, log_k)) for s in found)
                         for n, found in zip(fitted.n_words, fitted.segments)])
    slope, intercept = fit_logistic(np.log1p(evidence), fitted.is_toxic.to_numpy(float))
    return ToxicityModel(words, decay, log_k, slope, intercept)


def toxic_passages(text: str, model: ToxicityModel, known: WordScores) -> list[tuple[int, int, float]]:
    """The significant passages of a text: start, end (code points), significance."""
    lowered = lower_case(text)
    words = WORD.findall(lowered)
    found = [(start, end, significance(score, len(words), model.decay, model.log_k))
             for start, end, score in maximal_segments(scored_hits(words, known))]
    if found := [x for x in found if x[2] > 0]:
        spans = [m.span() for m in WORD.finditer(lowered)]
        found = [(spans[a][0], spans[b - 1][1], s) for a, b, s in found]
    return found


def score_texts(documents: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Add ``toxicity``: the score (0 to 1) and every significant passage.

    A passage is given by code point offsets and its significance.  Null and
    empty texts have no passages and get the score of a text without evidence.
    Each whole text is read, whatever its length.  A column named ``toxicity``
    is replaced.
    """

    @F.pandas_udf(RESULT)
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = WordScores(model.words)
        for texts in batches:
            found = [toxic_passages(text, model, known) for text in texts]
            evidence = np.array([sum(s for _, _, s in spans) for spans in found], dtype=float)
            yield pd.DataFrame({"score": model.probability(evidence), "passages": [
                [{"start": a, "end": b, "score": s} for a, b, s in spans] for spans in found]})

    return documents.withColumn("toxicity", toxicity(tables.text_or_empty(text_column)))


def held_out(column: str) -> F.Column:
    """A fifth of all documents, chosen by their ids, that no model learns from."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def learn(spark: SparkSession, documents: DataFrame, folder: str) -> ToxicityModel:
    """Train on the labels of a data folder, leaving the held-out fifth aside."""
    return train(documents, tables.read(spark, folder, "labels").filter(~held_out("doc_id")))


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str, threshold: float = 0.5) -> DataFrame:
    """The documents that score below the threshold, columns as they were."""
    rows = tables.with_whole_row(documents).withColumn("scored_text", F.col("whole_row.text"))
    return (score_texts(rows, learn(spark, documents, folder), "scored_text")
            .filter(F.col("toxicity.score") < threshold).select("whole_row.*"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; ``held_out`` marks those that no label was read for."""
    documents = tables.read(spark, folder, "documents").select("doc_id", "text")
    scored = score_texts(documents, learn(spark, documents, folder))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), F.col("toxicity.score").alias("score"),
                         (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
                         F.col("toxicity.passages").alias("passages"))
