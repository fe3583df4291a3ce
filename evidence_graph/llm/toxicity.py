"""Toxicity as a severity, by cumulative-link ordinal regression.

Severity has ordered grades. One linear score w.x of the words says where a text stands, and
thresholds t1 < t2 < ... cut the scale: P(grade >= k) = sigmoid(w.x - tk). As all thresholds
share the weights, the few severe texts profit from the mild ones. The result is the expected
grade.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from evidence_graph.llm.common import read
from evidence_graph.llm.labels import fitted, hashed_counts, in_rows, labelled_sample

BUCKETS = 1 << 18
WORDS = 1024
# Inflected and compound words share their first bytes.
STEM = 6
STEPS = 1200
GRADES = 2
_NONE = -1


def telling_buckets(rows: np.ndarray, buckets: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Buckets whose words are in clearly more, or fewer, toxic texts than chance would have, at most WORDS.

    Measured in standard deviations of the number of toxic texts that hold the bucket.
    """
    share = toxic.mean()
    held = np.bincount(buckets, minlength=BUCKETS)
    held_toxic = np.bincount(buckets, weights=toxic[rows], minlength=BUCKETS)
    excess = (held_toxic - share * held) / np.sqrt(share * (1 - share) * np.maximum(held, 1))
    best = np.argsort(-np.abs(excess), kind="stable")[:WORDS]
    return best[(np.abs(excess[best]) > 5) & (held[best] >= 3)]


def grades_of(x: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grade 0 for clean texts, 1 and 2 for the toxic ones with fewer and more words that mark toxic texts."""
    held = x > 0
    marks = held[toxic].mean(axis=0) > held[~toxic].mean(axis=0)
    amount = (x * marks).sum(axis=1)
    return np.where(toxic, 1 + (amount > np.median(amount[toxic])), 0)


def vectors(counts: tuple[np.ndarray, np.ndarray, np.ndarray], place: np.ndarray, size: int, texts: int) -> np.ndarray:
    row, bucket, count = counts
    known = place[bucket] != _NONE
    x = np.zeros((texts, size), np.float32)
    x[row[known], place[bucket[known]]] = count[known]
    return x


def at_least(z: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """P(grade >= k) for k = 1, 2, ..., a column each."""
    return 1 / (1 + np.exp(-np.clip(z[:, None] - cuts[None, :], -30, 30)))


def fit(frame: pd.DataFrame) -> bytes:
    """Fit weights and thresholds by gradient descent on the likelihood of the grades."""
    toxic = frame["label"].to_numpy(np.float64) > 0
    place = np.full(BUCKETS, _NONE, np.int32)
    model = {"place": place, "w": np.zeros(0), "cuts": np.array([5.0, 8.0])}
    if not 0 < toxic.sum() < len(toxic):
        return pickle.dumps(model)
    found, start = [], 0
    for f in in_rows(iter([frame])):
        row, bucket, count = hashed_counts(f["text"], BUCKETS, STEM)
        found.append((row + start, bucket, count))
        start += len(f)
    counts = tuple(np.concatenate(c) for c in zip(*found))
    # ``in_rows`` keeps the order of the rows, so labels and texts still match.
    chosen = telling_buckets(counts[0], counts[1], toxic.astype(float))
    place[chosen] = np.arange(len(chosen))
    x = np.log2(1 + vectors(counts, place, len(chosen), len(frame))).astype(np.float64)
    grade = grades_of(x, toxic)
    w, cuts = np.zeros(len(chosen)), np.array([1.0, 3.0])
    mean, square = np.zeros(len(w) + GRADES), np.zeros(len(w) + GRADES)
    for t in range(1, STEPS + 1):
        # d log P(grade) / dz is 1 - F(upper) - F(lower) for the logistic F of the two cuts around a grade.
        p = np.hstack([np.ones((len(x), 1)), at_least(x @ w, cuts), np.zeros((len(x), 1))])
        above, below = p[np.arange(len(x)), grade + 1], p[np.arange(len(x)), grade]
        pull = 1 - above - below
        gap = np.maximum(below - above, 1e-9)
        step_w = x.T @ pull / len(x) - 1e-5 * w
        # A cut's slope F(1 - F) weighs on the grades at its two sides.
        slope = p[:, 1:-1] * (1 - p[:, 1:-1])
        step_cuts = np.array([(slope[:, k] / gap * ((grade == k) * 1.0 - (grade == k + 1))).mean() for k in range(GRADES)])
        # Adam: steps of like size for all weights, so rare words get theirs too.
        step = np.concatenate([step_w, step_cuts])
        mean, square = 0.9 * mean + 0.1 * step, 0.99 * square + 0.01 * step ** 2
        step = 0.03 * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-6)
        w, cuts = w + step[:len(w)], np.sort(cuts + step[len(w):])
        cuts[1] = max(cuts[1], cuts[0] + 0.1)
    return pickle.dumps({"place": place, "w": w, "cuts": cuts})


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, sample_rows: int = 20_000) -> DataFrame:
    """Severity of every document, learnt from ``labels.toxic``.

    Returns doc_id, severity (expected grade, 0 to 2) and toxic (a grade of 1 or more has at
    least probability ``threshold``), one row for each input row. Null and empty texts have no
    toxic words and score lowest. The model is fitted on at most ``sample_rows`` labelled
    documents, none of the held-out fifth; labels say only whether a text is toxic, so toxic
    ones are graded by how many words mark them as such.
    """
    model = fitted(labelled_sample(docs, labels, "toxic", sample_rows), fit)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = pickle.loads(model)
        for frame in in_rows(frames):
            x = vectors(hashed_counts(frame["text"], BUCKETS, STEM), known["place"], len(known["w"]), len(frame))
            p = at_least(np.log2(1 + x) @ known["w"], known["cuts"])
            yield pd.DataFrame({"doc_id": frame["doc_id"], "severity": p.sum(axis=1), "toxic": p[:, 0] >= threshold})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, severity double, toxic boolean")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``."""
    return score_toxicity(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
