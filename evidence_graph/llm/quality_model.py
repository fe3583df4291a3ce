"""Quality classifier: a factorisation machine over words and structure.

The score of a feature vector x is w0 + w.x plus a weight for every pair of features. Pair
weights are products of short factor vectors, so pairs never seen together still get one, and
the sum over all pairs is half of (sum of v x) squared minus the sum of (v x) squared, which
takes linear time (Rendle, 2010).
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from evidence_graph.llm.common import read
from evidence_graph.llm.labels import fitted, hashed_counts, held_out, in_rows, labelled_sample
from evidence_graph.llm.shingles import shingles, text_words

BUCKETS = 512
FACTORS = 8
EPOCHS = 12

_CLASSES = {"upper": bytes(range(65, 91)), "digit": b"0123456789", "space": b" \t\n\x0b\f\r", "stop": b".,;:", "shout": b"!?",
            "mark": b"#*$%&|<>=_~^@\\/{}[]+", "line": b"\n"}
STRUCTURE = (*_CLASSES, "words", "word_length", "distinct", "repeated")


def structure(texts: pd.Series) -> np.ndarray:
    """Structure statistics per text: shares of character classes, size, variety and repetition."""
    raw = [("" if t is None else t).encode("utf-8", "surrogatepass") for t in texts]
    out = np.zeros((len(raw), len(STRUCTURE)), np.float32)
    words, bounds = text_words(texts)
    windows, window_bounds = shingles(words, bounds, 3)
    for i, b in enumerate(raw):
        own, runs = words[bounds[i]:bounds[i + 1]], windows[window_bounds[i]:window_bounds[i + 1]]
        n, size = max(1, len(own)), max(1, len(b))
        shares = [10 * (len(b) - len(b.translate(None, c))) / size for c in _CLASSES.values()]
        out[i] = [*shares, np.log1p(len(own)) / 4, min(size / n, 30) / 10, len(np.unique(own)) / n,
                  1 - len(np.unique(runs)) / max(1, len(runs))]
    return np.minimum(out, 5)


def vectors(frame: pd.DataFrame) -> np.ndarray:
    """Hashed words, scaled to unit length, beside the structure statistics.

    Any columns besides ``text`` are metadata; a value counts as one more word.
    """
    row, bucket, count = hashed_counts(frame["text"], BUCKETS)
    x = np.zeros((len(frame), BUCKETS), np.float32)
    x[row, bucket] = np.log1p(count)
    for name in frame.columns.difference(["text", "label", "doc_id", "held_out"]):
        values = pd.util.hash_array((name + "=" + frame[name].astype(str)).to_numpy(object)) % BUCKETS
        x[np.arange(len(frame)), values.astype(int)] += 1
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1)
    return np.hstack([x, structure(frame["text"])])


def machine(x: np.ndarray, model: dict) -> np.ndarray:
    """Raw scores; pairs by the sum-of-squares identity."""
    return model["bias"] + x @ model["w"] + 0.5 * (((x @ model["v"]) ** 2) - (x ** 2) @ (model["v"] ** 2)).sum(axis=1)


def fit(frame: pd.DataFrame) -> bytes:
    """Fit by stochastic gradient with per-weight step sizes. Without two classes, score the share of ones."""
    y = frame["label"].to_numpy(np.float32)
    share = (y.sum() + 1) / (len(y) + 2)
    size = BUCKETS + len(STRUCTURE)
    rng = np.random.default_rng(11)
    model = {"bias": np.float32(np.log(share / (1 - share))), "w": np.zeros(size, np.float32),
             "v": np.zeros((size, FACTORS), np.float32)}
    if 0 < y.sum() < len(y):
        x = np.vstack([vectors(f) for f in in_rows(iter([frame]))])
        model["v"] = rng.normal(0, 0.02, (size, FACTORS)).astype(np.float32)
        past = {k: np.full_like(v, 1e-4) for k, v in model.items()}
        for _ in range(EPOCHS):
            order = rng.permutation(len(y))
            for at in range(0, len(y), 64):
                part = order[at:at + 64]
                b = x[part]
                error = (1 / (1 + np.exp(-np.clip(machine(b, model), -30, 30))) - y[part]).astype(np.float32) / len(part)
                xv = b @ model["v"]
                steps = {"bias": error.sum(), "w": b.T @ error + 1e-5 * model["w"],
                         "v": b.T @ (error[:, None] * xv) - ((b ** 2).T @ error)[:, None] * model["v"] + 1e-5 * model["v"]}
                for k, g in steps.items():
                    past[k] = past[k] + g ** 2
                    model[k] = (model[k] - 0.1 * g / np.sqrt(past[k])).astype(np.float32)
    return pickle.dumps(model)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, sample_rows: int = 20_000,
                  metadata: Sequence[str] = ()) -> DataFrame:
    """Quality of every document, learnt from ``labels.quality`` (1 is good).

    Returns doc_id, held_out (never learnt from), score (0 to 1) and predicted (1 from
    ``threshold`` on), one row for each input row. Null and empty texts are scored like any
    other. The model is fitted on at most ``sample_rows`` labelled documents. ``metadata``
    names columns to score by, besides the text.
    """
    sample = labelled_sample(docs, labels, "quality", sample_rows, metadata)
    model = fitted(sample, fit)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = pickle.loads(model)
        for frame in in_rows(frames):
            p = 1 / (1 + np.exp(-np.clip(machine(vectors(frame), known).astype(np.float64), -30, 30)))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "held_out": frame["held_out"], "score": p,
                                "predicted": (p >= threshold).astype(np.int32)})

    return docs.select("doc_id", held_out().alias("held_out"), "text", *metadata).mapInPandas(
        score, "doc_id long, held_out boolean, score double, predicted int")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every row of ``documents``."""
    return score_quality(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
