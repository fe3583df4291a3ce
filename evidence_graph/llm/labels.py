"""Labelled samples for the text models, and texts as fixed-length count vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evidence_graph.llm.common import small_side
from evidence_graph.llm.shingles import PUNCTUATION, batches, mix, text_words

FOLDS = 5
ROWS = 1024


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """True for the fifth of the documents that no model learns from."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                    metadata: Sequence[str] = ()) -> DataFrame:
    """(text, label) and any ``metadata`` columns of up to ``rows`` labelled documents outside the held-out fifth, in a seeded order.

    Null labels are left out; a document labelled twice is taken once.
    """
    known = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    chosen = (known.groupBy("doc_id").agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text", *metadata).join(small_side(chosen, "labelled-sample"), "doc_id").drop("doc_id")


def fitted(sample: DataFrame, fit: Callable[[pd.DataFrame], bytes]) -> bytes:
    """Run ``fit`` on the whole sample, which has a bounded number of rows, in one task."""
    def whole(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(frames)
        if parts:
            yield pd.DataFrame({"model": [fit(pd.concat(parts, ignore_index=True))]})

    model = sample.repartition(1).mapInPandas(whole, "model binary").head()
    return bytes(model["model"]) if model else fit(pd.DataFrame({c: [] for c in sample.columns}))


def in_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Frames of bounded text and at most ROWS rows, so that dense vectors stay small."""
    for frame in batches(frames):
        for at in range(0, len(frame), ROWS):
            yield frame.iloc[at:at + ROWS]


def hashed_counts(texts: pd.Series, buckets: int, stem: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, bucket and count of the words of each text; words are letters and digits in lower case.

    With ``stem``, the first so many bytes of each word count as one more word.
    """
    found = []
    for length in (None, stem)[:1 if stem is None else 2]:
        words, bounds = text_words(texts, PUNCTUATION, length)
        words = words if length is None else mix(words)
        found.append(np.repeat(np.arange(len(texts)), np.diff(bounds)) * buckets + (words % np.uint64(buckets)).astype(np.int64))
    cell, count = np.unique(np.concatenate(found), return_counts=True)
    return cell // buckets, cell % buckets, count
