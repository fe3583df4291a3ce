"""Find stretches of a text that repeat the same few words over and over, and collapse them.

A run is a longest stretch of words in which every word equals the one a period later. Runs come
from a dictionary of basic factors: all stretches of 1, 2, 4, 8, ... words get names, equal
stretches the same one, each from the names of its two halves. Where a stretch of f words occurs
again at most f words later, occurrences lie at equal distances, which are the run's period. So
neighbouring places whose next occurrence is equally far away make up exactly one run, from the
first of them to the end of the last one's next occurrence. Each period is read at the smallest f
that is not below it, so no run is found twice. Stretches that occur once are dropped, because
longer ones around them occur once too; in ordinary text few are left after some steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evidence_graph.llm.shingles import batches

RUNS = "array<struct<start:long,length:long,period:long>>"


def find_runs(words: np.ndarray, least: int = 24, times: int = 3) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs of at least ``least`` words and ``times`` periods (3 or more).

    ``words`` are numbers, equal for equal words. Runs come by start, then period.
    """
    found = [np.zeros((3, 0), np.int64)]
    place, name, f = np.arange(len(words)), words, 1
    while len(place):
        order = np.argsort(name, kind="stable")
        at, sorted_names = place[order], name[order]
        same = sorted_names[1:] == sorted_names[:-1]
        distance = np.diff(at)
        near = same & (distance <= f) & (2 * distance > f)
        begin, period = at[:-1][near], distance[near]
        order = np.argsort(begin)
        begin, period = begin[order], period[order]
        first = np.ones(len(begin), bool)
        first[1:] = (np.diff(begin) != 1) | (np.diff(period) != 0)
        start, last = begin[first], begin[np.append(first[1:], True)[:len(first)]]
        found.append(np.array([start, last + period[first] + f - start, period[first]]))

        # Name the stretches of twice the length whose halves both occur more than once.
        again = np.append(same, False) | np.append(False, same) if len(at) > 1 else np.zeros(len(at), bool)
        number = np.full(len(words) + f, -1)
        number[at[again]] = np.append(0, np.cumsum(~same))[again]
        place = np.flatnonzero((number[:-f] >= 0) & (number[f:] >= 0))
        name = number[place] * (len(words) + 1) + number[place + f]
        f *= 2
    start, length, period = np.concatenate(found, axis=1)
    keep = (length >= least) & (length >= times * period)
    order = np.lexsort((period[keep], start[keep]))
    return start[keep][order], length[keep][order], period[keep][order]


def repeated_words(docs: DataFrame, least: int = 24, times: int = 3) -> DataFrame:
    """The runs of every text, and the text with each run cut to its first period.

    Returns doc_id, runs (start, length and period in words, by start, then period) and text: the
    words left, joined by one space. Words are runs of anything but ASCII white space. Null and
    empty texts have no runs and give an empty text.
    """
    def search(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in batches(pd.DataFrame({"row": range(len(f)), "text": f["text"].to_pandas(), "doc_id": f["doc_id"].to_pylist()}) for f in frames):
            texts = [(t or "").encode().split() for t in frame["text"]]
            bounds = np.cumsum([0, *map(len, texts)])
            flat = np.empty(bounds[-1], object)
            flat[:] = [w for t in texts for w in t]
            codes, distinct = pd.factorize(flat)
            # Words of different texts never count as equal.
            owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
            start, length, period = find_runs(owner * (len(distinct) + 1) + codes, least, times)
            cover = np.zeros(len(flat) + 1, np.int64)
            np.add.at(cover, start + period, 1)
            np.add.at(cover, start + length, -1)
            left = np.cumsum(cover)[:-1] == 0
            of_text = np.searchsorted(start, bounds)
            first = np.repeat(bounds[:-1], np.diff(of_text))
            runs = pa.StructArray.from_arrays([pa.array(start - first), pa.array(length), pa.array(period)], ["start", "length", "period"])
            kept = [b" ".join(t if a == b else [w for w, k in zip(t, left[at:at + len(t)]) if k]).decode()
                    for t, at, a, b in zip(texts, bounds, of_text, of_text[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(frame["doc_id"], pa.string()), pa.ListArray.from_arrays(pa.array(of_text, pa.int32()), runs), pa.array(kept, pa.string())],
                ["doc_id", "runs", "text"])

    kind = docs.schema["doc_id"].dataType
    return (docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
            .mapInArrow(search, f"doc_id string, runs {RUNS}, text string")
            .withColumn("doc_id", F.col("doc_id").cast(kind)))
