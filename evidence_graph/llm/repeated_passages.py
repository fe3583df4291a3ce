"""Passages that occur in several documents, by compact windows.

A passage is a run of shingles. Under one random order of all shingles, every passage has a
least shingle. A Cartesian tree over the ranks of a text groups its passages by it: all runs
inside a node's range that cross the node share that node's shingle. So a text of n shingles
needs only about 2n / t windows to stand for all of its passages of t or more (Feng & Deng,
"Allign", 2021). Equal passages in two documents share the least shingle under every order,
and passages at 80 % similarity under four of five orders on average. So with four orders,
99.8 % of those have a window in common, wherever words were changed, inserted or deleted.

Many texts share a phrase of a few words, and so a least shingle, but no passage. The more texts
there are, the more such chance meetings each window has. So a window also carries samples of the
shingles at some distance before and after it, beyond most such phrases. A passage covers all of
the sampled stretch on one side at least.

Windows with the same least shingle and an equal sample are linked to the first of them; links on
one diagonal are joined to an interval. The shingles of both intervals are then compared, which
settles where passages begin and end.

The first window may hold only a part of a passage that later ones share. Those then differ
from it by the same shingle next to that part. So windows in no common passage are linked
again, among those that also have the nearest differing shingle before or after in common,
until no two are left together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evidence_graph.llm.common import read, saved, small_side
from evidence_graph.llm.shingles import batches, mix, shingles, text_words

WIDTH = 5
ORDERS = 4
GRID = 64
# Each window has so many samples of ``SAMPLE_BITS`` bits, in turn of what follows it and of what precedes it; 0 is none.
SAMPLES, SAMPLE_BITS = 4, 16
# The samples of windows that are linked by their keys alone.
BY_KEY = 1
# Text that a task works on at once.
CHARACTERS = 1 << 20
# A key that ``FREQUENT`` documents of a ``SAMPLE`` share have is spread over ``SPREAD`` groups.
SAMPLE, FREQUENT, SPREAD = 0.01, 100, 64
# Intervals with up to so many windows in all are broadcast to the texts; more are joined by shuffle.
BROADCAST_INTERVALS = 500_000
# Where to cut a document, the interval of the first document that it meets, and whether it is that one itself.
_INTERVAL = ["low", "high", "of_doc_id", "of_low", "of_high", "is_first", "windows"]
_WINDOWS = "array<struct<key:long,at:int,of_at:int>>"
_FOUND = ("doc_id long, start_word int, end_word int, of_doc_id long, of_start_word int, of_end_word int, similarity double, "
          "kind int, key long, at int, of_at int")
# What a row of that is: a common passage, a window to link again, or a link with more text around it to compare.
PASSAGE, WINDOW, LINK = 0, 1, 2
_PASSAGE = ["doc_id", "start_word", "end_word", "of_doc_id", "of_start_word", "of_end_word", "similarity"]


def compact_windows(ranks: np.ndarray, bounds: np.ndarray, least: int) -> np.ndarray:
    """Positions whose Cartesian tree range spans at least ``least`` places of its text.

    All texts' trees grow at once, a level at a time: the least rank of each open range splits
    it in two, and ranges that are too short are dropped. Low bits of a rank hold its position,
    so equal ranks are taken from left to right.
    """
    bits = np.uint64(max(1, int(len(ranks)).bit_length()))
    placed = (ranks >> bits << bits) | np.arange(len(ranks), dtype=np.uint64)
    placed = np.append(placed, np.uint64(0))
    low, high, found = bounds[:-1], bounds[1:], []
    while True:
        wide = high - low >= least
        low, high = low[wide], high[wide]
        if not len(low):
            return np.sort(np.concatenate([np.zeros(0, np.int64), *found]))
        cuts = np.stack([low, high], axis=1).reshape(-1)
        at = (np.minimum.reduceat(placed, cuts)[::2] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        found.append(at)
        low, high = np.stack([low, at + 1], axis=1).reshape(-1), np.stack([at, high], axis=1).reshape(-1)


def _around(s: np.ndarray, bounds: np.ndarray, at: np.ndarray, doc: np.ndarray, reach: int) -> np.ndarray:
    """Samples of the shingles up to ``reach`` places after and before each window, without the nearer half.

    A sample is the least shingle under an order of its own. A side on which the text ends
    earlier has none, as no passage covers it.
    """
    if not reach:
        return np.full(len(at), BY_KEY, np.uint64)
    samples, most = np.zeros(len(at), np.uint64), np.uint64((1 << SAMPLE_BITS) - 1)
    for k in range(SAMPLES):
        if k % 2 == 0:
            ranks = mix(s + np.uint64(ORDERS + k + 1))
        side = -1 if k % 2 else 1
        whole = np.flatnonzero((at + side * reach >= bounds[doc]) & (at + side * reach < bounds[doc + 1]))
        least = ranks[at[whole, None] + side * np.arange(reach // 2 + 1, reach + 1)].min(axis=1)
        samples[whole] |= (least % most + np.uint64(1)) << np.uint64(SAMPLE_BITS * k)
    return samples


def _pivots(least: int, reach: int):
    """(key, doc_id, at, around) of the windows; the key is the least shingle."""
    def pivots(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches(frames, CHARACTERS):
            s, bounds = shingles(*text_words(frame["text"]), WIDTH)
            at = np.unique(np.concatenate([compact_windows(mix(s + np.uint64(k + 1)), bounds, least) for k in range(ORDERS)]))
            doc = np.searchsorted(bounds, at, side="right") - 1
            yield pd.DataFrame({"key": s[at].view(np.int64), "doc_id": frame["doc_id"].to_numpy()[doc], "at": (at - bounds[doc]).astype(np.int32),
                                "around": _around(s, bounds, at, doc, reach).view(np.int64)})
    return pivots


def _whole_keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of frames sorted by key, in frames that hold all rows of their keys."""
    held = []
    for frame in frames:
        ends = frame["key"].to_numpy().searchsorted(frame["key"].iloc[-1]) if len(frame) else 0
        if held and len(frame) and (ends or held[-1]["key"].iloc[-1] != frame["key"].iloc[0]):
            yield pd.concat([*held, frame[:ends]])
            held, frame = [], frame[ends:]
        elif ends:
            yield frame[:ends]
            frame = frame[ends:]
        if len(frame):
            held.append(frame)
    if held:
        yield pd.concat(held)


def _firsts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each window with the first window that has its key and one of its samples.

    Windows of a spread key have their part of the group only. They all stay, once for each
    sample, which is named.
    """
    for frame in _whole_keys(frames):
        key = frame["key"].to_numpy()
        same = key[1:] == key[:-1]
        frame = frame[np.append(same, False) | np.append(False, same) | (frame["part"] >= 0).to_numpy()].sort_values(["doc_id", "at"])
        key, part, around = (frame[c].to_numpy().astype(np.int64).view(np.uint64) for c in ("key", "part", "around"))
        doc, at, spread, found = frame["doc_id"].to_numpy(), frame["at"].to_numpy(), frame["part"].to_numpy() >= 0, []
        earliest = np.arange(len(frame))

        def rows(which: np.ndarray, first: np.ndarray, sample: np.ndarray) -> pd.DataFrame:
            first = first[which]
            return pd.DataFrame({"key": key[which].view(np.int64), "doc_id": doc[which], "at": at[which], "of_doc_id": doc[first],
                                 "of_at": at[first], "sample": sample[which].view(np.int64), "spread": spread[which]})

        for k in range(SAMPLES):
            sample = around >> np.uint64(SAMPLE_BITS * k) & np.uint64((1 << SAMPLE_BITS) - 1)
            sampled = sample > 0
            sample = mix(key + mix(sample + np.uint64((k + 1) << SAMPLE_BITS)))
            _, first, group = np.unique(sample + mix(part + np.uint64(2)), return_index=True, return_inverse=True)
            first = first[group]
            earliest = np.where(sampled, np.minimum(earliest, first), earliest)
            found.append(rows(sampled & spread, first, sample))
        found.append(rows(~spread & ((doc > doc[earliest]) | (at > at[earliest])), earliest, key))
        yield pd.concat(found)


def _slices(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The shingles of each wanted interval of a text; 32 bits tell those of two intervals apart."""
    for frame in batches(frames, CHARACTERS):
        s, bounds = shingles(*text_words(frame["text"]), WIDTH)
        s, rows = s.astype(np.uint32), []
        for doc, wanted, b, e in zip(frame["doc_id"], frame["wanted"], bounds[:-1], bounds[1:]):
            rows += [(doc, *(w[c] for c in _INTERVAL), s[b + w["low"]:min(b + w["high"], e)].tobytes()) for w in wanted]
        yield pd.DataFrame(rows, columns=["doc_id", *_INTERVAL, "part"])


def _in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted array; for short arrays much faster than ``np.isin``."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(ordered.searchsorted(values), len(ordered) - 1)] == values


def _distinct(ordered: np.ndarray) -> np.ndarray:
    return ordered[np.append(True, ordered[1:] != ordered[:-1])] if len(ordered) else ordered


def common_run(a: np.ndarray, b: np.ndarray, least: int, similarity: float) -> tuple[int, int, int, int, float] | None:
    """A long run of ``a`` with a similar counterpart in ``b``, as (start, end, start, end, Jaccard).

    The run begins and ends with a common shingle; its counterpart spans the common ones. How
    many shingles of the run must be common depends on what the counterpart holds besides, so
    the least share is tried first, for the longest run, and then higher ones. If none is similar
    enough, the last one tried is returned; None if no run has ``least`` shingles.
    """
    shared, run = _in(a, np.sort(b)), None
    total = int(shared.sum())
    for share in (similarity + (1 - similarity) * k / 5 for k in range(6)):
        if total < share * least:
            break
        # The share in a[i:j] is high enough where the running excess at j is not below that at i.
        excess = np.concatenate([[0.0], np.cumsum(shared - share)]) + 1e-9 * np.arange(len(a) + 1)
        start = np.flatnonzero(np.diff(np.minimum.accumulate(excess), prepend=np.inf) < 0)
        highest = np.maximum.accumulate(excess[::-1])
        end = len(a) - np.searchsorted(highest, excess[start], side="left")
        best = int(np.argmax(end - start))
        inside = np.flatnonzero(shared[start[best]:end[best]]) + start[best]
        if not len(inside) or inside[-1] + 1 - inside[0] < least:
            break
        low, high = int(inside[0]), int(inside[-1]) + 1
        there = np.flatnonzero(_in(b, np.sort(a[low:high])))
        # A shingle of the run may also stand far from the rest; the counterpart is the densest stretch.
        count = np.searchsorted(there, there + int((high - low) / similarity)) - np.arange(len(there))
        first = int(np.argmax(count))
        b_low, b_high = int(there[first]), int(there[first + count[first] - 1]) + 1
        x, y = _distinct(np.sort(a[low:high])), _distinct(np.sort(b[b_low:b_high]))
        both = int(_in(x, y).sum())
        run = low, high, b_low, b_high, both / (len(x) + len(y) - both)
        if run[4] >= similarity:
            break
    return run


def common_runs(a: np.ndarray, b: np.ndarray, least: int, similarity: float) -> list[tuple[int, int, int, int, float]]:
    """All long runs of ``a`` with a similar counterpart in ``b``: after each one, what lies before and after it is searched."""
    found, parts = [], [(0, len(a))]
    while parts:
        low, high = parts.pop()
        run = common_run(a[low:high], b, least, similarity) if high - low >= least else None
        if run:
            start, end = low + run[0], low + run[1]
            parts += [(low, start), (end, high)]
            if run[4] >= similarity:
                found.append((start, end, *run[2:]))
    return sorted(found)


def _refined(key: int, at: int, of_at: int, a: np.ndarray, b: np.ndarray, least: int) -> list[int]:
    """Keys of a window that also stand for its nearest shingle, before and after, that the other window lacks."""
    other = np.sort(b[max(0, of_at - least + 1):of_at + least])
    keys = []
    for side in (a[max(0, at - least + 1):at][::-1], a[at + 1:at + least]):
        differs = np.flatnonzero(~_in(side, other))
        if len(differs):
            # A sum, so that the order in which shingles were added does not matter.
            keys.append(np.int64(key) + mix(side[differs[:1]].astype(np.uint64) + np.uint64(1)).view(np.int64))
    return [int(k[0]) for k in keys]


def _verified(least: int, similarity: float):
    """The common passages of each pair of intervals, and its windows that are in none, with refined keys.

    A passage that reaches the edge of an interval may go on. The pair is then compared again,
    with as much more text on both sides as it had.
    """
    def verified(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for r in frame.itertuples(index=False):
                a, b = np.frombuffer(r.part, np.uint32), np.frombuffer(r.of_part, np.uint32)
                runs = common_runs(a, b, least, similarity)
                cut = any((run[0] == 0 < r.low) or (run[2] == 0 < r.of_low) or run[1] == r.high - r.low or run[3] == r.of_high - r.of_low
                          for run in runs)
                if r.doc_id != r.of_doc_id and cut:
                    size = max(r.high - r.low, r.of_high - r.of_low)
                    rows += [(r.doc_id, 0, 0, r.of_doc_id, 0, 0, 0.0, LINK, 0, r.low + step, r.of_low + step) for step in (-size, 2 * size)]
                elif r.doc_id != r.of_doc_id:
                    rows += [(r.doc_id, r.low + run[0], r.low + run[1] + WIDTH - 1, r.of_doc_id, r.of_low + run[2],
                              r.of_low + run[3] + WIDTH - 1, run[4], PASSAGE, 0, 0, 0) for run in runs]
                for w in r.windows:
                    at = w["at"] - r.low
                    if w["key"] and not any(run[0] <= at < run[1] for run in runs):
                        rows += [(r.doc_id, 0, 0, r.of_doc_id, 0, 0, 0.0, WINDOW, key, w["at"], 0)
                                 for key in _refined(w["key"], at, w["of_at"] - r.of_low, a, b, least)]
            yield pd.DataFrame(rows, columns=[*_PASSAGE, "kind", "key", "at", "of_at"])
    return verified


def _links(windows: DataFrame, sample: DataFrame) -> DataFrame:
    """(key, doc_id, at, of_doc_id, of_at) of windows and the first one with their key and a sample of theirs, which they are linked to.

    One shuffle brings the windows of a key together. Keys in very many documents are looked for
    on a sample and spread over ``SPREAD`` groups, whose first windows are then compared. Which
    keys the sample finds decides where the work is done, not what comes out.
    """
    frequent = saved(sample.groupBy("key").count().filter(F.col("count") >= FREQUENT)
                     .orderBy(F.desc("count")).limit(10_000).select("key", F.lit(True).alias("frequent")), "passage-frequent")
    part = F.when(F.col("frequent"), F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int")).otherwise(-1)
    links = saved(
        windows.join(F.broadcast(frequent), "key", "left").select("key", "doc_id", "at", "around", part.alias("part"))
        .repartition("key", "part").sortWithinPartitions("key")
        .mapInPandas(_firsts, "key long, doc_id long, at int, of_doc_id long, of_at int, sample long, spread boolean"), "passage-links")
    spread = links.filter("spread").withColumn("first", F.struct("of_doc_id", "of_at")).select("key", "doc_id", "at", "sample", "first")
    of_all = small_side(spread.groupBy("sample").agg(F.min("first").alias("first")), "passage-firsts")
    spread = spread.drop("first").join(of_all, "sample").groupBy("key", "doc_id", "at").agg(F.min("first").alias("first"))
    return links.filter("not spread").drop("sample", "spread").unionByName(
        spread.select("key", "doc_id", "at", "first.*").filter("doc_id > of_doc_id or at > of_at"))


def _compared(docs: DataFrame, links: DataFrame, least: int, similarity: float) -> DataFrame | None:
    """What ``_verified`` finds in the texts around the links; None if there are no links."""
    # Beyond the outermost windows of a passage, less than ``least`` of it can be left.
    reach = lambda c, sign: F.greatest(F.lit(0), (F.floor((c + sign * least) / GRID) + int(sign > 0)) * GRID).cast("int")
    ends = ["doc_id", "of_doc_id", "low", "high", "of_low", "of_high"]
    # Both groupings are within a document, so its links are brought together once.
    intervals = saved(
        links.repartition("doc_id").groupBy("doc_id", "of_doc_id", (F.col("at") - F.col("of_at")).alias("shift"))
        .agg(F.min("at").alias("a"), F.max("at").alias("b"), F.min("of_at").alias("c"), F.max("of_at").alias("d"),
             F.collect_set(F.struct("key", "at", "of_at")).alias("windows"))
        .select("doc_id", "of_doc_id", reach(F.col("a"), -1).alias("low"), reach(F.col("b"), 1).alias("high"),
                reach(F.col("c"), -1).alias("of_low"), reach(F.col("d"), 1).alias("of_high"), "windows")
        .groupBy(*ends).agg(F.flatten(F.collect_list("windows")).alias("windows")),
        "passage-intervals")
    count = intervals.agg(F.sum(F.size("windows"))).first()[0]
    if not count:
        return None

    firsts = intervals.select(F.col("of_doc_id").alias("doc_id"), "of_doc_id", F.col("of_low").alias("low"), F.col("of_high").alias("high"),
                              "of_low", "of_high").distinct().withColumns({"is_first": F.lit(True), "windows": F.lit(None).cast(_WINDOWS)})
    wanted = intervals.withColumn("is_first", F.lit(False)).unionByName(firsts)
    wanted = wanted.groupBy("doc_id").agg(F.collect_list(F.struct(*_INTERVAL)).alias("wanted"))
    parts = saved(docs.join(F.broadcast(wanted) if count <= BROADCAST_INTERVALS else wanted, "doc_id").mapInPandas(
        _slices, f"doc_id long, low int, high int, of_doc_id long, of_low int, of_high int, is_first boolean, windows {_WINDOWS}, part binary"),
        "passage-parts")
    pairs = parts.filter("not is_first").drop("is_first").join(
        parts.filter("is_first").select("of_doc_id", "of_low", "of_high", F.col("part").alias("of_part")), ["of_doc_id", "of_low", "of_high"])
    return saved(pairs.mapInPandas(_verified(least, similarity), _FOUND), "passage-found")


def _unsettled(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents that have windows or links to compare again, in a table of their own unless they are very many."""
    left = found.filter(F.col("kind") != PASSAGE)
    ids = saved(left.select("doc_id").union(left.filter(F.col("kind") == LINK).select("of_doc_id")).distinct(), "passage-unsettled")
    return saved(docs.join(F.broadcast(ids), "doc_id", "left_semi"), "passage-texts") if ids.count() <= BROADCAST_INTERVALS else docs


def repeated_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """Passages of at least ``min_words`` words that an earlier document has too.

    Returns doc_id, start_word, end_word (exclusive), the same three of the earlier document
    (of_doc_id, of_start_word, of_end_word) and the Jaccard similarity of the passages' sets of
    five-word shingles. A passage of many documents is reported against the first of them that
    a window leads to, not in all pairs. Repeats inside one document are not reported; null and
    short texts have none. Rows with a null doc_id are left out, and rows that repeat a doc_id
    are read as one document if their texts are equal.
    """
    least = min_words - WIDTH + 1
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # The counterpart of a passage may be shorter, by as much as the similarity allows.
    shortest = math.ceil(similarity * least)
    pivots = _pivots(shortest, (shortest - 1) // 2), "key long, doc_id long, at int, around long"
    links = _links(docs.mapInPandas(*pivots), docs.sample(SAMPLE, seed=1).mapInPandas(*pivots))
    passages = docs.sparkSession.createDataFrame([], _FOUND)
    while (found := _compared(docs, links, least, similarity)) is not None:
        passages = passages.unionByName(found.filter(F.col("kind") == PASSAGE))
        # The refined keys stand for what is around a window, so samples are no longer needed.
        windows = found.filter(F.col("kind") == WINDOW).select("key", "doc_id", "at", F.lit(BY_KEY).cast("long").alias("around"))
        links = _links(windows, windows.sample(SAMPLE, seed=1)).unionByName(
            found.filter(F.col("kind") == LINK).select("key", "doc_id", "at", "of_doc_id", "of_at"))
        docs = _unsettled(docs, found)
    return passages.select(*_PASSAGE).distinct()


def passages_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of 50 words or more in all of ``documents``."""
    return repeated_passages(read(spark, tables_dir, "documents"))
