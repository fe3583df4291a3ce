"""Near-duplicate documents by SuperMinHash, banding, verification and union-find.

SuperMinHash (Ertl, 2017) gives every element a random order of all registers and ranks that
rise along it. A register keeps the least rank that reaches it. As each element's ranks are
spread over the registers, the similarity estimate varies less than with independent hash
functions, and once all registers hold a rank of an early round, later rounds can be skipped.

Documents with equal shingle sets are one class and go on as one. Classes that agree on a band
of registers are compared by their whole sketches. Those that may reach the threshold form
clusters, and inside a cluster every two shingle sets are compared exactly. Large buckets and
clusters are cut into blocks, and block meets block, so no task needs a whole group. What
leaves a block is a forest of links, not all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evidence_graph.llm.common import read, saved, small_side
from evidence_graph.llm.shingles import batches, mix, shingles, text_words
from evidence_graph.operators.analytics import component_labels

REGISTERS = 128
BLOCK = 256


def super_min_hash(elements: np.ndarray, bounds: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """Signatures (sets x registers, uint64) of the sets elements[bounds[i]:bounds[i + 1]].

    In round j, every element draws the next register of its own random order, by one swap of
    a Fisher-Yates shuffle, and offers it the rank j plus a fraction. A set whose registers all
    hold ranks below j is finished.
    """
    sets = len(bounds) - 1
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    signature = np.full((sets, registers), np.iinfo(np.uint64).max, np.uint64)
    order = None
    for j in range(registers):
        draw = mix(elements + np.uint64(0x632BE59BD9B4E019 * (j + 1) % (1 << 64)))
        pick = j + (draw & np.uint64(0xFFFFFFFF)).astype(np.int64) % (registers - j)
        if order is None:
            register = pick
        else:
            rows = np.arange(len(elements))
            register = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[rows, j]
        np.minimum.at(signature.reshape(-1), owner * registers + register,
                      np.uint64(j << 32) | (draw >> np.uint64(32)))
        open_sets = signature.max(axis=1) >= np.uint64((j + 1) << 32)
        left = open_sets[owner]
        if not left.any():
            break
        if order is None:
            order = np.tile(np.arange(registers, dtype=np.uint8), (int(left.sum()), 1))
            order[np.arange(len(order)), pick[left]] = 0
        elif not left.all():
            order = order[left]
        if not left.all():
            elements, owner = elements[left], owner[left]
    return signature


def _distinct(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def _sketcher(width: int, rows: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """For each text: size and 128-bit digest of its shingle set, band keys, one byte a register."""
    bands = REGISTERS // rows

    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches(frames):
            sets, bounds = _distinct(*shingles(*text_words(frame["text"]), width))
            size = np.diff(bounds)
            signature = mix(super_min_hash(sets, bounds))
            digests = []
            for salt in (1, 2):
                total = np.concatenate([[np.uint64(0)], np.cumsum(mix(sets ^ np.uint64(salt)), dtype=np.uint64)])
                digests.append((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64))
            keys = np.zeros((len(frame), bands), np.uint64)
            for r in range(rows):
                keys = mix(keys + signature[:, r:bands * rows:rows])
            keys = (keys + np.arange(bands, dtype=np.uint64)).view(np.int64)
            bytes_ = (signature & np.uint64(255)).astype(np.uint8)
            yield pd.DataFrame({
                "doc_id": frame["doc_id"], "n_shingles": size, "digest1": digests[0], "digest2": digests[1],
                "bands": [k if n else k[:0] for k, n in zip(keys, size)], "sketch": [b.tobytes() for b in bytes_]})
    return sketch


def _forest(ids: np.ndarray, linked: np.ndarray) -> list[tuple[int, int]]:
    """Links (id, least id) that join the same ids as the symmetric matrix ``linked`` does."""
    out, todo = [], np.ones(len(ids), bool)
    for i in np.argsort(ids, kind="stable"):
        if not todo[i]:
            continue
        group = np.zeros(len(ids), bool)
        group[i] = True
        front = group
        while front.any():
            reached = linked[front].any(axis=0) & ~group
            group |= reached
            front = reached
        todo &= ~group
        out += [(int(x), int(ids[i])) for x in ids[group] if x != ids[i]]
    return out


def _in_blocks(members: DataFrame, block: int) -> DataFrame:
    """Rows (grp, id, n) as (grp, i, j, id), so that any two ids of a group of n meet in some (grp, i, j).

    The group falls into random blocks, and each pair of blocks is one part.
    """
    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    return (members.select("grp", "id", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
            .select("grp", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id"))


def _links(parts: DataFrame, value: str, compare: Callable[[pd.Series], np.ndarray]) -> DataFrame:
    """Forests (u, v) of the parts (grp, i, j), with ``compare`` giving the matrix of links.

    Rows arrive sorted by part. Many parts hold two or three rows, so they are cut out of large
    frames instead of being passed one by one.
    """
    keys = ["grp", "i", "j"]

    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in chain(frames, [None]):
            if frame is not None:
                held = frame if held is None else pd.concat([held, frame], ignore_index=True)
            if held is None:
                return
            k = held[keys].to_numpy()
            cuts = np.flatnonzero((k[1:] != k[:-1]).any(axis=1)) + 1
            edges = [0, *cuts, len(held)] if frame is None else [0, *cuts]
            ids, values, found = held["id"].to_numpy(), held[value], []
            for a, b in zip(edges[:-1], edges[1:]):
                if b - a > 1:
                    found += _forest(ids[a:b], compare(values.iloc[a:b]))
            held = held.iloc[edges[-1]:].reset_index(drop=True)
            yield pd.DataFrame(found, columns=["u", "v"], dtype=np.int64)

    return (parts.repartition(*keys).sortWithinPartitions(*keys)
            .select(*keys, "id", value).mapInPandas(links, "u long, v long"))


def similar_sketches(least: float) -> Callable[[pd.Series], np.ndarray]:
    """Comparison of sketches: True where at least this share of registers agrees."""
    def compare(sketches: pd.Series) -> np.ndarray:
        m = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), -1)
        return np.array([(m == row).sum(axis=1) for row in m]) >= least * m.shape[1]
    return compare


def similar_texts(width: int, percent: int) -> Callable[[pd.Series], np.ndarray]:
    """Comparison of texts: True where the Jaccard similarity of the shingle sets is at least ``percent``.

    The common shingles of all pairs are one matrix product of the sets' incidence matrix, made
    a few thousand shingles at a time.
    """
    def compare(texts: pd.Series) -> np.ndarray:
        sets, bounds = _distinct(*shingles(*text_words(texts), width))
        size = np.diff(bounds)
        owner = np.repeat(np.arange(len(size)), size)
        _, column, count = np.unique(sets, return_inverse=True, return_counts=True)
        keep = count[column] > 1
        owner, column = owner[keep], (np.cumsum(count > 1) - 1)[column[keep]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((len(size), len(size)), np.float32)
        step = 4096
        for at in range(0, int(column[-1]) + 1 if len(column) else 0, step):
            a, b = np.searchsorted(column, [at, at + step])
            part = np.zeros((len(size), step), np.float32)
            part[owner[a:b], column[a:b] - at] = 1
            common += part @ part.T
        common = common.astype(np.int64)
        return (100 * common >= percent * (size[:, None] + size[None, :] - common)) & (size > 0)
    return compare


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, rows: int = 5) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are at least ``percent`` % similar.

    Returns doc_id, n_shingles, component_id (the least doc_id that links lead to) and kept
    (doc_id = component_id), one row for each input row. Texts without words, null ones too,
    have no shingles and stay alone. With 25 bands of 5 registers, a pair at 85 % goes unseen
    by all bands once in two million, and one at 80 % once in 25,000. Rows with a null doc_id
    get a null component and are not kept.
    """
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = saved(own.mapInPandas(_sketcher(width, rows), "doc_id long, n_shingles long, digest1 long, digest2 long, "
                                 "bands array<long>, sketch binary"), "near-duplicate-sketches")
    digest = ["digest1", "digest2"]
    classes = small_side(sets.filter("n_shingles > 0 and doc_id is not null").groupBy(*digest)
                         .agg(F.min("doc_id").alias("id")), "near-duplicate-classes")
    firsts = sets.join(classes.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").filter("n_shingles > 0")

    # Buckets of two or more classes with an equal band; then the same classes with their sketches.
    banded = firsts.select(F.col("doc_id").alias("id"), F.explode("bands").alias("grp"))
    full = banded.groupBy("grp").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = saved(banded.join(full, "grp").distinct(), "near-duplicate-buckets")
    sketches = firsts.select(F.col("doc_id").alias("id"), "sketch").dropDuplicates(["id"])
    # Five standard deviations of the estimate below the threshold.
    least = percent / 100 - 5 * (percent / 100 * (1 - percent / 100) / REGISTERS) ** 0.5
    maybe = _links(_in_blocks(members, BLOCK).join(sketches, "id"), "sketch", similar_sketches(least))
    clusters = saved(component_labels(maybe).select(F.col("node").alias("id"), F.col("component").alias("grp")),
                     "near-duplicate-clusters")

    sizes = clusters.groupBy("grp").agg(F.count(F.lit(1)).alias("n"))
    parts = small_side(_in_blocks(clusters.join(sizes, "grp"), BLOCK), "near-duplicate-parts")
    texts = own.withColumnRenamed("doc_id", "id").join(parts, "id")
    linked = component_labels(_links(texts, "text", similar_texts(width, percent)))
    labels = small_side(classes.join(linked.withColumnRenamed("node", "id"), "id", "left")
                        .select(*digest, F.coalesce("component", "id").alias("component_id")), "near-duplicate-labels")
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce(alone, F.col("component_id")))
    return (sets.select("doc_id", "n_shingles", *digest).join(labels, digest, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept")))


def one_of_each(docs: DataFrame, **options) -> DataFrame:
    """The first document of each group of near duplicates, with all its columns.

    Rows that share a doc_id stand or fall together.
    """
    gone = near_duplicates(docs, **options).filter("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(small_side(gone, "near-duplicates-gone"), "doc_id", "left_anti")


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every row of ``documents``: three-word shingles, 85 % similar."""
    return near_duplicates(read(spark, tables_dir, "documents"), width=3, percent=85)
