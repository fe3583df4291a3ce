"""Targets against repeated sharing by hand, and the words taken against the targets."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from evidence_graph.llm import mixing as M


def shared_out(sizes, share=1.5, repeats=2, weights=(5, 2, 1)):
    """Targets by sharing the excess again and again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = set(), share * sum(sizes.values())
    while True:
        rest = total - sum(repeats * sizes[s] for s in full)
        free = sum(weight[s] for s in names if s not in full)
        over = {s for s in names if s not in full and rest * weight[s] / free > repeats * sizes[s]}
        if not over:
            return {s: repeats * sizes[s] if s in full else rest * weight[s] / free for s in names}
        full |= over


def test_targets(spark):
    sizes = {"b": 1000, "a": 10, None: 700, "é": 20, "Z": 50_000, "zz": 0}
    df = spark.createDataFrame([(s, n // 2) for s, n in sizes.items()] + [(s, n - n // 2) for s, n in sizes.items()],
                               "source string, size long")
    expected = shared_out(sizes)
    got = {r.source: r.target for r in M.source_targets(df).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[s] - expected[s]) < 1e-6 * max(1, expected[s]) for s in expected)


def test_blocks_go_to_the_highest_quotients(spark):
    votes = [5000.0, 3100.0, 870.0, 12.0]
    df = spark.createDataFrame([(v,) for v in votes], "target double")
    divisor = M.block_divisor(df, 100).head().divisor
    seats = [0] * 4
    for _ in range(round(sum(votes) / 100)):
        best = max(range(4), key=lambda i: votes[i] / (2 * seats[i] + 1))
        seats[best] += 1
    assert [int(v / divisor + 0.5) for v in votes] == seats


def test_taken_meets_targets(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = M.mix_sources(spark, folder).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, M.mix_sources(spark, folder).collect()))
    taken, target, size = {}, {}, {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        size[r.source] = size.get(r.source, 0) + r.size
        target[r.source] = r.target
    assert all(r.source_size == size[r.source] for r in rows)
    expected = shared_out(size)
    for s in target:
        assert abs(target[s] - expected[s]) < 1e-6 * expected[s]
        assert abs(taken[s] - target[s]) <= 0.01 * target[s] + 64


def test_odd_documents(spark):
    docs = spark.createDataFrame([(1, None, None, 3), (2, "", "a", 4), (3, "x " * 900, "a", 5), (3, "x " * 900, "a", 5), (4, "y " * 900, None, 6)],
                                 "doc_id long, text string, source string, size int")
    rows = M.mix(M.word_sizes(docs)).collect()
    assert len(rows) == 5 and sum(r.taken for r in rows if r.doc_id in (1, 2)) == 0
    out = M.mixed_documents(docs)
    assert out.columns == [*docs.columns, "taken_words"]
    assert {r.doc_id for r in out.collect()} == {3, 4}
    again = M.mixed_documents(out.withColumn("_taken_id", F.lit("own")))
    assert again.columns == [*docs.columns, "_taken_id", "taken_words"] and {r._taken_id for r in again.collect()} == {"own"}
    assert M.mix(M.word_sizes(docs.filter("false"))).count() == 0
    assert M.mixed_documents(docs.filter("doc_id < 3")).count() == 0


def test_no_source_is_left_out(spark):
    # One large source among 20,000 small ones has a target far below its size.
    small = spark.range(20_000).select("id", F.format_string("s%05d", "id").alias("source"), F.lit(500).cast("long").alias("size"))
    large = spark.range(20_000, 26_000).select("id", F.lit("a"), F.lit(500).cast("long"))
    rows = M.mix(small.union(large).withColumnRenamed("id", "doc_id")).groupBy("source").agg(
        F.first("target").alias("target"), F.sum("taken").alias("taken"))
    assert rows.count() == 20_001
    off = rows.filter(F.abs(F.col("taken") - F.col("target")) > 96).collect()
    assert not off
