"""Document lengths of flat token files against a walk over all tokens."""

from __future__ import annotations

import os

import numpy as np

from evidence_graph.llm import token_files as K


def walk(tokens, end):
    out, start = [], 0
    for i, t in enumerate(tokens):
        if t == end:
            out.append((len(out), start, i - start))
            start = i + 1
    return out + ([(len(out), start, len(tokens) - start)] if start < len(tokens) else [])


def test_lengths(spark, workdir):
    rng = np.random.default_rng(1)
    files = {"a": rng.integers(0, 30, 5000), "b": np.full(700, 3), "c": np.full(50, 7), "d": rng.integers(0, 4000, 30_000),
             "e": np.array([7]), "f": np.array([], int)}
    expected = sorted((name, *row) for name, tokens in files.items() for row in walk(tokens.tolist(), 7))
    for name, tokens in files.items():
        tokens.astype("<u2").tofile(os.path.join(workdir, name))
    for size in (7, 64, 100_000):
        got = K.document_lengths(K.token_blocks(spark, workdir, 2, size), 7).collect()
        assert sorted((os.path.basename(r.file), r.document, r.start, r.n_tokens) for r in got) == expected
    blocks = K.token_blocks(spark, workdir, 2, 64)
    assert K.document_lengths(blocks.filter("false"), 7).count() == 0
    odd = spark.createDataFrame([("x", 0, None), ("x", 1, bytearray()), ("x", 2, bytearray([5, 0]))], "file string, block int, tokens binary")
    assert [tuple(r) for r in K.document_lengths(odd, 7).collect()] == [("x", 0, 0, 1)]
