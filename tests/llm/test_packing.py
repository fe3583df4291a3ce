"""Packing of tokenized documents: an exact round trip, ids of another tokenizer library, and few sequences."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from evidence_graph.llm import packing as K

FOLDER = os.environ.get("TOKENIZER_DIR", "")
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
# Made-up texts: odd white space, several scripts, a special token's string, and one of several pieces.
TEXTS = [None, "", " ", "a", "It's  5 o'clock\n\n\tnow <|endoftext|>", "Ünïcode ßtraße 数学 🙂", "word " * 3000, "x" * 5000, "same text", "same text"]


@pytest.fixture(scope="module")
def reference():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_sequences_hold_all_documents(spark, reference):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, length string")
    pieces = K.token_pieces(docs, RANKS, 64).collect()
    whole = defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert p.start == len(whole[p.doc_id]) and p.piece == (0 if not whole[p.doc_id] else p.piece)
        assert 0 < len(ids) <= 64 and (p.piece == 0 or len(ids) == 64)
        whole[p.doc_id] += ids
    assert whole == {i: reference(t) for i, t in enumerate(TEXTS)}
    sequences = K.training_sequences(docs, RANKS, 64).collect()
    assert all(len(s.ids) <= 4 * 64 for s in sequences)
    assert sum(len(s.ids) for s in sequences) == 4 * sum(map(len, whole.values()))
    assert sorted(i for s in sequences for i in s.doc_ids) == sorted(p.doc_id for p in pieces)
    assert K.training_sequences(docs.filter("false"), RANKS).count() == 0


def test_long_texts_are_cut_between_tokens(monkeypatch):
    encoding = K.byte_pair_encoding(RANKS)
    text = "It's 12  spaces,\n and (signs) here. " * 200
    monkeypatch.setattr(K, "_PART", 50)
    assert K.token_ids(encoding, text).tolist() == encoding.encode_ordinary(text)


@pytest.mark.parametrize("seed", range(3))
def test_places_do_not_overlap_and_waste_little(seed):
    rng = np.random.default_rng(seed)
    lengths = np.clip(rng.lognormal(5.5, 1, 5000).astype(int), 1, 1024)
    sequence, offset = K.places(lengths, 1024)
    for number in range(sequence.max() + 1):
        inside = np.flatnonzero(sequence == number)
        inside = inside[offset[inside].argsort()]
        ends = np.cumsum(lengths[inside])
        assert offset[inside].tolist() == [0, *ends[:-1]] and ends[-1] <= 1024
    assert sequence.max() + 1 <= 1.01 * lengths.sum() / 1024 + 1


def test_query(spark, data_root, reference):
    folder = os.path.join(data_root, "odd")
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
    rows = K.packed_documents(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(texts)
    places = defaultdict(list)
    for r in rows:
        if r.doc_id is not None and r.doc_id % 20 == 0:
            ids = reference(texts[r.doc_id])[r.start:r.start + r.length]
            assert zlib.crc32(np.array(ids, "<u4").tobytes()) == r.ids_crc32
        places[r.sequence_id].append((r.offset, r.length))
    for inside in places.values():
        at = 0
        for offset, length in sorted(inside):
            assert offset == at
            at += length
        assert at <= 1024
