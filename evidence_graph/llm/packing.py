"""Pack tokenized documents into training sequences of a fixed length.

A document longer than a sequence is cut into pieces; all others stay whole. Pieces are packed
by sum of squares: sequences with room left are counted by how much room they have, and a piece
goes where the sum of the squares of these counts becomes smallest. That keeps many different
gaps open, so that later pieces find one that they fill. The longest pieces go first, and a new
sequence is begun only if a piece fits nowhere, which leaves about one sequence in a thousand
more than the tokens need.

Packing needs only lengths. Pieces are dealt evenly over tasks, each of which packs its own share.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evidence_graph.llm.common import read, saved
from evidence_graph.llm.shingles import batches

# Splits a text before byte pairs are merged, as the vocabularies of this kind expect.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# No token crosses the beginning of such a space, so texts can be cut there.
_CUT = re.compile(r"\S(?= \S)")
_PART = 1 << 20
# Pieces that one task packs; about forty bytes each.
SHARE = 200_000


def byte_pair_encoding(ranks_path: str):
    """The tokenizer of a file of ranks (one base64 token and its id a line); strings of special tokens are plain text."""
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_ids(encoding, text: str) -> np.ndarray:
    """The token ids of a text, taken in parts if it is very long."""
    parts, at = [], 0
    while len(text) - at > _PART and (cut := _CUT.search(text, at + _PART)):
        parts.append(encoding.encode_ordinary(text[at:cut.end()]))
        at = cut.end()
    parts.append(encoding.encode_ordinary(text[at:]))
    return np.concatenate([np.array(p, "<u4") for p in parts])


def token_pieces(docs: DataFrame, ranks_path: str, length: int = 1024, end: int = 2) -> DataFrame:
    """Documents as token ids followed by the id ``end``, those over ``length`` ids cut in pieces.

    Returns doc_id, piece (from 0), start (ids before it) and ids (little-endian, 32 bits each).
    All pieces but the first have ``length`` ids. A null or empty text is its end id alone.
    """
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = byte_pair_encoding(ranks_path)
        for frame in batches(frames):
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids = np.append(token_ids(encoding, text or ""), np.uint32(end)).astype("<u4")
                first = len(ids) % length or length
                bounds = [0, *range(first, len(ids) + 1, length)]
                rows += [(doc_id, i, a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "ids"])

    # Ids travel as text, because pandas would turn a column with nulls into floats.
    kind = docs.schema["doc_id"].dataType
    return (docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
            .mapInPandas(cut, "doc_id string, piece int, start long, ids binary")
            .withColumn("doc_id", F.col("doc_id").cast(kind)))


def places(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; lengths are from 1 to ``capacity``."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    # Open sequences by the room they have left. A full one counts for nothing: putting a piece
    # of s ids into room r changes the sum by 2 * (count[r - s] - count[r] + 1), less 1 if r = s.
    count = np.zeros(capacity + 1)
    count[0] = -0.5
    held: list[list[int]] = [[] for _ in range(capacity + 1)]
    begun = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        there = count[size:capacity]
        gain = np.where(there > 0, count[:capacity - size] - there, np.inf)
        room = size + int(gain.argmin()) if len(gain) else capacity
        if room < capacity and count[room] > 0:
            number = held[room].pop()
            count[room] -= 1
        else:
            number, room, begun = begun, capacity, begun + 1
        sequence[i], offset[i] = number, capacity - room
        if room > size:
            held[room - size].append(number)
            count[room - size] += 1
    return sequence, offset


def packed(pieces: DataFrame, length: int = 1024, share: int = SHARE) -> DataFrame:
    """The pieces with the sequence each goes to (sequence_id) and its place there (offset).

    ``pieces`` has a column length, from 1 to ``length``, and must be stored: it is read twice and
    dealt over the tasks in the same way each time. Columns named like the new ones are replaced.
    """
    own = pieces.drop("sequence_id", "offset")

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [f for f in frames if len(f)]
        if parts:
            rows = pd.concat(parts, ignore_index=True)
            sequence, offset = places(rows["length"].to_numpy(np.int64), length)
            yield rows.assign(sequence_id=(TaskContext.get().partitionId() << 32) + sequence, offset=offset)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema)
    tasks = -(-own.count() // share) or 1
    return own.repartition(tasks).mapInPandas(pack, f"{schema}, sequence_id long, offset long")


def training_sequences(docs: DataFrame, ranks_path: str, length: int = 1024, end: int = 2) -> DataFrame:
    """Documents as packed sequences: sequence_id, ids (little-endian, 32 bits each) and the doc_ids in their order."""
    pieces = saved(token_pieces(docs, ranks_path, length, end).withColumn("length", F.expr("length(ids) div 4")), "token-pieces")
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (packed(pieces, length).groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.reduce("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"),
                    F.col("parts.doc_id").alias("doc_ids")))


def packed_documents(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Where each piece of ``documents`` lies in sequences of 1,024 tokens, with a checksum of its ids.

    ``ranks_path`` is byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR if not given.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = token_pieces(read(spark, tables_dir, "documents"), ranks_path)
    lengths = pieces.select("doc_id", "piece", "start", F.expr("length(ids) div 4").alias("length"), F.crc32("ids").alias("ids_crc32"))
    return packed(saved(lengths, "piece-lengths"))
