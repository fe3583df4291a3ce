"""Group the words of a corpus with their spelling variants: words one edit apart.

Words become rows of code-point matrices, padded to one length, once from the front and once from
the back. Blocks of rows are compared with each other: for every pair of words, the length of the
common prefix and that of the common suffix. If both together reach the longer word's length less
one, a single inserted, deleted or replaced code point separates the two words.

Only words that can be one edit apart share a block. A word is cut into three parts, and one edit
leaves two of them as they are, so words meet by each two of their parts. A group of words with the
same two parts that is too large for one task is split, and its blocks meet pair by pair.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evidence_graph.llm.common import saved, small_side

LETTERS = "[A-Za-zÀ-ÿ]+"
PARTS = 3
# Rows of a block, characters that a task compares at once, and the largest group that stays whole.
BLOCK, CHARACTERS, GROUP = 32, 1_000_000, 4096
NEAR = "word string, n_near long, form_n long, form string"


def word_counts(docs: DataFrame, pattern: str = LETTERS, held: int = 200_000) -> DataFrame:
    """Every word of the texts with its number of occurrences (word, n). A-Z are read as lower case."""
    find = re.compile(pattern)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for frame in frames:
            for text in frame["text"]:
                if text:
                    counts.update(find.findall(text.encode().lower().decode()))
                if len(counts) > held:
                    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                    counts = Counter()
        if counts:
            yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    return docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _parts(length: int) -> list[int]:
    return [length * i // PARTS for i in range(PARTS + 1)]


def _meeting_points(words: DataFrame) -> DataFrame:
    """Each word once for every part that an edit may lie in, as the longer word of a pair and as the shorter.

    ``m`` is the longer word's length, ``part`` the part with the edit, ``key`` the text around it.
    """
    size = F.length("word")
    rows = []
    for longer in (0, 1):
        m = size + longer
        for part in range(PARTS):
            before, after = F.floor(m * part / PARTS).cast("int"), m - F.floor(m * (part + 1) / PARTS).cast("int")
            key = F.xxhash64(F.substring("word", F.lit(1), before), F.when(after > 0, F.substring("word", -after, after)), m, F.lit(part))
            rows.append(F.struct(m.alias("m"), F.lit(part).alias("part"), key.alias("key")))
    return words.select("word", "n", F.inline(F.array(*rows)))


def _common(left: np.ndarray, right: np.ndarray, possible: np.ndarray) -> np.ndarray:
    """Equal leading code points of every row of each left block with every row of its right block."""
    length = np.zeros(possible.shape, np.int32)
    for c in range(left.shape[2]):
        possible = possible & (left[:, :, None, c] == right[:, None, :, c])
        if not possible.any():
            break
        length += possible
    return length


def near_pairs(words: np.ndarray, group: np.ndarray, part: np.ndarray, side: np.ndarray, m: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one group whose words, the longer one of m code points, are one edit apart.

    Rows are sorted by group. Each pair comes in both directions, and only in the part that holds its
    edit. Rows of a group that are on one side (other than -1) are compared elsewhere.
    """
    n, blocks = len(words), -(-len(words) // BLOCK)
    codes = np.zeros((blocks * BLOCK, m), np.uint32)
    codes[:n] = words.astype(f"U{m}").view(np.uint32).reshape(n, m)
    size = (codes > 0).sum(axis=1)
    back = size[:, None] - 1 - np.arange(m)
    reverse = np.where(back >= 0, np.take_along_axis(codes, np.maximum(back, 0), axis=1), 0)

    def blocked(values: np.ndarray, fill: int = 0) -> np.ndarray:
        return np.concatenate([values, np.full(blocks * BLOCK - len(values), fill, values.dtype)]).reshape(blocks, BLOCK)

    codes, reverse, size = codes.reshape(blocks, BLOCK, m), reverse.reshape(blocks, BLOCK, m), size.reshape(blocks, BLOCK)
    group, side, part = blocked(group, -1), blocked(side, -1), blocked(part)
    edges = np.array(_parts(m))
    found_a, found_b = [], []
    step = max(1, (1 << 20) // BLOCK ** 2)
    for ahead in range(blocks):
        # Groups are in order, so blocks further apart share one only if it fills all between them.
        firsts = np.arange(blocks - ahead)
        firsts = firsts[(group[firsts, -1] == group[firsts + ahead, 0]) & (group[firsts + ahead, 0] >= 0)] if ahead else firsts
        if not len(firsts):
            break
        for at in range(0, len(firsts), step):
            a = firsts[at:at + step]
            b = a + ahead
            possible = (group[a][:, :, None] == group[b][:, None, :]) & (group[a] >= 0)[:, :, None]
            possible &= (side[a][:, :, None] != side[b][:, None, :]) | (side[a] < 0)[:, :, None]
            possible &= np.maximum(size[a][:, :, None], size[b][:, None, :]) == m
            if not ahead:
                possible &= np.triu(np.ones((BLOCK, BLOCK), bool), 1)
            prefix = _common(codes[a], codes[b], possible)
            possible &= (prefix >= edges[part[a]][:, :, None]) & (prefix < edges[part[a] + 1][:, :, None])
            possible &= prefix + _common(reverse[a], reverse[b], possible) >= m - 1
            k, i, j = np.nonzero(possible)
            found_a.append(a[k] * BLOCK + i)
            found_b.append(b[k] * BLOCK + j)
    a, b = np.concatenate(found_a), np.concatenate(found_b)
    return np.concatenate([a, b]), np.concatenate([b, a])


def _near_in_task(rows: pd.DataFrame) -> pd.DataFrame:
    """For each word with near words here, their number and the most frequent one."""
    out = []
    for m, same in rows.groupby("m"):
        same = same[same.duplicated(["part", "key", "i", "j"], keep=False)].sort_values(["part", "key", "i", "j"])
        if same.empty:
            continue
        group = same.groupby(["part", "key", "i", "j"], sort=False).ngroup().to_numpy()
        words, n = same["word"].to_numpy(object), same["n"].to_numpy()
        side = np.where(same["i"] == same["j"], -1, same["side"])
        a, b = near_pairs(words, group, same["part"].to_numpy(), side, int(m))
        pairs = pd.DataFrame({"word": words[a], "form_n": n[b], "form": words[b]})
        pairs = pairs.sort_values(["form_n", "form"], ascending=[False, True]).groupby("word", sort=False)
        best = pairs.first()
        best["n_near"] = pairs.size()
        out.append(best.reset_index())
    columns = ["word", "n_near", "form_n", "form"]
    return pd.concat(out)[columns] if out else pd.DataFrame(columns=columns)


def near_words(words: DataFrame, group: int = GROUP, characters: int = CHARACTERS) -> DataFrame:
    """For each word (word, n) that has any: how many words are one edit away, and the most frequent of them.

    ``words`` must be stored and hold each word once. Of equally frequent ones, the first by code point.
    """
    met = _meeting_points(words)
    keys = ["m", "part", "key"]
    large = met.groupBy(*keys).agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") > group)
    blocks = F.coalesce(F.ceil(F.col("size") / group), F.lit(1)).cast("int")
    dealt = (met.join(small_side(large, "large-word-groups"), keys, "left").withColumn("blocks", blocks)
             .withColumn("side", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("i", F.least("side", "other")).withColumn("j", F.greatest("side", "other")))
    total = words.agg(F.sum(2 * PARTS * F.length("word"))).head()[0] or 0
    task = F.pmod(F.xxhash64(*keys, "i", "j"), F.lit(total // characters + 1))
    found = (dealt.select("word", "n", *keys, "side", "i", "j", task.alias("task"))
             .groupBy("task").applyInPandas(_near_in_task, NEAR))
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", (-F.col("best.order")).alias("form_n"), "best.form"))


def spelling_variants(docs: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """The words of the texts, each with the more frequent word it is likely a variant of.

    Covers words of at least ``least_length`` code points and ``least_count`` occurrences. A word's
    form is the most frequent word one edit away, if that occurs at least ``ratio`` (over 1) times as
    often; its root is where forms lead in the end, or the word itself. Returns word, form, root, n,
    n_near (how many words are one edit away) and form_n. Null and empty texts have no words.
    """
    words = saved(word_counts(docs).filter((F.col("n") >= least_count) & (F.length("word") >= least_length)), "word-counts")
    near = near_words(words)
    real = F.col("form_n") >= ratio * F.col("n")
    linked = saved(words.join(near, "word", "left").select(
        "word", F.when(real, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(real, F.col("form_n")).alias("form_n")), "word-forms")

    # Counts grow by the ratio with every step, so chains are short; each round doubles how far a root reaches.
    links = linked.filter("form is not null").select("word", F.col("form").alias("root"))
    steps = math.log((linked.agg(F.max("n")).head()[0] or 1), ratio)
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = saved(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return linked.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
