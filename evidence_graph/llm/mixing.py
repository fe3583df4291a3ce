"""Mix sources to target weights, in equal blocks of words.

Word targets per source come from weights, with a limit on repetition. The mix is then dealt
out in blocks by the Sainte-Laguë method: the next block goes to the party with the highest
quotient votes / (2 * blocks so far + 1). That is the same as giving every party votes /
divisor blocks, rounded, for the one divisor at which the blocks add up, so no list of
quotients is needed. The parties are the sources. A source's blocks are spread over its shards,
random parts of it, in proportion to their size; a large source has many, so no task holds a whole
source. Inside a shard, blocks are picked by a seeded permutation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evidence_graph.llm.common import read, saved, small_side, text_of, words

WEIGHTS = (5, 2, 1)
_PRIME = 2_147_483_647
# Shards that one task adds up.
_GROUP = 10_000


def source_targets(sizes: DataFrame, share: float = 1.5, repeats: int = 2, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Words that each source should give, from (source, size) rows.

    Sources in code point order, null last, weigh ``weights`` in turn and share ``share``
    times all words. A target stops at ``repeats`` times the source's size; the excess is
    shared by weight among the others, until none is above its limit. Works on one row per
    source.
    """
    s = sizes.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    s = s.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), (place - 1) % len(weights)))
    s = s.withColumn("limit", F.col("source_size") * float(repeats))
    # In order of limit / weight, the full sources come first. If exactly those before a source
    # are full, the rest goes to it and the later ones; the true level is the highest of these.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    later = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = share * F.sum("source_size").over(everything)
    s = s.withColumn("level", (total - before) / later)
    s = s.withColumn("level", F.max("level").over(everything))
    return s.select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))


def block_divisor(targets: DataFrame, block_words: int) -> DataFrame:
    """Add ``divisor``: the Sainte-Laguë divisor that deals out total target / block_words blocks.

    Found by bisection over one array with one number per source. Parties that tie for the
    last block get none.
    """
    one = targets.agg(F.collect_list("target").alias("votes"), F.sum("target").alias("total"))
    seats = lambda d: F.aggregate("votes", F.lit(0.0), lambda n, v: n + F.floor(v / d + 0.5).cast("double"))
    house = F.round(F.col("total") / block_words)
    start = F.struct(F.lit(block_words / 4.0).alias("low"), F.lit(block_words * 4.0).alias("high"))

    def halve(state, _):
        mid = (state["low"] + state["high"]) / 2
        enough = seats(mid) <= house
        return F.struct(F.when(enough, state["low"]).otherwise(mid).alias("low"),
                        F.when(enough, mid).otherwise(state["high"]).alias("high"))

    found = F.aggregate(F.sequence(F.lit(1), F.lit(48)), start, halve, lambda s: s["high"])
    return targets.withColumn("divisor", one.select(found).scalar())


def shard_quotas(shards: DataFrame) -> DataFrame:
    """Spread each source's ``seats`` over its shards, so that the shares add up to it exactly.

    Takes rows of (key, shard, shard_size, source_size, seats) and returns (key, shard, shard_size,
    quota). With the shards in a row, each gets the seats that are rounded in between its two ends.
    """
    shards = shards.withColumn("group", F.floor(F.col("shard") / _GROUP))
    groups = shards.groupBy("key", "group").agg(F.sum("shard_size").alias("size"))
    earlier = Window.partitionBy("key").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("key", "group", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    stop = F.col("before") + F.sum("shard_size").over(Window.partitionBy("key", "group").orderBy("shard"))
    seats_at = lambda word: F.floor(F.col("seats") * (word / F.greatest("source_size", F.lit(1))) + 0.5)
    return shards.join(groups, ["key", "group"]).withColumn("stop", stop).select(
        "key", "shard", "shard_size", (seats_at(F.col("stop")) - seats_at(F.col("stop") - F.col("shard_size"))).alias("quota"))


def mix(sizes: DataFrame, share: float = 1.5, repeats: int = 2, weights: tuple[int, ...] = WEIGHTS,
        block_words: int = 64, shard_words: int = 32_768, seed: int = 7) -> DataFrame:
    """Words that the mix takes from each document, from (doc_id, source, size) rows.

    Returns doc_id, source, size, source_size, target and taken, a row for each input row. A
    document is taken at most ``repeats`` times over. The same rows and seed give the same
    mix. Documents without words give none; a null source is a source of its own.
    """
    plan = block_divisor(source_targets(sizes, share, repeats, weights), block_words)
    plan = plan.withColumn("seats", F.floor(F.col("target") / F.col("divisor") + 0.5))
    plan = small_side(plan.withColumnRenamed("source", "of"), "mix-plan")
    d = sizes.join(plan, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    shards = F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words))
    d = d.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), shards))
    d = d.withColumn("key", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")))
    quotas = shard_quotas(d.groupBy("key", "shard", "source_size", "seats").agg(F.sum("size").alias("shard_size")))
    d = d.join(small_side(quotas, "mix-quotas"), ["key", "shard"])
    # A shard's words lie in a seeded order; blocks are cut from that line.
    line = Window.partitionBy("key", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id", "size")
    d = d.withColumn("stop", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    d = d.withColumn("blocks", F.greatest(F.lit(1), F.round(F.col("shard_size") / F.col("divisor"))).cast("long"))
    d = d.withColumn("quota", F.least(repeats * F.col("blocks"), F.col("quota")))
    d = d.withColumn("whole", F.floor(F.col("quota") / F.col("blocks"))).withColumn("part", F.col("quota") % F.col("blocks"))
    # The document covers the words [start, stop) of the line, and these blocks.
    d = d.withColumn("start", F.col("stop") - F.col("size"))
    block_at = lambda word: F.floor(word * F.col("blocks") / F.col("shard_size")).cast("long")
    covered = F.sequence(F.greatest(F.lit(0), block_at(F.col("start")) - 1),
                         F.least(F.col("blocks") - 1, block_at(F.col("stop")) + 1))
    edge = lambda b: F.expr("0L") + F.floor(b * F.col("shard_size") / F.col("blocks")).cast("long")
    rank = lambda b: F.pmod(b * (F.lit(_PRIME) % F.col("blocks")) + F.pmod(
        F.xxhash64(F.lit(seed), "source", "shard"), F.col("blocks")), F.col("blocks"))
    picked = F.aggregate(covered, F.lit(0).cast("long"), lambda n, b: n + F.when(
        rank(b) < F.col("part"),
        F.greatest(F.lit(0).cast("long"), F.least(F.col("stop"), edge(b + 1)) - F.greatest(F.col("start"), edge(b))))
        .otherwise(0))
    taken = F.when(F.col("size") == 0, F.lit(0)).otherwise(F.col("whole") * F.col("size") + picked)
    return d.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def word_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size) of every document; a null text has no words."""
    return docs.select("doc_id", "source", F.size(words(text_of("text"))).cast("long").alias("size"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents that the mix uses, with all their columns and ``taken_words``.

    Rows that share a doc_id are given the largest number that any of them got. A
    ``taken_words`` of an earlier mix is replaced.
    """
    taken = mix(saved(word_sizes(docs), "mix-sizes"), **options).groupBy("doc_id").agg(F.max("taken").alias("taken_words"))
    taken = small_side(taken.filter("taken_words > 0").withColumnRenamed("doc_id", "_taken_id"), "mix-taken")
    docs = docs.drop("taken_words")
    return docs.join(taken, docs["doc_id"].eqNullSafe(taken["_taken_id"])).drop(taken["_taken_id"])


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix takes from each row of ``documents``."""
    return mix(saved(word_sizes(read(spark, tables_dir, "documents")), "mix-sizes"))
