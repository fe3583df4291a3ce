"""Graph analytics and integrity checks over node and edge tables.

Degree-like measures are grouped aggregations (partial counts combine map-side, so a hub
node does not overload one task); per-group top-k uses a window limit that Spark applies
before the shuffle; distinct citation counts explode evidence and count distinct per group.
Connected components and the two-hop pair query are the only iterative or pairwise jobs,
and both avoid emitting all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evidence_graph.session import shared_dir
from evidence_graph.functions.text import norm
from evidence_graph.operators.dedup import top_n
from evidence_graph.operators.graph import EDGE_KEY, endpoints


def dangling_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges whose src or dst has no node, with which end is missing."""
    keys = nodes.select(F.col("ontology_id").alias("_k"), F.lit(True).alias("_present"))
    s = keys.withColumnRenamed("_k", "src").withColumnRenamed("_present", "_src_ok")
    d = keys.withColumnRenamed("_k", "dst").withColumnRenamed("_present", "_dst_ok")
    j = edges.join(s, "src", "left").join(d, "dst", "left")
    missing = (
        F.when(F.col("_src_ok").isNull() & F.col("_dst_ok").isNull(), F.lit("both"))
        .when(F.col("_src_ok").isNull(), F.lit("src"))
        .when(F.col("_dst_ok").isNull(), F.lit("dst"))
    )
    return j.select(*EDGE_KEY, missing.alias("missing")).filter("missing is not null")


def evidence_free_edges(edges: DataFrame) -> DataFrame:
    """Per source: edges, those with no citation, and their share."""
    return edges.groupBy("source").agg(
        F.count(F.lit(1)).cast("bigint").alias("edges"),
        F.count_if(F.size("pubmed_ids") == 0).cast("bigint").alias("without_evidence"),
    ).withColumn("share", (F.col("without_evidence") / F.col("edges")).cast("double"))


def stale_stored_edges(stored_edges: DataFrame, built_edges: DataFrame) -> DataFrame:
    """Stored edges the current feeds no longer produce, with their citation count."""
    return stored_edges.join(built_edges.select(*EDGE_KEY), EDGE_KEY, "left_anti").select(
        *EDGE_KEY, F.size("pubmed_ids").cast("int").alias("cited"))


def id_name_conflicts(triplets: DataFrame) -> DataFrame:
    """Node keys spelled with two or more distinct names by the feeds."""
    names = endpoints(triplets).select("ontology_id", "name").distinct()
    return (
        names.groupBy("ontology_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_names"), F.sort_array(F.collect_list("name")).alias("names"))
        .filter("n_names >= 2")
    )


def node_name_drift(stored_nodes: DataFrame, built_nodes: DataFrame) -> DataFrame:
    """Stored nodes whose name or type differs from what the feeds give them first."""
    b = built_nodes.select("ontology_id", F.col("name").alias("feed_name"), F.col("node_type").alias("feed_type"))
    return (
        stored_nodes.select("ontology_id", F.col("name").alias("stored_name"), F.col("node_type").alias("stored_type"))
        .join(b, "ontology_id")
        .filter(~F.col("stored_name").eqNullSafe(F.col("feed_name")) | ~F.col("stored_type").eqNullSafe(F.col("feed_type")))
    )


def split_phenotype_nodes(nodes: DataFrame) -> DataFrame:
    """Phenotypes stored under their name and again under an id, paired by normalised name."""
    pheno = nodes.filter(F.col("node_type") == "Phenotype").withColumn("_n", norm("name"))
    by_name = pheno.filter(F.col("ontology_id") == F.col("name")).select("_n", F.col("ontology_id").alias("name_key"))
    by_id = pheno.filter(F.col("ontology_id") != F.col("name")).select("_n", F.col("ontology_id").alias("id_key"))
    return by_name.join(by_id, "_n").select("name_key", "id_key")


def node_degree(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Out- and in-degree of every node; endpoints that are not nodes get no row."""
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("src").alias("ontology_id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("dst").alias("ontology_id"), F.lit(0).alias("o"), F.lit(1).alias("i")),
    )))
    deg = ends.groupBy("ontology_id").agg(F.sum("o").alias("out_degree"), F.sum("i").alias("in_degree"))
    return nodes.select("ontology_id", "node_type").join(deg, "ontology_id", "left").select(
        "ontology_id", "node_type",
        F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
        F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
    )


def top_hub_nodes(nodes: DataFrame, degrees: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` highest-degree nodes per type, ties by key."""
    d = degrees.select("ontology_id", "node_type", (F.col("out_degree") + F.col("in_degree")).alias("degree"))
    ranked = top_n(d, ["node_type"], [F.col("degree").desc(), F.col("ontology_id")], n)
    return ranked.join(nodes.select("ontology_id", "name"), "ontology_id").select(
        "node_type", F.col("rank").cast("int"), "ontology_id", "name", F.col("degree").cast("bigint"))


def approx_degree_quantiles(degrees: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of total degree per node type (rank error 1/accuracy)."""
    q = F.percentile_approx(F.col("out_degree") + F.col("in_degree"), [0.5, 0.9, 0.99], accuracy)
    return degrees.groupBy("node_type").agg(q.alias("_q")).select(
        "node_type", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def _typed_dst(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    types = nodes.select(F.col("ontology_id").alias("dst"), F.col("node_type").alias("dst_type"))
    return edges.join(types, "dst", "left")


def chemical_profile(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Per chemical node: edges out, distinct diseases and phenotypes reached, distinct citations."""
    chems = nodes.filter(F.col("node_type") == "Chemical").select("ontology_id", "name")
    out = _typed_dst(nodes, edges.join(chems.select(F.col("ontology_id").alias("src")), "src", "left_semi"))
    reach = out.groupBy("src").agg(
        F.count(F.lit(1)).alias("edges"),
        F.countDistinct(F.when(F.col("dst_type") == "Disease", F.col("dst"))).alias("diseases"),
        F.countDistinct(F.when(F.col("dst_type") == "Phenotype", F.col("dst"))).alias("phenotypes"),
    )
    cites = out.select("src", F.explode("pubmed_ids").alias("pmid")).groupBy("src").agg(
        F.countDistinct("pmid").alias("citations"))
    return (
        chems.join(reach.withColumnRenamed("src", "ontology_id"), "ontology_id", "left")
        .join(cites.withColumnRenamed("src", "ontology_id"), "ontology_id", "left")
        .select("ontology_id", "name",
                *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("edges", "diseases", "phenotypes", "citations")])
    )


def top_chemicals_per_disease(nodes: DataFrame, edges: DataFrame, n: int = 5) -> DataFrame:
    """Per disease node: the ``n`` sources with the most distinct citations into it."""
    diseases = nodes.filter(F.col("node_type") == "Disease").select(F.col("ontology_id").alias("dst"))
    into = edges.join(diseases, "dst", "left_semi")
    pairs = into.select("dst", "src", F.explode_outer("pubmed_ids").alias("pmid")).groupBy("dst", "src").agg(
        F.countDistinct("pmid").alias("citations"))
    ranked = top_n(pairs, ["dst"], [F.col("citations").desc(), F.col("src")], n)
    return ranked.select(F.col("dst").alias("disease_id"), F.col("rank").cast("int"), F.col("src").alias("chemical_id"),
                         F.col("citations").cast("bigint"))


def conflicting_relations(edges: DataFrame) -> DataFrame:
    """(src, dst) pairs with both a TREATS and a CAUSES edge, and each side's distinct citations."""
    tc = edges.filter(F.col("predicate").isin("TREATS", "CAUSES"))
    flags = tc.groupBy("src", "dst").agg(
        F.max((F.col("predicate") == "TREATS").cast("int")).alias("_t"),
        F.max((F.col("predicate") == "CAUSES").cast("int")).alias("_c"),
    ).filter("_t = 1 and _c = 1").select("src", "dst")
    ids = tc.join(flags, ["src", "dst"], "left_semi").select("src", "dst", "predicate", F.explode("pubmed_ids").alias("pmid"))
    counts = ids.groupBy("src", "dst").agg(
        F.countDistinct(F.when(F.col("predicate") == "TREATS", F.col("pmid"))).alias("treats_citations"),
        F.countDistinct(F.when(F.col("predicate") == "CAUSES", F.col("pmid"))).alias("causes_citations"),
    )
    return flags.join(counts, ["src", "dst"], "left").select(
        "src", "dst",
        F.coalesce("treats_citations", F.lit(0)).cast("bigint").alias("treats_citations"),
        F.coalesce("causes_citations", F.lit(0)).cast("bigint").alias("causes_citations"),
    )


def cross_source_agreement(edges: DataFrame) -> DataFrame:
    """(src, dst) pairs with edges from two or more sources, and their sorted predicates."""
    return (
        edges.groupBy("src", "dst")
        .agg(F.countDistinct("source").cast("bigint").alias("sources"),
             F.sort_array(F.collect_set("predicate")).alias("predicates"))
        .filter("sources >= 2")
    )


# Most blocks of chemicals in the search for shared diseases: each chemical is copied once per block.
_BLOCKS = 24
# Common diseases that one step of that search lists at a time.
_LISTED = 4_000_000


def _common_members(left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray,
                    least: int, later_only: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sets i on the left and j on the right that share at least ``least`` members, and how many.

    They come in pieces, so that memory does not grow with their number. All sets of a side stand one after the other in one array. With ``later_only`` j > i.
    """
    order = np.argsort(right, kind="stable")
    members, holders = right[order], np.repeat(np.arange(len(right_sizes)), right_sizes)[order]
    first = np.searchsorted(members, left, "left")
    found = np.searchsorted(members, left, "right") - first
    owners = np.repeat(np.arange(len(left_sizes)), left_sizes)
    ends = np.cumsum(left_sizes)
    listed = np.concatenate([[0], np.cumsum(found)])
    at = 0
    while at < len(left_sizes):
        low = ends[at] - left_sizes[at]
        # As many whole sets as stay below the limit, but at least one.
        to = max(at + 1, int(np.searchsorted(listed[ends], listed[low] + _LISTED, "right")))
        high = ends[to - 1]
        n = found[low:high]
        place = np.repeat(first[low:high] - (listed[low:high] - listed[low]), n) + np.arange(listed[high] - listed[low])
        i, j = np.repeat(owners[low:high], n), holders[place]
        if later_only:
            i, j = i[j > i], j[j > i]
        pair, shared = np.unique(i * len(right_sizes) + j, return_counts=True)
        pair, shared = pair[shared >= least], shared[shared >= least]
        yield pair // len(right_sizes), pair % len(right_sizes), shared
        at = to


def shared_outcome_chemical_pairs(nodes: DataFrame, edges: DataFrame, threshold: int = 3, block: int = 500_000) -> DataFrame:
    """Pairs of sources linked to at least ``threshold`` common disease nodes.

    A common disease links thousands of sources, so joining sources on diseases would shuffle
    many times more pairs than the result has. Instead, each source becomes one row with the
    numbers of its diseases, sources fall into random blocks of about ``block`` links, and every
    two blocks meet in one task, which counts the common diseases of their pairs. There are at most
    24 blocks, so what is shuffled grows no faster than the links; beyond that, blocks grow.
    """
    shared_dir(edges.sparkSession)
    diseases = (nodes.filter(F.col("node_type") == "Disease").select(F.col("ontology_id").alias("dst")).distinct()
                .withColumn("e", F.monotonically_increasing_id()).checkpoint())
    sets = (edges.filter("src is not null").select("src", "dst").join(diseases, "dst")
            .groupBy(F.col("src").alias("a")).agg(F.collect_set("e").alias("e")).checkpoint())
    blocks = min((sets.agg(F.sum(F.size("e"))).first()[0] or 0) // block + 1, _BLOCKS)
    own = F.pmod(F.xxhash64("a"), F.lit(blocks)).cast("int")
    parts = sets.select("a", "e", own.alias("own"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")).select(
        F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "a", "e")

    def pairs(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = pd.concat(list(rows))
        one_block = part["i"].iloc[0] == part["j"].iloc[0]
        left = part[part["own"] == part["i"]]
        right = left if one_block else part[part["own"] == part["j"]]
        if not len(left) or not len(right):
            return
        sides = [(np.concatenate(side["e"].to_list()), side["e"].map(len).to_numpy()) for side in (left, right)]
        for x, y, shared in _common_members(*sides[0], *sides[1], max(threshold, 1), one_block):
            a, b = left["a"].to_numpy(object)[x], right["a"].to_numpy(object)[y]
            ordered = (a < b).astype(bool)
            yield pd.DataFrame({"chem_a": np.where(ordered, a, b), "chem_b": np.where(ordered, b, a), "shared": shared})

    return parts.repartition(blocks * (blocks + 1) // 2, "i", "j").groupBy("i", "j").applyInPandas(
        pairs, "chem_a string, chem_b string, shared bigint")


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``m``, the least ``v`` among the edges of the same ``u``.

    Late in the component search one node can hold most edges. Nodes with more than their
    share of edges are few by definition (at most ``_HUBS``), so their least neighbours are
    broadcast; all others join by shuffle.
    """
    least = edges.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("_n")).checkpoint()
    share = (least.agg(F.sum("_n")).head()[0] or 0) // _HUBS + 1_000
    hubs = least.filter(F.col("_n") > share).select(F.col("u"), F.col("m").alias("_hub"))
    known = edges.join(F.broadcast(hubs), "u", "left")
    rest = known.filter(F.col("_hub").isNull()).drop("_hub").join(least.filter(F.col("_n") <= share).drop("_n"), "u")
    return known.filter(F.col("_hub").isNotNull()).withColumnRenamed("_hub", "m").unionByName(rest)


_HUBS = 100_000


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, component) for every end of the (u, v) edges, taken as undirected.

    A component is named by its least node. Alternating large-star / small-star rounds
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) until the edges
    stop changing. Each round's edges are checkpointed to the shared folder.
    """
    shared_dir(edges.sparkSession)
    e = (edges.filter(F.col("u") != F.col("v"))
         .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint())

    def print_of(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).head())

    before, now = None, print_of(e)
    while now != before:
        # Large star: every neighbour larger than u links to the least of u's closed neighbourhood.
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_least_neighbour(both).filter(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct().checkpoint())
        # Small star: u and its smaller neighbours link to the least of them.
        small = _least_neighbour(large)
        e = (small.select("u", F.col("m").alias("v"))
             .unionByName(small.filter(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v")))
             .distinct().checkpoint())
        before, now = now, print_of(e)
    labels = e.groupBy("u").agg(F.min("v").alias("component"))
    roots = e.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return labels.withColumnRenamed("u", "node").unionByName(roots)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the least key of its connected component (edges undirected).

    Edges with an endpoint that is not a node are ignored; a node without edges is a component
    of its own.
    """
    keys = nodes.select(F.col("ontology_id").alias("k"))
    e = (edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))
         .join(keys.withColumnRenamed("k", "u"), "u", "left_semi")
         .join(keys.withColumnRenamed("k", "v"), "v", "left_semi"))
    labels = component_labels(e).withColumnRenamed("node", "ontology_id")
    return nodes.select("ontology_id").join(labels, "ontology_id", "left").select(
        "ontology_id", F.coalesce("component", "ontology_id").alias("component"))


def stored_edge_evidence_gaps(stored_edges: DataFrame, candidate_edges: DataFrame) -> DataFrame:
    """Stored edges whose current feed lines cite ids the stored edge does not carry.

    An insert-only merge keeps a stored edge's evidence as first written; later lines for the
    same edge key bring citations that never reach the graph. ``candidate_edges`` holds every
    current feed line as an edge row (src, dst, predicate, source, pubmed_ids), before any
    keep-first step. Per stored edge key: stored_citations and feed_citations are distinct
    id counts, missing_citations the feed ids absent from the stored edge. Only edges missing
    at least one id are returned. Ids are exploded and deduplicated per (edge, id) before any
    grouping, so a hub edge repeated on many lines is reduced map-side.
    """
    key = list(EDGE_KEY)
    stored_ids = (stored_edges.select(*key, F.explode("pubmed_ids").alias("pmid")).distinct()
                  .withColumn("_stored", F.lit(True)))
    feed_ids = (candidate_edges.join(stored_edges.select(*key), key, "left_semi")
                .select(*key, F.explode("pubmed_ids").alias("pmid")).distinct()
                .withColumn("_in_feed", F.lit(True)))
    both = feed_ids.join(stored_ids, key + ["pmid"], "full_outer")
    counts = both.groupBy(*key).agg(
        F.count_if(F.col("_stored").isNotNull()).cast("bigint").alias("stored_citations"),
        F.count_if(F.col("_in_feed").isNotNull()).cast("bigint").alias("feed_citations"),
        F.count_if(F.col("_in_feed").isNotNull() & F.col("_stored").isNull()).cast("bigint").alias("missing_citations"),
    )
    return counts.filter("missing_citations > 0")
