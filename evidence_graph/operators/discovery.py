"""Work on the stored graph beyond one hop: refreshing it, naming its nodes in questions, chains of evidence between
them, finding new uses of drugs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evidence_graph.functions.text import lower, squash_spaces
from evidence_graph.operators.dedup import top_n
from evidence_graph.operators.graph import EDGE_KEY
from evidence_graph.session import shared_dir

WORD = r"[\p{L}\p{Nd}]+"


def refreshed_edges(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Stored edges and those of all feed lines, with the citations of both and what changed.

    ``change`` is 'added' for an edge that is not stored, 'unsupported' for one without a feed
    line, 'extended' if feed lines cite an id that the stored edge lacks, else 'unchanged'.
    Citations are made distinct before they are gathered, so an edge on very many lines is
    reduced before the shuffle.
    """
    cited = lambda df, is_stored: df.select(*EDGE_KEY, F.explode_outer("pubmed_ids").alias("id"), F.lit(is_stored).alias("stored"))
    ids = cited(stored, True).unionByName(cited(lines, False)).groupBy(*EDGE_KEY, "id").agg(
        F.max("stored").alias("stored"), F.max(~F.col("stored")).alias("fed"))
    change = (F.when(~F.col("stored"), "added").when(~F.col("fed"), "unsupported").when(F.col("new_ids") > 0, "extended")
              .otherwise("unchanged"))
    return ids.groupBy(*EDGE_KEY).agg(
        F.sort_array(F.collect_list("id")).alias("pubmed_ids"), F.max("stored").alias("stored"), F.max("fed").alias("fed"),
        F.count_if(F.col("id").isNotNull() & ~F.col("stored")).alias("new_ids"),
    ).select(*EDGE_KEY, "pubmed_ids", change.alias("change"))


def _places(text: Column, name: Column) -> Column:
    """Where ``name`` stands in ``text`` (which has a space at both ends) as words of its own."""
    n = F.length(name)
    free = lambda at: ~F.substring(text, at, F.lit(1)).rlike(WORD)
    starts = F.sequence(F.lit(2), F.length(text) - n)
    return F.filter(starts, lambda i: (F.substring(text, i, n) == name) & free(i - 1) & free(i + n))


def question_entities(questions: DataFrame, nodes: DataFrame) -> DataFrame:
    """The nodes whose names stand in a question: question_id, ontology_id, name, node_type.

    Names and questions are compared in lower case with single spaces. A name inside a longer
    name at the same place does not count. A name's longest word must be a word of the
    question, so the two meet in an equi-join on it; a name without letters and digits meets
    questions on its first character.
    """
    text = lower(squash_spaces("name"))
    named = nodes.select("ontology_id", "name", "node_type", text.alias("text")).filter("text <> ''")
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    longest = F.array_max(F.transform(words, lambda w: F.struct(F.length(w).alias("n"), w.alias("word"))))["word"]
    names = named.select("text").distinct().withColumn("word", F.coalesce(longest, F.substring("text", 1, 1)))
    asked = questions.select("question_id", F.concat(F.lit(" "), lower(squash_spaces("question")), F.lit(" ")).alias("q")).filter("q is not null").distinct()
    marks = F.regexp_extract_all("q", F.lit(r"[^\p{L}\p{Nd} ]"), F.lit(0))
    asked = asked.select("question_id", "q", F.explode(F.array_distinct(F.concat(F.regexp_extract_all("q", F.lit(WORD), F.lit(0)), marks))).alias("word"))
    found = (asked.join(names, "word").filter(F.col("q").contains(F.col("text")))
             .select("question_id", "q", "text", F.explode(_places(F.col("q"), F.col("text"))).alias("start"))
             .withColumn("stop", F.col("start") + F.length("text")))
    # A question has few names; their places are compared with each other.
    spans = found.groupBy("question_id", "q").agg(F.collect_list(F.struct("start", "stop", "text")).alias("spans"))
    inside = lambda s: F.exists("spans", lambda o: (o["start"] <= s["start"]) & (o["stop"] >= s["stop"])
                                & (o["stop"] - o["start"] > s["stop"] - s["start"]))
    counted = spans.select("question_id", F.explode(F.filter("spans", lambda s: ~inside(s))).alias("s"))
    return (counted.select("question_id", F.col("s.text").alias("text")).distinct().join(named, "text")
            .select(F.col("question_id").cast("bigint").alias("question_id"), "ontology_id", "name", "node_type").distinct())


_PAIR = ["from_id", "to_id"]


def shortest_paths(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """A shortest path for every pair (from_id, to_id) of different nodes that ``links`` connect.

    ``links`` has every edge in both directions, as distinct (node, next). Of several shortest
    paths, the one whose list of nodes comes first is returned; unconnected pairs have no row.

    All pairs are searched at once, from both ends in turn, so a path of n edges takes n steps
    and each end reaches half as far. A front holds the nodes at one distance, each with its
    first path: a first path's parts are first paths too, so the others can be dropped. New
    nodes need comparing with the last two fronts only, as no edge spans more. A pair leaves
    the search when its fronts meet or one of them has no way on.
    """
    front = [pairs.select(*_PAIR, F.col(end).alias("node"), F.array(end).alias("path")) for end in _PAIR]
    last, found = [front[0].limit(0), front[1].limit(0)], None
    side = 0
    while True:
        path = F.concat("path", F.array("next")) if side == 0 else F.concat(F.array("next"), "path")
        reached = (front[side].join(links, "node").select(*_PAIR, F.col("next").alias("node"), path.alias("path"))
                   .groupBy(*_PAIR, "node").agg(F.min("path").alias("path")))
        for seen in (front[side], last[side]):
            reached = reached.join(seen.select(*_PAIR, "node"), [*_PAIR, "node"], "left_anti")
        last[side], front[side] = front[side], reached.checkpoint()
        there = front[1].withColumnRenamed("path", "rest")
        met = (front[0].join(there, [*_PAIR, "node"])
               .select(*_PAIR, F.concat("path", F.slice("rest", F.lit(2), F.size("rest"))).alias("path"))
               .groupBy(*_PAIR).agg(F.min("path").alias("path")).checkpoint())
        found = met if found is None else found.unionByName(met)
        alive = front[side].select(*_PAIR).distinct().join(met, _PAIR, "left_anti").checkpoint()
        if alive.isEmpty():
            return found
        front = [f.join(alive, _PAIR, "left_semi") for f in front]
        side = 1 - side


def evidence_paths(entities: DataFrame, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """The shortest chain of relations between every two nodes that a question names.

    ``entities`` has question_id and ontology_id. Returns question_id, from_id and to_id (the
    lesser id first), hops, path and evidence: for each step of the path, the distinct citations
    of all edges between its two nodes. Edges are followed in either direction; those with an end
    that is not a node are left out. Where no path exists, hops, path and evidence are null.
    """
    shared_dir(nodes.sparkSession)
    keys = nodes.select("ontology_id").distinct()
    whole = (edges.join(keys.withColumnRenamed("ontology_id", "src"), "src", "left_semi")
             .join(keys.withColumnRenamed("ontology_id", "dst"), "dst", "left_semi"))
    links = whole.select(F.inline(F.array(F.struct(F.col("src").alias("node"), F.col("dst").alias("next")),
                                          F.struct(F.col("dst").alias("node"), F.col("src").alias("next"))))).distinct().checkpoint()
    named = entities.select("question_id", "ontology_id").distinct().checkpoint()
    asked = (named.withColumnRenamed("ontology_id", "from_id").join(named.withColumnRenamed("ontology_id", "to_id"), "question_id")
             .filter("from_id < to_id"))
    found = shortest_paths(asked.select(*_PAIR).distinct().checkpoint(), links)

    steps = found.select(*_PAIR, F.posexplode(F.transform(F.slice("path", F.lit(2), F.size("path")), lambda b, i: F.struct(
        F.least(b, F.get("path", i)).alias("a"), F.greatest(b, F.get("path", i)).alias("b")))).alias("step", "link"))
    steps = steps.select(*_PAIR, "step", "link.a", "link.b")
    cited = (whole.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), "pubmed_ids")
             .join(steps.select("a", "b").distinct(), ["a", "b"], "left_semi")
             .select("a", "b", F.explode("pubmed_ids").alias("id")).filter("id is not null").distinct()
             .groupBy("a", "b").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    evidence = (steps.join(cited, ["a", "b"], "left")
                .groupBy(*_PAIR).agg(F.sort_array(F.collect_list(F.struct(
                    "step", F.coalesce("ids", F.array().cast("array<string>")).alias("ids")))).alias("steps"))
                .select(*_PAIR, F.col("steps.ids").alias("evidence")))
    return (asked.join(found.join(evidence, _PAIR), _PAIR, "left")
            .select(F.col("question_id").cast("bigint").alias("question_id"), *_PAIR, (F.size("path") - 1).alias("hops"), "path", "evidence")
            .withColumn("hops", F.when(F.col("path").isNotNull(), F.col("hops"))))


def repurposing_candidates(nodes: DataFrame, edges: DataFrame, best: int = 10) -> DataFrame:
    """Per disease, the chemicals not linked to it that act most like its treatments.

    An effect is a phenotype that a chemical increases or decreases. A disease's profile holds
    the effects of all chemicals that treat it; ``score`` is the Jaccard similarity of profile
    and chemical, ``shared`` the number of common effects. Pairs are counted map-side before
    they are shuffled.
    """
    keys = lambda kind, c: nodes.filter(F.col("node_type") == kind).select(F.col("ontology_id").alias(c)).distinct()
    acts = edges.join(keys("Chemical", "src"), "src", "left_semi")
    on_disease = acts.join(keys("Disease", "dst"), "dst", "left_semi").select(F.col("src").alias("chemical_id"), F.col("dst").alias("disease_id"), "predicate")
    effects = (acts.filter(F.col("predicate").isin("INCREASES", "DECREASES")).join(keys("Phenotype", "dst"), "dst", "left_semi")
               .select(F.col("src").alias("chemical_id"), "predicate", F.col("dst").alias("phenotype")).distinct())
    treated = on_disease.filter(F.col("predicate") == "TREATS").select("chemical_id", "disease_id").distinct()
    profile = treated.join(effects, "chemical_id").select("disease_id", "predicate", "phenotype").distinct()
    size = lambda df, key, c: df.groupBy(key).agg(F.count(F.lit(1)).alias(c))
    shared = (profile.join(effects, ["predicate", "phenotype"]).groupBy("disease_id", "chemical_id")
              .agg(F.count(F.lit(1)).cast("bigint").alias("shared"))
              .join(on_disease.select("disease_id", "chemical_id").distinct(), ["disease_id", "chemical_id"], "left_anti"))
    scored = (shared.join(size(profile, "disease_id", "of_disease"), "disease_id").join(size(effects, "chemical_id", "of_chemical"), "chemical_id")
              .withColumn("score", F.col("shared") / (F.col("of_disease") + F.col("of_chemical") - F.col("shared"))))
    order = [F.col("score").desc(), F.col("shared").desc(), "chemical_id"]
    return top_n(scored, ["disease_id"], order, best).select("disease_id", F.col("rank").cast("int").alias("rank"), "chemical_id", "shared", "score")
