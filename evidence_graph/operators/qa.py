"""Question answering over the graph, as batch jobs over whole question tables.

A language model turns each question into a *match pattern* — a JSON object with optional
``head_contains``, ``tail_contains``, ``predicate`` and ``max_rows`` — which is only ever
data: it is parsed, validated and answered by one-hop retrieval, never executed.

* :func:`extract_patterns` cleans each question's latest completion into a pattern.
* :func:`retrieve_evidence` answers a whole pattern table in one job. Questions sharing a
  pattern are answered once; name terms are matched to nodes with an n-gram equi-join (no
  nested-loop or cross join), and each pattern's first ``max_rows`` matches are cut with a
  window limit that Spark applies on both sides of the shuffle.
* :func:`answer_questions` has a caller-supplied model phrase an answer from the question
  and at most the first 20 results. Model outputs are written to a store keyed by
  ``question_id`` before use, so a rerun never calls the model again for a stored answer.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evidence_graph.functions.text import lower, pieces, staged, strip
from evidence_graph.operators.dedup import keep_first, top_n
from evidence_graph.operators.graph import edge_totals
from evidence_graph.operators.match import MATCH_ORDER, match_edges
from evidence_graph.session import has_data_files, stored

FENCE = "```"
DEFAULT_MAX_ROWS = 10
PROMPT_RESULTS = 20
USUAL_MAX_ROWS = 1000
INT_MAX, INT_MIN = 2**31 - 1, -(2**31)

RESULT_TYPE = "array<struct<head:string,relationship:string,tail:string,source:string,evidence:array<string>>>"

# Model interface: a batch of prompts in, one completion per prompt out.
Model = Callable[[pd.Series], pd.Series]


def completion_body(completion: str | Column) -> Column:
    """The pattern text of a completion.

    Strip Unicode whitespace; when the text holds a triple-backtick fence, keep the text
    between the first and second fence (to the end when unclosed) and drop a leading
    lowercase 'json' or 'cypher' tag; strip again.
    """
    s = strip(completion)
    fenced = F.regexp_replace(F.split_part(s, F.lit(FENCE), F.lit(2)), r"^(json|cypher)", "")
    return strip(F.when(s.contains(FENCE), fenced).otherwise(s))


def _member_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))


def _string_member(v: Column, name: str) -> Column:
    return F.when(_member_type(v, name) == "STRING", F.try_variant_get(v, f"$.{name}", "string"))


def _nonempty(c: Column) -> Column:
    return F.coalesce(c != F.lit(""), F.lit(False))


def extract_patterns(completions: DataFrame) -> DataFrame:
    """Each question's latest completion as a match pattern, marked valid or not.

    The body must be one strict JSON object (it starts with '{' and ends with '}' and parses
    as JSON). String members give the filters; ``max_rows`` is its integer member (clamped to
    the int range), 10 when absent or not an integer. A pattern is valid when at least one
    filter is a non-empty string; an invalid pattern has all four fields null.
    """
    latest = keep_first(completions, ["question_id"], [F.col("attempt").desc(), F.col("created_at").desc()])
    # Staged projections: each step refers to the previous one by column name, so the JSON
    # value is parsed once per row and the generated code stays small.
    bodies = latest.select(F.col("question_id").cast("bigint").alias("question_id"),
                           completion_body("completion").alias("body"))
    parsed = bodies.select(
        "question_id", "body",
        F.when(F.col("body").startswith("{") & F.col("body").endswith("}"), F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(",0]")))).alias("_all"),
    ).select(
        "question_id", "body",
        # Inside an array, text after the object is either an error or a further item.
        F.when(F.try_variant_get("_all", "$[2]", "variant").isNull(), F.try_variant_get("_all", "$[0]", "variant")).alias("_v"),
    )
    v = F.col("_v")
    members = staged(parsed, ["question_id", "body"], {
        "_obj": F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)),
        **{n: _string_member(v, n) for n in ("head_contains", "tail_contains", "predicate")},
        "_mr_type": _member_type(v, "max_rows"),
        "_mr": F.try_variant_get(v, "$.max_rows", "decimal(38,0)"),
    })
    max_rows = F.when(
        F.col("_mr_type").rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"),
        F.least(F.greatest(F.col("_mr"), F.lit(INT_MIN)), F.lit(INT_MAX)).cast("int"),
    ).otherwise(F.lit(DEFAULT_MAX_ROWS))
    valid = F.col("_obj") & (_nonempty(F.col("head_contains")) | _nonempty(F.col("tail_contains"))
                             | _nonempty(F.col("predicate")))
    checked = members.select("*", valid.alias("valid"), max_rows.alias("_max_rows"))
    return checked.select(
        "question_id", "body",
        *[F.when(F.col("valid"), F.col(c)).alias(c) for c in ("head_contains", "tail_contains", "predicate")],
        F.when(F.col("valid"), F.col("_max_rows")).alias("max_rows"),
        "valid",
    )


def term_matches(terms: DataFrame, nodes: DataFrame, gram_lengths: tuple[int, ...] = (1, 2, 3),
                 names: DataFrame | None = None) -> DataFrame:
    """All (term, ontology_id) where the lowercased node name contains the lowercased term.

    ``terms`` has one column ``term`` (already lowercased, non-empty). Each node contributes
    its distinct 1-, 2- and 3-character substrings (only the lengths in ``gram_lengths``,
    which must cover the length of every term up to three). A name that contains a term has all
    of the term's substrings, so it is enough to look for one: the one that the fewest names
    have. An equi-join on it and an exact ``contains`` check are complete, and common
    beginnings such as "dis" bring no crowd of names to one task. ``names``, where the graph keeps
    them, are its nodes under their 3-character substrings (piece).
    """
    computed = [k for k in gram_lengths if k < 3 or names is None]
    node_grams = nodes.select("ontology_id", lower("name").alias("lname")).select(
        "ontology_id", "lname", F.explode(F.concat(*[pieces(F.col("lname"), k) for k in computed])).alias("gram")) if computed else None
    if names is not None and 3 in gram_lengths:
        kept = names.select("ontology_id", lower("name").alias("lname"), F.col("piece").alias("gram"))
        node_grams = kept if node_grams is None else node_grams.unionByName(kept)
    holders = node_grams.groupBy("gram").agg(F.count(F.lit(1)).alias("names"))
    own = F.when(F.length("term") >= 3, pieces(F.col("term"), 3)).otherwise(F.array("term"))
    probes = (terms.select("term", F.explode(own).alias("gram")).join(holders, "gram", "left")
              .groupBy("term").agg(F.min(F.struct(F.coalesce("names", F.lit(0)).alias("names"), "gram")).alias("rarest"))
              .select("term", F.col("rarest.gram").alias("gram")))
    return probes.join(node_grams, "gram").filter(F.col("lname").contains(F.col("term"))).select("term", "ontology_id")


def _filter_terms(c: str) -> Column:
    """A name filter as a lowercased term; an empty term filters nothing and becomes null."""
    t = F.lower(F.col(c))
    return F.when(t != F.lit(""), t)


def _result_struct(prefix: str = "") -> Column:
    return F.struct(*[F.col(prefix + c).alias(c) for c in MATCH_ORDER], F.col(prefix + "evidence").alias("evidence"))


def retrieve_evidence(patterns: DataFrame, nodes: DataFrame, edges: DataFrame, names: DataFrame | None = None,
                      totals: DataFrame | None = None) -> DataFrame:
    """Per question: the first ``max_rows`` one-hop matches of its pattern, and the match count.

    ``results`` is ordered by (head, tail, predicate, source, src, dst); it is empty when the
    pattern is invalid, matches nothing or ``max_rows`` < 1. ``n_matches`` counts all matches
    before the cut (0 when invalid). A bad pattern never fails the job.

    Matches of patterns that filter at most one end by name are counted from ``totals`` (edges per
    node, end and predicate), not listed. As results begin with the first heads by name, patterns
    without a tail filter list only the edges of as many heads as they may return rows, and patterns
    with only a tail filter only edges up to a head that is late enough. A stored graph brings its
    ``totals`` and its ``names`` under their pieces; otherwise both are computed. Who reads only
    ``n_matches`` lists no matches for it.
    """
    filters = ["hc", "tc", "pr"]
    pats = stored(patterns.select(
        "question_id", "valid", "max_rows",
        _filter_terms("head_contains").alias("hc"),
        _filter_terms("tail_contains").alias("tc"),
        F.col("predicate").alias("pr"),
    ), "patterns")
    # Distinct patterns get a number, which stands for their filters from here on.
    sigs = stored(pats.filter("valid").groupBy(*filters).agg(F.max("max_rows").alias("k"))
                  .withColumn("sig", F.monotonically_increasing_id()), "distinct-patterns")

    hop = match_edges(nodes, edges)
    totals = stored(edge_totals(hop), "edge-totals") if totals is None else totals
    terms = sigs.select(F.explode(F.array("hc", "tc")).alias("term")).where("term is not null").distinct()
    # Probe lengths in use (at most three values): nodes emit grams of those lengths only.
    lengths = tuple(sorted({r[0] for r in terms.select(F.least(F.length("term"), F.lit(3))).distinct().collect()})) or (3,)
    hits = stored(term_matches(terms, nodes, lengths, names), "term-matches")
    head_hits = hits.select(F.col("term").alias("hc"), F.col("ontology_id").alias("src"))
    tail_hits = hits.select(F.col("term").alias("tc"), F.col("ontology_id").alias("dst"))

    pred_ok = F.col("pr").isNull() | (F.col("predicate") == F.col("pr"))
    as_heads = totals.filter("end = 'head'").select(F.col("ontology_id").alias("src"), "predicate", "edges")
    as_tails = totals.filter("end = 'tail'").select(F.col("ontology_id").alias("dst"), "predicate", "edges")
    # Patterns without a tail filter: the heads that match, with their number of edges.
    by_head = sigs.filter("hc is not null and tc is null").join(head_hits, "hc").join(as_heads, "src").filter(pred_ok)
    # Predicate-only patterns: those whose predicate occurs, at most one row for each of the
    # graph's few predicates, are broadcast.
    pred_only = sigs.filter("hc is null and tc is null").join(
        as_heads.select(F.col("predicate").alias("pr")).distinct(), "pr", "left_semi")
    by_pred = as_heads.join(F.broadcast(pred_only), F.col("predicate") == F.col("pr"))
    columns = ["sig", "pr", "k", "src", "edges"]
    heads = by_head.select(*columns).unionByName(by_pred.select(*columns))
    # Patterns with only a tail filter: the tails and predicates that match, with their number of edges.
    ends = ["dst", "predicate"]
    by_tail = (sigs.filter("hc is null and tc is not null").join(tail_hits, "tc").join(as_tails, "dst").filter(pred_ok)
               .select("sig", "k", *ends, "edges"))
    by_both = (sigs.filter("hc is not null and tc is not null").join(head_hits, "hc").join(hop, "src").filter(pred_ok)
               .join(tail_hits, ["tc", "dst"], "left_semi"))
    counts = (heads.select("sig", "edges")
              .unionByName(by_tail.select("sig", "edges"))
              .unionByName(by_both.select("sig", F.lit(1).alias("edges")))
              .groupBy("sig").agg(F.sum("edges").alias("n_matches")))

    # Every head has a match, so a head with k others before it by name adds no row to the first k.
    by_name = Window.partitionBy("sig").orderBy("head")
    named = heads.select("sig", "pr", "k", "src").distinct().join(nodes.select(F.col("ontology_id").alias("src"), F.col("name").alias("head")), "src")

    def first_heads(some: DataFrame, n: int) -> DataFrame:
        ranked = some.withColumn("_rank", F.rank().over(by_name)).filter(F.col("_rank") <= n)
        return ranked.filter(F.col("_rank") <= F.col("k")).select("sig", "pr", "k", "src")

    def first_tail_edges(tails: DataFrame, n: int) -> DataFrame:
        # Edges after the first k of a tail and predicate add no row to a pattern's first k. Nor do those
        # whose head comes after k others; a few edges of every tail are enough to find such a head.
        edges = top_n(hop.join(tails.select(*ends).distinct(), ends, "left_semi"), ends, MATCH_ORDER, n, "_nth")
        few = F.ceil(F.lit(2.0) * F.col("k") / F.count(F.lit(1)).over(Window.partitionBy("sig")))
        some = tails.withColumn("_few", few).join(edges.select(*ends, "head", "_nth"), ends).filter("_nth <= least(k, _few)")
        last = top_n(some, ["sig"], ["head"], n, "_r").filter("_r = k").select("sig", F.col("head").alias("_last"))
        return tails.join(last, "sig", "left").join(edges, ends).filter("_nth <= k and (_last is null or head <= _last)")

    cols = ["sig", "k", *hop.columns]

    def matches(asked: Column, n: int) -> DataFrame:
        listed = first_heads(named.filter(asked), n).join(hop, "src").filter(pred_ok).select(*cols)
        return (listed.unionByName(first_tail_edges(by_tail.filter(asked), n).select(*cols))
                .unionByName(by_both.filter(asked).select(*cols)))

    # A window limit is one number for all patterns. Those that ask for very many rows get their
    # own, so that the others are still cut early.
    k_max = sigs.agg(F.max("k")).first()[0] or 0

    def firsts_of(asked: Column, n: int) -> DataFrame:
        return top_n(matches(asked, n), ["sig"], MATCH_ORDER, n, "_r").filter(F.col("_r") <= F.col("k"))

    firsts = firsts_of(F.col("k").between(1, USUAL_MAX_ROWS), USUAL_MAX_ROWS)
    if k_max > USUAL_MAX_ROWS:
        firsts = firsts.unionByName(firsts_of(F.col("k") > USUAL_MAX_ROWS, int(k_max)))
    ranked = firsts.groupBy("sig").agg(F.sort_array(F.collect_list(_result_struct())).alias("_m"))

    # Both tables have one row per number, so Spark leaves out the one whose columns nobody reads.
    numbers = sigs.select("sig", *[F.col(c).alias("_" + c) for c in filters])
    joined = (pats.join(numbers, [pats[c].eqNullSafe(numbers["_" + c]) for c in filters] + [pats["valid"]], "left")
              .join(counts, "sig", "left").join(ranked, "sig", "left"))
    results = F.transform(
        F.slice("_m", 1, F.greatest(F.coalesce("max_rows", F.lit(0)), F.lit(1))),
        lambda r: F.struct(r["head"].alias("head"), r["predicate"].alias("relationship"), r["tail"].alias("tail"),
                           r["source"].alias("source"), r["evidence"].alias("evidence")),
    )
    return joined.select(
        "question_id",
        F.coalesce(F.when(F.col("valid") & (F.col("max_rows") >= 1), results).cast(RESULT_TYPE),
                   F.array().cast(RESULT_TYPE)).alias("results"),
        F.when(F.col("valid"), F.coalesce("n_matches", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("n_matches"),
    )


ANSWER_PROMPT = (
    "You answer questions about a biomedical evidence graph of chemicals, diseases and "
    "phenotypes. Use only the relations listed below and cite their PubMed ids. If the list "
    "is empty, say that the graph holds no evidence for the question.\n"
    "Question: {question}\n"
    "Relations (JSON): {results}"
)

PATTERN_PROMPT = (
    "Turn the question into a JSON match pattern for a graph of (chemical)-[relation]->"
    "(disease or phenotype) edges. Members, all optional: head_contains (text in the "
    "chemical name), tail_contains (text in the disease or phenotype name), predicate (one "
    "of CAUSES, TREATS, ASSOCIATED_WITH, INCREASES, DECREASES, LINKED_TO, MARKER_MECHANISM) "
    "and max_rows (an integer, default 10). Reply with the JSON object only.\n"
    "Examples:\n"
    "Which chemicals cause alopecia? -> {{\"tail_contains\": \"alopecia\", \"predicate\": \"CAUSES\"}}\n"
    "What diseases are associated with lead? -> {{\"head_contains\": \"lead\"}}\n"
    "Which chemicals treat diabetes? -> {{\"tail_contains\": \"diabet\", \"predicate\": \"TREATS\"}}\n"
    "Question: {question}"
)


def answer_prompt(question: Column, results: Column) -> Column:
    """The answer prompt: the question and at most the first 20 results as JSON."""
    shown = F.to_json(F.slice(results, 1, PROMPT_RESULTS))
    return F.format_string(
        ANSWER_PROMPT.replace("{question}", "%s").replace("{results}", "%s"),
        F.coalesce(question, F.lit("")), shown,
    )


def pattern_prompt(question: Column) -> Column:
    return F.format_string(PATTERN_PROMPT.replace("{{", "{").replace("}}", "}").replace("{question}", "%s"),
                           F.coalesce(question, F.lit("")))


def model_udf(model: Model):
    """Wrap a batch model function as a non-deterministic Arrow-batched UDF.

    Functions of this package, and the module defining the model when it is not an
    installed package, are shipped to the Python workers by value, so executors need no
    installed copy of either.
    """
    cloudpickle.register_pickle_by_value(sys.modules["evidence_graph"])
    owner = getattr(model, "__module__", None) or type(model).__module__
    module = sys.modules.get(owner)
    location = getattr(module, "__file__", None) or ""
    if module is not None and owner != "__main__" and "site-packages" not in location:
        cloudpickle.register_pickle_by_value(module)
    @F.pandas_udf("string")
    def call(prompts: pd.Series) -> pd.Series:
        return model(prompts)
    return call.asNondeterministic()


def ask_in_parts(requests: DataFrame, key: str, outputs: list[Column], store: str, parts: int = 4) -> None:
    """Select ``outputs``, which call a model, for all requests and append them to ``store``.

    Requests are split by key into ``parts``, each committed on its own, so a job that fails
    midway keeps the replies of the parts before. The calls of a part are spread over the cluster.
    """
    tasks = requests.sparkSession.sparkContext.defaultParallelism
    for part in range(parts):
        own = requests.filter(F.pmod(F.xxhash64(key), F.lit(parts)) == part).repartition(tasks, key)
        own.select(*outputs).write.mode("append").parquet(store)


def cached_model_outputs(spark: SparkSession, requests: DataFrame, key: str, prompt: Column,
                         model: Model, store: str, output: str) -> DataFrame:
    """Model outputs for ``requests``, computed once and kept in ``store`` (Parquet).

    Requests whose key is already stored are not sent again. New outputs are appended part by
    part, then everything is read back from the store, so downstream actions never re-evaluate
    the model.
    """
    if has_data_files(spark, store):
        todo = requests.join(spark.read.parquet(store).select(key), key, "left_anti")
    else:
        todo = requests
    ask_in_parts(todo, key, [F.col(key), model_udf(model)(prompt).alias(output)], store)
    return spark.read.parquet(store)


def answer_questions(spark: SparkSession, questions: DataFrame, patterns: DataFrame, retrieved: DataFrame,
                     model: Model, store: str) -> DataFrame:
    """One row per question: question, the pattern body used, its results and the model's answer."""
    base = (
        questions.select(F.col("question_id").cast("bigint").alias("question_id"), "question")
        .join(patterns.select("question_id", F.col("body").alias("query")), "question_id", "left")
        .join(retrieved.select("question_id", "results"), "question_id", "left")
        .select("question_id", "question", "query",
                F.coalesce("results", F.array().cast(RESULT_TYPE)).cast(RESULT_TYPE).alias("results"))
    )
    # The questions with their results feed both the model call and the final join: compute
    # them once, in the shared folder. A checkpoint would run the last steps of retrieval twice.
    base = stored(base, "answered-from")
    answers = cached_model_outputs(spark, base, "question_id", answer_prompt(F.col("question"), F.col("results")),
                                   model, store, "answer")
    return base.join(answers, "question_id", "left").select("question_id", "question", "query", "results", "answer")


def template_answer_model(prompts: pd.Series) -> pd.Series:
    """A deterministic stand-in model: lists the cited relations found in the prompt."""
    def answer(prompt: str) -> str:
        tail = prompt.rsplit("Relations (JSON): ", 1)[-1]
        try:
            rows = json.loads(tail)
        except ValueError:
            rows = []
        if not rows:
            return "The graph holds no evidence for this question."
        parts = [
            f"{r.get('head')} {str(r.get('relationship', '')).lower().replace('_', ' ')} {r.get('tail')}"
            f" [PMID {', '.join(r.get('evidence') or []) or 'none'}]"
            for r in rows
        ]
        return "According to the graph: " + "; ".join(parts) + "."
    return prompts.map(answer)


# How a question begins, the filter that the rest of it gives, and the relation asked for.
_QUESTION_FORMS = (
    ("which chemicals cause ", "tail_contains", "CAUSES"),
    ("which chemicals treat ", "tail_contains", "TREATS"),
    ("what diseases are associated with ", "head_contains", None),
)


def rule_pattern_model(prompts: pd.Series) -> pd.Series:
    """A deterministic stand-in model that writes a match pattern for three forms of question, else {}."""
    start = len(PATTERN_PROMPT.replace("{{", "{").replace("}}", "}").replace("{question}", ""))

    def pattern(prompt: str) -> str:
        question = prompt[start:].strip().lower().removesuffix("?").strip()
        for form, member, predicate in _QUESTION_FORMS:
            if question.startswith(form):
                found = {member: question[len(form):]} | ({"predicate": predicate} if predicate else {})
                # Three backticks would be read as a fence.
                return json.dumps(found, ensure_ascii=False).replace("`", "\\u0060")
        return "{}"
    return prompts.map(pattern)


def generate_query_patterns(spark: SparkSession, questions: DataFrame, model: Model, store: str,
                            attempts: int = 3) -> DataFrame:
    """Ask ``model`` for a match pattern per question, retrying unusable ones.

    Attempt ``n`` is sent only for questions whose attempt ``n-1`` gave no valid pattern.
    Every completion is kept in ``store`` keyed by (question_id, attempt), so a rerun resumes
    without repeating calls. Returns the completions table shape.
    """
    asked = questions.select(F.col("question_id").cast("bigint").alias("question_id"), "question")
    for attempt in range(1, attempts + 1):
        if attempt == 1:
            todo = asked
        else:
            done = spark.read.parquet(store)
            usable = extract_patterns(done).filter("valid").select("question_id")
            tried = done.filter(F.col("attempt") == attempt).select("question_id")
            todo = asked.join(usable, "question_id", "left_anti").join(tried, "question_id", "left_anti")
        if has_data_files(spark, store) and attempt == 1:
            todo = todo.join(spark.read.parquet(store).filter("attempt = 1").select("question_id"),
                             "question_id", "left_anti")
        ask_in_parts(todo, "question_id", [
            F.col("question_id"), F.lit(attempt).alias("attempt"), F.current_timestamp().alias("created_at"),
            F.lit(getattr(model, "__name__", "model")).alias("model"),
            model_udf(model)(pattern_prompt(F.col("question"))).alias("completion"),
        ], store)
    return spark.read.parquet(store)
