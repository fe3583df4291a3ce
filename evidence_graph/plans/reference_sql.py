"""Reference SQL (DuckDB dialect) for the named jobs, over the input tables as views.

Each constant states what a job returns as plain SQL, written independently of the Spark
plans, so tests can compare the two on the same tables. Views: ``chem_disease_rows``,
``exposure_rows``, ``pheno_lines``, ``graph_nodes``, ``graph_edges``, ``questions``,
``completions``. Inputs are assumed ASCII-lowercase-stable where case folding is involved.
"""

from __future__ import annotations

from evidence_graph.functions.text import NA_TOKENS, WHITESPACE
from evidence_graph.sources.feeds import CHEM_DISEASE_COLUMNS, EXPOSURE_COLUMNS

_WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"
_NA = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)


def _p(c: str) -> str:
    """The cell, or NULL when missing."""
    return f"(CASE WHEN {c} IS NULL OR {c} = '' OR {c} IN ({_NA}) THEN NULL ELSE {c} END)"


def _s(x: str) -> str:
    return f"trim({x}, {_WS})"


def _ids(x: str) -> str:
    return (f"coalesce(list_filter(list_transform(string_split({_p(x)}, '|'), lambda s: {_s('s')}), "
            f"lambda s: s <> ''), []::VARCHAR[])")


_CSV_FIELD = "'(\"(?:[^\"]|\"\")*\"|[^,]*)(?:,|$)'"


def _unq(x: str) -> str:
    return (f"(CASE WHEN length({x}) >= 2 AND starts_with({x}, '\"') AND ends_with({x}, '\"') "
            f"THEN replace(substring({x}, 2, length({x}) - 2), '\"\"', '\"') ELSE {x} END)")


def _field(i: int) -> str:
    return f"(CASE WHEN len(f) >= {i} THEN {_unq(f'f[{i}]')} END)"


PHENO_FIELDS = (
    "chemicalname", "chemicalid", "casrn", "phenotypename", "phenotypeid", "comentionedterms",
    "organism", "organismid", "interaction", "interactionactions", "anatomyterms",
    "inferencegenesymbols", "pubmedids", "extra",
)

# Parsed phenotype data lines (each line once) and the three feeds' candidate lines.
FEED_CTES = f"""
pheno_parsed AS (
  SELECT file_name, line_no, ingested_at,
         {", ".join(f"{_field(i + 1)} AS {c}" for i, c in enumerate(PHENO_FIELDS))}
  FROM (SELECT file_name, line_no, ingested_at, regexp_extract_all(line, {_CSV_FIELD}, 1) AS f
        FROM (SELECT DISTINCT file_name, line_no, ingested_at, line FROM pheno_lines)
        WHERE line IS NOT NULL AND line <> '' AND NOT starts_with(line, '#'))
),
cd_a AS (
  SELECT DISTINCT file_name, line_no, ingested_at, {_p('chemicalname')} AS h, {_p('chemicalid')} AS h_id,
         {_p('diseasename')} AS t, {_p('diseaseid')} AS t_id, {_p('directevidence')} AS de, {_ids('pubmedids')} AS ids,
         CASE lower({_s(_p('directevidence'))}) WHEN 'marker/mechanism' THEN 'MARKER_MECHANISM'
              WHEN 'therapeutic' THEN 'TREATS' ELSE 'ASSOCIATED_WITH' END AS pred
  FROM chem_disease_rows
),
ex_a AS (
  SELECT DISTINCT file_name, line_no, ingested_at, {_p('exposurestressorname')} AS h, {_p('exposurestressorid')} AS h_id,
         {_p('diseasename')} AS dn, {_p('diseaseid')} AS di, {_p('phenotypename')} AS pn, {_ids('reference')} AS ids,
         CASE WHEN contains(lower({_s(_p('outcomerelationship'))}), 'cause') THEN 'CAUSES'
              WHEN contains(lower({_s(_p('outcomerelationship'))}), 'associated')
                OR contains(lower({_s(_p('outcomerelationship'))}), 'association') THEN 'ASSOCIATED_WITH'
              ELSE 'LINKED_TO' END AS pred
  FROM exposure_rows
),
ph_a AS (
  SELECT file_name, line_no, ingested_at, {_p('chemicalname')} AS h, {_p('chemicalid')} AS h_id,
         {_p('phenotypename')} AS t, {_p('phenotypeid')} AS t_id, {_ids('pubmedids')} AS ids,
         CASE lower({_s(f"split_part({_p('interactionactions')}, '^', 1)")})
              WHEN 'increases' THEN 'INCREASES' WHEN 'decreases' THEN 'DECREASES' WHEN 'inhibits' THEN 'DECREASES'
              WHEN 'causes' THEN 'CAUSES' ELSE 'ASSOCIATED_WITH' END AS pred
  FROM pheno_parsed
),
cd_c AS (
  SELECT *, h AS k0, t AS k1, NULL::VARCHAR AS k2 FROM cd_a
  WHERE h IS NOT NULL AND t IS NOT NULL AND lower({_s('h')}) <> lower({_s('t')})
),
ex_c AS (
  SELECT *, coalesce(dn, pn) AS t, CASE WHEN dn IS NOT NULL THEN di END AS t_id,
         CASE WHEN dn IS NOT NULL THEN 'Disease' ELSE 'Phenotype' END AS t_type
  FROM ex_a
  WHERE h IS NOT NULL AND (dn IS NOT NULL OR pn IS NOT NULL) AND lower({_s('h')}) <> lower({_s('coalesce(dn, pn)')})
),
ph_c AS (
  SELECT * FROM ph_a WHERE h IS NOT NULL AND t IS NOT NULL AND lower({_s('h')}) <> lower({_s('t')})
),
cand AS (
  SELECT file_name, line_no, ingested_at, {_s('h')} AS head, h_id AS head_id, 'Chemical' AS head_type, pred AS predicate,
         {_s('t')} AS tail, t_id AS tail_id, 'Disease' AS tail_type, 'CTD_chemicals_diseases' AS source, ids AS pubmed_ids,
         de AS direct_evidence, 0 AS source_rank,
         row_number() OVER (PARTITION BY h, pred, t ORDER BY file_name, line_no) AS feed_rank
  FROM cd_c
  UNION ALL
  SELECT file_name, line_no, ingested_at, {_s('h')}, h_id, 'Chemical', pred, {_s('t')}, t_id, t_type,
         'CTD_exposure_events', ids, NULL::VARCHAR, 1,
         row_number() OVER (PARTITION BY h, pred, dn, pn ORDER BY file_name, line_no)
  FROM ex_c
  UNION ALL
  SELECT file_name, line_no, ingested_at, {_s('h')}, h_id, 'Chemical', pred, {_s('t')}, t_id, 'Phenotype',
         'CTD_pheno_term_ixns', ids, NULL::VARCHAR, 2,
         row_number() OVER (PARTITION BY h, pred, t ORDER BY file_name, line_no)
  FROM ph_c
),
feed_trip AS (SELECT * FROM cand WHERE feed_rank = 1),
unified AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY lower(head), predicate, lower(tail)
                                 ORDER BY source_rank, file_name, line_no) AS u_rank
    FROM cand) WHERE u_rank = 1
)"""

TRIPLET_SELECT = ("file_name, line_no, head, head_id, head_type, predicate, tail, tail_id, tail_type, source, "
                  "pubmed_ids, direct_evidence")

GRAPH_CTES = f"""{FEED_CTES},
ends AS (
  SELECT coalesce(nullif(head_id, ''), head) AS ontology_id, head AS name, head_type AS node_type,
         source, source_rank, file_name, line_no, 0 AS e FROM feed_trip
  UNION ALL
  SELECT coalesce(nullif(tail_id, ''), tail), tail, tail_type, source, source_rank, file_name, line_no, 1 FROM feed_trip
),
built_nodes AS (
  SELECT ontology_id, name, node_type FROM (
    SELECT *, row_number() OVER (PARTITION BY ontology_id ORDER BY source_rank, file_name, line_no, e) AS r FROM ends)
  WHERE r = 1
),
edge_rows AS (
  SELECT coalesce(nullif(head_id, ''), head) AS src, coalesce(nullif(tail_id, ''), tail) AS dst, predicate, source,
         pubmed_ids, source_rank, file_name, line_no FROM feed_trip
),
built_edges AS (
  SELECT src, dst, predicate, source, pubmed_ids FROM (
    SELECT *, row_number() OVER (PARTITION BY src, dst, predicate, source ORDER BY source_rank, file_name, line_no) AS r
    FROM edge_rows) WHERE r = 1
),
expected AS (
  SELECT * FROM (VALUES ('CTD_chemicals_diseases', 3602856), ('CTD_exposure_events', 6087),
                        ('CTD_pheno_term_ixns', 169334)) AS v(source, expected)
),
status AS (
  SELECT x.source, coalesce(c.n, 0)::BIGINT AS actual, x.expected::BIGINT AS expected,
         coalesce(c.n, 0) >= x.expected AS complete
  FROM expected x LEFT JOIN (SELECT source, count(*) AS n FROM graph_edges GROUP BY source) c USING (source)
),
pending_ends AS (SELECT * FROM ends WHERE source IN (SELECT source FROM status WHERE NOT complete)),
pending_nodes AS (
  SELECT ontology_id, name, node_type FROM (
    SELECT *, row_number() OVER (PARTITION BY ontology_id ORDER BY source_rank, file_name, line_no, e) AS r
    FROM pending_ends) WHERE r = 1
),
pending_edges AS (
  SELECT src, dst, predicate, source, pubmed_ids FROM (
    SELECT *, row_number() OVER (PARTITION BY src, dst, predicate, source ORDER BY source_rank, file_name, line_no) AS r
    FROM edge_rows WHERE source IN (SELECT source FROM status WHERE NOT complete)) WHERE r = 1
),
nodes AS (
  SELECT ontology_id, name, node_type FROM graph_nodes
  UNION ALL
  SELECT * FROM pending_nodes WHERE ontology_id NOT IN (SELECT ontology_id FROM graph_nodes)
),
edges AS (
  SELECT src, dst, predicate, source, pubmed_ids FROM graph_edges
  UNION ALL
  SELECT p.* FROM pending_edges p ANTI JOIN graph_edges g USING (src, dst, predicate, source)
),
hop AS (
  SELECT e.src, h.name AS head, h.node_type AS head_type, e.predicate, e.dst, t.name AS tail, t.node_type AS tail_type,
         e.source, e.pubmed_ids AS evidence
  FROM edges e JOIN nodes h ON h.ontology_id = e.src JOIN nodes t ON t.ontology_id = e.dst
),
degree AS (
  SELECT n.ontology_id, n.node_type, n.name,
         coalesce(o.c, 0)::BIGINT AS out_degree, coalesce(i.c, 0)::BIGINT AS in_degree
  FROM nodes n
  LEFT JOIN (SELECT src AS k, count(*) AS c FROM edges GROUP BY src) o ON o.k = n.ontology_id
  LEFT JOIN (SELECT dst AS k, count(*) AS c FROM edges GROUP BY dst) i ON i.k = n.ontology_id
)"""

_BODY = f"trim(CASE WHEN contains(trim(completion, {_WS}), '```') THEN regexp_replace(split_part(trim(completion, {_WS}), '```', 2), '^(json|cypher)', '') ELSE trim(completion, {_WS}) END, {_WS})"

QA_CTES = f"""{GRAPH_CTES},
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY attempt DESC, created_at DESC) AS r
                 FROM completions) WHERE r = 1
),
bodies AS (
  SELECT question_id, {_BODY} AS body FROM latest
),
parsed AS (
  SELECT question_id, body,
         CASE WHEN starts_with(body, '{{') AND ends_with(body, '}}') THEN try_cast(body AS JSON) END AS j
  FROM bodies
),
fields AS (
  SELECT question_id, body, j,
         json_type(j) = 'OBJECT' AS is_obj,
         CASE WHEN json_type(j, '$.head_contains') = 'VARCHAR' THEN json_extract_string(j, '$.head_contains') END AS hc,
         CASE WHEN json_type(j, '$.tail_contains') = 'VARCHAR' THEN json_extract_string(j, '$.tail_contains') END AS tc,
         CASE WHEN json_type(j, '$.predicate') = 'VARCHAR' THEN json_extract_string(j, '$.predicate') END AS pr,
         CASE WHEN json_type(j, '$.max_rows') IN ('BIGINT', 'UBIGINT')
              THEN greatest(least(json_extract(j, '$.max_rows')::HUGEINT, 2147483647), -2147483648)::INTEGER
              ELSE 10 END AS mr
  FROM parsed
),
patterns AS (
  SELECT question_id, body,
         CASE WHEN v THEN hc END AS head_contains, CASE WHEN v THEN tc END AS tail_contains,
         CASE WHEN v THEN pr END AS predicate, CASE WHEN v THEN mr END AS max_rows, v AS valid
  FROM (SELECT *, coalesce(is_obj, false) AND (coalesce(hc <> '', false) OR coalesce(tc <> '', false)
                  OR coalesce(pr <> '', false)) AS v FROM fields)
),
matches AS (
  SELECT p.question_id, p.max_rows, h.*
  FROM patterns p JOIN hop h
    ON (p.head_contains IS NULL OR contains(lower(h.head), lower(p.head_contains)))
   AND (p.tail_contains IS NULL OR contains(lower(h.tail), lower(p.tail_contains)))
   AND (p.predicate IS NULL OR h.predicate = p.predicate)
  WHERE p.valid
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY head, tail, predicate, source, src, dst) AS r,
         count(*) OVER (PARTITION BY question_id) AS n
  FROM matches
),
retrieved AS (
  SELECT p.question_id,
         coalesce((SELECT list({{'head': x.head, 'relationship': x.predicate, 'tail': x.tail, 'source': x.source,
                                 'evidence': x.evidence}} ORDER BY x.r)
                   FROM ranked x WHERE x.question_id = p.question_id AND x.r <= x.max_rows), []) AS results,
         coalesce((SELECT max(x.n) FROM ranked x WHERE x.question_id = p.question_id), 0)::BIGINT AS n_matches
  FROM patterns p
)"""


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes.strip()}\n{body.strip()}\n"


def _scan(table: str, columns: tuple[str, ...]) -> str:
    return (f"SELECT DISTINCT file_name, line_no::BIGINT AS line_no, "
            f"{', '.join(f'{_p(c)} AS {c}' for c in columns)} FROM {table}")


SCAN_CHEM_DISEASE_SQL = _scan("chem_disease_rows", CHEM_DISEASE_COLUMNS)
SCAN_EXPOSURE_EVENTS_SQL = _scan("exposure_rows", EXPOSURE_COLUMNS)
SCAN_PHENO_TERM_SQL = _with(FEED_CTES, "SELECT file_name, line_no::BIGINT AS line_no, "
                            + ", ".join(f"{_p(c)} AS {c}" for c in PHENO_FIELDS) + " FROM pheno_parsed")

CHEM_DISEASE_TRIPLETS_SQL = _with(FEED_CTES, f"SELECT {TRIPLET_SELECT} FROM feed_trip WHERE source_rank = 0")
EXPOSURE_TRIPLETS_SQL = _with(FEED_CTES, f"SELECT {TRIPLET_SELECT} FROM feed_trip WHERE source_rank = 1")
PHENO_TERM_TRIPLETS_SQL = _with(FEED_CTES, f"SELECT {TRIPLET_SELECT} FROM feed_trip WHERE source_rank = 2")
UNIFIED_TRIPLETS_SQL = _with(FEED_CTES, f"SELECT {TRIPLET_SELECT} FROM unified")

COUNT_BY_SOURCE_SQL = _with(FEED_CTES, """
SELECT source, count(*)::BIGINT AS triplets,
       (row_number() OVER (ORDER BY count(*) DESC, min((source_rank, file_name, line_no))))::INTEGER AS rank
FROM unified GROUP BY source""")
COUNT_BY_PREDICATE_SQL = _with(FEED_CTES, """
SELECT predicate, count(*)::BIGINT AS triplets,
       (row_number() OVER (ORDER BY count(*) DESC, min((source_rank, file_name, line_no))))::INTEGER AS rank
FROM unified GROUP BY predicate""")
PREDICATE_SOURCE_MATRIX_SQL = _with(FEED_CTES, """
SELECT source, predicate, count(*)::BIGINT AS triplets FROM unified GROUP BY CUBE (source, predicate)""")
CITATION_COUNTS_SQL = _with(FEED_CTES, """
SELECT pmid, count(*)::BIGINT AS triplets, count(DISTINCT source)::BIGINT AS sources
FROM (SELECT source, unnest(list_distinct(pubmed_ids)) AS pmid FROM unified) GROUP BY pmid""")
RELEASE_NEW_TRIPLETS_SQL = _with(FEED_CTES, """
SELECT source, regexp_extract(file_name, 'release=([^/]*)', 1) AS release, count(*)::BIGINT AS triplets
FROM unified GROUP BY ALL""")
MERGED_EVIDENCE_SQL = _with(FEED_CTES, """
, all_ids AS (
  SELECT lower(head) AS uh, predicate, lower(tail) AS ut, list_sort(list_distinct(flatten(list(pubmed_ids)))) AS ids
  FROM cand GROUP BY ALL
)
SELECT u.file_name, u.line_no, coalesce(a.ids, []) AS all_ids, len(list_distinct(u.pubmed_ids))::BIGINT AS kept,
       (len(coalesce(a.ids, [])) - len(list_distinct(u.pubmed_ids)))::BIGINT AS lost
FROM unified u LEFT JOIN all_ids a ON a.uh = lower(u.head) AND a.predicate = u.predicate AND a.ut = lower(u.tail)""")

BUILD_NODES_SQL = _with(GRAPH_CTES, "SELECT * FROM built_nodes")
BUILD_EDGES_SQL = _with(GRAPH_CTES, "SELECT * FROM built_edges")
MERGE_NEW_NODES_SQL = _with(GRAPH_CTES, "SELECT b.* FROM built_nodes b ANTI JOIN graph_nodes g USING (ontology_id)")
MERGE_NEW_EDGES_SQL = _with(GRAPH_CTES, "SELECT b.* FROM built_edges b ANTI JOIN graph_edges g USING (src, dst, predicate, source)")
LOAD_GRAPH_SQL = _with(GRAPH_CTES, "SELECT (SELECT count(*) FROM nodes)::BIGINT AS nodes, (SELECT count(*) FROM edges)::BIGINT AS edges")
LOAD_STATUS_SQL = _with(GRAPH_CTES, "SELECT source, actual, expected, complete FROM status")
GRAPH_SUMMARY_SQL = ("SELECT (SELECT count(*) FROM graph_nodes)::BIGINT AS nodes, "
                     "(SELECT count(*) FROM graph_edges)::BIGINT AS edges")
DANGLING_EDGES_SQL = """
SELECT src, dst, predicate, source,
       CASE WHEN s.ontology_id IS NULL AND d.ontology_id IS NULL THEN 'both'
            WHEN s.ontology_id IS NULL THEN 'src' ELSE 'dst' END AS missing
FROM graph_edges e LEFT JOIN graph_nodes s ON s.ontology_id = e.src LEFT JOIN graph_nodes d ON d.ontology_id = e.dst
WHERE s.ontology_id IS NULL OR d.ontology_id IS NULL"""
STALE_STORED_EDGES_SQL = _with(GRAPH_CTES, """
SELECT g.src, g.dst, g.predicate, g.source, len(g.pubmed_ids)::INTEGER AS cited
FROM graph_edges g ANTI JOIN built_edges b USING (src, dst, predicate, source)""")
NODE_NAME_DRIFT_SQL = _with(GRAPH_CTES, """
SELECT g.ontology_id, g.name AS stored_name, g.node_type AS stored_type, b.name AS feed_name, b.node_type AS feed_type
FROM graph_nodes g JOIN built_nodes b USING (ontology_id)
WHERE g.name IS DISTINCT FROM b.name OR g.node_type IS DISTINCT FROM b.node_type""")
STORED_EDGE_EVIDENCE_GAPS_SQL = _with(GRAPH_CTES, """
, feed_ids AS (
  SELECT DISTINCT coalesce(nullif(head_id, ''), head) AS src, coalesce(nullif(tail_id, ''), tail) AS dst, predicate,
         source, unnest(pubmed_ids) AS pmid FROM cand
),
stored_ids AS (SELECT DISTINCT src, dst, predicate, source, unnest(pubmed_ids) AS pmid FROM graph_edges),
fed AS (SELECT f.* FROM feed_ids f SEMI JOIN graph_edges g USING (src, dst, predicate, source))
SELECT src, dst, predicate, source,
       count(*) FILTER (WHERE s.pmid IS NOT NULL)::BIGINT AS stored_citations,
       count(*) FILTER (WHERE f.pmid IS NOT NULL)::BIGINT AS feed_citations,
       count(*) FILTER (WHERE f.pmid IS NOT NULL AND s.pmid IS NULL)::BIGINT AS missing_citations
FROM fed f FULL OUTER JOIN stored_ids s USING (src, dst, predicate, source, pmid)
GROUP BY src, dst, predicate, source
HAVING count(*) FILTER (WHERE f.pmid IS NOT NULL AND s.pmid IS NULL) > 0""")
ID_NAME_CONFLICTS_SQL = _with(GRAPH_CTES, """
SELECT ontology_id, count(*)::BIGINT AS n_names, list_sort(list(name)) AS names
FROM (SELECT DISTINCT ontology_id, name FROM ends) GROUP BY ontology_id HAVING count(*) >= 2""")
SPLIT_PHENOTYPE_NODES_SQL = _with(GRAPH_CTES, f"""
SELECT a.ontology_id AS name_key, b.ontology_id AS id_key
FROM nodes a JOIN nodes b ON lower({_s('a.name')}) = lower({_s('b.name')})
WHERE a.node_type = 'Phenotype' AND b.node_type = 'Phenotype'
  AND a.ontology_id = a.name AND b.ontology_id <> b.name""")
EVIDENCE_FREE_EDGES_SQL = _with(GRAPH_CTES, """
SELECT source, count(*)::BIGINT AS edges, count(*) FILTER (WHERE len(pubmed_ids) = 0)::BIGINT AS without_evidence,
       (count(*) FILTER (WHERE len(pubmed_ids) = 0))::DOUBLE / count(*) AS share
FROM edges GROUP BY source""")
NODE_DEGREE_SQL = _with(GRAPH_CTES, "SELECT ontology_id, node_type, out_degree, in_degree FROM degree")
TOP_HUB_NODES_SQL = _with(GRAPH_CTES, """
SELECT node_type, rank::INTEGER AS rank, ontology_id, name, degree FROM (
  SELECT node_type, ontology_id, name, (out_degree + in_degree)::BIGINT AS degree,
         row_number() OVER (PARTITION BY node_type ORDER BY out_degree + in_degree DESC, ontology_id) AS rank
  FROM degree) WHERE rank <= 20""")
CHEMICAL_PROFILE_SQL = _with(GRAPH_CTES, """
, out_e AS (
  SELECT e.*, d.node_type AS dst_type FROM edges e LEFT JOIN nodes d ON d.ontology_id = e.dst
)
SELECT n.ontology_id, n.name,
       (SELECT count(*) FROM out_e o WHERE o.src = n.ontology_id)::BIGINT AS edges,
       (SELECT count(DISTINCT dst) FROM out_e o WHERE o.src = n.ontology_id AND dst_type = 'Disease')::BIGINT AS diseases,
       (SELECT count(DISTINCT dst) FROM out_e o WHERE o.src = n.ontology_id AND dst_type = 'Phenotype')::BIGINT AS phenotypes,
       (SELECT count(DISTINCT p) FROM (SELECT unnest(pubmed_ids) AS p FROM out_e o WHERE o.src = n.ontology_id))::BIGINT
         AS citations
FROM nodes n WHERE n.node_type = 'Chemical'""")
TOP_CHEMICALS_PER_DISEASE_SQL = _with(GRAPH_CTES, """
, pairs AS (
  SELECT e.dst, e.src, count(DISTINCT p.pmid)::BIGINT AS citations
  FROM edges e
  LEFT JOIN (SELECT src, dst, unnest(pubmed_ids) AS pmid FROM edges) p ON p.src = e.src AND p.dst = e.dst
  WHERE e.dst IN (SELECT ontology_id FROM nodes WHERE node_type = 'Disease')
  GROUP BY e.dst, e.src
)
SELECT dst AS disease_id, rank::INTEGER AS rank, src AS chemical_id, citations FROM (
  SELECT *, row_number() OVER (PARTITION BY dst ORDER BY citations DESC, src) AS rank FROM pairs) WHERE rank <= 5""")
CONFLICTING_RELATIONS_SQL = _with(GRAPH_CTES, """
, tc AS (SELECT * FROM edges WHERE predicate IN ('TREATS', 'CAUSES')),
both_ AS (SELECT src, dst FROM tc GROUP BY src, dst
          HAVING bool_or(predicate = 'TREATS') AND bool_or(predicate = 'CAUSES')),
ids AS (SELECT src, dst, predicate, unnest(pubmed_ids) AS pmid FROM tc)
SELECT b.src, b.dst,
       (SELECT count(DISTINCT pmid) FROM ids i WHERE i.src = b.src AND i.dst = b.dst AND i.predicate = 'TREATS')::BIGINT
         AS treats_citations,
       (SELECT count(DISTINCT pmid) FROM ids i WHERE i.src = b.src AND i.dst = b.dst AND i.predicate = 'CAUSES')::BIGINT
         AS causes_citations
FROM both_ b""")
CROSS_SOURCE_AGREEMENT_SQL = _with(GRAPH_CTES, """
SELECT src, dst, count(DISTINCT source)::BIGINT AS sources, list_sort(list(DISTINCT predicate)) AS predicates
FROM edges GROUP BY src, dst HAVING count(DISTINCT source) >= 2""")
SHARED_OUTCOME_CHEMICAL_PAIRS_SQL = _with(GRAPH_CTES, """
, d AS (SELECT DISTINCT src, dst FROM edges WHERE dst IN (SELECT ontology_id FROM nodes WHERE node_type = 'Disease'))
SELECT a.src AS chem_a, b.src AS chem_b, count(*)::BIGINT AS shared
FROM d a JOIN d b ON a.dst = b.dst AND a.src < b.src
GROUP BY a.src, b.src HAVING count(*) >= 3""")
MATCH_EDGES_SQL = _with(GRAPH_CTES, "SELECT * FROM hop")
CHEMICALS_CAUSING_SQL = _with(GRAPH_CTES, """
SELECT head AS chemical, evidence FROM hop WHERE predicate = 'CAUSES' AND contains(lower(tail), 'alopecia')
ORDER BY head, tail, predicate, source, src, dst LIMIT 10""")
OUTCOMES_OF_CHEMICAL_SQL = _with(GRAPH_CTES, """
SELECT tail AS disease, predicate AS relationship, evidence FROM hop WHERE contains(lower(head), 'lead')
ORDER BY head, tail, predicate, source, src, dst LIMIT 10""")
CHEMICALS_TREATING_SQL = _with(GRAPH_CTES, """
SELECT head AS chemical, evidence FROM hop WHERE predicate = 'TREATS' AND contains(lower(tail), 'diabet')
ORDER BY head, tail, predicate, source, src, dst LIMIT 10""")

EXTRACT_PATTERNS_SQL = _with(QA_CTES, "SELECT question_id::BIGINT AS question_id, body, head_contains, tail_contains, "
                             "predicate, max_rows, valid FROM patterns")
RETRIEVE_EVIDENCE_SQL = _with(QA_CTES, "SELECT question_id::BIGINT AS question_id, results, n_matches FROM retrieved")
PATTERN_OUTCOMES_SQL = _with(QA_CTES, """
SELECT CASE WHEN p.valid IS NULL THEN 'no_completion' WHEN NOT p.valid THEN 'invalid'
            WHEN r.n_matches = 0 THEN 'no_match' ELSE 'matched' END AS outcome, count(*)::BIGINT AS questions
FROM questions q LEFT JOIN patterns p USING (question_id) LEFT JOIN retrieved r USING (question_id)
GROUP BY 1""")
COMPLETION_RETRIES_SQL = _with(QA_CTES, """
SELECT l.model, count(*)::BIGINT AS questions, count(*) FILTER (WHERE l.attempt > 1)::BIGINT AS retried,
       count(*) FILTER (WHERE p.valid)::BIGINT AS valid
FROM latest l JOIN patterns p USING (question_id) GROUP BY l.model""")
REPEATED_QUESTIONS_SQL = f"""
SELECT text, count(*)::BIGINT AS questions, arg_min(question_id, (asked_at, question_id))::BIGINT AS first_id,
       min(asked_at) AS first_asked
FROM (SELECT lower(regexp_replace({_s('question')}, '[' || {_WS} || ']+', ' ', 'g')) AS text, question_id, asked_at
      FROM questions)
WHERE text IS NOT NULL AND text <> ''
GROUP BY text HAVING count(*) >= 2"""

_QUALITY_CTES = FEED_CTES + """,
ex_r AS (
  SELECT *, row_number() OVER (PARTITION BY h, pred, dn, pn ORDER BY file_name, line_no) AS r
  FROM ex_a WHERE h IS NOT NULL AND (dn IS NOT NULL OR pn IS NOT NULL)
),
quarantine AS (
  SELECT 'CTD_chemicals_diseases' AS source, a.file_name, a.line_no::BIGINT AS line_no,
         CASE WHEN a.h IS NULL THEN 'missing_head' WHEN a.t IS NULL THEN 'missing_tail'
              WHEN lower(""" + _s('a.h') + """) = lower(""" + _s('a.t') + """) THEN 'self_loop'
              WHEN c.feed_rank > 1 THEN 'duplicate' END AS reason
  FROM cd_a a LEFT JOIN (SELECT file_name, line_no, feed_rank FROM cand WHERE source_rank = 0) c
    USING (file_name, line_no)
  UNION ALL
  SELECT 'CTD_exposure_events', a.file_name, a.line_no::BIGINT,
         CASE WHEN a.h IS NULL THEN 'missing_head' WHEN a.dn IS NULL AND a.pn IS NULL THEN 'missing_tail'
              WHEN r.r > 1 THEN 'duplicate'
              WHEN lower(""" + _s('a.h') + """) = lower(""" + _s('coalesce(a.dn, a.pn)') + """) THEN 'self_loop' END
  FROM ex_a a LEFT JOIN ex_r r USING (file_name, line_no)
  UNION ALL
  SELECT 'CTD_pheno_term_ixns', a.file_name, a.line_no::BIGINT,
         CASE WHEN a.h IS NULL THEN 'missing_head' WHEN a.t IS NULL THEN 'missing_tail'
              WHEN lower(""" + _s('a.h') + """) = lower(""" + _s('a.t') + """) THEN 'self_loop'
              WHEN c.feed_rank > 1 THEN 'duplicate' END
  FROM ph_a a LEFT JOIN (SELECT file_name, line_no, feed_rank FROM cand WHERE source_rank = 2) c
    USING (file_name, line_no)
)"""

QUARANTINE_FEED_ROWS_SQL = _with(_QUALITY_CTES, "SELECT source, file_name, line_no, reason FROM quarantine "
                                 "WHERE reason IS NOT NULL")
ETL_FUNNEL_SQL = _with(_QUALITY_CTES, """
, per_feed AS (
  SELECT source, count(*) AS loaded, count(*) FILTER (WHERE reason IS NULL) AS produced FROM quarantine GROUP BY source
),
cleaned AS (
  SELECT 'CTD_chemicals_diseases' AS source, count(*) FILTER (WHERE feed_rank = 1 AND source_rank = 0) AS n FROM cand
  UNION ALL SELECT 'CTD_exposure_events', count(*) FILTER (WHERE r = 1) FROM ex_r
  UNION ALL SELECT 'CTD_pheno_term_ixns', count(*) FILTER (WHERE feed_rank = 1 AND source_rank = 2) FROM cand
),
unified_n AS (SELECT source, count(*) AS n FROM unified GROUP BY source)
SELECT p.source, p.loaded::BIGINT AS loaded, c.n::BIGINT AS cleaned, p.produced::BIGINT AS produced, 0::BIGINT AS skipped,
       coalesce(u.n, 0)::BIGINT AS unified, (p.produced - coalesce(u.n, 0))::BIGINT AS removed
FROM per_feed p JOIN cleaned c USING (source) LEFT JOIN unified_n u USING (source)""")

STREAM_LANDING_COUNTS_SQL = """
WITH landed AS (
  SELECT 'CTD_chemicals_diseases' AS source, file_name, line_no, ingested_at FROM chem_disease_rows
  UNION ALL SELECT 'CTD_exposure_events', file_name, line_no, ingested_at FROM exposure_rows
  UNION ALL SELECT 'CTD_pheno_term_ixns', file_name, line_no, ingested_at FROM pheno_lines
            WHERE line IS NOT NULL AND line <> '' AND NOT starts_with(line, '#')
)
SELECT source, date_trunc('hour', ingested_at) AS hour, count(DISTINCT (file_name, line_no))::BIGINT AS lines
FROM landed GROUP BY ALL"""
STREAM_GRAPH_MERGE_SQL = _with(GRAPH_CTES, """
, arrivals AS (
  SELECT src, dst, predicate, source, pubmed_ids FROM (
    SELECT *, row_number() OVER (PARTITION BY src, dst, predicate, source
                                 ORDER BY ingested_at, source_rank, file_name, line_no) AS r
    FROM (SELECT coalesce(nullif(head_id, ''), head) AS src, coalesce(nullif(tail_id, ''), tail) AS dst, predicate,
                 source, pubmed_ids, ingested_at, source_rank, file_name, line_no FROM cand))
  WHERE r = 1
)
SELECT src, dst, predicate, source, pubmed_ids FROM graph_edges
UNION ALL
SELECT a.* FROM arrivals a ANTI JOIN graph_edges g USING (src, dst, predicate, source)""")
SQL_OVER_GRAPH_SQL = _with(GRAPH_CTES, """
SELECT head AS chemical, predicate, count(*)::BIGINT AS edges, sum(len(evidence))::BIGINT AS citations
FROM hop WHERE contains(lower(tail), 'disease') GROUP BY head, predicate""")

FEED_INVENTORY_SQL = """
WITH landed AS (
  SELECT 'CTD_chemicals_diseases' AS source, file_name, line_no, ingested_at, true AS data FROM chem_disease_rows
  UNION ALL SELECT 'CTD_exposure_events', file_name, line_no, ingested_at, true FROM exposure_rows
  UNION ALL SELECT 'CTD_pheno_term_ixns', file_name, line_no, ingested_at,
                   line IS NOT NULL AND line <> '' AND NOT starts_with(line, '#') FROM pheno_lines
)
SELECT source, file_name, regexp_extract(file_name, 'release=([^/]*)', 1) AS release,
       count(DISTINCT line_no) FILTER (WHERE data)::BIGINT AS lines,
       (count(*) - count(DISTINCT line_no))::BIGINT AS repeated,
       min(ingested_at) AS first_landed, max(ingested_at) AS last_landed
FROM landed GROUP BY source, file_name"""
LATE_FILES_SQL = """
WITH files AS (
  SELECT source, file_name, regexp_extract(file_name, 'release=([^/]*)', 1) AS release, min(ingested_at) AS landed
  FROM (SELECT 'CTD_chemicals_diseases' AS source, file_name, ingested_at FROM chem_disease_rows
        UNION ALL SELECT 'CTD_exposure_events', file_name, ingested_at FROM exposure_rows
        UNION ALL SELECT 'CTD_pheno_term_ixns', file_name, ingested_at FROM pheno_lines)
  GROUP BY source, file_name
)
SELECT f.source, f.file_name, f.release, f.landed, count(*)::BIGINT AS newer_before
FROM files f JOIN files g ON g.source = f.source AND g.release > f.release AND g.landed < f.landed
GROUP BY f.source, f.file_name, f.release, f.landed"""


def queries() -> dict[str, str]:
    """Reference SQL per job name."""
    return {
        "scan_chem_disease": SCAN_CHEM_DISEASE_SQL,
        "scan_exposure_events": SCAN_EXPOSURE_EVENTS_SQL,
        "scan_pheno_term": SCAN_PHENO_TERM_SQL,
        "feed_inventory": FEED_INVENTORY_SQL,
        "late_files": LATE_FILES_SQL,
        "quarantine_feed_rows": QUARANTINE_FEED_ROWS_SQL,
        "etl_funnel": ETL_FUNNEL_SQL,
        "chem_disease_triplets": CHEM_DISEASE_TRIPLETS_SQL,
        "exposure_triplets": EXPOSURE_TRIPLETS_SQL,
        "pheno_term_triplets": PHENO_TERM_TRIPLETS_SQL,
        "unified_triplets": UNIFIED_TRIPLETS_SQL,
        "unify_and_export": UNIFIED_TRIPLETS_SQL,
        "count_by_source": COUNT_BY_SOURCE_SQL,
        "count_by_predicate": COUNT_BY_PREDICATE_SQL,
        "predicate_source_matrix": PREDICATE_SOURCE_MATRIX_SQL,
        "citation_counts": CITATION_COUNTS_SQL,
        "release_new_triplets": RELEASE_NEW_TRIPLETS_SQL,
        "merged_evidence": MERGED_EVIDENCE_SQL,
        "build_nodes": BUILD_NODES_SQL,
        "build_edges": BUILD_EDGES_SQL,
        "merge_new_nodes": MERGE_NEW_NODES_SQL,
        "merge_new_edges": MERGE_NEW_EDGES_SQL,
        "load_graph": LOAD_GRAPH_SQL,
        "load_status": LOAD_STATUS_SQL,
        "graph_summary": GRAPH_SUMMARY_SQL,
        "dangling_edges": DANGLING_EDGES_SQL,
        "stale_stored_edges": STALE_STORED_EDGES_SQL,
        "node_name_drift": NODE_NAME_DRIFT_SQL,
        "stored_edge_evidence_gaps": STORED_EDGE_EVIDENCE_GAPS_SQL,
        "id_name_conflicts": ID_NAME_CONFLICTS_SQL,
        "split_phenotype_nodes": SPLIT_PHENOTYPE_NODES_SQL,
        "evidence_free_edges": EVIDENCE_FREE_EDGES_SQL,
        "node_degree": NODE_DEGREE_SQL,
        "top_hub_nodes": TOP_HUB_NODES_SQL,
        "chemical_profile": CHEMICAL_PROFILE_SQL,
        "top_chemicals_per_disease": TOP_CHEMICALS_PER_DISEASE_SQL,
        "conflicting_relations": CONFLICTING_RELATIONS_SQL,
        "cross_source_agreement": CROSS_SOURCE_AGREEMENT_SQL,
        "shared_outcome_chemical_pairs": SHARED_OUTCOME_CHEMICAL_PAIRS_SQL,
        "match_edges": MATCH_EDGES_SQL,
        "chemicals_causing": CHEMICALS_CAUSING_SQL,
        "outcomes_of_chemical": OUTCOMES_OF_CHEMICAL_SQL,
        "chemicals_treating": CHEMICALS_TREATING_SQL,
        "extract_patterns": EXTRACT_PATTERNS_SQL,
        "retrieve_evidence": RETRIEVE_EVIDENCE_SQL,
        "pattern_outcomes": PATTERN_OUTCOMES_SQL,
        "completion_retries": COMPLETION_RETRIES_SQL,
        "repeated_questions": REPEATED_QUESTIONS_SQL,
        "sql_over_graph": SQL_OVER_GRAPH_SQL,
        "stream_landing_counts": STREAM_LANDING_COUNTS_SQL,
        "stream_unified_triplets": UNIFIED_TRIPLETS_SQL,
        "stream_graph_merge": STREAM_GRAPH_MERGE_SQL,
    }
