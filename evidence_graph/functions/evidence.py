"""Citation lists and relation predicates, as native column expressions.

The three feeds state a relation in three different vocabularies; each classifier maps one
vocabulary onto the closed predicate set of the graph.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from evidence_graph.functions.text import col, norm, present, strip

# The closed set of relation predicates an edge may carry.
PREDICATES = (
    "CAUSES", "TREATS", "ASSOCIATED_WITH", "INCREASES", "DECREASES", "LINKED_TO",
    "MARKER_MECHANISM",
)

# The closed set of node types.
NODE_TYPES = ("Chemical", "Disease", "Phenotype")


def parse_pubmed_ids(c: str | Column) -> Column:
    """Split a pipe-joined citation cell into an array of ids.

    Items are stripped and empty items dropped; order and repeats are kept. A missing cell
    gives an empty array, never null.
    """
    items = F.split(present(c), r"\|")
    cleaned = F.filter(F.transform(items, lambda x: strip(x)), lambda x: x != F.lit(""))
    return F.coalesce(cleaned, F.array().cast("array<string>"))


def classify_direct_evidence(c: str | Column) -> Column:
    """Chemical–disease evidence type: exact match after strip and lowercase.

    The classifiers take a cell whose missing values are already null (see ``present``).

    'marker/mechanism' is MARKER_MECHANISM, 'therapeutic' is TREATS; anything else,
    a pipe-joined pair of both included, and a missing cell are ASSOCIATED_WITH.
    """
    v = norm(c)
    return (
        F.when(v == "marker/mechanism", F.lit("MARKER_MECHANISM"))
        .when(v == "therapeutic", F.lit("TREATS"))
        .otherwise(F.lit("ASSOCIATED_WITH"))
    )


def classify_outcome(c: str | Column) -> Column:
    """Exposure outcome text: ordered substring rules on the stripped, lowered text.

    Contains 'cause' is CAUSES; else 'associated' or 'association' is ASSOCIATED_WITH;
    else, a missing cell included, LINKED_TO. Negation is not understood: 'not associated'
    is ASSOCIATED_WITH and 'because' is CAUSES.
    """
    v = norm(c)
    return (
        F.when(v.contains("cause"), F.lit("CAUSES"))
        .when(v.contains("associated") | v.contains("association"), F.lit("ASSOCIATED_WITH"))
        .otherwise(F.lit("LINKED_TO"))
    )


def classify_action(c: str | Column) -> Column:
    """Chemical–phenotype interaction: the first listed action decides.

    The text before the first '^' (all of it when there is none), stripped and lowered:
    'increases' is INCREASES; 'decreases' or 'inhibits' DECREASES; 'causes' CAUSES;
    anything else, missing included, ASSOCIATED_WITH. Later actions are ignored.
    """
    v = norm(F.substring_index(col(c), "^", 1))
    return (
        F.when(v == "increases", F.lit("INCREASES"))
        .when(v.isin("decreases", "inhibits"), F.lit("DECREASES"))
        .when(v == "causes", F.lit("CAUSES"))
        .otherwise(F.lit("ASSOCIATED_WITH"))
    )


def node_key(id_col: str | Column, name_col: str | Column) -> Column:
    """Graph key of an endpoint: its id, or its name when the id is null or empty.

    Ids and names share one case-sensitive key space; ids are never normalised.
    """
    i = col(id_col)
    return F.coalesce(F.when(i != F.lit(""), i), col(name_col))
