"""Shared fixtures: a local Spark session, the test-data folder, and hand-made feed tables.

The folder holding the generated tables (``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``) is
read from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from evidence_graph.sources.feeds import CHEM_DISEASE_COLUMNS, EXPOSURE_COLUMNS

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
# Python workers started by Spark inherit this, so they can import the package too.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (REPO, os.environ.get("PYTHONPATH")) if p)
os.environ.setdefault("TZ", "UTC")


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="evidence-graph-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("evidence_graph_tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def workdir(tmp_path) -> str:
    return str(tmp_path)


T0 = dt.datetime(2026, 4, 2, 3, 0, 0)

# Golden chemical–disease rows (made up for the tests), in file order: name, id, disease,
# disease id, evidence, citations.
CHEM_DISEASE_GOLDEN = [
    ("Lead", "C1", "Alopecia", "MESH:D1", "marker/mechanism", "11|12"),
    ("Lead", "C1", "Alopecia", "MESH:D1", None, "13"),
    ("Lead", "C1", "Alopecia", "MESH:D1", None, "14"),
    ("LEAD", "C1", "Alopecia", "MESH:D1", None, "15"),
    (" Metformin ", "C2", "Diabetes Mellitus", "MESH:D2", " Therapeutic ", "21| 22||21"),
    ("Arsenic", None, "Asthma", "MESH:D3", "marker/mechanism|therapeutic", None),
    ("Ethanol", "C4", " ethanol", "MESH:D4", None, "31"),
    (None, "C5", "Asthma", "MESH:D3", None, "32"),
]

# Golden exposure rows (made up for the tests): stressor, id, outcome, disease, disease id,
# phenotype, phenotype id, refs.
EXPOSURE_GOLDEN = [
    ("Lead", "C1", "causes", "Alopecia", "MESH:D1", None, None, "41"),
    ("Lead", "C1", "causes", "Alopecia", "MESH:D1", "hair growth", "GO:1", "42"),
    ("Lead", "C1", "not associated", "Alopecia", "MESH:D1", None, None, "43"),
    ("Arsenic", "C3", "positive correlation", None, None, "apoptosis", "GO:2", "44"),
    ("Arsenic", "C3", "causes", None, None, None, None, "45"),
    ("Ethanol", "C4", None, "ETHANOL", "MESH:D4", None, None, "46"),
]

# Golden chemical–phenotype lines as CSV text (14 fields), after a comment header.
PHENO_GOLDEN = [
    "# Chemical-phenotype interactions (made up for the tests)",
    "#",
    "",
    "Arsenic,C3,,apoptosis,GO:2,,,,,increases^phenotype|decreases^activity,,,51,",
    "Arsenic,C3,,apoptosis,GO:2,,,,,inhibits^phenotype,,,52,",
    "Arsenic,C3,,apoptosis,GO:2,,,,,decreases^phenotype,,,53,",
    "Plumbum,C1,,hair growth,GO:1,,,,,affects^cotreatment|increases^phenotype,,,54,",
    "Lead,C1,,,GO:3,,,,,increases^phenotype,,,55,",
]


def chem_disease_rows(rows, file_name="ctd_chemicals_diseases/release=2026-04/part-0.csv.gz", start=1):
    out = []
    for i, (name, cid, dis, did, de, pm) in enumerate(rows):
        values = dict.fromkeys(CHEM_DISEASE_COLUMNS)
        values.update(chemicalname=name, chemicalid=cid, diseasename=dis, diseaseid=did, directevidence=de,
                      pubmedids=pm)
        out.append((file_name, start + i, T0 + dt.timedelta(seconds=i), *values.values()))
    return out


def exposure_rows(rows, file_name="ctd_exposure_events/release=2026-04/part-0.csv.gz", start=1):
    out = []
    for i, (name, sid, outcome, dis, did, ph, phid, ref) in enumerate(rows):
        values = dict.fromkeys(EXPOSURE_COLUMNS)
        values.update(exposurestressorname=name, exposurestressorid=sid, outcomerelationship=outcome,
                      diseasename=dis, diseaseid=did, phenotypename=ph, phenotypeid=phid, reference=ref)
        out.append((file_name, start + i, T0 + dt.timedelta(seconds=i), *values.values()))
    return out


def pheno_lines(lines, file_name="ctd_pheno_term_ixns/release=2026-04/part-0.csv.gz", start=1):
    return [(file_name, start + i, T0 + dt.timedelta(seconds=i), line) for i, line in enumerate(lines)]


def write_tables(spark, folder, chem=None, exposure=None, pheno=None, nodes=(), edges=(), questions=(),
                 completions=()):
    """Write the input tables of one folder as Parquet files."""
    feed_schema = "file_name string, line_no bigint, ingested_at timestamp, "
    tables = {
        "chem_disease_rows": (chem, feed_schema + ", ".join(f"{c} string" for c in CHEM_DISEASE_COLUMNS)),
        "exposure_rows": (exposure, feed_schema + ", ".join(f"{c} string" for c in EXPOSURE_COLUMNS)),
        "pheno_lines": (pheno, feed_schema + "line string"),
        "graph_nodes": (list(nodes), "ontology_id string, name string, node_type string"),
        "graph_edges": (list(edges), "src string, dst string, predicate string, source string, pubmed_ids array<string>"),
        "questions": (list(questions), "question_id bigint, asked_at timestamp, question string"),
        "completions": (list(completions),
                         "question_id bigint, attempt int, created_at timestamp, model string, completion string"),
    }
    for name, (rows, schema) in tables.items():
        if rows is None:
            continue
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture(scope="session")
def golden_dir(spark):
    folder = tempfile.mkdtemp(prefix="evidence-graph-golden-")
    return write_tables(
        spark, folder,
        chem=chem_disease_rows(CHEM_DISEASE_GOLDEN),
        exposure=exposure_rows(EXPOSURE_GOLDEN),
        pheno=pheno_lines(PHENO_GOLDEN),
    )
