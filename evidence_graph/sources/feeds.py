"""Feed sources: landed feed tables, raw CSV feed files and the three typed feed scans.

A *landed* feed is a table with one row per physical line of a feed file, keyed by
``(file_name, line_no)`` and stamped with ``ingested_at``. The chemical–disease and exposure
feeds land already split into their named columns; the chemical–phenotype feed lands as raw
text lines that are parsed here. Raw CSV files (plain or gzipped) can be landed into the same
shape with :func:`land_csv_files`, so one set of operators serves files and tables alike.

File order is ``(file_name, line_no)``. Lines delivered twice are identical copies; the scans
keep one of each.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evidence_graph.functions.text import present
from evidence_graph.session import path_exists

log = logging.getLogger(__name__)

LINE_KEY = ["file_name", "line_no"]

# Column names of the chemical–disease feed, in file order.
CHEM_DISEASE_COLUMNS = (
    "chemicalname", "chemicalid", "casrn", "diseasename", "diseaseid", "directevidence",
    "inferencegenesymbol", "inferencescore", "omimids", "pubmedids",
)

# Column names of the exposure-event feed, in file order.
EXPOSURE_COLUMNS = (
    "exposurestressorname", "exposurestressorid", "stressorsourcecategory",
    "stressorsourcedetails", "numberofstressorsamples", "stressornotes", "numberofreceptors",
    "receptors", "receptornotes", "smokingstatus", "age", "ageunitsofmeasurement",
    "agequalifier", "sex", "race", "methods", "detectionlimit", "detectionlimituom",
    "detectionfrequency", "medium", "exposuremarker", "exposuremarkerid", "markerlevel",
    "markerunitsofmeasurement", "markermeasurementstatistic", "assaynotes", "studycountries",
    "stateorprovince", "citytownregionarea", "exposureeventnotes", "outcomerelationship",
    "diseasename", "diseaseid", "phenotypename", "phenotypeid", "phenotypeactiondegreetype",
    "anatomy", "exposureoutcomenotes", "reference", "associatedstudytitles",
    "enrollmentstartyear", "enrollmentendyear", "studyfactors", "extra",
)

# Column names of the chemical–phenotype interaction feed, in file order.
PHENO_TERM_COLUMNS = (
    "chemicalname", "chemicalid", "casrn", "phenotypename", "phenotypeid", "comentionedterms",
    "organism", "organismid", "interaction", "interactionactions", "anatomyterms",
    "inferencegenesymbols", "pubmedids", "extra",
)


@dataclass(frozen=True)
class Feed:
    """One source feed: its graph source name, precedence rank, landed table and columns."""

    source: str
    rank: int
    table: str
    columns: tuple[str, ...]
    lands_as_lines: bool


CHEM_DISEASE = Feed("CTD_chemicals_diseases", 0, "chem_disease_rows", CHEM_DISEASE_COLUMNS, False)
EXPOSURE = Feed("CTD_exposure_events", 1, "exposure_rows", EXPOSURE_COLUMNS, False)
PHENO_TERM = Feed("CTD_pheno_term_ixns", 2, "pheno_lines", PHENO_TERM_COLUMNS, True)

# Feeds in precedence order: an earlier feed wins every cross-feed tie.
FEEDS = (CHEM_DISEASE, EXPOSURE, PHENO_TERM)
SOURCES = tuple(f.source for f in FEEDS)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def landed_table(spark: SparkSession, tables_dir: str, feed: Feed) -> DataFrame:
    """The landed table of a feed; an empty one, with a warning, if the folder has none.

    A table that exists but cannot be read is an error, as results without it would be wrong.
    """
    if path_exists(spark, os.path.join(tables_dir, f"{feed.table}.parquet")):
        return read_table(spark, tables_dir, feed.table)
    log.warning("feed table %s not found in %s; skipped", feed.table, tables_dir)
    columns = ("line",) if feed.lands_as_lines else feed.columns
    return spark.createDataFrame([], ", ".join(["file_name string, line_no bigint, ingested_at timestamp",
                                                *[f"{c} string" for c in columns]]))


def is_data_line(line: str | Column) -> Column:
    """A physical line carries data unless it is empty or starts with '#'."""
    c = F.col(line) if isinstance(line, str) else line
    return c.isNotNull() & (c != F.lit("")) & ~c.startswith("#")


# A field runs to the next comma outside double quotes; an unclosed quote runs to the line's end.
FIELD = r',((?:[^,"]++|"[^"]*+(?:"|$))*+)'


def parse_csv_lines(lines: DataFrame, columns: tuple[str, ...], line_col: str = "line") -> DataFrame:
    """Parse landed text lines into named string columns.

    Empty lines and lines starting with '#' are skipped; a '#' later in a line is text.
    Short rows are null-filled, fields past the last column are ignored. Values are returned
    as read (NA tokens are not yet nulled). A field wholly in quotes loses them, and its doubled
    quotes become single ones; other fields keep their exact text, spaces included.
    """
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col(line_col)), F.lit(FIELD), F.lit(1))

    def value(i: int) -> Column:
        field = F.get(F.col("_fields"), F.lit(i))
        quoted = field.rlike(r'(?s)^".*"$') & (F.length(field) > 1)
        return F.when(quoted, F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))).otherwise(field)

    keep = [c for c in lines.columns if c != line_col]
    return (
        lines.filter(is_data_line(line_col))
        .select(*keep, fields.alias("_fields"))
        .select(*keep, *[value(i).alias(c) for i, c in enumerate(columns)])
    )


def line_blocks(lines: DataFrame, *by: str) -> DataFrame:
    """Which lines there are, per ``by`` and file, as bitmaps of 32,768 consecutive line numbers each."""
    line = F.col("line_no").cast("bigint")
    return lines.groupBy(*by, "file_name", F.bitmap_bucket_number(line).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(line)).alias("lines"), F.count(F.lit(1)).alias("rows"))


def distinct_lines(rows: DataFrame) -> DataFrame:
    """One row per (file_name, line_no).

    Only blocks of lines in which some line was delivered twice are shuffled to drop the copies.
    """
    repeated = line_blocks(rows).filter(F.col("rows") > F.bitmap_count("lines")).select(
        F.col("file_name").alias("_file"), F.col("block").alias("_block"), F.lit(True).alias("_repeated"))
    own = F.bitmap_bucket_number(F.col("line_no").cast("bigint"))
    # One row for thousands of lines: small enough to broadcast.
    marked = rows.join(F.broadcast(repeated), F.col("file_name").eqNullSafe(F.col("_file")) & own.eqNullSafe(F.col("_block")), "left")
    return (marked.filter("_repeated is null").select(*rows.columns)
            .unionByName(marked.filter("_repeated").select(*rows.columns).dropDuplicates(LINE_KEY)))


def scan_rows(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Typed feed table: one row per (file_name, line_no), NA tokens turned into nulls."""
    return distinct_lines(rows).select(
        "file_name", F.col("line_no").cast("bigint").alias("line_no"),
        *[present(c).alias(c) for c in columns],
    )


def scan_chem_disease(rows: DataFrame) -> DataFrame:
    """The chemical–disease feed as a typed table of its ten named string columns."""
    return scan_rows(rows, CHEM_DISEASE_COLUMNS)


def scan_exposure_events(rows: DataFrame) -> DataFrame:
    """The exposure-event feed as a typed table of its 44 named string columns."""
    return scan_rows(rows, EXPOSURE_COLUMNS)


def scan_pheno_term(lines: DataFrame) -> DataFrame:
    """The raw chemical–phenotype lines parsed into the feed's 14 named string columns."""
    return scan_rows(parse_csv_lines(lines, PHENO_TERM_COLUMNS), PHENO_TERM_COLUMNS)


def feed_rows(spark: SparkSession, tables_dir: str, feed: Feed) -> DataFrame:
    """The landed rows of a feed with its named columns (pheno lines parsed, comments dropped)."""
    df = landed_table(spark, tables_dir, feed)
    if feed.lands_as_lines:
        return parse_csv_lines(df, feed.columns)
    return df


def land_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Land raw CSV feed files (plain or gzipped) as ``file_name, line_no, ingested_at, line``.

    ``line_no`` is the 1-based physical line within its file. Lines are numbered within each
    file block (a split of at most the configured split size, read in order by one task);
    each block's offset is the running total of the line counts of the blocks before it in
    the same file, computed over one row per block. No task ever holds a whole file.
    ``ingested_at`` is the file's modification time.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("_metadata.file_modification_time").alias("ingested_at"),
        F.col("value").alias("line"),
    )
    in_block = raw.withColumn(
        "_i", F.row_number().over(Window.partitionBy("file_name", "_block").orderBy("_pos")))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        in_block.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .select("file_name", "_block", "_offset")
    )
    return in_block.join(offsets, ["file_name", "_block"]).select(
        "file_name", (F.col("_offset") + F.col("_i")).cast("bigint").alias("line_no"), "ingested_at", "line",
    )


def land_feed_directory(spark: SparkSession, directory: str) -> dict[str, DataFrame]:
    """Find and land the feeds of a directory, keyed by source name.

    A feed is ``<source>.csv`` or ``<source>.csv.gz``; an existing ``.csv`` wins over its
    ``.csv.gz``. A feed with neither is skipped with a warning. Lines are parsed into the
    feed's named columns.
    """
    found: dict[str, DataFrame] = {}
    for feed in FEEDS:
        plain = os.path.join(directory, f"{feed.source}.csv")
        packed = plain + ".gz"
        path = plain if path_exists(spark, plain) else packed if path_exists(spark, packed) else None
        if path is None:
            log.warning("feed %s not found in %s; skipped", feed.source, directory)
            continue
        found[feed.source] = parse_csv_lines(land_csv_files(spark, path), feed.columns)
    return found


def land_feed_files(spark: SparkSession, directory: str, tables_dir: str) -> None:
    """Land the feed files of a directory as the tables that all jobs read.

    A feed's files are ``<source>.csv``, ``<source>.csv.gz`` or a folder ``<source>`` of such
    files, whose order is that of their paths. Files have no header; empty lines and lines
    starting with '#' hold no data. Feeds that land as lines keep them raw. In the others a
    value in quotes may hold line breaks, so one task reads a whole file, and ``line_no`` gives
    the order of records, not their number. A feed without files is skipped with a warning; a
    file that cannot be read is an error.
    """
    for feed in FEEDS:
        places = [os.path.join(directory, feed.source + end) for end in (".csv", ".csv.gz", "")]
        path = next((p for p in places if path_exists(spark, p)), None)
        if path is None:
            log.warning("feed %s not found in %s; skipped", feed.source, directory)
            continue
        if feed.lands_as_lines:
            rows = land_csv_files(spark, path)
        else:
            rows = spark.read.csv(
                path, schema=", ".join(f"{c} string" for c in feed.columns), multiLine=True, escape='"', comment="#", lineSep="\n",
                recursiveFileLookup=True,
            ).select(F.col("_metadata.file_path").alias("file_name"), F.monotonically_increasing_id().alias("line_no"),
                     F.col("_metadata.file_modification_time").alias("ingested_at"), *feed.columns)
        rows.write.parquet(os.path.join(tables_dir, f"{feed.table}.parquet"))
