"""A graph stored as Parquet files, with what its queries need beside it.

Every load adds one part to each table of the store:

* ``nodes`` and ``edges`` (edges partitioned by source), hashed into buckets by their keys, so that
  a merge brings the new rows to the stored ones and leaves the stored ones where they are;
* ``names``: each node under every three characters in a row of its lowercased name, so that a
  search for a term reads only the names that have the term's rarest three characters;
* ``totals``: how many edges each node has by end and predicate, so that matches are counted
  without listing them;
* ``loose``: edges that lack a node at one end. They match nothing until a later load brings it.

A manifest names the parts that make up the graph. It is written last, as one file, so a reader
sees the graph before a load or after it and nothing between. What a stopped load leaves behind is
named by no manifest and never read. There may be many readers, but one load at a time.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evidence_graph.functions.text import lower, pieces
from evidence_graph.operators import graph as G
from evidence_graph.operators.match import name_contains
from evidence_graph.session import hadoop_path

NODE_SCHEMA = "ontology_id string, name string, node_type string"
EDGE_SCHEMA = "src string, dst string, predicate string, source string, pubmed_ids array<string>"
# Schema and bucket columns of each table of a part, as stored.
TABLES = {
    "nodes": (NODE_SCHEMA, ["ontology_id"]),
    "edges": (EDGE_SCHEMA.replace("source string, ", ""), ["src", "dst", "predicate"]),
    "names": (f"piece string, {NODE_SCHEMA}", ["piece"]),
    "totals": ("ontology_id string, end string, predicate string, edges long", ["ontology_id"]),
    "loose": (EDGE_SCHEMA, ["src", "dst", "predicate"]),
}
ROWS_PER_BUCKET = 2_000_000
# Characters of the pieces by which names are found.
PIECE = 3


class GraphStore:
    """The newest complete graph in a folder; the folder may be empty or not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.version, self.manifest = self._newest()

    # --- manifests

    def _newest(self) -> tuple[int, dict]:
        folder, fs = hadoop_path(self.spark, os.path.join(self.path, "manifests"))
        found = fs.listStatus(folder) if fs.exists(folder) else []
        names = sorted(f.getPath().getName() for f in found if f.getPath().getName().endswith(".json"))
        if not names:
            return 0, {"buckets": 0, "parts": {}, "loose": None, "nodes": 0, "edges": {}}
        file, fs = hadoop_path(self.spark, os.path.join(self.path, "manifests", names[-1]))
        stream = fs.open(file)
        try:
            return int(names[-1][:-5]), json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _publish(self, manifest: dict) -> None:
        """Write the manifest under another name first, so that it appears whole."""
        folder = os.path.join(self.path, "manifests")
        draft, fs = hadoop_path(self.spark, os.path.join(folder, f"_draft-{uuid.uuid4().hex}"))
        stream = fs.create(draft, False)
        stream.write(bytearray(json.dumps(manifest).encode()))
        stream.close()
        final, _ = hadoop_path(self.spark, os.path.join(folder, f"{self.version + 1:09d}.json"))
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"another load has changed the graph in {self.path}")
        self.version, self.manifest = self.version + 1, manifest

    # --- tables

    def _folder(self, table: str, part: str, source: str | None = None) -> str:
        return os.path.join(self.path, table, f"part={part}", *([f"source={source}"] if source else []))

    def _write(self, df: DataFrame, table: str, part: str, buckets: int) -> None:
        """Write one table of a part; Spark writes buckets only through a table name, which is dropped again."""
        _, keys = TABLES[table]
        name = f"graph_part_{uuid.uuid4().hex}"
        # Rebalancing splits a common key, such as the letters "dis", over several tasks.
        writer = (df.hint("rebalance", buckets, *keys).write.format("parquet").bucketBy(buckets, *keys).sortBy(*keys)
                  .option("path", self._folder(table, part)))
        (writer.partitionBy("source") if table == "edges" else writer).saveAsTable(name)
        self.spark.sql(f"DROP TABLE {name}")

    def bucketed(self, table: str, part: str, source: str | None = None) -> DataFrame:
        """One table of a part, read with its buckets.

        For joins and lookups in this one part. Spark may group a union of such tables without
        bringing equal keys together, so whole tables are read as plain files.
        """
        schema, keys = TABLES[table]
        name = f"graph_part_{uuid.uuid4().hex}"
        folder = self._folder(table, part, source).replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet CLUSTERED BY ({', '.join(keys)}) "
                       f"INTO {self.manifest['buckets']} BUCKETS LOCATION '{folder}'")
        df = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")
        return df

    def _all(self, table: str, schema: str) -> DataFrame:
        folders = [self._folder(table, part) for part in self.manifest["parts"]]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(f"{schema}, part string").option("basePath", os.path.join(self.path, table))
                .parquet(*folders).drop("part"))

    def _loose(self, part: str) -> DataFrame:
        return self.spark.read.schema(EDGE_SCHEMA).parquet(self._folder("loose", part))

    def nodes(self) -> DataFrame:
        return self._all("nodes", NODE_SCHEMA).select(*G.NODE_COLUMNS)

    def edges(self, source: str | None = None) -> DataFrame:
        edges = self._all("edges", EDGE_SCHEMA).select(*G.EDGE_COLUMNS)
        return edges if source is None else edges.filter(F.col("source") == source)

    def names(self) -> DataFrame:
        """Nodes under each three characters in a row of their lowercased name (piece)."""
        return self._all("names", TABLES["names"][0])

    def totals(self) -> DataFrame:
        """Edges between stored nodes, by node, end (head or tail) and predicate."""
        return self._all("totals", TABLES["totals"][0]).groupBy("ontology_id", "end", "predicate").agg(F.sum("edges").alias("edges"))

    def named(self, term: str) -> DataFrame:
        """Nodes whose lowercased name contains the lowercased term.

        Reads the names under one piece of the term, the one that the fewest names have. Terms of
        fewer than three characters have no piece; for them all nodes are read.
        """
        own = sorted({term.lower()[i:i + PIECE] for i in range(len(term.lower()) - PIECE + 1)})
        if not own:
            return self.nodes().filter(name_contains("name", term))
        held = {r.piece: r["count"] for r in self.names().filter(F.col("piece").isin(own)).groupBy("piece").count().collect()}
        rarest = min(own, key=lambda p: (held.get(p, 0), p))
        found = [self.bucketed("names", part).filter((F.col("piece") == rarest) & name_contains("name", term)).select(*G.NODE_COLUMNS)
                 for part in self.manifest["parts"]]
        return reduce(DataFrame.unionByName, found)

    def summary(self) -> DataFrame:
        """One row: node and edge totals, as counted when they were stored."""
        return self.spark.createDataFrame([(self.manifest["nodes"], sum(self.manifest["edges"].values()))], "nodes long, edges long")

    # --- loading

    def new_nodes(self, built: DataFrame) -> DataFrame:
        """Built nodes whose key is not stored; no stored row is moved."""
        for part in self.manifest["parts"]:
            built = built.join(self.bucketed("nodes", part).select("ontology_id"), "ontology_id", "left_anti")
        return built

    def new_edges(self, built: DataFrame, source: str) -> DataFrame:
        """Built edges of one source whose key is not stored; no stored row is moved."""
        keys = TABLES["edges"][1]
        for part, sources in self.manifest["parts"].items():
            if source in sources:
                built = built.join(self.bucketed("edges", part, source).select(*keys), keys, "left_anti")
        return built

    def add(self, nodes: DataFrame, edges: DataFrame, unchecked: DataFrame | None = None) -> None:
        """Store new nodes and edges and publish them together.

        All ends of ``edges`` must be stored or new nodes; those of ``unchecked`` edges may be missing.
        """
        edges = edges.select(*G.EDGE_COLUMNS)
        if unchecked is not None:
            edges = edges.unionByName(unchecked.select(*G.EDGE_COLUMNS))
        self._add(nodes, edges, unchecked, self.manifest)

    def compact(self) -> None:
        """Write the whole graph as a single part, after many loads; the old parts stay in the folder."""
        self._add(self.nodes(), self.edges(), self.edges(), self.manifest | {"parts": {}, "loose": None, "nodes": 0, "edges": {}})

    def _add(self, nodes: DataFrame, edges: DataFrame, unchecked: DataFrame | None, before: Mapping) -> None:
        part = uuid.uuid4().hex
        buckets = before["buckets"]
        self._write(nodes.select(*G.NODE_COLUMNS), "nodes", part, buckets)
        self._write(edges, "edges", part, buckets)
        added = GraphView(self, {**before, "parts": {part: []}})
        sources = {r.source: r["count"] for r in added.edges().groupBy("source").count().collect()}
        n_nodes = added.nodes().count()
        if not n_nodes and not sources and before["parts"]:
            return
        after = {**before, "parts": {**before["parts"], part: sorted(sources)}, "loose": part, "nodes": before["nodes"] + n_nodes,
                 "edges": {s: before["edges"].get(s, 0) + sources.get(s, 0) for s in {*before["edges"], *sources}}}
        whole = GraphView(self, after)
        self._write(added.nodes().select(F.explode(pieces(lower("name"), PIECE)).alias("piece"), *G.NODE_COLUMNS), "names", part, buckets)

        waiting = self._loose(before["loose"]) if before["loose"] else self.spark.createDataFrame([], EDGE_SCHEMA)
        doubtful = waiting if unchecked is None else waiting.unionByName(unchecked.select(*G.EDGE_COLUMNS))
        self._write(G.edges_without_nodes(doubtful, whole.nodes()), "loose", part, buckets)
        loose = self._loose(part)
        change = G.edge_totals(added.edges().select("src", "dst", "predicate").unionByName(waiting.select("src", "dst", "predicate")))
        change = change.unionByName(G.edge_totals(loose).withColumn("edges", -F.col("edges")))
        self._write(change.groupBy("ontology_id", "end", "predicate").agg(F.sum("edges").alias("edges")).filter("edges != 0"),
                    "totals", part, buckets)
        self._publish(after)


class GraphView(GraphStore):
    """The tables of a store as a manifest that is not published yet describes them."""

    def __init__(self, store: GraphStore, manifest: dict):
        self.spark, self.path, self.version, self.manifest = store.spark, store.path, store.version, manifest


def load_into(store: GraphStore, triplets: DataFrame, sources: Sequence[str], base_nodes: DataFrame | None = None,
              base_edges: DataFrame | None = None) -> None:
    """Merge the triplets of ``sources`` into the store, insert-only, as one change of the graph.

    A new store begins with the base graph, if one is given. ``triplets`` must be stored, as they are
    read several times.
    """
    pending = triplets.filter(F.col("source").isin(*sources))
    nodes = G.build_nodes(pending)
    built = {s: G.build_edges(triplets.filter(F.col("source") == s)) for s in sources}
    if store.manifest["parts"]:
        edges = [store.new_edges(e, s) for s, e in built.items()]
        if edges:
            store.add(store.new_nodes(nodes), reduce(DataFrame.unionByName, edges))
        return
    store.manifest["buckets"] = max(8, -(-triplets.count() // ROWS_PER_BUCKET))
    edges = reduce(DataFrame.unionByName, built.values(), store.edges())
    if base_nodes is not None:
        nodes = base_nodes.select(*G.NODE_COLUMNS).unionByName(G.new_nodes(nodes, base_nodes))
    if base_edges is not None:
        edges = G.new_edges(edges, base_edges)
    store.add(nodes, edges, base_edges)
