"""A warehouse of catalog tables in four layers: raw, staging, marts, snapshots.

Tables are external Parquet tables whose location is one version folder.  An
append adds files to the current version in place; every other write makes a
new version folder and then points the table at it, so a reader never sees a
half-written table and old versions stay readable until their owner removes
them.  A partitioned table switches partition by partition: a merge rewrites
only the partitions that its batch touches.  Staging relations are views.

A named warehouse also keeps a registry of its relations beside their files.
A session whose catalog does not know the name, such as one of a new process
with an in-memory catalog, finds everything there.  One job writes at a time.
"""

from __future__ import annotations

import time
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from fxmart.operators.staging import sql_literal
from fxmart.session import checkpoint_root, run_folder

LAYERS = ("raw", "staging", "marts", "snapshots")
#: One row for each table, view or replaced partition; the latest entry of each counts.
REGISTRY = (
    "entry long, layer string, relation string, part string, columns string, "
    "partition_column string, partition_value string, location string, view string"
)


class Warehouse:
    """Catalog databases ``<name>_<layer>`` under ``root``.

    An existing ``name`` opens that warehouse where it lies and goes on with
    its tables; a new one creates it.  A named warehouse lies under
    ``spark.checkpoint.dir`` unless ``root`` is given, which then has to be
    given each time that a new process opens it.  Without a name, a fresh
    warehouse serves a single run.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, name: str | None = None):
        self.spark = spark
        self.named = name is not None
        self.name = name or f"fxmart_{uuid.uuid4().hex[:10]}"
        if spark.catalog.databaseExists(self.db("raw")):
            self.root = spark.catalog.getDatabase(self.db("raw")).locationUri.rpartition("/")[0]
            # This session may still know the files from before another one wrote.
            for layer in LAYERS:
                for table in spark.catalog.listTables(self.db(layer)) if self.named else []:
                    if not table.isTemporary:
                        spark.catalog.refreshTable(self.table_name(layer, table.name))
            return
        if not root:
            root = f"{checkpoint_root(spark)}/fxmart/warehouses/{name}" if self.named else run_folder(spark, "warehouse")
        self.root = root.rstrip("/")
        for layer in LAYERS:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.db(layer)} LOCATION '{self.root}/{layer}'")
        if self.named:
            self._restore()

    # names and paths
    def db(self, layer: str) -> str:
        return f"{self.name}_{layer}"

    def table_name(self, layer: str, table: str) -> str:
        return f"{self.db(layer)}.{table}"

    def new_version(self, table: str, layer: str = "raw") -> str:
        """A folder that no version of the table has used."""
        return f"{self.root}/{layer}/{table}/v-{uuid.uuid4().hex[:16]}"

    def scratch_path(self, label: str) -> str:
        return f"{self.root}/scratch/{label}-{uuid.uuid4().hex[:8]}"

    def has(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.table_name(layer, table))

    def table(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.table_name(layer, table))

    def raw(self, table: str) -> DataFrame:
        return self.table("raw", table)

    def mart(self, table: str) -> DataFrame:
        return self.table("marts", table)

    def has_raw(self, table: str) -> bool:
        return self.has("raw", table)

    # registry
    def _record(self, rows: list[dict]) -> None:
        if self.named:
            names = [field.split()[0] for field in REGISTRY.split(", ")]
            entry = time.time_ns()
            values = [tuple((row | {"entry": entry}).get(c) for c in names) for row in rows]
            self.spark.createDataFrame(values, REGISTRY).coalesce(1).write.mode("append").json(f"{self.root}/registry")

    def _restore(self) -> None:
        """Define all recorded relations in a catalog that has none of them."""
        try:
            entries = self.spark.read.schema(REGISTRY).json(f"{self.root}/registry")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return
        latest = entries.groupBy("layer", "relation", "part").agg(F.max_by(F.struct(*entries.columns), "entry").alias("e")).select("e.*").collect()
        tables = {(r["layer"], r["relation"]): r for r in latest if r["part"] is None and r["view"] is None}
        for (layer, table), r in tables.items():
            partition = (r["partition_column"], r["partition_value"]) if r["partition_column"] else None
            self._define(layer, table, r["columns"], r["location"], partition)
        for r in latest:
            if r["part"] is not None and r["entry"] > tables[r["layer"], r["relation"]]["entry"]:
                self._point_partition(self.table_name(r["layer"], r["relation"]), r["partition_column"], r["part"], r["location"])
        for r in latest:
            if r["view"] is not None:
                self.spark.sql(f"CREATE OR REPLACE VIEW {self.table_name(r['layer'], r['relation'])} AS {r['view']}")

    # tables
    def _define(self, layer: str, table: str, columns: str, location: str, partition: tuple[str, str] | None) -> None:
        name = self.table_name(layer, table)
        if partition is None:
            self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{location}'")
            return
        part, value = partition
        self.spark.sql(
            f"CREATE TABLE {name} ({columns}, `{part}` string) USING parquet PARTITIONED BY (`{part}`) "
            f"LOCATION '{location}' TBLPROPERTIES ('partition.value' = {sql_literal(value)})"
        )
        self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")

    def _point_partition(self, name: str, part: str, value: str, location: str) -> None:
        spec = f"PARTITION (`{part}` = '{value}')"
        self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {spec} LOCATION '{location}'")
        self.spark.sql(f"ALTER TABLE {name} {spec} SET LOCATION '{location}'")

    def partition_of(self, layer: str, table: str) -> tuple[str, str] | None:
        """Name and SQL expression of the table's partition column, if it has one."""
        found = {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.table_name(layer, table)}").collect()}
        return (self.table(layer, table).columns[-1], found["partition.value"]) if "partition.value" in found else None

    def create_table(
        self, layer: str, table: str, rows: DataFrame, partition: tuple[str, str] | None = None
    ) -> DataFrame:
        """Create a table that holds ``rows``; it replaces one of that name.

        ``partition`` is (column name, SQL expression) of a text partition
        column that follows from the row.  The table keeps the expression, so
        later appends and merges find the partition by themselves.
        """
        path = self.new_version(table, layer)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
        if partition is None:
            rows.write.parquet(path)
        else:
            rows.withColumn(partition[0], F.expr(partition[1])).write.partitionBy(partition[0]).parquet(path)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table_name(layer, table)}")
        self._define(layer, table, columns, path, partition)
        part, value = partition or (None, None)
        self._record([{"layer": layer, "relation": table, "columns": columns, "location": path, "partition_column": part, "partition_value": value}])
        return self.table(layer, table)

    def create_raw(
        self, table: str, schema: T.StructType, seed: DataFrame | None = None, partition: tuple[str, str] | None = None
    ) -> DataFrame:
        """Create raw ``table``, empty or holding ``seed``; one that exists stays as it is."""
        if self.has_raw(table):
            return self.raw(table)
        rows = seed if seed is not None else self.spark.createDataFrame([], schema)
        return self.create_table("raw", table, rows.select(*schema.names), partition)

    def append(self, table: str, rows: DataFrame, layer: str = "raw") -> None:
        """Append rows to the current version in place, matched by column name."""
        partition = self.partition_of(layer, table)
        if partition:
            rows = rows.withColumn(partition[0], F.expr(partition[1]))
        rows.select(*self.table(layer, table).columns).write.insertInto(self.table_name(layer, table))

    def append_new(self, layer: str, table: str, rows: DataFrame, keys: list[str]) -> DataFrame:
        """Append the rows whose key the table does not hold yet; it is created if need be.

        So a job that runs again leaves the table as it was.  Keys are unique
        in ``rows`` and not null.
        """
        if self.has(layer, table):
            self.append(table, rows.join(self.table(layer, table).select(*keys), keys, "left_anti"), layer)
            return self.table(layer, table)
        return self.create_table(layer, table, rows)

    def write_version(self, table: str, rows: DataFrame, layer: str = "raw") -> DataFrame:
        """Write ``rows`` as the next version of a table without partitions and switch to it."""
        path = self.new_version(table, layer)
        old = self.table(layer, table)
        rows.select(*old.columns).write.parquet(path)
        self.spark.sql(f"ALTER TABLE {self.table_name(layer, table)} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(self.table_name(layer, table))
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in old.schema.fields)
        self._record([{"layer": layer, "relation": table, "columns": columns, "location": path}])
        return self.table(layer, table)

    def replace_partitions(self, table: str, rows: DataFrame, layer: str = "raw") -> DataFrame:
        """Write ``rows`` as the next version of the partitions they hold, and switch to them.

        Only the partitions present in ``rows`` are written; each one is
        pointed at its new folder (or added).  Untouched partitions keep
        their files, so a version costs the size of what changed.  Rows are
        written by the tasks that hold them (no shuffle by partition value),
        so a large partition is never funnelled through one task.
        """
        part, value = self.partition_of(layer, table)
        path = self.new_version(table, layer)
        name = self.table_name(layer, table)
        columns = [c for c in self.table(layer, table).columns if c != part]
        rows.select(*columns).withColumn(part, F.expr(value)).write.partitionBy(part).parquet(path)
        written = {v: f"{path}/{part}={v}" for v in self.written_partitions(path, part)}
        for v, location in written.items():
            self._point_partition(name, part, v, location)
        self.spark.catalog.refreshTable(name)
        self._record([{"layer": layer, "relation": table, "part": v, "partition_column": part, "location": x} for v, x in written.items()])
        return self.table(layer, table)

    def written_partitions(self, path: str, part: str) -> list[str]:
        """Values of ``part`` that have a folder under ``path``, from the file listing alone."""
        files = (
            self.spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.parquet")
            .option("recursiveFileLookup", "true")
            .load(path)
            .select(F.regexp_extract("path", f"/{part}=([^/]+)/[^/]+$", 1).alias("v"))
        )
        return [unquote(r["v"]) for r in files.where(F.col("v") != "").distinct().collect()]

    def overwrite_mart(self, table: str, rows: DataFrame) -> DataFrame:
        """Fully rebuild a mart table."""
        return self.create_table("marts", table, rows)

    def materialize(self, rows: DataFrame, label: str) -> DataFrame:
        """Write an intermediate result to the scratch folder and read it back.

        This cuts the lineage and gives the planner the real size of the
        result, so a small one is broadcast into the next join.
        """
        path = self.scratch_path(label)
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    # lookups and staging views
    def register_lookup(self, table: str, rows: DataFrame) -> str:
        """Keep a lookup as a catalog table that views can read; returns its name."""
        self.create_table("raw", f"lookup_{table}", rows)
        return self.table_name("raw", f"lookup_{table}")

    def view_name(self, view: str) -> str:
        return self.table_name("staging", view)

    def publish_view(self, view: str, sql: str) -> DataFrame:
        """Publish a staging relation as a view of the staging database.

        The view keeps its SQL text, so every read, from any session, resolves
        the raw tables anew: later appends and new versions show without a
        rebuild.
        """
        name = self.view_name(view)
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
        self._record([{"layer": "staging", "relation": view, "view": sql}])
        return self.spark.table(name)
