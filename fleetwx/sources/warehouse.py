"""The layered table store: raw, validation, clean and analytics.

Plain Parquet has no transactions, so three table kinds give the guarantees the
jobs need:

* a **snapshot** table is a series of immutable versions ``v=<n>``; a write
  makes a new version and readers take the newest committed one, so a failed
  run leaves the previous snapshot readable;
* a **log** table is a series of immutable segments ``s=<n>`` that readers
  union; an append is one new segment.  A *keyed* segment ``k=<key>~<n>`` is
  written at most once per key: writing a key that is already committed does
  nothing, which makes a replayed streaming micro-batch harmless; an attempt
  left uncommitted by a failure is ignored and a new attempt is written.

* a **daily** table is a series of immutable parts ``d=<n>``, each with the whole
  content of some days in a folder per day.  Readers take each day from the newest
  part that has it, so a load that corrects an old day writes that day alone.

A version, segment or part is committed when Spark's job commit has written its
``_SUCCESS`` marker.  A table may also start from a *base* dataset outside the
store (an existing raw table), which is read, never copied or changed.  One
writer per table is assumed.  Files are only ever added; retention of old
versions is left to the operator.

Readers outside the jobs use names of the catalog, such as
``analytics.mart_charging_planning_signals``.  A name stands for one version and moves to
the next one in a single change of the catalog, after all tables of a run are written.
Sessions that have read a table before see its new version after ``REFRESH TABLE``.  A
catalog that lives in memory forgets the names when the application ends; ``name_table`` and
``name_view`` over the same folder give them back.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwx import schemas
from fleetwx.sources import rules
from fleetwx.sources.tables import spread

LAYERS = ("raw", "validation", "clean", "analytics")

# Typed tables created before any load: name -> (layer, kind, schema).
RAW_TABLES = {
    "weather_api_responses": ("raw", "log", schemas.WEATHER_STORE),
    "ev_fleet_records": ("raw", "snapshot", schemas.FLEET_VEHICLES),
    "data_quality_results": ("validation", "log", schemas.QUALITY_RESULTS),
}

_ENTRY = re.compile(r"^(v|s|k|d)=([0-9A-Za-z_.~-]+)$")


class Warehouse:
    """Tables under one root folder, one sub-folder per layer."""

    def __init__(self, spark: SparkSession, root: str, bases: dict[str, str] | None = None, guarded: bool = False):
        """``guarded`` makes writes to the typed tables fail when a row breaks one of their rules."""
        self.spark = spark
        self.guarded = guarded
        self.root = root.rstrip("/")
        self.bases = dict(bases or {})
        self._jvm = spark.sparkContext._jvm
        self._hconf = spark.sparkContext._jsc.hadoopConfiguration()

    # -- file system -------------------------------------------------------
    def _fs_path(self, path: str):
        jpath = self._jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self._hconf), jpath

    def _committed_entries(self, folder: str, prefix: str) -> list[tuple[str, str]]:
        fs, jpath = self._fs_path(folder)
        if not fs.exists(jpath):
            return []
        found = []
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            match = _ENTRY.match(name)
            if status.isDirectory() and match and match.group(1) == prefix:
                child = os.path.join(folder, name)
                marker_fs, marker = self._fs_path(os.path.join(child, "_SUCCESS"))
                if marker_fs.exists(marker):
                    found.append((match.group(2), child))
        return sorted(found, key=lambda entry: (int(entry[0]) if entry[0].isdigit() else 0, entry[0]))

    def _next_number(self, folder: str, prefix: str) -> int:
        fs, jpath = self._fs_path(folder)
        if not fs.exists(jpath):
            return 1
        numbers = [0]
        for status in fs.listStatus(jpath):
            match = _ENTRY.match(status.getPath().getName())
            if match and match.group(1) == prefix and match.group(2).isdigit():
                numbers.append(int(match.group(2)))
        return max(numbers) + 1

    # -- layout ------------------------------------------------------------
    def table_path(self, layer: str, name: str) -> str:
        return os.path.join(self.root, layer, name)

    def create_layers(self) -> None:
        """Create the four namespaces and the typed raw and audit tables; safe to repeat."""
        for layer in LAYERS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{os.path.join(self.root, layer)}'")
        for name, (layer, kind, schema) in RAW_TABLES.items():
            prefix = "v" if kind == "snapshot" else "s"
            if name not in self.bases and not self._committed_entries(self.table_path(layer, name), prefix):
                empty = self.spark.createDataFrame([], schema)
                if kind == "snapshot":
                    self.replace(layer, name, empty, schema)
                else:
                    self.append(layer, name, empty)
            self._register(layer, name, schema)

    def _register(self, layer: str, name: str, schema: T.StructType) -> None:
        self.read(layer, name, schema).createOrReplaceTempView(f"{layer}_{name}")

    # -- reads and writes --------------------------------------------------
    def read(self, layer: str, name: str, schema: T.StructType, include_base: bool = True) -> DataFrame:
        """The table's current rows with the declared schema (optionally without its base)."""
        folder = self.table_path(layer, name)
        snapshots = self._committed_entries(folder, "v")
        if snapshots:
            return self.spark.read.schema(schema).parquet(snapshots[-1][1])
        paths = [path for _, path in self._committed_entries(folder, "s")]
        paths += self.keyed_segments(layer, name).values()
        base = self.bases.get(name) if include_base else None
        frames = []
        if base is not None:
            frames.append(spread(self.spark.read.schema(schema).parquet(base)))  # a column that it lacks is null
        if paths:
            frames.append(self.spark.read.schema(schema).parquet(*paths))
        if not frames:
            return self.spark.createDataFrame([], schema)
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out

    def _checked(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """``df``, refused if the warehouse is guarded and a row breaks a rule of a typed table."""
        if not self.guarded or name not in rules.TABLES:
            return df
        schema, unique = rules.TABLES[name]
        if unique and RAW_TABLES[name][1] == "log" and not rules.repeats(df, self.read(layer, name, schema), unique).isEmpty():
            raise ValueError(f"rows for {name} repeat a {unique}")
        return rules.enforced(df, name)

    def replace(self, layer: str, name: str, df: DataFrame, schema: T.StructType | None = None) -> DataFrame:
        """Write ``df`` as the table's next snapshot version and return it read back."""
        folder = self.table_path(layer, name)
        path = os.path.join(folder, f"v={self._next_number(folder, 'v'):06d}")
        df = self._checked(layer, name, df)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(schema or df.schema).parquet(path)

    def append(self, layer: str, name: str, df: DataFrame) -> str:
        """Append ``df`` to a log table as one new committed segment; returns its path."""
        folder = self.table_path(layer, name)
        path = os.path.join(folder, f"s={self._next_number(folder, 's'):06d}")
        df = self._checked(layer, name, df)
        df.write.mode("errorifexists").parquet(path)
        return path

    def put_segment(self, layer: str, name: str, key: str, df: DataFrame) -> str:
        """Write ``df`` as the log table's segment ``key`` unless that key is already committed.

        Returns the committed segment's path.  Nothing is ever deleted: an
        uncommitted earlier attempt stays and a new attempt folder is used.
        """
        folder = self.table_path(layer, name)
        committed = [path for entry, path in self._committed_entries(folder, "k") if entry.rsplit("~", 1)[0] == key]
        if committed:
            return committed[0]
        fs, jpath = self._fs_path(folder)
        attempts = 0
        if fs.exists(jpath):
            attempts = sum(1 for st in fs.listStatus(jpath) if st.getPath().getName().startswith(f"k={key}~"))
        path = os.path.join(folder, f"k={key}~{attempts:03d}")
        df = self._checked(layer, name, df)
        df.write.mode("errorifexists").parquet(path)
        return path

    def segments(self, layer: str, name: str) -> list[tuple[int, str]]:
        """Committed numbered segments of a log table, oldest first: (number, path)."""
        entries = self._committed_entries(self.table_path(layer, name), "s")
        return [(int(number), path) for number, path in entries]

    def keyed_segments(self, layer: str, name: str) -> dict[str, str]:
        """Committed keyed segments of a log table: path by key."""
        segments: dict[str, str] = {}
        for entry, path in self._committed_entries(self.table_path(layer, name), "k"):
            segments.setdefault(entry.rsplit("~", 1)[0], path)
        return segments

    def versions(self, layer: str, name: str) -> int:
        """How many committed snapshot versions the table has."""
        return len(self._committed_entries(self.table_path(layer, name), "v"))

    # -- daily tables -------------------------------------------------------
    def _day_folders(self, layer: str, name: str) -> dict[str, str]:
        """The folder that holds each day now."""
        found = {}
        for _, part in self._committed_entries(self.table_path(layer, name), "d"):
            fs, jpath = self._fs_path(part)
            for status in fs.listStatus(jpath):
                if status.isDirectory() and status.getPath().getName().startswith("_day="):
                    found[status.getPath().getName()[5:]] = os.path.join(part, status.getPath().getName())
        return found

    def read_days(self, layer: str, name: str, schema: T.StructType, days: list | None = None) -> DataFrame:
        """The rows of ``days`` (dates), or of all days."""
        folders = self._day_folders(layer, name)
        wanted = folders.values() if days is None else [folders[str(day)] for day in days if str(day) in folders]
        if not wanted:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*wanted)

    def replace_days(self, layer: str, name: str, df: DataFrame, day: str) -> None:
        """Write ``df``, the whole content of each of its days, as one part; other days stay as they are."""
        folder = self.table_path(layer, name)
        path = os.path.join(folder, f"d={self._next_number(folder, 'd'):06d}")
        # Rebalancing gives small days one file and splits a busy one over several tasks.
        df.withColumn("_day", F.col(day).cast("string")).hint("rebalance", "_day").write.mode("errorifexists").partitionBy("_day").parquet(path)

    # -- names in the catalog ----------------------------------------------
    def _newest(self, layer: str, name: str) -> str:
        return self._committed_entries(self.table_path(layer, name), "v")[-1][1]

    def _database(self, layer: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{os.path.join(self.root, layer)}'")

    def name_table(self, layer: str, name: str, schema: T.StructType | None = None) -> None:
        """Let ``layer.name`` stand for the newest version, or for all segments of a log table."""
        self._database(layer)
        versions = self._committed_entries(self.table_path(layer, name), "v")
        path = versions[-1][1] if versions else self.table_path(layer, name)
        if self.spark.catalog.tableExists(f"{layer}.{name}"):
            self.spark.sql(f"ALTER TABLE {layer}.{name} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(f"{layer}.{name}")
            return
        columns = (schema or self.spark.read.parquet(path).schema).toDDL()
        self.spark.sql(f"CREATE TABLE {layer}.{name} ({columns}) USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION '{path}'")

    def name_view(self, layer: str, name: str, columns: tuple[str, ...] | None = None, table: tuple[str, str] | None = None) -> None:
        """Let the view ``layer.name`` show the newest version, its own or that of ``table``."""
        self._database(layer)
        self.spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS SELECT {', '.join(columns or '*')} FROM parquet.`{self._newest(*(table or (layer, name)))}`")
