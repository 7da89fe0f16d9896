"""Warehouse tables as Parquet folders.

Parquet has no transactions and Spark cannot overwrite a path it is reading, so every load
writes new folders, and one small file says which of them make up the tables. A warehouse
lives in a folder that the driver and all executors share; job runs that need none of their
own get one under `spark.checkpoint.dir`, so it survives the loss of any executor.
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def workspace_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir` (or set on the context).

    It must be one that all executors share, so there is no fallback to a local one.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    active = spark.sparkContext.getCheckpointDir()
    if active:
        return active
    raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")


def ensure_checkpointing(spark: SparkSession) -> None:
    """Makes sure `DataFrame.checkpoint()` has a shared folder to write to."""
    workspace_root(spark)


@dataclass
class Warehouse:
    """A namespace of Parquet tables under one root folder that lasts between runs.

    Nothing written is ever changed. A table is a list of versions, each a folder of its own
    (`<table>/version=<id>`), of which all or some partitions are live. `replace`, `append`
    and `replace_parts` write a version that only this object sees, until `commit` publishes
    all tables of a run at once by adding one small file. A run that stops before leaves the
    warehouse as it was; an object opened on the same root later starts from the last commit.
    """

    spark: SparkSession
    root: str
    tables: dict[str, dict] = field(default_factory=dict, repr=False)
    runs: list[str] = field(default_factory=list, repr=False)

    def __post_init__(self) -> None:
        commits = self._children("_commits")
        if commits:
            text = "".join(r[0] for r in self.spark.read.text(os.path.join(self.root, "_commits", max(commits))).collect())
            state = json.loads(text)
            self.tables, self.runs = state["tables"], state["runs"]

    @classmethod
    def for_run(cls, spark: SparkSession, job: str) -> "Warehouse":
        """A fresh namespace for one run of `job` inside the shared workspace."""
        return cls(spark, os.path.join(workspace_root(spark), "starmart", f"{job}-{uuid.uuid4().hex[:12]}"))

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _file(self, name: str):
        """A path in the file system that holds the warehouse, and that file system."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _children(self, name: str) -> list[str]:
        path, system = self._file(name)
        names = [f.getPath().getName() for f in system.listStatus(path)] if system.exists(path) else []
        return [n for n in names if not n.startswith((".", "_"))]

    def exists(self, table: str) -> bool:
        path, system = self._file(table)
        return table in self.tables or system.exists(path)

    def _write(self, df: DataFrame, table: str, partition_by: str | None) -> dict[str, list[str] | None]:
        """Writes a version; returns it with its partitions (None: it has none)."""
        folder = f"{self.tables.get(table, {}).get('folder', table)}/version={uuid.uuid4().hex[:12]}"
        writer = df.write.partitionBy(partition_by) if partition_by else df.write
        writer.parquet(self.path(folder))
        return {folder: sorted(self._children(folder)) if partition_by else None}

    def replace(self, df: DataFrame, table: str, partition_by: str | None = None) -> None:
        """Full refresh of a table from a query, which may read the table itself."""
        live = self._write(df, table, partition_by)
        self.tables[table] = {"schema": df.schema.json(), "column": partition_by, "folder": next(iter(live)).rpartition("/")[0], "live": live}

    def append(self, df: DataFrame, table: str) -> None:
        """Adds rows to a table, or makes it. Costs what the rows cost, however large the table is."""
        known = self.tables.get(table)
        if known is None:
            return self.replace(df, table)
        columns = StructType.fromJson(json.loads(known["schema"])).fieldNames()
        self.tables[table] = known | {"live": known["live"] | self._write(df.select(*columns), table, known["column"])}

    def replace_parts(self, df: DataFrame, table: str, partition_by: str, values: list) -> None:
        """Replaces the partitions `values` of a table by the rows of `df`. The other partitions stay where
        they are; rows of `df` that belong there are added."""
        known = self.tables.get(table, {"live": {}})
        gone = {f"{partition_by}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for v in values}
        kept = {version: [p for p in parts if p not in gone] for version, parts in known["live"].items()}
        written = self._write(df, table, partition_by)
        live = {v: parts for v, parts in kept.items() if parts} | written
        self.tables[table] = {"schema": df.schema.json(), "column": partition_by, "folder": next(iter(written)).rpartition("/")[0], "live": live}

    def combine(self, names: list[str], table: str) -> None:
        """Makes `table` the rows of all tables `names`, in the columns of the first. No data moves."""
        live = {version: parts for name in names for version, parts in self.tables[name]["live"].items()}
        self.tables[table] = self.tables[names[0]] | {"live": live}

    def rename(self, table: str, name: str) -> None:
        """Gives a table another name, in place of a table that has it. No data moves."""
        self.tables[name] = self.tables.pop(table)

    def commit(self, run: str) -> None:
        """Publishes all tables as they are now, and records that `run` is done."""
        self.runs = [*self.runs, run]
        state = json.dumps({"runs": self.runs, "tables": self.tables})
        number = f"{len(self._children('_commits')) + 1:09d}"
        draft, system = self._file(f"_drafts/{number}-{uuid.uuid4().hex[:12]}")
        final, _ = self._file(f"_commits/{number}")
        out = system.create(draft, False)
        out.write(bytearray(state.encode()))
        out.close()
        system.mkdirs(final.getParent())
        if system.exists(final) or not system.rename(draft, final):
            raise FileExistsError(f"another run has committed to {self.root}")

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """The live rows of a table."""
        known = self.tables.get(table)
        if known is None:
            reader = self.spark.read if schema is None else self.spark.read.schema(schema)
            return reader.parquet(self.path(table))
        paths: dict[str, list[str]] = {}
        for version, parts in known["live"].items():
            found = [self.path(version if part is None else f"{version}/{part}") for part in ([None] if parts is None else parts)]
            if found:
                paths.setdefault(self.path(version.rpartition("/")[0]), []).extend(found)
        written = StructType.fromJson(json.loads(known["schema"]))
        if not paths:
            return self.spark.createDataFrame([], written)
        read = lambda base: self.spark.read.schema(written).option("basePath", base).parquet(*paths[base]).select(*written.fieldNames())
        rows = reduce(DataFrame.unionByName, map(read, paths))
        return rows if schema is None else rows.select(*(F.col(f.name).cast(f.dataType) for f in schema.fields))


def publish(wh: Warehouse, candidate: str, table: str) -> None:
    """Makes a fully written and checked candidate the table of this name."""
    wh.rename(candidate, table)


def snapshot_batch(df: DataFrame, cols: list[str]) -> DataFrame:
    """Freezes a batch so later steps see the same rows: a reliable checkpoint into the
    shared checkpoint folder, which survives the loss of an executor."""
    ensure_checkpointing(df.sparkSession)
    return df.select(*cols).checkpoint()
