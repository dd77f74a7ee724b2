"""A versioned Parquet table store with all-or-nothing publishing.

Plain Parquet folders have no transactions: overwriting a table in place
leaves it half written if the job dies, and a table cannot be overwritten
while it is being read.  The store therefore never overwrites.  Every write
goes to a fresh version folder ``<root>/<table>/v=<version>``; a version only
becomes the table's current one when a row naming it is appended to the
manifest ``<root>/_manifest``.  Spark's commit protocol makes the appended
manifest file visible only once it is complete, so readers see either the old
or the new version, never a mixture.  Several tables can be published in one
manifest append, which makes a multi-table load atomic.

Old versions are kept (they are what a reader of the previous version may
still be scanning); removing them is an operator's retention decision.

Everything else is Spark's: the current versions can be declared as ordinary
tables of a Spark database (:meth:`TableStore.declare`) and then be queried
with SQL.  A table that is merged by key can be stored in buckets of that key,
which lets Spark join it without shuffling it.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("version", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("published_at", T.TimestampType(), False),
        T.StructField("tag", T.StringType(), True),
        T.StructField("mode", T.StringType(), True),
        T.StructField("clustered_by", T.StringType(), True),
        T.StructField("buckets", T.IntegerType(), True),
    ]
)

REPLACE = "replace"
APPEND = "append"


def new_version() -> str:
    """Version ids sort in creation order: nanosecond clock, then a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned tables under one root folder (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._rows: list | None = None
        self._by_table: dict[str, list] = {}

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def _manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _entries(self, table: str) -> list:
        """Manifest rows of ``table``, oldest first.

        The manifest holds one small row per published version; it is read
        once and kept until this store publishes again.  Another process
        publishing meanwhile is seen by a new store object.
        """
        if self._rows is None:
            m = self._manifest()
            self._rows = [] if m is None else [r.asDict() for r in m.collect()]
            self._by_table = {}
            for r in sorted(self._rows, key=lambda r: r["version"]):
                self._by_table.setdefault(r["table_name"], []).append(r)
        return list(self._by_table.get(table, []))

    def history(self, table: str) -> DataFrame:
        """All published versions of ``table``, oldest first."""
        return self.spark.createDataFrame(self._entries(table), MANIFEST_SCHEMA)

    def tables(self, prefix: str = "") -> list[str]:
        """Names of the published tables that start with ``prefix``."""
        self._entries("")
        return sorted({r["table_name"] for r in self._rows or [] if r["table_name"].startswith(prefix)})

    def current(self, table: str, tag_below: str | None = None) -> Mapping | None:
        """Manifest row of the current version (optionally the latest with ``tag < tag_below``)."""
        rows = self._entries(table)
        if tag_below is not None:
            rows = [r for r in rows if r["tag"] is not None and r["tag"] < tag_below]
        return rows[-1] if rows else None

    def exists(self, table: str) -> bool:
        return self.current(table) is not None

    def paths(self, table: str, tag_below: str | None = None) -> list[str]:
        """Folders making up the current content: the last full version plus later appends.

        With ``tag_below``, only versions published with a tag below it count,
        which reads the table as it was before the work tagged ``tag_below``.
        """
        rows = self._entries(table)
        if tag_below is not None:
            rows = [r for r in rows if r["tag"] is not None and r["tag"] < tag_below]
        base: list[str] = []
        parts: dict[str, str] = {}
        for r in rows:
            if (r["mode"] or REPLACE) == REPLACE:
                base, parts = [r["path"]], {}
            else:
                # A re-published part with the same tag supersedes the earlier one.
                parts[r["tag"] if r["tag"] is not None else r["version"]] = r["path"]
        return base + list(parts.values())

    def read(self, table: str, tag_below: str | None = None) -> DataFrame:
        paths = self.paths(table, tag_below)
        if not paths:
            raise KeyError(f"table {table!r} has no published version under {self.root}")
        if len(paths) == 1 and tag_below is None and self.current(table)["buckets"]:
            return self.spark.table(self._declared(self._own_database(), table))
        return self.spark.read.parquet(*paths)

    # -------------------------------------------------------------- Spark's catalog

    def declare(self, database: str) -> list[str]:
        """Declares the current versions as tables of the Spark database ``database``; returns their names.

        Sessions that share a catalog need this once after each load, others
        once each.  Tables fed by appended parts are left out.  A table of that
        name that belongs to someone else is an error, and stays.
        """
        self._create(database)
        return [self._declared(database, t) for t in self.tables() if len(self.paths(t)) == 1]

    def _own_database(self) -> str:
        name = f"store_{hashlib.md5(self.root.encode()).hexdigest()}"
        self._create(name)
        return name

    def _create(self, database: str) -> None:
        if not self.spark.catalog.databaseExists(database):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/_catalog'")

    def _declared(self, database: str, table: str) -> str:
        name, row = f"`{database}`.`{table}`", self.current(table)
        if self.spark.catalog.tableExists(name):
            facts = {r.col_name: r.data_type for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
            place = facts.get("Location", "")
            if place.endswith(f"/{table}/v={row['version']}"):
                return name
            if facts.get("Type") != "EXTERNAL" or f"/{table}/v=" not in place:
                raise ValueError(f"{name} is not a table of this store")
            self.spark.sql(f"DROP TABLE {name}")  # the declaration; the files of an external table stay
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.spark.read.parquet(row["path"]).schema)
        key = row["clustered_by"]
        layout = f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {row['buckets']} BUCKETS" if row["buckets"] else ""
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {layout} LOCATION '{row['path']}'")
        return name

    # -------------------------------------------------------------- writing

    def reserve(self, table: str, mode: str = REPLACE) -> dict:
        """A new, empty version folder for ``table``; write it in any format, then publish."""
        version = new_version()
        return {"table_name": table, "version": version, "path": f"{self.root}/{table}/v={version}", "mode": mode}

    def stage(self, table: str, df: DataFrame, mode: str = REPLACE, clustered_by: str | None = None) -> dict:
        """Writes ``df`` as a new, not yet published version (or appended part) of ``table``.

        With ``clustered_by``, rows are stored in as many buckets of that column as a shuffle has partitions.
        """
        reserved = self.reserve(table, mode)
        if clustered_by is None:
            df.write.mode("errorifexists").parquet(reserved["path"])
            return reserved
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        # Spark writes buckets only for a declared table.
        name = f"`{self._own_database()}`.`writing_{uuid.uuid4().hex}`"
        df.write.bucketBy(buckets, clustered_by).sortBy(clustered_by).option("path", reserved["path"]).format("parquet").saveAsTable(name)
        self.spark.sql(f"DROP TABLE {name}")  # the declaration; the files of an external table stay
        return {**reserved, "clustered_by": clustered_by, "buckets": buckets}

    def publish(self, staged: list[dict], tag: str | None = None) -> None:
        """Makes staged versions current, all of them in one manifest append."""
        now = _dt.datetime.now(_dt.timezone.utc)
        rows = [
            (s["table_name"], s["version"], s["path"], now, tag, s.get("mode", REPLACE), s.get("clustered_by"), s.get("buckets"))
            for s in staged
        ]
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.manifest_path
        )
        self._rows = None

    def replace(self, table: str, df: DataFrame, tag: str | None = None, clustered_by: str | None = None) -> dict:
        """Full refresh: stage and publish one table."""
        staged = self.stage(table, df, clustered_by=clustered_by)
        self.publish([staged], tag)
        return staged

    def append(self, table: str, df: DataFrame, tag: str | None = None) -> dict:
        """Adds the rows of ``df`` to ``table`` without rewriting what is stored."""
        staged = self.stage(table, df, APPEND)
        self.publish([staged], tag)
        return staged

    def create_if_absent(self, table: str, schema: T.StructType) -> bool:
        """Publishes an empty version with ``schema`` when ``table`` has none yet."""
        return bool(self.create_all_if_absent({table: schema}))

    def create_all_if_absent(self, schemas: Mapping[str, T.StructType]) -> list[str]:
        """Creates every missing table of ``schemas`` empty, in one publish; returns their names."""
        missing = [t for t in schemas if not self.exists(t)]
        if missing:
            self.publish([self.stage(t, self.spark.createDataFrame([], schemas[t])) for t in missing])
        return missing
