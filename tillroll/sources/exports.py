"""CSV exports at fixed paths, where a later export takes the place of the last one.

Whoever picks up an export knows only its path, and must find one complete
export there.  A new export is therefore written beside the path first.  Only
when it is complete does the last one step aside, into ``<path>.earlier``,
and the new one takes its place.  Earlier exports are kept: deleting them is
up to their owner, who may also have named a wrong path.  For the same reason
a folder that holds anything but CSV files is left alone.

On file systems with real renames the path is empty only for a moment.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.csv import read_csv_text, write_csv


class NotAnExportError(ValueError):
    """The folder to be replaced holds something other than CSV files."""


class _Folders:
    """Existence, names and moves of folders on any storage that Spark can write to."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        return self._path(path).getFileSystem(self._conf).exists(self._path(path))

    def names(self, path: str) -> list[str]:
        return [s.getPath().getName() for s in self._path(path).getFileSystem(self._conf).listStatus(self._path(path))]

    def move(self, source: str, target: str) -> None:
        fs = self._path(source).getFileSystem(self._conf)
        fs.mkdirs(self._path(target).getParent())
        if not fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")


def _step_aside(folders: _Folders, path: str, earlier: str) -> None:
    data = [n for n in folders.names(path) if not n.startswith(("_", "."))]
    if not all(n.endswith((".csv", ".csv.gz")) for n in data):
        raise NotAnExportError(f"{path} holds other things than CSV files, so no export takes its place")
    folders.move(path, earlier)


def replace_csv(df: DataFrame, path: str) -> str:
    """Exports ``df`` as headered CSV at ``path``, in place of the last export there; returns ``path``."""
    path = path.rstrip("/")
    folders, version = _Folders(df.sparkSession), uuid.uuid4().hex
    write_csv(df, f"{path}.new-{version}")
    if folders.exists(path):
        _step_aside(folders, path, f"{path}.earlier/{version}")
    folders.move(f"{path}.new-{version}", path)
    return path


MONTH = "month"


def _contents(rows: DataFrame) -> DataFrame:
    """Per month, the number of rows and a total over their texts that does not depend on their order."""
    texts = [F.col(c).cast("string") for c in rows.columns if c != MONTH]
    totals = [F.sum(F.xxhash64(F.lit(seed), *texts).cast("decimal(38,0)")) for seed in (1, 2)]
    return rows.groupBy(F.col(MONTH).cast("string").alias(MONTH)).agg(F.struct(F.count("*"), *totals).alias("content"))


def replace_monthly_csv(df: DataFrame, date_column: str, folder: str) -> DataFrame:
    """Exports ``df`` below ``folder``, each calendar month as ``month=yyyy-MM``; returns ``(month, action)``.

    Only months whose rows differ from the last export are written: action
    ``added`` or ``replaced``.  The files of others are not touched (``kept``),
    and a month without rows is taken away (``removed``).  Rows without a date
    are not exported.
    """
    folder, version = folder.rstrip("/"), uuid.uuid4().hex
    spark, folders = df.sparkSession, _Folders(df.sparkSession)
    dated = df.where(F.col(date_column).isNotNull()).withColumn(MONTH, F.date_format(date_column, "yyyy-MM"))
    new = _contents(dated).withColumnRenamed("content", "new")
    if folders.exists(folder) and any(n.startswith(f"{MONTH}=") for n in folders.names(folder)):
        old = _contents(read_monthly_csv(spark, folder, df.columns)).withColumnRenamed("content", "old")
    else:
        old = new.limit(0).withColumnRenamed("new", "old")
    action = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.col("old") == F.col("new"), "kept").otherwise("replaced")
    actions = {r.month: r.action for r in new.join(old, MONTH, "full").select(MONTH, action.alias("action")).collect()}  # a row a month
    written = [m for m, a in actions.items() if a in ("added", "replaced")]
    if written:
        changed = dated.where(F.col(MONTH).isin(written)).repartitionByRange(MONTH, *df.columns[:1])
        write_csv(changed, f"{folder}.new-{version}", divided_by=MONTH)
    for month, done in sorted(actions.items()):
        place = f"{MONTH}={month}"
        if done in ("replaced", "removed"):
            _step_aside(folders, f"{folder}/{place}", f"{folder}.earlier/{version}/{place}")
        if done in ("added", "replaced"):
            folders.move(f"{folder}.new-{version}/{place}", f"{folder}/{place}")
    return spark.createDataFrame(sorted(actions.items()), f"{MONTH} string, action string")


def read_monthly_csv(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """The exports of all months as text, with their ``month``."""
    place = F.regexp_extract(F.col("_metadata.file_path"), rf"/{MONTH}=([0-9-]+)/", 1)
    return read_csv_text(spark, f"{folder.rstrip('/')}/{MONTH}=*", columns, added={MONTH: place})
