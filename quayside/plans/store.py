"""A folder of stored tables, each written as a new version per refresh.

Plain Parquet tables cannot be rewritten while they are read, so every write goes to a
new version folder and later reads follow the newest version. Writing each refresh's
result also cuts the lineage between refreshes: a lost executor recomputes at most one
refresh from stored files, never the whole chain.

Facts are stored in one folder per date. A merge writes only the dates that its rows
belong to, now or before, and the new version refers to the old files of all others.
"""

from __future__ import annotations

import copy
import datetime as dt
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from quayside.operators.merge import merge_upsert
from quayside.plans.warehouse import FACT_DATES
from quayside.session import concurrently, new_run_dir

MERGE_ACTION = "__merge_action"
DATE_FOLDER = "__date"
NO_DATE = "none"
# Of rows that repeat a key in one merge, the one loaded last counts.
LOADED_AT = "_source_loaded_at"


@dataclass(frozen=True)
class Version:
    """Folders that hold a version's rows, by date or all under one name, and the rows' columns."""

    folders: Mapping[str, str]
    schema: StructType


class TableStore:
    """Versioned Parquet tables under one folder (by default a new folder in the shared one)."""

    def __init__(self, spark: SparkSession, root: str | None = None, label: str = "warehouse",
                 dates: Mapping[str, str] = FACT_DATES):
        self.spark = spark
        self.root = root or new_run_dir(spark, label)
        # Date column of each table that is stored by date.
        self.dates = dates
        self._versions: dict[str, int] = {}
        # Every version written, published or not, and the newest number per table. Drafts share both.
        self._stored: dict[tuple[str, int], Version] = {}
        self._written: dict[str, int] = {}
        # Set once the fixed-range calendar has been merged into this store.
        self.holds_fixed_calendar = False

    def draft(self) -> TableStore:
        """The same tables, with writes that readers of this store don't see until ``publish``."""
        draft = copy.copy(self)
        draft._versions = dict(self._versions)
        return draft

    def publish(self, draft: TableStore) -> None:
        """Make the versions that ``draft`` wrote the newest ones."""
        self._versions = dict(draft._versions)
        self.holds_fixed_calendar = draft.holds_fixed_calendar

    def version(self, name: str) -> int | None:
        """Number of the newest version of ``name``."""
        return self._versions.get(name)

    def folders(self, name: str) -> dict[str, str]:
        """Folders that hold the newest version of ``name``, by date for a table stored by date."""
        return dict(self._stored[name, self._versions[name]].folders)

    def _rows(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        paths = list(folders)
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read_version(self, name: str, version: int) -> DataFrame:
        """A given version of ``name`` (without the merge bookkeeping column)."""
        stored = self._stored[name, version]
        return self._rows(stored.folders.values(), stored.schema).drop(MERGE_ACTION)

    def has(self, name: str) -> bool:
        return name in self._versions

    def read(self, name: str) -> DataFrame | None:
        """The newest version of ``name``, or None if never written."""
        return self.read_version(name, self._versions[name]) if self.has(name) else None

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return the stored table."""
        self._write(name, df, {})
        return self.read(name)

    def _write(self, name: str, df: DataFrame, others: Mapping[str, str]) -> DataFrame:
        """Store ``df`` and the folders ``others`` as the next version of ``name``; return the rows of ``df`` as stored."""
        version = self._written[name] = self._written.get(name, -1) + 1
        path = f"{self.root}/{name}/v{version:04d}"
        if name in self.dates:
            # Adaptive execution splits a date that is too large for one task and joins small ones.
            dated = df.withColumn(DATE_FOLDER, _folder_name(F.col(self.dates[name]))).hint("rebalance", F.col(DATE_FOLDER))
            dated.write.mode("errorifexists").partitionBy(DATE_FOLDER).parquet(path)
            written = self.spark.read.schema(StructType(list(df.schema)).add(DATE_FOLDER, StringType())).parquet(path)
            found = {file.split(f"/{DATE_FOLDER}=")[1].split("/")[0] for file in written.inputFiles()}
            folders = {date: f"{path}/{DATE_FOLDER}={date}" for date in found}
        else:
            df.write.mode("errorifexists").parquet(path)
            folders = {"": path}
        self._stored[name, version] = Version({**others, **folders}, df.schema)
        self._versions[name] = version
        return self._rows(folders.values(), df.schema)

    def merge(self, name: str, delta: DataFrame, keys: Sequence[str], at: dt.datetime) -> DataFrame:
        """Upsert ``delta`` by ``keys``; return the rows written, with what the merge did to each.

        Of a table stored by date, only the dates of the delta's rows and of the rows they replace are
        written. The number of dates, which is gathered, is bounded by the calendar.
        """
        order = [LOADED_AT] if LOADED_AT in delta.columns else []
        target = self.read(name)
        if target is None or name not in self.dates:
            return self._write(name, merge_upsert(target, delta, keys, at, order=order), {})
        arriving = f"{self.root}/{name}/delta-{self._written[name] + 1:04d}"
        delta.write.mode("overwrite").parquet(arriving)
        delta = self.spark.read.schema(delta.schema).parquet(arriving)
        date = _folder_name(F.col(self.dates[name])).alias("date")
        replaced = target.join(delta.select(*keys), list(keys), "left_semi").select(date)
        touched = {row.date for row in delta.select(date).union(replaced).distinct().collect()}
        folders = self.folders(name)
        others = {day: path for day, path in folders.items() if day not in touched}
        before = self._rows([path for day, path in folders.items() if day in touched], target.schema)
        return self._write(name, merge_upsert(before, delta, keys, at, order=order), others)

    def write_all(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables as overlapping jobs; returns the stored tables by name.

        The DataFrames are built by the caller beforehand, so only the writes run in
        separate threads.
        """
        names = list(tables)
        stored = concurrently([(lambda n=name: self.write(n, tables[n])) for name in names])
        return dict(zip(names, stored))


def _folder_name(date: Column) -> Column:
    return F.coalesce(date.cast("string"), F.lit(NO_DATE))
