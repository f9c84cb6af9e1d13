"""Versioned Parquet tables: atomic append and replace on plain storage.

A table lives in one folder::

    <table>/data/<commit>/      Parquet files written by one commit
    <table>/ledger/<commit>/    optional ids recorded with the commit
    <table>/_log/N.json         the commit record, written last

A commit writes its data first and its record last; the record lists every
data folder live at that version.  Readers use the greatest version whose
record exists, so a job that dies before its record leaves the table as it
was: appends and replacements are all-or-nothing and readers never see a mix
of old and new files.  Old folders are kept (a later clean-up may drop
folders no record lists).  One writer at a time is assumed.

Several tables can be replaced as one step (:func:`replace_together`): their
records name a common file, which is written last, and don't count before it
exists.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from taxilake.sources import meta


@dataclass
class Commit:
    version: int
    operation: str
    data_dirs: list[str]
    ledger_dirs: list[str] = field(default_factory=list)
    rows: int = 0
    note: str | None = None
    schema_json: str | None = None
    together: str | None = None


class NotPopulated(RuntimeError):
    """Raised when reading a table or view that has no committed version."""


class VersionedTable:
    """A Parquet table with atomic, versioned commits (see module text)."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    # ------------------------------------------------------------ history
    def _record_path(self, version: int) -> str:
        return f"{self.path}/_log/{version:012d}.json"

    @staticmethod
    def _from_record(r: dict) -> Commit:
        return Commit(r["version"], r["operation"], list(r.get("data_dirs") or []),
                      list(r.get("ledger_dirs") or []), r.get("rows") or 0, r.get("note"),
                      r.get("schema_json"), r.get("together"))

    def _versions(self) -> list[int]:
        return [int(n[:-5]) for n in meta.list_names(f"{self.path}/_log", ".json")]

    def _commits(self, versions: Iterable[int]) -> Iterator[Commit]:
        """The commits that count, in the given order."""
        for version in versions:
            commit = self._from_record(meta.read_json(self._record_path(version)))
            if commit.together is None or meta.read_json(commit.together) is not None:
                yield commit

    def commits(self) -> list[Commit]:
        """Every commit, oldest first."""
        return list(self._commits(self._versions()))

    def current(self) -> Commit | None:
        return next(self._commits(reversed(self._versions())), None)

    def exists(self) -> bool:
        return self.current() is not None

    # ------------------------------------------------------------ reading
    def _schema_of(self, commit: Commit | None) -> T.StructType:
        if commit is not None and commit.schema_json:
            return T.StructType.fromJson(json.loads(commit.schema_json))
        if self.schema is None:
            raise NotPopulated(f"table {self.path} has no committed version")
        return self.schema

    def read(self, version: int | None = None, missing_ok: bool = True) -> DataFrame:
        """The table's rows at ``version`` (default: the newest).

        With no committed version, an empty table of the declared schema,
        or :class:`NotPopulated` when ``missing_ok`` is false.
        """
        commit = next(self._commits(v for v in reversed(self._versions())
                                    if version is None or v <= version), None)
        if commit is None:
            if self.schema is None or not missing_ok:
                raise NotPopulated(f"table {self.path} has no committed version")
            return self.spark.createDataFrame([], self.schema)
        schema = self._schema_of(commit)
        if not commit.data_dirs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*commit.data_dirs)

    def ledger(self) -> DataFrame | None:
        """Ids recorded by the live commits (for example loaded file ids)."""
        commit = self.current()
        if commit is None or not commit.ledger_dirs:
            return None
        return self.spark.read.option("mergeSchema", "true").parquet(*commit.ledger_dirs)

    # ------------------------------------------------------------ writing
    def _write_data(self, df: DataFrame, partition_by: list[str] | None = None,
                    sort_by: list[str] | None = None, files: int | None = None) -> str:
        """Write ``df`` to a new data folder.  With ``sort_by`` the rows are
        range-partitioned into ``files`` files (one when not given, for
        small results such as views) and sorted within each, so readers
        filtering on the keys skip files and row groups by their min/max
        statistics."""
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        if sort_by:
            spread = df.repartitionByRange(files, *sort_by) if files and files > 1 \
                else df.repartition(1)
            df = spread.sortWithinPartitions(*sort_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)
        return folder

    def _record(self, commit: Commit) -> None:
        meta.write_json(self._record_path(commit.version), {
            "version": commit.version, "operation": commit.operation,
            "data_dirs": commit.data_dirs, "ledger_dirs": commit.ledger_dirs,
            "rows": commit.rows, "note": commit.note, "schema_json": commit.schema_json,
            "together": commit.together,
        })

    def commit(self, df: DataFrame, operation: str = "append", note: str | None = None,
               ledger: DataFrame | None = None, sort_by: list[str] | None = None,
               partition_by: list[str] | None = None, files: int | None = None,
               count: bool = True, together: str | None = None) -> Commit:
        """Write ``df`` and commit it as an append or a replacement, which
        with ``together`` takes effect once a file of that name exists.

        The row count is read back from the written files (not recomputed
        from ``df``), so the record states exactly what was stored.
        """
        previous = self.current()
        if operation == "append" and previous is not None:
            stored = T.StructType.fromJson(json.loads(previous.schema_json))
            kinds, given = ({(f.name, f.dataType.simpleString()) for f in schema}
                            for schema in (stored, df.schema))
            if kinds != given:
                odd = ", ".join(sorted({name for name, _ in kinds ^ given}))
                raise ValueError(f"the rows don't fit the table at {self.path}: {odd}")
        folder = self._write_data(df, partition_by=partition_by, sort_by=sort_by, files=files)
        ledger_dirs: list[str] = []
        if ledger is not None:
            ledger_folder = f"{self.path}/ledger/{uuid.uuid4().hex}"
            ledger.write.mode("errorifexists").parquet(ledger_folder)
            ledger_dirs = [ledger_folder]
        rows = self.spark.read.parquet(folder).count() if count else 0
        if operation == "append" and previous is not None:
            data_dirs = previous.data_dirs + [folder]
            ledger_dirs = previous.ledger_dirs + ledger_dirs
            total = previous.rows + rows
        elif operation in ("append", "replace"):
            data_dirs, total = [folder], rows
        else:
            raise ValueError(f"unknown operation {operation!r}")
        commit = Commit(max(self._versions(), default=0) + 1, operation, data_dirs,
                        ledger_dirs, total, note, df.schema.json(), together)
        self._record(commit)
        return commit

    def exchange(self, folders: list[str], rows: DataFrame, split_by: str | None = None,
                 note: str | None = None, gathered: bool = False) -> Commit:
        """Commit ``rows`` in the place of some of the table's folders; all
        other folders stay as they are, without being read or written.

        With ``split_by``, a column of ``rows`` beside the table's own, each of
        its values gets a folder, so that later exchanges can be smaller.  Rows
        that lie together by it already (``gathered``) are written without a shuffle.
        """
        previous = self.current()
        held = previous.data_dirs if previous else []
        schema = rows.drop(split_by).schema if split_by else rows.schema
        written = self._write_data(rows.hint("rebalance", split_by) if split_by and not gathered else rows,
                                   partition_by=[split_by] if split_by else None)
        new = meta.list_dirs(written) if split_by else [written]
        # Parquet keeps row counts in its footers, so counting reads no rows.
        count = lambda paths: self.spark.read.schema(schema).parquet(*paths).count() if paths else 0
        gone = [folder for folder in held if folder in set(folders)]
        commit = Commit(max(self._versions(), default=0) + 1, "exchange",
                        [folder for folder in held if folder not in set(folders)] + new,
                        previous.ledger_dirs if previous else [],
                        (previous.rows if previous else 0) - count(gone) + count(new), note, schema.json())
        self._record(commit)
        return commit

    def append(self, df: DataFrame, **kw) -> Commit:
        return self.commit(df, "append", **kw)

    def replace(self, df: DataFrame, **kw) -> Commit:
        return self.commit(df, "replace", **kw)


def replace_together(contents: list[tuple[VersionedTable, DataFrame, list[str]]], note: str) -> None:
    """Replace the contents of several tables as one step.

    Each entry names a table, its new rows and the columns to sort them by (may
    be none).  If the job stops at any point, either all tables hold their new
    rows or all still hold the old ones.
    """
    record = f"{contents[0][0].path}/_together/{uuid.uuid4().hex}.json"
    for table, rows, keys in contents:
        table.replace(rows, note=note, sort_by=keys or None, together=record)
    meta.write_json(record, {"note": note, "tables": [table.path for table, _, _ in contents]})
