"""Stored views: named queries whose results are kept as tables.

A view is defined without data; reading it before its first refresh, or
defining it twice, is an error.  A refresh recomputes the whole result and
swaps it in atomically (see :mod:`taxilake.sources.store`): the new result
is written first and becomes current only once its commit record exists, so
a failed refresh leaves the previous result readable and readers never see a
mix.  Views are never refreshed incrementally or automatically: a load alone
changes no view.

Each result is stored range-partitioned and sorted by the view's keys, so a
point or range read on the keys skips files and row groups by their Parquet
min/max statistics instead of scanning the view.
"""

from __future__ import annotations

import functools
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.operators.ordering import sorted_small
from taxilake.plans import trip_views as V
from taxilake.sources import meta
from taxilake.sources.store import VersionedTable

log = logging.getLogger("taxilake.views")


@dataclass(frozen=True)
class ViewSpec:
    name: str
    query: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    display_order: tuple[Callable[[], Column], ...]


def _asc(c: str) -> Callable[[], Column]:
    return lambda: F.asc_nulls_last(c)


def _desc(c: str) -> Callable[[], Column]:
    return lambda: F.desc_nulls_last(c)


# The five dashboard views: query, layout keys and display order.
DASHBOARD_VIEWS: dict[str, ViewSpec] = {
    "mv_avg_trip_duration_by_hour": ViewSpec(
        "mv_avg_trip_duration_by_hour", V.avg_trip_duration_by_hour, ("pickup_hour",),
        (_asc("pickup_hour"),)),
    "mv_tips_mom_change": ViewSpec(
        "mv_tips_mom_change", V.tips_mom_change, ("month", "pickup_hour"),
        (_asc("month"), _asc("pickup_hour"))),
    "mv_tips_qoq_change": ViewSpec(
        "mv_tips_qoq_change", V.tips_qoq_change, ("quarter", "pickup_hour"),
        (_asc("quarter"), _asc("pickup_hour"))),
    "mv_taxi_density": ViewSpec(
        "mv_taxi_density", V.taxi_density, ("lat_grid", "lon_grid"),
        (_desc("taxi_count"), _asc("lat_grid"), _asc("lon_grid"))),
    "mv_trips_by_day": ViewSpec(
        "mv_trips_by_day", V.trips_by_day, ("trip_date",), (_asc("trip_date"),)),
}

# The order in which a full rebuild after a load refreshes them.
REFRESH_ORDER = ["mv_avg_trip_duration_by_hour", "mv_tips_mom_change", "mv_tips_qoq_change",
                 "mv_taxi_density", "mv_trips_by_day"]

class ViewError(RuntimeError):
    pass


class ViewCatalog:
    """Stored views under one root folder; definitions and current versions
    live on storage, so a later session sees them again."""

    def __init__(self, spark: SparkSession, root: str,
                 specs: dict[str, ViewSpec] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.specs = dict(specs or DASHBOARD_VIEWS)
        # Definitions never change once written, so a name seen defined
        # need not be looked up on storage again.
        self._known: set[str] = set()

    def _table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}")

    def _definition_path(self, name: str) -> str:
        return f"{self.root}/{name}/_definition.json"

    def is_defined(self, name: str) -> bool:
        if name in self._known:
            return True
        found = meta.read_json(self._definition_path(name)) is not None
        if found:
            self._known.add(name)
        return found

    def define(self, name: str) -> None:
        """Register a view without computing or storing any data."""
        if name not in self.specs:
            raise ViewError(f"no query is known for view {name}")
        if self.is_defined(name):
            raise ViewError(f"view {name} already exists")
        spec = self.specs[name]
        meta.write_json(self._definition_path(name), {"name": name, "keys": list(spec.keys)})
        self._known.add(name)

    def _require(self, name: str) -> ViewSpec:
        if not self.is_defined(name):
            raise ViewError(f"view {name} does not exist")
        return self.specs[name]

    def stored(self, name: str) -> tuple[VersionedTable, list[str]]:
        """The table that holds the view's rows, and the keys they are sorted by;
        a view that is not defined yet gets its definition."""
        if not self.is_defined(name):
            self.define(name)
        return self._table(name), list(self.specs[name].keys)

    def store(self, name: str, result: DataFrame) -> int:
        """Swap in ``result`` as the view's new contents; returns its rows."""
        spec = self._require(name)
        commit = self._table(name).replace(result, sort_by=list(spec.keys),
                                           note=f"refresh of {name}")
        return commit.rows

    def refresh(self, name: str, trips: DataFrame) -> int:
        """Recompute the view from ``trips`` in full and swap it in."""
        return self.store(name, self._require(name).query(trips))

    def version_of(self, name: str) -> int | None:
        """The view's current version number (None before its first refresh)."""
        current = self._table(name).current()
        return current.version if current else None

    def read(self, name: str, limit: int | None = None, version: int | None = None) -> DataFrame:
        """Every row of the view as of its last refresh (or of ``version``),
        in display order."""
        spec = self._require(name)
        # Views are small by construction (days, hours, months, box cells).
        df = sorted_small(self._table(name).read(version, missing_ok=False),
                          *[o() for o in spec.display_order])
        return df.limit(limit) if limit is not None else df

    def lookup(self, name: str, predicate: Column) -> DataFrame:
        """Rows of the view matching a predicate on its keys."""
        self._require(name)
        return self._table(name).read(missing_ok=False).where(predicate)

    def refresh_all(self, trips: DataFrame, names: list[str] | None = None) -> DataFrame:
        """Refresh each view in turn; a failure is reported and the rest go
        on.  Returns (view, status, row_count) with the rows each view holds
        afterwards (its previous contents when its refresh failed)."""
        report = []
        for name in names or REFRESH_ORDER:
            try:
                if not self.is_defined(name):
                    self.define(name)
                rows = self.refresh(name, trips)
                report.append((name, "ok", rows))
            except Exception as exc:  # one view's failure must not stop the others
                log.error("refresh of %s failed: %s", name, exc)
                current = self._table(name).current()
                report.append((name, "failed", current.rows if current else None))
        return self.spark.createDataFrame(report, "view string, status string, row_count bigint")


#: Of each view: the key columns in the order in which they are written out,
#: the figure and the percent change.
VIEW_COLUMNS: dict[str, tuple[list[str], str, str | None]] = {
    "mv_avg_trip_duration_by_hour": (["pickup_hour"], "avg_trip_duration_minutes", None),
    "mv_tips_mom_change": (["month", "pickup_hour"], "total_tips", "mom_percent_change"),
    "mv_tips_qoq_change": (["quarter", "pickup_hour"], "total_tips", "qoq_percent_change"),
    "mv_taxi_density": (["lon_grid", "lat_grid"], "taxi_count", None),
    "mv_trips_by_day": (["trip_date"], "trip_count", None),
}


def changed_figures(catalog: ViewCatalog, versions: dict[str, int]) -> DataFrame:
    """Rows of the dashboard views that appeared, vanished or changed since the
    given version of each view, with their old and new figures."""
    def figures(name: str, version: int | None, age: str) -> DataFrame:
        keys, value, change = VIEW_COLUMNS[name]
        key = F.concat_ws(" ", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys])
        return catalog.read(name, version=version).select(
            F.lit(name).alias("view"), key.alias("view_key"), F.lit(True).alias(f"in_{age}"),
            F.col(value).cast("bigint").alias(f"{age}_value"),
            (F.col(change) if change else F.lit(None).cast("string")).alias(f"{age}_change"))

    old, new = (functools.reduce(DataFrame.unionByName, [figures(n, at(n), age) for n in versions])
                for age, at in (("old", versions.get), ("new", lambda name: None)))
    same = [F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in ("value", "change")]
    return (old.join(new, ["view", "view_key"], "full")
               .where(~(F.col("in_old").eqNullSafe(F.col("in_new")) & same[0] & same[1]))
               .select("view", "view_key", "old_value", "new_value", "old_change", "new_change"))
