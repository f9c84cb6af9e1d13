"""Jobs that read, judge and load delivered trip files.

Input: ``feed_files`` and ``feed_lines`` in the data folder.  Loads write to
a fresh versioned trip table under the session's storage root and return the
table's rows after the load.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from taxilake.functions.time import month_key, utc_date
from taxilake.plans import loading as L
from taxilake.plans.loading import LOADED, loaded_rows
from taxilake.schema import PICKUP, TRIP_FIELDS, TRIP_SCHEMA
from taxilake.session import fresh_dir
from taxilake.sources.archives import archives_without_members, land_members
from taxilake.sources.backups import back_up, restore_to
from taxilake.sources.csv_files import list_files, read_lines
from taxilake.sources.csv_lines import parse_trip_lines
from taxilake.sources.loader import decide, load_files, stage_lines
from taxilake.sources.store import VersionedTable
from taxilake.sources.tables import read_feed_files, read_feed_lines, read_trips
from taxilake.sources.withdrawals import withdraw_repeats
from taxilake.view_sums import SummedViews
from taxilake.views import ViewCatalog

log = logging.getLogger("taxilake.load")


def new_trip_table(spark: SparkSession, purpose: str = "trips") -> VersionedTable:
    return VersionedTable(spark, fresh_dir(spark, purpose), TRIP_SCHEMA)


def read_trip_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line of every delivered CSV file (loose or archived, any
    case), typed by position and flagged when the table would refuse it."""
    files = L.csv_files(read_feed_files(spark, data_dir))
    parsed = L.parse_files(files, read_feed_lines(spark, data_dir))
    return parsed.select("file_id", "line_no", "bad", *TRIP_FIELDS)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad lines of delivered CSV files, written to their own table."""
    files = L.csv_files(read_feed_files(spark, data_dir))
    folder = fresh_dir(spark, "quarantine")
    staged = stage_lines(spark, files, read_feed_lines(spark, data_dir), f"{folder}/staging")
    bad = staged.where("bad").select("file_id", "line_no", "line", "reason")
    table = VersionedTable(spark, f"{folder}/table")
    table.append(bad, note="quarantined lines")
    return table.read()


def late_rows_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly CSV file, its good lines and how many belong to earlier
    (late) or later (early) pickup months than the file's month."""
    files = L.csv_files(read_feed_files(spark, data_dir))
    month = F.regexp_extract(F.element_at(F.split("path", "/"), -1),
                             r"yellow_tripdata_([0-9]{4}-[0-9]{2})_", 1)
    monthly = files.withColumn("file_month", month).where(F.col("file_month") != "")
    parsed = L.parse_files(monthly, read_feed_lines(spark, data_dir))
    file_key = (F.substring("file_month", 1, 4).cast("int") * 100
                + F.substring("file_month", 6, 2).cast("int"))
    # Good lines only; NULL trip keys of bad lines fall out of the counts.
    trip_key = F.when(~F.col("bad"), month_key(utc_date(PICKUP)))
    joined = parsed.select("file_id", trip_key.alias("trip_key")).join(
        monthly.select("file_id", "file_month", file_key.alias("file_key")), "file_id")
    counts = (joined.groupBy("file_id")
                    .agg(F.count("trip_key").alias("good_rows"),
                         F.count_if(F.col("trip_key") < F.col("file_key")).alias("late_rows"),
                         F.count_if(F.col("trip_key") > F.col("file_key")).alias("early_rows")))
    return (monthly.select("file_id", "file_month").join(counts, "file_id", "left")
                   .select("file_id", "file_month",
                           *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                             for c in ("good_rows", "late_rows", "early_rows")]))


def feed_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from the end of each monthly file's month to its arrival."""
    return L.feed_delivery_lag(read_feed_files(spark, data_dir))


def repeat_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery of the files that came more than once."""
    return L.repeat_deliveries(read_feed_files(spark, data_dir), read_feed_lines(spark, data_dir))


def read_trip_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of all loose CSV files directly in a landing folder as typed
    trip rows, without loading a table; bad lines keep a row without values."""
    files = read_feed_files(spark, data_dir).where(
        F.col("archive").isNull() & ~F.col("path").contains("/") & F.col("path").endswith(".csv"))
    parsed = L.parse_files(files, read_feed_lines(spark, data_dir))
    return parsed.join(files.select("file_id", "drop_dir", "path"), "file_id").select(
        "file_id", "drop_dir", "path", "line_no", "bad", *TRIP_FIELDS)


def scan_trip_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files a landing-folder load takes, with their rank by name."""
    return L.directory_files(read_feed_files(spark, data_dir)).select(
        "drop_dir", "path", "file_id", "name_rank")


def append_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every good loose CSV file (any case, any folder) to an empty
    trip table, each file whole or not at all; repeats are kept."""
    files = L.csv_files(read_feed_files(spark, data_dir), loose_only=True)
    table = new_trip_table(spark)
    load_files(spark, table, files, read_feed_lines(spark, data_dir), policy="skip")
    return table.read()


def _folder_load(spark: SparkSession, data_dir: str, policy: str, **kw):
    feed_files = read_feed_files(spark, data_dir)
    files = L.directory_files(feed_files)
    empty = (feed_files.select("drop_dir").distinct()
                       .join(files.select("drop_dir"), "drop_dir", "left_anti"))
    table = new_trip_table(spark)
    outcome = load_files(spark, table, files, read_feed_lines(spark, data_dir), policy=policy,
                         empty_groups=empty, **kw)
    return table, outcome


def directory_load_stop_on_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each folder's CSV files in name order; the first bad file stops that
    folder (its error is logged), earlier files stay loaded."""
    table, _ = _folder_load(spark, data_dir, "stop")
    return table.read()


def directory_load_skip_bad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every folder's CSV files; bad files are dropped whole and logged."""
    table, _ = _folder_load(spark, data_dir, "skip")
    return table.read()


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and line counts of each taken file under both policies."""
    feed_files = read_feed_files(spark, data_dir)
    feed_lines = read_feed_lines(spark, data_dir)
    files = L.directory_files(feed_files)
    staged = stage_lines(spark, files, feed_lines, fresh_dir(spark, "report-staging"))
    parts = [decide(files, staged, policy).withColumn("policy", F.lit(policy))
             for policy in ("skip", "stop")]
    report = parts[0].unionByName(parts[1])
    return report.select("policy", "file_id", "drop_dir", "path", "status", "row_count",
                         "bad_row_count", "error")


def read_trip_archive(spark: SparkSession, archive_folder: str) -> DataFrame:
    """Typed, judged lines of the CSV members (any depth, any case) of every
    ZIP archive under ``archive_folder``; archives without a CSV member are
    logged as errors and yield no rows."""
    landed = land_members(spark, archive_folder, fresh_dir(spark, "unpacked"), "csv_any")
    archives_without_members(landed)
    lines = landed.where(F.col("line_no") > 1)
    return parse_trip_lines(lines).select("archive", "path", "line_no", "bad", *TRIP_FIELDS)


def archive_load_and_build_views(spark: SparkSession, archive_folder: str):
    """The deployed loader: archive by archive in name order, load the
    top-level '*.csv' members in name order, stop a run at its first bad
    member, and rebuild the views after runs without error.

    Returns (trip table, view catalog, errors).  All runs are judged in one
    distributed pass.  The rows of the runs up to the last clean one are
    committed first and the views rebuilt over that version, as the
    sequential loader leaves them; the loaded files of later (failed) runs
    are committed after.
    """
    base = fresh_dir(spark, "archive-load")
    landed = land_members(spark, archive_folder, f"{base}/unpacked", "csv_top")
    empty = archives_without_members(landed)
    files = (landed.where(F.col("line_no") == 0)
                   .select("file_id", "archive", "path", F.col("archive").alias("drop_dir")))
    lines = landed.where(F.col("line_no") >= 1).select("file_id", "line_no", "line")
    staged = stage_lines(spark, files, lines, f"{base}/staging")
    decided = decide(files, staged, "stop", "archive").checkpoint()
    errors = [r.error for r in decided.where(F.col("error").isNotNull())
              .orderBy("archive", "path").collect()]
    errors += [f"archive {a} holds no CSV member" for a in empty]
    for message in errors:
        log.error(message)
    failed = {r.archive for r in decided.where(F.col("status") != LOADED)
              .select("archive").distinct().collect()} | set(empty)
    runs = sorted({r.archive for r in landed.select("archive").distinct().collect()})
    clean = [a for a in runs if a not in failed]
    table = VersionedTable(spark, f"{base}/trips", TRIP_SCHEMA)
    catalog = ViewCatalog(spark, f"{base}/views")
    loaded = decided.where(F.col("status") == LOADED)
    if clean:
        upto = F.col("archive") <= clean[-1]
        table.append(loaded_rows(staged, loaded.where(upto)), note="runs up to the last clean one")
        catalog.refresh_all(table.read())
        later = loaded.where(~upto)
    else:
        later = loaded
    table.append(loaded_rows(staged, later), note="runs after the last clean one")
    return table, catalog, errors


def archive_load_rows(spark: SparkSession, archive_folder: str) -> DataFrame:
    """The trip table after :func:`archive_load_and_build_views`."""
    table, _, _ = archive_load_and_build_views(spark, archive_folder)
    return table.read()


ARCHIVE_RUNS = ("archive_id long, archive string, status string, files_loaded int, rows_loaded long, "
                "failed_file string, table_rows long, view_trips long")


def load_archives(spark: SparkSession, table: VersionedTable, views: SummedViews | None, folder: str,
                  archives: DataFrame, after_run: Callable[[Row], object] = lambda run: None) -> DataFrame:
    """Load newly arrived ZIP archives into an existing trip table.

    ``archives`` lists them: ``archive_id``, ``archive`` (its name in reports),
    ``arrived_at`` and ``file``, where it lies under ``folder``.  Each archive is
    one run, by arrival and id: its top-level '*.csv' members load in order of
    name until the first bad one, as one commit.  After a run without error the
    views are brought up to the table; after a failed one they stay.  A damaged
    archive, or one without such members, is a failed run that loads nothing.

    All archives are unpacked and judged in one pass; a run then only appends
    its rows.  Archives of which the table already holds files are left out, so
    a stopped load can be started again.  Without ``views``, only the table is
    loaded.  ``after_run`` is called with the archive's row after each run.
    Returns a row per run, as in ``ARCHIVE_RUNS``.
    """
    base = fresh_dir(spark, "archive-runs")
    done, landed = table.ledger(), land_members(spark, folder, f"{base}/unpacked", "csv_top")
    files = landed.where("line_no = 0").select("file_id", "archive", "path", F.col("archive").alias("drop_dir"))
    judged = stage_lines(spark, files, landed.where("line_no >= 1").select("file_id", "line_no", "line"),
                         f"{base}/staging")
    decided = decide(files, judged, "stop", "archive").checkpoint()
    good = decided.where(F.col("status") == LOADED)
    (judged.join(good.select("file_id", F.col("archive").alias("run")), "file_id").select("run", *TRIP_FIELDS)
           .write.partitionBy("run").parquet(f"{base}/runs"))
    # One row per archive comes to the driver, as the runs follow one another.
    outcomes = {r.archive: r for r in decided.groupBy("archive").agg(
        F.count_if(F.col("status") == LOADED).cast("int").alias("files"),
        F.coalesce(F.sum(F.when(F.col("status") == LOADED, F.col("row_count"))), F.lit(0)).alias("rows"),
        F.first(F.when(F.col("status") == L.REJECTED, F.struct("path", "error")), ignorenulls=True).alias("bad")).collect()}
    broken = {r.archive: r.error for r in landed.where("path is null").select("archive", "error").collect()}
    before = set() if done is None else {r.archive for r in files.join(done, "file_id", "left_semi").select(
        "archive").distinct().collect()}

    report, view_trips = [], None
    for run in archives.orderBy("arrived_at", "archive_id").collect():
        if run.file in before:
            continue
        outcome = outcomes.get(run.file)
        if outcome and outcome.files:
            rows = spark.read.schema(f"{_columns(TRIP_SCHEMA)}, run string").parquet(f"{base}/runs").where(
                F.col("run") == run.file).select(*TRIP_FIELDS) if outcome.rows else spark.createDataFrame([], TRIP_SCHEMA)
            table.append(rows, note=f"archive {run.archive}",
                         ledger=good.where(F.col("archive") == run.file).select("file_id"))
        error = outcome.bad.error if outcome and outcome.bad else broken.get(run.file)
        if error:
            log.error("load of archive %s failed: %s", run.archive, error)
        elif views:
            views.refresh(table)
        if views and (view_trips is None or not error):
            view_trips = views.catalog.read("mv_trips_by_day").agg(F.sum("trip_count")).first()[0]
        report.append((run.archive_id, run.archive, "failed" if error else "loaded", outcome.files if outcome else 0,
                       outcome.rows if outcome else 0, outcome.bad.path if outcome and outcome.bad else None,
                       table.current().rows, view_trips))
        after_run(run)
    return spark.createDataFrame(report, ARCHIVE_RUNS)


def _columns(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)


def load_archives_into_trips(spark: SparkSession, data_dir: str, folder: str, archives: DataFrame) -> DataFrame:
    """Load archives into a table that holds the stored trips and has fresh views."""
    table = new_trip_table(spark)
    table.append(read_trips(spark, data_dir), note="initial copy")
    root = fresh_dir(spark, "views")
    views = SummedViews(spark, root, ViewCatalog(spark, root))
    views.refresh(table)
    return load_archives(spark, table, views, folder, archives)


def restore_to_point_in_time(spark: SparkSession, data_dir: str, folder: str, archives: DataFrame,
                             moment: dt.datetime = dt.datetime(2016, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Back up the stored trips, load archives with a backup after each run, and
    put the table back as it stood at ``moment``.

    Runs are dated by their archives' arrival, and the stored trips before all.
    """
    table, backups = new_trip_table(spark), fresh_dir(spark, "backups")
    table.append(read_trips(spark, data_dir), note="initial copy")
    back_up(table, backups, dt.datetime.min.replace(tzinfo=dt.timezone.utc))
    load_archives(spark, table, None, folder, archives,
                  lambda run: back_up(table, backups, run.arrived_at.astimezone(dt.timezone.utc)))
    restore_to(table, backups, moment)
    return table.read()


def withdraw_repeat_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every good delivered CSV file, then take the repeated deliveries back out."""
    feed_files, feed_lines = read_feed_files(spark, data_dir), read_feed_lines(spark, data_dir)
    files, table = L.csv_files(feed_files), new_trip_table(spark)
    load_files(spark, table, files, feed_lines, policy="skip")
    withdraw_repeats(spark, table, files, feed_lines, fresh_dir(spark, "withdrawals"))
    return table.read()


def load_landing_folder(spark: SparkSession, folder: str, table_path: str,
                        policy: str = "skip") -> DataFrame:
    """Load the CSV files directly in a landing folder (case-sensitive
    '*.csv', names starting with '_' included) into the trip table at
    ``table_path``, under the 'skip' or 'stop' policy.  Returns the load
    report; errors are logged.  No file to load is an error under 'stop'.
    """
    files = L.directory_files(list_files(spark, folder))
    if policy == "stop" and files.limit(1).count() == 0:
        raise RuntimeError(f"no CSV file to load in {folder}")
    lines = read_lines(spark, files, fresh_dir(spark, "landing-lines"))
    table = VersionedTable(spark, table_path, TRIP_SCHEMA)
    return load_files(spark, table, files, lines, policy=policy).report
