"""Snapshot-file jobs: reading, validating and filtering the CSV files left on disk.

The file flows of the collector: rebuild the seen ledger from every raw
snapshot plus the old ledger, filter the latest (or a named) raw snapshot
against the ledger and publish its never-seen rows, and list new-postings
snapshots. The files come from the ``snapshot_files`` table of landed files
(one row per file with its whole text); :func:`freshet.sources.snapshots.
catalog_from_folder` gives the same catalog for files on storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ledger
from ..session import new_state_dir
from ..sources import snapshots as snap
from ..sources.csv_io import read_csv, write_csv
from ..sources.ledger_store import LedgerStore
from ..sources.tables import Tables
from .common import POSTING_COLUMNS

SNAPSHOT_SCHEMA = ", ".join(f"{c} string" for c in snap.SNAPSHOT_COLUMNS)


def parsed_files(t: Tables, folder: str | None = None) -> DataFrame:
    """The parsed files of ``folder`` (default: of all folders)."""
    files = t.snapshots.select(*snap.CATALOG_COLUMNS)
    return snap.parse(files if folder is None else files.where(F.col("folder") == folder))


def parsed_file(t: Tables, folder: str, file_id: int | None = None) -> DataFrame:
    """The parsed file with ``file_id`` (default: the latest non-empty one of ``folder``)."""
    files = t.snapshots.select(*snap.CATALOG_COLUMNS)
    return snap.parse(snap.latest(files, folder) if file_id is None else snap.named(files, file_id))


def snapshot_file_status(spark: SparkSession, root: str, state_path: str | None = None) -> DataFrame:
    """Every file's status ('empty', 'malformed', 'no_key', 'ok'), rows and keys.

    Writes them to ``status`` below ``state_path`` (a new folder unless given), and the usable and
    the quarantined files apart from each other.
    """
    path = state_path or new_state_dir(spark, "file-status")
    snap.file_status(parsed_files(Tables(spark, root))).write.parquet(f"{path}/status")
    status = spark.read.parquet(f"{path}/status")
    quarantine(status, path)
    return status


def quarantine(status: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write usable files' status apart from the quarantined files' names and reasons."""
    ok_path, bad_path = f"{out_dir}/usable", f"{out_dir}/quarantine"
    status.where(F.col("status") == "ok").write.parquet(ok_path)
    (status.where(F.col("status") != "ok")
     .select("file_id", "folder", "file_name", F.col("status").alias("reason"))
     .write.parquet(bad_path))
    return ok_path, bad_path


def scan_snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every readable raw snapshot, bound by column name, with their file."""
    parsed = snap.usable(parsed_files(Tables(spark, root), snap.RAW_FOLDER))
    return snap.rows(parsed, keep=("file_id", "file_name")).drop("row_no")


def concat_results(spark: SparkSession, root: str) -> DataFrame:
    """All snapshot files unioned by column name; missing columns are null."""
    parsed = snap.usable(parsed_files(Tables(spark, root)), require=())
    return snap.rows(parsed, columns=(*snap.SNAPSHOT_COLUMNS, "url")).drop("row_no")


def listing_all_new(spark: SparkSession, root: str) -> DataFrame:
    """Location, URL, company and title of every row of every new-postings file."""
    parsed = parsed_files(Tables(spark, root), snap.OUTPUT_FOLDER)
    usable = snap.usable(parsed, require=snap.LISTING_COLUMNS)
    return snap.rows(usable, columns=snap.LISTING_COLUMNS).drop("row_no")


def latest_snapshot_rows(spark: SparkSession, root: str,
                         folder: str = snap.RAW_FOLDER) -> DataFrame:
    """Rows of the most recently modified non-empty snapshot in ``folder``."""
    one = parsed_file(Tables(spark, root), folder)
    snap.require_readable(one, require=())
    return snap.rows(one).drop("row_no")


def read_snapshot_csv(spark: SparkSession, root: str, file_id: int | None = None) -> DataFrame:
    """One snapshot file's rows, bound by column name (default: the latest raw file)."""
    one = parsed_file(Tables(spark, root), snap.RAW_FOLDER, file_id)
    snap.require_readable(one, require=())
    return snap.rows(one).select(*snap.SNAPSHOT_COLUMNS)


def view_latest_new(spark: SparkSession, root: str) -> DataFrame:
    """The latest new-postings snapshot as a listing."""
    one = parsed_file(Tables(spark, root), snap.OUTPUT_FOLDER)
    snap.require_readable(one, require=snap.LISTING_COLUMNS)
    return snap.rows(one, columns=snap.LISTING_COLUMNS).select(*snap.LISTING_COLUMNS)


def view_named_new(spark: SparkSession, root: str, file_id: int | None = None) -> DataFrame:
    """One named snapshot file as a listing (default: the latest new-postings file)."""
    one = parsed_file(Tables(spark, root), snap.OUTPUT_FOLDER, file_id)
    snap.require_readable(one, require=snap.LISTING_COLUMNS)
    return snap.rows(one, columns=snap.LISTING_COLUMNS).select(*snap.LISTING_COLUMNS)


def raw_file_keys(t: Tables, path: str) -> DataFrame:
    """Every raw file's status and distinct keys, written to ``path``: files are parsed once."""
    snap.file_keys(parsed_files(t, snap.RAW_FOLDER)).write.parquet(path)
    return t.spark.read.parquet(path)


def _keys(files: DataFrame) -> DataFrame:
    return files.select(F.explode("keys").alias(snap.KEY))


def rebuilt_keys(t: Tables) -> DataFrame:
    """Distinct keys of every readable raw snapshot plus the old ledger."""
    return ledger.union_keys(_keys(snap.file_keys(parsed_files(t, snap.RAW_FOLDER))), t.seen)


def key_sources(files: DataFrame, seen: DataFrame) -> DataFrame:
    """Distinct keys per usable file, in the old ledger, over all files and overall."""
    per_file = files.where("status = 'ok'").select(F.lit("file").alias("kind"), "file_id", "file_name", "url_keys")
    both = _keys(files).select(snap.KEY, F.lit(1).alias("filed"), F.lit(0).alias("known")).unionByName(
        ledger.project_keys(seen).select(snap.KEY, F.lit(0).alias("filed"), F.lit(1).alias("known")))
    keys = both.groupBy(snap.KEY).agg(F.max("filed").alias("filed"), F.max("known").alias("known"))
    counts = keys.agg(F.count_if(F.col("known") == 1).alias("ledger"),
                      F.count_if(F.col("filed") == 1).alias("all_files"), F.count("*").alias("total"))
    totals = counts.unpivot([], ["ledger", "all_files", "total"], "kind", "url_keys")
    return per_file.unionByName(totals.select("kind", F.lit(None).cast("bigint").alias("file_id"),
                                              F.lit(None).cast("string").alias("file_name"), "url_keys"))


def rebuild_seen_ledger(spark: SparkSession, root: str, state_path: str | None = None) -> DataFrame:
    """Rebuild the ledger from every raw snapshot plus the old ledger, and write it.

    Unreadable files are skipped. Below ``state_path`` (a new folder unless given) lie the
    ``ledger``, each file's status in ``file_status``, and in ``key_sources`` how many keys each
    file and the old ledger gave. The old ledger is only read, so a failure leaves it untouched.
    """
    t = Tables(spark, root)
    state = state_path or new_state_dir(spark, "rebuild-ledger")
    files = raw_file_keys(t, f"{state}/file_keys")
    quarantine(files.drop("keys"), f"{state}/file_status")
    store = LedgerStore(spark, f"{state}/ledger")
    store.write_seed(ledger.union_keys(_keys(files), t.seen))
    key_sources(files, t.seen).coalesce(1).write.parquet(f"{state}/key_sources")
    return store.seed()


def source_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Distinct keys per raw file, in the old ledger, over all files and overall."""
    t = Tables(spark, root)
    return key_sources(raw_file_keys(t, new_state_dir(spark, "key-sources") + "/file_keys"), t.seen)


def filter_snapshot(spark: SparkSession, one_file: DataFrame, store: LedgerStore,
                    out_path: str, batch_id: int) -> tuple[DataFrame, dict]:
    """Publish a snapshot file's never-seen rows and advance the ledger.

    The new-postings snapshot is written first (also when empty) and read back;
    only then are its keys added to the ledger as the batch's piece, so a crash
    between the two writes never marks unpublished rows as seen.
    """
    batch = snap.rows(one_file).select(*snap.SNAPSHOT_COLUMNS)
    new = ledger.filter_unseen(batch, store.keys(distinct=False))
    write_csv(new, out_path)
    published = read_csv(spark, out_path, SNAPSHOT_SCHEMA)
    store.write_piece(batch_id, published)
    total = batch.count()
    fresh = published.count()
    return published, {"total": total, "already_seen": total - fresh, "new": fresh}


def _filter_file(spark: SparkSession, root: str, file_id: int | None, state_path: str | None) -> DataFrame:
    t = Tables(spark, root)
    seen = t.seen
    one = parsed_file(t, snap.RAW_FOLDER, file_id)
    snap.require_readable(one)
    chosen = one.select("file_id").first()["file_id"]
    state = state_path or new_state_dir(spark, "filter")
    store = LedgerStore(spark, f"{state}/ledger")
    store.write_seed(seen)
    published, counts = filter_snapshot(spark, one, store, f"{state}/output/{chosen}", chosen)
    report = spark.createDataFrame([(chosen, *counts.values())], "file_id bigint, total bigint, already_seen bigint, new bigint")
    report.coalesce(1).write.parquet(f"{state}/report")
    return published


def filter_latest_raw(spark: SparkSession, root: str, state_path: str | None = None) -> DataFrame:
    """Filter the most recent raw snapshot against the ledger and publish its new rows.

    Writes the ``output``, the advanced ``ledger`` and a ``report`` of total, already seen and new
    rows below ``state_path``, which must be a new folder.
    """
    return _filter_file(spark, root, None, state_path)


def filter_named_raw(spark: SparkSession, root: str, file_id: int | None = None,
                     state_path: str | None = None) -> DataFrame:
    """Filter one named snapshot file (default: the latest raw) against the ledger.

    Writes what ``filter_latest_raw`` writes.
    """
    return _filter_file(spark, root, file_id, state_path)


def ledger_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the ledger as a headered one-column CSV and read it back."""
    state = new_state_dir(spark, "ledger-csv")
    write_csv(ledger.distinct_keys(Tables(spark, root).seen), f"{state}/seen_jobs")
    return read_csv(spark, f"{state}/seen_jobs", "job_url string")


ROUND_TRIP_COLUMNS = tuple(c for c in POSTING_COLUMNS if c != "emails")


def snapshot_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write landed postings (all columns but emails) as CSV and read them back."""
    postings = Tables(spark, root).postings.select(*ROUND_TRIP_COLUMNS)
    state = new_state_dir(spark, "postings-csv")
    write_csv(postings, f"{state}/postings")
    return read_csv(spark, f"{state}/postings", postings.schema)
