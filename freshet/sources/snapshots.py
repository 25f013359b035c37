"""CSV snapshot files: listing, validating and reading them by column name.

The collector leaves one headered CSV file per run in ``data/raw`` (raw
snapshots) and ``data/output`` (new-postings snapshots). Files differ in column
order, some name the key ``url``, some hold only a header, some are empty and
some are malformed (a row with more fields than the header).

Everything here works on a *catalog*: one row per file with ``file_id``,
``folder``, ``file_name``, ``modified_at`` and ``content`` (the whole text). A
catalog comes from a table of landed files or from a folder on storage
(:func:`catalog_from_folder`). Each file is one cell, so per-file work (finding
the header, validating, counting keys) uses array functions on that cell and
needs no shuffle; rows are produced with ``posexplode``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import null_if_na
from ..functions.csv_text import csv_records

RAW_FOLDER = "data/raw"
OUTPUT_FOLDER = "data/output"
KEY = "job_url"

# The columns of a snapshot file, in the order the collector writes them.
SNAPSHOT_COLUMNS = (
    "site", "job_url", "title", "company", "location", "job_type", "date_posted",
    "is_remote", "min_amount", "max_amount", "currency", "description", "search_title",
    "search_location",
)
LISTING_COLUMNS = ("location", "job_url", "company", "title")

CATALOG_COLUMNS = ("file_id", "folder", "file_name", "modified_at", "content")


def catalog_columns(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Catalog rows from a whole-file text read (``value`` plus ``_metadata``).

    ``folder`` labels the files (default: the name of their parent directory);
    ``file_id`` is a hash of the file's path.
    """
    meta = F.col("_metadata")
    file_path = meta.getField("file_path")
    label = F.lit(folder) if folder else F.regexp_extract(file_path, r"([^/]+)/[^/]+$", 1)
    return df.select(
        F.xxhash64(file_path).alias("file_id"),
        label.alias("folder"),
        meta.getField("file_name").alias("file_name"),
        meta.getField("file_modification_time").cast("timestamp_ntz").alias("modified_at"),
        F.col("value").alias("content"))


def catalog_from_folder(spark: SparkSession, path: str, glob: str = "jobs_*.csv",
                        folder: str | None = None, subfolders: bool = True) -> DataFrame:
    """A catalog of the CSV files below ``path`` (one row per file).

    Uses the text source in whole-file mode and the file metadata column.
    Zero-byte files yield no row. Without ``subfolders``, only files in ``path`` itself count.
    """
    df = (spark.read.format("text").option("wholetext", True)
          .option("pathGlobFilter", glob).option("recursiveFileLookup", subfolders).load(path))
    return catalog_columns(df, folder)


def parse(catalog: DataFrame) -> DataFrame:
    """Add ``header`` and ``records`` (data records) and per-file checks.

    Columns added: ``header`` (array), ``records`` (array of field arrays),
    ``is_empty`` (zero bytes), ``is_malformed`` (a record longer than the header)
    and ``has_key`` (the header names ``job_url``).

    Choose files before this call: every file of ``catalog`` is parsed, whatever is kept later.
    """
    # Spark would parse every file once more for a filter on its records, if it might repeat the call.
    parsed = catalog.withColumn("_all", csv_records.asNondeterministic()(F.col("content")))
    n = F.size("_all")
    header = F.when(n > 0, F.element_at("_all", 1)).otherwise(F.array().cast("array<string>"))
    records = F.when(n > 1, F.slice("_all", 2, n - 1)).otherwise(
        F.array().cast("array<array<string>>"))
    out = parsed.withColumn("header", header).withColumn("records", records).drop("_all")
    return (out
            .withColumn("is_empty", F.length("content") == 0)
            .withColumn("is_malformed",
                        F.exists("records", lambda r: F.size(r) > F.size(F.col("header"))))
            .withColumn("has_key", F.array_contains("header", KEY)))


def status(parsed: DataFrame) -> Column:
    """'empty', 'malformed', 'no_key' or 'ok', in that order of precedence."""
    return (F.when(F.col("is_empty"), "empty")
            .when(F.col("is_malformed"), "malformed")
            .when(~F.col("has_key"), "no_key")
            .otherwise("ok"))


def field(fields: Column, header: Column, name: str) -> Column:
    """The field of ``name`` bound through the header; null if absent or an NA token."""
    pos = F.array_position(header, name)
    return null_if_na(F.get(fields, (pos - 1).cast("int")))


def keys_in_file(key: str = KEY) -> Column:
    """The distinct non-null key values of a parsed file, found within its cell."""
    values = F.transform("records", lambda r: field(r, F.col("header"), key))
    return F.array_distinct(F.filter(values, lambda v: v.isNotNull()))


def file_status(parsed: DataFrame) -> DataFrame:
    """One row per file: status, data rows and distinct keys (the last two for 'ok')."""
    return file_keys(parsed).drop("keys")


def file_keys(parsed: DataFrame) -> DataFrame:
    """The status of every file with its distinct keys themselves in ``keys`` (null unless 'ok')."""
    ok = F.col("status") == "ok"
    found = parsed.withColumn("status", status(parsed)).withColumn("keys", F.when(ok, keys_in_file()))
    return found.select("file_id", "folder", "file_name", "status",
                        F.when(ok, F.size("records").cast("bigint")).alias("data_rows"),
                        F.when(ok, F.size("keys").cast("bigint")).alias("url_keys"), "keys")


def usable(parsed: DataFrame, require: Sequence[str] = (KEY,)) -> DataFrame:
    """Files that are not empty, not malformed and name every ``require`` column."""
    cond = ~F.col("is_empty") & ~F.col("is_malformed")
    for c in require:
        cond = cond & F.array_contains("header", c)
    return parsed.where(cond)


def rows(parsed: DataFrame, columns: Sequence[str] = SNAPSHOT_COLUMNS,
         keep: Sequence[str] = ("file_id",)) -> DataFrame:
    """One row per data record, columns bound by header name (null when absent)."""
    exploded = parsed.select(*keep, "header", F.posexplode("records").alias("row_no", "_fields"))
    bound = [field(F.col("_fields"), F.col("header"), c).alias(c) for c in columns]
    return exploded.select(*keep, "row_no", *bound)


def latest(catalog: DataFrame, folder: str) -> DataFrame:
    """The non-empty file of ``folder`` with the latest ``modified_at`` (ties: largest id).

    Raises when the folder has no non-empty file. The choice is made with one
    aggregate whose single value comes back to the driver, and the file is then
    selected by its id.
    """
    candidates = catalog.where((F.col("folder") == folder) & (F.length("content") > 0))
    row = candidates.select(F.max(F.struct("modified_at", "file_id")).alias("m")).first()
    if row is None or row["m"] is None:
        raise FileNotFoundError(f"no snapshot file in {folder}")
    return catalog.where(F.col("file_id") == F.lit(row["m"]["file_id"]))


def named(catalog: DataFrame, file_id: int) -> DataFrame:
    """The file with ``file_id``; raises when there is no such file."""
    one = catalog.where(F.col("file_id") == F.lit(file_id))
    if one.select("file_id").limit(1).count() == 0:
        raise FileNotFoundError(f"no snapshot file with id {file_id}")
    return one


def require_readable(one_file: DataFrame, require: Sequence[str] = (KEY,)) -> None:
    """Raise unless the (single) file is non-empty, well formed and has the columns."""
    checks = one_file.select("file_name", "is_empty", "is_malformed", "header").first()
    if checks is None:
        raise FileNotFoundError("no such snapshot file")
    if checks["is_empty"]:
        raise ValueError(f"{checks['file_name']} is empty")
    if checks["is_malformed"]:
        raise ValueError(f"{checks['file_name']} has a row with more fields than its header")
    missing = [c for c in require if c not in checks["header"]]
    if missing:
        raise ValueError(f"{checks['file_name']} has no column {', '.join(missing)}")


def read_snapshot_file(spark: SparkSession, path: str, columns: Sequence[str] = SNAPSHOT_COLUMNS,
                       require: Sequence[str] = ()) -> DataFrame:
    """Read one CSV snapshot file from storage, binding columns by header name.

    NA tokens become null. A missing, empty or malformed file (or one lacking a
    ``require`` column) is an error.
    """
    glob = path.rstrip("/").rsplit("/", 1)[-1]
    folder = path.rstrip("/").rsplit("/", 1)[0] if "/" in path.rstrip("/") else "."
    one = parse(catalog_from_folder(spark, folder, glob=glob, subfolders=False))
    if one.limit(1).count() == 0:
        raise FileNotFoundError(path)
    require_readable(one, require=require)
    return rows(one, columns=columns).select(*columns)


def listing_view(df: DataFrame) -> DataFrame:
    """The listing of a snapshot: location, URL, company and title, in that order."""
    return df.select(*LISTING_COLUMNS)
