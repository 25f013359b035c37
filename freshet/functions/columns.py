"""Column expressions used across the jobs; all are built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that the collector's CSV reader turns into null (the default NA
# tokens of pandas' CSV reader), matched against the whole field text.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# File-name stamp of a snapshot: the time cut to the minute.
STAMP_FORMAT = "yyyy-MM-dd_HH-mm"


def null_if_na(value: Column) -> Column:
    """Null when the whole text is an NA token, else the text unchanged."""
    return F.when(value.isin(*NA_TOKENS), F.lit(None).cast("string")).otherwise(value)


def search_phrase(title: Column, location: Column, hours: Column) -> Column:
    """The free-text phrase sent to aggregator boards; null if any part is null."""
    return F.concat(title, F.lit(" jobs in "), location, F.lit(" last "),
                    hours.cast("string"), F.lit(" hours"))


def raw_snapshot_name(hours: Column, started_at: Column) -> Column:
    """``jobs_{hours}h_{stamp}.csv``, stamped with the run's start."""
    return F.concat(F.lit("jobs_"), hours.cast("string"), F.lit("h_"),
                    F.date_format(started_at, STAMP_FORMAT), F.lit(".csv"))


def new_snapshot_name(written_at: Column) -> Column:
    """``jobs_new_{stamp}.csv``, stamped with the time of writing; null if unknown."""
    return F.concat(F.lit("jobs_new_"), F.date_format(written_at, STAMP_FORMAT), F.lit(".csv"))


def normalized_url(url: Column) -> Column:
    """The URL with surrounding white space removed and letters lower-cased."""
    return F.lower(F.regexp_replace(url, r"^\s+|\s+$", ""))
