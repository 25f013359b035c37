"""Sending search requests to the boards through a caller-supplied function.

``fetch(request) -> list[dict]`` receives one request as a dict (request_id,
run_id, title_idx, location_idx, search_title, search_location, search_phrase,
sites, hours_old, results_wanted) and returns the postings the boards gave back.
The requests are spread over ``partitions`` tasks with ``mapInPandas``, which
also bounds how many requests run at once. A request that raises becomes one
error row and does not stop the others; every returned posting becomes one row
with its position in the result (``row_pos``).

Task retries and repeated actions call ``fetch`` again, so callers land the
result once (:func:`land`) and work from the stored copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.columns import search_phrase
from .search import DEFAULT_EXCLUDED_SITES
from .sizing import broadcast_if_small

REQUEST_FIELDS = ("request_id", "run_id", "title_idx", "location_idx", "search_title",
                  "search_location", "country", "search_phrase", "sites", "hours_old", "results_wanted")

Fetch = Callable[[dict], Sequence[dict]]


def request_table(requests: DataFrame, titles: DataFrame, locations: DataFrame,
                  exclude: Sequence[str] = DEFAULT_EXCLUDED_SITES) -> DataFrame:
    """Requests with their configured terms, phrase, and the excluded boards removed."""
    t = broadcast_if_small(titles.select("title_idx", "search_title"))
    loc = broadcast_if_small(locations.select("location_idx", "search_location", "country"))
    req = requests.join(t, "title_idx", "left").join(loc, "location_idx", "left")
    excluded = F.array(*[F.lit(s) for s in exclude])
    return req.select(
        "request_id", "run_id", "title_idx", "location_idx", "search_title", "search_location",
        "country", search_phrase(F.col("search_title"), F.col("search_location"),
                      F.col("hours_old")).alias("search_phrase"),
        F.array_except("sites", excluded).alias("sites"), "hours_old", "results_wanted")


def fetch_searches(requests: DataFrame, fetch: Fetch, posting_schema: StructType,
                   partitions: int = 8) -> DataFrame:
    """Call ``fetch`` for every request; one row per posting or per failed request.

    ``requests`` needs the columns of :func:`request_table`; any other column is
    passed to ``fetch`` as well.

    Output: request_id, run_id, title_idx, location_idx, row_pos, every field of
    ``posting_schema``, and error (null on success).
    """
    head = "request_id bigint, run_id bigint, title_idx int, location_idx int, row_pos int"
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in posting_schema.fields)
    out_schema = f"{head}, {fields}, error string"
    names = [f.name for f in posting_schema.fields]
    out_cols = ["request_id", "run_id", "title_idx", "location_idx", "row_pos", *names, "error"]

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for req in batch.to_dict("records"):
                if req.get("sites") is not None and not isinstance(req["sites"], list):
                    req["sites"] = list(req["sites"])
                ids = {k: req[k] for k in ("request_id", "run_id", "title_idx", "location_idx")}
                try:
                    out = [{**ids, "row_pos": pos, **{n: posting.get(n) for n in names}, "error": None}
                           for pos, posting in enumerate(fetch(req) or [])]
                except Exception as exc:
                    out = [{**ids, "row_pos": None, **{n: None for n in names},
                            "error": f"{type(exc).__name__}: {exc}"}]
                if out:
                    yield pd.DataFrame(out, columns=out_cols)

    return requests.repartition(partitions).mapInPandas(call, out_schema)


def land(spark: SparkSession, fetched: DataFrame, path: str) -> DataFrame:
    """Write the fetched rows once (``path`` must not exist) and return the stored copy."""
    fetched.write.parquet(path)
    return spark.read.parquet(path)
