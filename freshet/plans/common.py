"""Column lists and small helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns of a landed hit, in table order.
HIT_COLUMNS = (
    "run_id", "request_id", "title_idx", "location_idx", "row_pos", "search_title",
    "search_location", "board_posting_id", "site", "job_url", "job_url_direct", "title",
    "company", "company_url", "location", "job_type", "date_posted", "listed_at",
    "is_remote", "job_interval", "min_amount", "max_amount", "currency", "emails",
    "description", "fetched_at",
)

# Columns of a landed posting, in table order.
POSTING_COLUMNS = (
    "board_posting_id", "site", "job_url", "job_url_direct", "title", "company",
    "company_url", "location", "job_type", "date_posted", "listed_at", "is_remote",
    "job_interval", "min_amount", "max_amount", "currency", "emails", "description",
)


def last_run_id(runs: DataFrame) -> int:
    """The last run by ``started_at``, then ``run_id``.

    One value comes back to the driver so that the run filter can be pushed down
    to the hits scan as a literal.
    """
    row = runs.select(F.max(F.struct("started_at", "run_id")).alias("last")).first()
    if row is None or row["last"] is None:
        raise ValueError("there are no runs")
    return int(row["last"]["run_id"])
