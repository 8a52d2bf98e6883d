"""Time-to-review and time-to-merge metrics for pull requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, unix_seconds

from ingestlib.functions.instants import parse_utc_timestamp, utc_month
from ingestlib.jobs.codehost import records
from ingestlib.operators.changes import deduplicate_by_key
from ingestlib.operators.envelopes import PAGE_ORDER
from ingestlib.operators.ordered import median_per_key
from ingestlib.sources.landing import read_table
from ingestlib.workspace import materialize

_MONTH_KEY = ["account", "opened_month"]


def pull_request_review_times(spark: SparkSession, landing: str) -> DataFrame:
    """Return median times to first review and merge, and unapproved merge counts, per repository and month opened.

    A review counts if someone other than the author submitted it after the pull request was opened.
    """
    pages = read_table(spark, landing, "api_pages")
    opened, merged, submitted = (
        unix_seconds(parse_utc_timestamp(column))
        for column in ("created_at", "merged_at", "submitted_at")
    )
    pulls = records.get_latest_pulls(pages).select(
        "account",
        "id",
        "number",
        col("user.login").alias("author"),
        opened.alias("opened"),
        merged.alias("merged"),
    )
    reviews = deduplicate_by_key(
        records.get_reviews_for_known_pulls(pages),
        ["review_id"],
        PAGE_ORDER,
        first=True,
    ).select(
        "account",
        col("pull_number").alias("number"),
        "state",
        "user.login",
        submitted.alias("submitted"),
    )
    is_eligible_review = "submitted >= opened AND (login = author) IS NOT TRUE"
    pull_metrics, _ = materialize(
        pulls.filter("opened IS NOT NULL")
        .join(reviews, ["account", "number"], "left")
        .groupBy("account", "id", utc_month(col("opened")).alias("opened_month"))
        .agg(
            expr(
                f"min(submitted - opened) FILTER (WHERE {is_eligible_review}) AS review"
            ),
            expr("min(merged - opened) FILTER (WHERE merged >= opened) AS merge"),
            expr(
                f"count_if({is_eligible_review} AND state = 'APPROVED' AND submitted <= merged) AS approvals"
            ),
        )
    )
    durations = pull_metrics.unpivot(_MONTH_KEY, ["review", "merge"], "wait", "seconds")
    medians = (
        median_per_key(durations, [*_MONTH_KEY, "wait"], "seconds")
        .groupBy(_MONTH_KEY)
        .agg(
            *(
                expr(
                    f"max(if(wait = '{metric}', seconds, NULL)) AS median_{metric}_seconds"
                )
                for metric in ("review", "merge")
            )
        )
    )
    totals = pull_metrics.groupBy(_MONTH_KEY).agg(
        expr("count(*) AS pull_count"),
        expr("count(review) AS reviewed_count"),
        expr("count(merge) AS merged_count"),
        expr("count_if(merge IS NOT NULL AND approvals = 0) AS unapproved_count"),
    )
    return totals.join(medians, _MONTH_KEY, "left")
