"""Conversion funnel analysis over an ordered sequence of events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit

from ingestlib.functions.instants import SECONDS_PER_DAY
from ingestlib.functions.sql import literal
from ingestlib.jobs.analytics.events import deduplicate_events
from ingestlib.operators.ordered import RunningAggregate, with_running_aggregates
from ingestlib.sources.landing import read_table
from ingestlib.workspace import materialize

PURCHASE_STEPS = ("Page View", "Add To Cart", "Checkout", "Purchase")

_USER_KEY = ["project_id", "distinct_id"]


def usage_funnel(
    spark: SparkSession,
    landing: str,
    *,
    steps: Sequence[str] = PURCHASE_STEPS,
    within_days: int = 30,
) -> DataFrame:
    """Return the user count and the conversion rate from the first step for each project and funnel step.

    A user reaches a step by completing it and all earlier steps in order, within ``within_days`` of the first.
    Of all event sequences that lead to an event, only the one with the latest start matters. That start time is
    propagated between steps as a running maximum, which avoids a self-join and task skew from very active users.
    """
    step_numbers = range(1, len(steps) + 1)
    events = deduplicate_events(read_table(spark, landing, "usage_lines")).filter(
        "distinct_id IS NOT NULL"
    )
    step_flags = (
        bool_or(col("event") == name).alias(f"took_{step_no}")
        for step_no, name in zip(step_numbers, steps)
    )
    steps_by_time, _ = materialize(events.groupBy(*_USER_KEY, "time").agg(*step_flags))

    sequences = steps_by_time.withColumn("started", expr("if(took_1, time, NULL)"))
    reached_steps = sequences.selectExpr(*_USER_KEY, "if(took_1, 1, 0) AS step_no")
    for step_no in step_numbers[1:]:
        candidates = sequences.filter(
            " OR ".join(
                [
                    "started IS NOT NULL",
                    *(f"took_{n}" for n in step_numbers[step_no - 1 :]),
                ]
            )
        )
        with_prior_start = with_running_aggregates(
            candidates,
            _USER_KEY,
            "time",
            {"started": RunningAggregate("max", "started", "before")},
        )
        conversion_condition = f"took_{step_no} AND try_subtract(time, started) <= {within_days * SECONDS_PER_DAY}"
        sequences, _ = materialize(
            with_prior_start.withColumn(
                "started", expr(f"if({conversion_condition}, started, NULL)")
            )
        )
        reached_steps = reached_steps.union(
            sequences.filter("started IS NOT NULL").select(*_USER_KEY, lit(step_no))
        )

    max_step_per_user = reached_steps.groupBy(_USER_KEY).agg(
        F.max("step_no").alias("step_no")
    )
    project_counts = max_step_per_user.groupBy("project_id").agg(
        *(expr(f"count_if(step_no >= {n}) AS users_{n}") for n in step_numbers)
    )
    step_structs = ", ".join(
        f"struct({step_no}L AS step_no, {literal(name)} AS step_name, users_{step_no} AS user_count, "
        f"try_divide(users_{step_no}, users_1) AS conversion)"
        for step_no, name in zip(step_numbers, steps)
    )
    return project_counts.selectExpr("project_id", f"inline(array({step_structs}))")
