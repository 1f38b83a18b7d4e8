"""What a log of responses says over time: versions of each fact, and calls from first try to answer.

A symbol may be fetched any number of times, so no window spans all rows of a symbol. Rows are
first reduced within each day, and only one row a day, or one a change, is put in order after that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlens.operators.payloads import OK, RETRY, outcome
from quarterlens.sources.schemas import MEASURES

FACT = ["symbol", "period"]
CALL = ["symbol", "endpoint"]


def _merge_runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Merge neighbouring rows of ``keys`` with equal measures; ``first`` puts them in order."""
    in_order = Window.partitionBy(*keys).orderBy("first")
    values = F.struct(*MEASURES)
    changed = ~F.lag(values).over(in_order).eqNullSafe(values)
    marked = rows.withColumn("changed", changed.cast("long")).withColumn("run", F.sum("changed").over(in_order))
    return marked.groupBy(*keys, "run").agg(
        F.min("first").alias("first"), F.sum("n_responses").alias("n_responses"),
        *[F.first(m).alias(m) for m in MEASURES]).drop("run")


def fact_versions(facts: DataFrame) -> DataFrame:
    """The versions of each (symbol, period): longest runs of responses that state equal measures.

    ``facts`` has one row for each response and period. NULL equals NULL; a
    value that returns after another one opens a new version.
    """
    rows = facts.select(*FACT, *MEASURES, F.struct("fetched_at", "response_id").alias("first"),
                        F.to_date("fetched_at").alias("day"), F.lit(1).cast("long").alias("n_responses"))
    runs = _merge_runs(_merge_runs(rows, [*FACT, "day"]).drop("day"), FACT)
    in_order = Window.partitionBy(*FACT).orderBy("first")
    return runs.select(*FACT, F.row_number().over(in_order).alias("version"), *MEASURES,
                       F.col("first.fetched_at").alias("valid_from"),
                       F.lead("first.fetched_at").over(in_order).alias("valid_to"), "n_responses")


def _outcome_of(answer: Column) -> Column:
    return F.when(answer.isNull(), "pending").when(outcome(answer.status) == OK, "ok").otherwise("error")


def fetch_calls(responses: DataFrame) -> DataFrame:
    """Calls of each symbol and endpoint: rate-limited tries and the response that answers them.

    Tries after the last answer form one pending call. A call's number is one
    more than the answers before it: those of earlier days, added up by day, and those of its own day.
    """
    rows = (responses.select("response_id", *CALL, "status", "fetched_at").distinct()
            .withColumn("answers", (outcome() != RETRY).cast("long")).withColumn("day", F.to_date("fetched_at")))
    earlier_days = Window.partitionBy(*CALL).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*CALL, "day").agg(F.sum("answers").alias("n")).select(
        *CALL, "day", F.coalesce(F.sum("n").over(earlier_days), F.lit(0)).alias("before"))
    same_day = (Window.partitionBy(*CALL, "day").orderBy("fetched_at", "response_id")
                .rowsBetween(Window.unboundedPreceding, -1))
    today = F.coalesce(F.sum("answers").over(same_day), F.lit(0))
    numbered = rows.withColumn("today", today).join(days, [*CALL, "day"]).withColumn(
        "call_number", (F.col("before") + F.col("today") + 1).cast("int"))
    answer = F.max(F.when(F.col("answers") == 1, F.struct("fetched_at", "response_id", "status")))
    calls = numbered.groupBy(*CALL, "call_number").agg(
        F.min("fetched_at").alias("first_tried_at"), F.count_if(F.col("answers") == 0).alias("n_rate_limited"),
        answer.alias("answer"))
    return calls.select(*CALL, "call_number", "first_tried_at", "n_rate_limited",
                        _outcome_of(F.col("answer")).alias("outcome"), "answer.response_id",
                        F.col("answer.fetched_at").alias("answered_at"))
