"""Diagnostic reports for the people who run the loads.

``restated_values`` shows what later fetches say about quarters already
stored; a load keeps the stored row, so restatements are otherwise
invisible. ``period_gaps`` lists the missing quarters between consecutive
stored quarters, which is why some growth and momentum values are blank.
``metric_coverage`` shows, for each symbol's latest usable fetch, how much of
every quarterly series a load could use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlens.operators import features as fx
from quarterlens.operators import payloads as pl
from quarterlens.plans.ingest import METRIC_POINTS_SQL, PAYLOAD_FACTS_SQL
from quarterlens.sources.schemas import MEASURES
from quarterlens.sources.tables import read_responses, read_table

# Days in an average quarter, used to estimate how many quarters a gap spans.
DAYS_PER_QUARTER = 91.3125
# The momentum band's upper bound: consecutive quarters further apart than this
# leave the later row without a quarter-over-quarter value.
MAX_QUARTER_GAP = 100


def latest_payload_facts(usable: DataFrame) -> DataFrame:
    """Per (symbol, period), the row of the most recently fetched usable response.

    Ties go to the larger response_id; within one response, of two period
    texts naming the same date the first in text order is used.
    """
    per_response = pl.payload_facts(usable)
    last = F.max(F.struct("fetched_at", "response_id", *MEASURES))
    rows = per_response.groupBy("symbol", "period").agg(last.alias("r"))
    return rows.select("symbol", "period", "r.fetched_at", "r.response_id",
                       *[F.col(f"r.{m}").alias(m) for m in MEASURES])


def restatements(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """One row per stored quarterly fact and measure whose latest payload value differs.

    A NULL on one side and a value on the other counts as a difference.
    """
    facts = fx.quarterly_only(stored).select("symbol", "period", *MEASURES)
    pairs = facts.alias("s").join(latest.alias("l"), ["symbol", "period"], "inner")
    cells = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"s.{m}").alias("stored_value"),
                 F.col(f"l.{m}").alias("latest_value")) for m in MEASURES]))
    long = pairs.select("symbol", "period", F.col("l.response_id").alias("latest_response_id"),
                        F.col("l.fetched_at").alias("latest_fetched_at"), cells.alias("c"))
    return (long.where(~F.col("c.stored_value").eqNullSafe(F.col("c.latest_value")))
            .select("symbol", "period", "c.metric", "c.stored_value", "c.latest_value",
                    "latest_response_id", "latest_fetched_at"))


def gaps(stored: DataFrame, max_gap_days: int = MAX_QUARTER_GAP) -> DataFrame:
    """Consecutive quarterly facts of a symbol more than ``max_gap_days`` apart."""
    q = fx.quarterly_only(stored).select("symbol", "period")
    before = F.lag("period").over(fx.by_symbol())
    pairs = q.select("symbol", before.alias("period_before"), F.col("period").alias("period_after"))
    gap = F.datediff("period_after", "period_before")
    missing = (F.round(gap / DAYS_PER_QUARTER) - 1).cast("int")
    return (pairs.where(gap > max_gap_days)
            .select("symbol", "period_before", "period_after", gap.alias("gap_days"),
                    F.greatest(missing, F.lit(1)).alias("missing_quarters")))


def coverage(usable: DataFrame, points: DataFrame | None = None) -> DataFrame:
    """Per symbol and metric of its latest usable fetch: points, numeric values, spine matches.

    The latest fetch per symbol is the max of (fetched_at, response_id) over
    all usable responses, with points or without, a partial aggregate. Every series
    it names is listed, an empty one with 0 points; its distinct points (a
    redelivered copy counts once) are counted per metric, and a point is on
    the spine when its period text is one of the same response's eps texts
    (a keyed join on response and text). ``points`` are the distinct points of
    ``usable``, if given.
    """
    fetch = F.struct("fetched_at", "response_id", F.map_keys("quarterly").alias("metrics"))
    latest = usable.groupBy("symbol").agg(F.max(F.when(F.col("quarterly").isNotNull(), fetch)).alias("l"))
    series = latest.select("symbol", "l.response_id", F.explode("l.metrics").alias("metric"))
    # One id for each symbol, sent to all tasks.
    latest = F.broadcast(latest.select("l.response_id"))
    mine = (pl.metric_points(usable) if points is None else points).join(latest, "response_id", "left_semi")
    spine = (mine.where(F.col("metric") == pl.SPINE_METRIC)
             .select("response_id", "period_text", F.lit(True).alias("on_spine")).distinct())
    marked = mine.join(spine, ["response_id", "period_text"], "left")
    counts = marked.groupBy("symbol", "response_id", "metric").agg(
        F.count(F.lit(1)).alias("n_points"), F.count("value").alias("n_numeric"),
        F.count("on_spine").alias("n_on_spine"))
    return series.join(counts, ["symbol", "response_id", "metric"], "left").select(
        "symbol", "response_id", "metric",
        *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("n_points", "n_numeric", "n_on_spine")])


def metric_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each quarterly series the latest usable fetch of every symbol carries."""
    responses = read_responses(spark, tables_dir)
    return coverage(pl.metric_sections(responses), pl.response_points(responses))


def restated_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored quarterly values that the latest fetch of the batch states differently."""
    latest = latest_payload_facts(pl.metric_sections(read_responses(spark, tables_dir)))
    return restatements(read_table(spark, tables_dir, "financial_metrics"), latest)


def period_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing quarters between consecutive stored quarterly facts of each symbol."""
    return gaps(read_table(spark, tables_dir, "financial_metrics"))


RESTATED_VALUES_SQL = f"""
WITH p AS ({PAYLOAD_FACTS_SQL}),
l AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY symbol, period
                                                  ORDER BY fetched_at DESC, response_id DESC) AS rn
                     FROM p) WHERE rn = 1),
s AS (SELECT * FROM financial_metrics WHERE period_type = 'quarterly'),
cells AS (
  SELECT s.symbol, s.period, l.response_id AS latest_response_id,
         l.fetched_at AS latest_fetched_at,
         UNNEST([{{'metric': 'sales_per_share', 'a': s.sales_per_share, 'b': l.sales_per_share}},
                 {{'metric': 'eps', 'a': s.eps, 'b': l.eps}},
                 {{'metric': 'net_margin', 'a': s.net_margin, 'b': l.net_margin}},
                 {{'metric': 'total_debt_to_equity', 'a': s.total_debt_to_equity,
                   'b': l.total_debt_to_equity}}]) AS c
  FROM s JOIN l ON s.symbol = l.symbol AND s.period = l.period)
SELECT symbol, period, c.metric AS metric, c.a AS stored_value, c.b AS latest_value,
       latest_response_id, latest_fetched_at
FROM cells WHERE c.a IS DISTINCT FROM c.b
"""

PERIOD_GAPS_SQL = f"""
WITH q AS (SELECT symbol, LAG(period) OVER (PARTITION BY symbol ORDER BY period) AS period_before,
                  period AS period_after
           FROM financial_metrics WHERE period_type = 'quarterly')
SELECT symbol, period_before, period_after, period_after - period_before AS gap_days,
  GREATEST(CAST(ROUND((period_after - period_before) / {DAYS_PER_QUARTER}) - 1 AS INTEGER), 1)
    AS missing_quarters
FROM q WHERE period_after - period_before > {MAX_QUARTER_GAP}
"""



METRIC_COVERAGE_SQL = f"""
WITH p AS ({METRIC_POINTS_SQL}),
r AS (SELECT DISTINCT response_id, symbol, fetched_at, CASE WHEN json_valid(body) THEN body END AS doc
      FROM responses WHERE endpoint = 'metric' AND status = 200),
latest AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, response_id DESC) AS rn
           FROM r WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.series') = 'OBJECT'
             AND json_type(doc, '$.series.quarterly') = 'OBJECT'),
names AS (SELECT DISTINCT symbol, response_id, UNNEST(json_keys(doc, '$.series.quarterly')) AS metric
          FROM latest WHERE rn = 1),
spine AS (SELECT DISTINCT response_id, period_text FROM p WHERE metric = 'eps')
SELECT n.symbol, n.response_id, n.metric, COUNT(p.period_text) AS n_points, COUNT(p.value) AS n_numeric,
       COUNT(s.period_text) AS n_on_spine
FROM names n
LEFT JOIN p ON p.response_id = n.response_id AND p.symbol = n.symbol AND p.metric = n.metric
LEFT JOIN spine s ON s.response_id = p.response_id AND s.period_text = p.period_text
GROUP BY n.symbol, n.response_id, n.metric
"""
