"""Ingestion queries over one batch of landed responses.

Each function of ``(spark, tables_dir)`` reads the landed ``responses`` (and,
where named, the stored tables) under ``tables_dir`` with declared schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterlens.operators import history, keys
from quarterlens.operators import payloads as pl
from quarterlens.sources.tables import materialize, new_folder, read_responses, read_table


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_responses(spark, tables_dir)


def response_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct response classified ok, retry (rate limited) or error."""
    return pl.triage(responses(spark, tables_dir))


def retry_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbol and endpoint pairs whose latest response was rate limited."""
    return pl.retry_queue(responses(spark, tables_dir))


def watchlist_responses(spark: SparkSession, tables_dir: str, list_name: str = "core") -> DataFrame:
    """The distinct responses of symbols on one named watchlist (exact text)."""
    lists = read_table(spark, tables_dir, "watchlists")
    listed = pl.watchlist_symbols(lists, list_name)
    batch = pl.restrict_symbols(responses(spark, tables_dir), listed)
    return pl.distinct_responses(batch).select(
        "response_id", "symbol", "endpoint", "status", "body", "fetched_at")


def decoded_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful profile responses decoded, with parsed and valid flags."""
    return pl.decode_profiles(responses(spark, tables_dir))


def company_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's earliest valid profile as one company row."""
    return pl.company_rows(pl.decode_profiles(responses(spark, tables_dir)))


def new_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company rows for symbols not yet stored."""
    rows = pl.company_rows(pl.decode_profiles(responses(spark, tables_dir)))
    return keys.unstored_companies(rows, read_table(spark, tables_dir, "companies"))


def usable_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.metric_sections(responses(spark, tables_dir))


def metric_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, the quarterly metric names its usable metric responses offer."""
    return pl.metric_names(usable_metrics(spark, tables_dir))


def metric_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed quarterly point, with its list position."""
    return pl.response_points(responses(spark, tables_dir))


def duplicate_period_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Period texts repeated within one metric list, with the value a load keeps."""
    return pl.response_duplicates(responses(spark, tables_dir))


def period_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eps period texts of each usable metric response, read as dates."""
    return pl.period_spine(usable_metrics(spark, tables_dir))


def unparseable_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eps period texts that are not real dates (any one stops a fact load)."""
    return pl.unparseable_periods(pl.period_spine(usable_metrics(spark, tables_dir)))


def payload_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable metric response pivoted into one fact row per eps period."""
    return pl.payload_facts(usable_metrics(spark, tables_dir))


def batch_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fact row per symbol and period: the earliest response's whole row."""
    return keys.batch_facts(pl.payload_fact_rows(usable_metrics(spark, tables_dir)))


def new_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch facts whose natural key is not stored yet, numbered after the stored ids.

    The unnumbered rows are written once to a scratch table, since numbering
    reads them twice.
    """
    stored = read_table(spark, tables_dir, "financial_metrics")
    batch = keys.batch_facts(pl.payload_fact_rows(usable_metrics(spark, tables_dir)))
    fresh = materialize(keys.unstored_facts(batch, stored), new_folder(spark, "new-facts"), "rows")
    return keys.numbered(fresh, keys.max_id(stored))


def fact_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every restatement of each quarterly fact, with the time in which it was the latest statement."""
    return history.fact_versions(pl.payload_facts(usable_metrics(spark, tables_dir)))


def fetch_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request followed through its rate-limited tries to its answer."""
    return history.fetch_calls(responses(spark, tables_dir))


def payload_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful responses whose bodies cannot feed a load, with the reason."""
    return pl.quarantine(responses(spark, tables_dir))


# --- The same results in SQL (DuckDB dialect, its own JSON functions) -------------------

RESPONSE_TRIAGE_SQL = """
SELECT DISTINCT response_id, symbol, endpoint, status, fetched_at,
  CASE WHEN status = 200 THEN 'ok' WHEN status = 429 THEN 'retry' ELSE 'error' END AS outcome
FROM responses
"""

RETRY_QUEUE_SQL = """
WITH r AS (SELECT DISTINCT response_id, symbol, endpoint, status, fetched_at FROM responses),
latest AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY symbol, endpoint
                               ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM r),
tries AS (SELECT symbol, endpoint, COUNT(*) FILTER (WHERE status = 429) AS attempts
          FROM r GROUP BY symbol, endpoint)
SELECT l.symbol, l.endpoint, l.fetched_at AS last_fetched_at, t.attempts
FROM latest l JOIN tries t ON l.symbol = t.symbol AND l.endpoint = t.endpoint
WHERE l.rn = 1 AND l.status = 429
"""

WATCHLIST_RESPONSES_SQL = """
SELECT DISTINCT response_id, symbol, endpoint, status, body, fetched_at
FROM responses
WHERE symbol IN (SELECT symbol FROM watchlists WHERE list_name = 'core')
"""

DECODED_PROFILES_SQL = """
WITH r AS (
  SELECT DISTINCT response_id, symbol, fetched_at,
    CASE WHEN json_valid(body) THEN body END AS doc
  FROM responses WHERE endpoint = 'profile' AND status = 200),
o AS (SELECT *, COALESCE(json_type(doc) = 'OBJECT', FALSE) AS parsed FROM r)
SELECT response_id, symbol, fetched_at, parsed,
  parsed AND COALESCE(json_exists(doc, '$.name'), FALSE) AS valid,
  CASE WHEN parsed AND json_type(doc, '$.name') = 'VARCHAR' THEN doc ->> '$.name' END AS name,
  CASE WHEN parsed AND json_type(doc, '$.industry') = 'VARCHAR'
       THEN doc ->> '$.industry' END AS industry,
  CASE WHEN parsed AND json_type(doc, '$.marketCapitalization') IN
            ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
       THEN CAST(json_extract(doc, '$.marketCapitalization') AS DOUBLE) END AS market_cap
FROM o
"""

COMPANY_ROWS_SQL = f"""
WITH p AS ({DECODED_PROFILES_SQL}),
f AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY fetched_at, response_id) AS rn
      FROM p WHERE valid)
SELECT symbol, name, industry AS sector, industry, market_cap FROM f WHERE rn = 1
"""

NEW_COMPANIES_SQL = f"""
SELECT * FROM ({COMPANY_ROWS_SQL}) n
WHERE NOT EXISTS (SELECT 1 FROM companies c WHERE c.symbol = n.symbol)
"""

PAYLOAD_QUARANTINE_SQL = """
WITH r AS (
  SELECT DISTINCT response_id, symbol, endpoint, fetched_at,
    CASE WHEN json_valid(body) THEN body END AS doc
  FROM responses WHERE status = 200),
c AS (
  SELECT *, CASE
    WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' THEN 'not_json'
    WHEN endpoint = 'profile' AND NOT json_exists(doc, '$.name') THEN 'no_name'
    WHEN endpoint = 'metric' AND COALESCE(json_type(doc, '$.series'), '') <> 'OBJECT'
      THEN 'no_series'
    WHEN endpoint = 'metric' AND COALESCE(json_type(doc, '$.series.quarterly'), '') <> 'OBJECT'
      THEN 'no_quarterly'
    WHEN endpoint = 'metric'
      AND COALESCE(json_type(doc, '$.series.quarterly.eps'), '') <> 'ARRAY' THEN 'no_eps'
  END AS reason FROM r)
SELECT response_id, symbol, endpoint, fetched_at, reason FROM c WHERE reason IS NOT NULL
"""

METRIC_POINTS_SQL = """
WITH r AS (
  SELECT DISTINCT response_id, symbol, fetched_at, CASE WHEN json_valid(body) THEN body END AS doc
  FROM responses WHERE endpoint = 'metric' AND status = 200),
u AS (SELECT * FROM r WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.series') = 'OBJECT'
        AND json_type(doc, '$.series.quarterly') = 'OBJECT'),
k AS (SELECT response_id, symbol, fetched_at, doc,
        UNNEST(json_keys(doc, '$.series.quarterly')) AS metric FROM u),
l AS (SELECT response_id, symbol, fetched_at, metric,
        json_extract(doc, '$.series.quarterly."' || metric || '"') AS lst FROM k),
e AS (SELECT *, UNNEST(range(CAST(json_array_length(lst) AS BIGINT))) AS pos FROM l
      WHERE json_type(lst) = 'ARRAY'),
p AS (SELECT response_id, symbol, fetched_at, metric, CAST(pos AS INTEGER) AS pos,
        json_extract(lst, '$[' || pos || ']') AS el FROM e)
SELECT response_id, symbol, fetched_at, metric, pos, el ->> '$.period' AS period_text,
  CASE WHEN json_type(el, '$.v') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
       THEN CAST(json_extract(el, '$.v') AS DOUBLE) END AS value
FROM p WHERE json_type(el, '$.period') = 'VARCHAR'
"""

METRIC_NAMES_SQL = """
WITH r AS (
  SELECT DISTINCT response_id, symbol, CASE WHEN json_valid(body) THEN body END AS doc
  FROM responses WHERE endpoint = 'metric' AND status = 200)
SELECT DISTINCT symbol, UNNEST(json_keys(doc, '$.series.quarterly')) AS metric
FROM r WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.series') = 'OBJECT'
  AND json_type(doc, '$.series.quarterly') = 'OBJECT'
"""

PERIOD_DATE_SQL = """CASE WHEN regexp_full_match(period_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
  THEN CAST(try_strptime(period_text, '%Y-%m-%d') AS DATE) END"""

PERIOD_SPINE_SQL = f"""
SELECT DISTINCT response_id, symbol, period_text, {PERIOD_DATE_SQL} AS period
FROM ({METRIC_POINTS_SQL}) WHERE metric = 'eps'
"""

UNPARSEABLE_PERIODS_SQL = f"""
SELECT response_id, symbol, period_text FROM ({PERIOD_SPINE_SQL}) WHERE period IS NULL
"""

DUPLICATE_PERIOD_POINTS_SQL = f"""
WITH p AS ({METRIC_POINTS_SQL}),
g AS (SELECT response_id, symbol, metric, period_text, COUNT(*) AS n_points,
        MIN(pos) AS first_pos FROM p GROUP BY ALL HAVING COUNT(*) > 1)
SELECT g.response_id, g.symbol, g.metric, g.period_text, g.n_points, g.first_pos,
       p.value AS first_value
FROM g JOIN p ON p.response_id = g.response_id AND p.metric = g.metric
  AND p.period_text = g.period_text AND p.pos = g.first_pos
"""

PAYLOAD_FACT_TEXTS_SQL = f"""
WITH p AS ({METRIC_POINTS_SQL}),
spine AS (SELECT DISTINCT response_id, fetched_at, symbol, period_text FROM p
          WHERE metric = 'eps'),
firsts AS (SELECT response_id, metric, period_text, MIN(pos) AS pos FROM p
           WHERE metric IN ('salesPerShare', 'eps', 'netMargin', 'totalDebtToEquity')
           GROUP BY ALL),
fv AS (SELECT f.response_id, f.metric, f.period_text, p.value FROM firsts f
       JOIN p ON p.response_id = f.response_id AND p.metric = f.metric
         AND p.period_text = f.period_text AND p.pos = f.pos)
SELECT s.response_id, s.fetched_at, s.symbol, s.period_text,
  {PERIOD_DATE_SQL.replace('period_text', 's.period_text')} AS period,
  'quarterly' AS period_type,
  MAX(fv.value) FILTER (WHERE fv.metric = 'salesPerShare') AS sales_per_share,
  MAX(fv.value) FILTER (WHERE fv.metric = 'eps') AS eps,
  MAX(fv.value) FILTER (WHERE fv.metric = 'netMargin') AS net_margin,
  MAX(fv.value) FILTER (WHERE fv.metric = 'totalDebtToEquity') AS total_debt_to_equity
FROM spine s LEFT JOIN fv ON fv.response_id = s.response_id AND fv.period_text = s.period_text
GROUP BY s.response_id, s.fetched_at, s.symbol, s.period_text
"""

PAYLOAD_FACTS_SQL = f"""
SELECT response_id, fetched_at, symbol, period, period_type, sales_per_share, eps, net_margin,
       total_debt_to_equity
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY response_id, period ORDER BY period_text) AS rn
      FROM ({PAYLOAD_FACT_TEXTS_SQL}))
WHERE rn = 1
"""

BATCH_FACTS_SQL = f"""
SELECT response_id, symbol, period, period_type, sales_per_share, eps, net_margin,
       total_debt_to_equity
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY symbol, period
                                   ORDER BY fetched_at, response_id, period_text) AS rn
      FROM ({PAYLOAD_FACT_TEXTS_SQL}))
WHERE rn = 1
"""

NEW_FACTS_SQL = f"""
WITH b AS ({BATCH_FACTS_SQL}),
n AS (SELECT * FROM b WHERE NOT EXISTS (
        SELECT 1 FROM financial_metrics f
        WHERE f.symbol = b.symbol AND f.period = b.period AND f.period_type = 'quarterly'))
SELECT COALESCE((SELECT MAX(id) FROM financial_metrics), 0)
         + ROW_NUMBER() OVER (ORDER BY CAST(symbol AS BLOB), period) AS id,
       symbol, period, period_type, sales_per_share, eps, net_margin, total_debt_to_equity
FROM n
"""
