"""Feature queries over stored facts: imputation, growth windows, views and selections.

Each query is a function of ``(spark, tables_dir)`` that reads the stored
``financial_metrics`` table under ``tables_dir`` and returns a DataFrame.
The ``*_SQL`` constants state the same results in plain SQL over tables
registered under their own names; the tests run them in DuckDB as an
independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterlens.operators import features as fx
from quarterlens.sources.tables import read_table


def facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "financial_metrics")


def features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.feature_table(facts(spark, tables_dir))


def preprocessed_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly facts with missing margin and debt ratio filled by the trailing five-row mean."""
    return fx.preprocess(facts(spark, tables_dir))


def eps_growth_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The label: growth from this quarter's EPS to the next reported quarter's."""
    return fx.eps_target(facts(spark, tables_dir))


def sales_growth_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales-per-share growth against four rows back, when that row is 350-380 days older."""
    return fx.sales_yoy(facts(spark, tables_dir))


def eps_momentum_qoq(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EPS growth against the previous row, when that row is 80-100 days older."""
    return fx.eps_qoq(facts(spark, tables_dir))


def feature_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The modelling feature table; also publishes both views for SQL users."""
    return fx.register_views(facts(spark, tables_dir))


def model_ready(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with target, yearly growth and momentum present; all symbols, oldest first."""
    return fx.model_ready(features(spark, tables_dir))


def feature_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five newest feature rows with a yearly sales growth value."""
    return fx.latest_features(features(spark, tables_dir), k=5)


def symbol_history(spark: SparkSession, tables_dir: str, symbol: str = "ZQVTK") -> DataFrame:
    """One symbol's feature rows, oldest first, as the modelling step reads them."""
    return fx.symbol_history(features(spark, tables_dir), symbol)


# The modelling step's read of one symbol, for SQL users of the published view.
SYMBOL_HISTORY_VIEW_SQL = """
SELECT period, current_eps, target_eps_growth, sales_growth_yoy, eps_momentum_qoq, net_margin,
       total_debt_to_equity
FROM v_model_features
WHERE symbol = :symbol
ORDER BY period
"""


def symbol_history_from_view(spark: SparkSession, symbol: str) -> DataFrame:
    """One symbol's analysis columns read through the published ``v_model_features`` view.

    The symbol is a named SQL parameter, never spliced into the text; Catalyst
    pushes it through the view's windows into the scan like the DataFrame form.
    """
    return spark.sql(SYMBOL_HISTORY_VIEW_SQL, args={"symbol": symbol})


def complete_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete feature rows with the label and the four model features named."""
    return fx.design_matrix(features(spark, tables_dir))


def clean_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last five complete feature rows of every symbol."""
    return fx.tail_per_symbol(fx.complete_rows(features(spark, tables_dir)), k=5)


def target_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth target of every complete row with a timestamp axis (the stationarity chart's data)."""
    return fx.target_series(fx.complete_rows(features(spark, tables_dir)))


# --- The same results in SQL (DuckDB dialect) -------------------------------------------

PREPROCESSED_SQL = """
SELECT symbol, period,
  COALESCE(net_margin, AVG(net_margin) OVER w) AS net_margin,
  COALESCE(total_debt_to_equity, AVG(total_debt_to_equity) OVER w) AS total_debt_to_equity,
  sales_per_share, eps
FROM financial_metrics
WHERE period_type = 'quarterly'
WINDOW w AS (PARTITION BY symbol ORDER BY period ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

FEATURES_SQL = f"""
WITH p AS ({PREPROCESSED_SQL}),
l AS (
  SELECT *,
    LEAD(eps) OVER w AS next_eps,
    LAG(eps) OVER w AS prev_eps, LAG(period) OVER w AS prev_period,
    LAG(sales_per_share, 4) OVER w AS sales_4, LAG(period, 4) OVER w AS period_4
  FROM p WINDOW w AS (PARTITION BY symbol ORDER BY period))
SELECT symbol, period, eps AS current_eps,
  (next_eps - eps) / NULLIF(eps, 0) AS target_eps_growth,
  CASE WHEN period - period_4 BETWEEN 350 AND 380
       THEN (sales_per_share - sales_4) / NULLIF(sales_4, 0) END AS sales_growth_yoy,
  CASE WHEN period - prev_period BETWEEN 80 AND 100
       THEN (eps - prev_eps) / NULLIF(prev_eps, 0) END AS eps_momentum_qoq,
  net_margin, total_debt_to_equity
FROM l
"""

EPS_TARGET_SQL = f"SELECT symbol, period, current_eps, target_eps_growth FROM ({FEATURES_SQL})"
SALES_YOY_SQL = f"SELECT symbol, period, sales_growth_yoy FROM ({FEATURES_SQL})"
EPS_QOQ_SQL = f"SELECT symbol, period, eps_momentum_qoq FROM ({FEATURES_SQL})"

MODEL_READY_SQL = f"""
SELECT * FROM ({FEATURES_SQL})
WHERE target_eps_growth IS NOT NULL AND sales_growth_yoy IS NOT NULL
  AND eps_momentum_qoq IS NOT NULL
ORDER BY period, symbol
"""

FEATURE_PREVIEW_SQL = f"""
SELECT symbol, period, target_eps_growth, sales_growth_yoy, eps_momentum_qoq
FROM ({FEATURES_SQL}) WHERE sales_growth_yoy IS NOT NULL
ORDER BY period DESC, symbol LIMIT 5
"""

SYMBOL_HISTORY_SQL = f"""
SELECT period, current_eps, target_eps_growth, sales_growth_yoy, eps_momentum_qoq,
       net_margin, total_debt_to_equity
FROM ({FEATURES_SQL}) WHERE symbol = 'ZQVTK' ORDER BY period
"""

COMPLETE_ROWS_SQL = f"""
SELECT * FROM ({FEATURES_SQL})
WHERE current_eps IS NOT NULL AND target_eps_growth IS NOT NULL
  AND sales_growth_yoy IS NOT NULL AND eps_momentum_qoq IS NOT NULL
  AND net_margin IS NOT NULL AND total_debt_to_equity IS NOT NULL
"""

COMPLETE_CASES_SQL = f"""
SELECT symbol, period, current_eps, target_eps_growth AS label, sales_growth_yoy,
       eps_momentum_qoq, net_margin, total_debt_to_equity
FROM ({COMPLETE_ROWS_SQL})
"""

CLEAN_TAIL_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY period DESC) AS INTEGER) AS rank
  FROM ({COMPLETE_ROWS_SQL})) WHERE rank <= 5
"""

TARGET_SERIES_SQL = f"""
SELECT symbol, period, CAST(period AS TIMESTAMP) AS period_start, target_eps_growth
FROM ({COMPLETE_ROWS_SQL})
"""
