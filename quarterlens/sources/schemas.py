"""Declared schemas of every stored and landed table.

Nothing is inferred: each reader passes one of these, so a file that drifts
fails loudly instead of silently changing a column type.
"""

from pyspark.sql import types as T

RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

COMPANIES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("market_cap", T.DoubleType()),
])

FINANCIAL_METRICS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("period", T.DateType()),
    T.StructField("period_type", T.StringType()),
    T.StructField("sales_per_share", T.DoubleType()),
    T.StructField("eps", T.DoubleType()),
    T.StructField("net_margin", T.DoubleType()),
    T.StructField("total_debt_to_equity", T.DoubleType()),
])

WATCHLISTS = T.StructType([
    T.StructField("list_name", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

FEATURES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("period", T.DateType()),
    T.StructField("current_eps", T.DoubleType()),
    T.StructField("target_eps_growth", T.DoubleType()),
    T.StructField("sales_growth_yoy", T.DoubleType()),
    T.StructField("eps_momentum_qoq", T.DoubleType()),
    T.StructField("net_margin", T.DoubleType()),
    T.StructField("total_debt_to_equity", T.DoubleType()),
])

# The two tables a load owns, in declared column order.
STORED_TABLES = {"companies": COMPANIES, "financial_metrics": FINANCIAL_METRICS}

TABLES = {
    "responses": RESPONSES,
    "companies": COMPANIES,
    "financial_metrics": FINANCIAL_METRICS,
    "watchlists": WATCHLISTS,
}

# Metric names in a quarterly series and the fact columns they feed.
METRIC_COLUMNS = {
    "salesPerShare": "sales_per_share",
    "eps": "eps",
    "netMargin": "net_margin",
    "totalDebtToEquity": "total_debt_to_equity",
}

MEASURES = ["sales_per_share", "eps", "net_margin", "total_debt_to_equity"]
FACT_KEY = ["symbol", "period", "period_type"]
QUARTERLY = "quarterly"
