"""Queries over the stored company and fact tables: schemas and the one-to-many link."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterlens.operators import links
from quarterlens.operators.features import feature_table
from quarterlens.plans.features import FEATURES_SQL
from quarterlens.sources.tables import describe_tables, new_folder, open_tables, read_table


def open_tables_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open (creating when absent) both stored tables and list their columns as the files hold them."""
    open_tables(spark, tables_dir)
    return describe_tables(spark, tables_dir)


def sector_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical growth, momentum, margin and debt of each sector's companies per calendar quarter."""
    features = feature_table(read_table(spark, tables_dir, "financial_metrics"))
    return links.sector_trends(features, read_table(spark, tables_dir, "companies"), new_folder(spark, "sectors"))


def facts_with_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored fact row with its company's attributes, NULL where the company is missing."""
    return links.with_company(read_table(spark, tables_dir, "financial_metrics"),
                              read_table(spark, tables_dir, "companies"))


def company_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company with its full fact history as one ordered list."""
    return links.company_history(read_table(spark, tables_dir, "companies"),
                                 read_table(spark, tables_dir, "financial_metrics"))


def facts_without_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact symbols with no company row."""
    return links.orphan_facts(read_table(spark, tables_dir, "financial_metrics"),
                              read_table(spark, tables_dir, "companies"))


FACTS_WITH_COMPANY_SQL = """
SELECT f.id, f.symbol, f.period, f.period_type, f.sales_per_share, f.eps, f.net_margin,
       f.total_debt_to_equity, c.name, c.sector, c.industry, c.market_cap
FROM financial_metrics f LEFT JOIN companies c ON f.symbol = c.symbol
"""

FACTS_WITHOUT_COMPANY_SQL = """
SELECT symbol, COUNT(*) AS n_rows, MIN(period) AS first_period, MAX(period) AS last_period
FROM financial_metrics f
WHERE NOT EXISTS (SELECT 1 FROM companies c WHERE c.symbol = f.symbol)
GROUP BY symbol
"""

SECTOR_TRENDS_SQL = f"""
SELECT LOWER(TRIM(COALESCE(c.sector, ''), E' \\t\\n\\r')) AS sector, CAST(DATE_TRUNC('quarter', f.period) AS DATE) AS quarter_start,
  COUNT(*) AS n_facts, COUNT(DISTINCT f.symbol) AS n_symbols,
  MEDIAN(f.sales_growth_yoy) AS median_sales_growth_yoy, MEDIAN(f.eps_momentum_qoq) AS median_eps_momentum_qoq,
  MEDIAN(f.net_margin) AS median_net_margin, MEDIAN(f.total_debt_to_equity) AS median_total_debt_to_equity
FROM ({FEATURES_SQL}) f LEFT JOIN companies c ON f.symbol = c.symbol
GROUP BY ALL
"""
