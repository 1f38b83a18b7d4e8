"""quarterlens: quarterly company fundamentals on Spark.

Landed market-data API responses become stored company and fact tables
(insert-if-absent, safe to rerun); stored facts become gap-aware growth
features via window functions; and one least-squares model of next-quarter
EPS growth per symbol is fitted and scored against a no-change baseline.
Every step is a DataFrame transformation partitioned by ``symbol``.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
