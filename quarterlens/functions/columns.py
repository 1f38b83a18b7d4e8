"""Column expressions used by several operators.

All are built-in Spark SQL expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A period text is a four-digit year, a one- or two-digit month and a one- or
# two-digit day joined by '-', and nothing else.
PERIOD_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_period(text: Column | str) -> Column:
    """Year-month-day text to a date; NULL unless the whole text is a real date."""
    text = _c(text)
    return F.when(text.rlike(PERIOD_TEXT_PATTERN),
                  F.try_to_date(text, "yyyy-M-d"))


def growth(new: Column | str, old: Column | str) -> Column:
    """(new - old) / old; NULL when either is NULL or old is zero. The sign of old is kept."""
    new, old = _c(new), _c(old)
    return F.try_divide(new - old, old)


def within_days(later: Column | str, earlier: Column | str, lo: int, hi: int) -> Column:
    """True when ``earlier`` is lo..hi days (inclusive) before ``later``; NULL if either is NULL."""
    gap = F.datediff(_c(later), _c(earlier))
    return gap.between(lo, hi)


def all_present(cols: list[str]) -> Column:
    """True when every named column is non-NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def json_type(v: Column, path: str) -> Column:
    """Type name of the JSON value at ``path`` in a VARIANT (e.g. STRING, BIGINT, OBJECT<...>)."""
    return F.schema_of_variant(v if path == "$" else F.try_variant_get(v, path, "variant"))


def json_string(v: Column, path: str) -> Column:
    """The JSON string at ``path``, copied exactly; NULL when absent or of another type."""
    return F.when(json_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def _is_number_type(type_name: Column) -> Column:
    return (type_name.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
            | type_name.startswith("DECIMAL"))


def json_number(v: Column, path: str) -> Column:
    """The JSON number at ``path`` as a double; NULL when absent, null, text or any other type.

    The number is read through its exact decimal text so the double is the
    correctly rounded value of what the payload wrote.
    """
    return F.when(_is_number_type(json_type(v, path)),
                  F.try_variant_get(v, path, "string").cast("double"))
