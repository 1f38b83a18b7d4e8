"""Surrogate ids: numbered after the stored maximum in (symbol by UTF-8 bytes, period) order."""

from __future__ import annotations

import datetime as dt

from quarterlens.operators import keys

# Symbols chosen to cross block boundaries: one-character symbols that prefix
# others, shared two-character prefixes, lower case and non-ASCII letters.
SYMBOLS = ["A", "AB", "ABC", "AA", "Z", "ZQ", "ZQVTK", "a", "Ä", "ÄB", "Ω", "B.L", "B", "0A"]


def test_ids_follow_utf8_symbol_order(spark):
    rows = [(s, dt.date(2020, 3, 31) + dt.timedelta(days=91 * q)) for s in SYMBOLS
            for q in range(len(s))]
    new = spark.createDataFrame(rows, "symbol string, period date")
    got = {(r.symbol, r.period): r.id for r in keys.assign_ids(new, 41).collect()}
    ordered = sorted(rows, key=lambda r: (r[0].encode("utf-8"), r[1]))
    want = {row: 42 + i for i, row in enumerate(ordered)}
    assert got == want


def test_ids_start_after_empty_table(spark):
    new = spark.createDataFrame([("A", dt.date(2020, 3, 31))], "symbol string, period date")
    stored = spark.createDataFrame([], "id bigint")
    assert keys.max_id(stored) == 0
    assert [r.id for r in keys.assign_ids(new, keys.max_id(stored)).collect()] == [1]
