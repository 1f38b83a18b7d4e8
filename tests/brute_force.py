"""Plain-Python statements of the ingestion rules, one response at a time.

They share no code with the library: bodies are decoded with ``json.loads``
and every rule is written as a loop, so a mistake in the Spark expressions
cannot repeat here unnoticed.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd

METRICS = {"salesPerShare": "sales_per_share", "eps": "eps", "netMargin": "net_margin",
           "totalDebtToEquity": "total_debt_to_equity"}
PERIOD = re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}")


def parse_period(text):
    if not isinstance(text, str) or not PERIOD.fullmatch(text):
        return None
    y, m, d = (int(x) for x in text.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def load_json(body):
    if body is None:
        return None
    try:
        return json.loads(body)
    except ValueError:
        return None


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def distinct(responses: pd.DataFrame) -> list[dict]:
    seen, out = set(), []
    for r in responses.to_dict("records"):
        if r["response_id"] not in seen:
            seen.add(r["response_id"])
            out.append(r)
    return out


def profiles(responses):
    out = []
    for r in distinct(responses):
        if r["endpoint"] != "profile" or r["status"] != 200:
            continue
        doc = load_json(r["body"])
        parsed = isinstance(doc, dict)
        doc = doc if parsed else {}
        name, industry, cap = doc.get("name"), doc.get("industry"), doc.get("marketCapitalization")
        out.append({"response_id": r["response_id"], "symbol": r["symbol"],
                    "fetched_at": r["fetched_at"], "parsed": parsed,
                    "valid": parsed and "name" in doc,
                    "name": name if isinstance(name, str) else None,
                    "industry": industry if isinstance(industry, str) else None,
                    "market_cap": float(cap) if is_number(cap) else None})
    return out


def quarterly(r):
    if r["endpoint"] != "metric" or r["status"] != 200:
        return None
    doc = load_json(r["body"])
    if not isinstance(doc, dict) or not isinstance(doc.get("series"), dict):
        return None
    q = doc["series"].get("quarterly")
    return q if isinstance(q, dict) else None


def points(lst):
    """(pos, period_text, value) of each element with a string period."""
    if not isinstance(lst, list):
        return []
    out = []
    for pos, el in enumerate(lst):
        if isinstance(el, dict) and isinstance(el.get("period"), str):
            v = el.get("v")
            out.append((pos, el["period"], float(v) if is_number(v) else None))
    return out


def metric_points(responses):
    out = []
    for r in distinct(responses):
        q = quarterly(r)
        if q is None:
            continue
        for metric, lst in q.items():
            for pos, text, value in points(lst):
                out.append({"response_id": r["response_id"], "symbol": r["symbol"],
                            "fetched_at": r["fetched_at"], "metric": metric, "pos": pos,
                            "period_text": text, "value": value})
    return out


def spine(q):
    texts = []
    for _, text, _ in points(q.get("eps")):
        if text not in texts:
            texts.append(text)
    return texts


def payload_facts(responses):
    out = []
    for r in distinct(responses):
        q = quarterly(r)
        if q is None:
            continue
        dates = set()
        for text in sorted(spine(q)):
            day = parse_period(text)
            if day is None:
                raise ValueError(text)
            if day in dates:
                continue
            dates.add(day)
            row = {"response_id": r["response_id"], "fetched_at": r["fetched_at"],
                   "symbol": r["symbol"], "period": day, "period_type": "quarterly"}
            for metric, col in METRICS.items():
                row[col] = None
                for _, t, v in points(q.get(metric)):
                    if t == text:
                        row[col] = v
                        break
            out.append(row)
    return out


def batch_facts(responses):
    best = {}
    for row in payload_facts(responses):
        key = (row["symbol"], row["period"])
        rank = (row["fetched_at"], row["response_id"])
        if key not in best or rank < (best[key]["fetched_at"], best[key]["response_id"]):
            best[key] = row
    return [{"response_id": b["response_id"], "symbol": b["symbol"], "period": b["period"],
             "period_type": b["period_type"], **{c: b[c] for c in METRICS.values()}}
            for b in best.values()]


def quarantine(responses):
    out = []
    for r in distinct(responses):
        if r["status"] != 200:
            continue
        doc = load_json(r["body"])
        reason = None
        if not isinstance(doc, dict):
            reason = "not_json"
        elif r["endpoint"] == "profile" and "name" not in doc:
            reason = "no_name"
        elif r["endpoint"] == "metric":
            series = doc.get("series")
            if not isinstance(series, dict):
                reason = "no_series"
            elif not isinstance(series.get("quarterly"), dict):
                reason = "no_quarterly"
            elif not isinstance(series["quarterly"].get("eps"), list):
                reason = "no_eps"
        if reason:
            out.append({"response_id": r["response_id"], "symbol": r["symbol"],
                        "endpoint": r["endpoint"], "fetched_at": r["fetched_at"],
                        "reason": reason})
    return out
