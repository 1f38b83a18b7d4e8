"""Decoding landed API responses: triage, profiles, metric series, points and spines.

Bodies are parsed once into Spark's VARIANT type (``try_parse_json``) and
probed with typed ``try_variant_get`` casts, so "is a JSON object", "has the
key", "is a string" and "is a number" are decided by JSON type, all inside the
JVM. Decoding is row-local (projections and generators); the pivot and the
removal of redelivered copies are aggregates over narrow decoded rows, so raw
bodies never cross a shuffle (unless ``sources.tables.read_responses`` is asked to deal them out first).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlens.functions.columns import json_number, json_string, parse_period
from quarterlens.sources.schemas import METRIC_COLUMNS

OK, RETRY, ERROR = "ok", "retry", "error"
PROFILE, METRIC = "profile", "metric"
SPINE_METRIC = "eps"


# --- Triage and selection --------------------------------------------------------------

def outcome(status: Column | str = "status") -> Column:
    """'ok' for 200, 'retry' for 429 (rate limited), 'error' for anything else."""
    s = F.col(status) if isinstance(status, str) else status
    return F.when(s == 200, OK).when(s == 429, RETRY).otherwise(ERROR)


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Redelivered copies are equal rows that share a response_id; keep one of each."""
    return responses.distinct()


def triage(responses: DataFrame) -> DataFrame:
    """Every distinct response with its outcome; the body plays no part."""
    return (responses.select("response_id", "symbol", "endpoint", "status", "fetched_at",
                             outcome().alias("outcome"))
            .distinct())


def retry_queue(responses: DataFrame) -> DataFrame:
    """Symbol and endpoint pairs whose latest response (ties to larger id) was rate limited.

    One partial-plus-final aggregate per pair: the latest response is the max
    of (fetched_at, response_id, status), and attempts count distinct 429 ids.
    A hot symbol's many responses collapse map-side before the shuffle.
    """
    latest = F.max(F.struct("fetched_at", "response_id", "status"))
    per_pair = responses.groupBy("symbol", "endpoint").agg(
        latest.alias("latest"),
        F.count_distinct(F.when(F.col("status") == 429, F.col("response_id"))).alias("attempts"))
    return (per_pair.where(F.col("latest.status") == 429)
            .select("symbol", "endpoint", F.col("latest.fetched_at").alias("last_fetched_at"),
                    F.col("attempts").cast("bigint")))


def restrict_symbols(responses: DataFrame, universe: DataFrame) -> DataFrame:
    """Responses whose symbol equals (exact text) a symbol of ``universe``; a semi join."""
    return responses.join(universe.select("symbol"), "symbol", "left_semi")


def watchlist_symbols(watchlists: DataFrame, list_name: str) -> DataFrame:
    return watchlists.where(F.col("list_name") == F.lit(list_name)).select("symbol")


# --- JSON documents ----------------------------------------------------------------------

def _object_with(doc: Column, path: str, key: str) -> Column:
    """Struct holding ``key`` of the JSON object at ``path``: NULL if not an object,
    a NULL field if the key is absent, a VARIANT (possibly JSON null) if present."""
    return F.try_variant_get(doc, path, f"struct<`{key}`: variant>")


def is_object(doc: Column, path: str = "$") -> Column:
    return _object_with(doc, path, "_").isNotNull()


def has_key(doc: Column, key: str, path: str = "$") -> Column:
    """True when the JSON object at ``path`` holds ``key``, whatever its value (even null)."""
    return F.coalesce(_object_with(doc, path, key)[key].isNotNull(), F.lit(False))


def quarterly_section(doc: Column) -> Column:
    """``series.quarterly`` as a map of metric name to VARIANT; NULL unless both are objects."""
    return F.try_variant_get(doc, "$.series.quarterly", "map<string,variant>")


def _named_lists(listed: str, metrics: list[str]) -> Column:
    """``quarterly_section`` of the first element of a list, with only the named metrics.

    Each value is read by its own path, as every VARIANT taken out of another is a copy.
    """
    section = "$[0].series.quarterly"
    values = [F.try_variant_get(listed, f"{section}['{m}']", "variant") for m in metrics]
    named = F.map_from_arrays(F.array(*[F.lit(m) for m in metrics]), F.array(*values))
    return F.when(is_object(F.col(listed), section), F.map_filter(named, lambda _, v: v.isNotNull()))


def as_list(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def decode_batch(responses: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Parse every body once and keep only what later steps read.

    One row per landed row: the response keys; for status-200 profiles the
    parsed / valid flags and typed attributes; for status-200 metric
    responses ``quarterly``, the map of metric name to VARIANT list (only the
    named ``metrics`` when given; NULL unless the body is an object with an
    object at series.quarterly); and for every status-200 body the
    quarantine ``reason`` (NULL when it can feed a load).

    A body is read as the first of two elements of a list, and its own hash as
    the second, so that text after the document, which the parser would pass
    over, makes it invalid even if it closes the list. Of a repeated key the
    last value holds where the session sets ``spark.sql.variant.allowDuplicateKeys``.

    The parse runs inside a one-element ``explode_outer``: a generator is an
    operator Catalyst does not push filters through, so a later filter on a
    decoded field (``reason``, ``valid``) stays above the parse instead of
    being rewritten into a second parse below it.
    """
    mark = F.xxhash64("body").cast("string")
    parsed = responses.select("response_id", "symbol", "endpoint", "status", "fetched_at", mark.alias("mark"),
                              F.explode_outer(F.array(F.try_parse_json(
                                  F.concat(F.lit("["), "body", F.lit(","), mark, F.lit("]"))))).alias("listed"))
    whole = F.try_variant_get("listed", "$[1]", "string") == F.col("mark")
    parsed = parsed.withColumn("doc", F.when(whole, F.try_variant_get("listed", "$[0]", "variant")))
    doc = F.col("doc")
    ok = F.col("status") == 200
    is_profile = ok & (F.col("endpoint") == PROFILE)
    is_metric = ok & (F.col("endpoint") == METRIC)
    quarterly = quarterly_section(doc) if metrics is None else F.when(whole, _named_lists("listed", metrics))
    reason = (F.when(~is_object(doc), "not_json")
              .when(is_profile & ~has_key(doc, "name"), "no_name")
              .when(is_metric & ~is_object(doc, "$.series"), "no_series")
              .when(is_metric & ~is_object(doc, "$.series.quarterly"), "no_quarterly")
              .when(is_metric & F.try_variant_get(doc, "$.series.quarterly.eps",
                                                  "array<variant>").isNull(), "no_eps"))
    return parsed.select(
        "response_id", "symbol", "endpoint", "status", "fetched_at",
        F.when(is_profile, is_object(doc)).alias("parsed"),
        F.when(is_profile, has_key(doc, "name")).alias("valid"),
        F.when(is_profile, json_string(doc, "$.name")).alias("name"),
        F.when(is_profile, json_string(doc, "$.industry")).alias("industry"),
        F.when(is_profile, json_number(doc, "$.marketCapitalization")).alias("market_cap"),
        F.when(is_metric, quarterly).alias("quarterly"),
        F.when(ok, reason).alias("reason"),
    )


def profiles_of(decoded: DataFrame) -> DataFrame:
    """The status-200 profile rows of a decoded batch (copies not removed)."""
    return decoded.where((F.col("endpoint") == PROFILE) & (F.col("status") == 200)).select(
        "response_id", "symbol", "fetched_at", "parsed", "valid", "name", "industry",
        "market_cap")


def sections_of(decoded: DataFrame) -> DataFrame:
    """The status-200 metric rows of a decoded batch with their ``quarterly`` map.

    ``quarterly`` is NULL unless the response is usable. Consumers keep
    usable rows by filtering on what they generate from the map, never on the
    map itself: such a filter would be pushed below the decoding projection
    and parse every body a second time. Copies are not removed here.
    """
    return decoded.where((F.col("endpoint") == METRIC) & (F.col("status") == 200)).select(
        "response_id", "fetched_at", "symbol", "quarterly")


def metric_sections(responses: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Status-200 metric responses with ``quarterly`` (see ``sections_of``)."""
    return sections_of(decode_batch(responses, metrics))


# --- Profiles ----------------------------------------------------------------------------

def decode_profiles(responses: DataFrame) -> DataFrame:
    """Every distinct status-200 profile with parsed / valid flags and typed attributes.

    valid means the body is a JSON object holding the key ``name``, whatever
    its value: ``{}`` is not valid and ``{"name": null}`` is.
    """
    return profiles_of(decode_batch(responses)).distinct()


def earliest_profiles(profiles: DataFrame) -> DataFrame:
    """Each symbol's earliest valid profile (ties to the smaller id), keeping when it was fetched.

    The earliest row is the minimum of a struct led by (fetched_at,
    response_id): a partial aggregate, so a symbol fetched thousands of times
    reduces map-side.
    """
    first = F.min(F.struct("fetched_at", "response_id", "name", "industry", "market_cap"))
    rows = profiles.where(F.col("valid")).groupBy("symbol").agg(first.alias("p"))
    return rows.select("symbol", "p.fetched_at", "p.response_id", "p.name", "p.industry",
                       "p.market_cap")


def company_rows(profiles: DataFrame) -> DataFrame:
    """Each symbol's earliest valid profile as a company row.

    ``sector`` and ``industry`` both take the profile's industry value.
    """
    return earliest_profiles(profiles).select(
        "symbol", "name", F.col("industry").alias("sector"), "industry", "market_cap")


# --- Metric series -----------------------------------------------------------------------

def metric_names(usable: DataFrame) -> DataFrame:
    """Distinct (symbol, metric name) over usable metric responses, empty lists included."""
    names = usable.select("symbol", F.explode_outer(F.map_keys("quarterly")).alias("metric"))
    return names.where(F.col("metric").isNotNull()).distinct()


RESPONSE_KEYS = ["response_id", "fetched_at", "symbol"]
POINT = "struct<period: variant, v: variant>"


def list_points(sections: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """One row per element of the quarterly lists (all, or just ``metrics``) of each response.

    Columns: response_id, fetched_at, symbol, metric, pos (0-based list
    position), period_text (the element's period when it is a JSON string),
    value (v when it is a JSON number). Elements without a string period are
    dropped after numbering, so positions still count them. Each list is
    exploded once into rows; only the response keys travel with the elements,
    and every field is read by code-generated projections, not lambdas.
    Copies of a response give copies of its rows.
    """
    q = F.col("quarterly")
    if metrics is not None:
        wanted = F.array(*[F.lit(m) for m in metrics])
        q = F.map_filter(q, lambda k, _: F.array_contains(wanted, k))
    per_list = sections.select(*RESPONSE_KEYS, F.explode_outer(q).alias("metric", "lst"))
    elements = per_list.select(*RESPONSE_KEYS, "metric",
                               F.posexplode_outer(as_list(F.col("lst"))).alias("pos", "el"))
    typed = elements.select(*RESPONSE_KEYS, "metric", "pos",
                            F.try_variant_get("el", "$", POINT).alias("pt"))
    fields = F.struct(json_string(F.col("pt.period"), "$").alias("period_text"),
                      json_number(F.col("pt.v"), "$").alias("value"))
    # Generated, so that the filter stays above and no element is read again for it.
    out = typed.select(*RESPONSE_KEYS, "metric", F.col("pos").cast("int").alias("pos"), F.inline(F.array(fields)))
    return out.where(F.col("period_text").isNotNull())


def metric_points(usable: DataFrame) -> DataFrame:
    """One row per listed point of every quarterly metric list of each distinct response."""
    pts = list_points(usable)
    return pts.select("response_id", "symbol", "fetched_at", "metric", "pos", "period_text",
                      "value").distinct()


def duplicate_period_points(pts: DataFrame) -> DataFrame:
    """Period texts listed more than once in one metric list; a load keeps only the first."""
    g = pts.groupBy("response_id", "symbol", "metric", "period_text").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.min("pos").alias("first_pos"),
        F.min_by("value", "pos").alias("first_value"))
    return (g.where(F.col("n_points") > 1)
            .select("response_id", "symbol", "metric", "period_text",
                    F.col("n_points").cast("bigint"), F.col("first_pos").cast("int"),
                    "first_value"))


def _distinct_metric_responses(responses: DataFrame) -> DataFrame:
    """The distinct status-200 metric responses; only rows whose id repeats are compared, and cross a shuffle."""
    rows = responses.where((F.col("endpoint") == METRIC) & (F.col("status") == 200))
    ids = rows.groupBy(F.col("response_id").alias("_id")).agg(F.count(F.lit(1)).alias("_n"))
    repeated = F.broadcast(ids.where("_n > 1").select("_id"))
    same = F.col("response_id").eqNullSafe(F.col("_id"))
    return (rows.join(repeated, same, "left_anti")
            .unionByName(distinct_responses(rows.join(repeated, same, "left_semi"))))


def response_points(responses: DataFrame) -> DataFrame:
    """``metric_points`` of landed responses; copies go before they are flattened, so no point is shuffled."""
    return list_points(metric_sections(_distinct_metric_responses(responses))).select(
        "response_id", "symbol", "fetched_at", "metric", "pos", "period_text", "value")


def response_duplicates(responses: DataFrame) -> DataFrame:
    """``duplicate_period_points`` of landed responses; only lists that repeat a period are flattened."""
    def periods(lst):
        return F.transform(as_list(lst), lambda el: F.try_variant_get(el, "$.period", "string"))

    sections = metric_sections(_distinct_metric_responses(responses))
    return duplicate_period_points(list_points(sections.withColumn("quarterly", F.map_filter(
        "quarterly", lambda _, lst: F.size(F.array_distinct(periods(lst))) < F.size(as_list(lst))))))


def period_spine(usable: DataFrame) -> DataFrame:
    """One row per usable response and distinct eps period text, with the text read as a date.

    Only the eps list defines periods; an eps point with a null value counts.
    """
    texts = list_points(usable, [SPINE_METRIC]).select("response_id", "symbol", "period_text")
    return texts.distinct().select("response_id", "symbol", "period_text",
                                   parse_period("period_text").alias("period"))


def unparseable_periods(spine: DataFrame) -> DataFrame:
    """Eps period texts that are not real dates; any one of them stops a fact load."""
    return spine.where(F.col("period").isNull()).select("response_id", "symbol", "period_text")


def strict_period(text: Column | str) -> Column:
    """The text read as a date; a text that is not a real date fails the job."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(parse_period(text),
                      F.raise_error(F.concat(F.lit("eps period is not a date: "), text)))


def _first_listed(metric: str) -> Column:
    """Value of the first listed point of ``metric`` (smallest position); a null still wins."""
    hit = F.col("metric") == metric
    return F.min_by(F.when(hit, F.col("value")), F.when(hit, F.col("pos")))


def payload_fact_rows(usable: DataFrame) -> DataFrame:
    """Pivot each usable metric response into rows, one per eps period text.

    The four fact metrics are flattened to points and pivoted by one
    aggregate keyed by (response, period text): a text is a row only if the
    eps list has it, and each metric's value is that of its first point with
    the same text (``min_by`` on list position keeps a null first match).
    Keys are nearly unique, so a heavily refreshed symbol spreads over all
    tasks. Every spine text is read as a date, and one that is not a date
    fails the job. Two texts of one date both remain here; ``payload_facts``
    and ``keys.batch_facts`` keep the first in text order.
    """
    pts = list_points(usable, list(METRIC_COLUMNS))
    per_text = pts.groupBy(*RESPONSE_KEYS, "period_text").agg(
        F.max(F.col("metric") == SPINE_METRIC).alias("on_spine"),
        *[_first_listed(name).alias(col) for name, col in METRIC_COLUMNS.items()])
    # The date check is guarded by on_spine inside the expression itself:
    # Catalyst may push predicates on ``period`` (such as a join's inferred
    # NOT NULL) below the on_spine filter, and a text of another metric must
    # never fail the job.
    period = F.when(F.col("on_spine"), strict_period("period_text"))
    rows = per_text.select(*RESPONSE_KEYS, "period_text", period.alias("period"),
                           F.lit("quarterly").alias("period_type"), *METRIC_COLUMNS.values(),
                           "on_spine")
    return rows.where("on_spine").drop("on_spine")


def payload_facts(usable: DataFrame) -> DataFrame:
    """One fact row per response and period.

    Of two period texts naming one date, the first in text order wins.
    """
    first = F.min(F.struct("period_text", "fetched_at", "symbol", "period_type",
                           *METRIC_COLUMNS.values()))
    rows = payload_fact_rows(usable).groupBy("response_id", "period").agg(first.alias("r"))
    return rows.select("response_id", F.col("r.fetched_at").alias("fetched_at"),
                       F.col("r.symbol").alias("symbol"), "period",
                       F.col("r.period_type").alias("period_type"),
                       *[F.col(f"r.{c}").alias(c) for c in METRIC_COLUMNS.values()])


# --- Quarantine --------------------------------------------------------------------------

def quarantine_of(decoded: DataFrame) -> DataFrame:
    """Decoded rows with a quarantine reason, one per distinct response."""
    return (decoded.where(F.col("reason").isNotNull())
            .select("response_id", "symbol", "endpoint", "fetched_at", "reason").distinct())


def quarantine(responses: DataFrame) -> DataFrame:
    """Status-200 responses that cannot feed a load, with the first reason that applies."""
    return quarantine_of(decode_batch(responses))
