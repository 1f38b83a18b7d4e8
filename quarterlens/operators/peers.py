"""One linear model for each sector, fitted on the rows of all its symbols, however many there are.

Each task reduces its own rows of a sector to the triangular factor of their QR
decomposition, five rows at most. The factors of all tasks, one below the other, have the
singular values and the least-squares solution of all rows, so the rank is
decided as exactly as on the rows themselves and no task holds a sector.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlens.operators.features import KEY, LABEL, MODEL_FEATURES, complete_rows
from quarterlens.operators.modelling import COEF_COLUMNS, MIN_ROWS, RCOND, clean_counts, forecast_latest

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SECTOR = "sector"
VALUES = [*MODEL_FEATURES, LABEL]
FACTOR_SCHEMA = "sector string, " + ", ".join(f"{c} double" for c in VALUES)


def sector_name(sector: Column) -> Column:
    """A sector without case and surrounding white space; NULL and blank ones are ``""``."""
    return F.lower(F.regexp_replace(F.coalesce(sector, F.lit("")), r"(?U)^\s+|\s+$", ""))


def _factors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: dict[str, np.ndarray] = {}
    for batch in batches:
        for sector, rows in batch.groupby(SECTOR):
            rows = rows[VALUES].to_numpy(dtype=float)
            held[sector] = np.linalg.qr(np.vstack([held[sector], rows]) if sector in held else rows, mode="r")
    for sector, factor in held.items():
        yield pd.DataFrame(factor, columns=VALUES).assign(sector=sector)[[SECTOR, *VALUES]]


def _slopes(pdf: pd.DataFrame) -> pd.DataFrame:
    factor = pdf[VALUES].to_numpy(dtype=float)
    slopes = np.linalg.lstsq(factor[:, :-1], factor[:, -1], rcond=RCOND)[0]
    return pd.DataFrame([[pdf[SECTOR].iloc[0], *slopes]], columns=[SECTOR, *COEF_COLUMNS])


def fit_sectors(rows: DataFrame) -> DataFrame:
    """(sector, n_train, intercept, slopes) by minimum-norm least squares over all complete ``rows`` of a sector."""
    means = rows.groupBy(SECTOR).agg(
        F.count(F.lit(1)).alias("n_train"), *[F.avg(c).alias(f"mean_{c}") for c in VALUES],
        *[(F.min(c) == F.max(c)).alias(f"same_{c}") for c in VALUES])
    # The mean of equal numbers can be rounded, and the rest would look like a signal.
    centred = rows.join(means, SECTOR).select(SECTOR, *[
        F.when(F.col(f"same_{c}"), 0.0).otherwise(F.col(c) - F.col(f"mean_{c}")).alias(c) for c in VALUES])
    slopes = centred.mapInPandas(_factors, FACTOR_SCHEMA).groupBy(SECTOR).applyInPandas(
        _slopes, "sector string, " + ", ".join(f"{c} double" for c in COEF_COLUMNS))
    intercept = F.col(f"mean_{LABEL}")
    for slope, feature in zip(COEF_COLUMNS, MODEL_FEATURES):
        intercept = intercept - F.col(slope) * F.col(f"mean_{feature}")
    return means.join(slopes, SECTOR).select(SECTOR, "n_train", intercept.alias("intercept"), *COEF_COLUMNS)


def forecast_by_sector(features: DataFrame, companies: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """The next quarter of each symbol with fewer than ``min_rows`` complete rows, by its sector's model.

    Symbols without a company or a sector share the sector ``""``. The
    forecast is NULL where the latest quarter lacks a feature or no symbol of the sector has a complete row.
    """
    sectors = companies.select(KEY, sector_name(F.col(SECTOR)).alias(SECTOR))

    def with_sector(rows: DataFrame) -> DataFrame:
        return rows.join(sectors, KEY, "left").withColumn(SECTOR, F.coalesce(SECTOR, F.lit("")))

    fits = fit_sectors(with_sector(complete_rows(features)))
    short = with_sector(clean_counts(features, min_rows).where(~F.col("modelled")).select(KEY))
    forecasts = forecast_latest(features, short.join(fits, SECTOR, "left"))
    return forecasts.join(short.join(fits.select(SECTOR, "n_train"), SECTOR, "left"), KEY).select(
        KEY, SECTOR, F.coalesce("n_train", F.lit(0)).alias("n_train"), "period", "current_eps", "pred_growth", "pred_eps")
