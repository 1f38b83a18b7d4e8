"""Choosing each symbol's features by how well they forecast, before the test rows are looked at.

The rows of one symbol, one a quarter, are fitted together in Python; symbols are spread by Spark.
"""

from __future__ import annotations

import sys
from itertools import chain, combinations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from quarterlens.operators.features import KEY, LABEL, MODEL_FEATURES, TIME
from quarterlens.operators.modelling import least_squares

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Errors this close, as a share of the largest one, are equal.
TIE = 1e-9
# All sets of features: smaller ones first, then in the order of the features.
CANDIDATES = list(chain.from_iterable(combinations(range(len(MODEL_FEATURES)), n) for n in range(len(MODEL_FEATURES) + 1)))
SCHEMA = ("symbol string, features array<string>, validation_rmse double, rmse_selected double, rmse_naive double, "
          "beats_baseline boolean")


def _error(known: pd.DataFrame, asked: pd.DataFrame, chosen: tuple[int, ...]) -> float:
    """RMSE on next-quarter EPS of the rows ``asked``, by a model of ``known`` with the ``chosen`` features."""
    names = [MODEL_FEATURES[i] for i in chosen]
    slopes, intercept, _ = least_squares(known[names].to_numpy(dtype=float), known[LABEL].to_numpy(dtype=float))
    growth = intercept + asked[names].to_numpy(dtype=float) @ slopes
    eps, actual = asked["current_eps"].to_numpy(dtype=float), asked[LABEL].to_numpy(dtype=float)
    return float(np.sqrt(np.mean((eps * (1 + actual) - eps * (1 + growth)) ** 2)))


def _select(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(TIME)
    train, test = pdf[pdf["split"] == "train"], pdf[pdf["split"] == "test"]
    n_known = len(train) * 4 // 5
    errors = np.array([_error(train[:n_known], train[n_known:], c) for c in CANDIDATES])
    best = int(np.flatnonzero(errors <= errors.min() + TIE * errors.max())[0])
    selected = _error(train, test, CANDIDATES[best])
    eps = test["current_eps"].to_numpy(dtype=float)
    naive = float(np.sqrt(np.mean((eps * (1 + test[LABEL].to_numpy(dtype=float)) - eps) ** 2)))
    return pd.DataFrame({"symbol": [pdf[KEY].iloc[0]], "features": [[MODEL_FEATURES[i] for i in CANDIDATES[best]]],
                         "validation_rmse": [errors[best]], "rmse_selected": [selected], "rmse_naive": [naive],
                         "beats_baseline": [selected < naive]})


def select_features(split: DataFrame) -> DataFrame:
    """Per symbol, the set of features that forecasts best, and its error on the test rows beside the no-change one.

    Each of the 16 sets is fitted on the first four fifths of the training rows and
    judged on the rest; no features means the mean growth. Among equal errors the smallest
    set wins, then the first in the order of the features. Test rows take no part in the choice.
    """
    return split.select(KEY, TIME, "current_eps", LABEL, *MODEL_FEATURES, "split").groupBy(KEY).applyInPandas(_select, SCHEMA)
