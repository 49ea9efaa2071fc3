"""Choosing the grading models of a run."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_models(models: DataFrame, choice: str | None = None) -> DataFrame:
    """The default models (``is_default``), or the one named ``choice``.

    The name is matched exactly; an unknown name raises ValueError.
    Output: ``model_name, deployment, temperature``.
    """
    cols = ("model_name", "deployment", "temperature")
    if choice is None:
        return models.where(F.col("is_default")).select(*cols)
    chosen = models.where(F.col("model_name") == F.lit(choice)).select(*cols)
    if chosen.limit(1).count() == 0:
        raise ValueError(f"unknown model: {choice!r}")
    return chosen


def model_names(models: DataFrame | Iterable[str]) -> list[str]:
    """Distinct model names, a run's parameter: a list's in its order, a models table's sorted."""
    if isinstance(models, DataFrame):
        models = [r.model_name for r in models.select("model_name").distinct().orderBy("model_name").collect()]
    return list(dict.fromkeys(models))


def required_models(models: DataFrame | Iterable[str]) -> list[str]:
    """The model names of a run that calls them; it needs at least one."""
    names = model_names(models)
    if not names:
        raise ValueError("no models given: a review needs at least one model")
    return names
