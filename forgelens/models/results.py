"""Common result type returned by all models."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelResult:
    """A model's scored rows and quality metrics."""

    rows: DataFrame
    quality: Mapping[str, Any]


def log_and_build_result(
    model_name: str, df: DataFrame, quality: Mapping[str, Any]
) -> ModelResult:
    """Log a model's quality metrics and return them with its scored rows."""
    log.info("quality of %s: %s", model_name, quality)
    return ModelResult(df, quality)
