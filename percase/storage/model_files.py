"""Persist fitted models as human-readable JSON for auditing and reuse."""

from __future__ import annotations

import json
from dataclasses import asdict
from typing import Any, TypeVar

from pyspark.sql import functions as F

from percase.storage.folders import Location, replace_output

Model = TypeVar("Model")


def save_model(model: Any, target: Location) -> None:
    """Overwrite ``target`` with ``model``, a dataclass of JSON-serializable values."""
    json_df = target.spark.range(1, numPartitions=1).select(
        F.lit(json.dumps(asdict(model)))
    )
    replace_output(json_df.write.format("text"), target)


def load_model(model_class: type[Model], source: Location) -> Model:
    """Load the model that :func:`save_model` wrote to ``source``."""
    return model_class(**json.loads(source.spark.read.text(source.path).head()[0]))
