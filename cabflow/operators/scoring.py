"""Batch scoring with a caller's model over Arrow batches.

``score_batches`` selects the feature columns first (so the scan reads only them),
then runs the model once per Arrow batch with ``mapInPandas``; the model object is
built once per task through a factory, not per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame


def distance_times_five():
    """The stand-in duration model: ``trip_distance * 5`` (null stays null)."""

    def predict(batch: pd.DataFrame) -> pd.Series:
        return batch["trip_distance"].astype("float64") * 5.0

    return predict


def score_batches(df: DataFrame, model_factory: Callable[[], Callable[[pd.DataFrame], pd.Series]],
                  features: Sequence[str], out: str = "predicted_duration", out_type: str = "double") -> DataFrame:
    """Adds the model's prediction to the feature columns, batch by batch."""
    cols = list(features)
    selected = df.select(*cols)
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in selected.schema.fields)}, `{out}` {out_type}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        predict = model_factory()  # once per task
        for batch in batches:
            batch[out] = predict(batch)
            yield batch

    return selected.mapInPandas(run, schema)
