"""A caller's own Python function on one column."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StringType


def apply_function(column: Column, function: Callable[[Any], Any], returns: DataType | None = None) -> Column:
    """``function`` of every non-null value, as text or the type ``returns``; a null stays null.

    Values travel in Arrow batches, and the function is called once for each different
    value of a batch, so it must give equal values equal results.
    """
    returns = returns or StringType()

    def run(values: pa.Array) -> pa.Array:
        coded = values.dictionary_encode()
        results = [function(value) for value in coded.dictionary.to_pylist()]
        return pa.array(results, to_arrow_type(returns)).take(coded.indices)

    return F.arrow_udf(run, returns)(column)
