"""Wrap Python functions as UDFs for use in the DataFrame API or SQL.

Values are passed to Python in Arrow batches. Prefer built-in expressions where available, as
they are still much cheaper.
"""

import datetime
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Maps each Spark return type to its expected Python type and Arrow type.
_RESULT_TYPES = {
    "string": (str, pa.string()),
    "boolean": (bool, pa.bool_()),
    "int": (int, pa.int32()),
    "bigint": (int, pa.int64()),
    "double": (float, pa.float64()),
    "date": (datetime.date, pa.date32()),
    "timestamp_ntz": (datetime.datetime, pa.timestamp("us")),
}


def make_udf(func: Callable, return_type: str | None = None) -> Callable[..., Column]:
    """Wrap a deterministic Python function as an Arrow UDF.

    If ``return_type`` is omitted, results are converted to strings. Otherwise, results that have
    the wrong type or are out of range become null instead of being cast. If any argument is null,
    the result is null and the function is not called. For a single non-nested input column, the
    function is called once per distinct value in each batch.
    """
    if return_type is not None and return_type not in _RESULT_TYPES:
        raise ValueError(
            f"Result type must be one of {list(_RESULT_TYPES)}, not {return_type!r}"
        )
    python_type, arrow_type = _RESULT_TYPES[return_type or "string"]
    int_bound = 2 ** (arrow_type.bit_width - 1) if python_type is int else None

    # Both helpers are nested so they are pickled by value and executors don't need this package.
    def evaluate_row(*args):
        result = None if None in args else func(*args)
        if return_type is None and result is not None:
            return str(result)
        if not isinstance(result, python_type):
            return None
        if int_bound and (
            isinstance(result, bool) or not -int_bound <= result < int_bound
        ):
            return None
        return result

    def call_on_batch(*columns: pa.Array) -> pa.Array:
        if len(columns) == 1 and not pa.types.is_nested(columns[0].type):
            encoded = columns[0].dictionary_encode()
            results = [evaluate_row(value) for value in encoded.dictionary.to_pylist()]
            return pa.array(results, arrow_type).take(encoded.indices)
        return pa.array(
            list(map(evaluate_row, *(column.to_pylist() for column in columns))),
            arrow_type,
        )

    return F.arrow_udf(call_on_batch, return_type or "string")


def register_udf(
    spark: SparkSession, name: str, func: Callable, return_type: str | None = None
) -> Callable[..., Column]:
    """Register a Python function as a SQL UDF under ``name``; see :func:`make_udf`."""
    return spark.udf.register(name, make_udf(func, return_type))
