"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwing.functions.names import alias_columns, named

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression inside a higher-order function for every element, and may
    inline a column's definition there. Binding the value to a lambda variable prevents both.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def in_fold(fold: int, n_folds: int = 5) -> Column:
    """Check if the CRC-32 of ``doc_id`` as a string maps to ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def carried(names: Sequence[str]) -> Column:
    """Pack passthrough columns into a struct to avoid name collisions with an operator's columns."""
    return F.struct(*map(named, names)).alias("carried")


def select_with_passthrough(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Select the passthrough columns followed by ``results``, which replace same-named columns."""
    names = df.schema["carried"].dataType.names
    passthrough = {
        name: F.col("carried")[name] for name in names if name.lower() not in results
    }
    return df.select(*alias_columns(passthrough), *alias_columns(results))
