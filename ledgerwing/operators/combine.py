"""Union DataFrames with schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def require_same_schema(expected: StructType, actual: StructType) -> None:
    """Raise ``ValueError`` if the schemas differ in column count, order, names or types."""

    def format_fields(schema: StructType) -> list[str]:
        return [
            f"{field.name.lower()} {field.dataType.simpleString()}" for field in schema
        ]

    if format_fields(expected) != format_fields(actual):
        raise ValueError(
            f"Expected the columns {format_fields(expected)}, got {format_fields(actual)}"
        )


def append(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union all DataFrames, keeping duplicates.

    A plain union matches by position and coerces types silently, so swapped columns or type
    changes would go unnoticed. Here they raise an error before any data is read.
    """
    for other_df in other_dfs:
        require_same_schema(df.schema, other_df.schema)
        df = df.union(other_df)
    return df
