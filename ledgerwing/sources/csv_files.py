"""Parse CSV files with a header and one record per line into typed DataFrames.

Fields are matched by position. A field may be enclosed in double quotes, with embedded quotes
escaped by doubling; backslashes are literal. Lines are split into strings before type conversion,
so an empty, missing or malformed field becomes null without affecting the other fields.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwing.functions.names import named, quote
from ledgerwing.functions.parsing import parse_field
from ledgerwing.operators.columns import compute_once
from ledgerwing.sources.text_files import FolderFiles, TextFiles

_QUOTED_FIELD = r'(?<![^,])"(?:[^"]++|"")*+(?:"|\z)'
_QUOTED_PARTS = r'(?s)\A"((?:[^"]++|"")*+)"?(.*)'


def split_fields(lines_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Split ``line_text`` and append one string column per name, ignoring extra fields.

    Most lines contain no quotes and use a plain comma split, which is cheaper than regex matching.
    """
    line = F.col("line_text")
    tokens = F.when(line.contains('"'), _split_quoted_line(line)).otherwise(
        F.split(line, ",")
    )
    fields = (
        f"nullif(get(_pieces, {i}), '') AS {quote(name)}"
        for i, name in enumerate(names)
    )
    return compute_once(lines_df, "_pieces", tokens).selectExpr(
        *map(quote, lines_df.columns), *fields
    )


def _split_quoted_line(line: Column) -> Column:
    """Split a line that contains quotes into an array of unquoted fields.

    An unterminated quote extends to the end of the line. Text after a closing quote is preserved.
    """
    pattern = f",((?:{_QUOTED_FIELD})?+[^,]*+)"

    def unquote(token: Column) -> Column:
        content, suffix = (
            F.regexp_extract(token, _QUOTED_PARTS, group) for group in (1, 2)
        )
        unescaped = F.concat(F.replace(content, F.lit('""'), F.lit('"')), suffix)
        return F.when(token.startswith('"'), unescaped).otherwise(token)

    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(pattern)), unquote
    )


def field_count(line: Column) -> Column:
    """Count the fields in a line as the number of commas outside quoted fields plus one."""
    stripped = F.when(
        line.contains('"'), F.regexp_replace(line, _QUOTED_FIELD, "")
    ).otherwise(line)
    return (
        F.octet_length(stripped) - F.octet_length(F.replace(stripped, F.lit(","))) + 1
    )


def typed_columns(schema: StructType) -> list[Column]:
    """Return expressions that parse the :func:`split_fields` columns into the schema's types."""
    return [
        parse_field(named(field.name), field).alias(field.name, metadata=field.metadata)
        for field in schema
    ]


def parse_csv(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line into ``file_name`` and the schema's columns, in batch or streaming mode."""
    return split_fields(lines_df, schema.names).select(
        "file_name", *typed_columns(schema)
    )


def read_csv(files: TextFiles, schema: StructType) -> DataFrame:
    """Read CSV files into typed rows with a ``file_name`` column, skipping headers."""
    return parse_csv(files.lines(skip_header=True), schema)


def stream_csv(
    files: FolderFiles,
    schema: StructType,
    files_per_batch: int = 1,
    header: str | None = None,
) -> DataFrame:
    """Stream the same rows as :func:`read_csv`, up to ``files_per_batch`` files per micro-batch.

    If all files share a known ``header``, passing it avoids the Python step that detects first
    lines. Any line equal to the header is then dropped, even in the middle of a file.
    """
    lines = files.stream_lines(
        skip_header=header is None, files_per_batch=files_per_batch
    )
    return parse_csv(
        lines if header is None else lines.filter(F.col("line_text") != header), schema
    )


def record_schema(df: DataFrame) -> StructType:
    """Return the DataFrame's schema without ``file_name``, for reuse by another reader."""
    return df.drop("file_name").schema
