"""Validate raw lines against a declared schema and quarantine invalid ones with a reason."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ledgerwing.functions.names import named
from ledgerwing.functions.parsing import is_malformed
from ledgerwing.operators.columns import compute_once
from ledgerwing.operators.json_text import member_text, parse_objects
from ledgerwing.sources.csv_files import field_count, split_fields, typed_columns
from ledgerwing.sources.json_files import record_columns
from ledgerwing.sources.text_files import TextFiles

ACCEPTED = "accepted"


@dataclass(frozen=True)
class CheckedLines:
    """Per-line validation results: ``file_name``, ``line_text``, ``reason`` and the typed values.

    The reason is null for a valid line, so each line is either accepted or rejected.
    """

    lines: DataFrame

    def accepted(self) -> DataFrame:
        """Return the valid lines as typed rows with their ``file_name``."""
        return self.lines.filter("reason IS NULL").drop("line_text", "reason")

    def rejected(self) -> DataFrame:
        """Return the ``file_name``, raw ``line_text`` and ``reason`` of each invalid line."""
        return self.lines.filter("reason IS NOT NULL").select(
            "file_name", "line_text", "reason"
        )

    def outcome_counts(self) -> DataFrame:
        """Return ``line_count`` per file and ``outcome`` ('accepted' or the rejection reason)."""
        outcome = F.coalesce("reason", F.lit(ACCEPTED)).alias("outcome")
        return self.lines.groupBy("file_name", outcome).agg(
            F.count("*").alias("line_count")
        )

    def store(self, path: str) -> "CheckedLines":
        """Write accepted and quarantined rows to a new directory and return the stored result.

        The ``outcome=accepted`` partition holds typed rows; each other partition holds the raw
        lines for one reason. A single write parses the feed once and keeps them consistent.
        """
        is_valid = F.col("reason").isNull()
        value_schema = self.accepted().drop("file_name").schema
        output_df = self.lines.select(
            "file_name",
            F.when(~is_valid, F.col("line_text")).alias("line_text"),
            *(
                F.when(is_valid, named(f.name)).alias(f.name, metadata=f.metadata)
                for f in value_schema
            ),
            F.coalesce("reason", F.lit(ACCEPTED)).alias("outcome"),
        )
        output_df.write.partitionBy("outcome").parquet(path)
        stored_df = self.lines.sparkSession.read.schema(output_df.schema).parquet(path)
        reason = F.nullif("outcome", F.lit(ACCEPTED))
        return CheckedLines(stored_df.withColumn("reason", reason).drop("outcome"))


def validate_csv(
    files: TextFiles, schema: StructType, reasons: Mapping[str, str] | None = None
) -> CheckedLines:
    """Validate the field count of every data line, then its fields from left to right.

    Empty fields are valid. The rejection reason is 'field_count', or the entry in ``reasons``
    for the first malformed column, which defaults to ``bad_<column>``.
    """
    reasons = reasons or {}
    fields_df = split_fields(files.lines(skip_header=True), schema.names)
    parsed_df = compute_once(fields_df, "_record", F.struct(*typed_columns(schema)))
    reason = F.when(field_count(F.col("line_text")) != len(schema), "field_count")
    for field in (field for field in schema if field.dataType.typeName() != "string"):
        malformed = is_malformed(named(field.name), F.col("_record")[field.name], field)
        reason = reason.when(malformed, reasons.get(field.name, f"bad_{field.name}"))
    return _build_validation_result(parsed_df, reason, schema)


def validate_json(files: TextFiles, schema: StructType) -> CheckedLines:
    """Validate that every line is a single JSON object containing all non-nullable fields.

    The rejection reason is 'not_object' or, for the first invalid required field,
    ``<key>_missing`` (absent or null) or ``<key>_type`` (type mismatch).
    """
    parsed_df = parse_objects(files.lines(), "line_text", schema, "_record")
    reason = F.when(F.col("_record").isNull(), "not_object")
    for field in (field for field in schema if not field.nullable):
        reason = reason.when(F.col("_record")[field.name].isNull(), _null_reason(field))
    return _build_validation_result(parsed_df, reason, schema)


def _null_reason(field: StructField) -> Column:
    """Distinguish a missing value from a type mismatch. Only invalid lines are parsed again."""
    is_missing = member_text(F.col("line_text"), field.name).isNull()
    return F.when(is_missing, f"{field.name}_missing").otherwise(f"{field.name}_type")


def _build_validation_result(
    parsed_df: DataFrame, reason: Column, schema: StructType
) -> CheckedLines:
    value_cols = record_columns("_record", schema)
    return CheckedLines(
        parsed_df.select("file_name", "line_text", reason.alias("reason"), *value_cols)
    )
