"""Jobs that serialise, parse and aggregate JSON invoice messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwing.operators import json_text, nested
from ledgerwing.operators.layout import scaled_partitions
from ledgerwing.sources.json_files import store_as_json
from ledgerwing.sources.tables import INVOICE_LINES, INVOICE_MESSAGES
from ledgerwing.sources.workspace import resolve_output_path

# DDL schemas for a message's invoice and product fields, and for its array of units per shipment.
INVOICE_MEMBERS = "InvoiceNo string, Description string"
SHIPMENT_MEMBERS = "InvoiceNo string, myJSONKey struct<myJSONValue: array<bigint>>"

# Maps JSON keys to the library's column names.
MEMBER_COLUMNS = {"InvoiceNo": "invoice_no", "Description": "description"}


def _json_field_columns(df: DataFrame, struct_column: str) -> list[Column]:
    keys = df.schema[struct_column].dataType.names
    return [
        F.col(struct_column)[key].alias(MEMBER_COLUMNS.get(key, key)) for key in keys
    ]


def line_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each line to JSON and parse it back to show that the round trip is lossless."""
    lines = INVOICE_LINES.read(spark, data_dir)
    messages = json_text.to_json_text(lines, MEMBER_COLUMNS, "json_text")
    parsed = messages.withColumn("record", F.from_json("json_text", INVOICE_MEMBERS))
    return parsed.select("json_text", *_json_field_columns(parsed, "record"))


def invoice_json_documents(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write one nested JSON document per invoice to a new directory, and read the output back.

    Lines with a null invoice number are dropped. The output format is gzipped JSON Lines.
    """
    all_lines = INVOICE_LINES.read(spark, data_dir)
    lines = all_lines.filter("invoice_no IS NOT NULL").drop("file_date")
    documents = nested.nest_rows(lines, "invoice_no", "lines")
    with scaled_partitions(all_lines):
        stored = store_as_json(
            documents, target or resolve_output_path(spark, "invoice-documents")
        )
    return stored.select(
        "invoice_no", F.size("lines").cast("bigint").alias("line_count"), "lines"
    )


def message_json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each message's second shipment value and full shipment object without a schema."""
    extracted = json_text.extract(
        INVOICE_MESSAGES.read(spark, data_dir),
        "json_text",
        members={"key_json": "myJSONKey"},
        paths={"second_value": "$.myJSONKey.myJSONValue[1]"},
    )
    return extracted.select("message_id", "second_value", "key_json")


def message_json_parse(
    spark: SparkSession, data_dir: str, schema: str = INVOICE_MEMBERS
) -> DataFrame:
    """Parse messages into one column per schema field, flagging whether each is a JSON object."""
    messages = INVOICE_MESSAGES.read(spark, data_dir)
    parsed = json_text.parse_objects(messages, "json_text", schema, "record")
    is_object = F.col("record").isNotNull().alias("is_object")
    return parsed.select(
        "message_id", is_object, *_json_field_columns(parsed, "record")
    )


def message_value_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the shipped units per invoice, deduplicating redelivered messages.

    A redelivered message has the same payload and therefore the same totals. Each message is
    summarised first, so deduplication shuffles only the summaries.
    """
    messages = INVOICE_MESSAGES.read(spark, data_dir)
    parsed = json_text.parse_objects(messages, "json_text", SHIPMENT_MEMBERS, "record")
    shipments = parsed.filter("record IS NOT NULL").select(
        "message_id",
        F.col("record.InvoiceNo").alias("invoice_no"),
        F.col("record.myJSONKey.myJSONValue").alias("units"),
    )
    return (
        nested.summarise_array(shipments, "units")
        .distinct()
        .groupBy("invoice_no")
        .agg(
            F.count("*").alias("message_count"),
            F.sum("value_count").alias("value_count"),
            F.sum("value_total").cast("bigint").alias("value_total"),
        )
    )
