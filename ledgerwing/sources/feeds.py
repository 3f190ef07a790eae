"""Schemas and typed readers for the three raw feeds in a data directory.

Every reader takes an optional glob pattern, such as ``"*/2015-summary.csv"``, relative to the
feed's directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerwing.functions.parsing import DROP_FRACTION
from ledgerwing.operators.columns import rename
from ledgerwing.sources.csv_files import read_csv
from ledgerwing.sources.inference import read_csv_inferred
from ledgerwing.sources.json_files import read_json
from ledgerwing.sources.text_files import open_files

INVOICE_CSV = "invoice_csv"
FLIGHT_CSV = "flight_csv"
FLIGHT_JSON = "flight_json"

# Column names in the header of an invoice file, in the order of INVOICE_SCHEMA.
INVOICE_HEADER = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerId",
)
INVOICE_SCHEMA = (
    StructType()
    .add("invoice_no", "string")
    .add("stock_code", "string")
    .add("description", "string")
    .add("quantity", "integer")
    .add("invoice_date", "timestamp_ntz")
    .add("unit_price", "double")
    .add("customer_id", "long", metadata=DROP_FRACTION)
)

# Maps source field names in the flight files to the library's column names.
FLIGHT_COLUMNS = {
    "DEST_COUNTRY_NAME": "dest_country_name",
    "ORIGIN_COUNTRY_NAME": "origin_country_name",
    "count": "flight_count",
}
FLIGHT_SCHEMA = (
    StructType()
    .add("DEST_COUNTRY_NAME", "string")
    .add("ORIGIN_COUNTRY_NAME", "string")
    .add(
        "count",
        "long",
        nullable=False,
        metadata={"comment": "Flights on the route in the year"},
    )
)


def read_invoice_csv(
    spark: SparkSession, data_dir: str, pattern: str | None = None
) -> DataFrame:
    """Read typed invoice lines from the daily CSV files, with a ``file_name`` column."""
    return read_csv(open_files(spark, data_dir, INVOICE_CSV, pattern), INVOICE_SCHEMA)


def read_flight_csv(
    spark: SparkSession,
    data_dir: str,
    pattern: str | None = None,
    infer_types: bool = False,
) -> DataFrame:
    """Read flight routes from the yearly CSV files. Type inference also logs schema drift."""
    read_fn = read_csv_inferred if infer_types else read_csv
    routes_df = read_fn(open_files(spark, data_dir, FLIGHT_CSV, pattern), FLIGHT_SCHEMA)
    return rename(routes_df, FLIGHT_COLUMNS)


def read_flight_json(
    spark: SparkSession, data_dir: str, pattern: str | None = None
) -> DataFrame:
    """Read flight routes from the yearly JSON files, with the same columns as the CSV feed."""
    routes_df = read_json(
        open_files(spark, data_dir, FLIGHT_JSON, pattern), FLIGHT_SCHEMA
    )
    return rename(routes_df, FLIGHT_COLUMNS)
