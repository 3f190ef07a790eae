"""Register the sources in a data directory as SQL temp views."""

from pyspark.sql import SparkSession

from ledgerwing.sources import feeds, storage, tables

_TABLES = (
    tables.INVOICE_LINES,
    tables.FLIGHT_SUMMARY,
    tables.INVOICE_MESSAGES,
    tables.BILLING_PERIODS,
)
_FEEDS = {
    feeds.INVOICE_CSV: feeds.read_invoice_csv,
    feeds.FLIGHT_CSV: feeds.read_flight_csv,
    feeds.FLIGHT_JSON: feeds.read_flight_json,
}


def register_source_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register a temp view for each table and typed feed in ``data_dir`` and return the names."""
    dir_entries = set(storage.children(spark, data_dir))
    readers = {
        table.name: table.read
        for table in _TABLES
        if f"{table.name}.parquet" in dir_entries
    }
    for feed, reader in _FEEDS.items():
        if dir_entries & {feed, f"{feed}_lines.parquet"}:
            readers[feed] = reader
    for name, reader in readers.items():
        tables.register_temp_view(reader(spark, data_dir), name)
    return list(readers)
