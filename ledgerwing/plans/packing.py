"""Jobs that pack invoice lines into struct and map columns, and unpack them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwing.operators import nested
from ledgerwing.sources.tables import INVOICE_LINES, register_temp_view

PACKED_VIEW = "packed_lines"
MAP_VIEW = "description_maps"


def line_struct_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack description and invoice number into a struct, register a temp view, and unpack it."""
    lines = INVOICE_LINES.read(spark, data_dir).select("description", "invoice_no")
    packed = register_temp_view(
        nested.pack_struct(lines, "packed", lines.columns), PACKED_VIEW
    )
    return nested.unpack_struct(packed, "packed")


def description_map_entries(
    spark: SparkSession, data_dir: str, wanted: str = "WHITE METAL LANTERN"
) -> DataFrame:
    """Register a temp view of description-to-invoice maps, explode them, and look up ``wanted``."""
    lines = INVOICE_LINES.read(spark, data_dir)
    maps = register_temp_view(
        nested.with_map(lines, "invoice_of", "description", "invoice_no"), MAP_VIEW
    )
    return nested.explode_map(maps, "invoice_of").select(
        "entry_key", "entry_value", F.col("invoice_of")[wanted].alias("looked_up")
    )
