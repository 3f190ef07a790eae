"""Jobs that filter invoice lines and compute derived columns."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwing.functions.custom import make_udf, register_udf
from ledgerwing.functions.names import Expression
from ledgerwing.operators import filters
from ledgerwing.operators.columns import derive, project
from ledgerwing.sources.tables import INVOICE_LINES

# Default formulas, using types wide enough to avoid overflow for any 32-bit quantity.
FORMULAS = {
    "real_quantity": "power(quantity * unit_price, 2) + 5",
    "below_price": "(bigint(quantity) + 5) * 200 - 6 < unit_price",
}


def lines_except_invoice(
    spark: SparkSession, data_dir: str, invoice_no: str = "536365"
) -> DataFrame:
    """Filter out the lines of the given invoice, comparing invoice numbers as strings."""
    lines = INVOICE_LINES.read(spark, data_dir).select("invoice_no", "description")
    return filters.exclude_codes(lines, "invoice_no", invoice_no)


def postage_lines(
    spark: SparkSession,
    data_dir: str,
    charge_codes: Sequence[str] = ("DOT",),
    above_price: float = 600,
) -> DataFrame:
    """Return lines for ``charge_codes`` priced over ``above_price`` or described as postage."""
    is_charge = F.col("stock_code").isin(*charge_codes)
    is_costly_or_postage = (F.col("unit_price") > above_price) | F.col(
        "description"
    ).contains("POSTAGE")
    lines = INVOICE_LINES.read(spark, data_dir)
    return filters.filter_with_flag(
        lines, "is_expensive", is_charge & is_costly_or_postage
    )


def expensive_lines(
    spark: SparkSession, data_dir: str, condition: str = "NOT unit_price <= 250"
) -> DataFrame:
    """Return the description and price of lines that a SQL condition flags as expensive."""
    flagged = filters.filter_with_flag(
        INVOICE_LINES.read(spark, data_dir), "is_expensive", condition
    )
    return flagged.select("description", "unit_price")


def line_formulas(
    spark: SparkSession, data_dir: str, formulas: Mapping[str, Expression] = FORMULAS
) -> DataFrame:
    """Return customer, quantity, price and a derived column per formula (SQL string or Column)."""
    derived = derive(INVOICE_LINES.read(spark, data_dir), formulas)
    return project(
        derived, *dict.fromkeys(["customer_id", "quantity", "unit_price", *formulas])
    )


def price_rounding(spark: SparkSession, data_dir: str, decimals: int = 0) -> DataFrame:
    """Round each price using both half-up and half-even rounding."""
    return INVOICE_LINES.read(spark, data_dir).select(
        "stock_code",
        "unit_price",
        F.round("unit_price", decimals).alias("half_up"),
        F.bround("unit_price", decimals).alias("half_even"),
    )


def custom_function_cube(
    spark: SparkSession, data_dir: str, function: Callable = lambda x: x**3
) -> DataFrame:
    """Apply a Python UDF, by default an exact cube, to each quantity and return strings."""
    string_udf = make_udf(function)
    lines = INVOICE_LINES.read(spark, data_dir)
    return lines.select("quantity", string_udf("quantity").alias("cube_text"))


def custom_function_in_sql(
    spark: SparkSession, data_dir: str, function: Callable = lambda x: x**3
) -> DataFrame:
    """Call a Python UDF from SQL, with and without casting its result to the declared type.

    Both UDFs declare a double return type. The second returns integers and therefore yields
    nulls, the symptom of a UDF return type mismatch.
    """
    register_udf(spark, "cube_as_double", lambda x: float(function(x)), "double")
    register_udf(spark, "cube_unconverted", function, "double")
    return spark.sql(
        """
        SELECT quantity,
            cube_as_double(quantity) AS cube_value,
            cube_unconverted(quantity) AS mistyped_cube
        FROM {lines}
        """,
        lines=INVOICE_LINES.read(spark, data_dir),
    )
