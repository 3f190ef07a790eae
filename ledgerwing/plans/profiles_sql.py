"""DuckDB reference queries for the exact profiling jobs."""

INVOICE_NUMERIC_SUMMARY = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count({column}) AS value_count, avg({column}) AS mean_value,
        stddev_samp({column}) AS stddev_sample, stddev_pop({column}) AS stddev_population,
        min({column})::DOUBLE AS min_value, max({column})::DOUBLE AS max_value
    FROM invoice_lines
    """ for column in ("quantity", "unit_price", "customer_id"))

INVOICE_TEXT_SUMMARY = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count({column}) AS value_count,
        min({column}) AS min_value, max({column}) AS max_value
    FROM invoice_lines
    """ for column in ("invoice_no", "stock_code", "description"))

QUANTITY_PRICE_CORRELATION = """
    SELECT count(*) AS pair_count,
        CASE WHEN count(DISTINCT quantity) > 1 AND count(DISTINCT unit_price) > 1
            THEN corr(quantity, unit_price) END AS correlation
    FROM invoice_lines
    WHERE quantity IS NOT NULL AND unit_price IS NOT NULL
"""

STOCK_QUANTITY_CROSSTAB = """
    SELECT stock_code, quantity, count(*) AS line_count FROM invoice_lines GROUP BY ALL
"""

FREQUENT_VALUES_EXACT = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, {column}::VARCHAR AS item_value, count(*) AS line_count
    FROM invoice_lines
    GROUP BY {column}
    HAVING 100 * count(*) > (SELECT count(*) FROM invoice_lines)
    """ for column in ("stock_code", "quantity"))
