"""DuckDB reference queries for the invoice line jobs."""

LINES_EXCEPT_INVOICE = """
    SELECT invoice_no, description FROM invoice_lines WHERE invoice_no <> '536365'
"""

POSTAGE_LINES = """
    SELECT *, true AS is_expensive
    FROM invoice_lines
    WHERE stock_code = 'DOT' AND (unit_price > 600 OR description LIKE '%POSTAGE%')
"""

EXPENSIVE_LINES = (
    "SELECT description, unit_price FROM invoice_lines WHERE unit_price > 250"
)

LINE_FORMULAS = """
    SELECT customer_id, quantity, unit_price,
        (quantity * unit_price) ** 2 + 5 AS real_quantity,
        200 * quantity::BIGINT + 994 < unit_price AS below_price
    FROM invoice_lines
"""

PRICE_ROUNDING = """
    SELECT stock_code, unit_price, round(unit_price) AS half_up,
        CASE WHEN abs(unit_price - trunc(unit_price)) = 0.5
            THEN 2 * round(unit_price / 2) ELSE round(unit_price) END AS half_even
    FROM invoice_lines
"""

CUSTOM_FUNCTION_CUBE = """
    SELECT quantity, (quantity::HUGEINT * quantity * quantity)::VARCHAR AS cube_text
    FROM invoice_lines
"""

CUSTOM_FUNCTION_IN_SQL = """
    SELECT quantity, (quantity::HUGEINT * quantity * quantity)::DOUBLE AS cube_value,
        NULL::DOUBLE AS mistyped_cube
    FROM invoice_lines
"""
