"""DuckDB reference queries for the cleaning jobs."""

from ledgerwing.plans.fragments_sql import upper_case_sql

LINE_FIRST_KNOWN_LABEL = """
    SELECT description, customer_id, coalesce(description, customer_id::VARCHAR) AS line_label
    FROM invoice_lines
"""

DROP_UNIDENTIFIED_LINES = """
    SELECT * FROM invoice_lines WHERE stock_code IS NOT NULL OR invoice_no IS NOT NULL
"""

DROP_INCOMPLETE_LINES = "SELECT * FROM invoice_lines WHERE COLUMNS(*) IS NOT NULL"

FILL_MISSING_CODES = """
    SELECT * REPLACE (
        coalesce(invoice_no, 'all') AS invoice_no, coalesce(stock_code, 'all') AS stock_code
    )
    FROM invoice_lines
"""

FILL_AND_REPLACE_DEFAULTS = """
    SELECT * REPLACE (
        coalesce(stock_code, '5') AS stock_code,
        CASE WHEN description = '' THEN 'UNKNOWN' ELSE coalesce(description, 'No Value') END
            AS description
    )
    FROM invoice_lines
"""

INVOICE_CLEANING = f"""
    SELECT invoice_no, stock_code,
        CASE WHEN trimmed = '' THEN 'UNKNOWN' ELSE coalesce({upper_case_sql("trimmed")}, 'No Value') END
            AS description,
        quantity, invoice_date, unit_price, customer_id,
        count(*) AS copies, min(file_date) AS first_file_date
    FROM (SELECT *, trim(description, ' ') AS trimmed FROM ({DROP_UNIDENTIFIED_LINES}))
    GROUP BY ALL
"""

DAILY_FILE_QUALITY = """
    SELECT file_date, count(*) AS line_count, count(*) - count(DISTINCT line) AS repeated_lines,
        count(*) FILTER (invoice_date::DATE < file_date) AS late_lines,
        count(*) - count(invoice_date) AS undated_lines,
        count(*) - count(customer_id) AS guest_lines,
        count(*) - count(nullif(description, '')) AS undescribed_lines,
        count(*) - count(quantity * unit_price) AS unpriced_lines
    FROM invoice_lines AS line
    GROUP BY file_date
"""
