"""DuckDB reference queries for the invoice file jobs."""

from ledgerwing.plans.fragments_sql import (
    INVOICE_CSV_ROWS,
    csv_fields_sql,
    parse_double_sql,
    parse_timestamp_sql,
    parse_integer_sql,
)

_VALIDATION_OUTCOMES = f"""
    SELECT file_name, line_text,
        CASE
            WHEN len(f) <> 7 THEN 'field_count'
            WHEN f[4] IS NOT NULL AND {parse_integer_sql("f[4]", "INTEGER")} IS NULL THEN 'bad_quantity'
            WHEN f[5] IS NOT NULL AND {parse_timestamp_sql("f[5]")} IS NULL THEN 'bad_date'
            WHEN f[6] IS NOT NULL AND {parse_double_sql("f[6]")} IS NULL THEN 'bad_price'
            WHEN f[7] IS NOT NULL AND {parse_double_sql("f[7]")} IS NULL THEN 'bad_customer'
            ELSE 'accepted'
        END AS outcome
    FROM ({csv_fields_sql("invoice_csv_lines")})
"""

INVOICE_CSV_LOAD = INVOICE_CSV_ROWS

INVOICE_CSV_DAILY_PROFILE = f"""
    SELECT file_name, column_name, count(number) AS value_count, avg(number) AS mean_value,
        stddev_samp(number) AS stddev_sample, min(number) AS min_value, max(number) AS max_value
    FROM (
        SELECT file_name,
            unnest(['quantity', 'unit_price', 'customer_id']) AS column_name,
            unnest([quantity, unit_price, customer_id]::DOUBLE[]) AS number
        FROM ({INVOICE_CSV_ROWS})
    )
    GROUP BY ALL
"""

INVOICE_CSV_INFERRED_TYPES = f"""
    SELECT file_name, column_name,
        CASE count(field)
            WHEN 0 THEN 'string'
            WHEN count({parse_integer_sql("field", "INTEGER")}) THEN 'int'
            WHEN count({parse_integer_sql("field", "BIGINT")}) THEN 'bigint'
            WHEN count({parse_double_sql("field")}) THEN 'double'
            WHEN count({parse_timestamp_sql("field")}) THEN 'timestamp'
            ELSE 'string'
        END AS inferred_type,
        count(field) AS value_count
    FROM (
        SELECT file_name, unnest(f[1:7]) AS field, unnest([
            'InvoiceNo', 'StockCode', 'Description', 'Quantity', 'InvoiceDate', 'UnitPrice',
            'CustomerId'
        ]) AS column_name
        FROM ({csv_fields_sql("invoice_csv_lines")})
    )
    GROUP BY file_name, column_name
"""

INVOICE_CSV_VALIDATED_LOAD = f"""
    SELECT file_name, outcome, count(*) AS line_count FROM ({_VALIDATION_OUTCOMES}) GROUP BY ALL
"""

INVOICE_CSV_REJECTED_LINES = f"""
    SELECT file_name, line_text, outcome AS reason FROM ({_VALIDATION_OUTCOMES}) WHERE outcome <> 'accepted'
"""

INVOICE_DAILY_CSV_EXPORT = "SELECT * FROM invoice_lines"

INVOICE_CSV_HOURLY_SALES = f"""
    SELECT date_trunc('hour', sale) AS sale_hour, count(*) AS line_count,
        count(sale) - count(usual) AS recovered_lines, min(sale) AS first_sale,
        max(sale) AS last_sale, round(sum(cost), 4) AS total_cost
    FROM (
        SELECT trim(f[5], ' ') AS written, {parse_timestamp_sql("written")} AS usual,
            coalesce(usual, {parse_timestamp_sql("written", "%d/%m/%Y %H:%M")}) AS sale,
            {parse_integer_sql("f[4]", "INTEGER")} * {parse_double_sql("f[6]")} AS cost
        FROM ({csv_fields_sql("invoice_csv_lines")})
    )
    GROUP BY ALL
"""
