"""DuckDB reference queries for the spend jobs. Merges and streams must match the batch result."""

from ledgerwing.plans.fragments_sql import INVOICE_CSV_ROWS


def _daily_spend_sql(source: str, *measures: str) -> str:
    return f"""
        SELECT customer_id, invoice_date::DATE::TIMESTAMP AS window_start,
            (invoice_date::DATE + 1)::TIMESTAMP AS window_end,
            {", ".join(["round(sum(quantity * unit_price), 4) AS total_cost", *measures])}
        FROM {source}
        WHERE invoice_date IS NOT NULL
        GROUP BY ALL
    """


TOP_CUSTOMER_DAYS = f"""
    SELECT row_number() OVER (
        ORDER BY total_cost DESC NULLS LAST, window_start, customer_id NULLS FIRST
    )::INTEGER AS place, *
    FROM ({_daily_spend_sql("invoice_lines")})
    QUALIFY place <= 5
"""
STREAM_TOP_CUSTOMER_DAYS = TOP_CUSTOMER_DAYS

CUSTOMER_PEAK_HOURS = """
    SELECT DISTINCT ON (customer_id) * FROM (
        SELECT customer_id, date_trunc('hour', invoice_date) AS window_start,
            window_start + INTERVAL 1 HOUR AS window_end,
            round(sum(quantity * unit_price), 4) AS total_cost
        FROM invoice_lines
        WHERE invoice_date IS NOT NULL
        GROUP BY customer_id, window_start
    )
    ORDER BY total_cost DESC NULLS LAST, window_start
"""

INVOICE_CSV_DAILY_SPEND = _daily_spend_sql(f"({INVOICE_CSV_ROWS})")
INVOICE_CSV_STREAM_DAILY_SPEND = INVOICE_CSV_DAILY_SPEND

DAILY_SPEND_INCREMENTAL_MERGE = _daily_spend_sql(
    "invoice_lines", "count(*) AS line_count"
)
STREAM_DAILY_SPEND_RESTART = DAILY_SPEND_INCREMENTAL_MERGE

STREAM_DAILY_SPEND_UPSERT = _daily_spend_sql(
    "invoice_lines", "max(file_date) AS last_file_date"
)

STREAM_CLOSED_DAYS = f"""
    WITH on_time AS (
        SELECT * FROM invoice_lines WHERE file_date - invoice_date::DATE BETWEEN 0 AND 3
    )
    SELECT * FROM ({_daily_spend_sql("on_time")})
    WHERE window_end <= (SELECT max(invoice_date) - INTERVAL 72 HOUR FROM on_time)
"""

INVOICE_CSV_STREAM_PROGRESS = f"""
    WITH parsed AS ({INVOICE_CSV_ROWS}),
    files AS (SELECT DISTINCT file_name FROM invoice_csv_lines),
    totals AS (
        SELECT files.file_name, customer_id, invoice_date::DATE AS day,
            round(sum(quantity * unit_price), 4) AS total
        FROM files JOIN parsed ON parsed.file_name <= files.file_name
        WHERE invoice_date IS NOT NULL
        GROUP BY ALL
    ),
    tops AS (
        SELECT DISTINCT ON (file_name) * FROM totals WHERE total IS NOT NULL
        ORDER BY total DESC, day, customer_id NULLS FIRST
    )
    SELECT row_number() OVER (ORDER BY file_name)::INTEGER AS batch_no, file_name,
        (SELECT count(*) FROM parsed WHERE parsed.file_name = files.file_name) AS line_count,
        (SELECT count(*) FROM totals WHERE totals.file_name = files.file_name) AS customer_days,
        customer_id AS top_customer_id, day AS top_day, total AS top_total
    FROM files LEFT JOIN tops USING (file_name)
"""
