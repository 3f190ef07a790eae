"""DuckDB reference queries for the date jobs."""

from ledgerwing.plans.fragments_sql import parse_timestamp_sql

_ISO_FORMAT = "%Y-%m-%d"
_DAY_FIRST_FORMAT = "%Y-%d-%m"


def _period_dates_sql(*formats: str) -> str:
    def parse_date_sql(column: str) -> str:
        parse_exprs = (
            parse_timestamp_sql(f"trim({column}, ' ')", fmt) for fmt in formats
        )
        return f"coalesce({', '.join(parse_exprs)})::DATE"

    return f"""
        SELECT period_id, {parse_date_sql("start_text")} AS start_date, {parse_date_sql("end_text")} AS end_date
        FROM billing_periods
    """


INVOICE_DATE_SHIFTS = """
    SELECT invoice_no, invoice_date::DATE AS invoice_day, invoice_day - 5 AS five_days_before,
        invoice_day + 5 AS five_days_after, (file_date - invoice_day)::INTEGER AS days_late
    FROM invoice_lines
"""

PERIOD_ISO_DATES = _period_dates_sql(_ISO_FORMAT)

PERIOD_DAY_FIRST_DATES = f"""
    SELECT *, start_date::TIMESTAMP AS start_time, end_date::TIMESTAMP AS end_time
    FROM ({_period_dates_sql(_DAY_FIRST_FORMAT)})
"""

PERIOD_LENGTHS = f"""
    SELECT *, (start_date - end_date)::INTEGER AS day_gap,
        round(
            12 * (year(start_date) - year(end_date)) + month(start_date) - month(end_date)
            + CASE WHEN start_date = last_day(start_date) AND end_date = last_day(end_date) THEN 0
                ELSE (day(start_date) - day(end_date)) / 31 END,
            8
        ) AS month_gap
    FROM ({_period_dates_sql(_ISO_FORMAT, _DAY_FIRST_FORMAT)})
"""
