"""DuckDB SQL fragments shared by the reference queries."""


def csv_fields_sql(archive_table: str) -> str:
    """Build a query that splits archived CSV data lines into list ``f``; empty fields are null."""
    return f"""
        SELECT file_name, line_text, list_transform(
            regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda field: nullif(
                CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, ''
            )
        ) AS f
        FROM {archive_table}
        WHERE line_no > 1 AND trim(line_text, ' ') <> ''
    """


def parse_integer_sql(expr: str, sql_type: str) -> str:
    """Build SQL that parses a string as the given integer type, or null if invalid."""
    return f"""CASE
        WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {sql_type})
    END"""


def parse_double_sql(expr: str) -> str:
    """Build SQL that parses a string as a finite double, or null if invalid."""
    return f"""CASE
        WHEN regexp_full_match({expr}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST({expr} AS DOUBLE))
        THEN TRY_CAST({expr} AS DOUBLE)
    END"""


def parse_timestamp_sql(expr: str, fmt: str = "%Y-%m-%d %H:%M:%S") -> str:
    """Build SQL that parses a string as a timestamp, or null unless it matches ``fmt`` exactly."""
    parsed = f"try_strptime({expr}, '{fmt}')"
    return f"""CASE
        WHEN strftime({parsed}, '{fmt}') = {expr} AND year({parsed}) > 0 THEN {parsed}
    END"""


def parse_json_object_sql(expr: str) -> str:
    """Build SQL that parses a string as a single complete JSON object, or null if invalid."""
    parsed = f"TRY_CAST({expr} AS JSON)"
    return f"CASE WHEN json_type({parsed}) = 'OBJECT' THEN {parsed} END"


def upper_case_sql(expr: str) -> str:
    """Build SQL that uppercases a string, adding the Unicode sharp s mapping that DuckDB lacks."""
    return f"upper(replace({expr}, 'ß', 'SS'))"


INVOICE_CSV_ROWS = f"""
    SELECT file_name, f[1] AS invoice_no, f[2] AS stock_code, f[3] AS description,
        {parse_integer_sql("f[4]", "INTEGER")} AS quantity,
        {parse_timestamp_sql("f[5]")} AS invoice_date,
        {parse_double_sql("f[6]")} AS unit_price,
        TRY_CAST(trunc({parse_double_sql("f[7]")}) AS BIGINT) AS customer_id
    FROM ({csv_fields_sql("invoice_csv_lines")})
"""
