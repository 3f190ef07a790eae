"""DuckDB reference queries for the struct and map jobs."""

LINE_STRUCT_FIELDS = """
    SELECT struct_pack(description, invoice_no) AS packed, description, invoice_no
    FROM invoice_lines
"""

DESCRIPTION_MAP_ENTRIES = """
    SELECT description AS entry_key, invoice_no AS entry_value,
        CASE WHEN description = 'WHITE METAL LANTERN' THEN invoice_no END AS looked_up
    FROM invoice_lines
    WHERE description IS NOT NULL
"""
