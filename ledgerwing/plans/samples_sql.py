"""DuckDB reference query for the key-based split. Random samples have no fixed expected result."""

INVOICE_KEY_SPLIT = """
    SELECT *,
        (('0x' || md5(coalesce(invoice_no, ''))[:8])::BIGINT % 100 >= 25)::INTEGER AS split_no
    FROM invoice_lines
"""
