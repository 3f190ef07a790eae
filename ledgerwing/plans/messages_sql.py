"""DuckDB reference queries for the message jobs."""

from ledgerwing.plans.fragments_sql import parse_json_object_sql, parse_integer_sql

_RECORDS = f"SELECT message_id, {parse_json_object_sql('json_text')} AS record FROM invoice_messages"

LINE_JSON_ROUNDTRIP = """
    SELECT '{' || concat_ws(
            ',', '"InvoiceNo":' || to_json(invoice_no), '"Description":' || to_json(description)
        ) || '}' AS json_text,
        invoice_no, description
    FROM invoice_lines
"""

MESSAGE_JSON_PATHS = f"""
    SELECT message_id, record ->> '$.myJSONKey.myJSONValue[1]' AS second_value,
        record ->> '$.myJSONKey' AS key_json
    FROM ({_RECORDS})
"""

MESSAGE_JSON_PARSE = f"""
    SELECT message_id, record IS NOT NULL AS is_object, record ->> 'InvoiceNo' AS invoice_no,
        record ->> 'Description' AS description
    FROM ({_RECORDS})
"""

MESSAGE_VALUE_TOTALS = f"""
    WITH listed AS (
        SELECT DISTINCT ON (message_id) record ->> 'InvoiceNo' AS invoice_no,
            list_filter(
                json_extract(record, '$.myJSONKey.myJSONValue[*]'),
                lambda item: json_type(item) <> 'NULL'
            ) AS items
        FROM ({_RECORDS})
        WHERE record IS NOT NULL
    ), typed AS (
        SELECT invoice_no,
            list_transform(items, lambda item: {parse_integer_sql("item::VARCHAR", "BIGINT")}) AS units
        FROM listed
    )
    SELECT invoice_no, count(*) AS message_count,
        coalesce(sum(len(units)) FILTER (list_count(units) = len(units)), 0)::BIGINT AS value_count,
        (sum(list_sum(units)) FILTER (list_count(units) = len(units)))::BIGINT AS value_total
    FROM typed
    GROUP BY invoice_no
"""

INVOICE_JSON_DOCUMENTS = """
    SELECT invoice_no, count(*) AS line_count, list(
        struct_pack(stock_code, description, quantity, invoice_date, unit_price, customer_id)
        ORDER BY stock_code NULLS FIRST, description NULLS FIRST, quantity NULLS FIRST,
            invoice_date NULLS FIRST, unit_price NULLS FIRST, customer_id NULLS FIRST
    ) AS lines
    FROM invoice_lines
    WHERE invoice_no IS NOT NULL
    GROUP BY invoice_no
"""
