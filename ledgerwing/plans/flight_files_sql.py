"""DuckDB reference queries for the flight file jobs."""

from ledgerwing.plans.fragments_sql import (
    csv_fields_sql,
    parse_json_object_sql,
    parse_integer_sql,
)

_CSV_ROUTES = f"""
    SELECT file_name, f[1] AS dest_country_name, f[2] AS origin_country_name,
        {parse_integer_sql("f[3]", "BIGINT")} AS flight_count
    FROM ({csv_fields_sql("flight_csv_lines")})
"""

_JSON_RECORDS = f"""
    SELECT file_name, line_text, record,
        record ->> 'DEST_COUNTRY_NAME' AS dest_country_name,
        record ->> 'ORIGIN_COUNTRY_NAME' AS origin_country_name,
        CASE WHEN json_type(record, '$.count') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(record ->> 'count' AS BIGINT) END AS flight_count
    FROM (SELECT *, {parse_json_object_sql("line_text")} AS record FROM flight_json_lines)
    WHERE trim(line_text, ' ') <> ''
"""

FLIGHT_CSV_TOP_DESTINATIONS = f"""
    SELECT row_number() OVER (
            ORDER BY sum(flight_count) DESC NULLS LAST, dest_country_name NULLS FIRST
        )::INTEGER AS place,
        dest_country_name, sum(flight_count)::BIGINT AS destination_total
    FROM ({_CSV_ROUTES})
    GROUP BY dest_country_name
    QUALIFY place <= 5
"""
FLIGHT_CSV_TOP_DESTINATIONS_SQL = FLIGHT_CSV_TOP_DESTINATIONS

FLIGHT_CSV_DESTINATION_COUNTS = f"""
    SELECT dest_country_name, count(*) AS route_count FROM ({_CSV_ROUTES}) GROUP BY ALL
"""
FLIGHT_CSV_DESTINATION_COUNTS_SQL = FLIGHT_CSV_DESTINATION_COUNTS

FLIGHT_JSON_LOAD = f"""
    SELECT file_name, dest_country_name, origin_country_name, flight_count FROM ({_JSON_RECORDS})
"""

FLIGHT_JSON_VALID_ROUTES = f"{FLIGHT_JSON_LOAD} WHERE flight_count IS NOT NULL"

FLIGHT_JSON_APPEND_FILTER = f"""
    SELECT dest_country_name, origin_country_name, flight_count
    FROM ({_JSON_RECORDS})
    WHERE flight_count = 1 AND origin_country_name <> 'United States'
"""

FLIGHT_JSON_INFERRED_SCHEMA = f"""
    WITH members AS (
        SELECT unnest(json_keys(record)) AS field_name, unnest(record -> '$.*') AS member
        FROM (SELECT {parse_json_object_sql("line_text")} AS record FROM flight_json_lines)
    ), kinds AS (
        SELECT field_name, member, nullif(json_type(member), 'NULL') AS kind FROM members
    )
    SELECT field_name,
        CASE
            WHEN bool_and({parse_integer_sql("member::VARCHAR", "BIGINT")} IS NOT NULL)
                FILTER (kind IS NOT NULL) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind = 'ARRAY') THEN 'array'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            ELSE 'string'
        END AS inferred_type,
        count(kind) AS value_count
    FROM kinds
    GROUP BY field_name
"""

FLIGHT_JSON_VALIDATION = f"""
    SELECT file_name, line_text,
        CASE
            WHEN record IS NULL THEN 'not_object'
            WHEN (record ->> 'count') IS NULL THEN 'count_missing'
            ELSE 'count_type'
        END AS reason
    FROM ({_JSON_RECORDS})
    WHERE flight_count IS NULL
"""

FLIGHT_FEEDS_COMBINED = f"""
    SELECT TRY_CAST(regexp_extract(file_name, '([0-9]{{4}})-summary', 1) AS INTEGER)
            AS summary_year,
        dest_country_name,
        count(*) FILTER (feed = 'csv') AS csv_rows,
        count(*) FILTER (feed = 'json') AS json_rows,
        sum(flight_count)::BIGINT AS total_flights
    FROM (
        SELECT *, 'csv' AS feed FROM ({_CSV_ROUTES})
        UNION ALL
        SELECT *, 'json' FROM ({FLIGHT_JSON_LOAD})
    )
    GROUP BY ALL
"""
