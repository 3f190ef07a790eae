"""DuckDB reference queries for the flight table jobs."""

FLIGHT_DOMESTIC_FLAG = """
    SELECT *, dest_country_name = origin_country_name AS within_country, 1 AS number_one
    FROM flight_summary
"""

FLIGHT_COLUMN_RESHAPE = """
    SELECT dest_country_name AS destination, origin_country_name AS new_col,
        flight_count AS count2, flight_count::VARCHAR AS count_text
    FROM flight_summary
"""

RARE_ROUTES = """
    SELECT * FROM flight_summary WHERE flight_count < 2 AND origin_country_name <> 'Croatia'
"""

EVEN_NUMBERS = "SELECT unnest(range(0, count(*), 2)) AS number FROM flight_summary"

FLIGHT_COUNT_SUMMARY = """
    SELECT count(*) AS row_count, max(flight_count) AS max_count, avg(flight_count) AS avg_count,
        count(DISTINCT dest_country_name) AS distinct_destinations,
        count(DISTINCT [origin_country_name]) AS distinct_origins,
        count(DISTINCT [origin_country_name, dest_country_name]) AS distinct_routes
    FROM flight_summary
"""

DISTINCT_ROUTES = (
    "SELECT DISTINCT origin_country_name, dest_country_name FROM flight_summary"
)

FLIGHTS_SORTED = """
    SELECT row_number() OVER (
        ORDER BY flight_count NULLS FIRST, dest_country_name NULLS FIRST,
            origin_country_name NULLS FIRST, file_name
    ) AS row_place, *
    FROM flight_summary
    ORDER BY row_place
"""

BUSIEST_FLIGHT_ROWS = """
    SELECT row_number() OVER (
        ORDER BY flight_count DESC NULLS LAST, dest_country_name NULLS FIRST,
            origin_country_name NULLS FIRST, file_name
    )::INTEGER AS place, *
    FROM flight_summary
    QUALIFY place <= 6
"""
