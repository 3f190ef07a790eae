"""DuckDB reference queries for the feature engineering jobs."""

PREPARED_TIME_SPLIT = """
    SELECT invoice_no, stock_code, description, coalesce(quantity, 0) AS quantity, invoice_date,
        coalesce(unit_price, 0) AS unit_price, coalesce(customer_id, 0) AS customer_id,
        dayname(invoice_date) AS day_of_week,
        CASE WHEN invoice_date < TIMESTAMP '2011-07-01' THEN 'train' ELSE 'test' END AS split_name
    FROM invoice_lines
    WHERE invoice_date IS NOT NULL
"""

WEEKDAY_INDEX = f"""
    SELECT day_of_week, count(*) AS line_count,
        (row_number() OVER (ORDER BY count(*) DESC, day_of_week) - 1)::INTEGER AS day_of_week_index
    FROM ({PREPARED_TIME_SPLIT})
    WHERE split_name = 'train'
    GROUP BY day_of_week
"""

LINE_FEATURE_VECTORS = f"""
    WITH codes AS ({WEEKDAY_INDEX}), coded AS (
        SELECT *, (SELECT count(*) FROM codes) AS levels
        FROM ({PREPARED_TIME_SPLIT}) LEFT JOIN codes USING (day_of_week)
    )
    SELECT invoice_no, stock_code, invoice_date, split_name, day_of_week_index,
        [unit_price, quantity::DOUBLE] || list_transform(
            range(levels - 1), lambda code: (code IS NOT DISTINCT FROM day_of_week_index)::DOUBLE
        ) AS features
    FROM coded
"""
