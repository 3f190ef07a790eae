"""DuckDB reference queries for the description jobs."""

from ledgerwing.plans.fragments_sql import upper_case_sql

_COLOR_PATTERN = "'BLACK|WHITE|RED|GREEN|BLUE'"

DESCRIPTION_CASE_FORMS = f"""
    SELECT description,
        array_to_string(
            list_transform(
                string_split(lower(description), ' '),
                lambda word: replace(upper(word[1]), 'ẞ', 'Ss') || word[2:]
            ),
            ' '
        ) AS title_text,
        lower(description) AS lower_text,
        {upper_case_sql("lower(description)")} AS upper_text
    FROM invoice_lines
"""

DESCRIPTION_TRIM_PAD = """
    SELECT description, ltrim(description, ' ') AS left_trimmed,
        rtrim(description, ' ') AS right_trimmed, trim(description, ' ') AS trimmed,
        lpad(trimmed, 3, ' ') AS left_padded, rpad(trimmed, 10, ' ') AS right_padded
    FROM invoice_lines
"""

DESCRIPTION_COLOR_MASK = f"""
    SELECT description, regexp_replace(description, {_COLOR_PATTERN}, 'COLOR', 'g') AS color_clean
    FROM invoice_lines
"""

DESCRIPTION_CHAR_SWAP = """
    SELECT description,
        replace(replace(replace(description, 'L', '1'), 'E', '3'), 'T', '7') AS swapped_text
    FROM invoice_lines
"""

DESCRIPTION_FIRST_COLOR = f"""
    SELECT description, regexp_extract(description, {_COLOR_PATTERN}) AS first_color FROM invoice_lines
"""

BLACK_OR_WHITE_LINES = """
    SELECT description, strpos(description, 'BLACK')::INTEGER AS black_at,
        strpos(description, 'WHITE')::INTEGER AS white_at
    FROM invoice_lines
    WHERE black_at + white_at > 0
"""

COLOR_FLAGS = """
    SELECT description LIKE '%BLACK%' AS is_black, description LIKE '%WHITE%' AS is_white,
        description LIKE '%RED%' AS is_red, description LIKE '%GREEN%' AS is_green,
        description LIKE '%BLUE%' AS is_blue, *
    FROM invoice_lines
    WHERE is_white OR is_red
"""

DESCRIPTION_WORD_ARRAYS = """
    SELECT description, string_split(description, ' ') AS words, words[1] AS first_word,
        len(words)::INTEGER AS word_count, list_contains(words, 'WHITE') AS has_white
    FROM invoice_lines
"""

DESCRIPTION_WORD_ROWS = """
    SELECT description, invoice_no, unnest(string_split(description, ' ')) AS word
    FROM invoice_lines
"""

DESCRIPTION_WORD_COUNTS = """
    SELECT word, count(*) AS occurrences, count(DISTINCT stock_code) AS product_count
    FROM (
        SELECT stock_code, unnest(string_split(lower(description), ' ')) AS word FROM invoice_lines
    )
    WHERE word <> ''
    GROUP BY word
"""

COLOR_WEEKDAY_REVENUE = f"""
    SELECT regexp_extract(description, {_COLOR_PATTERN}) AS first_color,
        dayname(invoice_date) AS day_of_week, count(*) AS line_count,
        count(DISTINCT customer_id) AS customer_count,
        round(sum(quantity * unit_price), 4) AS total_cost
    FROM invoice_lines
    WHERE invoice_date IS NOT NULL
    GROUP BY ALL
"""
