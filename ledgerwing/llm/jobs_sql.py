"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_LOWERCASE_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

DOCUMENT_JACCARD_GROUPS = f"""
    WITH RECURSIVE
    worded AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_WORD_PATTERN}) AS w FROM documents),
    placed AS (SELECT doc_id, len(w) AS n, unnest(w) AS word, unnest(range(n)) AS i FROM worded),
    shingles AS (
        SELECT DISTINCT doc_id,
            concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
        FROM placed
        WINDOW onward AS (PARTITION BY doc_id ORDER BY i)
        QUALIFY i = 0 OR i + 3 <= n
    ),
    sizes AS (
        SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id)
        GROUP BY doc_id
    ),
    shared AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
        FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY ALL
    ),
    links AS (
        SELECT one, other
        FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared.n >= 90 * (a.n + b.n - shared.n)
    ),
    reach(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
    )
    SELECT doc_id, n AS n_shingles, min(reached) AS component_id
    FROM sizes JOIN reach USING (doc_id)
    GROUP BY ALL
"""

DOCUMENT_RULE_VERDICTS = f"""
    WITH
    parts AS (
        SELECT doc_id, source, coalesce(text, '') AS whole, regexp_extract_all(whole, {_WORD_PATTERN}) AS w,
            list_filter(string_split(whole, chr(10)), lambda l: regexp_matches(l, {_WORD_PATTERN})) AS lines
        FROM documents
    ),
    placed AS (SELECT doc_id, len(w) AS n, unnest(w) AS word, unnest(range(n)) AS i FROM parts),
    windows AS (
        SELECT doc_id, i, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
        ) AS phrase
        FROM placed
        QUALIFY i + 5 <= n
    ),
    repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT place) AS n
        FROM (SELECT doc_id, unnest(range(i, i + 5)) AS place FROM repeated)
        GROUP BY doc_id
    ),
    measured AS (
        SELECT doc_id, source, len(w) AS n_words,
            length(whole) - length(regexp_replace(whole, {_WORD_PATTERN}, '', 'g')) AS word_chars,
            len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
            len(lines) - len(list_distinct(lines)) AS n_dup_lines,
            coalesce(covered.n, 0) AS n_repeat_words,
            n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
            base_failed OR 2 * n_symbols > n_words OR 2 * n_dup_lines > len(lines) AS failed
        FROM parts LEFT JOIN covered USING (doc_id)
    ),
    hosts AS (
        SELECT source, count(*) AS n, avg(failed::INTEGER) AS rate
        FROM measured WHERE source IS NOT NULL GROUP BY source
    ),
    beta AS (
        SELECT avg(rate) AS mean, var_pop(rate) AS spread, avg(1 / n) AS inverse_size FROM hosts
    ),
    rates AS (
        SELECT source, spread - mean * (1 - mean) * inverse_size AS beyond_chance,
            CASE WHEN beyond_chance > 1e-12
                THEN least(greatest((mean * (1 - mean) - spread) / beyond_chance, 2), 1000)
                ELSE 1000
            END AS strength,
            (rate * n + mean * strength) / (n + strength) AS host_failure_rate
        FROM hosts, beta
    )
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
        NOT failed AND coalesce(host_failure_rate <= 0.5, true) AS kept, failed, host_failure_rate
    FROM measured LEFT JOIN rates USING (source)
"""
