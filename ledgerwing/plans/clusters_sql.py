"""DuckDB reference query for k-means with fixed initialisation. Seeded runs are not covered."""

from ledgerwing.plans.features_sql import PREPARED_TIME_SPLIT


def _k_means_iteration_sql(iteration: int) -> str:
    """Build the CTEs that recompute the centroids and reassign each point to the nearest one."""
    return f"""
        centres_{iteration} AS MATERIALIZED (
            SELECT cluster_id, fsum(x * n) / sum(n) AS x, fsum(y * n) / sum(n) AS y
            FROM points_{iteration - 1}
            GROUP BY cluster_id
        ), points_{iteration} AS MATERIALIZED (
            SELECT x, y, n, (
                SELECT c.cluster_id FROM centres_{iteration} AS c
                ORDER BY (p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y), c.cluster_id
                LIMIT 1
            ) AS cluster_id
            FROM points_{iteration - 1} AS p
        )
    """


LINE_CLUSTERS_REPRODUCIBLE = f"""
    WITH points_0 AS MATERIALIZED (
        SELECT unit_price AS x, quantity::DOUBLE AS y, count(*) AS n,
            (quantity % 20 + 20) % 20 AS cluster_id
        FROM ({PREPARED_TIME_SPLIT})
        WHERE split_name = 'train'
        GROUP BY ALL
    ), {", ".join(_k_means_iteration_sql(iteration) for iteration in range(1, 11))}
    SELECT cluster_id, sum(n)::BIGINT AS line_count, round(fsum(x * n) / sum(n), 8) AS mean_price,
        round(fsum(y * n) / sum(n), 8) AS mean_quantity
    FROM points_10
    GROUP BY cluster_id
"""
