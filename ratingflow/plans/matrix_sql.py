"""Reference SQL for the views and summaries of the rating matrix."""

from ratingflow.plans.shared_sql import (
    BUSINESS_MEANS,
    RATING_MATRIX,
    VALID_RATINGS,
    explode_by_entity_sql,
    pairs,
)

RESOLVED_RATINGS = f"""
    SELECT user_id, business_id, max(stars) AS stars, count(*) AS rating_rows,
           count(DISTINCT stars) AS distinct_stars
    FROM ({VALID_RATINGS}) GROUP BY user_id, business_id
"""

_CHUNK_INDEX = "(row_number() OVER (PARTITION BY business_id ORDER BY user_id) - 1) // 1000 AS piece"

RATER_LISTS = f"""
    SELECT business_id, piece, list(user_id ORDER BY user_id) AS raters
    FROM (SELECT *, {_CHUNK_INDEX} FROM (SELECT DISTINCT * FROM ({VALID_RATINGS}))) GROUP BY ALL
"""

RATING_MAPS = f"""
    SELECT business_id, piece,
           map(list(user_id ORDER BY user_id), list(stars ORDER BY user_id)) AS stars_by_user,
           CAST(count(*) AS INTEGER) AS entries
    FROM (SELECT *, {_CHUNK_INDEX} FROM ({RATING_MATRIX})) GROUP BY ALL
"""

USER_HISTORIES = f"""
    SELECT user_id, list(business_id ORDER BY business_id) AS businesses, count(*) AS business_count
    FROM ({RATING_MATRIX}) GROUP BY ALL
"""

MATRIX_SUMMARY = f"""
    WITH degrees AS (
        SELECT side, count(*) AS degree, cume_dist() OVER (PARTITION BY side ORDER BY count(*)) AS share
        FROM ({explode_by_entity_sql(RATING_MATRIX)}) GROUP BY side, entity_id
    )
    SELECT side, count(*) AS entities, CAST(sum(degree) AS BIGINT) AS cells,
           (SELECT count(*) / count(DISTINCT user_id) / count(DISTINCT business_id) FROM ({RATING_MATRIX})) AS density,
           min(degree) FILTER (share >= 0.5) AS median_degree, min(degree) FILTER (share >= 0.99) AS p99_degree,
           max(degree) AS max_degree, count(*) FILTER (degree < 10) AS under_10,
           count(*) FILTER (degree > 100) AS over_100, CAST(sum(degree * (degree - 1) // 2) AS BIGINT) AS pair_rows
    FROM degrees GROUP BY side
"""

DENSE_CORE = f"""
    WITH RECURSIVE peeled AS (
        SELECT *, 0 AS sweep, count(*) OVER (PARTITION BY user_id) AS user_degree,
               count(*) OVER (PARTITION BY business_id) AS business_degree
        FROM ({RATING_MATRIX})
        UNION ALL
        SELECT user_id, business_id, stars, sweep + 1,
               count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY business_id)
        FROM (SELECT *, min(least(user_degree, business_degree)) OVER () AS sparsest FROM peeled)
        WHERE sparsest < 10 AND least(user_degree, business_degree) >= 10
    )
    SELECT user_id, business_id, stars, user_degree, business_degree FROM peeled
    QUALIFY min(least(user_degree, business_degree)) OVER (PARTITION BY sweep) >= 10
"""

OVERLAPPING_BUSINESSES = f"""
    SELECT item_a, item_b, co_raters, co_raters / (a.raters + b.raters - co_raters) AS jaccard
    FROM ({pairs()}) JOIN ({BUSINESS_MEANS}) a ON a.business_id = item_a
    JOIN ({BUSINESS_MEANS}) b ON b.business_id = item_b
    WHERE item_a < item_b AND least(a.raters, b.raters) >= 10 AND jaccard >= 0.5
"""

HOT_KEYS = f"""
    SELECT * FROM (
        SELECT side, entity_id, count(*) AS estimated_rows, (SELECT count(*) FROM ({VALID_RATINGS})) AS total_rows
        FROM ({explode_by_entity_sql(VALID_RATINGS)}) GROUP BY side, entity_id
    ) WHERE estimated_rows * 1000 >= total_rows
"""
