"""Reference SQL for similarities and for predictors that use only ratings."""

from ratingflow.plans.shared_sql import (
    BUSINESS_MEANS,
    RATING_MATRIX,
    REQUESTS,
    neighbours,
    pairs,
    predict_item_cf_sql,
    predict_user_mean_sql,
)

SIMILARITY_TABLE = f"""
    SELECT item_a, item_b, co_raters, mean_a, mean_b, similarity, weight FROM ({pairs()})
    WHERE item_a <= item_b AND co_raters >= 10
"""

CENTRED_CO_RATINGS = f"""
    SELECT item_a, item_b, x.user_id, co_raters, x.stars AS stars_a, y.stars AS stars_b,
           x.stars - mean_a AS centred_a, y.stars - mean_b AS centred_b
    FROM ({RATING_MATRIX}) x JOIN ({RATING_MATRIX}) y USING (user_id)
    JOIN ({SIMILARITY_TABLE}) ON item_a = x.business_id AND item_b = y.business_id
    WHERE item_a < item_b
"""

SIMILARITY_CLUSTERS = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT item_a, item_b FROM ({pairs()}) WHERE item_a <> item_b AND round(correlation, 12) >= 0.8
    ), reached AS (
        SELECT business_id, business_id AS origin FROM ({BUSINESS_MEANS})
        UNION SELECT item_b, origin FROM reached JOIN links ON item_a = business_id WHERE origin < item_b
    )
    SELECT business_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
    FROM reached GROUP BY business_id
"""

BUSINESS_CENTRALITY = f"""
    WITH RECURSIVE edges AS MATERIALIZED (
        SELECT item_a, item_b, weight / sum(weight) OVER (PARTITION BY item_a) AS share,
               1 / count(DISTINCT item_a) OVER () AS even
        FROM ({pairs()}) WHERE item_a <> item_b AND correlation > 0
    ), ranks AS (
        SELECT 0 AS step, item_a AS business_id, count(*) AS links, max(even) AS centrality
        FROM edges GROUP BY item_a
        UNION ALL
        SELECT step + 1, item_b, count(*), 0.15 * max(even) + 0.85 * sum(centrality * share)
        FROM ranks JOIN edges ON item_a = business_id WHERE step < 20 GROUP BY step, item_b
    )
    SELECT business_id, links, centrality FROM ranks WHERE step = 20
"""

REQUESTED_WEIGHTS = f"""
    SELECT item_a, item_b, coalesce(co_raters, 0) AS co_raters, coalesce(similarity, 0.5) AS similarity,
           coalesce(weight, 0.125) AS weight
    FROM (
        SELECT DISTINCT least(q.business_id, m.business_id) AS item_a,
                        greatest(q.business_id, m.business_id) AS item_b
        FROM requests q JOIN ({RATING_MATRIX}) m USING (user_id) WHERE q.business_id IS NOT NULL
    ) LEFT JOIN ({pairs()}) USING (item_a, item_b)
"""

TOP_NEIGHBOURS = f"""
    SELECT request_id, neighbour_rank, neighbour_id, stars, weight
    FROM ({REQUESTS}) q JOIN ({neighbours(REQUESTS)}) n
      ON q.user_id = n.user_id AND q.business_id IS NOT DISTINCT FROM n.business_id
    WHERE neighbour_rank <= 100
"""

ITEM_CF_PREDICTIONS = predict_item_cf_sql(REQUESTS)

USER_MEAN_PREDICTIONS = predict_user_mean_sql(REQUESTS)

CENTRED_PREDICTIONS = f"""
    SELECT request_id, user_id, business_id,
           greatest(1, least(5, coalesce(mean_stars, 2.5) + coalesce(shift, 0))) AS prediction
    FROM requests LEFT JOIN ({BUSINESS_MEANS}) USING (business_id)
    LEFT JOIN (
        SELECT request_id, sum(weight * (stars - mean_stars)) / sum(abs(weight)) AS shift
        FROM ({TOP_NEIGHBOURS}) JOIN ({BUSINESS_MEANS}) ON neighbour_id = business_id GROUP BY ALL
    ) USING (request_id)
"""

_TRANSPOSED_MATRIX = f"""
    SELECT m.business_id AS user_id, m.user_id AS business_id, stars FROM ({RATING_MATRIX}) m
    QUALIFY count(*) OVER (PARTITION BY m.user_id) >= 10
"""

USER_CF_PREDICTIONS = f"""
    WITH peers AS MATERIALIZED (
        SELECT * FROM ({pairs(_TRANSPOSED_MATRIX)}) WHERE item_a <> item_b AND correlation > 0
    ), closest AS (
        SELECT request_id, weight, m.stars FROM requests q JOIN peers ON item_a = q.user_id
        JOIN ({RATING_MATRIX}) m ON m.user_id = item_b AND m.business_id = q.business_id
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY round(weight, 12) DESC, item_b) <= 100
    )
    SELECT request_id, user_id, business_id, coalesce(score, mean_stars, 2.5) AS prediction,
           CAST(coalesce(used, 0) AS INTEGER) AS neighbours
    FROM requests LEFT JOIN ({BUSINESS_MEANS}) USING (business_id)
    LEFT JOIN (
        SELECT request_id, sum(weight * stars) / sum(weight) AS score, count(*) AS used FROM closest GROUP BY ALL
    ) USING (request_id)
"""

_BIAS_ITERATION_CTES = ", ".join(f"""
    businesses_{iteration} AS MATERIALIZED (
        SELECT business_id, sum(stars - mu - user_bias) / (10 + count(*)) AS business_bias
        FROM cells JOIN users_{iteration - 1} USING (user_id), overall GROUP BY business_id
    ), users_{iteration} AS MATERIALIZED (
        SELECT user_id, sum(stars - mu - business_bias) / (10 + count(*)) AS user_bias
        FROM cells JOIN businesses_{iteration} USING (business_id), overall GROUP BY user_id
    )""" for iteration in range(1, 11))

BIAS_PREDICTIONS = f"""
    WITH cells AS MATERIALIZED ({RATING_MATRIX}),
    overall AS MATERIALIZED (SELECT coalesce(avg(stars), 2.5) AS mu FROM cells),
    users_0 AS (SELECT DISTINCT user_id, 0 AS user_bias FROM cells), {_BIAS_ITERATION_CTES}
    SELECT request_id, coalesce(u.user_bias, 0) AS user_bias, coalesce(b.business_bias, 0) AS business_bias,
           mu + coalesce(u.user_bias, 0) + coalesce(b.business_bias, 0) AS prediction
    FROM requests LEFT JOIN users_10 u USING (user_id) LEFT JOIN businesses_10 b USING (business_id), overall
"""
