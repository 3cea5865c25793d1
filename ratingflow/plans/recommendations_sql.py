"""Reference SQL for the top-N lists."""

from ratingflow.plans.shared_sql import (
    BUSINESS_MEANS,
    BUSINESS_PROFILES,
    RATING_MATRIX,
    pairs,
    predict_item_cf_sql,
)


def _rank_sql(partition_by: str, order_by: str) -> str:
    return f"CAST(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS INTEGER) AS list_rank"


SIMILAR_BUSINESSES = f"""
    SELECT item_a AS business_id, {_rank_sql("item_a", "round(correlation, 12) DESC, item_b")},
           item_b AS similar_id, co_raters, correlation AS similarity
    FROM ({pairs()}) WHERE item_a <> item_b AND correlation > 0 QUALIFY list_rank <= 10
"""

CANDIDATE_SCORES = predict_item_cf_sql(f"""
    SELECT user_id, similar_id AS business_id FROM ({RATING_MATRIX}) JOIN ({SIMILAR_BUSINESSES}) USING (business_id)
    EXCEPT SELECT user_id, business_id FROM ({RATING_MATRIX})
""")

RECOMMENDATIONS = f"""
    SELECT user_id, {_rank_sql("user_id", "round(prediction, 9) DESC, business_id")}, business_id, prediction AS score
    FROM ({CANDIDATE_SCORES}) QUALIFY list_rank <= 10
"""

AUDIENCES = f"""
    SELECT business_id, {_rank_sql("business_id", "round(prediction, 9) DESC, user_id")}, user_id, prediction AS score
    FROM ({CANDIDATE_SCORES}) QUALIFY list_rank <= 100
"""

EXPOSURE = f"""
    SELECT raters_from, businesses, recommended, slots, slots / nullif(sum(slots) OVER (), 0) AS slot_share,
           rated / sum(rated) OVER () AS rating_share
    FROM (
        SELECT CAST(pow(10, floor(log10(raters))) AS BIGINT) AS raters_from, count(*) AS businesses,
               count(entries) AS recommended, CAST(coalesce(sum(entries), 0) AS BIGINT) AS slots,
               sum(raters) AS rated
        FROM ({BUSINESS_MEANS})
        LEFT JOIN (SELECT business_id, count(*) AS entries FROM ({RECOMMENDATIONS}) GROUP BY ALL) USING (business_id)
        GROUP BY raters_from
    )
"""

BEST_BY_CITY = f"""
    SELECT city, {_rank_sql("city", "round(mean_stars, 9) DESC, raters DESC, business_id")},
           business_id, raters, mean_stars
    FROM ({BUSINESS_MEANS})
    JOIN (SELECT business_id, lower(trim(city, ' ')) AS city FROM ({BUSINESS_PROFILES})) USING (business_id)
    WHERE city <> '' AND raters >= 10 QUALIFY list_rank <= 10
"""
