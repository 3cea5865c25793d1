"""Reference SQL for the final tables of the streaming jobs, computed in a single batch."""

from ratingflow.plans.files_sql import VALID_RATING_LINES
from ratingflow.plans.shared_sql import (
    MERGED_RATING_MATRIX,
    PROFILES,
    REVIEWS,
    VALID_EVENTS,
    explode_by_entity_sql,
    latest,
    pairs,
    predict_item_cf_sql,
    utc_date_sql,
)

INGESTED_RATINGS = f"""
    SELECT user_id, business_id, max(stars) AS stars, count(*) AS rating_rows
    FROM ({VALID_RATING_LINES}) GROUP BY ALL
"""

LATEST_RATINGS = f"""
    SELECT user_id, business_id, event_id, make_timestamp(epoch_us(rated_at)) AS rated_at,
           kind = 'withdraw' AS withdrawn, CASE WHEN kind = 'rate' THEN stars END AS stars
    FROM ({latest(VALID_EVENTS)})
"""

PROFILE_STATS = f"""
    SELECT side, entity_id, new_reviews, greatest(p.review_count, 0) + new_reviews AS review_count,
           (greatest(p.review_count, 0) * coalesce(p.mean_stars, 0) + total)
               / (greatest(p.review_count, 0) + new_reviews) AS mean_stars
    FROM (SELECT side, entity_id, count(*) AS new_reviews, sum(stars) AS total
          FROM ({explode_by_entity_sql(REVIEWS)}) GROUP BY ALL)
    LEFT JOIN ({PROFILES}) p USING (side, entity_id)
"""

FINAL_SIMILARITIES = f"""
    SELECT item_a, item_b, co_raters, similarity, weight FROM ({pairs(MERGED_RATING_MATRIX)})
    WHERE item_a <= item_b AND co_raters >= 10
"""

_ON_TIME_REVIEWS = (
    f"FROM ({REVIEWS}) WHERE epoch_us(received_at) - epoch_us(rated_at) <= 24 * 3600e6"
)

DAILY_ERRORS = f"""
    SELECT {utc_date_sql("rated_at")} AS rated_day, count(*) AS scored,
           sqrt(avg(pow(prediction - stars, 2))) AS rmse, avg(prediction - stars) AS bias
    FROM ({predict_item_cf_sql(_ON_TIME_REVIEWS)}) GROUP BY ALL
"""

REQUEST_FEEDBACK = f"""
    SELECT request_id, event_id, prediction, e.stars,
           (epoch_us(rated_at) - epoch_us(requested_at)) // 1000000 AS delay_seconds
    FROM ({predict_item_cf_sql("FROM requests")}) q JOIN ({_ON_TIME_REVIEWS}) e USING (user_id, business_id)
    WHERE epoch_us(rated_at) - epoch_us(requested_at) BETWEEN 0 AND 168 * 3600e6
"""
