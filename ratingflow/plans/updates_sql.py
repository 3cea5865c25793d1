"""Reference SQL for the incrementally updated tables, recomputed from scratch."""

from ratingflow.plans.files_sql import PARSED_BUSINESSES, PARSED_USERS
from ratingflow.plans.shared_sql import (
    RATING_MATRIX,
    MERGED_RATING_MATRIX,
    PROFILES,
    REQUESTS,
    REVIEWS,
    VALID_EVENTS,
    union_profiles_sql,
    pairs,
    predict_item_cf_sql,
    utc_date_sql,
)

CHANGED_SIMILARITIES = f"""
    SELECT item_a, item_b, coalesce(o.co_raters, 0) AS old_co_raters, coalesce(n.co_raters, 0) AS new_co_raters,
           coalesce(o.similarity, 0.5) AS old_similarity, coalesce(n.similarity, 0.5) AS new_similarity
    FROM ({pairs()}) o FULL JOIN ({pairs(MERGED_RATING_MATRIX)}) n USING (item_a, item_b)
    WHERE item_a <= item_b AND greatest(old_co_raters, new_co_raters) >= 10
      AND (old_co_raters <> new_co_raters OR abs(old_similarity - new_similarity) > 0.000001)
"""

PREDICTIONS_AFTER_EVENTS = predict_item_cf_sql(REQUESTS, MERGED_RATING_MATRIX)

STALE_PREDICTIONS = f"""
    WITH changed AS (
        SELECT user_id, count(*) AS ratings
        FROM ({RATING_MATRIX}) o FULL JOIN ({MERGED_RATING_MATRIX}) n USING (user_id, business_id)
        WHERE o.stars IS DISTINCT FROM n.stars GROUP BY user_id
    ), links AS (
        SELECT DISTINCT unnest([item_a, item_b]) AS business_id, unnest([item_b, item_a]) AS neighbour_id
        FROM ({CHANGED_SIMILARITIES}) WHERE abs(old_similarity - new_similarity) > 0.000001
    ), moved AS (
        SELECT request_id, count(*) AS neighbours
        FROM ({REQUESTS})
        JOIN (SELECT user_id, business_id AS neighbour_id FROM ({MERGED_RATING_MATRIX})) USING (user_id)
        JOIN links USING (business_id, neighbour_id)
        GROUP BY request_id
    )
    SELECT request_id, user_id, business_id,
           coalesce(ratings, 0) AS changed_ratings, coalesce(neighbours, 0) AS moved_neighbours
    FROM ({REQUESTS}) LEFT JOIN changed USING (user_id) LEFT JOIN moved USING (request_id)
    WHERE changed_ratings + moved_neighbours > 0
"""

CHANGED_PREDICTIONS = f"""
    SELECT request_id, o.user_id, o.business_id, o.prediction AS old_prediction, n.prediction AS new_prediction
    FROM ({predict_item_cf_sql(REQUESTS)}) o JOIN ({predict_item_cf_sql(REQUESTS, MERGED_RATING_MATRIX)}) n USING (request_id)
    WHERE abs(o.prediction - n.prediction) > 0.000001
"""


def _week_start_sql(timestamp_col: str) -> str:
    return f"CAST(date_trunc('week', {utc_date_sql(timestamp_col)}) AS DATE)"


_REQUESTS_BY_RUN = f"""
    SELECT request_id, user_id, business_id, {_week_start_sql("requested_at")} AS first_week,
           coalesce(first_week, DATE '0001-01-01') AS run
    FROM requests
"""

_MATRIX_BY_RUN = f"""
    SELECT run, user_id, business_id, coalesce(e.stars, m.stars) AS stars
    FROM (SELECT * FROM ({RATING_MATRIX}), (SELECT DISTINCT run FROM ({_REQUESTS_BY_RUN}))) m FULL JOIN (
        SELECT * FROM ({VALID_EVENTS}) JOIN (SELECT DISTINCT run FROM ({_REQUESTS_BY_RUN}))
        ON {_week_start_sql("received_at")} <= run
        QUALIFY row_number() OVER (PARTITION BY run, user_id, business_id ORDER BY rated_at DESC, event_id DESC) = 1
    ) e USING (run, user_id, business_id)
    WHERE e.kind IS DISTINCT FROM 'withdraw'
"""

FIRST_AND_CURRENT_PREDICTIONS = f"""
    SELECT request_id, f.user_id, f.business_id, first_week, f.prediction AS first_prediction, c.prediction
    FROM ({predict_item_cf_sql(_REQUESTS_BY_RUN, _MATRIX_BY_RUN, scope="run,")}) f
    JOIN ({predict_item_cf_sql(REQUESTS, MERGED_RATING_MATRIX)}) c USING (request_id)
"""

UPSERTED_PROFILES = f"""
    SELECT side, entity_id, coalesce(d.review_count, s.review_count) AS review_count,
           coalesce(d.mean_stars, s.mean_stars) AS mean_stars,
           CASE WHEN s.line_no IS NULL THEN 'inserted' WHEN d.line_no IS NULL THEN 'kept'
                WHEN d.review_count = s.review_count AND d.mean_stars = s.mean_stars THEN 'unchanged'
                ELSE 'updated' END AS outcome
    FROM ({PROFILES}) s FULL JOIN ({union_profiles_sql(PARSED_USERS, PARSED_BUSINESSES)}) d USING (side, entity_id)
"""

DAILY_SCORES = f"""
    SELECT coalesce(CAST({utc_date_sql("requested_at")} AS VARCHAR), 'unknown') AS request_day, count(*) AS written,
           avg(prediction) AS mean_score, min(prediction) AS min_score, max(prediction) AS max_score
    FROM ({predict_item_cf_sql("FROM requests")}) GROUP BY ALL
"""


def _review_stats_as_of_sql(entity_type: str) -> str:
    return f"""
        SELECT request_id, count(e.stars) AS {entity_type}_reviews, coalesce(avg(e.stars), 2.5) AS {entity_type}_mean
        FROM requests q LEFT JOIN ({REVIEWS}) e ON e.{entity_type}_id = q.{entity_type}_id AND received_at < requested_at
        GROUP BY request_id
    """


FEATURES_AS_OF = f"""
    SELECT * FROM ({_review_stats_as_of_sql("user")}) JOIN ({_review_stats_as_of_sql("business")}) USING (request_id)
"""
