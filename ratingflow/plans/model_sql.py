"""Reference SQL for the profile features."""

from ratingflow.plans.shared_sql import (
    BUSINESS_PROFILES,
    RATING_MATRIX,
    PROFILES,
    USER_PROFILES,
    VALID_RATINGS,
    union_profiles_sql,
    explode_by_entity_sql,
)

TRAINED_PROFILES = f"SELECT * FROM ({PROFILES}) SEMI JOIN ({explode_by_entity_sql(RATING_MATRIX)}) USING (side, entity_id)"

TRAINING_FEATURES = f"""
    SELECT user_id, business_id, u.review_count AS user_review_count, u.average_stars AS user_average_stars,
           b.review_count AS business_review_count, b.stars AS business_stars, r.stars AS label
    FROM ({VALID_RATINGS}) r JOIN ({USER_PROFILES}) u USING (user_id)
    JOIN ({BUSINESS_PROFILES}) b USING (business_id)
"""

SCORING_FEATURES = f"""
    SELECT request_id, user_id, business_id,
           coalesce(u.review_count, 0) AS user_review_count, coalesce(u.mean_stars, 2.5) AS user_average_stars,
           coalesce(b.review_count, 0) AS business_review_count, coalesce(b.mean_stars, 2.5) AS business_stars,
           [user_review_count, user_average_stars, business_review_count, business_stars] AS features
    FROM requests
    LEFT JOIN ({TRAINED_PROFILES}) u ON u.side = 'user' AND u.entity_id = user_id
    LEFT JOIN ({TRAINED_PROFILES}) b ON b.side = 'business' AND b.entity_id = business_id
"""

PROFILE_PROBLEMS = f"""
    WITH profile_rows AS (
        SELECT * FROM ({union_profiles_sql("FROM user_profiles", "FROM business_profiles")}) WHERE entity_id IS NOT NULL
    ), valid AS (SELECT * FROM profile_rows WHERE review_count IS NOT NULL AND isfinite(mean_stars)),
    degrees AS (SELECT side, entity_id, count(*) AS rated FROM ({explode_by_entity_sql(RATING_MATRIX)}) GROUP BY ALL),
    problems AS (
        SELECT side, entity_id, 'missing' AS problem FROM degrees ANTI JOIN profile_rows USING (side, entity_id)
        UNION SELECT side, entity_id, 'invalid' FROM profile_rows ANTI JOIN valid USING (side, entity_id)
        UNION SELECT side, entity_id, 'conflicting' FROM valid GROUP BY side, entity_id
              HAVING count(DISTINCT (review_count, mean_stars)) > 1
        UNION SELECT side, entity_id, 'unrated' FROM valid ANTI JOIN degrees USING (side, entity_id)
        UNION SELECT side, entity_id, 'undercount' FROM ({PROFILES}) JOIN degrees USING (side, entity_id)
              WHERE review_count < rated
    )
    SELECT side, entity_id, problem, coalesce(rated, 0) AS rated
    FROM problems LEFT JOIN degrees USING (side, entity_id)
"""
