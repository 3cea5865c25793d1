"""Reference SQL for the individual steps of the prediction pipelines."""

from ratingflow.plans.collaborative_sql import (
    CENTRED_CO_RATINGS,
    ITEM_CF_PREDICTIONS,
    SIMILARITY_TABLE,
    USER_MEAN_PREDICTIONS,
)
from ratingflow.plans.files_sql import THIRD_FIELD_AS_NUMBER
from ratingflow.plans.model_sql import TRAINING_FEATURES
from ratingflow.plans.shared_sql import (
    BUSINESS_MEANS,
    BUSINESS_PROFILES,
    RATING_MATRIX,
    USER_PROFILES,
    VALID_RATINGS,
    pairs,
)

LINES_WITHOUT_FIRST_LINE_HEADER = """
    SELECT line_no, line FROM request_lines WHERE line <> (SELECT arg_min(line, line_no) FROM request_lines)
"""

LINES_WITHOUT_LITERAL_HEADER = (
    "SELECT line_no, line FROM rating_lines WHERE line <> 'user_id,business_id,stars'"
)

TEXT_FIELDS = """
    SELECT line_no, fields[1] AS user_id, fields[2] AS business_id, fields[3] AS stars
    FROM (SELECT line_no, string_split(line, ',') AS fields FROM rating_lines)
"""

RATING_LABELS = f"""
    SELECT line_no, third AS stars, {THIRD_FIELD_AS_NUMBER} AS label
    FROM (SELECT line_no, stars AS third FROM ({TEXT_FIELDS}))
"""

REQUESTED_PAIRS = "SELECT user_id, business_id FROM requests WHERE user_id IS NOT NULL AND business_id IS NOT NULL"

REQUEST_POSITIONS = """
    SELECT request_id, user_id, business_id, row_number() OVER (ORDER BY request_id) - 1 AS position FROM requests
"""

DISTINCT_RATINGS = f"SELECT DISTINCT * FROM ({VALID_RATINGS})"

RATED_USERS = f"SELECT DISTINCT user_id FROM ({VALID_RATINGS})"

RATED_BUSINESSES = f"SELECT DISTINCT business_id FROM ({VALID_RATINGS})"

USER_FEATURES = f"""
    SELECT user_id, review_count AS user_review_count, average_stars AS user_average_stars FROM ({USER_PROFILES})
"""

BUSINESS_FEATURES = f"""
    SELECT business_id, review_count AS business_review_count, stars AS business_stars FROM ({BUSINESS_PROFILES})
"""

TRAINED_USERS = f"""
    SELECT user_id, review_count, average_stars, line_no FROM ({USER_PROFILES}) WHERE user_id IN ({RATED_USERS})
"""

TRAINED_BUSINESSES = f"""
    SELECT business_id, review_count, stars, line_no FROM ({BUSINESS_PROFILES})
    WHERE business_id IN ({RATED_BUSINESSES})
"""

TRAINING_VECTORS = f"""
    SELECT user_id, business_id,
           [user_review_count, user_average_stars, business_review_count, business_stars] AS features, label
    FROM ({TRAINING_FEATURES})
"""

PAIR_SUMS = f"""
    SELECT x.business_id AS item_a, y.business_id AS item_b, count(*) AS co_raters,
           sum(x.stars) AS sum_x, sum(y.stars) AS sum_y, sum(x.stars * x.stars) AS sum_xx,
           sum(y.stars * y.stars) AS sum_yy, sum(x.stars * y.stars) AS sum_xy
    FROM ({RATING_MATRIX}) x JOIN ({RATING_MATRIX}) y USING (user_id)
    WHERE x.business_id <= y.business_id GROUP BY ALL HAVING count(*) >= 10
"""

COMMON_RATERS = f"""
    SELECT item_a, item_b, piece, list(user_id ORDER BY user_id) AS raters FROM (
        SELECT *, (row_number() OVER (PARTITION BY item_a, item_b ORDER BY user_id) - 1) // 1000 AS piece
        FROM ({CENTRED_CO_RATINGS})
    ) GROUP BY ALL
"""

CO_RATED_MEANS = (
    f"SELECT item_a, item_b, co_raters, mean_a, mean_b FROM ({SIMILARITY_TABLE})"
)

CENTRED_SUMS = f"""
    SELECT item_a, item_b, sum(centred_a * centred_b) AS dot_product,
           sqrt(sum(centred_a * centred_a)) AS norm_a, sqrt(sum(centred_b * centred_b)) AS norm_b
    FROM ({CENTRED_CO_RATINGS}) GROUP BY ALL
"""

FALLBACK_PAIRS = f"""
    SELECT item_a, item_b, similarity, correlation IS NULL AS is_fallback FROM ({pairs()})
    WHERE item_a <= item_b AND co_raters >= 10
"""

AMPLIFIED_WEIGHTS = (
    f"SELECT item_a, item_b, similarity, weight FROM ({SIMILARITY_TABLE})"
)

CANDIDATE_RATINGS = f"""
    SELECT request_id, m.business_id AS neighbour_id, m.stars FROM requests JOIN ({RATING_MATRIX}) m USING (user_id)
"""

CANDIDATES = f"SELECT request_id, neighbour_id FROM ({CANDIDATE_RATINGS})"

CANDIDATE_WEIGHTS = f"""
    SELECT request_id, neighbour_id, coalesce(weight, 0.125) AS weight
    FROM ({CANDIDATES}) JOIN requests USING (request_id)
    LEFT JOIN ({pairs()}) ON item_a = business_id AND item_b = neighbour_id
"""

PAIR_SCORES = f"""
    SELECT user_id, business_id, max(prediction) AS score FROM ({ITEM_CF_PREDICTIONS})
    WHERE user_id IN ({RATED_USERS}) AND business_id IN ({RATED_BUSINESSES}) GROUP BY ALL
"""

BUSINESS_MEAN_PREDICTIONS = f"""
    SELECT request_id, user_id, business_id, coalesce(mean_stars, 2.5) AS prediction
    FROM requests LEFT JOIN ({BUSINESS_MEANS}) USING (business_id)
"""

ALIGNED_PREDICTIONS = f"""
    SELECT request_id, m.user_id, m.business_id, m.prediction AS model_score, c.prediction AS cf_score
    FROM ({BUSINESS_MEAN_PREDICTIONS}) m JOIN ({ITEM_CF_PREDICTIONS}) c USING (request_id)
"""

BLENDED_PREDICTIONS = f"SELECT *, 0.9 * model_score + 0.1 * cf_score AS prediction FROM ({ALIGNED_PREDICTIONS})"

ORDERED_PREDICTIONS = f"{USER_MEAN_PREDICTIONS} ORDER BY request_id"

PREDICTION_LINES = f"""
    SELECT request_id, concat(user_id, ',', business_id, ',', prediction) AS line FROM ({USER_MEAN_PREDICTIONS})
"""

PREDICTION_FILE = f"""
    SELECT CAST(1 AS BIGINT) AS line_no, 'user_id,business_id,prediction' AS line
    UNION ALL SELECT 1 + row_number() OVER (ORDER BY request_id), line FROM ({PREDICTION_LINES})
"""
