"""Reference SQL for evaluating collaborative filtering."""

from itertools import product

from ratingflow.plans.collaborative_sql import TOP_NEIGHBOURS
from ratingflow.plans.shared_sql import (
    BUSINESS_MEANS,
    LABELLED_REQUESTS,
    RATING_MATRIX,
    REVIEWS,
    VALID_EVENTS,
    pairs,
    predict_item_cf_sql,
    predict_user_mean_sql,
    deduplicate_ratings_sql,
    utc_date_sql,
    assign_folds_sql,
)

_RMSE = "sqrt(avg(pow(prediction - stars, 2)))"
_ERROR_METRICS = f"{_RMSE} AS rmse, avg(abs(prediction - stars)) AS mae"

_PREDICTORS = {
    "item_cf": predict_item_cf_sql(LABELLED_REQUESTS),
    "user_mean": predict_user_mean_sql(LABELLED_REQUESTS),
    "business_mean": f"""
        SELECT stars, coalesce(mean_stars, 2.5) AS prediction
        FROM ({LABELLED_REQUESTS}) LEFT JOIN ({BUSINESS_MEANS}) USING (business_id)
    """,
    "global_mean": f"""
        SELECT stars, (SELECT coalesce(avg(stars), 2.5) FROM ({RATING_MATRIX})) AS prediction FROM ({LABELLED_REQUESTS})
    """,
}

PREDICTOR_ERRORS = " UNION ALL ".join(
    f"SELECT '{name}' AS predictor, count(*) AS labelled, {_ERROR_METRICS}, avg(prediction - stars) AS bias FROM ({query})"
    for name, query in _PREDICTORS.items()
)


def _count_buckets_sql(key: str) -> str:
    return f"""
        SELECT {key}, CASE WHEN count(*) < 10 THEN '1-9' WHEN count(*) <= 100 THEN '10-100' ELSE '101+' END AS band
        FROM ({RATING_MATRIX}) GROUP BY ALL
    """


SEGMENT_ERRORS = f"""
    WITH evidence AS (
        SELECT request_id FROM ({TOP_NEIGHBOURS}) JOIN requests USING (request_id)
        JOIN ({pairs()}) ON item_a = business_id AND item_b = neighbour_id WHERE correlation IS NOT NULL
    )
    SELECT coalesce(u.band, '0') AS user_band, coalesce(b.band, '0') AS business_band, count(*) AS labelled,
           count(*) FILTER (request_id IN (FROM evidence)) AS with_evidence,
           count(*) FILTER (round(prediction, 9) < 1) AS below_one, {_RMSE} AS rmse
    FROM ({predict_item_cf_sql(LABELLED_REQUESTS)})
    LEFT JOIN ({_count_buckets_sql("user_id")}) u USING (user_id) LEFT JOIN ({_count_buckets_sql("business_id")}) b USING (business_id)
    GROUP BY u.band, b.band
"""

_LABELLED_PAIRS = deduplicate_ratings_sql(
    f"{LABELLED_REQUESTS} AND user_id IS NOT NULL AND business_id IS NOT NULL"
)

RANKING_QUALITY = f"""
    SELECT user_id, count(*) AS candidates, count(*) FILTER (stars >= 4) AS liked,
           count(*) FILTER (stars >= 4 AND place <= 10) / least(10, count(*)) AS precision_at_10,
           coalesce(sum(1 / log2(place + 1)) FILTER (stars >= 4 AND place <= 10), 0)
               / sum(1 / log2(best_place + 1)) FILTER (stars >= 4 AND best_place <= 10) AS ndcg_at_10
    FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 9) DESC, business_id) AS place,
               row_number() OVER (PARTITION BY user_id ORDER BY stars DESC) AS best_place
        FROM ({predict_item_cf_sql(_LABELLED_PAIRS)})
    ) GROUP BY user_id HAVING count(*) >= 2
"""

NEIGHBOURHOOD_ERRORS = " UNION ALL ".join(f"""
    SELECT {min_co_raters} AS min_co_raters, {rho} AS rho, {k} AS k, count(*) AS labelled, {_ERROR_METRICS}
    FROM ({predict_item_cf_sql(LABELLED_REQUESTS, RATING_MATRIX, min_co_raters, rho, k)})
    """ for min_co_raters, rho, k in product((5, 10, 20), (1, 2, 3), (20, 50, 100)))

_TRAINING_FOLDS = "SELECT user_id, business_id, stars, range AS fold FROM folds, range(5) WHERE range <> folds.fold"

FOLD_ERRORS = f"""
    WITH folds AS MATERIALIZED ({assign_folds_sql(RATING_MATRIX)})
    SELECT fold, count(*) AS held_out, {_ERROR_METRICS}
    FROM ({predict_item_cf_sql("FROM folds", _TRAINING_FOLDS, scope="fold,")}) GROUP BY fold
"""

LEAVE_ONE_OUT_PREDICTIONS = f"""
    WITH others AS (
        SELECT user_id, x.business_id, y.business_id AS neighbour_id, y.stars, count(*) OVER rest AS n,
               sum(x.stars) OVER rest AS sx, sum(y.stars) OVER rest AS sy,
               sum(x.stars * x.stars) OVER rest AS sxx, sum(y.stars * y.stars) OVER rest AS syy,
               sum(x.stars * y.stars) OVER rest AS sxy
        FROM ({RATING_MATRIX}) x JOIN ({RATING_MATRIX}) y USING (user_id) WHERE x.business_id <> y.business_id
        WINDOW rest AS (
            PARTITION BY x.business_id, y.business_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
        )
    ), closest AS (
        SELECT *, pow(CASE WHEN n >= 10 AND n * sxy <> sx * sy
                           THEN (n * sxy - sx * sy) / sqrt((n * sxx - sx * sx) * (n * syy - sy * sy))
                           ELSE 0.5 END, 3) AS weight
        FROM others
        QUALIFY row_number() OVER (
            PARTITION BY user_id, business_id ORDER BY round(weight, 12) DESC, neighbour_id
        ) <= 100
    )
    SELECT user_id, business_id, m.stars, coalesce(sum(weight * c.stars) / sum(abs(weight)), 2.5) AS prediction,
           CAST(count(weight) AS INTEGER) AS neighbours
    FROM ({RATING_MATRIX}) m LEFT JOIN closest c USING (user_id, business_id) GROUP BY ALL
"""


def _weekly_error_sql(predictions_sql: str, rmse_alias: str) -> str:
    return f"SELECT week_start, count(*) AS scored, {_RMSE} AS {rmse_alias} FROM ({predictions_sql}) GROUP BY week_start"


WEEKLY_ERRORS = f"""
    WITH asked AS MATERIALIZED (
        SELECT user_id, business_id, stars,
               CAST(date_trunc('week', {utc_date_sql("received_at")}) AS DATE) AS week_start FROM ({REVIEWS})
    ), weeks AS (SELECT DISTINCT week_start FROM asked), applied AS (
        SELECT * FROM weeks JOIN ({VALID_EVENTS}) ON {utc_date_sql("received_at")} < week_start
        QUALIFY row_number() OVER (
            PARTITION BY week_start, user_id, business_id ORDER BY rated_at DESC, event_id DESC
        ) = 1
    ), refreshed AS MATERIALIZED (
        SELECT week_start, user_id, business_id, coalesce(e.stars, m.stars) AS stars
        FROM (FROM weeks, ({RATING_MATRIX})) m FULL JOIN applied e USING (week_start, user_id, business_id)
        WHERE e.kind IS DISTINCT FROM 'withdraw'
    )
    SELECT * FROM ({_weekly_error_sql(predict_item_cf_sql("FROM asked"), "frozen_rmse")})
    JOIN ({_weekly_error_sql(predict_item_cf_sql("FROM asked", "FROM refreshed", scope="week_start,"), "refreshed_rmse")})
    USING (week_start, scored)
"""
