"""Reference SQL for the file readers and the collaborative filtering jobs."""

from ratingflow.plans.shared_sql import (
    BUSINESS_PROFILES,
    RATING_MATRIX,
    USER_PROFILES,
    predict_item_cf_sql,
    predict_user_mean_sql,
    deduplicate_ratings_sql,
    assign_folds_sql,
)


def _is_header(table: str) -> str:
    return f"line IN ('user_id,business_id,stars', (SELECT arg_min(line, line_no) FROM {table}))"


def _lines_with_ids(table: str) -> str:
    return f"""
        SELECT line_no, line, fields[1] AS user_id, fields[2] AS business_id, fields[3] AS third
        FROM (SELECT *, string_split(line, ',') AS fields FROM {table})
        WHERE fields[1] <> '' AND fields[2] <> ''
    """


THIRD_FIELD_AS_NUMBER = r"""
    CASE WHEN regexp_full_match(third, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
         THEN TRY_CAST(third AS DOUBLE) END
"""

VALID_RATING_LINES = f"""
    SELECT *, {THIRD_FIELD_AS_NUMBER} AS stars FROM ({_lines_with_ids("rating_lines")}) WHERE isfinite(stars)
"""

PARSED_RATINGS = f"""
    SELECT line_no, user_id, business_id, stars FROM ({VALID_RATING_LINES})
    WHERE NOT {_is_header("rating_lines")}
"""

PARSED_REQUESTS = f"""
    SELECT line_no, user_id, business_id FROM ({_lines_with_ids("request_lines")})
    WHERE NOT {_is_header("request_lines")}
"""

NUMBERED_REQUESTS = f"SELECT row_number() OVER (ORDER BY line_no) - 1 AS request_id, * FROM ({PARSED_REQUESTS})"


def valid_profile_lines(table: str, key: str, mean_col: str) -> str:
    """Return SQL that selects lines holding a JSON object with an id, an integer count and a finite mean."""
    return f"""
        SELECT doc ->> '$.{key}' AS {key}, TRY_CAST(doc ->> '$.review_count' AS BIGINT) AS review_count,
               TRY_CAST(doc ->> '$.{mean_col}' AS DOUBLE) AS {mean_col}, line_no
        FROM (SELECT line_no, CASE WHEN json_valid(line) THEN line END AS doc FROM {table})
        WHERE json_type(doc, '$.{key}') = 'VARCHAR' AND {key} <> ''
          AND json_type(doc, '$.review_count') IN ('BIGINT', 'UBIGINT') AND review_count IS NOT NULL
          AND json_type(doc, '$.{mean_col}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite({mean_col})
    """


VALID_USER_LINES = valid_profile_lines("user_lines", "user_id", "average_stars")

VALID_BUSINESS_LINES = valid_profile_lines("business_lines", "business_id", "stars")

PARSED_USERS = f"SELECT * FROM ({VALID_USER_LINES}) QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id)"

PARSED_BUSINESSES = f"""
    SELECT * FROM ({VALID_BUSINESS_LINES}) QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
"""


def _line_counts_sql(table: str, valid_lines_sql: str, key: str, is_csv: bool) -> str:
    lacks_profile = f"""
        user_id NOT IN (SELECT user_id FROM ({VALID_USER_LINES}))
        OR business_id NOT IN (SELECT business_id FROM ({VALID_BUSINESS_LINES}))
    """
    return f"""
        SELECT '{table}' AS input_name, total_lines, header_lines,
               total_lines - header_lines - good_lines AS bad_lines,
               good_lines, distinct_keys, lines_without_profile
        FROM (SELECT count(*) AS total_lines,
                     count(*) FILTER ({_is_header(table) if is_csv else "false"}) AS header_lines FROM {table}),
             (SELECT count(*) AS good_lines, count(DISTINCT {key}) AS distinct_keys,
                     count(*) FILTER ({lacks_profile if is_csv else "false"}) AS lines_without_profile
              FROM ({valid_lines_sql}))
    """


LINE_COUNTS = " UNION ALL ".join(
    [
        _line_counts_sql(
            "rating_lines", PARSED_RATINGS, "(user_id, business_id)", is_csv=True
        ),
        _line_counts_sql(
            "request_lines", PARSED_REQUESTS, "(user_id, business_id)", is_csv=True
        ),
        _line_counts_sql("user_lines", VALID_USER_LINES, "user_id", is_csv=False),
        _line_counts_sql(
            "business_lines", VALID_BUSINESS_LINES, "business_id", is_csv=False
        ),
    ]
)

ITEM_CF_BY_LINE = predict_item_cf_sql(
    PARSED_REQUESTS, deduplicate_ratings_sql(PARSED_RATINGS)
)

USER_MEAN_BY_LINE = predict_user_mean_sql(
    PARSED_REQUESTS, deduplicate_ratings_sql(PARSED_RATINGS)
)

GRADED_PREDICTIONS = f"""
    SELECT count(*) AS request_rows, count(*) AS prediction_rows, CAST(0 AS BIGINT) AS mismatched,
           count(miss) AS labelled, sqrt(avg(miss * miss)) AS rmse, avg(miss) AS mae,
           {", ".join(f"count(*) FILTER (floor(round(miss, 9)) = {bucket}) AS off_{bucket}" for bucket in range(4))},
           count(*) FILTER (round(miss, 9) >= 4) AS off_4
    FROM (
        SELECT {THIRD_FIELD_AS_NUMBER} AS stars, CASE WHEN isfinite(stars) THEN abs(prediction - stars) END AS miss
        FROM ({ITEM_CF_BY_LINE}) JOIN ({_lines_with_ids("request_lines")}) USING (line_no)
    )
"""

_WRITABLE_RATINGS = rf"""
    FROM ({RATING_MATRIX}) WHERE regexp_full_match(user_id, '[^,\r\n]+') AND regexp_full_match(business_id, '[^,\r\n]+')
"""

SPLIT_RATINGS = f"""
    WITH marked AS (
        SELECT *, user_id IN (SELECT user_id FROM ({USER_PROFILES}))
                  AND business_id IN (SELECT business_id FROM ({BUSINESS_PROFILES})) AS has_profiles
        FROM ({assign_folds_sql(_WRITABLE_RATINGS)})
    ), assigned AS (
        SELECT user_id, business_id, stars, CASE
            WHEN NOT has_profiles THEN 'no_profile'
            WHEN fold = 0 AND bool_or(has_profiles AND fold > 0) OVER (PARTITION BY user_id) THEN 'held_out'
            ELSE 'training'
        END AS assigned_to
        FROM marked
    )
    SELECT *, CASE WHEN assigned_to = 'held_out'
        THEN row_number() OVER (PARTITION BY assigned_to ORDER BY user_id, business_id) - 1
    END AS request_id
    FROM assigned
"""
