"""Shared SQL fragments for the reference queries, written for clarity rather than performance."""

VALID_RATINGS = """
    SELECT user_id, business_id, stars FROM ratings
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND isfinite(stars)
"""


def deduplicate_ratings_sql(ratings: str) -> str:
    """Return SQL that deduplicates ratings, keeping the highest rating per user and business."""
    return f"SELECT user_id, business_id, max(stars) AS stars FROM ({ratings}) GROUP BY ALL"


RATING_MATRIX = deduplicate_ratings_sql(VALID_RATINGS)

REQUESTS = "SELECT request_id, user_id, business_id FROM requests"

LABELLED_REQUESTS = (
    "SELECT request_id, user_id, business_id, stars FROM requests WHERE isfinite(stars)"
)

VALID_EVENTS = """
    SELECT DISTINCT * FROM rating_events
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND rated_at IS NOT NULL
      AND (kind = 'withdraw' OR (kind = 'rate' AND isfinite(stars)))
"""

REVIEWS = f"SELECT * FROM ({VALID_EVENTS}) WHERE kind = 'rate'"


def _latest_profiles_sql(table: str, key_col: str, mean_col: str) -> str:
    return f"""
        SELECT * FROM {table} WHERE {key_col} IS NOT NULL AND review_count IS NOT NULL AND isfinite({mean_col})
        QUALIFY line_no = max(line_no) OVER (PARTITION BY {key_col})
    """


USER_PROFILES = _latest_profiles_sql("user_profiles", "user_id", "average_stars")

BUSINESS_PROFILES = _latest_profiles_sql("business_profiles", "business_id", "stars")


def union_profiles_sql(users: str, businesses: str) -> str:
    """Return SQL that unions deduplicated user and business profiles under a common schema."""
    return f"""
        SELECT 'user' AS side, user_id AS entity_id, review_count, average_stars AS mean_stars, line_no
        FROM ({users})
        UNION ALL SELECT 'business', business_id, review_count, stars, line_no FROM ({businesses})
    """


PROFILES = union_profiles_sql(USER_PROFILES, BUSINESS_PROFILES)


def explode_by_entity_sql(ratings: str) -> str:
    """Return SQL that emits two rows per rating, one keyed by user and one keyed by business."""
    return f"""
        SELECT 'user' AS side, user_id AS entity_id, stars FROM ({ratings})
        UNION ALL SELECT 'business', business_id, stars FROM ({ratings})
    """


def assign_folds_sql(ratings: str) -> str:
    """Return SQL that hashes each rating into one of five folds. DuckDB has no CRC-32, so it is computed bitwise."""
    return f"""
        SELECT user_id, business_id, stars, CAST(xor(list_reduce(
            [4294967295] || flatten([
                [(CAST('0x' || digits[i:i + 1] AS BIGINT) >> shift) & 1 FOR shift IN range(8)]
                FOR i IN range(1, length(digits), 2)
            ]),
            lambda crc, next_bit: xor(crc >> 1, 3988292384 * xor(crc & 1, next_bit))
        ), 4294967295) % 5 AS INTEGER) AS fold
        FROM (SELECT *, hex(user_id || ',' || business_id) AS digits FROM ({ratings}))
    """


def utc_date_sql(timestamp_col: str) -> str:
    """Return a SQL expression for the UTC date of a timestamp."""
    return f"CAST(make_timestamp(epoch_us({timestamp_col})) AS DATE)"


def latest(events: str) -> str:
    """Return SQL for the latest event per user and business, breaking ties by highest ``event_id``."""
    return f"""
        SELECT * FROM ({events})
        QUALIFY row_number() OVER (PARTITION BY user_id, business_id ORDER BY rated_at DESC, event_id DESC) = 1
    """


MERGED_RATING_MATRIX = f"""
    SELECT user_id, business_id, coalesce(e.stars, m.stars) AS stars, e.event_id
    FROM ({RATING_MATRIX}) m FULL JOIN ({latest(VALID_EVENTS)}) e USING (user_id, business_id)
    WHERE e.kind IS DISTINCT FROM 'withdraw'
"""


def pairs(
    matrix: str = RATING_MATRIX, min_co_raters: int = 10, rho: int = 3, scope: str = ""
) -> str:
    """Return SQL for all ordered pairs of co-rated businesses, with their similarity and weight.

    ``correlation`` is null where the fallback similarity applies. ``scope`` is a column name followed
    by a comma; it is added to the join and grouping keys so that several matrices are processed independently.
    """
    return f"""
        SELECT *, CASE WHEN co_raters >= {min_co_raters} AND c <> 0 THEN c / sqrt(vx * vy) END AS correlation,
               coalesce(correlation, 0.5) AS similarity, sign(similarity) * pow(abs(similarity), {rho}) AS weight
        FROM (
            SELECT {scope} x.business_id AS item_a, y.business_id AS item_b, count(*) AS co_raters,
                   avg(x.stars) AS mean_a, avg(y.stars) AS mean_b,
                   count(*) * sum(x.stars * y.stars) - sum(x.stars) * sum(y.stars) AS c,
                   count(*) * sum(x.stars * x.stars) - sum(x.stars) * sum(x.stars) AS vx,
                   count(*) * sum(y.stars * y.stars) - sum(y.stars) * sum(y.stars) AS vy
            FROM ({matrix}) x JOIN ({matrix}) y USING ({scope} user_id) GROUP BY ALL
        )
    """


def neighbours(
    requests: str,
    matrix: str = RATING_MATRIX,
    min_co_raters: int = 10,
    rho: int = 3,
    scope: str = "",
) -> str:
    """Return SQL that weights and ranks every business rated by the user of each requested pair."""
    return f"""
        SELECT {scope} user_id, item_a AS business_id, item_b AS neighbour_id, stars, correlation,
               coalesce(p.weight, pow(0.5, {rho})) AS weight,
               CAST(row_number() OVER (
                   PARTITION BY {scope} user_id, item_a
                   ORDER BY round(coalesce(p.weight, pow(0.5, {rho})), 12) DESC, item_b
               ) AS INTEGER) AS neighbour_rank
        FROM (SELECT DISTINCT {scope} user_id, business_id AS item_a FROM ({requests})) q
        JOIN (SELECT {scope} user_id, business_id AS item_b, stars FROM ({matrix})) h USING ({scope} user_id)
        LEFT JOIN ({pairs(matrix, min_co_raters, rho, scope)}) p USING ({scope} item_a, item_b)
    """


def predict_item_cf_sql(
    requests: str,
    matrix: str = RATING_MATRIX,
    min_co_raters: int = 10,
    rho: int = 3,
    k: int = 100,
    scope: str = "",
) -> str:
    """Return SQL that adds an item-based collaborative filtering ``prediction`` to each request."""
    # Wrap the business id in a list for a null-safe join, so a null id is scored like any other unrated business.
    return f"""
        SELECT q.* EXCLUDE (asked), coalesce(s.score, 2.5) AS prediction
        FROM (SELECT *, [business_id] AS asked FROM ({requests})) q LEFT JOIN (
            SELECT {scope} user_id, [business_id] AS asked, sum(weight * stars) / sum(abs(weight)) AS score
            FROM ({neighbours(requests, matrix, min_co_raters, rho, scope)})
            WHERE neighbour_rank <= {k} GROUP BY ALL
        ) s USING ({scope} user_id, asked)
    """


def predict_user_mean_sql(requests: str, matrix: str = RATING_MATRIX) -> str:
    """Return SQL that adds a ``prediction`` to each request: the mean of its user's first 100 ratings by business id."""
    return f"""
        SELECT q.*, coalesce(s.score, 2.5) AS prediction
        FROM ({requests}) q LEFT JOIN (
            SELECT user_id, avg(stars) AS score FROM (
                SELECT * FROM ({matrix})
                QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY business_id) <= 100
            ) GROUP BY ALL
        ) s USING (user_id)
    """


BUSINESS_MEANS = f"SELECT business_id, count(*) AS raters, avg(stars) AS mean_stars FROM ({RATING_MATRIX}) GROUP BY ALL"
