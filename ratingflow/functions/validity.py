"""Row validation. Each ``*_rejection_reason`` expression returns why a row is invalid, or null if it is valid."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers and false for null, infinities and NaN (which Spark orders above infinity)."""
    return isnotnull(value) & (F.abs(value) < float("inf"))


def first_failure_reason(checks: dict[str, Column]) -> Column:
    """Return the first reason whose failure condition is true, or null if all checks pass."""
    return coalesce(*[when(failed, lit(reason)) for reason, failed in checks.items()])


def rating_rejection_reason() -> Column:
    """Validate that a rating has both ids and a finite ``stars`` value. The range is not checked."""
    return first_failure_reason(
        {
            "missing user_id": isnull("user_id"),
            "missing business_id": isnull("business_id"),
            "stars is not a finite number": ~is_finite("stars"),
        }
    )


def event_rejection_reason() -> Column:
    """Validate that an event has both ids and a timestamp, and is a withdrawal or a rating with finite ``stars``."""
    kind = col("kind")
    return first_failure_reason(
        {
            "missing user_id": isnull("user_id"),
            "missing business_id": isnull("business_id"),
            "missing rated_at": isnull("rated_at"),
            "unknown kind": kind.isNull() | ~kind.isin("rate", "withdraw"),
            "stars is not a finite number": (kind == "rate") & ~is_finite("stars"),
        }
    )
