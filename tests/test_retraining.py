"""A candidate model is promoted only if it is strictly better, and promotion is atomic."""

import pytest

from ratingflow.jobs.models import ModelStore
from ratingflow.settings import Boosting
from ratingflow.sources.outputs import BadInputError, Quarantine
from tests.stops import stopped_while_writing
from tests.support import (
    BUSINESS_PROFILE_SCHEMA,
    USER_PROFILE_SCHEMA,
    create_df,
    collect_in_request_order,
    create_requests_df,
    collect_sorted,
)


def test_model_versions_are_compared_on_pairs_held_out_from_both(spark, tmp_path):
    users = create_df(spark, [(1, "u", 1, 4.0), (2, "v", 1, 4.0)], USER_PROFILE_SCHEMA)
    businesses = create_df(
        spark, [(1, "a", 1, 3.0), (2, "b", 1, 3.0)], BUSINESS_PROFILE_SCHEMA
    )
    request_rows = [
        ("u", "a", 1.0),
        ("v", "b", 1.0),
        ("u", "b", 4.0),
        ("u", "b", 4.0),
        (None, "a", 4.0),
        ("v", "a", None),
    ]
    requests = create_df(spark, request_rows, "ratings")

    def retrain(ratings, **options):
        store = ModelStore(spark, str(tmp_path))
        return collect_sorted(
            store.retrain(
                create_df(spark, ratings, "ratings"),
                users,
                businesses,
                requests,
                **options
            )
        )

    def predict_with_active_model():
        model = ModelStore(spark, str(tmp_path)).in_service()
        return collect_in_request_order(
            model.predict(create_requests_df(spark, [("u", "b")]))
        )

    retrain([("u", "a", 2.0), ("u", "a", 2.0)], settings=Boosting(trees=2))
    lower_error_ratings = [("v", "b", 3.5), ("ghost", "b", 1.0)]
    with pytest.raises(BadInputError, match="ghost"):
        retrain(lower_error_ratings, quarantine=Quarantine(strict=True))
    with stopped_while_writing("decisions", 1):
        retrain(lower_error_ratings)
    assert predict_with_active_model() == [2.0]

    assert retrain(lower_error_ratings) == [
        ("candidate", 1, 3.5, 3, 3, 0.5, 0.5, True),
        ("current", 2, 2.0, 3, 3, 2.0, 2.0, False),
    ]
    equal_error_ratings = [("u", "a", 4.5), ("v", "b", 4.5)]
    assert retrain(equal_error_ratings) == [
        ("candidate", 2, 4.5, 3, 1, 0.5, 0.5, False),
        ("current", 1, 3.5, 3, 3, 0.5, 0.5, True),
    ]
    assert retrain([])[0] == ("candidate", 0, None, 4, 4, None, None, False)
    assert predict_with_active_model() == [3.5]
