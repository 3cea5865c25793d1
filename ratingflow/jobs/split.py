"""Split rating and profile tables into the training data folder and held-out request file used by the predictors."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    crc32,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from ratingflow.functions.parsing import format_prediction
from ratingflow.functions.validity import first_failure_reason, rating_rejection_reason
from ratingflow.operators.joins import balanced_lookup, skew_aware_lookups
from ratingflow.operators.profiles import resolve_profiles
from ratingflow.operators.ratings import PAIR_KEYS, explode_by_entity, resolve_ratings
from ratingflow.session import run_concurrently
from ratingflow.sides import (
    BUSINESS,
    ENTITY_KEY_COLUMNS,
    ENTITY_TYPES,
    USER,
    EntityType,
)
from ratingflow.sources.delivery import (
    RATING_HEADER,
    FileOptions,
    profile_schema,
    read_labelled_requests,
    read_ratings,
)
from ratingflow.sources.folders import join_path
from ratingflow.sources.outputs import require_safe_output, write_lines
from ratingflow.sources.scratch import materialize

# Readers treat this character as an encoding marker when it appears at the start of a file.
_BYTE_ORDER_MARK = "\ufeff"


def split_dataset_job(
    ratings: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    folder: str,
    request_file: str,
    options: FileOptions = FileOptions(),
    folds: int = 5,
) -> DataFrame:
    """Write the training ratings and all profiles to ``folder``, holding out about one rating in ``folds`` as requests.

    The split depends only on the ids, and every held-out user keeps at least one training rating. Ratings that cannot
    be written as a CSV line, and ids without a profile, are quarantined next to the folder; in strict mode the job
    fails on them before writing anything. A rerun overwrites the existing files.

    Returns all retained ratings, with those written to a file read back from it. ``assigned_to`` is ``training``,
    ``held_out`` or ``no_profile``, and ``request_id`` is a held-out rating's position in the request file.
    """
    spark = ratings.sparkSession
    quarantine = options.quarantine(folder)
    names = options.names
    paths = [
        join_path(folder, name.replace("*", ""))
        for name in (names.rating_file, names.user_file, names.business_file)
    ]
    for path in paths:
        require_safe_output(spark, path)
    require_safe_output(spark, request_file, inputs=paths)

    validated_df = ratings.select(
        *PAIR_KEYS, "stars", _csv_rejection_reason().alias("reason")
    )
    _, valid_df, *profile_dfs = run_concurrently(
        spark,
        lambda: quarantine.hold("ratings", validated_df.filter(isnotnull("reason"))),
        lambda: materialize(resolve_ratings(validated_df.filter(isnull("reason")))),
        partial(_get_current_profiles, users, USER),
        partial(_get_current_profiles, businesses, BUSINESS),
    )
    profile_flags = {
        side.key: df.select(side.key, lit(True).alias(side.name))
        for side, df in zip(ENTITY_TYPES, profile_dfs)
    }
    flagged_df = materialize(
        skew_aware_lookups(valid_df, "left", **profile_flags).fillna(False)
    )
    _, assigned_df = run_concurrently(
        spark,
        lambda: quarantine.hold("missing_profiles", _find_missing_profiles(flagged_df)),
        lambda: _assign_splits(flagged_df, folds),
    )

    def write_split(split_name: str, path: str, sort_columns: list[str]) -> None:
        line = format_prediction(*map(col, (*PAIR_KEYS, "stars")))
        # Any line may start a part file. Prepending a header, which readers skip, preserves an id's leading BOM.
        safe_line = when(
            line.startswith(_BYTE_ORDER_MARK), concat(lit(f"{RATING_HEADER}\n"), line)
        ).otherwise(line)
        split_df = assigned_df.filter(col("assigned_to") == split_name)
        write_lines(
            split_df, safe_line, path, RATING_HEADER, sort_columns, options.single_file
        )

    json_line = to_json(struct("*"))
    run_concurrently(
        spark,
        partial(write_split, "training", paths[0], []),
        partial(write_split, "held_out", request_file, PAIR_KEYS),
        *[
            partial(write_lines, df, json_line, path, single_file=options.single_file)
            for df, path in zip(profile_dfs, paths[1:])
        ],
    )
    training_df, held_out_df = run_concurrently(
        spark,
        lambda: read_ratings(spark, paths[0]),
        lambda: read_labelled_requests(spark, request_file),
    )
    split_dfs = (
        training_df.withColumn("assigned_to", lit("training")),
        held_out_df.withColumn("assigned_to", lit("held_out")),
        assigned_df.filter(col("assigned_to") == "no_profile"),
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), split_dfs
    )
    return combined_df.select(*PAIR_KEYS, "stars", "assigned_to", "request_id")


def _csv_rejection_reason() -> Column:
    """Return the reason a rating cannot be written as unquoted CSV, or null if it is valid."""
    checks = {}
    for key in PAIR_KEYS:
        checks |= {
            f"empty {key}": col(key) == "",
            f"{key} holds a comma or a line end": col(key).rlike("[,\r\n]"),
        }
    return coalesce(rating_rejection_reason(), first_failure_reason(checks))


def _get_current_profiles(profiles: DataFrame, side: EntityType) -> DataFrame:
    current_df = resolve_profiles(profiles.filter(col(side.key) != ""), side)
    return materialize(current_df.select(*profile_schema(side).names))


def _find_missing_profiles(flagged_df: DataFrame) -> DataFrame:
    is_missing_profile = ~when(col("side") == USER.name, col(USER.name)).otherwise(
        col(BUSINESS.name)
    )
    missing_df = explode_by_entity(flagged_df, USER.name, BUSINESS.name).filter(
        is_missing_profile
    )
    return missing_df.groupBy(*ENTITY_KEY_COLUMNS).agg(
        count("*").alias("ratings"), lit("no valid profile").alias("reason")
    )


def _assign_splits(flagged_df: DataFrame, folds: int) -> DataFrame:
    has_profiles = col(USER.name) & col(BUSINESS.name)
    is_sampled = crc32(concat_ws(",", *PAIR_KEYS).cast("binary")) % folds == 0
    training_users = (
        flagged_df.filter(has_profiles & ~is_sampled)
        .select("user_id", lit(True).alias("is_trained"))
        .distinct()
    )
    split_name = (
        when(~has_profiles, "no_profile")
        .when(is_sampled & col("is_trained"), "held_out")
        .otherwise("training")
    )
    joined_df = balanced_lookup(
        flagged_df, materialize(training_users), ["user_id"], "left"
    )
    return materialize(
        joined_df.select(*PAIR_KEYS, "stars", split_name.alias("assigned_to"))
    )
