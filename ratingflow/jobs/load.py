"""Load raw input files into validated, typed tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when, zeroifnull

from ratingflow.operators.joins import balanced_lookup, count_keys
from ratingflow.operators.profiles import resolve_profiles
from ratingflow.operators.ratings import (
    PAIR_KEYS,
    invalid_ratings,
    resolve_with_conflicts,
)
from ratingflow.session import run_concurrently
from ratingflow.sides import BUSINESS, ENTITY_TYPES, USER
from ratingflow.sources.delivery import (
    CheckedFile,
    FileOptions,
    index_requests,
    read_input_files,
)
from ratingflow.sources.folders import join_path
from ratingflow.sources.outputs import Quarantine, replace_table, require_safe_output

_TABLES = ("ratings", "requests", "users", "businesses")


def load_dataset(
    spark: SparkSession,
    folder: str,
    request_file: str,
    output: str,
    options: FileOptions = FileOptions(),
) -> DataFrame:
    """Load the raw input files into the ratings, requests, users and businesses tables under ``output``.

    Returns a line-count reconciliation with one row per input.
    """
    input_paths = [request_file, *options.names.locate(spark, folder)]
    for name in _TABLES:
        require_safe_output(spark, join_path(output, name), inputs=input_paths)
    training_files, request_lines = read_input_files(
        spark, folder, request_file, options, options.quarantine(output)
    )
    table_dfs = (
        training_files.ratings.good_rows(),
        index_requests(request_lines.good_rows()),
        resolve_profiles(training_files.users.good_rows(), USER),
        resolve_profiles(training_files.businesses.good_rows(), BUSINESS),
    )
    write_tasks = [
        partial(replace_table, df, join_path(output, name))
        for name, df in zip(_TABLES, table_dfs)
    ]
    ratings, requests, users, businesses = run_concurrently(spark, *write_tasks)
    summaries = [
        _summarize_input(
            training_files.ratings, _get_distinct_pairs(ratings, users, businesses)
        ),
        _summarize_input(
            request_lines, _get_distinct_pairs(requests, users, businesses)
        ),
        _summarize_input(
            training_files.users, users.select(lit(0).alias("without_profile"))
        ),
        _summarize_input(
            training_files.businesses,
            businesses.select(lit(0).alias("without_profile")),
        ),
    ]
    return reduce(DataFrame.union, summaries)


def _get_distinct_pairs(
    df: DataFrame, users: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Return one row per distinct user-business pair: its line count if either profile is missing, otherwise 0."""
    pairs = df.groupBy(*PAIR_KEYS).count()
    for entity, profiles in zip(ENTITY_TYPES, (users, businesses)):
        profile_keys = profiles.select(entity.key, lit(True).alias(entity.name))
        pairs = balanced_lookup(
            pairs, profile_keys, [entity.key], "left", count_keys(df, entity.key)
        )
    is_missing_profile = isnull(USER.name) | isnull(BUSINESS.name)
    return pairs.select(
        when(is_missing_profile, col("count")).otherwise(0).alias("without_profile")
    )


def _summarize_input(file: CheckedFile, keys: DataFrame) -> DataFrame:
    status_counts = [
        count_if(col("verdict") == status).alias(f"{status}_lines")
        for status in ("header", "bad", "good")
    ]
    lines_and_keys = file.lines.select("verdict").unionByName(
        keys, allowMissingColumns=True
    )
    return lines_and_keys.agg(
        lit(file.name).alias("input_name"),
        count("verdict").alias("total_lines"),
        *status_counts,
        count("without_profile").alias("distinct_keys"),
        zeroifnull(F.sum("without_profile")).alias("lines_without_profile"),
    )


def write_matrix(
    ratings: DataFrame, path: str, quarantine: Quarantine = Quarantine()
) -> DataFrame:
    """Write and return the ratings deduplicated by user and business, with duplicate and conflict counts."""
    quarantine.hold("ratings", invalid_ratings(ratings))
    return replace_table(resolve_with_conflicts(ratings), path)
