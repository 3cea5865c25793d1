"""Readers for the raw input files: ratings and requests as CSV, profiles as JSON Lines."""

from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when
from pyspark.sql.types import DoubleType, StructType

from ratingflow.functions.parsing import (
    variant_to_string,
    parse_profile_fields,
    parse_rating_label,
    split_fields,
)
from ratingflow.functions.validity import first_failure_reason, is_finite
from ratingflow.operators.ordering import add_row_numbers
from ratingflow.operators.profiles import resolve_profiles
from ratingflow.session import run_concurrently
from ratingflow.sides import BUSINESS, USER, EntityType
from ratingflow.sources.folders import exists, glob_paths
from ratingflow.sources.lines import read_first_line, read_lines
from ratingflow.sources.outputs import PREDICTION_HEADER, Quarantine

REQUEST_SCHEMA = StructType().add("user_id", "string").add("business_id", "string")
RATING_SCHEMA = StructType(list(REQUEST_SCHEMA)).add("stars", "double")

# Exports may be concatenated, so this header can appear anywhere in either CSV file.
RATING_HEADER = "user_id,business_id,stars"


def profile_schema(entity: EntityType) -> StructType:
    """Return the schema of the fields read from a user or business JSON record."""
    return (
        StructType()
        .add(entity.key, "string")
        .add("review_count", "long")
        .add(entity.mean, "double")
    )


def _is_blank(col_name: str) -> Column:
    return isnull(col_name) | (col(col_name) == "")


def parse_csv(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each CSV ``line`` into the schema's typed columns, adding a ``reason`` if the line is invalid."""
    columns, checks = {}, {}
    for field in schema:
        raw_value = col("fields")[field.name]
        if field.dataType == DoubleType():
            columns[field.name] = parse_rating_label(raw_value)
            checks[f"{field.name} is not a finite number"] = ~is_finite(field.name)
        else:
            columns[field.name] = raw_value
            checks[f"missing {field.name}"] = _is_blank(field.name)
    split_df = lines_df.withColumn("fields", split_fields(col("line"), schema))
    return (
        split_df.withColumns(columns)
        .drop("fields")
        .withColumn("reason", first_failure_reason(checks))
    )


def parse_profiles(lines_df: DataFrame, entity: EntityType) -> DataFrame:
    """Parse the ID, review count and mean stars from each JSON ``line``, adding a ``reason`` if it is invalid."""
    record = col("record")
    columns = {name: record[name] for name in profile_schema(entity).names}
    columns[entity.key] = variant_to_string(columns[entity.key])
    checks = {
        "not one JSON object": record.isNull(),
        f"missing {entity.key}": _is_blank(entity.key),
        "review_count is not an integer": isnull("review_count"),
        f"{entity.mean} is not a finite number": ~is_finite(entity.mean),
    }
    parsed_df = lines_df.withColumn(
        "record", parse_profile_fields(col("line"), profile_schema(entity))
    )
    return (
        parsed_df.withColumns(columns)
        .withColumn("reason", first_failure_reason(checks))
        .drop("record")
    )


def is_header(line: Column, first_line: str | None) -> Column:
    """Return whether a line matches the standard header or the first line of its file."""
    return line.isin(
        [RATING_HEADER] if first_line is None else [RATING_HEADER, first_line]
    )


@dataclass(frozen=True)
class CheckedFile:
    """The lines of one input file with their validation status.

    Attributes:
        name: Name of the input in reports and in the quarantine.
        fields: Names of the typed columns parsed from a valid line.
        lines: ``line_no``, ``verdict`` (header, bad or good) and the parsed fields. Invalid lines also have a
            ``reason`` and the raw ``line``.
    """

    name: str
    fields: list[str]
    lines: DataFrame

    def good_rows(self) -> DataFrame:
        """Return ``line_no`` and the parsed fields of the valid lines."""
        return self.lines.filter(col("verdict") == "good").select(
            "line_no", *self.fields
        )

    def set_bad_lines_aside(self, quarantine: Quarantine) -> "CheckedFile":
        """Quarantine the invalid lines and return ``self``."""
        invalid_df = self.lines.filter(col("verdict") == "bad")
        quarantine.hold(self.name, invalid_df.select("line_no", "reason", "line"))
        return self


def _add_validation_status(parsed_df: DataFrame, header: Column) -> DataFrame:
    status = when(header, "header").when(isnotnull("reason"), "bad").otherwise("good")
    return parsed_df.withColumns(
        {"verdict": status, "line": when(status == "bad", col("line"))}
    )


def _require_file(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"input not found: {path}")


def _validate_csv(
    spark: SparkSession, path: str, name: str, schema: StructType, header: bool
) -> CheckedFile:
    _require_file(spark, path)
    is_header_line = is_header(
        col("line"), read_first_line(spark, path) if header else None
    )
    lines_df = read_lines(
        spark,
        path,
        lambda df: _add_validation_status(parse_csv(df, schema), is_header_line),
    )
    return CheckedFile(name, schema.names, lines_df)


def validate_ratings_file(
    spark: SparkSession, path: str, quarantine: Quarantine, header: bool = True
) -> CheckedFile:
    """Validate a ratings file. With ``header=False``, the first line gets no special treatment."""
    return _validate_csv(
        spark, path, "rating_lines", RATING_SCHEMA, header
    ).set_bad_lines_aside(quarantine)


def validate_requests_file(
    spark: SparkSession, path: str, quarantine: Quarantine, header: bool = True
) -> CheckedFile:
    """Validate a requests file. With ``header=False``, the first line gets no special treatment."""
    return _validate_csv(
        spark, path, "request_lines", REQUEST_SCHEMA, header
    ).set_bad_lines_aside(quarantine)


def validate_profiles_file(
    spark: SparkSession, path: str, entity: EntityType, quarantine: Quarantine
) -> CheckedFile:
    """Validate a file of user or business profiles."""
    _require_file(spark, path)
    lines_df = read_lines(
        spark,
        path,
        lambda df: _add_validation_status(parse_profiles(df, entity), lit(False)),
    )
    return CheckedFile(
        f"{entity.name}_lines", profile_schema(entity).names, lines_df
    ).set_bad_lines_aside(quarantine)


def index_requests(requests_df: DataFrame) -> DataFrame:
    """Add a zero-based ``request_id`` in ``line_no`` order, so duplicate user-business pairs stay distinct."""
    return add_row_numbers(requests_df, ["line_no"], "request_id").select(
        "request_id", *requests_df.columns
    )


def read_ratings(
    spark: SparkSession,
    path: str,
    quarantine: Quarantine = Quarantine(),
    header: bool = True,
) -> DataFrame:
    """Read ``line_no``, ``user_id``, ``business_id`` and ``stars`` for every valid line, including duplicates."""
    return validate_ratings_file(spark, path, quarantine, header).good_rows()


def read_requests(
    spark: SparkSession,
    path: str,
    quarantine: Quarantine = Quarantine(),
    header: bool = True,
) -> DataFrame:
    """Read ``request_id``, ``line_no``, ``user_id`` and ``business_id`` for every valid line."""
    return index_requests(
        validate_requests_file(spark, path, quarantine, header).good_rows()
    )


def read_labelled_requests(
    spark: SparkSession, path: str, header: bool = True
) -> DataFrame:
    """Read the same rows as ``read_requests``, plus ``stars``: the third field if it is a finite number, else null."""
    _require_file(spark, path)
    is_data = ~is_header(col("line"), read_first_line(spark, path) if header else None)
    lines_df = read_lines(spark, path, lambda df: parse_csv(df, RATING_SCHEMA))
    requests_df = lines_df.filter(
        is_data & ~_is_blank("user_id") & ~_is_blank("business_id")
    )
    stars = when(isnull("reason"), col("stars")).alias("stars")
    return index_requests(requests_df.select("line_no", *REQUEST_SCHEMA.names, stars))


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read a predictions file or a folder of part files, skipping headers and adding a zero-based ``request_id``.

    ``prediction`` is null if it is not a finite number. Spark's CSV reader is not used because it would treat the
    first line of every part file as a header.
    """
    _require_file(spark, path)
    lines_df = read_lines(spark, path, lambda df: parse_csv(df, RATING_SCHEMA))
    prediction = when(is_finite("stars"), col("stars")).alias("prediction")
    predictions_df = lines_df.filter(col("line") != PREDICTION_HEADER)
    return index_requests(
        predictions_df.select("line_no", *REQUEST_SCHEMA.names, prediction)
    )


def read_users(
    spark: SparkSession, path: str, quarantine: Quarantine = Quarantine()
) -> DataFrame:
    """Read ``review_count``, ``average_stars`` and ``line_no`` from each user's last valid line."""
    return resolve_profiles(
        validate_profiles_file(spark, path, USER, quarantine).good_rows(), USER
    )


def read_businesses(
    spark: SparkSession, path: str, quarantine: Quarantine = Quarantine()
) -> DataFrame:
    """Read ``review_count``, ``stars`` and ``line_no`` from each business's last valid line."""
    return resolve_profiles(
        validate_profiles_file(spark, path, BUSINESS, quarantine).good_rows(), BUSINESS
    )


@dataclass(frozen=True)
class FileNames:
    """Names of the input files in a data folder.

    Each may be a glob pattern that matches exactly one entry.
    """

    rating_file: str = "*train.csv"
    user_file: str = "user.json"
    business_file: str = "business.json"

    def locate(self, spark: SparkSession, folder: str) -> list[str]:
        """Resolve the paths of the ratings, user and business files, in that order."""
        paths = []
        for pattern in astuple(self):
            matches = glob_paths(spark, folder, pattern)
            if len(matches) != 1:
                raise FileNotFoundError(
                    f"expected one {pattern} in {folder}, found {len(matches)}"
                )
            paths += matches
        return paths


@dataclass(frozen=True)
class FileOptions:
    """Options for reading and writing a job's files.

    Attributes:
        strict: Fail on an invalid line or a missing profile instead of quarantining it.
        header: Whether the first line of each CSV file is a header.
        single_file: Write a single part file from a single task.
        names: The file names within a data folder.
    """

    strict: bool = False
    header: bool = True
    single_file: bool = False
    names: FileNames = FileNames()

    def quarantine(self, output_path: str) -> Quarantine:
        """Return a quarantine located at ``<output_path>.quarantine``."""
        return Quarantine(f"{output_path.rstrip('/')}.quarantine", self.strict)


@dataclass(frozen=True)
class TrainingFiles:
    """The validated ratings, user and business files of a data folder."""

    ratings: CheckedFile
    users: CheckedFile
    businesses: CheckedFile

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        options: FileOptions,
        quarantine: Quarantine,
    ) -> "TrainingFiles":
        """Locate the files, then read and validate them concurrently."""
        ratings_path, users_path, businesses_path = options.names.locate(spark, folder)
        files = run_concurrently(
            spark,
            lambda: validate_ratings_file(
                spark, ratings_path, quarantine, options.header
            ),
            lambda: validate_profiles_file(spark, users_path, USER, quarantine),
            lambda: validate_profiles_file(
                spark, businesses_path, BUSINESS, quarantine
            ),
        )
        return cls(*files)

    def good_rows(self) -> list[DataFrame]:
        """Return the valid ratings, user profiles and business profiles."""
        return [
            file.good_rows() for file in (self.ratings, self.users, self.businesses)
        ]


def read_input_files(
    spark: SparkSession,
    folder: str,
    requests_path: str,
    options: FileOptions,
    quarantine: Quarantine,
) -> tuple[TrainingFiles, CheckedFile]:
    """Read and validate the training files in ``folder`` and the requests file."""
    _require_file(spark, requests_path)
    training_files, requests_file = run_concurrently(
        spark,
        lambda: TrainingFiles.read(spark, folder, options, quarantine),
        lambda: validate_requests_file(
            spark, requests_path, quarantine, options.header
        ),
    )
    return training_files, requests_file
