"""Predict users' star ratings for businesses."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from ratingflow.jobs import predict
from ratingflow.jobs.backfill import Backfill
from ratingflow.jobs.grade import grade_predictions_job
from ratingflow.jobs.load import load_dataset
from ratingflow.jobs.models import ModelStore, fit_factors_job, tune_model_job
from ratingflow.jobs.publish import PublishedModel, publish_model
from ratingflow.jobs.rating_store import RatingStore
from ratingflow.jobs.split import split_dataset_job
from ratingflow.operators.boosting import BoostedTrees
from ratingflow.operators.item_cf import ItemCF
from ratingflow.operators.profile_model import ProfileModel
from ratingflow.plans import (
    collaborative,
    evaluation,
    files,
    matrix,
    model,
    recommendations,
    steps,
    streams,
    updates,
)
from ratingflow.session import build_session
from ratingflow.settings import (
    MODEL_BLEND_WEIGHT,
    Boosting,
    Factorisation,
    Neighbourhood,
)
from ratingflow.sources.delivery import FileNames, FileOptions
from ratingflow.sources.folders import join_path
from ratingflow.sources.outputs import Quarantine, replace_table, require_safe_output
from ratingflow.sources.tables import (
    SCHEMAS,
    read_table,
    read_tables,
    table_path,
    read_training_tables,
)
from ratingflow.streaming.scoring import CollaborativeScoring, HybridScoring

Settings = TypeVar("Settings")

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        files,
        matrix,
        collaborative,
        model,
        evaluation,
        recommendations,
        updates,
        streams,
        steps,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}


def _item_cf(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict ratings from two CSV files using item-based collaborative filtering."""
    predict.item_cf_job(
        spark,
        args.ratings,
        args.requests,
        args.output,
        _read(Neighbourhood, args),
        _parse_file_options(args),
    )


def _user_mean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict ratings from two CSV files using collaborative filtering with equal weights."""
    predict.user_mean_job(
        spark,
        args.ratings,
        args.requests,
        args.output,
        _read(Neighbourhood, args),
        _parse_file_options(args),
    )


def _model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict ratings from a raw input directory using boosted trees on profile features."""
    predict.rating_model_job(
        spark,
        args.folder,
        args.requests,
        args.output,
        _resolve_tree_model(args),
        _parse_file_options(args),
    )


def _hybrid(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict ratings from a raw input directory by blending boosted trees and collaborative filtering."""
    job_args = (
        _resolve_tree_model(args),
        _read(Neighbourhood, args),
        args.alpha,
        _parse_file_options(args),
    )
    predict.hybrid_job(spark, args.folder, args.requests, args.output, *job_args)


def _fit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit the boosted trees on a delivered folder and save them, for --saved-model."""
    predict.fit_model_job(
        spark,
        args.folder,
        args.output,
        _read(Boosting, args),
        _parse_file_options(args),
    ).show(args.trees)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a raw input directory into typed tables and show a line-count reconciliation."""
    load_dataset(
        spark, args.folder, args.requests, args.output, _parse_file_options(args)
    ).show()


def _split(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split a data directory's ratings and profiles into a raw input directory and a held-out request file."""
    assignments = split_dataset_job(
        *read_training_tables(spark, args.data_dir),
        args.folder,
        args.requests,
        _parse_file_options(args),
    )
    assignments.groupBy("assigned_to").count().show()


def _grade(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate a prediction file line by line against its request file and show error metrics."""
    quarantine = _parse_file_options(args).quarantine(args.predictions)
    grade_predictions_job(
        spark, args.predictions, args.requests, quarantine, args.header
    ).show()


def _tune(spark: SparkSession, args: argparse.Namespace) -> None:
    """Choose tree depth and count on a data folder's labelled requests and save the best, for --saved-model."""
    tables = *read_training_tables(spark, args.data_dir), read_table(
        spark, args.data_dir, "requests"
    )
    tune_model_job(*tables, args.output, Boosting(trees=args.trees)).show()


def _factors(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit latent factors to a data directory's ratings and save them as tables."""
    fit_factors_job(
        read_table(spark, args.data_dir, "ratings"),
        args.output,
        _read(Factorisation, args),
    )


def _retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retrain the tree model on a data directory and promote it if it outperforms the store's current version."""
    model_store = ModelStore(spark, args.store)
    tables = *read_training_tables(spark, args.data_dir), read_table(
        spark, args.data_dir, "requests"
    )
    quarantine = Quarantine(
        join_path(
            args.store, "quarantine", f"decision={model_store.decisions.next_batch()}"
        ),
        args.strict,
    )
    model_store.retrain(*tables, _read(Boosting, args), quarantine).show()


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest a data directory's rating events and requests into a store and refresh similarities and predictions."""
    store = RatingStore(spark, args.store, _read(Neighbourhood, args))
    if store.matrix.version() is None:
        store.load_ratings(read_table(spark, args.data_dir, "ratings"))
    quarantine = Quarantine(
        join_path(args.store, "quarantine", f"after_version={store.matrix.version()}")
    )
    store.update(
        *read_tables(spark, args.data_dir, "rating_events", "requests"), quarantine
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit collaborative filtering on a data directory and publish it for serving, optionally with a saved tree model."""
    cf_model = ItemCF.fit(
        read_table(spark, args.data_dir, "ratings"), _read(Neighbourhood, args)
    )
    tree_model = (
        ProfileModel.of(
            *read_training_tables(spark, args.data_dir), _resolve_tree_model(args)
        )
        if args.saved_model
        else None
    )
    print(f"release {publish_model(args.models, cf_model, tree_model).release}")


def _serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a stream of Parquet request files with the latest published model; a rerun resumes the stream."""
    published = PublishedModel(spark, args.models)
    if published.trees_path is None:
        job = CollaborativeScoring(spark, args.output, published)
    else:
        job = HybridScoring(
            spark, args.output, published, published, published.trees_path
        )
    job.start(
        spark.readStream.schema(SCHEMAS["requests"]).parquet(args.inbox),
        every=args.every,
    ).awaitTermination()


def _obsolete(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the directories in a rating store that are referenced only by older versions."""
    for folder in RatingStore(spark, args.store).obsolete_folders():
        print(folder)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a data directory's requests into a table partitioned by day, skipping completed partitions."""
    backfill = Backfill(spark, args.output)
    backfill.run(
        *read_tables(spark, args.data_dir, "ratings", "requests"),
        _read(Neighbourhood, args),
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a data directory and write the result as Parquet."""
    require_safe_output(
        spark, args.output, inputs=[table_path(args.data_dir, name) for name in SCHEMAS]
    )
    replace_table(QUERIES[args.name](spark, args.data_dir), args.output)


def _add_settings_arguments(
    parser: argparse.ArgumentParser, settings_cls: type
) -> None:
    """Add a CLI option for each bool, int, float or str field of a settings dataclass."""
    group = parser.add_argument_group(settings_cls.__doc__.splitlines()[0].rstrip("."))
    for field in fields(settings_cls):
        option = f"--{field.name.replace('_', '-')}"
        if field.type is bool:
            group.add_argument(
                option, action=argparse.BooleanOptionalAction, default=field.default
            )
        elif field.type in (int, float, str):
            group.add_argument(
                option,
                type=field.type,
                default=field.default,
                help="default: %(default)s",
            )


def _read(
    settings_cls: type[Settings], args: argparse.Namespace, **kwargs: object
) -> Settings:
    cli_values = {
        field.name: getattr(args, field.name)
        for field in fields(settings_cls)
        if field.name in args
    }
    return settings_cls(**cli_values, **kwargs)


def _parse_file_options(args: argparse.Namespace) -> FileOptions:
    return _read(FileOptions, args, names=_read(FileNames, args))


def _resolve_tree_model(args: argparse.Namespace) -> Boosting | BoostedTrees:
    return (
        BoostedTrees.load(args.saved_model)
        if args.saved_model
        else _read(Boosting, args)
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="ratingflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, path_args: str, *settings_classes: type
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in path_args.split():
            subparser.add_argument(arg_name)
        for settings_cls in settings_classes:
            _add_settings_arguments(subparser, settings_cls)
        return subparser

    add_command(
        "item-cf", _item_cf, "ratings requests output", Neighbourhood, FileOptions
    )
    add_command(
        "user-mean", _user_mean, "ratings requests output", Neighbourhood, FileOptions
    )
    model_parser = add_command(
        "model", _model, "folder requests output", Boosting, FileOptions, FileNames
    )
    hybrid_parser = add_command(
        "hybrid",
        _hybrid,
        "folder requests output",
        Boosting,
        Neighbourhood,
        FileOptions,
        FileNames,
    )
    hybrid_parser.add_argument(
        "--alpha",
        type=float,
        default=MODEL_BLEND_WEIGHT,
        help="the model's share; default: %(default)s",
    )
    for scoring_parser in (model_parser, hybrid_parser):
        scoring_parser.add_argument(
            "--saved-model", help="score with the trees saved here instead of fitting"
        )
    add_command("fit", _fit, "folder output", Boosting, FileOptions, FileNames)
    add_command("load", _load, "folder requests output", FileOptions, FileNames)
    add_command("split", _split, "data_dir folder requests", FileOptions, FileNames)
    add_command("grade", _grade, "predictions requests", FileOptions)
    tune_parser = add_command("tune", _tune, "data_dir output")
    tune_parser.add_argument(
        "--trees",
        type=int,
        default=Boosting().trees,
        help="the most to try; default: %(default)s",
    )
    add_command("factors", _factors, "data_dir output", Factorisation)
    retrain_parser = add_command("retrain", _retrain, "data_dir store", Boosting)
    retrain_parser.add_argument(
        "--strict", action="store_true", help="stop at a rating without a profile"
    )
    add_command("update", _update, "data_dir store", Neighbourhood)
    publish_parser = add_command("publish", _publish, "data_dir models", Neighbourhood)
    publish_parser.add_argument(
        "--saved-model", help="publish the trees saved here too, to serve the hybrid"
    )
    serve_parser = add_command("serve", _serve, "models inbox output")
    serve_parser.add_argument(
        "--every", help="keep running, with a batch per interval such as '1 minute'"
    )
    add_command("obsolete", _obsolete, "store")
    add_command("backfill", _backfill, "data_dir output", Neighbourhood)

    query_parser = add_command("query", _query, "")
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "queries:\n" + "\n".join(
        f"  {name:30} {query.__doc__}" for name, query in QUERIES.items()
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument("output")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Exit with an error message and status 1 on invalid inputs, outputs or settings."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        args.run(build_session(), args)
    except (ValueError, FileNotFoundError, FileExistsError) as exc:
        parser.exit(1, f"ratingflow: {exc}\n")
