"""Rating prediction and recommendation jobs for Apache Spark."""

from ratingflow.jobs.grade import grade_predictions_job
from ratingflow.jobs.load import load_dataset
from ratingflow.jobs.models import ModelStore, fit_factors_job, tune_model_job
from ratingflow.jobs.predict import (
    fit_model_job,
    hybrid_job,
    item_cf_job,
    rating_model_job,
    user_mean_job,
)
from ratingflow.jobs.publish import PublishedModel, publish_model
from ratingflow.jobs.split import split_dataset_job
from ratingflow.operators.boosting import BoostedTrees
from ratingflow.operators.item_cf import ItemCF, predict_item_cf
from ratingflow.operators.profile_model import ProfileModel
from ratingflow.session import build_session
from ratingflow.settings import Boosting, Neighbourhood
from ratingflow.sources.delivery import FileNames, FileOptions, read_predictions
from ratingflow.sources.outputs import BadInputError, Quarantine
from ratingflow.sources.scratch import scratch_scope

__all__ = [
    "BadInputError",
    "BoostedTrees",
    "Boosting",
    "FileNames",
    "FileOptions",
    "ItemCF",
    "ModelStore",
    "Neighbourhood",
    "ProfileModel",
    "PublishedModel",
    "Quarantine",
    "build_session",
    "fit_factors_job",
    "fit_model_job",
    "grade_predictions_job",
    "hybrid_job",
    "item_cf_job",
    "load_dataset",
    "predict_item_cf",
    "publish_model",
    "rating_model_job",
    "read_predictions",
    "scratch_scope",
    "split_dataset_job",
    "tune_model_job",
    "user_mean_job",
]
