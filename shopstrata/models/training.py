"""Shared helpers for training, versioning and loading models."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.sources import files


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the path for a new model version in ``folder``, and mark it as current if the block succeeds."""
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    yield f"{folder}/{version}"
    files.write_json(spark, f"{folder}/current.json", {"version": version})


def get_current_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the current model version in ``folder``."""
    pointer = files.read_json_with_recovery(spark, f"{folder}/current.json")
    if pointer is None:
        raise FileNotFoundError(f"No model has been trained in {folder} yet.")
    return f"{folder}/{pointer['version']}"


def train_and_save(
    pipeline: Pipeline, examples: DataFrame, folder: str
) -> PipelineModel:
    """Fit, save and reload the pipeline, so scoring uses exactly the model that later jobs will load."""
    with new_version(examples.sparkSession, folder) as path:
        pipeline.fit(examples).save(path)
    return load_model(examples.sparkSession, folder)


def load_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the current version of the pipeline model in ``folder``."""
    return PipelineModel.load(get_current_version_path(spark, folder))


def positive_probability() -> Column:
    """Extract the positive-class probability from a classifier's output."""
    return vector_to_array(F.col("probability"))[1]
