"""Saving and loading grade models together with their input schema.

A model's folder holds a version for each time it was saved: ``versions/<number>-<id>/``
with ``model.json`` (kind, labels, vocabulary, settings, and for linear models the
weights), ``input_schema.json`` (the schema of the rows the model was trained on), the
MLlib model folders of tree ensembles, the trials it was chosen from, and a ``_COMPLETE``
marker written last. The newest version with a marker is the model in use, so writing the
marker replaces the model in one step, and a save that stops before it changes nothing.
Earlier versions stay as they were.

Loading checks the stored schema, so input of another shape fails with a clear message
instead of scoring wrongly.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gradeline.models.forecast import GradeForecast
from gradeline.models.linear import LinearGradeModel
from gradeline.models.trees import BoostedGradeModel, ForestGradeModel
from gradeline.schemas import MODEL_INPUT_SCHEMA
from gradeline.session import list_dir, path_exists, read_text, write_text

COMPLETE_MARKER = "_COMPLETE"
VERSIONS = "versions"


class SchemaMismatchError(ValueError):
    """Raised when a model is loaded for input of a different schema."""


def _fields(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def save_model(
    spark: SparkSession, model, path: str, input_schema: StructType = MODEL_INPUT_SCHEMA, trials: DataFrame | None = None
) -> str:
    """Store ``model`` as the newest version of the folder ``path`` and return the version's folder.

    ``input_schema`` is the schema of its input rows, ``trials`` the record of the search
    that chose it.
    """
    store = f"{path.rstrip('/')}/{VERSIONS}"
    number = 1 + max((_number(name) for name in list_dir(spark, store)), default=0)
    version_id = uuid.uuid4().hex
    version = f"{store}/{number:08}-{version_id}"
    if trials is not None:
        trials.coalesce(1).write.parquet(f"{version}/trials")
    if isinstance(model, LinearGradeModel):
        write_text(spark, f"{version}/model.json", model.to_json())
    else:
        model.save_parts(version)
        write_text(spark, f"{version}/model.json", json.dumps(model.metadata()))
    write_text(spark, f"{version}/input_schema.json", input_schema.json())
    write_text(spark, f"{version}/{COMPLETE_MARKER}", version_id)
    return version


def _number(version: str) -> int:
    return int(version.split("-")[0])


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the model in use; ``path`` may also name one version itself."""
    path = path.rstrip("/")
    if path_exists(spark, f"{path}/{COMPLETE_MARKER}"):
        return path
    store = f"{path}/{VERSIONS}"
    newest_first = sorted(list_dir(spark, store), key=lambda name: (_number(name), name), reverse=True)
    return next((f"{store}/{name}" for name in newest_first if path_exists(spark, f"{store}/{name}/{COMPLETE_MARKER}")), None)


def saved_model_exists(spark: SparkSession, path: str) -> bool:
    return current_version(spark, path) is not None


def saved_model_id(spark: SparkSession, path: str) -> str:
    """The id that the model in use got when it was saved, or an empty text if there is none."""
    version = current_version(spark, path)
    return version.rsplit("-", 1)[1] if version else ""


def load_model(spark: SparkSession, path: str, input_schema: StructType = MODEL_INPUT_SCHEMA):
    """Load the model in use, or one version, checking that it was trained for ``input_schema``."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no completely saved model at {path}")
    path = version
    stored = StructType.fromJson(json.loads(read_text(spark, f"{path}/input_schema.json")))
    if _fields(stored) != _fields(input_schema):
        raise SchemaMismatchError(
            f"model at {path} expects input {stored.simpleString()}, got {input_schema.simpleString()}"
        )
    meta = json.loads(read_text(spark, f"{path}/model.json"))
    kind = meta.get("kind")
    if kind == "linear":
        return LinearGradeModel.from_json(json.dumps(meta))
    if kind == "forest":
        return ForestGradeModel.load_parts(path, meta)
    if kind == "boosted":
        return BoostedGradeModel.load_parts(path, meta)
    if kind == "forecast":
        return GradeForecast.from_metadata(meta)
    raise ValueError(f"unknown model kind {kind!r} at {path}")
