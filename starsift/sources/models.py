"""Model persistence. Each model is stored as one Parquet row that any engine can read.

``save_model`` writes a model with its width, IDF weights and training settings. The loaders also read
model tables from earlier runs, which contain multiple named classifiers and no IDF weights.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.classifiers import Model, NaiveBayesModel, SvmModel, TreeModel
from starsift.classifiers.tree import Node
from starsift.operators.features import WidthMismatchError
from starsift.operators.labels import BINARY_LABELS
from starsift.sources import files
from starsift.sources.tables import Table

_DOUBLES = pa.list_(pa.float64())
_COUNTS = pa.list_(pa.int64())
_NODE = pa.struct(
    {
        "node_id": pa.int32(),
        "class_counts": _COUNTS,
        "bucket": pa.int32(),
        "threshold": pa.float64(),
        "categorical": pa.bool_(),
    }
)
# Arrow type for each model field. Labels keep their input type.
_COLUMN_TYPES = {
    "kind": pa.string(),
    "model_name": pa.string(),
    "width": pa.int32(),
    "idf": _DOUBLES,
    "n_rows": _COUNTS,
    "log_priors": _DOUBLES,
    "log_weights": pa.list_(_DOUBLES),
    "smoothing": pa.float64(),
    "kept_buckets": pa.list_(pa.int32()),
    "coefficients": _DOUBLES,
    "intercept": pa.float64(),
    "max_iter": pa.int32(),
    "reg_param": pa.float64(),
    "n_train": pa.int64(),
    "objective": pa.float64(),
    "optimality_gap": pa.float64(),
    "iterations": pa.int32(),
    "stop_reason": pa.string(),
    "nodes": pa.list_(_NODE),
    "thresholds": _DOUBLES,
}

INTERCEPT_BUCKET = -1
PINNED_MODEL_FOLDER = "pinned_model"


class MissingModelError(LookupError):
    """Raised when a location has no model, or the requested name does not match exactly one model."""


def save_model(
    spark: SparkSession,
    model: Model,
    location: str,
    extras: Mapping[str, pa.Array] | None = None,
    may_forget: bool = False,
) -> DataFrame:
    """Atomically overwrite the model at ``location`` and return the stored row.

    ``extras`` are additional single-value columns for state that must be committed with the model.
    An untrained model cannot overwrite a trained one unless ``may_forget`` is set.
    """
    table = Table(spark, location)
    if (
        not (_is_trained(model) or may_forget)
        and table.folders()
        and _is_trained(load_model(spark, location))
    ):
        raise ValueError(
            f"There are no usable training rows, so the model at {location} stays as it is."
        )
    return table.replace(
        spark.createDataFrame(pa.table(_to_arrow_columns(model) | dict(extras or {})))
    )


def pin_model(spark: SparkSession, model: Model, output: str) -> Model:
    """Save an incremental scoring job's model under ``output``, and raise if it resumes with a different one."""
    location = files.join(output, PINNED_MODEL_FOLDER)
    if model.idf is None:
        raise ValueError(
            "This job scores in batches, so it needs a model with fixed IDF weights."
        )
    if not Table(spark, location).folders():
        save_model(spark, model, location)
    elif _to_arrow_columns(load_model(spark, location)) != _to_arrow_columns(model):
        raise ValueError(
            f"This job was started with another model or IDF. Resume it with the one at {location}."
        )
    return model


def read_model_rows(spark: SparkSession, location: str) -> DataFrame:
    """Read a saved model or a model table as a DataFrame."""
    try:
        return spark.read.parquet(*Table(spark, location).folders() or [str(location)])
    except AnalysisException as error:
        raise MissingModelError(f"There is no saved model at {location}") from error


def load_model(
    spark: SparkSession,
    location: str,
    name: str | None = None,
    width: int | None = None,
) -> Model:
    """Load one model, optionally selecting it from a model table by ``name`` and validating its ``width``."""
    models_df = read_model_rows(spark, location)
    if name is not None:
        models_df = models_df.filter(F.col("model_name") == name)
    matches = models_df.limit(2).toArrow().to_pylist()
    if not matches:
        raise MissingModelError(f"There is no model named {name!r} at {location}")
    if len(matches) > 1:
        raise MissingModelError(
            f"{location} holds several models; name the one to load"
        )
    model = _from_row(matches[0])
    if width not in (None, model.width):
        raise WidthMismatchError(
            f"The model at {location} has width {model.width}, but the features have {width}."
        )
    return model


def load_models(
    spark: SparkSession, location: str, at_once: int = 16
) -> Iterator[tuple[str, Model]]:
    """Yield ``(name, model)`` for every model in a model table, collecting ``at_once`` models at a time."""
    models_df = read_model_rows(spark, location)
    names = sorted(row.model_name for row in models_df.select("model_name").collect())
    for start in range(0, len(names), at_once):
        batch = models_df.filter(
            F.col("model_name").isin(names[start : start + at_once])
        ).toArrow()
        yield from ((row["model_name"], _from_row(row)) for row in batch.to_pylist())


def naive_bayes_parameters(model_df: DataFrame) -> DataFrame:
    """Explode a stored Naive Bayes model into one row per label and bucket."""
    classes = model_df.select(
        F.inline(F.arrays_zip("labels", "n_rows", "log_priors", "log_weights"))
    )
    buckets = classes.select(
        "*", F.posexplode("log_weights").alias("bucket", "log_weight")
    )
    return buckets.select(
        F.col("labels").alias("label"),
        "bucket",
        "n_rows",
        F.col("log_priors").alias("log_prior"),
        "log_weight",
    )


def svm_parameters(model_df: DataFrame) -> DataFrame:
    """Explode a stored SVM into one row per bucket, with the intercept in ``INTERCEPT_BUCKET``."""
    weights = F.posexplode(F.array_prepend("coefficients", F.col("intercept"))).alias(
        "place", "weight"
    )
    return model_df.select(weights, "objective").select(
        (F.col("place") + INTERCEPT_BUCKET).alias("bucket"), "weight", "objective"
    )


def _is_trained(model: Model) -> bool:
    return model.n_train != 0 if isinstance(model, SvmModel) else bool(model.labels)


def _to_arrow_columns(model: Model) -> dict[str, pa.Array]:
    values = {"kind": model.kind, "model_name": model.kind, "width": model.width}
    values |= {
        field.name: getattr(model, field.name) for field in dataclasses.fields(model)
    }
    if isinstance(model, NaiveBayesModel):
        values["log_weights"] = list(model.log_weights)
    if isinstance(model, TreeModel):
        values["nodes"] = [
            {"node_id": node_id, **node._asdict()}
            for node_id, node in model.nodes.items()
        ]
    types = _COLUMN_TYPES | {"labels": None if values.get("labels") else _DOUBLES}
    return {name: pa.array([value], types[name]) for name, value in values.items()}


def _from_row(row: Mapping) -> Model:
    idf, thresholds = (
        None if row.get(name) is None else np.array(row[name])
        for name in ("idf", "thresholds")
    )
    if "coefficients" in row:
        settings = {
            field.name: row.get(field.name) for field in dataclasses.fields(SvmModel)
        }
        return SvmModel(
            **settings | {"coefficients": np.array(row["coefficients"]), "idf": idf}
        )
    if "log_weights_0" in row:
        priors, weights = (
            [row[f"{column}_0"], row[f"{column}_1"]]
            for column in ("log_prior", "log_weights")
        )
        if len(weights[0]) != len(weights[1]):
            raise WidthMismatchError(
                f"The weight lists of model {row['model_name']!r} differ in length."
            )
        return NaiveBayesModel(
            BINARY_LABELS, np.array(priors), np.array(weights), row["smoothing"], idf
        )
    if "log_weights" in row:
        return NaiveBayesModel(
            labels=tuple(row["labels"]),
            log_priors=np.array(row["log_priors"]),
            log_weights=np.array(row["log_weights"]).reshape(-1, row["width"]),
            smoothing=row["smoothing"],
            idf=idf,
            n_rows=tuple(row["n_rows"]),
            kept_buckets=(
                None if row["kept_buckets"] is None else tuple(row["kept_buckets"])
            ),
        )
    if "nodes" in row:
        nodes = {
            node["node_id"]: Node(
                tuple(node["class_counts"]),
                node["bucket"],
                node["threshold"],
                node["categorical"],
            )
            for node in row["nodes"]
        }
        return TreeModel(tuple(row["labels"]), nodes, idf, thresholds)
    raise MissingModelError(f"These columns are not those of a model: {', '.join(row)}")
