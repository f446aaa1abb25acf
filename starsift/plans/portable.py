"""Export saved models for use in plain Spark, and score the exports with MLlib."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import cache, partial, reduce
from typing import NamedTuple

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.classifiers import Model
from starsift.operators.counts import fit_idf
from starsift.session import run_concurrently
from starsift.sources import files, mllib


class ExportedModel(NamedTuple):
    kind: str
    name: str
    folder: str


def export_all(
    models: Iterable[tuple[str, Model]], comments: DataFrame, output: str
) -> list[ExportedModel]:
    """Export each named model under ``output``, fitting any missing IDF weights on ``comments``."""
    get_idf = cache(partial(fit_idf, comments))
    exported_models = []
    for name, model in models:
        model_with_idf = (
            replace(model, idf=get_idf(model.width)) if model.idf is None else model
        )
        path = files.join(output, model.kind, _escape_folder_name(name))
        exported_models.append(
            ExportedModel(
                model.kind,
                name,
                mllib.export_model(comments.sparkSession, model_with_idf, path),
            )
        )
    return exported_models


def score_exported(
    comments: DataFrame, exported_models: Sequence[ExportedModel]
) -> DataFrame:
    """Return both raw scores and the prediction per comment and model, using only MLlib and the exported files."""

    def score_model(model: ExportedModel) -> DataFrame:
        predictions = mllib.load_exported(model.folder, model.kind).transform(
            comments.select("doc_id", "words")
        )
        score_cols = (
            vector_to_array("rawPrediction")[label].alias(f"score_{label}")
            for label in (0, 1)
        )
        model_cols = F.lit(model.kind).alias("kind"), F.lit(model.name).alias(
            "model_name"
        )
        return predictions.select(*model_cols, "doc_id", *score_cols, "prediction")

    return reduce(
        DataFrame.unionByName,
        run_concurrently(comments.sparkSession, score_model, exported_models),
    )


def _escape_folder_name(name: str) -> str:
    """Hex-escape special characters so that arbitrary model names are safe to use in a path."""
    return "model-" + "".join(
        char if char.isalnum() or char == "_" else f"-{ord(char):x}-" for char in name
    )
