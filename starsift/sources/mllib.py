"""Import and export classifiers trained on ``HashingTF`` features in the standard MLlib format."""

from __future__ import annotations

import json
import time

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel, classification
from pyspark.ml.feature import ElementwiseProduct, HashingTF, SQLTransformer, Tokenizer
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import Row, SparkSession

from starsift.classifiers import Model, NaiveBayesModel, SvmModel
from starsift.sources import files
from starsift.sources.models import MissingModelError
from starsift.sources.tables import Table

FEATURES_FOLDER = "features"

_LOADERS = {"nb": classification.NaiveBayesModel, "svm": classification.LinearSVCModel}
_PACKAGE = "org.apache.spark.ml.classification"
# HashingTF mapped tokens to different buckets before this major version of Spark.
_FIRST_COMPATIBLE_VERSION = 3


def import_model(spark: SparkSession, location: str) -> NaiveBayesModel | SvmModel:
    """Import a multinomial Naive Bayes or linear SVM model. It has no IDF weights, as MLlib saves none with it."""
    try:
        metadata = spark.read.json(
            files.join(location, "metadata"), "class STRING, sparkVersion STRING"
        ).first()
    except AnalysisException as error:
        raise MissingModelError(f"There is no MLlib model at {location}") from error
    converter = _CONVERTERS.get(metadata and metadata["class"])
    if converter is None:
        raise ValueError(
            f"{location} holds neither a Naive Bayes model nor a linear SVM."
        )
    if int(metadata.sparkVersion.partition(".")[0]) < _FIRST_COMPATIBLE_VERSION:
        raise ValueError(
            f"Spark {metadata.sparkVersion} hashed tokens differently; train this model again."
        )
    return converter(str(location))


def export_model(spark: SparkSession, model: Model, location: str) -> str:
    """Save the model in MLlib format, overwriting any export at ``location``, and return the output folder.

    Load the folder with ``NaiveBayesModel.load`` or ``LinearSVCModel.load``; predictions are indices into the
    labels in ascending order. Load the ``features`` subfolder with ``PipelineModel.load`` to transform ``words``
    into feature vectors using the model's feature count and IDF weights.
    """
    if model.kind not in _LOADERS or model.idf is None:
        raise ValueError(
            "Only a Naive Bayes model or linear SVM with fixed IDF weights can be exported."
        )
    if isinstance(model, NaiveBayesModel):
        params = {"smoothing": float(model.smoothing), "modelType": "multinomial"}
        theta = DenseMatrix(
            *model.log_weights.shape, model.log_weights.ravel(), isTransposed=True
        )
        data = Row(
            pi=DenseVector(model.log_priors), theta=theta, sigma=DenseMatrix(0, 0, [])
        )
    else:
        params = {"maxIter": model.max_iter, "regParam": float(model.reg_param)}
        data = Row(
            coefficients=DenseVector(model.coefficients),
            intercept=float(model.intercept),
        )
    metadata = {
        "class": f"{_PACKAGE}.{_LOADERS[model.kind].__name__}",
        "timestamp": int(1000 * time.time()),
        "sparkVersion": spark.version,
        "uid": f"starsift_{model.kind}",
        "paramMap": params,
        "defaultParamMap": {},
    }
    stages = [
        SQLTransformer(
            statement="SELECT *, concat_ws(' ', words) AS comment_text FROM __THIS__"
        ),
        Tokenizer(inputCol="comment_text", outputCol="tokens"),
        HashingTF(numFeatures=model.width, inputCol="tokens", outputCol="term_counts"),
        ElementwiseProduct(
            scalingVec=DenseVector(model.idf),
            inputCol="term_counts",
            outputCol="features",
        ),
    ]

    def write_model(folder: str) -> None:
        files.write_text(
            spark, files.join(folder, "metadata", "part-00000"), json.dumps(metadata)
        )
        spark.createDataFrame([data]).coalesce(1).write.parquet(
            files.join(folder, "data")
        )
        PipelineModel(stages).save(files.join(folder, FEATURES_FOLDER))

    return Table(spark, location).replace_with(write_model)


def load_exported(folder: str, kind: str) -> PipelineModel:
    """Load an exported model and its feature stages as one standard MLlib pipeline, as an external consumer would."""
    return PipelineModel(
        [
            *PipelineModel.load(files.join(folder, FEATURES_FOLDER)).stages,
            _LOADERS[kind].load(folder),
        ]
    )


def _naive_bayes(location: str) -> NaiveBayesModel:
    model = classification.NaiveBayesModel.load(location)
    if model.getModelType() != "multinomial" or model.isSet("thresholds"):
        raise ValueError(
            "Only multinomial Naive Bayes without class thresholds can be imported."
        )
    class_indices = tuple(map(float, range(model.numClasses)))
    return NaiveBayesModel(
        class_indices, model.pi.toArray(), model.theta.toArray(), model.getSmoothing()
    )


def _svm(location: str) -> SvmModel:
    model = classification.LinearSVCModel.load(location)
    intercept = model.intercept - model.getThreshold()
    return SvmModel(
        model.coefficients.toArray(), intercept, model.getMaxIter(), model.getRegParam()
    )


_CONVERTERS = {
    f"{_PACKAGE}.NaiveBayesModel": _naive_bayes,
    f"{_PACKAGE}.LinearSVCModel": _svm,
}
