from __future__ import annotations

import json

import pytest
from pyspark.ml import Pipeline, classification
from pyspark.ml.feature import IDF, HashingTF, Tokenizer

from starsift.classifiers import LinearSvm, NaiveBayes
from starsift.cli import main
from starsift.functions.text import comment_text
from starsift.plans.scoring import score
from starsift.queries import inputs
from starsift.sources.mllib import export_model, import_model, load_exported
from starsift.sources.models import MissingModelError, load_model
from starsift.sources.tables import Table
from tests.support import collect_sorted_rows


def compute_mllib_features(comments):
    """Compute TF-IDF using only built-in MLlib stages, fitting IDF on the same comments."""
    stages = [
        Tokenizer(inputCol="text", outputCol="split"),
        HashingTF(inputCol="split", outputCol="counts", numFeatures=300),
        IDF(inputCol="counts", outputCol="features"),
    ]
    texts = comments.withColumn("text", comment_text("words"))
    return Pipeline(stages=stages).fit(texts).transform(texts)


@pytest.mark.parametrize(
    ("estimator", "settings"),
    [
        (classification.NaiveBayes, {}),
        (classification.LinearSVC, {"maxIter": 5, "threshold": 0.2}),
    ],
)
def test_imported_model_predictions_match_mllib(
    spark, odd_data, tmp_path, estimator, settings
):
    train, test = inputs.split_holdout(spark, odd_data)
    mllib_model = estimator(**settings).fit(compute_mllib_features(train))
    mllib_model.save(str(tmp_path / "stock"))
    main(
        [
            "import-model",
            "--mllib",
            str(tmp_path / "stock"),
            "--output",
            str(tmp_path / "ours"),
        ]
    )
    predictions = score(
        test, load_model(spark, tmp_path / "ours"), ["doc_id", "prediction"]
    )
    assert collect_sorted_rows(predictions) == collect_sorted_rows(
        mllib_model.transform(compute_mllib_features(test)).select(
            "doc_id", "prediction"
        )
    )


@pytest.mark.parametrize(
    ("model_class", "version", "complaint"),
    [
        ("LinearSVCModel", "2.4.8", "hashed tokens differently"),
        ("LogisticRegressionModel", "4.1.2", "neither"),
    ],
)
def test_rejects_missing_or_unsupported_models(
    spark, tmp_path, model_class, version, complaint
):
    with pytest.raises(MissingModelError):
        import_model(spark, tmp_path)
    metadata = {
        "class": f"org.apache.spark.ml.classification.{model_class}",
        "sparkVersion": version,
    }
    (tmp_path / "metadata").write_text(json.dumps(metadata))
    with pytest.raises(ValueError, match=complaint):
        import_model(spark, tmp_path)


@pytest.mark.parametrize(
    "classifier",
    [NaiveBayes(64, smoothing=0.5), LinearSvm(64, max_iter=2, reg_param=0.3)],
)
def test_export_overwrites_previous_model_and_preserves_weights_and_params(
    spark, five_comments, tmp_path, classifier
):
    model = classifier.fit(five_comments)
    export_model(spark, NaiveBayes(8).fit(five_comments), tmp_path)
    export_dir = export_model(spark, model, tmp_path)
    assert Table(spark, tmp_path).folders() == [export_dir]

    reloaded = import_model(spark, export_dir)
    stages = load_exported(export_dir, model.kind).stages
    assert stages[2].getNumFeatures() == 64 and list(stages[3].getScalingVec()) == list(
        model.idf
    )
    assert list(reloaded.coefficients) == list(model.coefficients)
    for name in ("intercept", "smoothing", "max_iter", "reg_param"):
        assert getattr(reloaded, name, None) == getattr(model, name, None)
