"""The command line: ``python -m starsift COMMAND``, or ``starsift/__main__.py`` under ``spark-submit``."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starsift.classifiers import (
    Classifier,
    ConvergedSvm,
    DecisionTree,
    LinearSvm,
    Model,
    NaiveBayes,
)
from starsift.operators import labels, metrics, quality, sampling, words
from starsift.operators.features import DEFAULT_WIDTH
from starsift.plans import exports, incremental, ingest, promotion, scoring, training
from starsift.plans.backfill import MONTHS_PER_JOB, score_by_month
from starsift.plans.explain import top_contributing_tokens
from starsift.plans.upsert import CurrentPredictions
from starsift.queries.catalog import discover_queries
from starsift.session import build_session, create_small_dataframe
from starsift.sources import mllib
from starsift.sources.comments import FEED_SCHEMA, LABEL, Source, read_comments
from starsift.sources.models import (
    MissingModelError,
    load_model,
    read_model_rows,
    save_model,
)
from starsift.sources.tables import Table
from starsift.streaming.ingest import ExportLoader
from starsift.streaming.reports import DailyAccuracy, WordReport
from starsift.streaming.scoring import HistoryTracker, ProductTracker, RevisionScorer
from starsift.streaming.training import ExportTrainer, NaiveBayesTrainer

Arguments = argparse.Namespace

CLASSIFIERS = {
    "nb": NaiveBayes,
    "svm": LinearSvm,
    "converged-svm": ConvergedSvm,
    "tree": DecisionTree,
}
HYPERPARAMETERS = {
    "width": (int, "number of hash buckets"),
    "smoothing": (float, "nb: added to every count"),
    "n_features": (int, "nb: keep only this many buckets, chosen by chi-square"),
    "max_iter": (int, "svm: most iterations"),
    "reg_param": (float, "svm: strength of the L2 penalty"),
    "tolerance": (float, "converged-svm: allowed distance from the optimal objective"),
    "max_depth": (int, "tree: most levels"),
    "max_bins": (int, "tree: bins per bucket"),
    "thresholds": (
        str,
        "tree: 'counts', or 'median' to cut each bucket where it halves the rows",
    ),
}
LABELLINGS = {
    "binary": labels.labelled,
    "stars": labels.labelled_by_stars,
    "top-rating": labels.labelled_by_top_rating,
}
NON_SCORING_STREAMS = {
    "load-export": ExportLoader,
    "word-report": WordReport,
    "train-nb": NaiveBayesTrainer,
    "train-export": ExportTrainer,
}
SCORING_STREAMS = {
    "score": RevisionScorer,
    "track-products": ProductTracker,
    "history": HistoryTracker,
    "daily-accuracy": DailyAccuracy,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)
    try:
        args.run(build_session(f"starsift {args.command}"), args).show(
            args.show, truncate=80
        )
    except (ValueError, MissingModelError, AnalysisException) as error:
        parser.exit(1, f"starsift: {error}\n")


def load_export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load a JSON Lines export into a comment table, and set bad lines aside."""
    return ingest.load_export(spark, _build_source(args), args.output)


def check(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count the comments that training would leave out."""
    allowed = labels.BINARY_LABELS if args.labels == "binary" else labels.STAR_RATINGS
    return quality.profile(
        _build_source(args).read(spark), args.source or args.format, allowed
    )


def word_report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the most frequent words."""
    return exports.write_word_report(
        spark, _build_source(args), args.output, args.top
    ).orderBy("word_rank")


def split(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a repeatable split into training and test comments."""
    return (
        exports.write_split(
            _build_source(args).read(spark), args.output, args.train_share
        )
        .groupBy("side")
        .count()
    )


def featurize(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write labelled TF-IDF examples."""
    examples = _read_examples(spark, args)
    kept = sampling.balance_classes(examples) if args.balanced else examples
    return sampling.class_sizes(
        exports.write_examples(kept, args.output, args.width, args.dense)
    )


def train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train a classifier, and write the model, its test predictions and its metrics."""
    source, test_source = _build_source(args), None
    if args.test_source or args.test_option:
        options = {**source.options, **dict(args.test_option)}
        test_source = dataclasses.replace(
            source, location=args.test_source or source.location, options=options
        )
    classifier = _build_classifier(args)
    labelling = LABELLINGS[args.labels]
    sides = training.read_train_test_split(
        spark, source, test_source, labelling, args.train_share, args.balanced
    )
    if args.indexed:
        return training.train_indexed_tree(sides, args.output, classifier).metrics
    auc_score = (
        None
        if args.labels == "stars"
        else "probability_1" if args.classifier == "tree" else "margin"
    )
    return training.train_and_test(
        classifier, sides, args.output, args.batch_idf, auc_score
    ).metrics


def update_model(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a labelled batch into the Naive Bayes model at the output, or start one there."""
    incremental.merge_batch(
        _read_examples(spark, args), args.batch, args.output, NaiveBayes(args.width)
    )
    return read_model_rows(spark, args.output).select("labels", "n_rows", "batches")


def import_model(spark: SparkSession, args: Arguments) -> DataFrame:
    """Convert a Naive Bayes model or linear SVM that was saved by MLlib."""
    return save_model(spark, mllib.import_model(spark, args.mllib), args.output).select(
        "kind", "width"
    )


def export_model(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a Naive Bayes model or linear SVM as a folder that plain MLlib loads."""
    folder = mllib.export_model(spark, _model(spark, args), args.output)
    return create_small_dataframe(spark, [(folder,)], "folder STRING")


def retrain(spark: SparkSession, args: Arguments) -> DataFrame:
    """Retrain Naive Bayes, put it in service if it validates better, and score new comments with the winner."""
    train = _build_source(args)
    validation, new = (
        dataclasses.replace(train, location=where)
        for where in (args.test_source, args.new_source)
    )
    return promotion.retrain_and_score(
        spark, train, validation, new, args.service, args.output
    )


def explain(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write every comment's prediction with the tokens that speak most for it."""
    comments = read_comments(spark, _build_source(args))
    model = _model(spark, args)
    if not model.has_margin:
        raise ValueError(
            "Only the predictions of Naive Bayes and the SVM, for labels 0 and 1, can be explained."
        )
    weighted = scoring.with_fitted_idf(model, comments) if model.idf is None else model
    return Table(spark, args.output).replace(
        top_contributing_tokens(weighted, comments, args.top)
    )


def evaluate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Measure a saved model on labelled comments."""
    return metrics.summary(
        scoring.score(
            _read_examples(spark, args), _model(spark, args), ["label", "prediction"]
        )
    )


def score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Classify every comment with a saved model."""
    return scoring.write_predictions(
        read_comments(spark, _build_source(args)), _model(spark, args), args.output
    )


def upsert(spark: SparkSession, args: Arguments) -> DataFrame:
    """Start a table of current predictions from a collection or, with --feed, merge a feed into it."""
    table = CurrentPredictions(spark, args.output, _model(spark, args))
    if args.feed:
        table.merge(read_comments(spark, _build_source(args), FEED_SCHEMA))
    else:
        table.start_from(read_comments(spark, _build_source(args)))
    return table.read()


def backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score an archive into monthly folders, carrying on where an earlier run stopped."""
    archive = read_comments(spark, _build_source(args), needs=["posted_at"])
    predictions = score_by_month(
        archive, _model(spark, args), args.output, args.months_per_job
    )
    return predictions.groupBy("posted_month").count().orderBy("posted_month")


def stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a streaming job until it has caught up or, with --interval, until it is stopped."""
    if args.collection:
        if args.job != "history":
            raise ValueError("--collection goes with the history job")
        collection = Source(args.collection, args.format, id_field=args.id_field)
        job = HistoryTracker(
            spark, _build_source(args), args.output, _model(spark, args), collection
        )
    elif args.job in NON_SCORING_STREAMS:
        job = NON_SCORING_STREAMS[args.job](spark, _build_source(args), args.output)
    else:
        job = SCORING_STREAMS[args.job](
            spark, _build_source(args), args.output, _model(spark, args)
        )
    job.start(args.interval).awaitTermination()
    return job.result()


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made job over a data folder."""
    result = discover_queries()[args.name](spark, args.data)
    return Table(spark, args.output).replace(result) if args.output else result


def _build_source(args: Arguments) -> Source:
    return Source(
        args.source, args.format, dict(args.option), args.id_field, args.label_field
    )


def _read_examples(spark: SparkSession, args: Arguments) -> DataFrame:
    return LABELLINGS[args.labels](
        read_comments(spark, _build_source(args), needs=LABEL)
    )


def _build_classifier(args: Arguments) -> Classifier:
    kind = CLASSIFIERS[args.classifier]
    settings = {
        name: getattr(args, name)
        for name in HYPERPARAMETERS
        if getattr(args, name) is not None
    }
    if foreign := settings.keys() - {field.name for field in dataclasses.fields(kind)}:
        raise ValueError(
            f"{args.classifier} has no setting {', '.join(sorted(foreign))}"
        )
    if args.indexed and (kind is not DecisionTree or args.batch_idf):
        raise ValueError(
            "--indexed goes with --classifier tree and without --batch-idf"
        )
    return (
        dataclasses.replace(training.INDEXED_TREE, **settings)
        if args.indexed
        else kind(**settings)
    )


def _model(spark: SparkSession, args: Arguments) -> Model:
    if not args.model:
        raise ValueError("this job needs --model")
    model = load_model(spark, args.model, args.model_name, args.width)
    return (
        scoring.with_fitted_idf(model, read_comments(spark, Source(args.idf_from)))
        if args.idf_from
        else model
    )


def _key_and_value(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    source, labelled, model, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    repeated_option = {
        "type": _key_and_value,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    }
    source.add_argument(
        "--source", help="location of the input; connectors may need none"
    )
    source.add_argument(
        "--format",
        default="parquet",
        help="a Spark data source, such as json, text or mongodb",
    )
    source.add_argument(
        "--option", help="a reader option; may be repeated", **repeated_option
    )
    source.add_argument(
        "--id-field", default="doc_id", help="stored field that identifies a comment"
    )
    source.add_argument(
        "--label-field",
        default="classify",
        help="stored field with the label or rating",
    )
    labelled.add_argument(
        "--labels",
        choices=LABELLINGS,
        default="binary",
        help="0/1, 1 to 5, or 5 against lower",
    )
    model.add_argument("--model", help="location of a saved model or of a model table")
    model.add_argument("--model-name", help="which model of a model table to use")
    model.add_argument("--width", type=int, help="stop unless the model has this width")
    model.add_argument(
        "--idf-from", help="Parquet collection to take the IDF weights from"
    )
    output.add_argument("--output", required=True, help="folder to write to")

    parser = argparse.ArgumentParser(
        prog="starsift", description="Analyse and classify product comments."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(run: Callable, *parents: argparse.ArgumentParser) -> Callable:
        name = run.__name__.replace("_", "-")
        subparser = commands.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="result rows to print"
        )
        subparser.set_defaults(run=run)
        return subparser.add_argument

    command(load_export, source, output)
    command(check, source, labelled)
    command(word_report, source, output)(
        "--top", type=int, default=words.DEFAULT_REPORT_SIZE
    )
    command(split, source, output)(
        "--train-share", type=float, default=sampling.DEFAULT_TRAIN_SHARE
    )

    add = command(featurize, source, labelled, output)
    add("--width", type=int, default=DEFAULT_WIDTH)
    add(
        "--balanced",
        action="store_true",
        help="cut the larger class to the size of the smaller",
    )
    add(
        "--dense",
        action="store_true",
        help="write full-width arrays instead of sparse vectors",
    )

    add = command(train, source, labelled, output)
    add("--classifier", choices=CLASSIFIERS, default="nb")
    add("--train-share", type=float, default=sampling.DEFAULT_TRAIN_SHARE)
    add("--test-source", help="test on this collection instead of splitting")
    add(
        "--test-option",
        help="a reader option that differs for the test collection",
        **repeated_option,
    )
    add(
        "--balanced",
        action="store_true",
        help="cut the larger training class to the size of the smaller",
    )
    add(
        "--indexed",
        action="store_true",
        help="tree: index labels and features, and also write the rules",
    )
    add(
        "--batch-idf",
        action="store_true",
        help="weight the test comments with their own IDF",
    )
    for name, (kind, description) in HYPERPARAMETERS.items():
        add(f"--{name.replace('_', '-')}", type=kind, help=description)

    add = command(update_model, source, labelled, output)
    add(
        "--batch",
        required=True,
        help="name of the batch; each name is merged only once",
    )
    add("--width", type=int, default=DEFAULT_WIDTH)

    add = command(retrain, source, output)
    add(
        "--test-source",
        required=True,
        help="labelled collection on which the two models are compared",
    )
    add("--new-source", required=True, help="collection to score")
    add("--service", required=True, help="location of the saved model in service")

    command(import_model, output)(
        "--mllib", required=True, help="folder that MLlib saved the model in"
    )
    command(export_model, model, output)
    command(explain, source, model, output)(
        "--top", type=int, default=3, help="tokens per comment"
    )
    command(evaluate, source, labelled, model)
    command(score, source, model, output)
    command(upsert, source, model, output)(
        "--feed", action="store_true", help="the source is a feed of revisions"
    )
    command(backfill, source, model, output)(
        "--months-per-job", type=int, default=MONTHS_PER_JOB
    )

    add = command(stream, source, model, output)
    add("job", choices=[*NON_SCORING_STREAMS, *SCORING_STREAMS])
    add("--interval", help="time between batches, such as '1 minute'")
    add("--collection", help="history: comments that count as revision 0")

    add = command(query)
    add(
        "name", choices=discover_queries(), metavar="NAME", help="one of the jobs below"
    )
    add("--data", required=True, help="folder with the tables")
    add("--output", help="folder to write the result to")
    listing = commands.choices["query"]
    listing.formatter_class = argparse.RawDescriptionHelpFormatter
    listing.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(job)}" for name, job in discover_queries().items()
    )
    return parser
