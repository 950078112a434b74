"""Command-line interface: ``python -m groundshift``, or ``spark-submit`` with ``__main__.py``."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from groundshift.model.boosting import BoostingSettings
from groundshift.model.learners import load_model
from groundshift.model.softmax import SoftmaxSettings, fit_softmax_trees
from groundshift.plans import deliveries, feature_tables, folder_sync, training, tuning
from groundshift.plans.feature_tables import AS_SURVEYED, InputRules
from groundshift.schema import DATASETS
from groundshift.session import build_session
from groundshift.sources.geojson_files import read_train_and_test


def _build_boosting_settings(args: argparse.Namespace) -> BoostingSettings:
    settings_cls = SoftmaxSettings if args.softmax else BoostingSettings
    return settings_cls(
        **{field.name: getattr(args, field.name) for field in fields(settings_cls)}
    )


def _rules(args: argparse.Namespace) -> InputRules:
    return InputRules(args.reproject, args.date_format, args.strict_dates)


def _print_training_summary(result: training.TrainingResult, output_dir: str) -> None:
    result.report.orderBy("metric").show(truncate=False)
    print(
        f"Used {len(result.model.columns)} features; the submission is in {output_dir}/submission"
    )


def _cmd_features(spark: SparkSession, args: argparse.Namespace) -> None:
    paths = args.train, args.test, args.train_out, args.test_out, args.quarantine
    tables = feature_tables.geojson_to_feature_tables(spark, *paths, _rules(args))
    for dataset, table in tables.items():
        print(
            f"{dataset}: {table.rows.count()} rows, {len(table.rows.columns)} columns, "
            f"EPSG:{table.epsg}, {table.replaced_count} outlines replaced"
        )


def _cmd_train(spark: SparkSession, args: argparse.Namespace) -> None:
    paths = args.train, args.test, args.output
    result = training.train_and_predict(
        spark, *paths, _build_boosting_settings(args), single_file=args.single_file
    )
    _print_training_summary(result, args.output)


def _cmd_run(spark: SparkSession, args: argparse.Namespace) -> None:
    files = read_train_and_test(spark, args.train, args.test)
    result = training.files_to_submission(
        files,
        args.output,
        _build_boosting_settings(args),
        args.single_file,
        _rules(args),
    )
    _print_training_summary(result, args.output)


def _cmd_tune(spark: SparkSession, args: argparse.Namespace) -> None:
    param_grid = {"depth": args.depths, "learning_rate": args.learning_rates}
    candidates = tuning.candidate_grid(_build_boosting_settings(args), **param_grid)
    result = tuning.tune_classifier(
        spark.read.parquet(args.train), candidates, args.output
    )
    scores_df = result.report.select(*param_grid, "mean", "std", "chosen")
    scores_df.orderBy(*param_grid).show(len(candidates))


def _cmd_softmax(spark: SparkSession, args: argparse.Namespace) -> None:
    train_df = spark.read.parquet(args.train)
    settings = _build_boosting_settings(args)
    model = fit_softmax_trees(train_df, settings, feature_tables.stored_zone(train_df))
    model.save(spark, args.output)


def _predict(spark: SparkSession, args: argparse.Namespace) -> None:
    model = load_model(spark, args.model)
    if model is None:
        raise SystemExit(f"No saved model at {args.model}")
    features_df = spark.read.parquet(args.features)
    training.write_predictions(model, features_df, args.output, args.single_file)


def _cmd_score(spark: SparkSession, args: argparse.Namespace) -> None:
    paths = args.model, args.files, args.output
    deliveries.score_folder(spark, *paths, _rules(args), args.single_file)


def _cmd_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    sites_df = deliveries.ingest_geojson(spark, args.file, args.dataset, args.output)
    print(f"Stored {sites_df.count()} sites")


def _cmd_sync(spark: SparkSession, args: argparse.Namespace) -> None:
    sync_options = args.dataset, args.trust_times
    files_df = folder_sync.sync_folder(spark, args.files, args.output, *sync_options)
    files_df.groupBy("change", "outcome").count().orderBy("change", "outcome").show()


def _build_parser() -> argparse.ArgumentParser:
    def make_parent_parser(*parents) -> argparse.ArgumentParser:
        return argparse.ArgumentParser(add_help=False, parents=parents)

    rules = make_parent_parser()
    rules.add_argument(
        "--reproject", action="store_true", help="take other systems than WGS84"
    )
    rules.add_argument(
        "--date-format", default=AS_SURVEYED.date_format, help="(%(default)s)"
    )
    rules.add_argument(
        "--strict-dates", action="store_true", help="fail on an invalid date"
    )

    geojson = make_parent_parser(rules)
    geojson.add_argument(
        "--train", required=True, help="labelled GeoJSON: file, folder or pattern"
    )
    geojson.add_argument(
        "--test", required=True, help="GeoJSON of the sites to classify"
    )

    output = make_parent_parser()
    output.add_argument("--output", required=True, help="folder for the results")
    output.add_argument(
        "--single-file", action="store_true", help="write just one CSV part file"
    )

    trees = make_parent_parser()
    for field in fields(SoftmaxSettings):
        flag = "--" + field.name.replace("_", "-")
        help_text = (
            "(%(default)s)"
            if hasattr(BoostingSettings, field.name)
            else "softmax (%(default)s)"
        )
        trees.add_argument(flag, type=field.type, default=field.default, help=help_text)

    boosting = make_parent_parser(trees)
    softmax = make_parent_parser(trees)
    boosting.add_argument(
        "--softmax", action="store_true", help="fit all classes jointly"
    )
    softmax.set_defaults(softmax=True)

    fitting = make_parent_parser()
    fitting.add_argument("--train", required=True, help="the training feature table")
    fitting.add_argument("--output", required=True, help="folder for the results")

    parser = argparse.ArgumentParser(
        prog="groundshift", description="Land-change analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, summary: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(job=handler)
        return subparser

    features = add_command(
        "features", _cmd_features, "turn GeoJSON into feature tables", geojson
    )
    features.add_argument(
        "--train-out", required=True, help="where to write the training table"
    )
    features.add_argument(
        "--test-out", required=True, help="where to write the test table"
    )
    features.add_argument("--quarantine", help="where to write refused files")

    train = add_command(
        "train", _cmd_train, "cross-validate, fit and predict", output, boosting
    )
    train.add_argument("--train", required=True, help="the training feature table")
    train.add_argument("--test", required=True, help="the test feature table")

    add_command(
        "run",
        _cmd_run,
        "do both, resuming from finished tables",
        geojson,
        output,
        boosting,
    )

    tune = add_command(
        "tune", _cmd_tune, "search settings and save the best model", fitting, boosting
    )
    tune.add_argument("--depths", type=int, nargs="+", default=[4, 7])
    tune.add_argument("--learning-rates", type=float, nargs="+", default=[0.1, 0.2])

    add_command(
        "softmax",
        _cmd_softmax,
        "fit all classes jointly, as a table of nodes",
        fitting,
        softmax,
    )

    predict = add_command(
        "predict", _predict, "apply a saved model to a feature table", output
    )
    predict.add_argument(
        "--model", required=True, help="the model folder of a training run"
    )
    predict.add_argument(
        "--features", required=True, help="the feature table to classify"
    )

    score = add_command(
        "score", _cmd_score, "apply a saved model to GeoJSON files", rules, output
    )
    score.add_argument(
        "--model", required=True, help="the model folder of a training run"
    )
    score.add_argument(
        "--files", required=True, help="GeoJSON: file, folder or pattern"
    )

    ingest = add_command(
        "ingest", _cmd_ingest, "store one GeoJSON file of any size as a site table"
    )
    ingest.add_argument("--file", required=True, help="the GeoJSON file")
    ingest.add_argument("--dataset", required=True, choices=DATASETS)
    ingest.add_argument("--output", required=True, help="where to write the site table")

    sync = add_command(
        "sync", _cmd_sync, "keep a site table in step with a folder of GeoJSON files"
    )
    sync.add_argument(
        "--files", required=True, help="the folder that the files are delivered to"
    )
    sync.add_argument(
        "--output", required=True, help="where the sites and the manifest are kept"
    )
    sync.add_argument(
        "--dataset", choices=DATASETS, help="(the name of each file's subfolder)"
    )
    sync.add_argument(
        "--trust-times", action="store_true", help="hash only the touched files"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("groundshift").setLevel(logging.INFO)
    args.job(build_session(), args)
