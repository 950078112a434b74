"""Evaluation queries over the class probabilities produced by model runs."""

from pyspark.sql import DataFrame, SparkSession

from groundshift.operators import evaluation
from groundshift.plans.submissions import export_submissions
from groundshift.sources.tables import read_table
from groundshift.workspace import new_folder

_RUN_FOLD_KEYS = ("run_name", "fold")


def _read_held_out_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return evaluation.held_out_predictions(read_table(spark, sf_dir, "class_scores"))


def _fold_confusion_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return evaluation.confusion_counts(
        _read_held_out_predictions(spark, sf_dir), *_RUN_FOLD_KEYS
    )


def predict_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most probable class for each scored row."""
    predictions_df = evaluation.predict_class(read_table(spark, sf_dir, "class_scores"))
    return predictions_df.select(
        "score_id", "predicted_class", "class_name", "confidence"
    )


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the confusion matrix for each run and fold."""
    return evaluation.confusion_matrix(
        _fold_confusion_counts(spark, sf_dir), *_RUN_FOLD_KEYS
    )


def fold_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute accuracy, balanced accuracy, weighted F1 and macro F1 for each run and fold."""
    return evaluation.overall_metrics(
        _fold_confusion_counts(spark, sf_dir), *_RUN_FOLD_KEYS
    )


def class_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support for each run and fold."""
    return evaluation.class_report(
        _fold_confusion_counts(spark, sf_dir), *_RUN_FOLD_KEYS
    ).select(
        *_RUN_FOLD_KEYS,
        "class_code",
        "class_name",
        "class_precision",
        "class_recall",
        "f1",
        "support"
    )


def fold_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each run's four metrics across folds."""
    metrics_df = evaluation.unpivot_metrics(
        _fold_confusion_counts(spark, sf_dir), *_RUN_FOLD_KEYS
    )
    return evaluation.summarize_folds(metrics_df, "value", "run_name", "metric")


def class_fold_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of F1 across folds for each run and class."""
    keys = ("run_name", "class_code", "class_name")
    summary_df = evaluation.summarize_folds(class_report(spark, sf_dir), "f1", *keys)
    return summary_df.selectExpr(*keys, "mean AS mean_f1", "std AS std_f1")


def fold_log_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the multiclass log loss for each run and fold."""
    return evaluation.log_loss(
        _read_held_out_predictions(spark, sf_dir), *_RUN_FOLD_KEYS
    )


def score_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare mean confidence with accuracy per run and confidence bin, pooling all folds."""
    return evaluation.calibration(_read_held_out_predictions(spark, sf_dir), "run_name")


def metrics_by_area(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute accuracy and weighted F1 for each run and area, pooling all folds."""
    keys = ("run_name", "area_id")
    counts_df = evaluation.confusion_counts(
        _read_held_out_predictions(spark, sf_dir), *keys
    )
    return (
        evaluation.overall_metrics(counts_df, *keys)
        .join(read_table(spark, sf_dir, "survey_areas"), "area_id", "left")
        .select(*keys, "area_name", "province", "row_count", "accuracy", "weighted_f1")
    )


def submission_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a submission CSV with sequential row IDs for each run, then read the files back."""
    scores_df = read_table(spark, sf_dir, "class_scores")
    return export_submissions(scores_df, new_folder(spark, "run-submissions"))
