"""Classification metrics for evaluating predictions against true classes.

Predictions are aggregated into confusion counts in one scan, and metrics are derived from those
counts. The ``keys`` arguments are the grouping columns, such as run and fold.
"""

from pyspark.sql import DataFrame

from groundshift.functions.numbers import all_finite, argmax
from groundshift.functions.sql import aggregate, append, array
from groundshift.functions.text import class_name
from groundshift.vocabulary import CLASS_COUNT

METRICS = ("accuracy", "balanced_accuracy", "weighted_f1", "macro_f1")

# Lower bound that keeps the log loss finite when a probability is zero.
MIN_PROBABILITY = 1e-16

# Whether a row's probabilities hold exactly one finite number per class.
HAS_VALID_PROBABILITIES = f"coalesce(size(probabilities) = {CLASS_COUNT} AND {all_finite('probabilities')}, false)"

_CLASS_CODES = array(map(str, range(CLASS_COUNT)))


def predict_class(scores_df: DataFrame) -> DataFrame:
    """Add the most probable class, its name and its probability, or nulls for invalid rows."""
    prediction_expr = f"if({HAS_VALID_PROBABILITIES}, {argmax('probabilities')}, NULL)"
    return append(
        append(scores_df, {"predicted_class": prediction_expr}),
        {
            "class_name": class_name("predicted_class"),
            "confidence": "get(probabilities, predicted_class)",
        },
    )


def held_out_predictions(scores_df: DataFrame) -> DataFrame:
    """Return predictions for rows with a fold, a known true class and valid probabilities."""
    is_evaluable = (
        f"fold IS NOT NULL AND true_class >= 0 AND true_class < {CLASS_COUNT}"
    )
    return append(
        scores_df.filter(is_evaluable).filter(HAS_VALID_PROBABILITIES),
        {"predicted_class": argmax("probabilities")},
    )


def confusion_counts(predictions_df: DataFrame, *keys: str) -> DataFrame:
    """Count the rows for each observed pair of ``true_class`` and ``predicted_class``."""
    group_cols = (*keys, "true_class", "predicted_class")
    return aggregate(predictions_df, group_cols, {"row_count": "count(*)"})


def confusion_matrix(counts_df: DataFrame, *keys: str) -> DataFrame:
    """Expand ``confusion_counts`` into a dense matrix per group, filling missing cells with 0."""
    cell_index = f"true_class * {CLASS_COUNT} + predicted_class"
    exploded_df = counts_df.selectExpr(
        "*", f"explode(sequence(0, {CLASS_COUNT**2 - 1})) AS cell"
    )
    aggs = {"row_count": f"sum(if({cell_index} = cell, row_count, 0))"}
    return aggregate(exploded_df, (*keys, "cell"), aggs).selectExpr(
        *keys,
        f"int(cell div {CLASS_COUNT}) AS true_class",
        f"cell % {CLASS_COUNT} AS predicted_class",
        "row_count",
    )


def class_report(counts_df: DataFrame, *keys: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and underlying counts. Division by zero yields 0."""
    is_true = "true_class = class_code"
    is_predicted = "predicted_class = class_code"
    class_counts_df = aggregate(
        counts_df.selectExpr("*", f"explode({_CLASS_CODES}) AS class_code"),
        (*keys, "class_code"),
        {
            "support": f"sum(if({is_true}, row_count, 0))",
            "predicted": f"sum(if({is_predicted}, row_count, 0))",
            "correct": f"sum(if({is_true} AND {is_predicted}, row_count, 0))",
        },
    )
    metric_exprs = {
        "class_name": class_name("class_code"),
        "class_precision": "coalesce(try_divide(correct, predicted), 0D)",
        "class_recall": "coalesce(try_divide(correct, support), 0D)",
        "f1": "coalesce(try_divide(2 * correct, support + predicted), 0D)",
    }
    return append(class_counts_df, metric_exprs)


def overall_metrics(counts_df: DataFrame, *keys: str) -> DataFrame:
    """Compute ``row_count`` and the four ``METRICS`` per group.

    Balanced accuracy averages over classes present in the true labels. Macro F1 averages over
    classes present in either the true labels or the predictions.
    """
    aggs = {
        "row_count": "sum(support)",
        "accuracy": "sum(correct) / sum(support)",
        "balanced_accuracy": "avg(class_recall) FILTER (WHERE support > 0)",
        "weighted_f1": "sum(f1 * support) / sum(support)",
        "macro_f1": "avg(f1) FILTER (WHERE support + predicted > 0)",
    }
    return aggregate(class_report(counts_df, *keys), keys, aggs)


def unpivot_metrics(counts_df: DataFrame, *keys: str) -> DataFrame:
    """Return ``overall_metrics`` in long format, with ``metric`` and ``value`` columns."""
    return overall_metrics(counts_df, *keys).unpivot(
        list(keys), list(METRICS), "metric", "value"
    )


def summarize_folds(per_fold_df: DataFrame, value_col: str, *keys: str) -> DataFrame:
    """Compute the fold count and the unweighted mean and population stddev of ``value_col``."""
    aggs = {
        "fold_count": "int(count(*))",
        "mean": f"avg({value_col})",
        "std": f"stddev_pop({value_col})",
    }
    return aggregate(per_fold_df, keys, aggs)


def log_loss(predictions_df: DataFrame, *keys: str) -> DataFrame:
    """Compute the mean negative log probability of the true class, without renormalizing."""
    loss = f"-ln(greatest(probabilities[true_class], {MIN_PROBABILITY}D))"
    return aggregate(
        predictions_df, keys, {"row_count": "count(*)", "log_loss": f"avg({loss})"}
    )


def calibration(predictions_df: DataFrame, *keys: str, num_bins: int = 10) -> DataFrame:
    """Compute accuracy and mean confidence for equal-width confidence bins.

    The model is overconfident in bins where ``accuracy`` is below ``mean_confidence``.
    """
    confidence = "greatest(0D, least(array_max(probabilities), 1D))"
    binned_df = append(
        predictions_df,
        {"band": f"least(int({confidence} * {num_bins}), {num_bins - 1})"},
    )
    aggs = {
        "row_count": "count(*)",
        "mean_confidence": f"avg({confidence})",
        "accuracy": "avg(int(predicted_class = true_class))",
    }
    return aggregate(binned_df, (*keys, "band"), aggs)
