"""Tests for evaluation metrics, checked against a hand-computed example and MLlib's evaluator."""

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from groundshift.operators import evaluation
from groundshift.sources.tables import read_table
from tests.support import index_by_key, collect_rows


def test_metrics_match_hand_computed_values(spark):
    pairs_df = spark.sql("VALUES (0, 0), (0, 0), (0, 1), (1, 1), (1, 3), (2, 1)")
    confusion_df = evaluation.confusion_counts(
        pairs_df.toDF("true_class", "predicted_class")
    )
    per_class = index_by_key(evaluation.class_report(confusion_df), "class_code")
    assert [per_class[code]["f1"] for code in range(6)] == pytest.approx(
        [0.8, 0.4, 0, 0, 0, 0]
    )
    (overall,) = collect_rows(evaluation.overall_metrics(confusion_df))
    assert overall == pytest.approx(
        {
            "row_count": 6,
            "accuracy": 1 / 2,
            "balanced_accuracy": 7 / 18,
            "weighted_f1": 8 / 15,
            "macro_f1": 3 / 10,
        }
    )


def test_fold_summary_uses_population_stddev(spark):
    (summary,) = evaluation.summarize_folds(
        spark.sql("VALUES 0.8D, 0.9D, 1D"), "col1"
    ).collect()
    assert tuple(summary) == pytest.approx((3, 0.9, 0.0816497))


def test_metrics_match_mllib(spark, tables):
    predictions_df = evaluation.held_out_predictions(
        read_table(spark, tables, "class_scores")
    )
    (overall,) = evaluation.overall_metrics(
        evaluation.confusion_counts(predictions_df)
    ).collect()
    pairs_df = predictions_df.selectExpr(
        "true_class AS label", "double(predicted_class) AS prediction"
    )
    for metric, mllib_metric in (("accuracy", "accuracy"), ("weighted_f1", "f1")):
        expected = MulticlassClassificationEvaluator(metricName=mllib_metric).evaluate(
            pairs_df
        )
        assert overall[metric] == pytest.approx(expected)
