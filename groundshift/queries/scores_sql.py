"""DuckDB statements for the queries in ``scores``."""

from groundshift.queries.common_sql import (
    CLASS_LIST,
    PREDICTION_CTES,
    build_metric_ctes,
)

_FOLD_METRIC_CTES = build_metric_ctes("run_name, fold")

PREDICT_CLASS = f"""WITH {PREDICTION_CTES}
SELECT score_id, predicted_class, {CLASS_LIST}[predicted_class + 1] AS class_name,
    if(predicted_class IS NULL, NULL, list_max(probabilities)) AS confidence
FROM predictions"""

CONFUSION_MATRIX = f"""WITH {PREDICTION_CTES},
cells AS (
    SELECT *, unnest(range(6))::INT AS predicted_class
    FROM (
        SELECT *, unnest(range(6))::INT AS true_class
        FROM (SELECT DISTINCT run_name, fold FROM judged)
    )
)
SELECT run_name, fold, true_class, predicted_class, count(score_id) AS row_count
FROM cells LEFT JOIN judged USING (run_name, fold, true_class, predicted_class)
GROUP BY ALL"""

FOLD_METRICS = f"WITH {_FOLD_METRIC_CTES} SELECT * FROM metrics"

CLASS_REPORT = f"""WITH {_FOLD_METRIC_CTES}
SELECT run_name, fold, class_code, {CLASS_LIST}[class_code + 1] AS class_name,
    class_precision, class_recall, f1, support
FROM per_class"""

FOLD_SUMMARY = f"""WITH {_FOLD_METRIC_CTES}
SELECT run_name, metric, count(*)::INT AS fold_count, avg(score) AS mean, stddev_pop(score) AS std
FROM metrics UNPIVOT (score FOR metric IN (accuracy, balanced_accuracy, weighted_f1, macro_f1))
GROUP BY ALL"""

CLASS_FOLD_SUMMARY = f"""WITH {_FOLD_METRIC_CTES}
SELECT run_name, class_code, {CLASS_LIST}[class_code + 1] AS class_name,
    avg(f1) AS mean_f1, stddev_pop(f1) AS std_f1
FROM per_class
GROUP BY ALL"""

FOLD_LOG_LOSS = f"""WITH {PREDICTION_CTES}
SELECT run_name, fold, count(*) AS row_count,
    avg(-ln(greatest(probabilities[true_class + 1], 1e-16))) AS log_loss
FROM judged
GROUP BY ALL"""

SCORE_CALIBRATION = f"""WITH {PREDICTION_CTES}
SELECT run_name, least(floor(confidence * 10), 9)::INT AS band, count(*) AS row_count,
    avg(confidence) AS mean_confidence,
    count(*) FILTER (predicted_class = true_class) / count(*) AS accuracy
FROM (SELECT *, least(greatest(list_max(probabilities), 0), 1) AS confidence FROM judged)
GROUP BY ALL"""

METRICS_BY_AREA = f"""WITH {build_metric_ctes("run_name, area_id")}
SELECT run_name, area_id, area_name, province, row_count, accuracy, weighted_f1
FROM metrics LEFT JOIN survey_areas USING (area_id)"""

SUBMISSION_CSV = f"""WITH {PREDICTION_CTES}
SELECT run_name, row_number() OVER (PARTITION BY run_name ORDER BY score_id) - 1 AS id,
    predicted_class AS change_type
FROM predictions
WHERE fold IS NULL AND predicted_class IS NOT NULL"""
