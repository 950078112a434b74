"""Queries that prepare model inputs, and train and evaluate the classifier.

Queries that fit a model accept optional ``settings``. They default to the jobs' settings, with the
number of boosting rounds read from the ``spark.groundshift.boosting.rounds`` session config.
"""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from groundshift.concurrency import run_concurrently
from groundshift.functions import outline
from groundshift.model import drift, folds, insight, matrix, validation
from groundshift.model.boosting import (
    BoostingSettings,
    Selection,
    fit_classifiers,
    training_matrix,
)
from groundshift.model.feature_index import select_features
from groundshift.model.site_model import SiteModel
from groundshift.model.softmax import SoftmaxSettings, fit_softmax_trees
from groundshift.model.tree_table import TreeTable
from groundshift.operators import labels
from groundshift.operators.features import class_codes, site_features
from groundshift.operators.ordering import number_rows, sample_chunks
from groundshift.operators.outlines import COORDINATES, drop_empty_geometry
from groundshift.operators.zones import utm_epsg_from_sites
from groundshift.plans import training, tuning
from groundshift.plans.feature_tables import write_feature_table
from groundshift.schema import DATASETS, INPUT_BAND_COLUMNS, LABEL, TARGET
from groundshift.sources.tables import read_all_sites, read_table
from groundshift.vocabulary import CLASS_COUNT
from groundshift.workspace import new_folder

ROUNDS_CONFIG_KEY = "spark.groundshift.boosting.rounds"

# Default rounds. Per ``boosting_loss_curve``, each further round cuts validation loss by < 0.2%.
PLATEAU_ROUNDS = 40

# Grid search defaults. Fewer rounds keep the 13 fits fast.
SEARCH_ROUNDS = 20
PARAM_GRID = {"depth": (4, 7), "learning_rate": (0.1, 0.2)}


def resolve_boosting_settings(
    spark: SparkSession,
    settings: BoostingSettings | None = None,
    rounds: int = PLATEAU_ROUNDS,
) -> BoostingSettings:
    """Return ``settings`` or build them from the session config, defaulting to ``rounds``."""
    return settings or BoostingSettings(
        int(spark.conf.get(ROUNDS_CONFIG_KEY, str(rounds)))
    )


def _sites(spark: SparkSession, sf_dir: str, dataset: str = "train") -> DataFrame:
    return read_table(spark, sf_dir, f"{dataset}_sites", spread=True)


def _build_train_features(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, list[str]]:
    features = site_features(_sites(spark, sf_dir), labelled=True)
    return features, select_features(features)


def _build_cv_matrix(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, list[str]]:
    (features, columns), codes = _build_train_features(spark, sf_dir), class_codes(
        _sites(spark, sf_dir)
    )
    return training_matrix(features, columns, folds.FOLD_COUNT, codes=codes), columns


def _encoded_sites_with_geometry(spark: SparkSession, sf_dir: str) -> DataFrame:
    return labels.encode_label(
        drop_empty_geometry(read_table(spark, sf_dir, "train_sites"))
    )


def encode_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each training site's class name and encoded label."""
    encoded = labels.encode_label(read_table(spark, sf_dir, "train_sites"))
    return encoded.select("site_id", LABEL, TARGET)


def class_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count training sites with non-empty geometry per class."""
    return labels.count_classes(_encoded_sites_with_geometry(spark, sf_dir))


def stratified_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign the labelled sites to three folds, stratified by class."""
    labelled = _encoded_sites_with_geometry(spark, sf_dir).filter(
        f"{TARGET} IS NOT NULL"
    )
    return folds.stratified_folds(
        labelled.selectExpr("site_id", f"int({TARGET}) AS label")
    )


def prediction_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each test site's submission row number, or null if the site is dropped."""
    sites = read_table(spark, sf_dir, "test_sites")
    flagged = sites.selectExpr("site_id", f"{outline.has_vertex(COORDINATES)} AS kept")
    numbered = number_rows(
        flagged, "id", ["site_id"], ["kept"], sample_chunks(sites, ["site_id"])
    )
    return numbered.selectExpr("site_id", "if(kept, id, NULL) AS id")


def sanitize_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Zero-fill null and non-finite band values and clip extreme values for all sites."""
    sites = read_all_sites(spark, sf_dir, ["site_id", *INPUT_BAND_COLUMNS])
    return matrix.sanitize_features(sites, INPUT_BAND_COLUMNS)


def finite_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing, infinite and out-of-range values in each training feature column."""
    return matrix.count_invalid_values(*_build_train_features(spark, sf_dir))


def approx_feature_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate deciles of each training feature column."""
    return matrix.feature_deciles(*_build_train_features(spark, sf_dir))


def feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure drift between the training and test sets for each feature column."""
    train, columns = _build_train_features(spark, sf_dir)
    test = site_features(_sites(spark, sf_dir, "test"), labelled=False)
    return drift.feature_drift(train, test, columns)


def assemble_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each labelled site's class code and single-precision feature vector."""
    return matrix.assemble_labelled_features(*_build_train_features(spark, sf_dir))


def train_classifier(
    spark: SparkSession, sf_dir: str, settings: BoostingSettings | None = None
) -> DataFrame:
    """Fit on all labelled sites and predict each test site's class probabilities."""
    settings = resolve_boosting_settings(spark, settings)
    model, test = run_concurrently(
        spark,
        [
            partial(SiteModel.fit, _sites(spark, sf_dir), settings),
            partial(site_features, _sites(spark, sf_dir, "test"), labelled=False),
        ],
    )
    probability_exprs = (
        f"probabilities[{code}] AS p{code}" for code in range(CLASS_COUNT)
    )
    return model.predict(test).selectExpr(
        "site_id", *probability_exprs, "predicted_class"
    )


def feature_importance(
    spark: SparkSession, sf_dir: str, settings: BoostingSettings | None = None
) -> DataFrame:
    """Fit on the full training set and rank the features by importance."""
    settings = resolve_boosting_settings(spark, settings)
    return insight.feature_importance(
        spark, SiteModel.fit(_sites(spark, sf_dir), settings)
    )


def out_of_fold_predictions(
    spark: SparkSession, sf_dir: str, settings: BoostingSettings | None = None
) -> DataFrame:
    """Predict each labelled site's class with a model trained on the other folds."""
    settings = resolve_boosting_settings(spark, settings)
    cv_matrix, _ = _build_cv_matrix(spark, sf_dir)
    predictions = validation.out_of_fold_predictions(cv_matrix, settings)
    return predictions.select("site_id", "label", "fold", "predicted_class")


def cross_validation_report(
    spark: SparkSession, sf_dir: str, settings: BoostingSettings | None = None
) -> DataFrame:
    """Cross-validate, write per-fold confusion matrices and the report, and return the report."""
    settings = resolve_boosting_settings(spark, settings)
    cv_matrix, _ = _build_cv_matrix(spark, sf_dir)
    predictions = validation.out_of_fold_predictions(cv_matrix, settings)
    return validation.write_validation(
        predictions, new_folder(spark, "cross-validation")
    )


def boosting_loss_curve(
    spark: SparkSession, sf_dir: str, settings: BoostingSettings | None = None
) -> DataFrame:
    """Compute training and validation log loss over the boosting rounds."""
    settings = resolve_boosting_settings(spark, settings)
    cv_matrix, _ = _build_cv_matrix(spark, sf_dir)
    (classifier,) = fit_classifiers(cv_matrix, [Selection(insight.FITTED)], settings)
    return insight.loss_curve(cv_matrix, classifier)


def feature_group_ablation(
    spark: SparkSession, sf_dir: str, settings: BoostingSettings | None = None
) -> DataFrame:
    """Measure how geometry, tag, imagery and status features each affect validation F1."""
    settings = resolve_boosting_settings(spark, settings)
    return insight.family_ablation(*_build_cv_matrix(spark, sf_dir), settings)


def train_and_predict(
    spark: SparkSession, sf_dir: str, settings: BoostingSettings | None = None
) -> DataFrame:
    """Write both feature tables, run the training job on them, and return its predictions."""
    settings = resolve_boosting_settings(spark, settings)
    output_dir = new_folder(spark, "training")
    paths = {dataset: f"{output_dir}/{dataset}_features" for dataset in DATASETS}
    write_tasks = [
        partial(
            write_feature_table,
            _sites(spark, sf_dir, dataset),
            path,
            dataset == "train",
        )
        for dataset, path in paths.items()
    ]
    run_concurrently(spark, write_tasks)
    result = training.train_and_predict(
        spark, paths["train"], paths["test"], output_dir, settings
    )
    return result.predictions.select("id", "site_id", LABEL)


def geojson_to_submission(
    spark: SparkSession, sf_dir: str, settings: BoostingSettings | None = None
) -> DataFrame:
    """Run the feature and training jobs on the input files and return predictions with row IDs."""
    settings = resolve_boosting_settings(spark, settings)
    files = read_table(spark, sf_dir, "site_files", spread=True)
    output_dir = new_folder(spark, "submission")
    result = training.files_to_submission(files, output_dir, settings, allow_empty=True)
    return result.predictions.select("id", "file_id", "feature_pos", LABEL)


def tune_classifier(
    spark: SparkSession, sf_dir: str, settings: BoostingSettings | None = None
) -> DataFrame:
    """Cross-validate over ``PARAM_GRID``, save the best model, and return the candidate scores."""
    output_dir = new_folder(spark, "tuning")
    train = write_feature_table(
        _sites(spark, sf_dir), f"{output_dir}/train_features", labelled=True
    )
    settings = resolve_boosting_settings(spark, settings, SEARCH_ROUNDS)
    candidates = tuning.candidate_grid(settings, **PARAM_GRID)
    score_columns = (f"fold_{fold}" for fold in range(1, folds.FOLD_COUNT + 1))
    param_exprs = "int(depth) AS max_depth", "learning_rate", "int(rounds) AS rounds"
    report = tuning.tune_classifier(train.rows, candidates, output_dir).report
    return report.selectExpr(*param_exprs, *score_columns, "mean", "std", "chosen")


def softmax_tree_model(
    spark: SparkSession, sf_dir: str, settings: BoostingSettings | None = None
) -> DataFrame:
    """Fit a multiclass model with softmax loss, save it, and return its tree node table."""
    sites = _sites(spark, sf_dir)
    path = new_folder(spark, "softmax-model")
    epsg = utm_epsg_from_sites(sites)
    settings = SoftmaxSettings(**asdict(resolve_boosting_settings(spark, settings)))
    model = fit_softmax_trees(
        site_features(sites, True, epsg), settings, epsg, class_codes(sites)
    )
    model.save(spark, path)
    return TreeTable.load(spark, path).nodes
