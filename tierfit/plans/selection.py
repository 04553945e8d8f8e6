"""Jobs for selecting the features and transforms that the models use."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfit.frames import project, create_report_df, union_all
from tierfit.functions import numeric
from tierfit.model import Model, ModelSpec, Term
from tierfit.operators import evaluation, selection
from tierfit.operators.inference import coefficient_table
from tierfit.operators.splits import IS_TRAIN
from tierfit.operators.training import (
    summarize_designs,
    train_model,
    train_models,
    refit_with_features,
)
from tierfit.operators.validation import train_with_folds
from tierfit.plans.records import (
    RECORD_KEY,
    load_cached_records,
    split_records,
    with_folds,
)
from tierfit.presets import (
    BASIC,
    BASIC_CANDIDATES,
    CANDIDATES,
    COARSE,
    FULL,
    MINIMAL,
    build_coarse_tier,
)
from tierfit.schema import TARGET
from tierfit.sources.outputs import Output, Version

# The name under which the selected model is stored.
SELECTED = "selected"
# Redundant candidate features, and the region indicators that are added back after VIF pruning.
MANUALLY_DROPPED_FEATURES = ("infant_deaths", "diphtheria", "thinness_five_nine_years")
RESTORED_REGIONS = (
    "region_asia",
    "region_middle_east",
    "region_north_america",
    "region_rest_of_europe",
)
# Highly correlated pairs. Dropping only one feature of a pair understates their joint contribution.
CORRELATED_FEATURE_PAIRS = (
    ("diphtheria", "polio"),
    ("thinness_five_nine_years", "thinness_ten_nineteen_years"),
)
# Life tables are computed from these two measures, so using them is close to target leakage.
LIFE_TABLE_MEASURES = ("adult_mortality", "under_five_deaths")


def stepwise_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run significance-based stepwise selection on the 25 candidate features and report each addition and removal."""
    return select_stepwise(_train_candidate_model(spark, data_dir)).table(spark)


def vif_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate feature's R-squared against the others and its variance inflation factor (VIF)."""
    scores = selection.vif_scores(
        _train_candidate_model(spark, data_dir).train, CANDIDATES.features
    )
    return create_report_df(
        spark,
        ((name, *score) for name, score in scores.items()),
        "feature string, r2 double, vif double",
    )


def vif_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune the stepwise-selected features until none has a VIF above 10."""
    candidate_model = _train_candidate_model(spark, data_dir)
    return selection.vif_prune(
        candidate_model.train, sorted(select_stepwise(candidate_model).features)
    ).table(spark)


def vif_prune_uncentred(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Prune the basic model, which has no intercept, by uncentred VIF and publish its ``reduced_train`` records."""
    records = split_records(spark, data_dir)
    vif_result = selection.vif_prune_uncentred(
        train_model(records, BASIC).train, BASIC.features
    )
    retained_columns = BASIC.only(vif_result.kept).columns()
    with Output.of_job(spark, "vif_prune_uncentred", out_dir).publish() as version:
        version.write(
            "reduced_train",
            project(records.filter(IS_TRAIN), [*RECORD_KEY, TARGET], retained_columns),
        )
    return vif_result.table(spark)


def compare_feature_sets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare five feature sets for the unbinned model: all, stepwise, manual, VIF-pruned, and VIF-pruned plus regions.

    Publishes the ``stepwise_steps``, ``vif_drops`` and ``stepwise_coefficients`` tables.
    """
    candidate_model = _train_candidate_model(spark, data_dir)
    with Output.of_job(spark, "compare_feature_sets", out_dir).publish() as version:
        return write_selection_study(
            version, candidate_model, select_stepwise(candidate_model)
        )


def cross_validate_selection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cross-validate the five feature sets on the training split only, rerunning feature selection in each fold.

    Publishes the ``comparison``, and each fold's ``stepwise_steps`` and ``vif_drops``.
    """
    train_df = with_folds(
        load_cached_records(spark, data_dir, CANDIDATES.sources)
    ).filter(IS_TRAIN)
    fold_models = train_with_folds(train_df, [CANDIDATES])[CANDIDATES.name].folds
    feature_sets = []
    stepwise_dfs = []
    vif_dfs = []
    for fold_index, fold_model in enumerate(fold_models):
        stepwise_result = select_stepwise(fold_model)
        fold_column = F.lit(fold_index).alias("fold")
        vif_result = selection.vif_prune(
            fold_model.train, sorted(stepwise_result.features)
        )
        feature_sets.append(_build_feature_sets(stepwise_result, vif_result))
        stepwise_dfs.append(stepwise_result.table(spark).select(fold_column, "*"))
        vif_dfs.append(vif_result.table(spark).select(fold_column, "*"))
    comparison_df = selection.cross_validate_feature_sets(
        spark, fold_models, feature_sets
    )
    step_tables = {
        "stepwise_steps": union_all(stepwise_dfs).coalesce(1),
        "vif_drops": union_all(vif_dfs).coalesce(1),
    }
    with Output.of_job(spark, "cross_validate_selection", out_dir).publish() as version:
        version.write_all(comparison=comparison_df, **step_tables)
    return comparison_df


def compare_recipes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare five variants of the privacy-preserving models, and publish the ``coefficients`` of each.

    The standardized variant scales each split by its own statistics. Scaled by the training statistics, it
    would equal the coarse variant, so its row shows how per-split scaling affects the test error.
    """
    basic, candidate_model, coarse = train_models(
        split_records(spark, data_dir), [BASIC, BASIC_CANDIDATES, COARSE]
    ).values()
    train_stats, test_stats = (
        stats.standardized(["population_mln", "schooling"])
        for stats in (coarse.train, coarse.test)
    )
    models = [
        basic,
        refit_with_features(
            basic,
            "vif",
            selection.vif_prune_uncentred(basic.train, BASIC.features).kept,
        ),
        refit_with_features(
            candidate_model, "stepwise", select_stepwise(candidate_model).features
        ),
        coarse,
        refit_with_features(
            replace(coarse, train=train_stats, test=test_stats),
            "standardized",
            COARSE.features,
        ),
    ]
    with Output.of_job(spark, "compare_recipes", out_dir).publish() as version:
        version.write("coefficients", coefficient_table(spark, models))
    rows = [{"recipe": model.name, **model.scores} for model in models]
    return create_report_df(
        spark,
        rows,
        "recipe string, n_features int, train_rmse double, test_rmse double",
    )


def drop_one_feature_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the change in test RMSE from dropping each candidate feature or correlated feature pair."""
    candidate_model = _train_candidate_model(spark, data_dir)
    exclusions = [
        (),
        *((feature,) for feature in CANDIDATES.features),
        *CORRELATED_FEATURE_PAIRS,
    ]
    feature_sets = {
        ",".join(dropped) or "none": _exclude_candidates(*dropped)
        for dropped in exclusions
    }
    return (
        selection.compare_feature_sets(spark, candidate_model, feature_sets)
        .select(
            F.col("feature_set").alias("dropped"),
            "n_features",
            "train_rmse",
            "test_rmse",
        )
        .withColumn(
            "test_cost", F.col("test_rmse") - numeric.literal(candidate_model.test_rmse)
        )
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the mortality features contribute to accuracy by fitting with only them and without them."""
    records = split_records(spark, data_dir)
    variants = {
        "all": CANDIDATES.features,
        "mortality_only": LIFE_TABLE_MEASURES,
        "no_mortality": _exclude_candidates(*LIFE_TABLE_MEASURES, "infant_deaths"),
    }
    metrics_df = evaluation.feature_ablation(
        records, train_model(records, CANDIDATES), variants, "country"
    )
    return metrics_df.withColumnRenamed("unseen_group_rmse", "unseen_country_rmse")


def transform_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each sqrt or log feature by refitting with every available transform of that column."""
    transformed_terms = [
        term for term in CANDIDATES.terms if term.form in ("sqrt", "log")
    ]
    trial_terms = [
        replace(term, form=form)
        for term in transformed_terms
        for form in numeric.TRANSFORMS
    ]
    designs = summarize_designs(
        split_records(spark, data_dir),
        [_build_transform_spec(trial_term) for trial_term in trial_terms],
    )
    rows = []
    for trial_term, design in zip(trial_terms, designs):
        metrics = (None, None, None)
        if not design.not_finite:
            model = design.fitted()
            metrics = (
                model.fit.t_values[trial_term.name],
                model.train_rmse,
                model.test_rmse,
            )
        rows.append((trial_term.source, trial_term.form, *metrics))
    return create_report_df(
        spark,
        rows,
        "column_name string, form string, t_value double, train_rmse double, test_rmse double",
    )


def band_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the privacy/accuracy trade-off by training the binned tier with quartiles, quintiles and deciles."""
    band_counts = (4, 5, 10)
    specs = [
        MINIMAL,
        FULL,
        *(build_coarse_tier(n_bands, f"{n_bands} bands") for n_bands in band_counts),
    ]
    minimal, full, *coarse_models = train_models(
        split_records(spark, data_dir), specs
    ).values()
    rows = [
        {
            "bands": n_bands,
            **model.scores,
            "gap_closed": evaluation.gap_closed(model, minimal, full),
        }
        for n_bands, model in zip(band_counts, coarse_models)
    ]
    return create_report_df(
        spark, rows, "bands int, train_rmse double, test_rmse double, gap_closed double"
    )


def select_stepwise(candidate_model: Model) -> selection.SelectionResult:
    """Run stepwise selection over a trained model's features, using its training split."""
    return selection.stepwise_selection(
        candidate_model.train,
        candidate_model.spec.features,
        candidate_model.spec.target,
    )


def selected_model(records: DataFrame) -> Model:
    """Fit a model on the candidate features retained by stepwise selection."""
    candidate_model = train_model(records, CANDIDATES)
    return refit_with_features(
        candidate_model, SELECTED, select_stepwise(candidate_model).features
    )


def write_selection_study(
    version: Version, candidate_model: Model, chosen: selection.SelectionResult
) -> DataFrame:
    """Prune the selected features by VIF, write the intermediate results, and compare the five feature sets."""
    spark = version.spark
    vif_result = selection.vif_prune(candidate_model.train, sorted(chosen.features))
    version.write_all(
        stepwise_steps=chosen.table(spark),
        vif_drops=vif_result.table(spark),
        stepwise_coefficients=coefficient_table(
            spark, [refit_with_features(candidate_model, "stepwise", chosen.features)]
        ),
    )
    return selection.compare_feature_sets(
        spark, candidate_model, _build_feature_sets(chosen, vif_result)
    )


def _build_feature_sets(
    chosen: selection.SelectionResult, vif_result: selection.PruningResult
) -> dict[str, Iterable[str]]:
    return {
        "all": CANDIDATES.features,
        "stepwise": chosen.features,
        "manual": _exclude_candidates(*MANUALLY_DROPPED_FEATURES),
        "vif": vif_result.kept,
        "vif_regions": [*vif_result.kept, *RESTORED_REGIONS],
    }


def _train_candidate_model(spark: SparkSession, data_dir: str) -> Model:
    return train_model(split_records(spark, data_dir), CANDIDATES)


def _exclude_candidates(*dropped: str) -> list[str]:
    return [feature for feature in CANDIDATES.features if feature not in dropped]


def _build_transform_spec(trial_term: Term) -> ModelSpec:
    terms = tuple(
        trial_term if term.name == trial_term.name else term
        for term in CANDIDATES.terms
    )
    return ModelSpec(f"{trial_term.source} {trial_term.form}", terms, TARGET)
