"""Example of a custom tier with user-defined feature engineering.

It uses income only relative to the training median, and caps child mortality at the 95th
percentile of the training records, so that outliers cannot identify a country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfit.frames import cached, create_report_df
from tierfit.model import custom_spec
from tierfit.operators.evaluation import parity_table
from tierfit.operators.quantiles import OrderStatistics, QuantileRequest
from tierfit.operators.splits import IS_TEST
from tierfit.operators.validation import train_with_folds
from tierfit.plans.records import RECORD_KEY, split_records, with_folds
from tierfit.schema import TARGET
from tierfit.sources.model_store import save_models
from tierfit.sources.outputs import Output

_HOLDOUT_SCHEMA = """holdout string, n_fit bigint, n_held bigint,
    median_income double, mortality_cap double, fit_rmse double, held_rmse double"""


def learn_limits(train: DataFrame) -> dict[str, float]:
    """Compute the median income and the child mortality cap (95th percentile)."""
    income = QuantileRequest("gdp_per_capita", 2)
    mortality = QuantileRequest("under_five_deaths", 20)
    quantiles = OrderStatistics(train, [income.column, mortality.column]).quantiles(
        [income, mortality]
    )
    return {
        "median_income": quantiles[income][0],
        "mortality_cap": quantiles[mortality][-1],
    }


def apply_limits(records: DataFrame, state: dict[str, float]) -> DataFrame:
    """Add ``relative_income`` and overwrite ``under_five_deaths`` with its capped value."""
    return records.withColumns(
        {
            "relative_income": F.log(F.col("gdp_per_capita") / state["median_income"]),
            "under_five_deaths": F.least(
                "under_five_deaths", F.lit(state["mortality_cap"])
            ),
        }
    )


CAPPED_TIER = custom_spec(
    "capped",
    ["year", "schooling", "relative_income", "under_five_deaths"],
    TARGET,
    learn_limits,
    apply_limits,
)


def custom_code_tier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train, cross-validate and score a custom tier, reporting the state learned for each holdout.

    Publishes a model store and the model's ``estimates`` for the test records.
    """
    required_columns = [
        *RECORD_KEY,
        "side",
        "year",
        "schooling",
        "gdp_per_capita",
        "under_five_deaths",
        TARGET,
    ]
    # The custom steps take two passes per holdout, so these few columns are worth caching.
    with cached(
        with_folds(split_records(spark, data_dir).select(*required_columns))
    ) as records:
        model, folds = train_with_folds(records, [CAPPED_TIER])[CAPPED_TIER.name]
        with Output.of_job(spark, "custom_code_tier", out_dir).publish() as version:
            save_models(version, [model])
            version.write(
                "estimates", parity_table(records.filter(IS_TEST), [model], RECORD_KEY)
            )
    models_by_holdout = {"test": model} | {
        f"fold_{idx}": fold for idx, fold in enumerate(folds)
    }
    rows = [
        {
            "holdout": name,
            "n_fit": holdout_model.train.n,
            "n_held": holdout_model.test.n,
            **holdout_model.state,
            "fit_rmse": holdout_model.train_rmse,
            "held_rmse": holdout_model.test_rmse,
        }
        for name, holdout_model in models_by_holdout.items()
    ]
    return create_report_df(spark, rows, _HOLDOUT_SCHEMA)
