"""Tests that retrying partially completed tasks does not change results."""

import pytest
from pyspark import TaskContext

from tests.support.compare import assert_same_rows
from tests.support.frames import from_pandas, make_panel_data
from tierfit.model import ModelSpec, band_terms, raw_terms
from tierfit.operators.diagnostics import durbin_watson, qq_points
from tierfit.operators.evaluation import evaluate_model
from tierfit.operators.holdout import leave_one_group_out
from tierfit.operators.level_folds import kfold_with_levels
from tierfit.operators.own_steps import correlation_index
from tierfit.operators.training import train_model
from tierfit.sources.outputs import Output

RAW_SPEC = ModelSpec("plain", raw_terms("year", "smooth"), "y")
BANDED_SPEC = ModelSpec("banded", band_terms(["smooth", "tied"]), "y")
INDEX_SPEC = ModelSpec(
    "indexed",
    raw_terms("blend"),
    "y",
    steps=correlation_index("blend", ["smooth", "tied"], "y"),
)


def fail_first_task_attempt(df):
    """Return the same rows, but fail each task's first attempt after it yields one batch."""

    def inject_failure(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a failure made up for the test")

    return df.mapInArrow(inject_failure, df.schema)


def evaluated(rows):
    return evaluate_model(rows, BANDED_SPEC, "group", ["id"])


def reweighted(rows):
    return leave_one_group_out(rows, [INDEX_SPEC], "group")


def by_level(rows):
    return kfold_with_levels(
        rows.selectExpr("*", "id % 3 AS fold"), RAW_SPEC, "group", k=3
    )


def ranked(rows):
    return qq_points(rows, "tied", ["id"])


def in_sequence(rows):
    return durbin_watson(
        rows.where("side = 'train'"), [train_model(rows, RAW_SPEC)], ["group", "id"]
    )


def written(rows):
    with Output.of_job(rows.sparkSession, "retried").publish() as version:
        version.write("rows", rows)
    return version.read("rows")


@pytest.mark.parametrize(
    ("result", "key"),
    [
        (evaluated, ""),
        (reweighted, "group"),
        (by_level, "fold"),
        (ranked, "place"),
        (in_sequence, ""),
        (written, "id"),
    ],
)
def test_task_retries_do_not_double_count(spark, result, key):
    df = from_pandas(spark, make_panel_data(), partitions=2)
    assert_same_rows(result(fail_first_task_attempt(df)), result(df), key)
