"""Tests for atomic publishing of tables and models: readers never see a partial run."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support.frames import from_pandas, make_panel_data, table
from tests.support.traffic import watching
from tierfit.frames import create_report_df
from tierfit.model import ModelSpec, band_terms, raw_terms
from tierfit.operators.scoring import with_prediction_intervals
from tierfit.operators.training import train_model
from tierfit.sources.model_store import ModelStoreError, load_models, save_models
from tierfit.sources.outputs import Output

SPEC = ModelSpec("banded", (*raw_terms("year"), *band_terms(["smooth", "tied"])), "y")


def test_finds_versions_under_path_with_glob_characters(spark, tmp_path):
    output = Output(spark, str(tmp_path / "runs [a] {b,c} *"))
    with output.publish() as version:
        version.documents["note"] = 1
    assert output.latest().documents == {"note": 1}


def test_writes_report_as_single_file_and_other_tables_in_parallel(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    report_rows = [(number,) for number in range(20)]
    with output.publish() as version:
        version.write_all(
            summary=create_report_df(spark, report_rows, "id bigint"),
            rows=spark.range(20, numPartitions=4),
        )
    assert output.read("summary").collect() == report_rows
    assert [len(output.read(name).inputFiles()) for name in ("summary", "rows")] == [
        1,
        4,
    ]


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    with pytest.raises(LookupError, match="Nothing has been published"):
        output.read("numbers")
    with output.publish() as version:
        version.write("numbers", spark.range(3))

    with pytest.raises(OSError, match="made up"), output.publish() as version:
        version.write("numbers", spark.range(5))
        raise OSError("a stop made up for the test")
    assert output.read("numbers").count() == 3

    with output.publish() as version:
        version.write("numbers", spark.range(5))
    assert output.read("numbers").count() == 5
    with pytest.raises(LookupError, match="no table named 'letters'"):
        output.read("letters")


def test_write_split_nulls_columns_outside_each_table_schema(spark, tmp_path):
    df = table(spark, id=[1, 2], figure=[1.5, 2.5])
    columns_by_table = {"kept": ["id", "figure"], "refused": ["id"], "unused": ["id"]}
    with Output(spark, str(tmp_path)).publish() as version:
        version.write_split(
            "both",
            df,
            F.when(df.id == 1, "kept").otherwise("refused"),
            columns_by_table,
        )

    assert [version.read(name).collect() for name in columns_by_table] == [
        [(1, 1.5)],
        [(2,)],
        [],
    ]
    assert pd.read_parquet(next(tmp_path.glob("*/both/*=refused"))).figure.isna().all()


def test_compaction_bounds_folder_count_and_write_amplification(spark, tmp_path):
    earlier_output = Output(spark, str(tmp_path))
    output = Output(spark, str(tmp_path))
    with watching(spark) as io_metrics:
        for batch_no, writer in enumerate([earlier_output] * 2 + [output] * 48):
            previous_version = writer.latest()
            with writer.publish() as version:
                version.write(
                    "numbers",
                    spark.range(
                        batch_no * 2000, (batch_no + 1) * 2000, numPartitions=1
                    ),
                )
                version.extend("numbers", previous_version)
            writer.expire_own(keep=2)
            assert len(version.tables["numbers"]["folders"]) <= 9

    assert io_metrics.rows_written <= 4 * 100_000
    assert sorted(output.read("numbers").toPandas().id) == list(range(100_000))
    assert [int(folder[:10]) for folder in output.obsolete(keep=2)] == [1, 2] and len(
        list(tmp_path.iterdir())
    ) <= 12


def test_loaded_model_scores_identically_to_trained_model(spark, tmp_path):
    df = from_pandas(spark, make_panel_data())
    trained = train_model(df, SPEC)
    with Output(spark, str(tmp_path)).publish() as version:
        save_models(version, [trained])
    loaded = load_models(spark, str(tmp_path), [SPEC])["banded"]

    assert (
        with_prediction_intervals(df, loaded).collect()
        == with_prediction_intervals(df, trained).collect()
    )
    assert loaded.scores == trained.scores
    np.testing.assert_equal(loaded.band_medians, trained.band_medians)

    with pytest.raises(ModelStoreError, match="another definition"):
        load_models(spark, str(tmp_path), [SPEC.only(["year", "smooth"])])
    with pytest.raises(ModelStoreError, match="no model named 'other'"):
        load_models(spark, str(tmp_path), [replace(SPEC, name="other")])


def test_missing_model_store_error_includes_path(spark, tmp_path):
    with pytest.raises(ModelStoreError, match="nowhere"):
        load_models(spark, str(tmp_path / "nowhere"), [SPEC])
