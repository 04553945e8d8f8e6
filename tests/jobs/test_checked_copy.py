"""Test that multi-pass jobs share one cache of validated records and never read a stale or incomplete cache."""

import pyarrow.parquet as pq
import pytest

from tests.support.traffic import watching
from tierfit.operators.checks import Rule
from tierfit.plans import diagnostics, evaluation
from tierfit.plans.records import load_cached_records
from tierfit.presets import RECORD_RULES
from tierfit.sources.files import FileStore


@pytest.fixture
def write_records(sample_dir, tmp_path):
    """Return a function that writes the table as one part file whose name and size are the same for any ``bmi``."""
    records = pq.read_table(f"{sample_dir}/country_years.parquet")
    (table_dir := tmp_path / "country_years.parquet").mkdir()

    def write(bmi):
        updated_records = records.set_column(
            records.schema.get_field_index("bmi"), "bmi", [[bmi] * len(records)]
        )
        pq.write_table(updated_records, table_dir / "part.parquet", compression="none")
        return (table_dir / "part.parquet").stat().st_size

    return write


def collect_validated_bmi(spark, data_dir):
    return [
        bmi
        for (bmi,) in load_cached_records(spark, str(data_dir), ["bmi"])
        .select("bmi")
        .collect()
    ]


def test_multiple_reports_scan_source_once(spark, write_records, tmp_path):
    write_records(21.5)
    with watching(spark) as metrics:
        evaluation.evaluate_model(spark, str(tmp_path))
        evaluation.tier_accuracy_ladder(spark, str(tmp_path))
        diagnostics.selected_model_report(spark.newSession(), str(tmp_path))
    assert metrics.scans("country_years") == 1


def test_in_place_update_and_rule_change_invalidate_cache(
    spark, write_records, tmp_path, monkeypatch
):
    file_size = write_records(21.5)
    assert set(collect_validated_bmi(spark, tmp_path)) == {21.5}
    assert write_records(22.5) == file_size
    assert set(collect_validated_bmi(spark, tmp_path)) == {22.5}
    monkeypatch.setitem(RECORD_RULES, "bmi", Rule(at_most=22))
    assert collect_validated_bmi(spark, tmp_path) == []


def test_incomplete_cache_is_rebuilt(spark, write_records, tmp_path, monkeypatch):
    write_records(21.5)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(FileStore, "write")
        collect_validated_bmi(spark, tmp_path)
    with watching(spark) as metrics:
        assert collect_validated_bmi(spark, tmp_path) == collect_validated_bmi(
            spark, tmp_path
        )
    assert metrics.scans("country_years") == 1


def test_additional_column_can_be_loaded_after_caching(spark, write_records, tmp_path):
    write_records(21.5)
    n_valid = len(collect_validated_bmi(spark, tmp_path))
    assert (
        load_cached_records(spark, str(tmp_path), ["received_at"]).dropna().count()
        == n_valid
    )
