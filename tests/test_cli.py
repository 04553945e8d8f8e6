"""Tests for the CLI, which runs jobs by name and takes their parameters as arguments."""

import pytest

from tierfit import cli


def test_help_lists_all_jobs_and_excludes_helpers(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert {
        "train_tiers",
        "stream_form_usage",
        "estimate",
        *cli.discover_jobs(),
    } <= set(help_tokens)
    assert not {"stored_tiers", "form_limits", "split_records", "coverage"} & set(
        cli.discover_jobs()
    )


def test_save_writes_full_result(spark, sample_dir, study_of, tmp_path):
    cli.main(
        ["predict", sample_dir, "--tier", "minimal", "--save", str(tmp_path / "result")]
    )
    study = study_of(sample_dir)
    total = (
        spark.read.parquet(str(tmp_path / "result"))
        .groupBy()
        .sum("prediction")
        .first()[0]
    )
    assert total == pytest.approx(study.tiers["minimal"].predict(study.usable).sum())


def test_missing_model_store_exits_with_clear_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="tierfit: No models have been published"):
        cli.main(["estimate", str(tmp_path)])


def test_estimate_scores_valid_request_and_rejects_incomplete_request(
    spark, odd_dir, odd_store, study_of, capsys
):
    record = study_of(odd_dir).test.iloc[:1]
    fields = (
        "year",
        "region",
        "schooling",
        "gdp_per_capita",
        "economy_status_developing",
    )
    field_args = [
        f"--{field.replace('_', '-')}={record[field].item()}" for field in fields
    ]

    cli.main(["estimate", odd_store, "--consent", "no", *field_args])
    expected = study_of(odd_dir).tiers["minimal"].predict(record).item()
    assert f"|minimal|true||{expected:.12f}"[:-6] in capsys.readouterr().out.replace(
        " ", ""
    )

    cli.main(["estimate", odd_store, *field_args[2:]])
    assert "|minimal|false|year,region|" in capsys.readouterr().out.replace(" ", "")
