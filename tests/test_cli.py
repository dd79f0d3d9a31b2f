"""Tests for the command-line interface."""

from datetime import date

import pytest

from rollbook import Rules, cli
from rollbook.jobs import JOBS
from rollbook.plans.extract.incremental import StoredExtract
from rollbook.plans.extract.record import extract_as_of
from tests.support import assert_same_as_sql, to_multiset


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)


def test_list_shows_every_job_with_description(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    descriptions = dict(line for line in lines if len(line) == 2)
    assert descriptions.keys() == JOBS.keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_run_accepts_source_config_rules_and_parameters(spark, messy, tmp_path):
    (tmp_path / "tables.toml").write_text(f'folder = "{messy}"')
    (tmp_path / "rules.toml").write_text("institution_id = 42")
    config_args = [
        "--source",
        f"{tmp_path}/tables.toml",
        "--rules",
        f"{tmp_path}/rules.toml",
    ]
    options = ["--output", str(tmp_path), "--set", "census_date=2016-10-01"]
    cli.main(["run", "extract_as_of", *config_args, *options])

    expected_df = extract_as_of(
        spark, messy, Rules(institution_id=42), date(2016, 10, 1)
    )
    assert to_multiset(spark.read.parquet(f"{tmp_path}/result")) == to_multiset(
        expected_df
    )


def test_export_job_writes_files_to_output_folder(messy, tmp_path):
    cli.main(
        ["run", "submission_csv_export", "--source", messy, "--output", str(tmp_path)]
    )
    assert any((tmp_path / "submission").glob("part-*"))


def test_no_result_flag_applies_delivery_without_writing_result(spark, messy, tmp_path):
    path_args = ["--source", messy, "--output", str(tmp_path)]
    cli.main(["run", "apply_delivery", *path_args, "--set", "number=0", "--no-result"])

    changes_df = StoredExtract(spark, str(tmp_path)).changes(0)
    assert_same_as_sql(changes_df.drop("last_delivery"), "build_extract", messy)
    assert not (tmp_path / "result").exists()


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["demographics"], "cannot open the table study_cohort"),
        (["demographics", "--set", "top=3"], "unexpected keyword argument 'top'"),
        (["apply_delivery"], "argument: 'number'"),
    ],
)
def test_invalid_input_exits_with_error_message(tmp_path, capsys, arguments, message):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(
            ["run", *arguments, "--source", str(tmp_path), "--output", str(tmp_path)]
        )
    assert exc_info.value.code != 0
    assert message in capsys.readouterr().err
