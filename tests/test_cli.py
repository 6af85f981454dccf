"""Tests for the command-line interface."""

import pytest

from grainmill.cli import build_parser, main
from grainmill.jobs import all_jobs
from tests.support import read_input


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    """Make the CLI reuse the test SparkSession without changing its configuration."""
    monkeypatch.setattr("grainmill.cli.build_session", lambda master: spark)


def test_every_job_prints_help(capsys):
    parser = build_parser()
    for argv in [[], *[[name] for name in all_jobs()]]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*argv, "--help"])
        assert capsys.readouterr().out.startswith(" ".join(["usage: grainmill", *argv]))


def test_options_match_job_parameters():
    parser = build_parser()
    default_args = parser.parse_args(["retrain", "data"])
    assert (default_args.dataset_id, default_args.n_trials, default_args.run_id) == (
        545,
        40,
        None,
    )
    explicit_args = parser.parse_args(
        ["retrain", "data", "--n-trials", "3", "--gate", "0.5", "--run-id", "7"]
    )
    assert (explicit_args.n_trials, explicit_args.gate, explicit_args.run_id) == (
        3,
        0.5,
        "7",
    )
    preprocess_args = parser.parse_args(
        ["preprocess_files", "data", "--keys", "a", "b", "--parquet"]
    )
    assert (preprocess_args.keys, preprocess_args.parquet) == (["a", "b"], True)


def test_batch_job_writes_and_shows_result(sample, tmp_path, capsys):
    assert (
        main(
            [
                "stratified_folds",
                sample,
                "--folds",
                "3",
                "--result-dir",
                str(tmp_path),
                "--show",
                "2",
            ]
        )
        == 0
    )
    assert set(read_input(tmp_path, "stratified_folds")["fold"].to_pylist()) == {
        0,
        1,
        2,
    }
    assert "only showing top 2 rows" in capsys.readouterr().out


def test_streaming_job_persists_output(spark, sample, tmp_path):
    assert (
        main(
            [
                "log_notifications",
                sample,
                "--out-dir",
                str(tmp_path),
                "--files-per-batch",
                "1",
            ]
        )
        == 0
    )
    assert (
        spark.read.parquet(f"{tmp_path}/entries").count()
        == read_input(sample, "webhook_posts").num_rows
    )


def test_missing_input_is_reported_in_one_line(sample, tmp_path, capsys):
    assert main(["batch_inference", sample, "--input-path", f"{tmp_path}/absent"]) == 1
    assert (
        capsys.readouterr().err
        == f"grainmill batch_inference: Parquet table not found at {tmp_path}/absent\n"
    )
