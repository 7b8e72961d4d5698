"""The command-line runner and the choice of storage root."""

from __future__ import annotations

import pytest

from tripforge.__main__ import build_parser, dataset_job_names, main
from tripforge.sources import shared_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    def __init__(self, master, checkpoint=None, conf=None):
        self.sparkContext = _Context(master, checkpoint)
        self.conf = _Conf(conf or {})


def test_shared_root_prefers_the_configured_folder():
    assert shared_root(_Session("yarn", checkpoint="hdfs://nn/checkpoints/")) == "hdfs://nn/checkpoints"
    assert shared_root(_Session("yarn", conf={"spark.checkpoint.dir": "s3://b/ck"})) == "s3://b/ck"


def test_shared_root_refuses_a_local_folder_on_a_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(_Session("spark://head:7077"))


def test_shared_root_falls_back_to_a_local_folder_in_local_mode():
    session = _Session("local[2]")
    root = shared_root(session)
    assert "tripforge-" in root
    assert session.sparkContext.getCheckpointDir() == root


def test_runner_lists_dataset_jobs(capsys):
    assert main(["jobs"]) == 0
    listed = capsys.readouterr().out
    assert "feed_weekday_report" in listed and "cleaned_feed" in listed
    assert "read_table" not in dataset_job_names()


def test_runner_parses_layer_options():
    args = build_parser().parse_args(
        ["refresh", "--storage-root", "/shared/x", "--source-path", "/landing", "--file-glob", "*.parquet",
         "--full", "--max-files-per-trigger", "50"]
    )
    assert args.full and args.max_files_per_trigger == 50 and args.source_path == "/landing"
    assert build_parser().parse_args(["backfill", "--storage-root", "/r", "--source-table", "raw.trips"]
                                     ).max_files_per_trigger == 1000


def test_runner_builds_a_layer_config():
    from tripforge.__main__ import layer_config

    args = build_parser().parse_args(
        ["refresh", "--storage-root", "/shared/x/", "--source-path", "/landing",
         "--source-schema", "trip_id bigint, fare_amount double", "--gold-schema", "reports"]
    )
    config = layer_config(args)
    assert config.storage_root == "/shared/x"
    assert config.source.schema == "trip_id bigint, fare_amount double"
    assert config.gold_name == "reports.weekday_trip_metrics"


def test_runner_runs_a_job_over_a_dataset_folder(spark, sf_small, capsys):
    assert main(["run", "feed_weekday_report", sf_small, "--rows", "3"]) == 0
    shown = capsys.readouterr().out
    assert "day_name" in shown and "Sunday" in shown
    assert main(["run", "no_such_job", sf_small]) == 2


def test_runner_backfills_and_refreshes_layers(spark, sf_small, tmp_path, capsys):
    from tripforge.sources import unique_token

    token = unique_token()
    common = ["--storage-root", str(tmp_path / "layers"), "--source-path", sf_small,
              "--file-glob", "trip_feed.parquet", "--bronze-schema", f"cb_{token}",
              "--silver-schema", f"cs_{token}", "--gold-schema", f"cg_{token}"]
    assert main(["backfill", *common]) == 0
    backfilled = capsys.readouterr().out
    assert main(["refresh", *common]) == 0
    refreshed = capsys.readouterr().out
    assert "Sunday" in backfilled and backfilled == refreshed
