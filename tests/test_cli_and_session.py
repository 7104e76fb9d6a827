"""Tests for the CLI, session helpers and working directories."""

import json
import os
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest

from docshelf import cli
from docshelf.session import (
    configure_session,
    shared_folder,
    run_concurrently,
    work_folder,
)
from docshelf.sources.folder import Folder
from tests.helpers import settings


def test_cli_runs_job_by_name_with_options(spark, data_dir, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(
        ["run", "search_top_products", data_dir, "--limit", "2", "--save", output_path]
    )
    assert spark.read.parquet(output_path).count() == 2


def test_provision_load_and_scan(spark, tmp_path, capsys):
    declaration = {"id": "parts", "partitionKey": {"paths": ["/shelf"]}}
    (tmp_path / "manifest.json").write_text(json.dumps({"containers": [declaration]}))
    (tmp_path / "parts.jsonl").write_text(
        '{"id":"bolt","shelf":"a"}\n{"id":"nut","shelf":"b"}'
    )
    database_path = str(tmp_path / "database")
    cli.main(["provision", str(tmp_path / "manifest.json"), database_path])
    cli.main(["load", database_path, "parts", str(tmp_path / "parts.jsonl"), "--lines"])
    cli.main(["scan", database_path, "parts", "--key", "a"])
    stdout = capsys.readouterr().out
    assert "bolt" in stdout and "nut" not in stdout


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in cli.discover_jobs() if f"`{name}`" not in readme] == []


def make_stub_session(master, configured_dir=None):
    """Create a stub SparkSession on which ``setCheckpointDir`` has not been called."""
    dirs = [None]
    sc = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(
        sparkContext=sc, conf={"spark.checkpoint.dir": configured_dir}
    )


def test_work_folder_is_unique_under_configured_checkpoint_dir():
    session = make_stub_session("yarn", "hdfs:///shared/")
    assert work_folder(session, "job").startswith("hdfs:///shared/docshelf/job-")
    assert work_folder(session, "job") != work_folder(session, "job")


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode():
    assert os.path.isdir(shared_folder(make_stub_session("local[2]")))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session("yarn"))


def test_cluster_tasks_get_local_paths_only_under_shared_folder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("docshelf.sources.folder.on_one_machine", lambda _: False)
    assert Folder(spark, str(tmp_path)).for_tasks() is None
    assert Folder(spark, work_folder(spark, "job")).for_tasks() is not None


def test_configure_session_preserves_user_settings(spark):
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    with settings(spark, {conf_key: "false"}):
        assert configure_session(spark).conf.get(conf_key) == "false"


def test_concurrent_actions_inherit_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        results = run_concurrently(
            spark, lambda: 1, lambda: sc.getLocalProperty("spark.jobGroup.id")
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert results == [1, "nightly"]


def test_concurrent_actions_have_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def set_and_get(name):
        sc.setLocalProperty("name", name)
        barrier.wait()
        return sc.getLocalProperty("name")

    assert run_concurrently(
        spark, lambda: set_and_get("a"), lambda: set_and_get("b")
    ) == ["a", "b"]
