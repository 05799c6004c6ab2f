from types import SimpleNamespace

import pytest

from tallywatch import storage
from tallywatch.sources.tables import read_raw


def make_unconfigured_session(master: str) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_intermediate_results_are_written_to_configured_checkpoint_dir(
    spark, settings, tmp_path
):
    settings(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            storage.CHECKPOINT_SETTING: str(tmp_path),
        }
    )
    assert storage.checkpoint(spark.range(3)).count() == 3
    assert storage.materialize_to_parquet(spark.range(3), "numbers").count() == 3
    assert list(tmp_path.glob("*/rdd-*/part-*"))
    assert list(tmp_path.glob("numbers-*/rows/part-*"))


def test_missing_checkpoint_dir_raises_on_cluster():
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.get_checkpoint_dir(
            make_unconfigured_session("k8s://https://cluster.invalid")
        )


def test_workspace_deletes_replaced_tables_and_cleans_up_on_exit(
    spark, settings, tmp_path
):
    settings(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            storage.CHECKPOINT_SETTING: str(tmp_path),
        }
    )
    with storage.Workspace(spark, "loop") as workspace:
        numbers_df = workspace.table("numbers", spark.range(9))
        assert workspace.table("numbers", numbers_df.where("id < 4")).count() == 4
        assert len(list(tmp_path.glob("loop-*/*"))) == 1
    assert not list(tmp_path.glob("loop-*"))


def test_read_json_returns_default_for_truncated_or_missing_file(spark, tmp_path):
    storage.write_json(spark, str(tmp_path / "whole"), 120)
    (tmp_path / "torn").write_text((tmp_path / "whole").read_text()[:-2])
    assert [
        storage.read_json(spark, str(tmp_path / name), -1)
        for name in ("whole", "torn", "absent")
    ] == [120, -1, -1]


def test_read_raw_applies_session_defaults_without_overriding_user_config(
    spark, empty_tables
):
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    threshold_key = "spark.sql.autoBroadcastJoinThreshold"
    tuned_session.conf.set(threshold_key, "1k")
    for session in (default_session, tuned_session):
        read_raw(session, empty_tables, "poll_docs")
        assert "RocksDB" in session.conf.get(
            "spark.sql.streaming.stateStore.providerClass"
        )
    assert (
        default_session.conf.get(threshold_key),
        tuned_session.conf.get(threshold_key),
    ) == ("-1", "1k")
    assert (
        tuned_session.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None)
        is None
    )
