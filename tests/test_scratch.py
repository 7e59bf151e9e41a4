from pathlib import Path
from unittest.mock import Mock

import pytest

from tieout.scratch import checkpoint, new_scratch_path, scratch_scope, stage
from tieout.session import default_settings, run_concurrently, get_setting_bytes


def get_staging_dir(staged_df):
    return Path(staged_df.inputFiles()[0].removeprefix("file://")).parent


def test_stage_writes_under_session_checkpoint_dir(spark):
    assert get_staging_dir(stage(spark.range(3))).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = None
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "any")


def test_scratch_scope_removes_only_its_own_staged_data(spark):
    existing_dir = get_staging_dir(stage(spark.range(3)))
    with scratch_scope(spark):
        outer_df = stage(spark.range(3))
        with scratch_scope(spark):
            [inner_df] = run_concurrently(spark, lambda: stage(outer_df))
            checkpointed_df = checkpoint(inner_df)
        assert (
            get_staging_dir(outer_df).exists(),
            get_staging_dir(inner_df).exists(),
        ) == (True, False)

    assert (existing_dir.exists(), get_staging_dir(outer_df).exists()) == (True, False)
    assert checkpointed_df.count() == 3


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.autoBroadcastJoinThreshold"
    with default_settings(spark, {configured_key: "99", unset_key: "3MB"}):
        assert (
            spark.conf.get(configured_key),
            get_setting_bytes(spark, unset_key),
        ) == ("4", 3 * 2**20)
    assert spark.conf.get(unset_key, None) is None
