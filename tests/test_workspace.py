from types import SimpleNamespace

import pytest

from claimtally import filesystem, workspace
from claimtally.errors import ConfigurationError


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = workspace.materialize(spark.range(10))
    assert materialized_df.count() == 10
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_only_temporary_tables_are_cleaned_up_early(spark, tmp_path):
    retained_df = workspace.materialize(spark.range(3))
    with workspace.short_lived_tables(spark):
        [temp_df] = workspace.materialize_all(spark.range(3))
        temp_table_dir = temp_df.inputFiles()[0].rpartition("/")[0]
    filesystem.remove_scratch_folder(spark, str(tmp_path))
    assert filesystem.list_names(spark, temp_table_dir) == []
    assert retained_df.count() == 3
    assert tmp_path.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        workspace.shared_folder(session)


def test_run_concurrently_raises_after_remaining_steps_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
