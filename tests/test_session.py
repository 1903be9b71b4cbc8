import tempfile
from pathlib import Path
from types import SimpleNamespace

import pytest

from shopstrata.session import (
    CHECKPOINT_DIR_KEY,
    materialise,
    run_concurrently,
    create_temp_dir,
    scratch_scope,
    get_shared_dir,
)


def test_materialise_writes_to_configured_checkpoint_dir(spark):
    materialised_df = materialise(spark.range(3), "numbers")
    assert materialised_df.count() == 3
    assert all(
        spark.conf.get(CHECKPOINT_DIR_KEY) in file
        for file in materialised_df.inputFiles()
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(cluster_session)


def test_get_shared_dir_falls_back_to_temp_dir_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    local_session = SimpleNamespace(conf={}, sparkContext=context)
    assert [get_shared_dir(local_session), get_shared_dir(local_session)] == 2 * [
        str(path) for path in tmp_path.iterdir()
    ]


def test_scratch_scope_removes_only_dirs_created_within_it(spark):
    dir_before = create_temp_dir(spark, "before")
    with scratch_scope(spark):
        scoped_dirs = [
            create_temp_dir(spark, "inside"),
            *run_concurrently(spark, lambda: create_temp_dir(spark, "beside")),
        ]
    dir_after = create_temp_dir(spark, "after")

    assert [Path(path).exists() for path in (dir_before, *scoped_dirs, dir_after)] == [
        True,
        False,
        False,
        True,
    ]


def test_concurrent_steps_inherit_local_properties_and_propagate_errors(spark):
    context = spark.sparkContext
    context.setLocalProperty("shopstrata.test", "inherited")
    assert run_concurrently(
        spark, lambda: 1, lambda: context.getLocalProperty("shopstrata.test")
    ) == [1, "inherited"]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
