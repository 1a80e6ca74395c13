from __future__ import annotations

from types import SimpleNamespace

import pytest

from signalwatch import runtime
from signalwatch.sources import files


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in runtime.scratch_path(spark)


def test_scratch_context_deletes_only_its_own_directories(spark):
    existing_df = runtime.stored(spark.range(3))
    with runtime.expiring_scratch(spark):
        with runtime.scratch_tables(spark) as materialize:
            (inner_file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
        (outer_file,) = runtime.stored(spark.range(3).coalesce(1)).inputFiles()
        assert files.list_names(spark, outer_file) and not files.list_names(
            spark, inner_file
        )
    assert not files.list_names(spark, outer_file) and existing_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    # Stub a cluster session with no checkpoint directory configured.
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(("keys", "is_hinted"), [(10, True), (11, False)])
def test_broadcast_hint_respects_key_limit(spark, monkeypatch, keys, is_hinted):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_KEYS", 10)
    plan = (
        runtime.broadcast_if_small(spark.range(keys))._jdf.queryExecution().analyzed()
    )
    assert ("broadcast" in plan.toString()) == is_hinted
