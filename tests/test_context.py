"""Where intermediate tables go."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from roomcast.context import cut_lineage, shared_dir


def session_stub(master: str, configured: str | None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: configured))


@pytest.mark.parametrize("master", ["local-cluster[3,2,1024]", "spark://host:7077", "yarn"])
def test_cluster_without_shared_folder_is_refused(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(session_stub(master, None))


def test_cut_keeps_rows_and_schema(spark):
    df = spark.createDataFrame([(1, None), (2, "b")], "k int, v string")
    cut = cut_lineage(df)
    assert cut.schema == df.schema
    assert sorted(map(tuple, cut.collect())) == [(1, None), (2, "b")]
    assert "/cut-" in cut.inputFiles()[0]
