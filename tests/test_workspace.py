from types import SimpleNamespace

import pytest

from gatebook.folders import HadoopFolder
from gatebook.workspace import SHARED_DIR_CONF_KEY, cached, materialize, get_shared_dir
from tests.comparison import get_physical_plan


def make_fake_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_uses_configured_shared_dir():
    session = make_fake_session("yarn", {SHARED_DIR_CONF_KEY: "hdfs:///shared"})
    assert get_shared_dir(session) == "hdfs:///shared"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONF_KEY):
        get_shared_dir(make_fake_session(master, {}))


def test_local_session_does_not_require_shared_dir_conf():
    assert get_shared_dir(make_fake_session("local[2]", {}))


def test_materialize_truncates_lineage(spark):
    materialized_df = materialize(spark.range(5).distinct(), "numbers")
    assert "Aggregate" not in get_physical_plan(materialized_df)
    assert all(
        get_shared_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 5


def test_cached_unpersists_on_exception(spark):
    with pytest.raises(ZeroDivisionError), cached(spark.range(5)) as df:
        assert df.is_cached
        raise ZeroDivisionError
    assert not df.is_cached


def test_cached_preserves_existing_cache(spark):
    with cached(spark.range(5)) as outer_df:
        with cached(outer_df.select("id")):
            pass
        assert outer_df.storageLevel.useMemory


def test_create_raises_if_directory_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        HadoopFolder(spark, str(tmp_path)).create(temporary=True)
