from types import SimpleNamespace

import pytest

from footfall.scratch import (
    SHARED_DIR_CONF_KEY,
    materialize,
    get_shared_dir,
    temporary_scratch,
)
from footfall.sources.files import HadoopFileSystem


def test_temporary_scratch_deletes_only_files_created_in_scope(spark):
    fs = HadoopFileSystem(spark, get_shared_dir(spark))
    existing_df = materialize(spark.range(3))
    with temporary_scratch(spark):
        temp_files = materialize(spark.range(5)).inputFiles()
        assert all(map(fs.exists, temp_files))
    assert temp_files and not any(map(fs.exists, temp_files))
    assert existing_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_has_no_local_fallback_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONF_KEY):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
