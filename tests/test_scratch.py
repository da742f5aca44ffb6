from unittest import mock

import pytest

from seatledger.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    new_scratch_path,
    get_shared_folder,
)
from tests.building import assert_rows


def session(master, checkpoint_dir=None):
    spark = mock.Mock()
    spark.conf = {CHECKPOINT_DIR_KEY: checkpoint_dir}
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_shared_folder_uses_configured_checkpoint_dir():
    assert get_shared_folder(session("yarn", "hdfs:///shared")) == "hdfs:///shared"


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    first_path = new_scratch_path(spark, "trial")
    second_path = new_scratch_path(spark, "trial")
    assert (
        second_path.startswith(get_shared_folder(spark)) and first_path != second_path
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(session(master))


def test_local_mode_falls_back_to_temp_dir():
    spark = session("local[8]")
    folder = get_shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def test_materialized_df_is_independent_of_source_and_cache(spark, tmp_path):
    source = tmp_path / "lines.txt"
    source.write_text("before")
    materialized_df = materialize(spark.read.text(str(source)))
    source.write_text("after!")
    spark.catalog.clearCache()
    assert_rows(materialized_df, [("before",)])
