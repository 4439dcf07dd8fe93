"""Where job state goes when a session names no checkpoint folder."""

import warnings
from unittest.mock import MagicMock

import pytest

from casetrend.sources.storage import work_dir


def session(master):
    """Stands in for a session of a cluster, which a test cannot start."""
    spark = MagicMock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.side_effect = [None, "/warehouse/casetrend-checkpoints/1"]
    spark.conf.get.side_effect = lambda name, default=None: {"spark.sql.warehouse.dir": "/warehouse"}.get(name, default)
    return spark


def test_a_cluster_without_a_checkpoint_folder_is_warned():
    with pytest.warns(UserWarning, match="spark.checkpoint.dir is not set.*/warehouse/casetrend-checkpoints"):
        assert work_dir(session("yarn")) == "/warehouse/casetrend-checkpoints/1"


def test_a_single_machine_is_not_warned():
    with warnings.catch_warnings():
        warnings.simplefilter("error")
        assert work_dir(session("local[8]")) == "/warehouse/casetrend-checkpoints/1"
