import os
import time
from functools import partial
from types import SimpleNamespace

import pytest

from panelcast import runtime
from panelcast.files import Files
from panelcast.models import forecaster
from panelcast.models.settings import TREE, WET_DRY
from panelcast.queries.inputs import write_export_folder


class SessionWithoutSharedFolder:
    def __init__(self, master):
        checkpoint_dirs = []
        self.conf = {}
        self.sparkContext = SimpleNamespace(
            master=master,
            setCheckpointDir=checkpoint_dirs.append,
            getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        )


def test_materialized_writes_to_shared_folder_and_cleans_up_on_exit(spark):
    with runtime.materialized(spark.range(5)) as materialized_df:
        files = [path.removeprefix("file://") for path in materialized_df.inputFiles()]
        assert materialized_df.count() == 5 and all(map(os.path.exists, files))
    assert all(
        path.startswith(spark.conf.get("spark.checkpoint.dir")) for path in files
    )
    assert not any(map(os.path.exists, files))


def test_shared_folder_is_required_except_in_local_mode():
    local_session = SessionWithoutSharedFolder("local[2]")
    assert runtime.get_shared_folder(local_session) == runtime.get_shared_folder(
        local_session
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            runtime.get_shared_folder(SessionWithoutSharedFolder(master))


def test_parallel_actions_preserve_result_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "tests")
    results = runtime.run_in_parallel(
        spark, lambda n: (n, sc.getLocalProperty("owner")), range(9)
    )
    assert results == [(n, "tests") for n in range(9)]


def test_nested_pools_share_fit_concurrency_limit(spark, monkeypatch):
    active_fits, active_counts = [], []

    def fake_fit(_):
        active_fits.append(True)
        active_counts.append(len(active_fits))
        time.sleep(1)
        active_fits.pop()

    def run_nested_fits(_):
        runtime.run_in_parallel(
            spark, partial(forecaster.Forecaster.fit, df, TREE), [WET_DRY] * 4
        )

    df = spark.sql("SELECT 1D AS lag_rh, 1D AS rh")
    monkeypatch.setattr(
        forecaster, "estimator", lambda *_: SimpleNamespace(fit=fake_fit)
    )
    runtime.run_in_parallel(spark, run_nested_fits, range(4))
    assert (
        len(active_counts) == 16
        and 1 < max(active_counts) <= runtime.DEFAULT_PARALLELISM
    )


def test_text_export_is_written_to_scratch_folder(spark, empty_dir):
    assert "/scratch-" in write_export_folder(spark, empty_dir)


def test_published_file_is_never_overwritten(spark, tmp_path):
    fs = Files(spark)
    path = f"{tmp_path}/new/note.json"
    fs.publish_text(path, "één")
    with pytest.raises(FileExistsError):
        fs.publish_text(path, "twee")
    assert fs.read_text(path) == "één" and fs.names(f"{tmp_path}/new") == ["note.json"]
