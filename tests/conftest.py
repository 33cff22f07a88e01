import os
from contextlib import chdir

import pytest
from pyspark.ml.wrapper import JavaEstimator
from pyspark.sql import SparkSession

from panelcast.models import preparation
from panelcast.operators.skew import LARGE_GROUP_SETTING
from tests import made_up

pytest.register_assert_rewrite("tests.checks")

FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # Test jobs are too short to benefit from the optimizing JIT compiler or call-site tracking.
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
    )
    # Start outside the repository so that Python workers cannot import this package, which may
    # not be installed on a cluster's workers either.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write small synthetic tables with nulls, duplicates, ties, malformed text and station skew."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write the synthetic models along with empty input tables."""
    tables = made_up.make_edge_case_tables() | {
        "daily_obs": [],
        "export_lines": [],
        "forecast_log": [],
    }
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_groups(spark):
    """Lower the large-group threshold to 40 rows to trigger skew handling."""
    spark.conf.set(LARGE_GROUP_SETTING, "40")
    yield 40
    spark.conf.unset(LARGE_GROUP_SETTING)


@pytest.fixture
def learned_from(monkeypatch):
    """Record the `obs_id`s used to fit each set of quantile cut points and each MLlib model."""
    training_ids = []
    original_quantiles = preparation.sketched_quantiles
    original_fit = JavaEstimator._fit

    def record_ids(df):
        training_ids.append(
            frozenset(df.select("obs_id").toArrow()["obs_id"].to_pylist())
        )
        return df

    monkeypatch.setattr(
        preparation,
        "sketched_quantiles",
        lambda df, *args: original_quantiles(record_ids(df), *args),
    )
    monkeypatch.setattr(
        JavaEstimator,
        "_fit",
        lambda estimator, df: original_fit(estimator, record_ids(df)),
    )
    return training_ids
