import pyarrow.parquet as pq
import pytest

from tests.llm import made_up


@pytest.fixture(scope="session")
def odd_rows():
    return made_up.make_edge_case_documents()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows, tmp_path_factory):
    """Return the edge-case documents as a DataFrame backed by three Parquet files.

    Includes extra columns whose names collide with the operators' internal columns.
    """
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    docs = made_up.with_clashing_columns(made_up.corpus(spark, odd_rows))
    docs.repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    return made_up.corpus(spark, [])


@pytest.fixture(scope="session")
def sample_rows(data_dir):
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
