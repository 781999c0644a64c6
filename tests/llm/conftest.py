"""Dataset fixtures for the corpus job tests."""

import os

import pytest

from tests.helpers import make_df
from tests.llm.helpers import documents, make_edge_case_rows


def _write(spark, output_dir, rows, labels):
    documents(spark, rows).repartition(3).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    make_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    labels = [
        (1, 0),
        (2, 1),
        (4, None),
        (None, 1),
        (6, 0),
        (6, 1),
        (8, 0),
        (9, 0),
        (404, 1),
    ]
    return _write(
        spark, tmp_path_factory.mktemp("odd_corpus"), make_edge_case_rows(), labels
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return _write(spark, tmp_path_factory.mktemp("empty_corpus"), [], [])


@pytest.fixture(params=["given_data", "odd_corpus", "empty_corpus"])
def corpus(request):
    """Run a test against the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
