import os

import pytest
from pyspark.sql import functions as F

from dunlin.llm.queries import default_tokenizer_path
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    NO_BROADCAST_CONF,
    create_documents_df,
)
from tests.support import override_spark_conf


@pytest.fixture
def odd_docs(spark):
    """Return documents with nulls in every column, empty and very long texts, duplicate rows and ids, and conflicting extra columns."""
    return create_documents_df(spark, EDGE_CASE_ROWS).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )


@pytest.fixture
def no_docs(spark):
    return create_documents_df(spark, [])


@pytest.fixture
def without_broadcasts(spark):
    with override_spark_conf(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture(scope="session")
def tokenizer_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder of the vocabulary files", pytrace=False
        )
    return default_tokenizer_path()
