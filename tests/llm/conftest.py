from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from airstrata.llm.bpe import Tokenizer
from airstrata.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from airstrata.session import session_settings


@pytest.fixture
def tiny_batches(spark: SparkSession) -> Iterator[None]:
    """Use small Arrow batches so that runs of equal rows span batch boundaries, as they do at scale."""
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "13"}
    ):
        yield


@pytest.fixture(scope="session")
def byte_tokenizer() -> Tokenizer:
    return Tokenizer.named(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer() -> Tokenizer:
    return Tokenizer.named(WORD_TOKENIZER)
