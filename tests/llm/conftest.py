import pytest
from tokenizers import Tokenizer

from girowatch.llm.frames import MAX_BROADCAST_ENTRIES_KEY
from girowatch.llm.tokens import broadcast_tokenizer
from tests.support import settings


@pytest.fixture(scope="session")
def tokenizer(spark) -> Tokenizer:
    return Tokenizer.from_str(broadcast_tokenizer(spark).value["definition"])


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins so that small tables use the same join strategy as a large corpus."""
    with settings(
        spark,
        {MAX_BROADCAST_ENTRIES_KEY: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield
