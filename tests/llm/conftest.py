import pytest
from tokenizers import Tokenizer

from tallyworks.llm.tokenizing import Vocabulary
from tests.support import large_table_session


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large(spark):
    """Return a session that uses several partitions for small tables and never auto-broadcasts."""
    return large_table_session(spark)


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.default()


@pytest.fixture(scope="session")
def plain_ids(vocabulary):
    """Return a reference encoder that gets token IDs directly from the tokenizer library."""
    tokenizer = Tokenizer.from_file(vocabulary.path)

    def encode(text: str | None, specials_as_text: bool = False) -> list[int]:
        tokenizer.encode_special_tokens = specials_as_text
        return tokenizer.encode(text or "", add_special_tokens=False).ids

    return encode
