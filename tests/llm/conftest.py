import pytest

from reeltag.llm.byte_bpe import ByteBpe, load_tokenizer
from reeltag.operators import joins


@pytest.fixture(scope="session")
def tokenizer(spark) -> ByteBpe:
    return load_tokenizer(spark)


@pytest.fixture
def nothing_fits_a_broadcast(monkeypatch) -> None:
    """Force small tables to use the salted joins normally reserved for large ones."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
