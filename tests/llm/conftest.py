from __future__ import annotations

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from farewright.llm.queries import TOKENIZER_FILE


@pytest.fixture(params=["small_dir", "odd_corpus", "empty_corpus"])
def any_corpus(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def plain_ids(tokenizer_dir):
    """Return a reference encoder that calls the tokenizer directly and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILE))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture
def many_tasks(settings):
    """Disable partition coalescing and broadcast joins to mimic execution on large tables."""
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.farewright.broadcastLimitBytes", 0)
