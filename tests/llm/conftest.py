import os
from pathlib import Path

import pytest

from visitcast.llm import batches, linkage


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(params=["whole", "in small parts"])
def any_part_size(request, monkeypatch):
    """Run a test with default settings, then with tiny slices and blocks, salted joins and no auto-broadcast."""
    if request.param == "in small parts":
        request.getfixturevalue("as_if_huge")
        monkeypatch.setattr(batches, "TEXT_BYTES_AT_ONCE", 700)
        monkeypatch.setattr(linkage, "BLOCK_ITEMS", 7)
