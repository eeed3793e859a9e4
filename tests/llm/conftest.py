"""Fixture that locates the public vocabulary files used by the tokenizer tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of vocabulary files")
    return Path(os.environ["TOKENIZER_DIR"])
