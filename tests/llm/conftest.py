from __future__ import annotations

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizers_folder():
    return Path(os.environ["TOKENIZER_DIR"])
