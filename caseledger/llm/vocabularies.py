"""Load the vocabulary files of public tokenizers."""

from __future__ import annotations

import os
from pathlib import Path


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, or ``default_name`` in ``$TOKENIZER_DIR`` if no path is given.

    Callers broadcast the bytes, so executors do not need a local copy of the file.
    """
    return (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    ).read_bytes()
