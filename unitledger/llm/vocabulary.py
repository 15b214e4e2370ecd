"""Load public byte-level vocabularies from files of base64-encoded tokens and their ranks."""

from __future__ import annotations

import os
from base64 import b64decode
from pathlib import Path


def read_ranks(file: str) -> dict[bytes, int]:
    """Read a token-to-rank mapping. A bare file name is resolved against the ``TOKENIZER_DIR`` directory."""
    if not os.path.dirname(file) and "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            f"Set TOKENIZER_DIR to the folder that holds {file}, or give the vocabulary's path."
        )
    path = (
        Path(file) if os.path.dirname(file) else Path(os.environ["TOKENIZER_DIR"], file)
    )
    return {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
