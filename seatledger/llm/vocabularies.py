"""Vocabulary files for public tokenizers. They are read on the driver, then broadcast."""

import base64
import os
from pathlib import Path

from seatledger.errors import InputError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path to `filename` in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise InputError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {filename}"
        )
    return Path(directory, filename)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read token ranks from a file of 'BASE64 RANK' lines. Every single byte must have a token."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise InputError(f"{path} lacks a token for some single byte")
    return ranks
