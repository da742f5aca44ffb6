import zlib
from functools import cache

import numpy as np
from tokenizers import Tokenizer

from seatledger.llm.vocabularies import resolve_tokenizer_path

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"


def get_reference_token_ids(name: str, text: str | None, end_id: int) -> list[int]:
    """Encode the full text in one call to the `tokenizers` library and append `end_id`."""
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def checksum(ids: list[int]) -> int:
    return zlib.crc32(pack_token_ids(ids))


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    tokenizer.encode_special_tokens = True
    return tokenizer
