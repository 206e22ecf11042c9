"""Byte-level BPE from a tokenizer file in the ``tokenizers`` JSON format.

The driver reads the file; tasks get its text, so executors need no copy.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import tiktoken

# The byte-level pre-tokenizer: contractions, letters, numbers, other marks, white space.
PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_text(path: str | None = None) -> str:
    """The tokenizer file's text; the default is the byte-level one in the folder ``TOKENIZER_DIR`` names."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text()


def _alphabet() -> dict[str, int]:
    """The characters that stand for bytes in the file: printable ones for themselves, the rest from code point 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Codec:
    def __init__(self, text: str):
        spec, byte = json.loads(text), _alphabet()
        specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in specials}
        self.specials = specials
        self.base = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=specials)
        self.lengths = np.zeros(self.base.max_token_value + 1, np.int64)  # bytes of each token
        for token, i in [*ranks.items(), *((s.encode(), i) for s, i in specials.items())]:
            self.lengths[i] = len(token)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; special tokens written out in it become their ids."""
        return self.base.encode_to_numpy(text, allowed_special="all", disallowed_special=())

    def encode_run(self, run: bytes) -> list[int]:
        """Token ids of bytes that the pre-tokenizer leaves in one piece."""
        return self.base._encode_single_piece(run) if run else []

    def decode(self, ids: np.ndarray | list[int]) -> bytes:
        return self.base.decode_bytes(ids)


@lru_cache(maxsize=2)
def codec(text: str) -> Codec:
    """One codec per worker process and tokenizer."""
    return Codec(text)
