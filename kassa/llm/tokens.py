"""Token ids of texts, by a byte-level BPE vocabulary stored as a rank file."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken

RANK_FILE = "byte_bpe_50k.tiktoken"
#: How this vocabulary splits a text into words before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tokens that stand for a string of their own, and do not come from merging bytes.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


@lru_cache(maxsize=1)
def encoder(folder: str | None = None) -> tiktoken.Encoding:
    """The encoder read from ``folder``, or from the folder in TOKENIZER_DIR.

    Call it inside a task: each Python worker then reads the file once. Where a text
    holds the string of a special token, ``encode_ordinary`` takes it for plain text
    and ``encode(text, allowed_special="all")`` for the token.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)
