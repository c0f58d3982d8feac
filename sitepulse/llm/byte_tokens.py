"""Token ids of whole texts by tiktoken, for operators that need many ids fast."""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import tiktoken

RANKS = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
#: How the vocabulary splits text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def encoding(ranks: str) -> tiktoken.Encoding:
    """One encoder a worker for each vocabulary, given as the text of its rank file; the id after the last one ends a text."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})


def token_ids(text: str | None, ranks: str) -> np.ndarray:
    """A text's ids as unsigned 32-bit integers; null text has none.  The end-of-text mark within a text is one id."""
    return np.array(encoding(ranks).encode(text or "", allowed_special="all"), "<u4")
