"""Byte-level BPE token ids inside Spark tasks.

The rank file (one base64 token and its id per line) is read once by the
process that plans the job and travels with it, so executors need no copy.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import lru_cache

import tiktoken

#: The pre-tokenizer's split pattern that belongs to the GPT-2 family of byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Closes every document.
END_OF_TEXT = 0


def read_ranks(path: str | None = None) -> bytes:
    """The rank file at ``path``, or ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


#: Runs of white space of this length are kept from the split pattern, whose look-ahead could exhaust its stack.
LONG = 50_000
#: White space as the pattern knows it.
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG)


@lru_cache(maxsize=4)
def encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "bytes", pat_str=pattern, mergeable_ranks={base64.b64decode(t): int(i) for t, i in pairs}, special_tokens={}
    )


def encoder(ranks: bytes) -> Callable[[str], list[int]]:
    """A function from any text to its token ids; strings of special tokens are ordinary text.

    The split pattern takes a run of white space as one piece, but leaves its
    last character to a word that follows.  Very long runs are cut out that way
    here, and the texts between them go through the pattern.
    """
    usual = encoding(ranks).encode_ordinary

    def encode(text: str) -> list[int]:
        if len(text) < LONG:
            return usual(text)
        ids, done = [], 0
        for run in LONG_BLANK.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += usual(text[done : run.start()])
            ids += encoding(ranks, "(?s:.+)").encode_ordinary(text[run.start() : end])
            done = end
        return ids + usual(text[done:])

    return encode
