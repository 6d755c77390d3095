"""Splitting texts into the pre-tokens of a byte-level vocabulary, and reading its ranks.

A rank file has one line per token: the token's bytes in base64, a space, its rank.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator

import regex

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

_SPLIT = regex.compile(SPLIT_PATTERN)
_SPACE_THEN_SPACE = re.compile(r" (?:\s|\Z)")
_BEFORE_WORD = re.compile(r"(?= \S)")


def rank_file(path: str | None = None) -> bytes:
    """Content of a rank file; by default the multilingual one in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
    with open(path, "rb") as f:
        return f.read()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    return {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in content.splitlines() if line)
    }


def split_text(text: str) -> list[str]:
    """The matches of the split pattern, in order."""
    return _SPLIT.findall(text)


def chunks(text: str) -> list[str | tuple[str]]:
    """Cut a text at places where the split pattern always cuts, so that chunks can be remembered.

    A space before a visible character always begins a pre-token, whatever precedes it.  Such a
    chunk is given without that space; the text's beginning, which has none, as a tuple.
    """
    if _SPACE_THEN_SPACE.search(text):
        first, *rest = _BEFORE_WORD.split(text)
        return [(first,), *[chunk[1:] for chunk in rest]]
    found = text.split(" ")
    found[0] = (found[0],)
    return found


def split_chunk(chunk: str | tuple[str]) -> list[str] | tuple[str, ...]:
    """The pre-tokens of a chunk; words with or without a full stop or comma need no pattern."""
    if isinstance(chunk, tuple):
        return _SPLIT.findall(chunk[0])
    if chunk.isalpha():
        return (" " + chunk,)
    if chunk[-1] in ",." and chunk[:-1].isalpha():
        return " " + chunk[:-1], chunk[-1]
    return _SPLIT.findall(" " + chunk)


def blocks(texts: Iterable[str | None], chars: int) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``chars`` code points; null becomes empty."""
    block, size = [], 0
    for text in texts:
        block.append(text or "")
        size += len(block[-1])
        if size >= chars:
            yield block
            block, size = [], 0
    if block:
        yield block
