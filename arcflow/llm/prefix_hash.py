"""Document fingerprints from prefix polynomial hashes.

``prefix_hashes`` of a text holds, for each position, the polynomial hash of all code points
before it, modulo a prime.  Two of its entries give the hash of any span, so spans are compared
without reading them, and a binary search over span lengths finds the longest common extension
of two positions.

A fingerprint summarises the hashes of all spans of ``WINDOW`` code points: each falls into one
of ``SLOTS`` slots, and each slot keeps its smallest.  The share of slots on which two
fingerprints agree estimates how much text two documents share.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

PRIME = (1 << 31) - 1
BASE = 1_000_003
WINDOW = 16
SLOTS = 64
#: Code points whose hashes are held at once while a fingerprint is made.
BLOCK = 1 << 18


def _powers(base: int, count: int) -> np.ndarray:
    found = np.ones(count, np.uint64)
    size = 1
    while size < count:
        step = np.uint64(pow(base, size, PRIME))
        found[size : 2 * size] = found[: min(size, count - size)] * step % PRIME
        size *= 2
    return found


_UP = _powers(BASE, BLOCK + WINDOW)
_DOWN = _powers(pow(BASE, -1, PRIME), BLOCK + WINDOW)


def code_points(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-32-le", "replace"), "<u4").astype(np.uint64)


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Hash of the first 0, 1, ... n code points."""
    up = _UP if len(codes) <= len(_UP) else _powers(BASE, len(codes))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes + 1) * up[: len(codes)] % PRIME, out=sums[1:])
    return sums % PRIME


def span_hash(prefix: np.ndarray, start: int, length: int) -> int:
    """Hash of a span; equal for equal spans of any texts."""
    own = (int(prefix[start + length]) - int(prefix[start])) % PRIME
    return own * pow(BASE, -start, PRIME) % PRIME


def common_extension(a: np.ndarray, b: np.ndarray, at_a: int = 0, at_b: int = 0) -> int:
    """How far two texts, given by their prefix hashes, agree from two positions on."""
    agree, beyond = 0, min(len(a) - at_a, len(b) - at_b)
    while beyond - agree > 1:
        middle = (agree + beyond) // 2
        if span_hash(a, at_a, middle) == span_hash(b, at_b, middle):
            agree = middle
        else:
            beyond = middle
    return agree


def fingerprint(text: str | None) -> str:
    """``SLOTS`` groups of four hex digits; 0000 is a slot that no span fell into.

    Null counts as empty.  A text shorter than the window is one span.
    """
    codes = code_points(text)
    least = np.full(SLOTS, PRIME, np.uint64)
    width = min(WINDOW, len(codes))
    for start in range(0, len(codes) - width + 1 if width else 0, BLOCK):
        prefix = prefix_hashes(codes[start : start + BLOCK + width - 1])
        spans = (prefix[width:] + np.uint64(PRIME) - prefix[:-width]) % PRIME
        spans = spans * _DOWN[: len(spans)] % PRIME
        mixed = spans * np.uint64(0x9E3779B97F4A7C15)
        np.minimum.at(least, (mixed >> np.uint64(58)).astype(np.intp), mixed >> np.uint64(20) & np.uint64(PRIME))
    digits = np.where(least == PRIME, 0, least % np.uint64(65_535) + np.uint64(1))
    return digits.astype(">u2").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Share of text, 0 to 1, that two fingerprints say is common; 1 for equal fingerprints."""
    x, y = (np.frombuffer(bytes.fromhex(f), ">u2") for f in (a, b))
    used = (x > 0) | (y > 0)
    if not used.any():
        return 1.0
    overlap = float((x == y)[used].mean())
    return 2 * overlap / (1 + overlap)


def fingerprint_of(text: str) -> Column:
    """The fingerprint of a text column."""

    @F.pandas_udf("string")
    def made(texts: pd.Series) -> pd.Series:
        return pd.Series(list(map(fingerprint, texts)), dtype=object)

    # Nondeterministic for the optimizer: it then never hashes once for each use of the column.
    return made.asNondeterministic()(F.col(text))


def likeness_of(a: str, b: str) -> Column:
    """The likeness of two fingerprint columns; null if one is null."""

    @F.pandas_udf("double")
    def compared(x: pd.Series, y: pd.Series) -> pd.Series:
        found = [None if p is None or q is None else likeness(p, q) for p, q in zip(x, y)]
        return pd.Series(found, dtype="float64")

    return compared(F.col(a), F.col(b))


def common_prefix_of(a: str, b: str) -> Column:
    """How many code points two text columns have in common from their start on."""

    @F.pandas_udf("long")
    def common(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series(
            [
                common_extension(prefix_hashes(code_points(p)), prefix_hashes(code_points(q)))
                for p, q in zip(x, y)
            ],
            dtype="int64",
        )

    return common(F.col(a), F.col(b))
