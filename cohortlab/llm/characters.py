"""Texts as arrays of folded characters, and rolling hashes over them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np

from cohortlab.llm.common import mix

_BASE = 0x5851F42D4C957F2D


@lru_cache(2)
def fold_table(digits: bool) -> np.ndarray:
    """Lower-case code of every letter (and digit, if asked for), 0 for all other characters."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha() or digits and char.isdigit():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def codes(texts: Sequence[str | None], digits: bool) -> tuple[np.ndarray, np.ndarray]:
    """Folded codes of all texts in a row, and where each text starts and ends."""
    texts = [t or "" for t in texts]
    ends = np.cumsum([0, *map(len, texts)])
    raw = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    return fold_table(digits)[raw], ends


def gram_hashes(chars: np.ndarray, size: int) -> np.ndarray:
    """Hash of every `size` consecutive characters, built from runs of doubling length."""
    if len(chars) < size:
        return np.zeros(0, np.uint64)
    run, length = chars.astype(np.uint64) + np.uint64(1), 1
    out, done = None, 0
    while True:
        if size & length:
            shifted = run[done:]
            if out is None:
                out = shifted
            else:
                n = min(len(out), len(shifted))
                out = out[:n] * np.uint64(pow(_BASE, length, 1 << 64)) + shifted[:n]
            done += length
        length *= 2
        if length > size:
            return mix(out[:len(chars) - size + 1])
        half = length // 2
        run = run[:len(run) - half] * np.uint64(pow(_BASE, half, 1 << 64)) + run[half:]
