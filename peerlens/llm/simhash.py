"""SimHash fingerprints of word shingles."""

from __future__ import annotations

import numpy as np
import xxhash

from peerlens.llm.texts import collapse_blanks, lower_ascii

SEED = 42
_BLOCK = 1 << 16


def shingle_hashes(text: bytes, words: int) -> np.ndarray:
    """XXH64 of every shingle of ``words`` words, repeats included.

    A text with fewer words gives one hash, that of its whole word sequence;
    one without words gives none.
    """
    line = lower_ascii(collapse_blanks(text)).strip(b" ")
    if not line:
        return np.empty(0, np.uint64)
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(line)]
    digest = xxhash.xxh64_digest
    hashes = [digest(line[a:b], SEED) for a, b in zip(starts, ends[words - 1:])] or [digest(line, SEED)]
    return np.frombuffer(b"".join(hashes), ">u8")


def fingerprint(text: bytes, words: int) -> int:
    """64 bits, each set if it is set in more than half of the shingle hashes; 0 without words."""
    hashes = shingle_hashes(text, words)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _BLOCK):
        block = np.ascontiguousarray(hashes[start:start + _BLOCK]).view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")
