"""A deterministic text embedder for retrieval jobs and tests.

Character trigrams are hashed (by position-dependent multiplication, stable across
processes) into ``dim`` buckets with a sign bit, and the vector is L2
normalized.  Any callable ``list[str] -> array (n, dim)`` can replace it.
"""

from __future__ import annotations

import numpy as np

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def hashing_embedder(dim: int = 64, n: int = 3):
    def embed(texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), dim), dtype=np.float32)
        for row, text in enumerate(texts):
            if not text:
                continue
            codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
            hashed = np.zeros(max(len(codes) - n + 1, 1), np.uint64)
            for k in range(min(n, len(codes))):
                hashed = (hashed ^ codes[k:k + len(hashed)]) * _FACTOR
            sign = np.where(hashed >> np.uint64(63), 1.0, -1.0)
            own = np.bincount((hashed >> np.uint64(20)).astype(np.int64) % dim, sign, dim)
            out[row] = own / (np.linalg.norm(own) or 1.0)
        return out

    return embed
