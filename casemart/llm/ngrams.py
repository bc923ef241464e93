"""Hashed character n-grams of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from casemart.llm.text import LOWER, Block

_PRIMES = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F, 0x165667B1, 0xD3A2646D], np.uint32)


def characters(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points with A to Z in lower case, and where each text starts and ends among them."""
    lowered = LOWER[block.data]
    points = np.frombuffer(lowered.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    heads = np.append(0, np.cumsum((lowered & 0xC0) != 0x80))
    return points, heads[block.starts], heads[block.ends]


def buckets(points: np.ndarray, orders: tuple[int, ...], bits: int) -> Iterator[np.ndarray]:
    """For each order the bucket of the n-gram that begins at each character."""
    for order in orders:
        hashed = np.full(max(len(points) - order + 1, 0), order * 0x3C6EF372 & 0xFFFFFFFF, np.uint32)
        for k in range(order):
            hashed += (points[k : k + len(hashed)] + np.uint32(k + 1)) * _PRIMES[k]
            hashed ^= hashed >> np.uint32(15)
            hashed *= np.uint32(0x2C1B3C6D)
        yield hashed >> np.uint32(32 - bits)
