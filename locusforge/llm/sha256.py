"""SHA-256 over arrays of messages, with states that can be kept and resumed.

The hash (FIPS 180-4) reads blocks of 64 bytes and carries eight 32-bit words from one to the next. A
digest in hexadecimal is exactly one block, so the state between two digests is these eight words: small
enough to store beside a node and ship to another task, which a hash object of the standard library isn't.
States are arrays of shape (n, 8) and blocks of shape (n, 16), both of uint32.
"""

from __future__ import annotations

import math

import numpy as np

U32 = np.uint32
PRIMES = [n for n in range(2, 312) if all(n % d for d in range(2, math.isqrt(n) + 1))]


def _cube_root(n: int) -> int:
    root = round(n ** (1 / 3))
    while root ** 3 > n:
        root -= 1
    while (root + 1) ** 3 <= n:
        root += 1
    return root


# First 32 bits of the fractional parts of the square roots of 8 primes and the cube roots of 64.
INITIAL = np.array([math.isqrt(p << 64) & 0xFFFFFFFF for p in PRIMES[:8]], U32)
ROUNDS = np.array([_cube_root(p << 96) & 0xFFFFFFFF for p in PRIMES[:64]], U32)
HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x >> U32(bits)) | (x << U32(32 - bits))


def fresh(n: int) -> np.ndarray:
    return np.tile(INITIAL, (n, 1))


def take_in(state: np.ndarray, block: np.ndarray) -> np.ndarray:
    """The states after one more block."""
    w = np.empty((64, len(block)), U32)
    w[:16] = block.T
    for t in range(16, 64):
        a, b = w[t - 15], w[t - 2]
        w[t] = (w[t - 16] + w[t - 7] + (_turn(a, 7) ^ _turn(a, 18) ^ (a >> U32(3)))
                + (_turn(b, 17) ^ _turn(b, 19) ^ (b >> U32(10))))
    a, b, c, d, e, f, g, h = state.T
    for t in range(64):
        first = h + (_turn(e, 6) ^ _turn(e, 11) ^ _turn(e, 25)) + (g ^ (e & (f ^ g))) + ROUNDS[t] + w[t]
        second = (_turn(a, 2) ^ _turn(a, 13) ^ _turn(a, 22)) + ((a & b) | (c & (a | b)))
        a, b, c, d, e, f, g, h = first + second, a, b, c, d + first, e, f, g
    return state + np.stack([a, b, c, d, e, f, g, h], axis=1)


def finish(state: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Digests of messages that ended after ``blocks`` whole blocks."""
    last = np.zeros((len(state), 16), U32)
    last[:, 0] = 0x80000000
    bits = np.asarray(blocks, np.uint64) * np.uint64(512)
    last[:, 14], last[:, 15] = bits >> np.uint64(32), bits & np.uint64(0xFFFFFFFF)
    return take_in(state, last)


def as_text(digest: np.ndarray) -> np.ndarray:
    """Digests in lowercase hexadecimal, as the block that this text fills."""
    raw = np.ascontiguousarray(digest.astype(">u4")).view(np.uint8)
    text = np.empty((len(digest), 64), np.uint8)
    text[:, 0::2], text[:, 1::2] = HEX[raw >> 4], HEX[raw & 15]
    return text.view(">u4").astype(U32)


def to_bytes(words: np.ndarray) -> np.ndarray:
    """Rows of words as rows of bytes, for storage."""
    return np.ascontiguousarray(words.astype(">u4")).view(np.uint8)


def from_bytes(raw: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(raw).view(">u4").astype(U32)
