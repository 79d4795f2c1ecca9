"""Static range asymmetric numeral system (rANS) for arrays of token ids.

Tokens are cut into blocks that share one frequency table.  Each block is coded
by ``LANES`` interleaved coders: token ``i`` belongs to lane ``i % LANES``.  A
block stores the lanes' states, from which decoding starts, and a checksum, so
every block can be decoded and verified alone; numpy steps all blocks of a
segment at once.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

LANES = 32
BLOCK = 512 * LANES
#: Frequencies sum to 2**SCALE; states lie in [2**31, 2**63) and move 32 bits at a time.
SCALE = 20
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
#: Ids up to this one are counted in a table of all ids, larger ones by sorting.
DIRECT = 1 << 22


class Segment(NamedTuple):
    """Coded blocks and the table they share; one list entry or one row of lanes for each block."""

    n_tokens: int
    symbols: bytes
    frequencies: bytes
    states: bytes
    words: bytes
    block_words: list[int]
    block_crc32: list[int]


def _distinct(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids in order, the place of each id among them, and their counts."""
    if not len(ids) or ids.max() > DIRECT:
        return np.unique(ids, return_inverse=True, return_counts=True)
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    places = np.zeros(len(counts), np.int64)
    places[symbols] = np.arange(len(symbols))
    return symbols, places[ids], counts[symbols]


def frequency_table(symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their frequencies, each at least 1, scaled to sum to ``2**SCALE``."""
    if len(symbols) > 1 << (SCALE - 1):
        raise ValueError(f"{len(symbols)} different ids do not fit a table of {1 << SCALE}")
    spare = (1 << SCALE) - len(symbols)
    scaled = 1 + counts * spare // max(1, counts.sum())
    if len(symbols):
        scaled[counts.argmax()] += (1 << SCALE) - scaled.sum()
    return symbols.astype("<u4"), scaled.astype("<u4")


def encode(ids: np.ndarray) -> Segment:
    """Code token ids (unsigned 32-bit); an empty array gives a segment without blocks."""
    ids = np.ascontiguousarray(ids, "<u4")
    symbols, places, counts = _distinct(ids)
    symbols, frequencies = frequency_table(symbols, counts)
    blocks = -(-len(ids) // BLOCK)
    crcs = [zlib.crc32(ids[b * BLOCK: (b + 1) * BLOCK].tobytes()) for b in range(blocks)]
    ranks = np.zeros(blocks * BLOCK, np.int64)
    ranks[: len(ids)] = places
    steps = BLOCK // LANES
    lanes = ranks.reshape(blocks, steps, LANES)
    frequency = frequencies.astype(np.uint64)
    start = np.cumsum(frequency) - frequency
    state = np.full((blocks, LANES), LOW)
    words = np.zeros((blocks, steps, LANES), "<u4")
    moved = np.zeros((blocks, steps, LANES), bool)
    for step in range(steps - 1, -1, -1):
        rank = lanes[:, step]
        f = frequency[rank]
        full = state >= f << np.uint64(63 - SCALE)
        words[:, step], moved[:, step] = state.astype("<u4"), full
        state = np.where(full, state >> WORD, state)
        whole = state // f
        state = (whole << np.uint64(SCALE)) + (state - whole * f) + start[rank]
    return Segment(len(ids), symbols.tobytes(), frequencies.tobytes(), state.astype("<u8").tobytes(),
                   words[moved].tobytes(), moved.sum((1, 2)).tolist(), crcs)


def decode(segment: Segment) -> np.ndarray:
    """The ids of a segment; raises ValueError when a block does not match its checksum."""
    blocks = len(segment.block_words)
    if not blocks:
        return np.empty(0, "<u4")
    symbols = np.frombuffer(segment.symbols, "<u4")
    frequency = np.frombuffer(segment.frequencies, "<u4").astype(np.uint64)
    start = np.cumsum(frequency) - frequency
    rank_of = np.repeat(np.arange(len(symbols)), frequency.astype(np.int64))
    words = np.append(np.frombuffer(segment.words, "<u4"), np.zeros(1, "<u4")).astype(np.uint64)
    state = np.frombuffer(segment.states, "<u8").reshape(blocks, LANES).copy()
    at = (np.cumsum(segment.block_words) - segment.block_words)[:, None]
    ranks = np.empty((blocks, BLOCK // LANES, LANES), np.int64)
    for step in range(ranks.shape[1]):
        slot = state & np.uint64((1 << SCALE) - 1)
        rank = rank_of[slot.astype(np.int64)]
        ranks[:, step] = rank
        state = frequency[rank] * (state >> np.uint64(SCALE)) + slot - start[rank]
        short = state < LOW
        read = short.cumsum(1)
        place = np.minimum(at + read - 1, len(words) - 1)
        state = np.where(short, state << WORD | words[place], state)
        at = at + read[:, -1:]
    ids = symbols[ranks.reshape(-1)[: segment.n_tokens]]
    for b, crc in enumerate(segment.block_crc32):
        if zlib.crc32(ids[b * BLOCK: (b + 1) * BLOCK].tobytes()) != crc:
            raise ValueError(f"block {b} does not match its checksum")
    return ids
