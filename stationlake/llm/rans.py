"""A static range asymmetric numeral system over 16-bit symbols.

All blocks of a page share one frequency table.  A block holds ``LANES``
interleaved coder states, so one step codes that many symbols at once, and a
checkpoint of the states at each quarter, so four readers can start in it.
Every block carries the CRC-32 of its bytes and can be decoded without the
others.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SCALE = 20  # frequencies add up to 2**SCALE
LANES = 256
PARTS = 4
BLOCK_SYMBOLS = 1 << 18
LOWEST = np.uint64(1 << 31)  # states stay in 2**31 .. 2**63
WORD = np.uint64(32)


def frequencies(symbols: np.ndarray) -> np.ndarray:
    """Counts of all 2**16 symbols scaled to add up to 2**SCALE; a symbol that
    occurs keeps at least 1."""
    counts = np.bincount(symbols, minlength=1 << 16)
    scaled = np.where(counts > 0, np.maximum(1, (counts << SCALE) // max(1, len(symbols))), 0)
    left = (1 << SCALE) - int(scaled.sum())
    if left > 0:
        scaled[counts.argmax()] += left
    while left < 0:
        most = np.argsort(-scaled, kind="stable")[: min(-left, int((scaled > 1).sum()))]
        scaled[most] -= 1
        left += len(most)
    return scaled.astype(np.uint64)


def pack_table(table: np.ndarray) -> bytes:
    used = np.flatnonzero(table)
    return zlib.compress(np.diff(used, prepend=0).astype("<u2").tobytes() + table[used].astype("<u4").tobytes())


def unpack_table(data: bytes) -> np.ndarray:
    raw = zlib.decompress(data)
    count = len(raw) // 6
    table = np.zeros(1 << 16, np.uint64)
    table[np.cumsum(np.frombuffer(raw, "<u2", count), dtype=np.int64)] = np.frombuffer(raw, "<u4", count, 2 * count)
    return table


def encode(symbols: np.ndarray, table: np.ndarray) -> list[bytes]:
    """The blocks of one page of symbols; none for an empty page."""
    if not len(symbols):
        return []
    blocks = -(-len(symbols) // BLOCK_SYMBOLS)
    steps = PARTS * -(-len(symbols) // (blocks * LANES * PARTS))
    rows = np.full(blocks * steps * LANES, table.argmax(), np.uint16)
    rows[: len(symbols)] = symbols
    rows = rows.reshape(blocks, steps, LANES)
    begins = np.concatenate([[0], np.cumsum(table)[:-1]]).astype(np.uint64)
    state = np.full((blocks, LANES), LOWEST, np.uint64)
    sent, which, counts, marks = [], [], np.zeros((blocks, steps), np.int64), []
    for step in range(steps - 1, -1, -1):  # the last symbol goes in first
        now = rows[:, step]
        share = table[now]
        full = state >= share << np.uint64(63 - SCALE)
        sent.append((state[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
        which.append(np.nonzero(full)[0])
        counts[:, step] = full.sum(axis=1)
        state = np.where(full, state >> WORD, state)
        times, rest = np.divmod(state, share)
        state = (times << np.uint64(SCALE)) + rest + begins[now]
        if step % (steps // PARTS) == 0:
            marks.append(state)
    sent, which, marks = np.concatenate(sent[::-1]), np.concatenate(which[::-1]), np.stack(marks[::-1], axis=1)
    places = np.concatenate([np.zeros((blocks, 1), np.int64), np.cumsum(counts, axis=1)], axis=1)[:, : steps : steps // PARTS]
    out = []
    for k in range(blocks):
        held = min(len(symbols) - k * steps * LANES, steps * LANES)
        body = struct.pack("<II", max(0, held), steps) + places[k].astype("<u4").tobytes() + marks[k].astype("<u8").tobytes() + sent[which == k].tobytes()
        out.append(struct.pack("<I", zlib.crc32(body)) + body)
    return out


def decode(blocks: list[bytes], table: np.ndarray) -> np.ndarray:
    """The symbols of blocks that share a table, all their quarters at once."""
    if not blocks:
        return np.zeros(0, np.uint16)
    heads, places, states, words, before = [], [], [], [], 0
    for block in blocks:
        if zlib.crc32(block[4:]) != struct.unpack_from("<I", block)[0]:
            raise ValueError("a block of token ids is damaged: its checksum differs")
        heads.append(struct.unpack_from("<II", block, 4))
        places.append(np.frombuffer(block, "<u4", PARTS, 12).astype(np.int64) + before)
        states.append(np.frombuffer(block, "<u8", PARTS * LANES, 12 + 4 * PARTS).reshape(PARTS, LANES))
        words.append(np.frombuffer(block, "<u4", -1, 12 + 4 * PARTS + 8 * PARTS * LANES))
        before += len(words[-1])
    if len({steps for _, steps in heads}) > 1:
        return np.concatenate([decode([block], table) for block in blocks])
    steps = heads[0][1] // PARTS
    begins = np.concatenate([[0], np.cumsum(table)[:-1]]).astype(np.uint64)
    symbol_at = np.repeat(np.arange(1 << 16, dtype=np.uint16), table.astype(np.int64))
    place, state, words = np.concatenate(places), np.concatenate(states), np.append(np.concatenate(words), np.zeros(1, "<u4")).astype(np.uint64)
    out = np.empty((len(place), steps, LANES), np.uint16)
    for step in range(steps):
        slot = state & np.uint64((1 << SCALE) - 1)
        now = symbol_at[slot]
        out[:, step] = now
        state = table[now] * (state >> np.uint64(SCALE)) + slot - begins[now]
        low = state < LOWEST
        read = np.cumsum(low, axis=1)
        state[low] = (state[low] << WORD) | words[(place[:, None] + read - 1)[low]]
        place += read[:, -1]
    symbols = out.reshape(len(blocks), -1)
    return np.concatenate([symbols[k, :held] for k, (held, _) in enumerate(heads)])
