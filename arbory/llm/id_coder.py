"""Adaptive context-mixing range coder for token ids.

Before each id, the ids seen last after the same two ids and after the same one id are
the order-2 and order-1 predictions; how often each was right lately says how far it is
trusted. The order-0 prediction is the spread of id sizes, as a vocabulary lists frequent
tokens first. All three share one adaptive distribution for every mix of trust: "as order
2 says", "as order 1 says", or a size class, whose remaining bits follow as they are. That
distribution drives a range coder.

Every block starts anew and carries a checksum, so each can be read without the others.
Many blocks are coded side by side, one in each column of the arrays, which is what makes
the coder fast in numpy.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np

BLOCK_IDS = 4096
#: Remembered contexts of each order, found by a hash.
SLOT_BITS = 10
#: Most trust in a prediction; it grows by one when right and starts anew when wrong.
TRUST = 3
#: Distributions sum to 2 ** SCALE over 16 events and move by 2 ** -RATE to what was seen.
SCALE, RATE = 14, 5
#: Ids are modelled in 16 bits; of longer ones the lowest bits are written as they are.
MODELLED_BITS = 16

U, I = np.uint64, np.int32
SETTLED, NARROW, WORD, TOP = U(1 << 48), U(1 << 32), U(16), U(48)
START = (np.arange(16) << SCALE - 4).astype(np.int16)
#: For each event, the sums below all events when that event alone is likely.
SEEN = np.where(np.arange(16)[None] <= np.arange(16)[:, None], np.arange(16), (1 << SCALE) - 16 + np.arange(16)).astype(np.int16)
#: Events: 0 and 1 follow the predictions of order 2 and 1; from 2 on, the bits that follow and the first id of the class.
FOLLOWS = np.array([0, 0, 3, *range(3, 16)], I)
FIRST = np.array([0, 0, 0, *(1 << np.arange(3, 16))], I)
#: The size class of each id that is modelled.
CLASS = (np.searchsorted(FIRST[3:], np.arange(1 << MODELLED_BITS), side="right") + 2).astype(np.uint8)


class Predictor:
    """What the blocks that are coded side by side have seen so far."""

    def __init__(self, columns: int):
        self.slots = np.zeros(2 * columns << SLOT_BITS, I)
        self.base = (np.arange(2 * columns, dtype=np.int64) << SLOT_BITS).reshape(2, columns)
        self.context = np.zeros((2, columns), np.uint32)
        self.below = np.tile(START, (columns * (TRUST + 1) ** 2, 1))
        self.whole_rows = self.below.view("V32")[:, 0]
        self.row = np.arange(columns) * (TRUST + 1) ** 2

    def predict(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """For the first ``n`` blocks: the two predicted ids, and the sums below the events."""
        self.at = self.base[:, :n] + (self.context[:, :n] >> np.uint32(32 - SLOT_BITS))
        slot = self.slots.take(self.at)
        self.trust, self.says = slot & TRUST, slot >> 2
        self.mix = self.row[:n] + self.trust[0] * (TRUST + 1) + self.trust[1]
        self.sums = self.below.take(self.mix, axis=0)
        return self.says, self.sums

    def update(self, ids: np.ndarray, event: np.ndarray) -> None:
        self.whole_rows[self.mix] = (self.sums + (SEEN.take(event, axis=0) - self.sums >> RATE)).view("V32")[:, 0]
        right = (self.says == ids) & (self.trust > 0)
        self.slots[self.at] = (ids << 2) + np.minimum(right * self.trust + 1, TRUST)
        n, mixed = len(ids), (ids.astype(np.uint32) + np.uint32(1)) * np.uint32(0x9E3779B1)
        self.context[0, :n] = mixed * np.uint32(5) + self.context[1, :n] * np.uint32(0x85EBCA6B)
        self.context[1, :n] = mixed


def _side_by_side(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks from the longest to the shortest, and how many of them still run at each step."""
    order = np.argsort(-lengths, kind="stable")
    return order, np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")


def _settled(low: np.ndarray, width: np.ndarray) -> Iterator[np.ndarray]:
    """Columns whose upper 16 bits are settled, again and again until none is left; widens their ranges.

    A narrow range that still lies across a boundary is cut off at it.
    """
    while True:
        across = (low ^ (low + width)) >= SETTLED
        due = np.flatnonzero(~across | (width < NARROW))
        if not len(due):
            return
        if across[due].any():
            cut = due[across[due]]
            width[cut] = (~low[cut] + U(1)) & (NARROW - U(1))
        width[due] <<= WORD
        yield due


def encode_blocks(blocks: list[np.ndarray], raw_bits: int = 0) -> list[bytes]:
    """Coded form of each block of ids below ``2 ** (16 + raw_bits)``."""
    lengths = np.array([len(b) for b in blocks])
    order, running = _side_by_side(lengths)
    whole = np.zeros((lengths.max(), len(blocks)), np.uint32)
    for column, k in enumerate(order):
        whole[:lengths[k], column] = blocks[k]
    model = Predictor(len(blocks))
    low, width = np.zeros(len(blocks), U), np.full(len(blocks), U(2 ** 64 - 1))
    out = np.zeros((len(blocks), 3 * lengths.max() + 8), np.uint16)
    size, columns = np.zeros(len(blocks), np.int64), np.arange(len(blocks))

    def write(lo: np.ndarray, wi: np.ndarray) -> None:
        for due in _settled(lo, wi):
            out[due, size[due]] = lo[due] >> TOP
            size[due] += 1
            lo[due] <<= WORD

    for t, n in enumerate(running):
        now, lo, wi = (whole[t, :n] >> np.uint32(raw_bits)).astype(I), low[:n], width[:n]
        says, sums = model.predict(n)
        right = (says == now) & (model.trust > 0)
        event = np.where(right[0], 0, np.where(right[1], 1, CLASS.take(now)))
        cell = (columns[:n] << 4) + event
        flat = sums.reshape(-1)
        start = flat.take(cell)
        end = flat.take(cell + 1, mode="clip")
        end[event == 15] = 1 << SCALE
        wi >>= U(SCALE)
        lo += wi * start.astype(U)
        wi *= (end - start).astype(U)
        follows = FOLLOWS.take(event)
        wi >>= follows.astype(U)
        lo += wi * (now - FIRST.take(event)).astype(U) * (event > 1)
        write(lo, wi)
        if raw_bits:
            wi >>= U(raw_bits)
            lo += wi * (whole[t, :n] & np.uint32((1 << raw_bits) - 1))
            write(lo, wi)
        model.update(now, event)
    for _ in range(4):
        out[columns, size] = low >> TOP
        size += 1
        low <<= WORD
    coded = [b""] * len(blocks)
    for column, k in enumerate(order):
        coded[k] = out[column, :size[column]].astype("<u2").tobytes()
    return coded


def decode_blocks(coded: list[bytes], lengths: list[int], raw_bits: int = 0) -> list[np.ndarray]:
    """The blocks of ids that ``encode_blocks`` coded."""
    sizes = np.array(lengths)
    order, running = _side_by_side(sizes)
    words = np.zeros((len(coded), max(map(len, coded)) // 2 + 8), np.uint16)
    for column, k in enumerate(order):
        words[column, :len(coded[k]) // 2] = np.frombuffer(coded[k], "<u2")
    whole = np.zeros((sizes.max(), len(coded)), np.uint32)
    model = Predictor(len(coded))
    low, width = np.zeros(len(coded), U), np.full(len(coded), U(2 ** 64 - 1))
    code, read = np.zeros(len(coded), U), np.full(len(coded), 4)
    for k in range(4):
        code = code << WORD | words[:, k]

    def advance(lo: np.ndarray, wi: np.ndarray, co: np.ndarray) -> None:
        for due in _settled(lo, wi):
            lo[due] <<= WORD
            # Only a damaged block reads past its end.
            co[due] = co[due] << WORD | words[due, np.minimum(read[due], words.shape[1] - 1)]
            read[due] += 1

    columns = np.arange(len(coded))
    for t, n in enumerate(running):
        lo, wi, co = low[:n], width[:n], code[:n]
        says, sums = model.predict(n)
        wi >>= U(SCALE)
        place = np.minimum((co - lo) // wi, U((1 << SCALE) - 1)).astype(np.int16)
        # The number of sums that are not above the place: eight flags are added up at a time.
        flags = (sums <= place[:, None]).view(U) * U(0x0101010101010101) >> U(56)
        event = (flags[:, 0] + flags[:, 1]).astype(np.int64) - 1
        cell = (columns[:n] << 4) + event
        flat = sums.reshape(-1)
        start = flat.take(cell)
        end = flat.take(cell + 1, mode="clip")
        end[event == 15] = 1 << SCALE
        lo += wi * start.astype(U)
        wi *= (end - start).astype(U)
        wi >>= FOLLOWS.take(event).astype(U)
        rest = (co - lo) // wi * (event > 1)
        lo += wi * rest
        now = np.where(event == 0, says[0], np.where(event == 1, says[1], FIRST.take(event) + rest.astype(I)))
        advance(lo, wi, co)
        whole[t, :n] = now
        if raw_bits:
            wi >>= U(raw_bits)
            tail = (co - lo) // wi
            lo += wi * tail
            advance(lo, wi, co)
            whole[t, :n] = now.astype(np.int64) << raw_bits | tail.astype(np.int64)
        model.update(now, event)
    blocks = [np.empty(0, np.uint32)] * len(coded)
    for column, k in enumerate(order):
        blocks[k] = whole[:sizes[k], column].copy()
    return blocks


def pack(ids: np.ndarray) -> bytes:
    """A run of ids below 2 ** 32 as one file record.

    The record starts with two unsigned 64-bit numbers, the ids and their raw bits. The
    size in bytes and the crc32 of each block follow as unsigned 32-bit numbers, then the
    blocks. All numbers are little-endian; a checksum covers the block's ids as such.
    """
    raw_bits = max(0, int(ids.max()).bit_length() - MODELLED_BITS) if len(ids) else 0
    blocks = [ids[i:i + BLOCK_IDS] for i in range(0, len(ids), BLOCK_IDS)]
    coded = encode_blocks(blocks, raw_bits) if blocks else []
    index = np.array([(len(c), zlib.crc32(b.astype("<u4"))) for b, c in zip(blocks, coded)], "<u4")
    return b"".join([np.array([len(ids), raw_bits], "<u8").tobytes(), index.tobytes(), *coded])


def unpack(packed: bytes) -> np.ndarray:
    """The ids that ``pack`` wrote; raises ``ValueError`` when a block does not match its checksum."""
    n, raw_bits = (int(v) for v in np.frombuffer(packed, "<u8", 2))
    lengths = [min(BLOCK_IDS, n - i) for i in range(0, n, BLOCK_IDS)]
    if not lengths:
        return np.empty(0, np.uint32)
    index = np.frombuffer(packed, "<u4", 2 * len(lengths), 16).reshape(-1, 2)
    ends = np.cumsum(index[:, 0], dtype=np.int64) + 16 + index.nbytes
    blocks = decode_blocks([packed[e - s:e] for e, s in zip(ends.tolist(), index[:, 0].tolist())], lengths, raw_bits)
    for k, (block, crc) in enumerate(zip(blocks, index[:, 1])):
        if zlib.crc32(block.astype("<u4")) != crc:
            raise ValueError(f"block {k} is damaged")
    return np.concatenate(blocks)
