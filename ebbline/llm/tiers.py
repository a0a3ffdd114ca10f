"""Bin-pack a pool of chunks into windows of several sizes, using only their lengths.

Each chunk belongs to the tier of the smallest window that fits it. Tiers are packed from largest to smallest, and
remaining gaps are filled with chunks from smaller tiers. At most one window is left partially filled.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple


class Chunk(NamedTuple):
    """A span of `length` tokens from a `row` of the pool, starting at offset `skipped`."""

    row: int
    skipped: int
    length: int


@dataclass
class Window:
    size: int
    gap: int
    pieces: list[Chunk] = field(default_factory=list)

    def add(self, chunk: Chunk) -> None:
        self.pieces.append(chunk)
        self.gap -= chunk.length


class ChunkPool:
    """Unassigned chunks indexed by length, with a bitset of the available lengths."""

    def __init__(self, max_length: int):
        self._longest = max_length
        self._pieces = defaultdict(list)
        # Bit n of `_lengths` and bit `max_length` - n of `_mirrored` are set when a chunk of length n is available.
        self._lengths = self._mirrored = 0

    def __bool__(self) -> bool:
        return self._lengths != 0

    def put(self, chunk: Chunk) -> None:
        if not self._pieces[chunk.length]:
            self._toggle(chunk.length)
        self._pieces[chunk.length].append(chunk)

    def take(self, length: int) -> Chunk:
        if len(self._pieces[length]) == 1:
            self._toggle(length)
        return self._pieces[length].pop()

    def longest_within(self, gap: int) -> int:
        """Return the largest available length that fits in `gap`, or 0 if there is none."""
        return (self._lengths & ((2 << gap) - 1) | 1).bit_length() - 1

    def best_within(self, gap: int) -> int:
        """Return a length that fills `gap` exactly, alone or else as one of a pair. Fall back to `longest_within`."""
        paired_length = (
            self._lengths & (self._mirrored >> (self._longest - gap)) | 1
        ).bit_length() - 1
        has_complement = paired_length and len(self._pieces[paired_length]) > (
            2 * paired_length == gap
        )
        return (
            paired_length
            if has_complement and not self._pieces[gap]
            else self.longest_within(gap)
        )

    def shortest(self) -> int:
        return (self._lengths & -self._lengths).bit_length() - 1

    def _toggle(self, length: int) -> None:
        self._lengths ^= 1 << length
        self._mirrored ^= 1 << (self._longest - length)


def pack_windows(lengths: Iterable[int], sizes: Sequence[int]) -> Iterator[Window]:
    """Pack rows of the given `lengths` into windows of the ascending `sizes`. Only the last window may have a gap.

    A row longer than the largest window is split into full windows, and its remainder is packed like any other chunk.
    """
    max_size, pool = sizes[-1], ChunkPool(sizes[-1])
    for row, length in enumerate(lengths):
        remainder = length % max_size
        for offset in range(0, length - remainder, max_size):
            yield Window(max_size, 0, [Chunk(row, offset, max_size)])
        if remainder:
            pool.put(Chunk(row, length - remainder, remainder))
    for lower_tier_size, size in reversed(list(zip([0, *sizes], sizes))):
        while windows := _pack_tier(pool, lower_tier_size, size):
            yield from _fill_gaps(windows, pool)


def _pack_tier(pool: ChunkPool, lower_tier_size: int, size: int) -> list[Window]:
    """Pack chunks longer than `lower_tier_size` into windows of `size`, longest first."""
    windows = []
    while (length := pool.longest_within(size)) > lower_tier_size:
        windows.append(window := Window(size, size))
        while length > lower_tier_size:
            window.add(pool.take(length))
            length = pool.best_within(window.gap)
    return windows


def _fill_gaps(windows: list[Window], pool: ChunkPool) -> Iterator[Window]:
    """Fill gaps with shorter chunks, splitting one only if none fits. Unpack the emptiest window if they run out."""
    pending = deque(sorted(windows, key=lambda window: window.gap))
    while pending:
        window = pending.popleft()
        while window.gap and (pool or pending):
            if not pool:
                for chunk in pending.pop().pieces:
                    pool.put(chunk)
            row, offset, length = pool.take(
                pool.best_within(window.gap) or pool.shortest()
            )
            if length > window.gap:
                pool.put(Chunk(row, offset + window.gap, length - window.gap))
            window.add(Chunk(row, offset, min(length, window.gap)))
        yield window
