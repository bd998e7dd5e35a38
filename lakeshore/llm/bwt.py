"""Repeated strings of a fixed length in a small text, by a Burrows-Wheeler transform.

Common prefixes of neighbouring suffixes are found by increasing length: the
classes of suffixes sharing a string ``w`` are extended breadth first by every
byte that stands before ``w``, and a border between two classes is set at the
first length that tells them apart. The search stops at the wanted length;
borders that are still open then lie between suffixes that share at least that
many bytes. Only borders that are new at a length are extended, so the work
follows the length of the text and not the number of levels times it.
"""

from __future__ import annotations

import numpy as np


def _sorted_with_positions(key: np.ndarray, key_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """``key`` sorted, and the positions its values came from."""
    bits = len(key).bit_length()
    if key_bits + bits > 63:
        by = np.argsort(key)
        return key[by], by
    # Sorting plain integers is several times faster than sorting positions by them.
    packed = np.sort((key << bits) | np.arange(len(key)))
    return packed >> bits, packed & ((1 << bits) - 1)


def _suffix_order(codes: np.ndarray, depth: int) -> np.ndarray:
    """Rotations of ``codes`` (uint8) sorted by their first ``depth`` bytes at least."""
    n, width = len(codes), 5
    wrapped = np.concatenate([codes, np.resize(codes, width)])
    key = np.zeros(n, np.int64)
    for i in range(width):
        key = (key << 8) | wrapped[i : i + n]
    bits = n.bit_length()
    order, rank, place = np.empty(n, np.int64), np.empty(n, np.int64), np.empty(n, np.int64)
    tied, at, key_bits = np.arange(n), np.arange(n), 8 * width
    while True:
        key, by = _sorted_with_positions(key, key_bits)
        at = at.take(by)
        order[tied] = at
        new = np.append(True, key[1:] != key[:-1])
        group = np.maximum.accumulate(tied * new)
        place[tied] = group
        rank[at] = group
        tied = tied.compress(~(new & np.append(new[1:], True)))
        if width >= depth or not len(tied):
            return order
        at, key_bits = order.take(tied), 2 * bits
        key = (place.take(tied) << bits) | rank.take(at + width, mode="wrap")
        width *= 2


def _ranges(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All integers of the ranges ``[start, end)``, each with the bounds of its range."""
    size = end - start
    rows = np.arange(size.sum()) + np.repeat(start - (np.cumsum(size) - size), size)
    return rows, np.repeat(start, size), np.repeat(end, size)


def prefix_classes(codes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in sorted order, and whether each begins a new class of equal ``length``-byte prefixes.

    ``codes`` is uint8 with 0 standing only between strings. The classes are
    right for every suffix with ``length`` bytes before the next 0.
    """
    n = len(codes)
    order = _suffix_order(codes, length)
    before = codes[order - 1]
    # Where each suffix lands among all when the byte before it is put in front,
    # and the nearest suffixes above and below with the same byte before them.
    by_byte = np.argsort(before, kind="stable")
    landed = np.empty(n, np.int32)
    landed[by_byte] = np.arange(n, dtype=np.int32)
    change = before[by_byte[1:]] != before[by_byte[:-1]]
    above, below = np.empty(n, np.int32), np.empty(n, np.int32)
    below[by_byte] = np.append(np.where(change, n, by_byte[1:]), n)
    above[by_byte] = np.append(-1, np.where(change, -1, by_byte[:-1]))

    separators = np.count_nonzero(before == 0)  # their suffixes come first
    unset = np.ones(n + 1, bool)
    start, end = np.array([0], np.int32), np.array([n], np.int32)
    for level in range(length):
        rows, low, high = _ranges(start, end)
        low = np.sort(landed.take(rows.compress(above.take(rows) < low)))
        high = np.sort(landed.take(rows.compress(below.take(rows) >= high))) + 1
        new = unset.take(high)
        if level:  # no wanted string has a separator inside
            new &= low >= separators
        start, end = low.compress(new), high.compress(new)
        unset[end] = False
        if not len(start):
            break
    return order, np.append(True, ~unset[1:n])


def repeated_starts(strings: list[bytes], copies: np.ndarray, length: int) -> list[np.ndarray]:
    """For each string, the offsets at which a ``length``-byte string starts that occurs twice or more.

    ``copies`` counts how often each string stands in the corpus. The strings
    are UTF-8, which never holds the byte 0xFF.
    """
    sizes = np.array([len(s) for s in strings])
    joined = np.frombuffer(b"\xff".join(strings) + b"\xff", np.uint8) + np.uint8(1)
    begin = np.cumsum(sizes + 1) - sizes - 1
    order, starts = prefix_classes(joined, length)
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)[order]
    whole = order - begin[owner] <= sizes[owner] - length
    found = np.add.reduceat(np.where(whole, copies[owner], 0), np.flatnonzero(starts))
    repeated = np.zeros(len(joined), bool)
    repeated[order] = whole & (found[np.cumsum(starts) - 1] >= 2)
    at = np.flatnonzero(repeated)
    cuts = np.searchsorted(at, begin)
    return [part - b for part, b in zip(np.split(at, cuts[1:]), begin, strict=True)]
