"""Words of a vocabulary that are one edit apart, found with an FM-index.

The vocabulary stands in one text, each word between delimiters. Rows are the
text's suffixes in sorted order; all suffixes that begin with a string form a range
of rows, and the characters before them (the Burrows-Wheeler transform) tell the
range of the string with one more character in front.
"""

from __future__ import annotations

import numpy as np

DELIMITER = "\0"
QUERIES = 1 << 14  # words searched at a time, which bounds the memory of a search


def _suffix_order(codes: np.ndarray, depth: int) -> np.ndarray:
    """Rotations of ``codes`` sorted by their first ``depth`` characters at least."""
    n, bits = len(codes), int(codes.max()).bit_length()
    width = max(1, 62 // bits)
    wrapped, key = np.concatenate([codes, np.resize(codes, width)]), np.zeros(n, np.int64)
    for i in range(width):
        key = (key << bits) | wrapped[i : i + n]
    while True:
        order = np.argsort(key)
        new = np.diff(key[order], prepend=-1) != 0
        if width >= depth or new.all():
            return order
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new) - 1
        key = rank * n + np.roll(rank, -width)
        width *= 2


class Vocabulary:
    """An index of different words in code-point order, none holding the delimiter."""

    def __init__(self, words: list[str]) -> None:
        text = np.frombuffer((DELIMITER + DELIMITER.join(words) + DELIMITER).encode("utf-32-le"), np.uint32)
        codes = np.unique(text, return_inverse=True)[1].astype(np.int64)
        self.codes, self.n = codes, len(codes)
        ends = np.flatnonzero(codes == 0)
        self.begin, self.length = ends[:-1] + 1, np.diff(ends) - 1
        self.before = codes[_suffix_order(codes, int(self.length.max()) + 2) - 1]
        rows = np.argsort(self.before, kind="stable")
        self.landing = self.before[rows] * self.n + rows

    def put_before(self, code: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of ``code`` followed by the strings whose ranges are given."""
        return (np.searchsorted(self.landing, code * self.n + low), np.searchsorted(self.landing, code * self.n + high))

    def _characters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For different ranges in order: where each one's characters begin in the result, and the characters."""
        size = high - low
        owner = np.repeat(np.arange(len(low)), size)
        rows = np.arange(len(owner)) + np.repeat(low - (np.cumsum(size) - size), size)
        found = np.unique(owner * self.n + self.before[rows])
        owner, code = np.divmod(found, self.n)
        keep = code > 0  # an edit never changes a delimiter
        count = np.bincount(owner[keep], minlength=len(low))
        return np.cumsum(count) - count, count, code[keep]

    def one_edit_apart(self, words: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a searched word and a word one edit from it that shares its last ``exact`` characters.

        Each search matches that end of the word and its delimiter first, then goes
        on towards the front and may insert, delete or replace one character there.
        Pairs may repeat.
        """
        found = [self._search(words[at : at + QUERIES], exact[at : at + QUERIES]) for at in range(0, len(words), QUERIES)]
        return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])

    def _search(self, words: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        everything = len(self.begin) + 1
        left, low, high = self.length[words], np.zeros(len(words), np.int64), np.full(len(words), everything)
        edited = [np.zeros(0, np.int64)] * 4  # word, characters left to match, range
        results = []
        while len(words) or len(edited[0]):
            following = self.codes[self.begin[words] + left - 1]  # a delimiter where nothing is left
            free = np.flatnonzero(self.length[words] - left >= exact)
            if len(free):
                starts, which = np.unique(low[free], return_index=True)
                at = free[which]
                first, count, code = self._characters_before(low[at], high[at])
                mine = np.searchsorted(starts, low[free])
                source = np.repeat(free, count[mine])
                size = count[mine]
                character = code[np.arange(len(source)) + np.repeat(first[mine] - (np.cumsum(size) - size), size)]
                changed = character != following[source]
                source, character = source[changed], character[changed]
                new_low, new_high = self.put_before(character, low[source], high[source])
                inserted = (words[source], left[source], new_low, new_high)
                some = left[source] > 0
                replaced = (words[source][some], left[source][some] - 1, new_low[some], new_high[some])
                gone = free[left[free] > 0]
                deleted = (words[gone], left[gone] - 1, low[gone], high[gone])
                edited = [np.concatenate(parts) for parts in zip(edited, inserted, replaced, deleted, strict=True)]
            # Words still without an edit take their next character.
            going = left > 0
            words, left, low, high, exact = words[going], left[going], low[going], high[going], exact[going]
            low, high = self.put_before(following[going], low, high)
            left = left - 1
            # So do the edited ones, up to the delimiter in front of a whole word.
            word, rest, start, end = edited
            start, end = self.put_before(self.codes[self.begin[word] + rest - 1], start, end)
            alive = end > start
            whole = alive & (rest == 0) & (start > 0)  # the first row is the empty word between the text's ends
            results.append((word[whole], start[whole] - 1))
            alive &= rest > 0
            edited = [word[alive], rest[alive] - 1, start[alive], end[alive]]
        pairs = np.concatenate([a for a, _ in results]), np.concatenate([b for _, b in results])
        other = pairs[0] != pairs[1]
        return pairs[0][other], pairs[1][other]
