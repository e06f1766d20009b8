"""Vectorized byte-level BPE merges, applied between guaranteed token boundaries.

If two bytes are never adjacent in any vocabulary token, no merge can join them, so there is always a token boundary
between them. Words are split at these boundaries, the fragments are merged independently, and their ids are
concatenated. Because fragments are short and independent, each merge step can process thousands of them at once.
"""

from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np

# Byte-level alphabet: printable bytes keep their code point, and the rest get consecutive code points from 256.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
CHAR_TO_BYTE = {
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    ): byte
    for byte in range(256)
}

_MAX_VECTORIZED_BYTES = 24


class MergeTable:
    """BPE lookup tables built from token `ids`, `merges` in priority order and the `word_end` suffix, if any."""

    def __init__(
        self, ids: Mapping[str, int], merges: Sequence[Sequence[str]], word_end: str
    ) -> None:
        self.marks_ends = bool(word_end)
        self.byte_of = np.array(
            [CHAR_TO_BYTE.get(chr(code_point), 0) for code_point in range(512)]
        )
        self.byte_ids = np.array(
            [
                ids[character + suffix]
                for suffix in ("", word_end)
                for character in CHAR_TO_BYTE
            ]
        )
        self.rank_of = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        self.merged = np.array([ids[left + right] for left, right in merges], int)
        sorted_pairs = sorted(
            (left << 32 | right, rank) for (left, right), rank in self.rank_of.items()
        )
        self.pair_keys, self.pair_ranks = map(
            np.array, zip(*sorted_pairs, (2**63 - 1, len(merges)))
        )

        self.inner_pairs = np.zeros((512, 512), bool)
        tokens = [
            token
            for token in ids
            if token != word_end and set(token) <= CHAR_TO_BYTE.keys()
        ]
        codes, is_last = self._codes([token.removesuffix(word_end) for token in tokens])
        codes[
            np.flatnonzero(is_last)[[not token.endswith(word_end) for token in tokens]]
        ] %= 256
        self.inner_pairs[codes[~is_last], np.roll(codes, -1)[~is_last]] = True

    def _codes(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes (+256 if marked end-of-word) and a mask of each word's last byte."""
        codes = self.byte_of[
            np.frombuffer("".join(words).encode("utf-16-le"), np.uint16)
        ]
        is_last = np.zeros(len(codes), bool)
        is_last[np.cumsum(np.fromiter(map(len, words), int)) - 1] = True
        return codes + 256 * (is_last & self.marks_ends), is_last

    def fragments(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated single-byte ids and a mask of those followed by a guaranteed token boundary."""
        codes, is_last = self._codes(words)
        return (
            self.byte_ids[codes],
            is_last | ~self.inner_pairs[codes, np.roll(codes, -1)],
        )

    def merge_one(self, fragment: Sequence[int]) -> list[int]:
        """Merge one fragment by rank, leftmost first. A heap over a linked list makes this O(n log n), not O(n^2)."""
        get_rank = self.rank_of.get
        symbols = [*fragment, None]
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols)))
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(symbols)))
            if rank is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            right = next_pos[pos]
            if get_rank((symbols[pos], symbols[right])) != rank:
                continue
            symbols[pos], symbols[right] = self.merged.item(rank), None
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (rank := get_rank((symbols[left], symbols[right]))) is not None:
                    heappush(heap, (rank, left))
        return [symbol for symbol in symbols if symbol is not None]

    def _ranks(
        self, symbols: np.ndarray, is_boundary: np.ndarray, pos: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of each pair starting at `pos`, or one past the last rank if it cannot be merged."""
        keys = symbols[pos] << 32 | symbols.take(pos + 1, mode="wrap")
        idx = np.searchsorted(self.pair_keys, keys)
        return np.where(
            (self.pair_keys[idx] == keys) & ~is_boundary[pos],
            self.pair_ranks[idx],
            len(self.merged),
        )

    def encode(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in the byte-level alphabet. Return the concatenated token ids and each token's byte offset."""
        symbols, is_boundary = self.fragments(words)
        keep_mask = np.ones(len(symbols), bool)
        ends = np.flatnonzero(is_boundary) + 1
        lengths = np.diff(ends, prepend=0)
        for end, length in np.column_stack([ends, lengths])[
            lengths > _MAX_VECTORIZED_BYTES
        ].tolist():
            start = end - length
            tokens = self.merge_one(symbols[start:end].tolist())
            merged_end = start + len(tokens)
            (
                symbols[start:merged_end],
                is_boundary[start:merged_end],
                keep_mask[merged_end:end],
            ) = (tokens, True, False)

        offsets = np.flatnonzero(keep_mask)
        symbols = symbols[offsets]
        is_boundary = is_boundary[offsets]
        ranks = self._ranks(symbols, is_boundary, np.arange(len(symbols)))
        while (ranks < len(self.merged)).any():
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)),
                np.flatnonzero(np.roll(is_boundary, 1)),
            )
            pos = best[best >> 32 < len(self.merged)] & 0xFFFFFFFF
            symbols[pos], is_boundary[pos] = (
                self.merged[ranks[pos]],
                is_boundary[pos + 1],
            )
            keep = np.delete(np.arange(len(symbols)), pos + 1)
            symbols = symbols[keep]
            is_boundary = is_boundary[keep]
            ranks = ranks[keep]
            offsets = offsets[keep]
            pos -= np.arange(len(pos))
            affected_pos = np.concatenate([pos - 1, pos])
            ranks[affected_pos] = self._ranks(symbols, is_boundary, affected_pos)
        return symbols, offsets
