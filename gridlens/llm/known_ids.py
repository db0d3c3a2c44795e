"""A store of token ids by word, in flat arrays, so that whole slices of text are looked up at once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from gridlens.llm.texts import mix

#: Stored ids beyond which a store begins anew.
MOST_IDS = 4_000_000
_SEEDS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
#: Keeps the first 0 to 8 bytes of a little-endian 64-bit integer.
_FIRST = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


def word_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of each word, from its length and its bytes, eight at a time."""
    eights = np.ndarray((len(data) + 1,), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,))
    left = ends - starts
    keys = [left.astype(np.uint64) * seed for seed in _SEEDS]
    part = eights[starts] & _FIRST[np.minimum(left, 8)]
    keys = [mix((key + part) * seed) for key, seed in zip(keys, _SEEDS, strict=True)]
    open_words, done = np.flatnonzero(left > 8), 8
    while len(open_words):
        part = eights[starts[open_words] + done] & _FIRST[np.minimum(left[open_words] - done, 8)]
        for key, seed in zip(keys, _SEEDS, strict=True):
            key[open_words] = mix((key[open_words] + part) * seed)
        done += 8
        open_words = open_words[left[open_words] > done]
    return keys[0], keys[1]


class KnownIds:
    """Ids of words that were encoded before.

    ``encode`` gets distinct new words and returns all their ids in one array, and the number of
    each word's ids. A word has one slot, which it may lose to another word; it is then encoded again.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], kind: np.dtype, slots: int = 1 << 20):
        self.encode, self.kind, self.slots = encode, kind, slots
        self.forget()

    def forget(self) -> None:
        """Drop all words."""
        self.one, self.two = np.zeros((2, self.slots), np.uint64)
        self.first, self.sizes = np.zeros((2, self.slots), np.int32)
        self.ids, self.used = np.empty(1 << 16, self.kind), 0

    def __len__(self) -> int:
        return int(np.count_nonzero(self.sizes))

    def _keep(self, ids: np.ndarray) -> int:
        """Store ids behind all others, and return the place of the first."""
        first, self.used = self.used, self.used + len(ids)
        if self.used > len(self.ids):
            self.ids = np.concatenate([self.ids[:first], np.empty(max(self.used, 2 * first) - first, self.kind)])
        self.ids[first : self.used] = ids
        return first

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after another, and the bounds of each word's ids among them."""
        if self.used > MOST_IDS:
            self.forget()
        one, two = word_keys(data, starts, ends)
        slot = (one % np.uint64(self.slots)).astype(np.int64)
        first, sizes = self.first[slot], self.sizes[slot]
        new = np.flatnonzero((self.one[slot] != one) | (self.two[slot] != two) | (sizes == 0))
        if len(new):
            whole, number = data.tobytes(), {}
            which = [number.setdefault(whole[a:b], len(number)) for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]
            ids, counts = self.encode([word.decode() for word in number])
            first[new], sizes[new] = (self._keep(ids) + np.cumsum(counts) - counts)[which], counts[which]
            # Of several new words with one slot, the same one must stay in all four arrays.
            self.first[slot[new]] = new
            new = new[self.first[slot[new]] == new]
            for kept, values in ((self.one, one), (self.two, two), (self.first, first), (self.sizes, sizes)):
                kept[slot[new]] = values[new]
        bounds = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        return self.ids[np.repeat(first - bounds[:-1], sizes) + np.arange(bounds[-1])], bounds
