"""Double-array tries of word sequences, built and walked by numpy.

A word is a number written in digits of six bits.  The child of state s by digit d is at
``base[s]`` turned by d inside its page of 64 places, if ``check`` there names s.  All
positions of a text take each step together.
"""

from __future__ import annotations

import numpy as np

DIGIT_BITS, PAGE = 6, 64


def _turned(masks: np.ndarray, by: np.ndarray) -> np.ndarray:
    by = by.astype(np.uint64)
    return (masks << by) | (masks >> (np.uint64(64) - by & np.uint64(63)))


class PhraseTrie:
    """Phrases of equally many words, given as rows of word hashes; ``found`` counts them from 0."""

    def __init__(self, phrases: np.ndarray):
        self.length = phrases.shape[1]
        self.words, numbers = np.unique(phrases, return_inverse=True)
        numbers = numbers.reshape(phrases.shape)
        digits = max(1, -(-int(len(self.words) - 1).bit_length() // DIGIT_BITS)) if len(self.words) else 1
        self.shifts = DIGIT_BITS * np.arange(digits)[::-1]
        path = (numbers[:, :, None] >> self.shifts & PAGE - 1).reshape(len(phrases), self.length * digits)
        order = np.lexsort(path.T[::-1]) if len(path) else np.zeros(0, np.int64)
        self.used = np.zeros(1, np.uint64)
        self.used[0] = 1  # Place 0 is the root.
        self.base, self.check = np.zeros(PAGE, np.int32), np.full(PAGE, -1, np.int32)
        state, new = np.zeros(len(path), np.int64), np.zeros(len(path), bool)
        new[:1] = True
        for digit in path[order].T:
            # Rows are sorted, so those with the same state are neighbours, and so are those with the same child.
            families = np.flatnonzero(new)
            new = new | (np.diff(digit, prepend=-1) != 0)
            children = np.flatnonzero(new)
            family = np.searchsorted(families, children, "right") - 1
            masks = np.bitwise_or.reduceat(np.uint64(1) << digit[children].astype(np.uint64), np.searchsorted(children, families)) if len(children) else np.zeros(0, np.uint64)
            base = self._place(masks)
            self._grow()
            self.base[state[families]] = base
            places = (base[family] & -PAGE) + (base[family] + digit[children] & PAGE - 1)
            self.check[places] = state[children]
            state = np.repeat(places, np.diff(np.append(children, len(path))))
        self.value = np.full(len(self.check), -1, np.int32)
        self.value[state] = order

    def _grow(self) -> None:
        more = PAGE * len(self.used) - len(self.check)
        self.base = np.append(self.base, np.zeros(more, np.int32))
        self.check = np.append(self.check, np.full(more, -1, np.int32))

    def _place(self, masks: np.ndarray) -> np.ndarray:
        """A base for each family of children, given as the set of their digits; large families choose first."""
        result, random = np.zeros(len(masks), np.int64), np.random.default_rng(0)
        waiting = np.argsort(-np.bitwise_count(masks).astype(np.int64), kind="stable")
        while len(waiting):
            # Each page is offered one family.
            some = waiting[: len(self.used)]
            pages, by = random.permutation(len(self.used))[: len(some)], random.integers(0, PAGE, len(some))
            turned = _turned(masks[some], by)
            fits = self.used[pages] & turned == 0
            self.used[pages[fits]] |= turned[fits]
            result[some[fits]] = PAGE * pages[fits] + by[fits]
            waiting = np.concatenate([some[~fits], waiting[len(some) :]])
            if 4 * fits.sum() < len(some) or len(some) < len(waiting):
                children = int(np.bitwise_count(masks[waiting]).sum())
                self.used = np.append(self.used, np.zeros(-(-children // (PAGE // 2)), np.uint64))
        return result

    def found(self, words: np.ndarray) -> np.ndarray:
        """The phrase that starts at each of the words, or -1."""
        result = np.full(len(words), -1, np.int32)
        if not len(self.words):
            return result
        number = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        number[self.words[number] != words] = -1
        at = np.flatnonzero(number[: max(0, len(words) - self.length + 1)] >= 0)
        state = np.zeros(len(at), np.int64)
        for k in range(self.length):
            word = number[at + k]
            at, state, word = at[word >= 0], state[word >= 0], word[word >= 0]
            for shift in self.shifts:
                base = self.base[state]
                place = (base & -PAGE) + (base + (word >> shift) & PAGE - 1)
                is_child = self.check[place] == state
                at, state, word = at[is_child], place[is_child], word[is_child]
        result[at] = self.value[state]
        return result
