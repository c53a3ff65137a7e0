"""Merge-dropout for many texts at once, with the token ids that a ``Segmenter`` gives one by one.

Most words of a text have no skipped candidate, so each different word is merged once
without any. Which words differ depends on those before them: skipping changes how many
candidates a word takes, and candidates are numbered through the text. So texts are followed
side by side from one word with a skipped candidate to the next, and the words where they
stand are merged together, one candidate of each word at a time.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count
from typing import TYPE_CHECKING

import numpy as np

if TYPE_CHECKING:
    from martflow.llm.merge_dropout import Segmenter

# Each merge removes one pair of neighbours and makes at most two new ones, so a character has fewer candidates than this.
MOST_CANDIDATES = 3
# Longest word that is merged beside others. Texts with longer ones are encoded by themselves.
LONGEST = 64
# Different words merged at once.
WORDS = 1 << 13
# Texts left, below which each is finished by itself: a step for few texts takes as long as one for many.
FEW = 32


def _starts(sizes: np.ndarray) -> np.ndarray:
    """Where parts of these sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes)])


class ManyTexts:
    """Encodes lists of texts with the vocabulary, seed and skipping probability of a segmenter."""

    def __init__(self, segmenter: Segmenter):
        self.segmenter, self.none, self.width = segmenter, len(segmenter.ranks), segmenter.width
        self.ids = np.array(list(segmenter.ids.values()), np.int32)
        # Characters outside the vocabulary are numbered beyond it. The last symbol stands beside each word and forms no pair.
        self.end = self.width + 0x110000
        self.symbols = np.arange(self.width, self.end, dtype=np.int32)
        for character, number in segmenter.symbols.items():
            self.symbols[ord(character)] = number
        # The pairs that begin with one symbol are filed by their second one, from a place where none of them meets another.
        pairs = np.array(sorted(segmenter.pairs.items())).reshape(-1, 2)
        left, right = np.divmod(pairs[:, 0], self.width)
        size = 4 * len(pairs) + 1
        self.place = np.zeros(self.end + 1, np.int32)
        self.first = np.full(size + self.end + 1, -1, np.int32)
        self.ranks = np.full(size + self.end + 1, self.none, np.int32)
        random = np.random.default_rng(0)
        rows = np.split(np.arange(len(pairs)), np.flatnonzero(np.diff(left)) + 1)
        for row in sorted(rows, key=len, reverse=True) if len(pairs) else []:
            at = right[row]
            while (self.first[at] >= 0).any():
                at = right[row] + random.integers(size)
            symbol = left[row[0]]
            self.place[symbol], self.first[at], self.ranks[at] = at[0] - right[row[0]], symbol, pairs[row, 1]

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the piece that each pair of symbols forms, or ``none``."""
        at = self.place[left] + right
        found = self.ranks[at]
        found[self.first[at] != left] = self.none
        return found

    def merge(self, symbols: np.ndarray, agenda: np.ndarray, start: np.ndarray, size: np.ndarray, taken: np.ndarray,
              marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The candidates taken after each word, the number of its parts, and the parts of all words.

        A word has ``size`` symbols from ``start``, and ``agenda`` the ranks of the pairs that begin
        there. ``marks`` has a 1 for each candidate to skip.
        """
        n, width = len(start), int(size.max()) + 1
        cells = start[:, None] + np.arange(width)
        cells[np.arange(width) >= size[:, None]] = -1
        table, taken = agenda[cells], taken.copy()
        symbols, agenda = symbols[cells].reshape(-1), table.reshape(-1)
        # Each row ends with a cell that forms no pair, which also comes before the next row.
        after, row, number = np.arange(1, n * width + 1), np.arange(n), taken
        before, first = after - 2, row * width
        while True:
            cell = first + table.argmin(axis=1) if len(row) == n else first + table[row].argmin(axis=1)
            rank = agenda[cell]
            going = (rank < self.none).nonzero()[0]
            if len(going) < len(row):
                taken[row] = number
                row, first, number, cell, rank = row[going], first[going], number[going], cell[going], rank[going]
                if not len(row):
                    break
            skipped = marks[number]
            number = number + 1
            merged = (~skipped).nonzero()[0]
            if len(merged) < len(row):
                agenda[cell[skipped]] = self.none
                cell, rank = cell[merged], rank[merged]
            right, left = after[cell], before[cell]
            beside = after[right]
            symbols[cell] = rank
            symbols[right] = self.end
            agenda[right] = self.none
            after[cell] = beside
            before[beside] = cell
            agenda[left] = self.pair_ranks(symbols[left], rank)
            agenda[cell] = self.pair_ranks(rank, symbols[beside])
        kept = symbols != self.end
        return taken, kept.reshape(n, width).sum(axis=1), symbols[kept]

    def encode(self, texts: list[str], documents: list) -> list[np.ndarray]:
        """Token ids of each text, with the merges skipped that follow from the text and its document's id."""
        numbers: dict[str, int] = defaultdict(count().__next__)
        words = [np.fromiter(map(numbers.__getitem__, self.segmenter.words(" " + text)), np.int32) for text in texts]
        different = list(numbers)
        lengths = np.fromiter(map(len, different), np.int64, len(different))
        found: list[np.ndarray | None] = [None] * len(texts)
        together = [i for i, text in enumerate(texts) if text and lengths[words[i]].max() <= LONGEST]
        if together:
            encoded = self._side_by_side([texts[i] for i in together], [documents[i] for i in together],
                                         [words[i] for i in together], different, lengths)
            for i, ids in zip(together, encoded):
                found[i] = ids
        return [self.segmenter.encode_array(text, document) if ids is None else ids
                for text, document, ids in zip(texts, documents, found)]

    def _side_by_side(self, texts: list[str], documents: list, words: list[np.ndarray], different: list[str],
                      lengths: np.ndarray) -> list[np.ndarray | None]:
        """Token ids of texts given as numbers of words; None for a text that takes more candidates than it has characters."""
        symbols = np.append(self.symbols[np.frombuffer("".join(different).encode("utf-32-le"), np.uint32)], np.int32(self.end))
        begin = _starts(lengths)
        agenda = np.append(self.pair_ranks(symbols[:-1], symbols[1:]), np.int32(self.none))
        agenda[begin[1:] - 1] = self.none

        # Every different word without skipped candidates.
        candidates, n_parts, parts = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
        order = np.argsort(lengths, kind="stable")
        order = order[:np.searchsorted(lengths[order], LONGEST, "right")]
        no_marks = np.zeros(MOST_CANDIDATES * LONGEST, bool)
        for some in np.split(order, range(WORDS, len(order), WORDS)):
            candidates[some], n_parts[some], merged = self.merge(
                symbols, agenda, begin[some], lengths[some], np.zeros(len(some), np.int64), no_marks)
            parts.append(merged)
        first_part = np.zeros(len(lengths), np.int64)
        first_part[order] = _starts(n_parts[order])[:-1]

        # A text's candidates are numbered from ``taken``; no text that is done by ``last`` takes that one.
        base = _starts(np.array([len(text) + 1 for text in texts]))
        taken, last = base[:-1], base[1:] - 1
        skips = np.sort(np.concatenate([last, *(self.segmenter.skips(text, document, 1) + start for text, document, start in zip(
            texts, documents, taken.tolist()))]))
        marks = np.zeros(base[-1] + len(no_marks), bool)
        marks[skips] = True
        bounds = _starts(np.array([len(w) for w in words]))
        stream = np.concatenate(words)
        before = _starts(candidates[stream])
        sizes, source, n_before = n_parts[stream], first_part[stream], sum(map(len, parts))
        text, at, too_many = np.arange(len(texts)), bounds[:-1], []
        while len(text) > FEW:
            # The next word with a skipped candidate.
            ahead = skips[np.minimum(np.searchsorted(skips, taken), len(skips) - 1)] - taken
            word = np.searchsorted(before, before[at] + ahead, "right") - 1
            going = word < bounds[text + 1]
            text, at, taken, word = text[going], at[going], taken[going], word[going]
            if not len(text):
                break
            which = stream[word]
            taken, sizes[word], merged = self.merge(symbols, agenda, begin[which], lengths[which],
                                                    taken + before[word] - before[at], marks)
            source[word] = n_before + _starts(sizes[word])[:-1]
            parts.append(merged)
            n_before += len(merged)
            fits = taken <= last[text]
            too_many += text[~fits].tolist()
            text, at, taken = text[fits], word[fits] + 1, taken[fits]
        ends = {}
        for i, word, number in zip(text.tolist(), at.tolist(), taken.tolist()):
            rest = [different[w] for w in stream[word:bounds[i + 1]].tolist()]
            number, packed = self.segmenter.encode_words(rest, number - int(base[i]), marks[base[i]:base[i + 1]].tobytes())
            sizes[word:bounds[i + 1]] = 0
            ends[i] = np.frombuffer(packed, np.int32)
            too_many += [i] * (number > len(texts[i]))

        place = _starts(sizes)
        where = np.repeat((source - place[:-1]).astype(np.int32), sizes)
        where += np.arange(place[-1], dtype=np.int32)
        chosen = np.concatenate(parts)[where]
        ids, place = self._tokens(chosen, place[bounds])
        encoded = [ids[start:end] for start, end in zip(place[:-1].tolist(), place[1:].tolist())]
        for i, end in ends.items():
            encoded[i] = np.concatenate([encoded[i], end])
        for i in too_many:
            encoded[i] = None
        return encoded

    def _tokens(self, parts: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``parts`` and the new ``bounds``: characters outside the vocabulary have one id per byte."""
        other = np.flatnonzero(parts >= self.none)
        if not len(other):
            return self.ids[parts], bounds
        different, which = np.unique(parts[other], return_inverse=True)
        of_bytes = [np.frombuffer(self.segmenter.tokens[symbol if symbol < self.width else symbol - self.width + self.segmenter.tokens.beyond], np.int32)
                    for symbol in different.tolist()]
        sizes = np.ones(len(parts), np.int64)
        sizes[other] = np.array([len(b) for b in of_bytes])[which]
        place = _starts(sizes)
        parts[other] = 0
        ids = np.repeat(self.ids[parts], sizes)
        for i in range(4):
            longer = sizes[other] > i
            ids[place[other[longer]] + i] = np.array([b[i] if i < len(b) else 0 for b in of_bytes], np.int32)[which[longer]]
        return ids, place[bounds]
