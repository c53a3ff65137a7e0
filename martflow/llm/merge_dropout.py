"""SentencePiece encoding with seeded merge-dropout, and lossless decoding.

A word's characters are merged pair by pair, best piece of the vocabulary
first. Candidates wait in an agenda; each one taken from it is skipped with a
given probability, so the same word is cut in different ways, also within a
document. A document's candidates are numbered in the order they are taken.
Whether one is skipped follows from a hash of seed, document and number, never
from a random generator: reruns and retried tasks give the same tokens.

White space before a word is part of its first piece. Characters outside the
vocabulary become one token per UTF-8 byte. Nothing is normalised, and text that
looks like a control token stays text, so every text is decoded exactly.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.merge_many import MOST_CANDIDATES, ManyTexts

# Segmentations that a Python worker remembers, with and without skipped merges each (up to twice as many: about 100 MB),
# and the longest word it remembers them for.
MEMORY_WORDS = 100_000
MEMORY_LENGTH = 24
# Longest word whose agenda is searched in full for each merge.
SHORT_WORD = 200
# Candidates whose hashes are computed at once.
CHUNK = 1 << 15
# Tokens after which a batch of results is handed over.
BATCH_TOKENS = 1 << 20
# Characters of the texts that are encoded side by side, or somewhat more to complete a text.
BATCH_CHARACTERS = 1 << 23


def load_vocabulary(model_file: str) -> tuple[dict[str, int], list[int]]:
    """Pieces of a BPE model (with spaces as spaces), numbered from best to worst, and the ids of the 256 bytes.

    Control pieces, byte pieces and unknown are left out: no text produces them by merging.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    plain = [i for i in range(model.get_piece_size()) if not (
        model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    pieces = {model.id_to_piece(i).replace("▁", " "): i for i in plain}
    scores = {i: model.get_score(i) for i in plain}
    ordered = sorted(pieces.items(), key=lambda p: (-scores[p[1]], p[1]))
    return dict(ordered), [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]


def skipped_numbers(key: int, n: int, skip_below: int) -> np.ndarray:
    """Which of the numbers below ``n`` have a hash with ``key`` whose upper half is less than ``skip_below``."""
    found = [np.zeros(0, np.int64)]
    for start in range(0, n if skip_below else 0, CHUNK):
        # The finalizer of SplitMix64, whose n-th state is key + n * 0x9E3779B97F4A7C15.
        x = np.arange(start, min(n, start + CHUNK), dtype=np.uint64)
        x *= np.uint64(0x9E3779B97F4A7C15)
        x += np.uint64(key)
        x ^= x >> np.uint64(30)
        x *= np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(27)
        x *= np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(31)
        found.append(np.flatnonzero(x >> np.uint64(32) < np.uint64(skip_below)) + start)
    return np.concatenate(found)


class _Symbols(dict):
    """The number of each character of the vocabulary; others get numbers beyond those of all pairs."""

    def __init__(self, numbers: dict[str, int], beyond: int):
        super().__init__(numbers)
        self.beyond = beyond

    def __missing__(self, character: str) -> int:
        return self.beyond + ord(character)


class _Tokens(dict):
    """The packed token ids of each symbol; for characters outside the vocabulary those of their bytes."""

    def __init__(self, packed: dict[int, bytes], beyond: int, of_bytes: Callable[[str], bytes]):
        super().__init__(packed)
        self.beyond, self.of_bytes = beyond, of_bytes

    def __missing__(self, symbol: int) -> bytes:
        return self.of_bytes(chr(symbol - self.beyond))


class _Memory(dict):
    """Remembers what was used of late; what is not known reads as None.

    Once it is full, entries move to ``older``, and those that are not used until it is full again are forgotten.
    """

    older: dict = {}

    def __missing__(self, key: object) -> tuple | None:
        known = self.older.get(key)
        if known:
            self[key] = known
        return known

    def tidy(self) -> None:
        if len(self) > MEMORY_WORDS:
            self.older = dict(self)
            self.clear()


class Segmenter:
    """Encodes and decodes texts with one vocabulary, seed and skipping probability."""

    def __init__(self, pieces: dict[str, int], byte_ids: list[int], dropout: float, seed: int):
        self.ids, self.byte_ids, self.seed = pieces, byte_ids, seed
        self.ranks = {piece: rank for rank, piece in enumerate(pieces)}
        self.skip_below = int(dropout * (1 << 32))
        self.bytes_of = {i: piece.encode() for piece, i in pieces.items()} | {i: bytes([b]) for b, i in enumerate(byte_ids)}
        # Words are encoded one by one unless a piece spans the space or newline between them.
        spans = any("\n" in p or " " in p.lstrip(" ") for p in pieces)
        self.words = re.compile(r"(?s).+" if spans else r" +[^ \n]*|\n|[^ \n]+").findall
        # Short words are merged as numbers: a piece's is its rank, and a pair's key is left * width + right.
        numbers = dict(self.ranks)
        for character in sorted(set("".join(pieces))):
            numbers.setdefault(character, len(numbers))
        self.width = width = len(numbers)
        self.pairs = {numbers[piece[:i]] * width + numbers[piece[i:]]: rank for piece, rank in self.ranks.items()
                      for i in range(1, len(piece)) if piece[:i] in numbers and piece[i:] in numbers}
        self.symbols = _Symbols({c: n for c, n in numbers.items() if len(c) == 1}, width * width)
        self.tokens = _Tokens({n: self.packed(part) for part, n in numbers.items()}, width * width, self.packed)
        # What became of a word: the number of its candidates, its packed ids and its merges.
        self.whole: dict[str, tuple[int, bytes, bytes]] = _Memory()
        # The same for a word with skipped candidates: a byte for each, its number in the word and one.
        self.cut: dict[tuple[str, int], tuple[int, bytes]] = _Memory()

    def packed(self, part: str) -> bytes:
        """The ids of a piece, or of the bytes of a character outside the vocabulary, as 32-bit numbers."""
        return np.array([self.ids[part]] if part in self.ids else [self.byte_ids[b] for b in part.encode()], np.int32).tobytes()

    def encode_word(self, word: str, taken: int, marks: bytes, start: bytes = b"") -> tuple[int, bytes, bytes]:
        """The number of candidates taken after the word, if it was ``taken`` before, its packed ids and its merges.

        ``marks`` has a 1 for each candidate of the document to skip. ``start`` holds merges that are known to come first.
        """
        if len(word) > SHORT_WORD:
            parts, taken = self._merged_long(word, taken, marks)
            return taken, b"".join(map(self.packed, parts)), b""
        pair_of, width, none = self.pairs.get, self.width, len(self.ranks)
        parts, merges = list(map(self.symbols.__getitem__, word)), list(start)
        for i in start:
            parts[i] = pair_of(parts[i] * width + parts.pop(i + 1))
        taken += len(start)
        skip = marks.find(1, taken)
        # The agenda has the rank of each neighbouring pair, and one more entry so that it is never empty.
        agenda = [pair_of(left * width + right, none) for left, right in zip(parts, parts[1:])]
        agenda.append(none)
        while (rank := min(agenda)) < none:
            i = agenda.index(rank)
            taken += 1
            if taken - 1 == skip:
                agenda[i], skip = none, marks.find(1, taken)
                continue
            merges.append(i)
            parts[i] = rank
            del parts[i + 1], agenda[i]
            if i:
                agenda[i - 1] = pair_of(parts[i - 1] * width + rank, none)
            if i + 1 < len(parts):
                agenda[i] = pair_of(rank * width + parts[i + 1], none)
        return taken, b"".join(map(self.tokens.__getitem__, parts)), bytes(merges)

    def _merged_long(self, word: str, taken: int, marks: bytes) -> tuple[list[str], int]:
        """The pieces of a text without breaks, however long: the agenda is a heap."""
        rank_of, n = self.ranks.get, len(word)
        # ends[i] is where the symbol starting at i ends, 0 once it is merged away; starts leads back from an end.
        ends, starts = list(range(1, n + 1)), list(range(-1, n))
        agenda = [(rank, i, i + 2) for i in range(n - 1) if (rank := rank_of(word[i:i + 2])) is not None]
        heapify(agenda)
        while agenda:
            rank, left, end = heappop(agenda)
            middle = ends[left]
            if not middle or middle >= end or ends[middle] != end:
                continue  # one of the two symbols has changed
            taken += 1
            if marks[taken - 1:taken] == b"\1":
                continue
            ends[left], ends[middle], starts[end] = end, 0, left
            if left and (rank := rank_of(word[starts[left]:end])) is not None:
                heappush(agenda, (rank, starts[left], end))
            if end < n and (rank := rank_of(word[left:ends[end]])) is not None:
                heappush(agenda, (rank, left, ends[end]))
        parts, at = [], 0
        while at < n:
            parts.append(word[at:ends[at]])
            at = ends[at]
        return parts, taken

    def skips(self, text: str, document: object, reach: int = MOST_CANDIDATES) -> np.ndarray:
        """The numbers of the candidates to skip among the text's first ``reach`` per character."""
        key = xxhash.xxh64_intdigest(text.encode(), xxhash.xxh64_intdigest(str(document).encode(), self.seed))
        return skipped_numbers(key, reach * len(text), self.skip_below)

    def encode(self, text: str, document: object = None) -> list[int]:
        """Token ids of ``text``. Which merges are skipped follows from the text and the id ``document``."""
        return self.encode_array(text, document).tolist()

    def encode_array(self, text: str, document: object = None, reach: int = 1) -> np.ndarray:
        """The same as an array of 32-bit numbers."""
        if not text:
            return np.zeros(0, np.int32)
        most = reach * len(text)
        marked = np.zeros(most + 1, np.uint8)
        marked[self.skips(text, document, reach)] = 1
        marked[most] = 1  # no text that is done by then takes this one
        taken, packed = self.encode_words(self.words(" " + text), 0, marked.tobytes())
        if reach < MOST_CANDIDATES and taken > most:  # rare: most texts have fewer candidates than characters
            return self.encode_array(text, document, MOST_CANDIDATES)
        return np.frombuffer(packed, np.int32)

    def encode_words(self, words: list[str], taken: int, marks: bytes) -> tuple[int, bytes]:
        """The number of candidates taken after a text's last ``words``, if it was ``taken`` before, and their packed ids.

        ``marks`` ends with a 1. If more candidates are taken than come before it, the ids are not right.
        """
        most = len(marks) - 1
        whole_of, cut_of, next_skip = self.whole.__getitem__, self.cut.__getitem__, marks.find
        found: list[bytes] = []
        skip = next_skip(1, taken)
        for word in words:
            known, start = whole_of(word), b""
            if known:
                after = taken + known[0]
                if after <= skip:
                    taken = after
                    found.append(known[1])
                    continue
                # Up to the first skipped candidate, the merges are those of the word without any.
                start, own, later = known[2][:skip - taken], 0, skip
                while known and later < taken + known[0]:
                    own = own << 8 | later - taken + 1
                    later = next_skip(1, later + 1)
                    known = cut_of((word, own))
                if known:
                    taken, skip = taken + known[0], later
                    found.append(known[1])
                    continue
            after, ids, merges = self.encode_word(word, taken, marks, start)
            own = 0
            while -1 < skip < after:
                own = own << 8 | skip - taken + 1
                skip = next_skip(1, skip + 1)
            if len(word) <= MEMORY_LENGTH and after <= most:
                if own:
                    self.cut[word, own] = after - taken, ids
                else:
                    self.whole[word] = after - taken, ids, merges
            taken = after
            found.append(ids)
        self.whole.tidy()
        self.cut.tidy()
        return taken, b"".join(found)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode()[1:]


def encode_documents(docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 0,
                     id_column: str = "doc_id", text_column: str = "text",
                     batch_characters: int = BATCH_CHARACTERS) -> DataFrame:
    """doc_id, n_tokens and ids of every row. A null or empty text has no tokens; repeated rows are all encoded.

    Every occurrence of a word is cut anew; rows with equal id and text are cut
    alike. Without dropout the ids are those of SentencePiece. Fewer ``batch_characters``
    take less memory and more time; the ids stay the same.
    """
    return _map_documents(docs, model_file, dropout, seed, id_column, text_column, False, batch_characters)


def round_trip(docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 0,
               id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Like ``encode_documents``, with the text that decoding the ids gives in column decoded."""
    return _map_documents(docs, model_file, dropout, seed, id_column, text_column, True)


def _map_documents(docs: DataFrame, model_file: str, dropout: float, seed: int, id_column: str,
                   text_column: str, decoded: bool, batch_characters: int = BATCH_CHARACTERS) -> DataFrame:
    # The vocabulary has a fixed size, about a megabyte. Python workers keep what was broadcast, so the
    # segmenter put beside it remembers words from one task to the next.
    shared = docs.sparkSession.sparkContext.broadcast((load_vocabulary(model_file), {}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, kept = shared.value
        if not kept:
            kept["texts"] = ManyTexts(Segmenter(*vocabulary, dropout, seed))
        encode, decode = kept["texts"].encode, kept["texts"].segmenter.decode

        def results(doc_ids: pa.Array, found: list[np.ndarray], texts: list[str]) -> pa.RecordBatch:
            sizes = np.array([len(ids) for ids in found])
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            columns = [doc_ids, pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))]
            return pa.RecordBatch.from_arrays(columns + [pa.array(texts, pa.string())] * decoded,
                                              ["doc_id", "n_tokens", "ids", "decoded"][:3 + decoded])

        for batch in batches:
            doc_ids, texts, characters, first = batch.column(0).to_pylist(), [], 0, 0
            for row, text in enumerate(batch.column(1), 1):
                texts.append(text.as_py() or "")
                characters += len(texts[-1])
                if characters < batch_characters and row < batch.num_rows:
                    continue
                encoded, tokens, start = encode(texts, doc_ids[first:row]), 0, 0
                for n, ids in enumerate(encoded, 1):
                    tokens += len(ids)
                    if tokens >= BATCH_TOKENS or n == len(encoded):
                        found = encoded[start:n]
                        yield results(batch.column(0).slice(first + start, len(found)), found,
                                      [decode(ids.tolist()) for ids in found] if decoded else [])
                        tokens, start = 0, n
                texts, characters, first = [], 0, row

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_tokens long, ids array<int>" + ", decoded string" * decoded)
