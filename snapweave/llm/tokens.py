"""Token ids of whole texts by a ``tokenizers`` file, a distinct piece of text at a time.

Byte-pair merges never cross the border before a space that a word follows, the one
before a line break, nor the one between a word and a comma, so a text's ids are those
of its pieces in order. Corpora repeat their words: a batch is cut into pieces at once,
and a worker looks up most of them instead of merging them again.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from snapweave.llm.words import text_bytes

BATCH = 400


def _bytes(*spans: tuple[int, int]) -> np.ndarray:
    found = np.zeros(256, bool)
    for first, last in spans:
        found[first : last + 1] = True
    return found


_ALNUM = _bytes((48, 57), (65, 90), (97, 122))
_MARK = _bytes((33, 47), (58, 64), (91, 96), (123, 126))
_BLANK = _bytes((9, 13), (32, 32))
#: First bytes of characters that are never white space.
_VISIBLE = _bytes((33, 126), (0xC3, 0xE0), (0xE4, 0xF4))
#: First bytes of two-byte characters that are all letters: Latin and Cyrillic ones.
_LETTERS = _bytes((0xC4, 0xC9), (0xD0, 0xD1))


def pieces(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where pieces start in the UTF-8 bytes of texts that start at ``bounds``, and the end.

    A piece starts with each text, with a space or line break before a visible
    character, and with a punctuation mark after a letter or digit that ends its word.
    """
    cuts = np.zeros(len(data) + 1, bool)
    cuts[bounds] = True
    if len(data) > 1:
        before, here, after = data[:-1], data[1:], np.append(data[2:], np.uint8(32))
        ends = cuts[2:].copy()
        visible = _VISIBLE[after] & ~ends
        cuts[1:-1] |= (here == 32) & visible
        cuts[1:-1] |= (here == 10) & visible & _VISIBLE[before] & (before < 128)
        marks = np.flatnonzero(_MARK[here] & (_BLANK[after] | ends)) + 1
        last, lead = data[marks - 1], data[np.maximum(marks - 2, 0)]
        latin = (lead == 0xC3) & (last != 0x97) & (last != 0xB7)
        # A capital I with a dot becomes two characters in lower case, of which the last isn't a letter.
        other = _LETTERS[lead] & ~((lead == 0xC4) & (last == 0xB0))
        cuts[marks[_ALNUM[last] | (last >= 128) & (latin | other)]] = True
    return np.flatnonzero(cuts)


class Numbers(dict):
    """Text to number; a new text gets the next number and is noted as new."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, text: str) -> int:
        number = self[text] = len(self)
        self.new.append(text)
        return number


class Lists:
    """Id lists by number, kept flat: all ids, and where each list starts and its length."""

    def __init__(self) -> None:
        self.flat = np.empty(0, np.uint32)
        self.starts = np.empty(0, np.int64)
        self.lengths = np.empty(0, np.int64)

    def extend(self, flats: list[np.ndarray], lengths: np.ndarray, order: np.ndarray | None = None) -> None:
        """Add lists whose ids lie in ``flats``; ``order`` has their numbers, from the first new one."""
        starts = len(self.flat) + np.cumsum(lengths) - lengths
        if order is not None:
            back = np.argsort(order)
            starts, lengths = starts[back], lengths[back]
        self.flat = np.concatenate([self.flat, *flats])
        self.starts = np.concatenate([self.starts, starts])
        self.lengths = np.concatenate([self.lengths, lengths])

    def take(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the lists ``at`` in a row, and the running count before each and at the end."""
        lengths = self.lengths[at]
        done = np.concatenate([[0], np.cumsum(lengths)])
        return self.flat[np.repeat(self.starts[at] - done[:-1], lengths) + np.arange(done[-1])], done


class WordTokenizer:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    For vocabularies that split texts at white space and between letters and
    punctuation before merging. Strings of special tokens are ordinary text. About
    ``max_pieces`` distinct pieces are remembered at most; then the memory starts
    anew, which costs time only.
    """

    def __init__(self, path: str, max_pieces: int = 1_000_000) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.max_pieces = max_pieces
        self.lead = len(self._ids("\n"))
        # Each word has one token with the word-end suffix, its last, or else one with the white space before it, its first.
        self.suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.edge = np.zeros(max(vocabulary.values()) + 1, bool)
        self.edge[[i for token, i in vocabulary.items() if (token.endswith(self.suffix) if self.suffix else token[0] in "ĠĊ")]] = True
        self._forget()

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _forget(self) -> None:
        self.known, self.ids = pa.array([], pa.large_string()), Lists()

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their count for each of ``words``: white space and letters."""
        found = self.tokenizer.encode_batch_fast(["".join(words)], add_special_tokens=False)[0]
        ids = np.array(found.ids, np.uint32)
        edges = np.flatnonzero(self.edge[ids])
        if len(edges) != len(words):
            return self._mixed(words)
        return ids, np.diff(edges, prepend=-1) if self.suffix else np.diff(edges, append=len(ids))

    def _mixed(self, some: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for pieces that start with white space and don't end with it."""
        found = self.tokenizer.encode("".join(some), add_special_tokens=False)
        ends = np.cumsum([len(x) for x in some])
        of = np.searchsorted(ends, np.fromiter((x for x, _ in found.offsets), np.int64, len(found)), side="right")
        return np.array(found.ids, np.uint32), np.bincount(of, minlength=len(some))

    def _learn(self, pieces: pa.Array) -> None:
        """Encode new pieces, many at once if they can be told apart afterwards."""
        self.known = pa.concat_arrays([self.known, pieces])
        new = pieces.to_numpy(zero_copy_only=False).tolist()
        words, mixed, alone, bare = [], [], [], np.zeros(len(new), bool)
        for i, piece in enumerate(new):
            if piece[0] not in " \n" and not piece[0].isspace():
                # A line break before a piece is a part of its own and is taken off again.
                piece = new[i] = "\n" + piece
                bare[i] = True
            (alone if piece[0] not in " \n" or piece[-1].isspace() else words if piece[1:].isalpha() else mixed).append(i)
        flats, lengths = [], []
        for group, encode in ((words, self._words), (mixed, self._mixed)):
            for at in range(0, len(group), BATCH):
                ids, counts = encode([new[i] for i in group[at : at + BATCH]])
                flats.append(ids)
                lengths.append(counts)
        flats += [self._ids(new[i]) for i in alone]
        lengths.append(np.array([len(x) for x in flats[len(flats) - len(alone) :]], np.int64))
        self.ids.extend(flats, np.concatenate(lengths), np.array(words + mixed + alone, np.int64))
        fresh = slice(len(self.ids.starts) - len(new), None)
        self.ids.starts[fresh] += self.lead * bare
        self.ids.lengths[fresh] -= self.lead * bare

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text starts (one more entry: the end); null counts as empty."""
        if len(self.known) > self.max_pieces:
            self._forget()
        data, bounds = text_bytes(texts)
        if not len(data):
            return np.empty(0, np.uint32), bounds
        starts = pieces(data, bounds)
        buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
        found = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, buffers).dictionary_encode()
        numbers = pc.index_in(found.dictionary, value_set=self.known)
        if numbers.null_count:
            missing = numbers.is_null()
            fresh = np.cumsum(missing.to_numpy(zero_copy_only=False)) + (len(self.known) - 1)
            numbers = pc.if_else(missing, pa.array(fresh, pa.int32()), numbers)
            self._learn(found.dictionary.filter(missing))
        ids, done = self.ids.take(np.asarray(numbers)[np.asarray(found.indices)])
        return ids, done[np.searchsorted(starts, bounds)]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's own tokenizer for a file, kept from task to task."""
    return WordTokenizer(path)
