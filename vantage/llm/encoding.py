"""Fast, exact use of byte-pair tokenizers: each distinct word is encoded once."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain, islice

import numpy as np
from tokenizers import Tokenizer

MARK = "^"
_SPACE_RUN = re.compile(r" (?:\s|(?<=\s ))")


class Numbers(dict):
    """Numbers its keys from 0 in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        value = self[key] = len(self)
        return value


class WordEncoder:
    """Encodes texts with a tokenizer, remembering the ids of words met before.

    Byte-pair tokenizers first cut a text at white space, so the ids of a text
    are those of its words, one after the other.  ``spaces_matter`` tells
    whether a word's leading space is part of it (byte-level vocabularies) or
    white space is dropped.  Where spaces stand in runs, a byte-level text is
    encoded as a whole, since runs are cut in another way.  ``room`` is how many bytes
    the remembered words may take before all are forgotten.
    """

    def __init__(self, path: str, spaces_matter: bool, room: int = 100_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.spaces_matter, self.room = spaces_matter, room
        # The id of a lone mark, which parts words that are encoded together.
        self.mark_id = self.tokenizer.encode(f" {MARK}", add_special_tokens=False).ids[-1]
        self.clear()

    def clear(self) -> None:
        self.numbers = Numbers()
        self.pool = np.zeros(1 << 16, np.uint32)
        self.first = np.zeros(1 << 14, np.int64)
        self.size = np.zeros(1 << 14, np.int64)
        self.used = self.held = 0

    def words(self, text: str | None) -> list[str]:
        if not text:
            return []
        if not self.spaces_matter:
            return text.replace("\n", " ").split(" ")
        if _SPACE_RUN.search(text):
            return [text]
        words = text.split(" ")
        return ([words[0]] if words[0] else []) + [" " + w for w in words[1:]]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and how many belong to each text."""
        if self.held > self.room:
            self.clear()
        split = [self.words(t) for t in texts]
        known = len(self.numbers)
        flat = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(split)), np.int64)
        fresh = list(islice(self.numbers, known, None))
        if fresh:
            self.learn(known, fresh)
        size = self.size[flat]
        ends = np.cumsum(size)
        at = np.repeat(self.first[flat] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)
        borders = np.cumsum([len(w) for w in split])
        totals = np.append(0, ends)[borders]
        return self.pool[at], np.diff(totals, prepend=0)

    def learn(self, known: int, fresh: list[str]) -> None:
        """Encode new words, many to a string, which costs less than one by one.

        Words that hold the mark or would touch the one before stand alone.
        """
        # A dictionary entry takes some 110 bytes beside the characters.
        self.held += sum(map(len, fresh)) + 110 * len(fresh)
        alone = np.fromiter((MARK in w or self.spaces_matter and w[0] != " " for w in fresh),
                            bool, len(fresh))
        joined = [w for w, a in zip(fresh, alone) if not a]
        ids, size = self.encode_joined(joined)
        if len(size) != len(joined):
            alone[:] = True
            ids, size = ids[:0], size[:0]
        found = self.tokenizer.encode_batch_fast(
            [w for w, a in zip(fresh, alone) if a], add_special_tokens=False)
        ids = np.append(ids, _flat(found))
        size = np.append(size, np.fromiter(map(len, found), np.int64, len(found)))

        end, order = known + len(fresh), known + np.argsort(alone, kind="stable")
        self.pool = _grown(self.pool, self.used + len(ids))
        self.pool[self.used:self.used + len(ids)] = ids
        self.first, self.size = _grown(self.first, end), _grown(self.size, end)
        self.size[order] = size
        self.first[order] = self.used + np.cumsum(size) - size
        self.used += len(ids)

    def encode_joined(self, words: list[str], together: int = 50) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and how many lie before each mark."""
        mark = f" {MARK}" if self.spaces_matter else f" {MARK} "
        ids = _flat(self.tokenizer.encode_batch_fast(
            [mark.join(words[k:k + together]) + mark for k in range(0, len(words), together)],
            add_special_tokens=False))
        marks = np.flatnonzero(ids == self.mark_id)
        return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1


def _flat(found: list) -> np.ndarray:
    return np.fromiter(chain.from_iterable(e.ids for e in found), np.uint32)


def _grown(array: np.ndarray, need: int) -> np.ndarray:
    if need <= len(array):
        return array
    return np.concatenate([array, np.zeros(max(need, 2 * len(array)) - len(array), array.dtype)])


@lru_cache(maxsize=2)
def encoder(path: str, spaces_matter: bool, room: int = 100_000_000) -> WordEncoder:
    """The process's encoder for a vocabulary file; tasks in one worker share it."""
    return WordEncoder(path, spaces_matter, room)


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default that of ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
