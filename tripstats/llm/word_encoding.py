"""Encode texts chunk by chunk for tokenizers whose tokens never cross white space.

The tokenizer drops white space, so a text's ids are the ids of its white-space
separated chunks in order. Most chunks repeat, so each worker keeps the value of the
chunks it has seen and only unseen ones are split into words and encoded. Chunks with
letters beyond Latin Extended-A, and texts that hold a special token's string or a
separator that only Python counts as white space, go to the tokenizers library whole,
so the result is always the library's own.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import regex

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

# The tokenizer's own split pattern, applied after lower-casing.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# The same for ASCII alone, where Python's own engine is faster.
ASCII_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+", re.ASCII)
# str.split() breaks at these, the tokenizer's \s does not.
PYTHON_ONLY_SPACES = "\x1c\x1d\x1e\x1f"
# Up to here lower-casing and letter classes agree between the two regex engines,
# except for the dotted capital I, whose lower case is two characters.
LAST_PLAIN, DOTTED_I = "ſ", "İ"
# White space before a text that must stay whole; the tokenizer drops it, and no chunk has it.
WHOLE = "\u3000"
LONGEST_KEPT = 100


def load_tokenizer(path: str):
    """The tokenizer of a tokenizers .json file, without truncation or padding."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _letter_names() -> dict[int, str]:
    """Byte-level names of the plain letters: a printable byte stands for itself, the
    others are numbered from 256 in order."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in printable]
    names = {b: chr(b) if b in printable else chr(256 + rest.index(b)) for b in range(256)}
    return {c: "".join(names[b] for b in chr(c).encode()) for c in range(ord(LAST_PLAIN) + 1)}


LETTER_NAMES = _letter_names()


def is_plain(text: str) -> bool:
    """Both regex engines and both ways of lower-casing agree on this text."""
    return len(text) <= LONGEST_KEPT and (text.isascii() or max(text) <= LAST_PLAIN and DOTTED_I not in text)


def split_words(chunk: str) -> list[str]:
    """Lower-case words of a chunk, or the chunk itself if only the library can tell."""
    if not is_plain(chunk):
        return [chunk]
    word = chunk.lower()
    if not word.isascii():
        return WORD.findall(word)
    return [word] if word.isalpha() else ASCII_WORD.findall(word)


def merge_words(tokenizer, words: Sequence[str]) -> list[list[int]]:
    """Token ids of each word of :func:`split_words`.

    Plain words go straight to the library's merges, the others through its whole chain.
    Printable ASCII letters are their own byte-level names; control characters are not.
    """
    merge = tokenizer.model.tokenize

    def by_library(word: str) -> list[int]:
        if is_plain(word):
            return [t.id for t in merge(word.translate(LETTER_NAMES))]
        return tokenizer.encode(word, add_special_tokens=False).ids

    return [[t.id for t in merge(w)] if w.isascii() and w.isprintable() and len(w) <= LONGEST_KEPT else by_library(w)
            for w in words]


class ChunkEncoder:
    """Values of texts, each combined from the values of their chunks' words.

    ``encode_words`` gives a value for every word of a list, ``combine`` joins the
    values of several words into one. A word is a chunk too, with the same value, so both
    are kept together. ``limit`` bounds how many a worker keeps, in two generations: when
    the younger is full, it becomes the older, and what the older one had is forgotten
    unless it was met again meanwhile.
    """

    def __init__(self, special: Iterable[str], encode_words: Callable[[list[str]], list],
                 combine: Callable[[Sequence], object], limit: int = 250_000):
        self.special = (*special, *PYTHON_ONLY_SPACES)
        self.encode_words, self.combine, self.limit = encode_words, combine, limit
        self.chunks: dict[str, object] = {}
        self.older_chunks: dict[str, object] = {}

    def _is_whole(self, text: str) -> bool:
        """Only the library can tell where this text's chunks end."""
        return any(s in text for s in self.special)

    def _split(self, text: str | None) -> list[str]:
        if text and self._is_whole(text):
            return [WHOLE + text]
        return text.split() if text else []

    def _learn(self, unseen: Iterable[str]) -> None:
        known, older = self.chunks, self.older_chunks
        new, parts = [], {}
        for chunk in unseen:
            if chunk in older:
                known[chunk] = older[chunk]
            elif chunk.isascii() and chunk.isalpha() and chunk.islower():
                new.append(chunk)
            else:
                parts[chunk] = split_words(chunk)
        needed = set().union(*parts.values()).difference(known, new)
        known.update((w, older[w]) for w in needed if w in older)
        new.extend(needed.difference(known))
        known.update(zip(new, self.encode_words(new), strict=True))
        for chunk, words in parts.items():
            known[chunk] = known[words[0]] if len(words) == 1 else self.combine([known[w] for w in words])

    def encode(self, texts: Sequence[str | None], at_once: int = 500) -> Iterator[list]:
        """For every text (null: empty) the values of its chunks, in order."""
        for start in range(0, len(texts), at_once):
            split = [self._split(text) for text in texts[start:start + at_once]]
            known = self.chunks
            unseen = set().union(*split).difference(known)
            self._learn(unseen)
            for chunks in split:
                yield [*map(known.__getitem__, chunks)]
            for chunk in unseen:
                if len(chunk) > LONGEST_KEPT:
                    del known[chunk]
            if len(known) > self.limit // 2:
                self.older_chunks, self.chunks = known, {}
