"""Token ids and token counts of whole texts from a tokenizer file, each distinct word or pre-token tokenized once.

``tokenizers`` builds alignments for every token it returns, which costs several times the tokenization itself. The
classes here are dictionaries that ask the library's own model only for words they don't hold yet.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import regex
from tokenizers import Tokenizer

# Words or pre-tokens that a worker keeps; beyond that it starts anew, which changes no result.
MAX_KEPT = 400_000


def tokenizer_path(path: str | None, name: str) -> str:
    """``path``, or the file ``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


# Byte-level tokenizers write each byte as one character: printable Latin-1 as itself, the others in order from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_CHARACTERS = {b: chr(0x100 + i) for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def byte_level(text: str) -> str:
    """A text as the characters that stand for its UTF-8 bytes."""
    return text.encode().decode("latin-1").translate(_BYTE_CHARACTERS)


def _special_strings(tokenizer: Tokenizer) -> list[str]:
    return [t.content for t in tokenizer.get_added_tokens_decoder().values()]


class WordIds(dict):
    """Ids of a word (UTF-8 bytes without ASCII white space) as little-endian unsigned 32-bit integers.

    For tokenizers that drop white space and never join text across it: the ids of a text are those of its words.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.special = _special_strings(self.tokenizer)
        self.pieces: dict[str, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= MAX_KEPT:
            self.clear()
        text = word.decode()
        if any(s in text for s in self.special):
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        elif text.isalpha() and max(text) < "\u0100":  # Latin-1 letters need no other normalisation
            ids = self._piece(byte_level(text.lower()))
        elif text[:-1].isalpha() and text[-1] in ".," and max(text) < "\u0100":
            ids = self._piece(byte_level(text[:-1].lower())) + self._piece(text[-1])
        else:
            text = self.tokenizer.normalizer.normalize_str(text)
            ids = b"".join(self._piece(p) for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))
        self[word] = ids
        return ids

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            if len(self.pieces) >= MAX_KEPT:
                self.pieces.clear()
            ids = self.pieces[piece] = np.array([t.id for t in self.tokenizer.model.tokenize(piece)], "<u4").tobytes()
        return ids

    def of(self, text: bytes) -> bytes:
        """Ids of a whole text."""
        return b"".join(map(self.__getitem__, text.split()))


# How byte-level tokenizers of this kind cut a text before they look for pieces.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class PieceCounts(dict):
    """Number of tokens of a pre-token, counted once while it is held."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.special = _special_strings(self.tokenizer)
        self.find = regex.compile(PRE_TOKEN).findall

    def __missing__(self, pre_token: str) -> int:
        if len(self) >= MAX_KEPT:
            self.clear()
        n = self[pre_token] = len(self.tokenizer.model.tokenize(byte_level(pre_token)))
        return n


@functools.lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The worker's ids for a tokenizer file."""
    return WordIds(path)


@functools.lru_cache(maxsize=2)
def piece_counts(path: str) -> PieceCounts:
    """The worker's counts for a tokenizer file."""
    return PieceCounts(path)
