"""Token ids of whole texts, computed inside Spark tasks with a word cache.

Byte-pair tokenizers cut a text where white space follows a visible character, so
the parts between such places can be encoded alone.  Words repeat, so most parts
come out of a cache.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np

#: Ids are stored as little-endian unsigned 32-bit integers, the order of all machines that Spark supports here.
ID_TYPE = np.dtype("<u4")

#: White space and the word after it.  Python alone counts the separators 1C to 1F as white space.
_WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
#: White space that a cut before a space or line end could part from the run it belongs to.
_RUN = re.compile(r"\s[ \n](?:\s|\Z)")
#: Characters that form a piece of their own after a letter or digit.
_PUNCTUATION = ".,;:!?&$#*%"
_LETTERS = [chr(code) for code in range(0x180) if chr(code).isalpha()]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Cache(dict):
    """Results by key, computed on first use; emptied when it holds ``limit`` keys.  Long keys are not kept."""

    def __init__(self, compute: Callable[[str], bytes | int], limit: int):
        super().__init__()
        self._compute, self._limit = compute, limit

    def __missing__(self, key: str) -> bytes | int:
        found = self._compute(key)
        if len(self) >= self._limit:
            self.clear()
        if len(key) <= 64:
            self[key] = found
        return found


class WordReader:
    """Cuts texts where a byte-pair tokenizer starts afresh, and reads each part once.

    What a part is read into is up to the subclass; parts add up with ``+``.  Strings of
    special tokens inside a text count as these tokens, as the tokenizers library does by
    default; with ``spell_specials`` they are ordinary text.
    """

    def __init__(self, path: str, spell_specials: bool = False, cached_words: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenize = self._tokenizer.model.tokenize
        added = {} if spell_specials else self._tokenizer.get_added_tokens_decoder()
        self._specials = {token.content: self._read_special(number) for number, token in added.items()}
        self._special = re.compile("(" + "|".join(map(re.escape, self._specials)) + ")") if added else None
        # How the tokenizer spells letters, and what stands for the space before a word.
        self._space = self._pieces(" a")[0].removesuffix("a")
        spelled = {letter: self._pieces(letter) for letter in _LETTERS}
        self._spelling = {ord(letter): pieces[0] for letter, pieces in spelled.items() if len(pieces) == 1}
        self._is_plain = re.compile("[" + "".join(map(chr, self._spelling)) + "]+").fullmatch
        self._exact = _Cache(self._read_exact, cached_words // 4)
        self._spaced = _Cache(self._read_spaced, cached_words)

    def _read_pieces(self, pieces: list[str]) -> bytes | int:
        """What pieces of a text, as the vocabulary spells them, are read into."""
        raise NotImplementedError

    def _read_special(self, number: int) -> bytes | int:
        raise NotImplementedError

    def read(self, text: str | None) -> Iterable[bytes | int]:
        """The parts of a text in order; a null or empty text has none."""
        if not text:
            return ()
        if self._special and any(special in text for special in self._specials):
            parts = self._special.split(text)
            return chain.from_iterable(
                (self._specials[part],) if part in self._specials else self._read_text(part) for part in parts if part
            )
        return self._read_text(text)

    def _read_text(self, text: str) -> Iterable[bytes | int]:
        if _RUN.search(text):
            return map(self._exact.__getitem__, _WORD.findall(text))
        first, *words = text.replace("\n", " \n").split(" ")
        parts = map(self._spaced.__getitem__, words)
        return chain((self._exact[first],), parts) if first else parts

    def _pieces(self, text: str) -> list[str]:
        """The pieces of a text that are encoded one by one, as the vocabulary spells them."""
        normalizer = self._tokenizer.normalizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _read_spaced(self, word: str) -> bytes | int:
        """A word with the space before it; a word that starts with a line end has none."""
        if self._is_plain(word):
            return self._read_pieces([self._space + word.translate(self._spelling)])
        if word[:1] == "\n":
            rest = word[1:]
            return self._exact["\n"] + self._exact[rest] if rest and rest == rest.strip() else self._exact[word]
        stem = word.rstrip(_PUNCTUATION)
        if stem != word and self._is_plain(stem[-1:]):
            return self._spaced[stem] + self._exact[word[len(stem) :]]
        return self._read_pieces(self._pieces(" " + word))

    def _read_exact(self, text: str) -> bytes | int:
        return self._read_pieces([text.translate(self._spelling)] if self._is_plain(text) else self._pieces(text))


class WordEncoder(WordReader):
    """Encodes texts with a tokenizers file."""

    def _read_pieces(self, pieces: list[str]) -> bytes:
        return array("I", [token.id for piece in pieces for token in self._tokenize(piece)]).tobytes()

    def _read_special(self, number: int) -> bytes:
        return array("I", [number]).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of a text; null counts as empty."""
        return b"".join(self.read(text))


@functools.lru_cache(maxsize=2)
def word_encoder(path: str, spell_specials: bool = False) -> WordEncoder:
    """One encoder per Python worker and file, kept between tasks."""
    return WordEncoder(path, spell_specials)
