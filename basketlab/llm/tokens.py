"""Texts to token ids with a byte-level BPE file of the ``tokenizers`` library.

Such a tokenizer never joins a word with the space after it, so a text can be
cut before each single space between words without changing its ids.  Each
word is encoded once per worker and remembered.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache

# A single space with other characters on both sides.
_CUT = re.compile(r" (?=\S)(?<=\S )")
# A line end with other characters on both sides, which is a piece of its own.
_LINE_END = re.compile(r"(?<=\S)\n(?=\S)")
# White space besides the space itself; next to a space it belongs to one piece with it.
_RARE_SPACE = re.compile("[\x0b\x0c\x1c-\x1f\x85\xa0  -     　]")
_MIXED_SPACE = ("  ", " \n", "\n ", " \t", "\t ", " \r", "\r ")
# ASCII marks without the apostrophe, which may belong to the letters after it.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
# Words a worker remembers in each of two generations (about 250 bytes each), and
# the longest one worth remembering.
REMEMBERED = 600_000
LONGEST = 40


def _words(text: str) -> list[str]:
    """Cut a text at single spaces; each cut space belongs to the word after it."""
    if any(mixed in text for mixed in _MIXED_SPACE) or text[:1] == " " or text[-1:] == " " or _RARE_SPACE.search(text):
        return _CUT.split(text)
    return text.split(" ")


class TextEncoder:
    """Encodes texts to unsigned 32-bit ids in the machine's byte order, as ``add_special_tokens=False`` does."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        # Strings that the vocabulary holds besides its ordinary pieces; texts with them aren't cut.
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._model = self._tokenizer.model
        split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        # How the vocabulary writes a space and the letters of European alphabets.
        self._written = {c: split(chr(c))[0][0] for c in [32, *range(65, 0x250)] if c == 32 or chr(c).isalpha()}
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def _line(self, text: str) -> bytes:
        """The ids of a text without line ends between words, with or without a space before it."""
        word = text[1:] if text[:1] == " " else text
        if word.isalpha() and (word.isascii() or max(word) < "ɐ"):
            # One run of letters is one unit of the vocabulary, so the model needs no further splitting.
            return array("I", [t.id for t in self._model.tokenize(text.translate(self._written))]).tobytes()
        stem = text.rstrip(_MARKS)
        if len(stem) < len(text) and stem[-1:].isalpha():
            # A run of marks after a letter is a unit of its own.
            return self._line(stem) + self._first(text[len(stem) :])
        return self._whole(text)

    def _encode(self, text: str) -> bytes:
        """The ids of a text without a space between words."""
        first, *lines = _LINE_END.split(text)
        if not lines:
            return self._line(text)
        end = self._first("\n")
        rest = (self._first(line) if len(line) <= LONGEST else self._line(line) for line in lines)
        return self._line(first) + b"".join(end + ids for ids in rest)

    def _word(self, word: str) -> bytes:
        ids = self._older.get(word) or self._encode(" " + word)
        if len(word) <= LONGEST:
            if len(self._known) >= REMEMBERED:
                self._known, self._older = {}, self._known
            self._known[word] = ids
        return ids

    @lru_cache(maxsize=20_000)
    def _first(self, word: str) -> bytes:
        return self._encode(word)

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text, as bytes."""
        out = []
        for text in texts:
            if any(token in text for token in self._added):
                out.append(self._whole(text))
                continue
            first, *rest = _words(text)
            found = list(map(self._known.get, rest))
            if None in found:
                found = [self._word(word) if ids is None else ids for word, ids in zip(rest, found, strict=True)]
            out.append((self._first(first) if len(first) <= LONGEST else self._encode(first)) + b"".join(found))
        return out


@lru_cache(maxsize=2)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """The worker's encoder for a file, kept for its later tasks."""
    return TextEncoder(tokenizer_file)


def default_tokenizer() -> str:
    """The 50,257-id byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
