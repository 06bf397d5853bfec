"""Token ids of texts by a tokenizer file, with words encoded once per worker.

A byte-level tokenizer never merges across the start of a white-space run, so
a text can be cut before each single space and around each single line break,
and the parts encoded apart.  Most parts repeat, so their ids are remembered.
Texts with other white space around a space are encoded whole.

New words of Latin letters go straight to the library's merge model: such a
word is one piece for the tokenizer, so nothing needs splitting first.
"""

from __future__ import annotations

import json
import os
import re
import string
import struct
from functools import lru_cache

from geomarts.llm.token_counts import byte_symbols

REMEMBERED_PARTS = 600_000
_SIGNS = "".join(set(string.punctuation) - {"<", ">"})
_PLAIN_PART = re.compile(f"([A-Za-zÀ-ÖØ-öø-ɏ]+)([{re.escape(_SIGNS)}]*)")  # a word of Latin letters and signs after it
_BYTE_SYMBOLS = byte_symbols()


_SHORT = [struct.Struct(f"<{n}I").pack for n in range(16)]


def _packed(ids: list[int]) -> bytes:
    return _SHORT[len(ids)](*ids) if len(ids) < 16 else struct.pack(f"<{len(ids)}I", *ids)


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TokenEncoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids; maps parts that follow a space to their ids."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.models import BPE

        super().__init__()
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        # Words come here once, so the model's own memory of words would only cost time.
        self.merge_model = BPE(model["vocab"], merges, cache_capacity=0)
        self.older: dict[str, bytes | None] = {}
        self.endings: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        """The ids that the library gives for the text, without special tokens added."""
        return _packed(self.library.encode(text, add_special_tokens=False).ids)

    def word(self, word: str, before: str = "") -> bytes:
        """The ids of a word of Latin letters, after a space or nothing."""
        if word.isascii():  # letters stand for themselves
            symbols = _BYTE_SYMBOLS[ord(before)] + word if before else word
        else:
            symbols = (before + word).encode().decode("latin-1").translate(_BYTE_SYMBOLS)
        return _packed([token.id for token in self.merge_model.tokenize(symbols)])

    def ending(self, signs: str) -> bytes:
        """The ids of the signs after a word."""
        if signs not in self.endings:
            if len(self.endings) >= REMEMBERED_PARTS:
                self.endings.clear()
            self.endings[signs] = self.whole(signs)
        return self.endings[signs]

    def line_start(self, part: str) -> bytes:
        """The ids of a line break and the word and signs after it."""
        plain = _PLAIN_PART.fullmatch(part)
        if not plain:
            return self.ending("\n") + self.whole(part)
        word, signs = plain.groups()
        return self.ending("\n") + self.word(word) + (self.ending(signs) if signs else b"")

    def __missing__(self, part: str) -> bytes | None:
        if len(self) >= REMEMBERED_PARTS:  # parts used since the last turnover are found again in the older half
            self.older = dict(self)
            self.clear()
        if part in self.older:
            ids = self.older[part]
        elif plain := _PLAIN_PART.fullmatch(part):
            word, signs = plain.groups()
            # Signs never merge with the letters before them.
            ids = self[word] + self.ending(signs) if signs else self.word(word, before=" ")
        elif not part or part[-1].isspace():
            ids = None  # the next space belongs to a longer run: the text can't be cut there
        else:
            lines = part.split("\n")
            if len(lines) > 1 and all(line and not line[0].isspace() and not line[-1].isspace() for line in lines):
                ids = self[lines[0]] + b"".join(map(self.line_start, lines[1:]))
            else:
                ids = self.whole(" " + part)
        self[part] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; a null text has none."""
        if not text:
            return b""
        first, *rest = text.split(" ")
        if first and first[-1].isspace():
            return self.whole(text)
        try:
            return (self.whole(first) if first else b"") + b"".join(map(self.__getitem__, rest))
        except TypeError:
            return self.whole(text)


@lru_cache(maxsize=1)
def encoder(path: str) -> TokenEncoder:
    """This worker's encoder for a tokenizer file."""
    return TokenEncoder(path)
