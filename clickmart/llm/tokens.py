"""Whole texts to token ids, through a cache of the parts that texts share.

Byte-level and word-end BPE tokenizers never merge across a single space, so
a text can be cut there, and the tokenizers library needs to see each distinct
part only once per worker.  The ids are those of the whole text.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

#: Parts kept by a worker, at most; when they are reached, it starts afresh.  Longer ones are never kept.
CACHED_PARTS = 200_000
LONGEST_CACHED_PART = 80

_ADJACENT_SPACES = re.compile(r"\s\s")
_SAFE_CUT = re.compile(r"(?<=\S)(?= \S)")
_PROBE = "One, two; 3 four's\nfive. Six"
_WORDS_PROBE = " an An Über ñandú ÇA été"
#: How byte-level tokenizers write bytes: those without a visible character of their own as U+0100 and on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


class _Parts(dict):
    """The ids of parts as bytes; those not known yet are encoded when asked for."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.tokenize = tokenizer.model.tokenize
        added = "".join(t.content for t in tokenizer.get_added_tokens_decoder().values())
        #: Marks that can be cut off from a letter before them: no part of an added token.
        self.marks = "".join(set('.,;:!?&%$#*"') - set(added))
        before = tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0]
        self.space = before[: before.index("a")]
        self.lower = self.library("A") == self.library("a")
        self.direct = True  # single words may go straight to the model, if that gives the same ids

    def __missing__(self, part: str) -> bytes:
        stem = part.rstrip(self.marks)
        if len(stem) != len(part) and self._ends_in_letter(stem):
            ids = self[stem] + self[part[len(stem) :]]
        else:
            ids = self._encoded(part)
        if len(part) <= LONGEST_CACHED_PART:
            self[part] = ids
        return ids

    def _ends_in_letter(self, stem: str) -> bool:
        """Whether a stem does so once it is normalized, too: some letters become one with a mark behind it."""
        last = stem[-1:]
        if last >= "\u0100" and self.tokenizer.normalizer:
            last = self.tokenizer.normalizer.normalize_str(last)[-1:]
        return last.isalpha()

    def _encoded(self, part: str) -> bytes:
        word = part[1:] if part[:1] == " " else part
        if not (self.direct and word.isalpha() and (word.isascii() or max(word) < "\u0100")):
            return self.library(part)
        # Neither normalizing nor splitting changes such a word but for case.
        word = word.lower() if self.lower else word
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_BYTE_CHARS)
        return array("I", [token.id for token in self.tokenize(self.space + word if part[0] == " " else word)]).tobytes()

    def library(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()


class TextEncoder:
    """Encodes texts with a tokenizer file of the tokenizers library.

    Special tokens inside a text become their ids, as the library does by
    default; none are added, and nothing is truncated or padded.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._parts = _Parts(tokenizer)
        self._parts.direct = self.encode(_WORDS_PROBE) == self._parts.library(_WORDS_PROBE)
        self.forget()
        spaced = any(" " in t.content for t in tokenizer.get_added_tokens_decoder().values())
        if spaced or self.encode(_PROBE) != self._parts.library(_PROBE):
            raise ValueError(f"{path} merges tokens across spaces, so texts can't be cut there")

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if len(self._parts) > CACHED_PARTS:
            self.forget()
        return b"".join(map(self._parts.__getitem__, self.cut(text)))

    def length(self, parts: list[str], known: dict[str, int]) -> int:
        """The number of ids of a text, given as its parts; ``known`` has those of some parts."""
        if len(self._parts) > CACHED_PARTS:
            self.forget()
        return sum([known[part] if part in known else len(self._parts[part]) // 4 for part in parts])

    def forget(self) -> None:
        """Free the memory of all parts."""
        self._parts.clear()

    @staticmethod
    def cut(text: str) -> list[str]:
        """Parts that can be encoded on their own: words begin with their space, and line breaks stand alone."""
        if "\0" in text or _ADJACENT_SPACES.search(text) or text[:1].isspace() or text[-1:].isspace():
            return _SAFE_CUT.split(text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for all tasks that a worker runs."""
    return TextEncoder(path)
