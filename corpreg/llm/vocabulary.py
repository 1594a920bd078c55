"""Tokenizer vocabularies, read from files once in each Python worker."""

from __future__ import annotations

import base64
import os
import re
import struct
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

from corpreg.llm.staging import blank_cuts

# Split pattern of the byte-level vocabulary.
_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
            r"""|\s+(?!\S)|\s+""")
# Longer runs of blanks overflow the stack of the library that splits texts by that pattern.
_LONG_BLANKS = re.compile(
    "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}"
    "(?![^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000])")
END_OF_TEXT = "<|endoftext|>"
END_OF_TEXT_ID = 50256


def tokenizer_folder(folder: str | None) -> str:
    """``folder``, or the one that the environment variable ``TOKENIZER_DIR`` names."""
    return folder or os.environ["TOKENIZER_DIR"]


class ByteEncoder:
    """Byte-level BPE ids of whole texts, as the ``tokenizers`` library gives them."""

    def __init__(self, folder: str):
        self.folder = folder
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.library = tiktoken.Encoding("byte-level", pat_str=_PATTERN, mergeable_ranks=ranks,
                                         special_tokens={})

    @cached_property
    def slow_library(self) -> Tokenizer:
        return Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))

    def _ordinary(self, text: str) -> list[int]:
        """Ids of a text without end-of-text strings, its long runs of blanks on their own.

        A run leaves its last blank to the word behind it, as the split pattern does.
        """
        ids, start = [], 0
        for run in _LONG_BLANKS.finditer(text):
            ids += self.library.encode_ordinary(text[start:run.start()])
            ids += self.slow_library.encode(run[0], add_special_tokens=False).ids
            start = run.end()
        return ids + self.library.encode_ordinary(text[start:])

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``; the end-of-text string in it is one id."""
        first, *rest = text.split(END_OF_TEXT)
        ids = self._ordinary(first)
        for part in rest:
            ids.append(END_OF_TEXT_ID)
            ids += self._ordinary(part)
        return np.array(ids, np.uint32)


@lru_cache(maxsize=1)
def byte_encoder(folder: str) -> ByteEncoder:
    return ByteEncoder(folder)


# ASCII and the accented letters of Latin-1 are one code point each, however they are normalized.
# Anything else, and the marks that special tokens begin with, is foreign to this.
_FOREIGN = re.compile("[^\t-\r -~À-ÖØ-öø-ÿ]|<\\|")
# Split pattern of the word-level vocabulary for lower-cased text of these.
_PLAIN_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\t-\r a-z0-9ß-öø-ÿ]+")


class WordEncoder:
    """Ids of the word-level BPE, which never join what blanks separate.

    The model of the ``tokenizers`` library encodes each distinct piece of plain text once, and
    the whole library each distinct run of other characters between blanks. Both are then
    remembered, until they take ``REMEMBERED_BYTES``. Ids have 16 bits.
    """

    REMEMBERED_BYTES = 256 << 20

    def __init__(self, folder: str):
        self.library = Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
        if self.library.get_vocab_size() > 1 << 16:
            raise ValueError("the vocabulary has ids of more than 16 bits")
        self.model, self.spelling = self.library.model, pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False)
        self.runs, self.pieces = _Remembered(self._encode_run), _Remembered(self._encode_piece)

    def _encode_piece(self, piece: str) -> bytes:
        if not piece.isascii():
            (piece, _), = self.spelling.pre_tokenize_str(piece)
        return _packed([token.id for token in self.model.tokenize(piece)])

    def _encode_run(self, run: bytes) -> bytes:
        return _packed(self.library.encode(run.decode(), add_special_tokens=False).ids)

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text, two little-endian bytes each."""
        if self.runs.size + self.pieces.size > self.REMEMBERED_BYTES:
            self.runs.forget()
            self.pieces.forget()
        out = []
        for part in blank_cuts(text):
            plain = part.decode()
            if _FOREIGN.search(plain):
                out += map(self.runs.__getitem__, part.split())
            else:
                out += map(self.pieces.__getitem__, _PLAIN_PIECES.findall(plain.lower()))
        return b"".join(out)


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}H", *ids)


class _Remembered(dict):
    """Results of a function by its argument, and about how many bytes they take."""

    def __init__(self, function):
        super().__init__()
        self.function, self.size = function, 0

    def __missing__(self, key):
        value = self[key] = self.function(key)
        self.size += 170 + len(key) + len(value)
        return value

    def forget(self) -> None:
        self.clear()
        self.size = 0


@lru_cache(maxsize=1)
def word_encoder(folder: str) -> WordEncoder:
    return WordEncoder(folder)
