"""Token ids of whole texts from a tokenizer file."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import regex
from tokenizers import Tokenizer

#: Id that ends every document.
END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
#: Pieces of text whose ids a Python worker remembers.
MEMO_PIECES = 1_500_000

_IRREGULAR = re.compile(r"\s | \s").search
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: How byte-level tokenizers split a text into words; published with the vocabulary.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
#: The characters that stand for bytes in a byte-level vocabulary: printed ones for themselves, others from 256 on.
_BYTE_CHARACTERS = {byte: 256 + k for k, byte in enumerate(b for b in range(256) if b not in _PRINTED)}


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class _Words(dict):
    """Ids of single words, as unsigned 32-bit integers, worked out when first asked for."""

    def __init__(self, model) -> None:
        super().__init__()
        self.tokenize = model.tokenize

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isprintable():
            characters = word.replace(" ", chr(_BYTE_CHARACTERS[0x20]))
        else:
            characters = word.encode("utf-8", "replace").decode("latin-1").translate(_BYTE_CHARACTERS)
        found = self[word] = array("I", [token.id for token in self.tokenize(characters)]).tobytes()
        return found


class _Pieces(dict):
    """Ids of pieces of text that follow ``before``."""

    def __init__(self, words: _Words, before: str) -> None:
        super().__init__()
        self.words, self.before = words, before

    def __missing__(self, piece: str) -> bytes:
        found = self[piece] = b"".join(map(self.words.__getitem__, _WORDS.findall(self.before + piece)))
        return found


class TokenIds:
    """Encodes texts with the model of a byte-level tokenizer, remembering the ids of pieces seen before.

    The tokenizer never joins text across a single space between two other characters, so a text may be cut there and
    each distinct piece encoded once. Texts that hold one of the tokens added to the vocabulary, such as an end mark, are
    rare and left to the tokenizer itself, which gives these tokens their own ids.
    """

    def __init__(self, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        self.tokenizer, self.size = tokenizer, tokenizer.get_vocab_size()
        self.added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.words = _Words(tokenizer.model)
        self.first, self.later = _Pieces(self.words, ""), _Pieces(self.words, " ")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text and END_ID, as little-endian unsigned 32-bit integers."""
        end, encoded = array("I", [END_ID]).tobytes(), []
        for text in texts:
            if any(token in text for token in self.added):
                encoded.append(array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes() + end)
                continue
            first, *later = _SINGLE_SPACE.split(text) if _IRREGULAR(text) else text.split(" ")
            encoded.append(b"".join((self.first[first], *map(self.later.__getitem__, later), end)))
        if len(self.words) + len(self.first) + len(self.later) > MEMO_PIECES:
            for memo in (self.words, self.first, self.later):
                memo.clear()
        return encoded


@lru_cache(maxsize=1)
def token_ids(path: str) -> TokenIds:
    """One encoder per Python worker."""
    return TokenIds(path)
