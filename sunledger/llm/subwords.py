"""Public tokenizer files: byte-level BPE in JSON, and the bytes behind their tokens."""

from __future__ import annotations

import json
from array import array
from functools import lru_cache

import tiktoken

# How a byte-level tokenizer splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """Gives the ids of a byte-level BPE file, as the tokenizers library does without adding tokens."""

    def __init__(self, specification: str):
        file = json.loads(specification)
        # The file writes bytes as printable characters: printable ones as themselves, the others from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [value for value in range(256) if value not in printable]
        bytes_of = {chr(value): value for value in printable} | {chr(256 + i): value for i, value in enumerate(others)}
        self.specials = {token["content"]: token["id"] for token in file["added_tokens"]}
        vocabulary = {token: i for token, i in file["model"]["vocab"].items() if token not in self.specials}
        self.ids = {bytes(map(bytes_of.__getitem__, token)): i for token, i in vocabulary.items()}
        self.raw = [b""] * (1 + max(self.ids.values(), default=0))
        for token, i in self.ids.items():
            self.raw[i] = token
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=self.ids, special_tokens=self.specials)

    def encode(self, text: str) -> array:
        """Ids of a text.  Special tokens written in the text become their ids."""
        if any(map(text.__contains__, self.specials)):
            return array("I", self.encoding.encode(text, allowed_special="all"))
        return array("I", self.encoding.encode_ordinary(text))

    def encode_plain(self, text: str) -> array:
        """Ids of a text in which special tokens are plain text."""
        return array("I", self.encoding.encode_ordinary(text))


@lru_cache(maxsize=2)
def byte_tokenizer(specification: str) -> ByteTokenizer:
    """The tokenizer of a file's content, built once in each Python worker."""
    return ByteTokenizer(specification)
