"""Token ids of whole texts, as a byte-level BPE tokenizer file defines them.

The tokenizers library reads the file and defines the result.  Its own merging
runs at about a fifth of the speed of tiktoken's, so texts are encoded by
tiktoken with the file's vocabulary; the ids are the same.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The split rule of byte-level vocabularies, the most frequent cases first.
SPLIT_RULE = (r""" ?\p{L}++| ?\p{N}++|'(?:[sdmt]|ll|ve|re)| ?[^\s\p{L}\p{N}]++"""
              r"""|\s++$|\s+(?!\S)|\s""")


def tokenizer_path(path: str | None = None) -> str:
    """The given vocabulary file, or the byte-level one in ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_definition(path: str) -> dict:
    """The tokenizer file's content, checked for what this package relies on."""
    with open(path, encoding="utf-8") as file:
        definition = json.load(file)
    split, model = definition.get("pre_tokenizer") or {}, definition["model"]
    plain = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
             and not split.get("add_prefix_space") and not definition.get("normalizer")
             and model.get("type") == "BPE" and not model.get("dropout")
             and not any(t["lstrip"] or t["rstrip"] or t["single_word"]
                         for t in definition["added_tokens"]))
    if not plain:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return definition


@functools.cache
def byte_letters() -> dict[str, int]:
    """The byte each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def token_bytes(definition: dict) -> dict[int, bytes]:
    """The bytes of every ordinary token by id."""
    letters = byte_letters()
    added = {t["content"] for t in definition["added_tokens"]}
    return {i: bytes(letters[c] for c in token)
            for token, i in definition["model"]["vocab"].items() if token not in added}


class Encoder:
    """Encodes texts with the library's default handling of special strings."""

    def __init__(self, path: str):
        definition = read_definition(path)
        vocabulary = definition["model"]["vocab"]
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))]
                  for m in definition["model"]["merges"]]
        if any(a >= b for a, b in zip(merged, merged[1:])):
            raise ValueError(f"the ids in {path} do not follow the order of its merges")
        self.specials = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.bytes = token_bytes(definition)
        self.coding = tiktoken.Encoding(
            "byte-level", pat_str=SPLIT_RULE, special_tokens=self.specials,
            mergeable_ranks={token: i for i, token in self.bytes.items()})
        self.bytes |= {i: text.encode() for text, i in self.specials.items()}

    def encode(self, text: str) -> np.ndarray:
        return self.coding.encode_to_numpy(text, allowed_special="all")

    def decode(self, ids) -> str:
        """The text of ids, special tokens included, as the library decodes them."""
        return self.coding.decode(ids, errors="replace")


@functools.cache
def encoder(path: str) -> Encoder:
    """The encoder of a file, built once in each Python process."""
    return Encoder(path)


@functools.cache
def library_tokenizer(path: str) -> Tokenizer:
    """The tokenizers library's own tokenizer, without truncation and padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
