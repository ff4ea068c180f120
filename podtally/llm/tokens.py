"""Token ids of a byte-level BPE vocabulary file, the same on every machine."""

from __future__ import annotations

import hashlib
import json
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How byte-level vocabularies of this family split a text before merging bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def vocabulary_path(name: str) -> str:
    """``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def file_digest(path: str) -> str:
    """Hex digest of a vocabulary file: its version, whatever its name."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=4)
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    before = spec["pre_tokenizer"] or {}
    if spec["model"]["type"] != "BPE" or spec["normalizer"] or before.get("type") != "ByteLevel" or before.get("add_prefix_space"):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


_tokenizer = lru_cache(maxsize=4)(Tokenizer.from_file)


def token_ids(text: str, path: str) -> np.ndarray:
    """The ids of ``text`` as unsigned 32-bit numbers.

    No begin or end tokens are added; the string of a special token inside
    the text becomes that token, as the vocabulary's own library does it."""
    try:
        return _encoding(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # a run of about a million spaces is too long for its splitter; the slower library takes any
        return np.array(_tokenizer(path).encode(text, add_special_tokens=False).ids, np.uint32)
