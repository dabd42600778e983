"""Byte-level BPE vocabularies: loading them, and looking their tokens up."""

from __future__ import annotations

import base64
import functools
import json
import re
import unicodedata

import regex
import tiktoken

#: The pattern that splits a text before byte pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Unicode white space as a character class. ``\\s`` takes in other control characters.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Below this code point lie the Latin scripts, for which Python's own, faster
#: patterns can list all letters.
_LATIN_END = 0x250


def _split_pattern(letters: str, numbers: str) -> str:
    return (rf"'(?:[stmd]|re|ve|ll)| ?[{letters}]+| ?[{numbers}]+| ?[^{_SPACE}{letters}{numbers}]+"
            rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def _latin(category: str) -> str:
    return "".join(chr(c) for c in range(_LATIN_END) if unicodedata.category(chr(c))[0] == category)


_FIND_ANY = regex.compile(_split_pattern(r"\p{L}", r"\p{N}")).findall
_FIND_LATIN = re.compile(_split_pattern(_latin("L"), _latin("N"))).findall
_NOT_LATIN = re.compile(f"[^\\x00-{chr(_LATIN_END - 1)}]").search


def split_words(text: str) -> list[str]:
    """All matches of the split pattern, which together are the text."""
    return _FIND_ANY(text) if _NOT_LATIN(text) else _FIND_LATIN(text)


def _printable_bytes() -> dict[str, int]:
    """Which byte every character of a JSON vocabulary stands for: printable Latin-1
    characters stand for themselves, the other bytes for characters from 256 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a ``.tiktoken`` file and their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@functools.lru_cache(maxsize=4)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer of a ``.tiktoken`` or a byte-level BPE ``.json`` file. Special
    tokens of a JSON file are recognised in texts, as that format asks."""
    if path.endswith(".tiktoken"):
        ranks, special = read_ranks(path), {}
    else:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        byte_of = _printable_bytes()
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
