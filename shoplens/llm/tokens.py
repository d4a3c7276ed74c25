"""Byte-level BPE token ids of whole texts, from a public tokenizer's rank file."""

from __future__ import annotations

import base64
import json
import os
import re
from array import array
from collections.abc import Callable

#: Split pattern that belongs to the rank files.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def rank_file(tokenizer_dir: str | None = None) -> str:
    """The rank file in a tokenizer folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoder(path: str) -> Callable[[str], array]:
    """A function from text to its token ids, for a rank file with the tokenizer's JSON file beside it.

    Tokens that the JSON file adds to the vocabulary keep their own ids where a
    text holds them. The look-ahead in the pattern only matters where white space repeats and
    makes splitting slow, so texts without such places use a pattern without it. Very long runs of
    white space would exhaust its stack; texts with one go through the tokenizer's own library, which is slower.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    whole = os.path.splitext(path)[0] + ".json"
    with open(whole, encoding="utf-8") as tokenizer:
        added = {token["content"]: token["id"] for token in json.load(tokenizer)["added_tokens"]}
    ranks = {token: rank for token, rank in ranks.items() if rank not in added.values()}
    full, plain = (tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens=added)
                   for name, pattern in (("full", PATTERN), ("plain", PATTERN.replace(r"|\s+(?!\S)", ""))))
    repeated, endless = re.compile(r"[\s\x85\x1c-\x1f]{2}").search, re.compile(r"\s{10000}").search

    def encode(text: str) -> array:
        if endless(text):
            return array("I", Tokenizer.from_file(whole).encode(text, add_special_tokens=False).ids)
        if any(token in text for token in added):
            return array("I", full.encode(text, allowed_special="all"))
        return array("I", (full if repeated(text) else plain).encode_ordinary(text))

    return encode
