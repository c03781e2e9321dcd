"""Token ids of a byte-level BPE vocabulary, encoded piece by piece with a cache."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken

#: How the vocabulary's pre-tokenizer splits text; tokens never cross these borders.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: A space before white space or the end; elsewhere each space begins a piece that is encoded by itself.
LOOSE_SPACE = re.compile(r" (?=\s|\Z)")
#: Pieces kept by the cache before it starts anew.
CACHED = 50_000


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in the vocabulary file: printable ones for themselves, then U+0100 onwards."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Pieces(dict):
    """Maps a piece of text to its ids as little-endian unsigned 32-bit numbers."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        # a full stop or comma after letters is a token run of its own
        if piece[-1:] in (".", ",") and piece[1:-1].isalpha() and (piece[0] == " " or piece[0].isalpha()):
            ids = self[piece[:-1]] + self[piece[-1]]
        else:
            ids = np.array(self.encode(piece), "<u4").tobytes()
        if len(self) >= CACHED:
            self.clear()
        self[piece] = ids
        return ids


class Encoder:
    """Encodes whole texts with the vocabulary of a ``tokenizers`` JSON file, without adding special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.whole = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.pieces = Pieces(self.whole.encode_ordinary)

    def split(self, text: str) -> list[str] | None:
        """Pieces whose ids, one after the other, are the text's; None if it must be encoded as a whole."""
        if LOOSE_SPACE.search(text) or self.special and self.special.search(text):
            return None
        first, *rest = text.split(" ")
        return [*([first] if first else []), *(" " + w for w in rest)]

    def ids(self, text: str) -> np.ndarray:
        return self.whole.encode_to_numpy(text, allowed_special="all")


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each vocabulary file and Python worker."""
    return Encoder(path)
