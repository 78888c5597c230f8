"""Token ids as the tokenizers library gives them, at the speed of ranked merges.

Two common kinds of byte-pair vocabulary have a shorter way than the
library's own, with equal results:

* ``led``: byte-level BPE whose ids follow the order of its merges.  Such a
  vocabulary is a table of ranks, which tiktoken encodes directly.
* ``dropped``: BPE with word ends that ignores white space.  Its words are
  encoded once each and remembered, since words repeat far more than texts.

Any other tokenizer file goes through the library as it is.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable
from itertools import chain

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Words remembered per Python worker, about 0.2 KB each; beyond it the memory starts anew.
REMEMBERED = 1 << 20

#: How byte-level BPE splits texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Stands for the end of a word in the rank table; words that hold it go through the library.
_WORD_END = "\x00"
#: A Latin word with trailing signs: lower-casing and Unicode composition leave both as they are.
_WORD_AND_SIGNS = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def _byte_of_letter() -> dict[str, int]:
    """The byte each letter of a byte-level vocabulary stands for: printable
    Latin-1 characters stand for themselves, the others follow from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = sorted(set(range(256)).difference(printable))
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(rest)}


def _kind(spec: dict) -> str:
    split, normal, model = spec.get("pre_tokenizer") or {}, spec.get("normalizer"), spec["model"]
    if model["type"] != "BPE" or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
        return "whole"
    if split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"] and not normal:
        merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "", 1) for m in model["merges"]]
        return "led" if all(model["vocab"][m] == 256 + k for k, m in enumerate(merged)) else "whole"
    steps = [x["type"] for x in split.get("pretokenizers", [])]
    normals = [x["type"] for x in (normal or {}).get("normalizers", [])]
    if model.get("end_of_word_suffix") and steps == ["Split", "ByteLevel"] and normals == ["NFC", "Replace", "Lowercase"]:
        return "dropped"
    return "whole"


class Encoder:
    """Encodes with ``add_special_tokens=False``, without truncation or padding.

    Ids come as little-endian unsigned 32-bit bytes.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.kind = _kind(spec)
        self.words: dict[str, bytes] = {"": b""}
        self.pieces: dict[str, bytes] = {}
        letters, end = _byte_of_letter(), spec["model"].get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of: dict[int, bytes] = {i: t.encode() for t, i in self.special.items()}
        ranks: dict[bytes, int] = {}
        if self.kind != "whole":
            for token, i in spec["model"]["vocab"].items():
                if token not in self.special:
                    closed = bool(end) and token.endswith(end)
                    plain = bytes(map(letters.__getitem__, token.removesuffix(end) if closed else token))
                    self.bytes_of[i] = plain
                    ranks.setdefault(plain + _WORD_END.encode() * closed, i)
            special = self.special if self.kind == "led" else {}
            pattern = SPLIT if self.kind == "led" else r"(?s).+"
            self.ranked = tiktoken.Encoding(path, pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)

    def by_library(self, texts: Iterable[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch(list(texts), add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        if self.kind == "led":
            return [self.ranked.encode_to_numpy(t, allowed_special="all").astype("<u4", copy=False).tobytes() for t in texts]
        if self.kind == "whole":
            return self.by_library(texts)
        # str.split also cuts at U+001C-U+001F, which are no white space to the tokenizer.
        cut = [t.split(" ") if any(c in t for c in "\x1c\x1d\x1e\x1f") else t.split() for t in texts]
        self._learn(set(chain.from_iterable(cut)))
        return [b"".join(map(self.pieces.__getitem__, pieces)) for pieces in cut]

    def _learn(self, pieces: set[str]) -> None:
        if len(self.pieces) + len(self.words) > REMEMBERED:
            self.words, self.pieces = {"": b""}, {}
        other = []
        for piece in pieces.difference(self.pieces):
            if not (m := _WORD_AND_SIGNS.fullmatch(piece.lower())):
                other.append(piece)
                continue
            for part in m.groups():
                if part not in self.words:
                    self.words[part] = self.ranked.encode_to_numpy(part + _WORD_END).astype("<u4", copy=False).tobytes()
            self.pieces[piece] = self.words[m[1]] + self.words[m[2]]
        self.pieces.update(zip(other, self.by_library(other), strict=True))


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This worker's encoder for a tokenizer file, read once."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]
