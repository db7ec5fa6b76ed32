"""Whole texts to token ids with a BPE vocabulary file, each distinct word encoded once.

A byte-level BPE never merges across the pieces its pattern cuts a text into, and most
pieces recur. The vocabulary's own model encodes a piece when a worker first meets it;
afterwards the ids come from a table. The ids are those of ``Tokenizer.encode`` without
added special tokens; special strings inside a text become their own id, as they do there.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from functools import lru_cache

import regex
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

# Distinct pieces a worker remembers (about 200 bytes each) before it starts afresh.
REMEMBERED_PIECES = 800_000

# The pattern built into byte-level pre-tokenizers.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def matching_runs(pattern: str) -> list[tuple[int, int]]:
    """Runs of code points (first, last) that a pattern of one character matches in the tokenizers library."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    found = Split(Regex(f"(?:{pattern})+"), "removed", invert=True).pre_tokenize_str(every)
    return [(ord(run[0]), ord(run[-1])) for run, _ in found]


@lru_cache(maxsize=1)
def newer_characters() -> str:
    """A pattern for the letters and numbers that only the regex module's newer tables know."""
    known = {kind: "".join(f"{chr(a)}-{chr(b)}" for a, b in matching_runs(kind)) for kind in (r"\p{L}", r"\p{N}")}
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    newer = [regex.findall(f"(?V1)[{kind}--[{runs}]]+", every) for kind, runs in known.items()]
    return "[" + "".join(f"{run[0]}-{run[-1]}" for found in newer for run in found) + "]" if any(newer) else r"(?!)"


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the others for U+0100 onwards.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class _Pieces(dict):
    """Piece of text to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, model) -> None:
        super().__init__()
        self._tokenize = model.tokenize
        self._letters = byte_letters()

    def __missing__(self, piece: str) -> bytes:
        letters = piece.encode("utf-8").decode("latin-1").translate(self._letters)
        ids = self[piece] = array("I", [token.id for token in self._tokenize(letters)]).tobytes()
        return ids


class TextEncoder:
    """Encodes texts with a byte-level BPE vocabulary file of the tokenizers library."""

    def __init__(self, path: str, newer: str) -> None:
        """``newer`` is the pattern of :func:`newer_characters`; the library encodes texts with those itself."""
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        self._newer = re.compile(newer)
        self._tokenizer = Tokenizer.from_file(path)
        self._pieces = _Pieces(self._tokenizer.model)
        self._cut = _pattern(described["pre_tokenizer"])
        # Where no piece holds white space, it doesn't matter how that is written.
        self._steps = _steps(described["normalizer"], keep_spaces=self._cut("a \t\n\u3000b") == ["a", "b"])
        self._special = {t["content"]: t["id"] for t in described["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in described["added_tokens"]):
            raise ValueError(f"{path}: added tokens that take white space or need whole words are not supported")
        self._special_cut = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")") if self._special else None

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if len(self._pieces) > REMEMBERED_PIECES:
            self._pieces.clear()
        if not _is_latin(text) and self._newer.search(text):
            return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if self._special_cut is None or not any(s in text for s in self._special):
            return self._ordinary(text)
        parts = self._special_cut.split(text)
        return b"".join(array("I", [self._special[p]]).tobytes() if i % 2 else self._ordinary(p) for i, p in enumerate(parts))

    def _ordinary(self, text: str) -> bytes:
        for step in self._steps:
            text = step(text)
        return b"".join(map(self._pieces.__getitem__, self._cut(text)))


def _is_latin(text: str) -> bool:
    """Whether a text has only Latin-1 characters, all long known; much faster than a search."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def _pattern(pre_tokenizer: dict):
    """The function that cuts a text into pieces, from the file's description."""
    steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    last = steps[-1]
    if last["type"] != "ByteLevel" or last["add_prefix_space"] or len(steps) != 2 - last["use_regex"]:
        raise ValueError(f"unsupported pre-tokenizer: {pre_tokenizer}")
    if last["use_regex"]:
        return regex.compile(BYTE_LEVEL_PATTERN).findall
    split = steps[0]
    if split["type"] != "Split" or split["behavior"] != "Removed" or not split["invert"]:
        raise ValueError(f"unsupported pre-tokenizer: {pre_tokenizer}")
    return regex.compile(split["pattern"]["Regex"]).findall


def _steps(normalizer: dict | None, keep_spaces: bool) -> list:
    """The functions that normalise a text, from the file's description.

    With ``keep_spaces``, a step that only turns white space into one blank is left out.
    """
    steps = []
    for step in (normalizer or {}).get("normalizers", [normalizer] if normalizer else []):
        if keep_spaces and step["type"] == "Replace" and (step["pattern"].get("Regex"), step["content"]) == (r"\s+", " "):
            continue
        if step["type"] in ("NFC", "NFKC", "NFD", "NFKD"):
            steps.append(lambda text, form=step["type"]: text if text.isascii() else unicodedata.normalize(form, text))
        elif step["type"] == "Lowercase":
            steps.append(_lower)
        elif step["type"] == "Replace" and "Regex" in step["pattern"]:
            steps.append(lambda text, find=regex.compile(step["pattern"]["Regex"]), put=step["content"]: find.sub(lambda _: put, text))
        else:
            raise ValueError(f"unsupported normalizer: {step}")
    return steps


def _lower(text: str) -> str:
    """Lower case letter by letter: a capital sigma does not depend on what follows it."""
    return text.replace("Σ", "σ").lower()


@lru_cache(maxsize=4)
def text_encoder(path: str, newer: str) -> TextEncoder:
    """The encoder for a vocabulary file, kept by the Python worker from task to task."""
    return TextEncoder(path, newer)
