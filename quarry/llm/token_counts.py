"""Token counts from finite-state transducers, without building the tokens.

Two deterministic transducers read a text. The first reads classes of characters and marks
where the pieces start that the tokenizer never merges across. It has eight states, so the
effect of a stretch of text is a map from entry state to exit state: all stretches are
mapped side by side, and a prefix scan composes the maps into the state each one starts in.

The second reads the bytes of a piece; each transition carries by how many tokens the
piece's encoding grows. Its states are compiled from the vocabulary as texts call for
them. They rest on two properties of byte-pair encoding: cutting an encoding after any
token leaves the encodings of both parts, and a sequence of tokens is the encoding of its
text exactly if each neighbouring pair is. So a state holds, for each earlier cut that a
token could still reach back to, the place in the trie of tokens, the token before the cut
and how many tokens fewer there were.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from quarry.llm.staging import map_rows, raw_text
from quarry.llm.tokens import byte_letters, matching_runs

STRETCH = 64
REMEMBERED_PIECES = 400_000
REMEMBERED_STATES = 250_000

# Classes of characters for the first transducer. An apostrophe that starts a contraction has
# a class by the contraction's length; white space has one by what follows it.
LETTER, NUMBER, OTHER, SHORT, LONG, LAST_BLANK, LAST_SPACE, MORE_SPACE, END = range(9)
# States: what the piece so far is. FRESH starts a new piece whatever comes.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_BLANK, ONE_LEFT, TWO_LEFT, IN_SPACE = range(8)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")


def _boundary_machine() -> tuple[np.ndarray, np.ndarray]:
    """(next state, whether a piece starts) by class and state."""
    after = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, SHORT: ONE_LEFT, LONG: TWO_LEFT,
             LAST_BLANK: AFTER_BLANK, LAST_SPACE: FRESH, MORE_SPACE: IN_SPACE, END: FRESH}
    follow = np.repeat(np.array([after[c] for c in range(9)], dtype=np.uint8)[:, None], 8, axis=1)
    starts = np.ones((9, 8), dtype=bool)
    goes_on = [(c, s, after[c]) for c in (LETTER, NUMBER, OTHER) for s in (after[c], AFTER_BLANK)]
    goes_on += [(c, s, IN_OTHERS) for c in (SHORT, LONG) for s in (IN_OTHERS, AFTER_BLANK)]
    goes_on += [(MORE_SPACE, IN_SPACE, IN_SPACE), (LETTER, TWO_LEFT, ONE_LEFT), (LETTER, ONE_LEFT, FRESH)]
    for kind, state, then in goes_on:
        follow[kind, state], starts[kind, state] = then, False
    return follow, starts


FOLLOW, STARTS = _boundary_machine()


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or MORE_SPACE for every code point."""
    table = np.full(0x110000, OTHER, dtype=np.uint8)
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", MORE_SPACE)):
        for first, last in matching_runs(pattern):
            table[first : last + 1] = kind
    return table


def classes_of(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The transducer's input for joined texts, each followed by an END at ``ends``."""
    kinds = character_classes()[codes]
    kinds[ends] = END
    space = np.flatnonzero(kinds == MORE_SPACE)
    last = space[(kinds[space + 1] != MORE_SPACE) & (kinds[space + 1] != END)]
    kinds[last] = np.where(codes[last] == 0x20, LAST_BLANK, LAST_SPACE)
    marks = np.flatnonzero(codes == ord("'"))
    for text in CONTRACTIONS:
        hit = marks[marks + len(text) <= len(codes)]
        for i, letter in enumerate(text[1:], 1):
            hit = hit[codes[hit + i] == ord(letter)]
        kinds[hit] = SHORT if len(text) == 2 else LONG
    return kinds


def piece_starts(kinds: np.ndarray) -> np.ndarray:
    """Positions where pieces start, by composing the state maps of stretches."""
    count = -(-len(kinds) // STRETCH)
    steps = np.full(count * STRETCH, END, dtype=np.uint8)
    steps[: len(kinds)] = kinds
    steps = np.ascontiguousarray(steps.reshape(count, STRETCH).T)
    maps = np.repeat(np.arange(8, dtype=np.uint8)[None, :], count, axis=0)
    for kind in steps:
        maps = FOLLOW[kind[:, None], maps]
    reach = 1
    while reach < count:
        composed = np.take_along_axis(maps[reach:], maps[:-reach], axis=1)
        maps = np.concatenate([maps[:reach], composed])
        reach *= 2
    state = np.concatenate([[np.uint8(FRESH)], maps[:-1, FRESH]])
    starts = np.empty(steps.shape, dtype=bool)
    for i, kind in enumerate(steps):
        starts[i] = STARTS[kind, state]
        state = FOLLOW[kind, state]
    return np.flatnonzero(starts.T.ravel()[: len(kinds)])


class PieceCounter(dict):
    """Piece of text to its number of tokens, by the second transducer."""

    def __init__(self, path: str) -> None:
        super().__init__()
        self._tokenize = Tokenizer.from_file(path).model.tokenize
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        letters = byte_letters()
        byte_of = {letter: byte for byte, letter in letters.items()}
        self._text = {i: word for word, i in vocabulary.items() if all(c in byte_of for c in word)}
        self._children: list[dict[int, int]] = [{}]
        self._token: list[int | None] = [None]
        for i, word in self._text.items():
            node = 0
            for letter in word:
                node = self._children[node].setdefault(byte_of[letter], len(self._children))
                if node == len(self._children):
                    self._children.append({})
                    self._token.append(None)
            self._token[node] = i
        self._fits: dict[tuple[int | None, int], bool] = {}
        self._forget()

    def _forget(self) -> None:
        first = ((0, None, 0),)
        self._known = {first: 0}
        self._states = [first]
        self._steps: list[dict[int, tuple[int, int]]] = [{}]

    def _fit(self, before: int | None, token: int) -> bool:
        """Whether the two tokens in a row are the encoding of their text."""
        pair = (before, token)
        if pair not in self._fits:
            text = self._text[token] if before is None else self._text[before] + self._text[token]
            found = [t.id for t in self._tokenize(text)]
            self._fits[pair] = found == ([token] if before is None else [before, token])
        return self._fits[pair]

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """The transition of a state for a byte: (next state, tokens added)."""
        live, last, added = [], None, 0
        for node, before, behind in self._states[state]:
            child = self._children[node].get(byte)
            if child is None:
                continue
            token = self._token[child]
            if last is None and token is not None and self._fit(before, token):
                last, added = token, 1 - behind
            if self._children[child]:
                live.append((child, before, behind))
        key = (*((node, before, behind + added) for node, before, behind in live), (0, last, 0))
        if key not in self._known:
            self._known[key] = len(self._states)
            self._states.append(key)
            self._steps.append({})
        self._steps[state][byte] = step = self._known[key], added
        return step

    def __missing__(self, piece: str) -> int:
        if len(self._states) > REMEMBERED_STATES:
            self._forget()
        state, tokens = 0, 0
        for byte in piece.encode("utf-8"):
            state, added = self._steps[state].get(byte) or self._compile(state, byte)
            tokens += added
        self[piece] = tokens
        return tokens


class TokenCounter:
    """Counts the tokens of texts for a byte-level BPE vocabulary file with the usual pattern."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        cut = described["pre_tokenizer"]
        if described["normalizer"] or cut["type"] != "ByteLevel" or not cut["use_regex"] or cut["add_prefix_space"]:
            raise ValueError(f"{path}: only plain byte-level vocabularies can be compiled")
        special = [t["content"] for t in described["added_tokens"]]
        self._special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self._pieces = PieceCounter(path)

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; a special string inside a text is one token."""
        parts, owner, tokens = [], [], np.zeros(len(texts), dtype=np.int64)
        for i, text in enumerate(texts):
            own = self._special.split(text) if self._special else [text]
            tokens[i] = len(own) - 1
            parts += own
            owner += [i] * len(own)
        joined = "\0".join(parts) + "\0"
        codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        ends = np.cumsum([len(p) + 1 for p in parts]) - 1
        starts = piece_starts(classes_of(codes, ends))
        if len(self._pieces) > REMEMBERED_PIECES:
            self._pieces.clear()
        bounds = starts.tolist()
        is_end = np.zeros(len(codes), dtype=bool)
        is_end[ends] = True
        pieces = [joined[a:b] for a, b in zip(bounds, [*bounds[1:], len(joined)])]
        counts = np.fromiter(map(self._pieces.__getitem__, pieces), np.int64, len(pieces))
        counts[is_end[starts]] = 0
        of_text = np.array(owner)[np.searchsorted(ends, starts)]
        return tokens + np.bincount(of_text, counts, len(texts)).astype(np.int64)


@lru_cache(maxsize=4)
def token_counter(path: str) -> TokenCounter:
    """The compiled transducers of a vocabulary file, kept by the Python worker from task to task."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) of every row, over its whole text, however long.

    A null text counts as an empty one. Repeated rows and repeated or null ids get a row each, other
    columns are ignored, and an empty table gives an empty one.
    """

    def per_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"].to_pylist()
        tokens = token_counter(vocabulary).count([t.decode("utf-8", "replace") for t in texts])
        sizes = pa.array([len(t) for t in texts], pa.int64())
        names = ["id", "n_bytes", "n_tokens", "over_limit"]
        return pa.record_batch([batch["id"], sizes, pa.array(tokens), pa.array(tokens > limit)], names=names)

    return map_rows(raw_text(docs, id_column, text_column), per_slice, "id long, n_bytes long, n_tokens long, over_limit boolean")
