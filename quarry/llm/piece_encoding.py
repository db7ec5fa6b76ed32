"""SentencePiece encoding with a unigram model, and decoding back to text.

A text is written with a marker for each space. Among all ways to cut it into pieces of the
vocabulary, Viterbi search finds the one with the highest sum of log scores. The pieces
are found in a double-array trie: node n has a child for byte b at base[n] + b if that
slot's check is n. Characters without a piece fall back to the pieces of their bytes.

No piece crosses from a character to a following marker, so the search runs word by word,
for many distinct words side by side, and each worker remembers the words it has met.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from quarry.llm.staging import map_rows, raw_text

MARKER = "▁"
# What an unknown character costs below the lowest score of the vocabulary.
UNKNOWN_PENALTY = 10.0
REMEMBERED_WORDS = 500_000


@dataclass
class Vocabulary:
    """Pieces by id, their log scores, and the ids of the 256 byte pieces (empty without them)."""

    pieces: list[bytes]
    scores: np.ndarray
    searchable: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int


def read_vocabulary(path: str, ranked: bool = False) -> Vocabulary:
    """Read a model file. ``ranked`` says that its scores are minus the ranks of merges, as in
    byte-pair models: log scores then follow from Zipf's law, -log(rank + 1)."""
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    scores = np.array([model.get_score(i) for i in ids], dtype=np.float32)
    if ranked:
        scores = -np.log1p(np.maximum(-scores, 0)).astype(np.float32)
    plain = np.array([not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)) for i in ids])
    pieces = [model.id_to_piece(i).encode() if plain[i] else b"" for i in ids]
    byte_ids = np.array([i for i in ids if model.is_byte(i)], dtype=np.int64)
    for byte, i in enumerate(byte_ids):
        pieces[i] = bytes([byte])
    return Vocabulary(pieces, scores, plain, byte_ids, model.unk_id())


class DoubleArrayTrie:
    """Byte strings to ids in two arrays of integers."""

    def __init__(self, words: dict[bytes, int]) -> None:
        nodes: list[dict[int, int]] = [{}]
        ids = [-1]
        for word, i in words.items():
            node = 0
            for byte in word:
                following = nodes[node].setdefault(byte, len(nodes))
                if following == len(nodes):
                    nodes.append({})
                    ids.append(-1)
                node = following
            ids[node] = i
        self.depth = max(map(len, words), default=0)
        # A node's children lie at most 256 slots apart, so this is more than enough room.
        taken = bytearray(258 * len(nodes) + 512)
        taken[0] = 1
        at = np.zeros(len(nodes), dtype=np.int32)
        bases, parents = np.zeros(len(nodes), dtype=np.int32), np.full(len(nodes), -1, dtype=np.int32)
        free, waiting = 1, [(0, 0)]
        while waiting:
            node, slot = waiting.pop()
            at[node] = slot
            keys = list(nodes[node])
            if not keys:
                continue
            while taken[free]:
                free += 1
            base = first = max(1, free - min(keys))
            while any(taken[base + k] for k in keys):
                base += 1
            if base - first > 100:  # leave crowded slots behind instead of searching them again
                free = base + min(keys)
            bases[node] = base
            for k in keys:
                taken[base + k] = 1
                parents[nodes[node][k]] = slot
                waiting.append((nodes[node][k], base + k))
        size = max(int(at.max()), int(bases.max())) + 257
        self.base = np.zeros(size, dtype=np.int32)
        self.check, self.value = np.full(size, -1, dtype=np.int32), np.full(size, -1, dtype=np.int32)
        self.base[at], self.check[at], self.value[at] = bases, parents, ids


class PieceEncoder:
    """Encodes and decodes texts with the pieces of a vocabulary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        words = {p: i for i, p in enumerate(vocabulary.pieces) if vocabulary.searchable[i]}
        self._trie = DoubleArrayTrie(words)
        self._unknown_score = np.float32(vocabulary.scores[vocabulary.searchable].min() - UNKNOWN_PENALTY)
        texts = [p.decode() for p in words]
        if any(regex.search(f"[^{MARKER}]{MARKER}", t) for t in texts):
            self._cut = lambda text: [text] if text else []
        elif any("\n" in t for t in texts):
            self._cut = regex.compile(f"{MARKER}*[^{MARKER}]+|{MARKER}+").findall
        else:
            self._cut = regex.compile(f"{MARKER}*[^{MARKER}\n]+|{MARKER}+|\n").findall
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; nothing for an empty text."""
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        cut = [self._cut(MARKER + t.replace(" ", MARKER)) if t else [] for t in texts]
        new = list({w for words in cut for w in words} - self._known.keys())
        if new:
            self._known.update(zip(new, self._best_cuts([w.encode() for w in new])))
        return [b"".join(map(self._known.__getitem__, words)) for words in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids: markers become spaces again, and the first of them goes."""
        raw = b"".join(map(self.vocabulary.pieces.__getitem__, ids.tolist()))
        text = raw.decode("utf-8", "replace").replace(MARKER, " ")
        return text.removeprefix(" ")

    def _edges(self, data: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, length, id) of every piece found in the words, and of unknown characters (id -1)."""
        trie = self._trie
        letter = np.flatnonzero((data & 0xC0) != 0x80)
        size = np.select([data[letter] < 0x80, data[letter] < 0xE0, data[letter] < 0xF0], [1, 2, 3], 4)
        at, slot = letter, np.zeros(len(letter), dtype=np.int64)
        known = np.zeros(len(data), dtype=bool)
        char_size = np.zeros(len(data), dtype=np.int64)
        char_size[letter] = size
        found = []
        for length in range(1, trie.depth + 1):
            on = room[at] >= length
            at, slot = at[on], slot[on]
            following = trie.base[slot] + data[at + length - 1]
            on = trie.check[following] == slot
            at, slot = at[on], following[on]
            if not len(at):
                break
            hit = trie.value[slot] >= 0
            found.append((at[hit], np.full(hit.sum(), length), trie.value[slot[hit]]))
            known[at[hit & (char_size[at] == length)]] = True
        rest = letter[~known[letter]]
        found.append((rest, char_size[rest], np.full(len(rest), -1)))
        return tuple(np.concatenate(x) for x in zip(*found))

    def _best_cuts(self, words: list[bytes]) -> list[bytes]:
        """Viterbi search in all words at once, one start position after the other."""
        sizes = np.array([len(w) for w in words])
        # Each word gets a place more than it has bytes, for what ends at its last byte.
        first = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
        data = np.frombuffer(b"\x80".join(words) + b"\x80", np.uint8).astype(np.int64)
        offset = np.arange(len(data)) - np.repeat(first, sizes + 1)
        room = np.repeat(sizes, sizes + 1) - offset
        start, length, piece = self._edges(data, room)
        order = np.lexsort((piece < 0, offset[start]))
        start, length, piece = start[order], length[order], piece[order]
        gain = np.where(piece >= 0, self.vocabulary.scores[piece], self._unknown_score).astype(np.float32)
        best = np.full(len(data), -np.inf, dtype=np.float32)
        best[first] = 0
        came_by = np.full(len(data), -1, dtype=np.int64)
        turns = np.searchsorted(offset[start], np.arange(sizes.max() + 1))
        for a, b in zip(turns[:-1].tolist(), turns[1:].tolist()):
            to = start[a:b] + length[a:b]
            score = best[start[a:b]] + gain[a:b]
            better = score > best[to]
            best[to[better]] = score[better]
            came_by[to[better]] = np.arange(a, b)[better]
        at, used = first + sizes, []
        while len(at):
            edge = came_by[at]
            used.append(edge)
            at = start[edge]
            at = at[offset[at] > 0]
        edges = np.concatenate(used)
        edges = edges[np.argsort(start[edges])]
        return self._written(start[edges], length[edges], piece[edges], data, first)

    def _written(self, start: np.ndarray, length: np.ndarray, piece: np.ndarray, data: np.ndarray, first: np.ndarray) -> list[bytes]:
        """The chosen pieces of each word, unknown characters as the pieces of their bytes."""
        byte_ids = self.vocabulary.byte_ids
        if len(byte_ids):
            times = np.where(piece < 0, length, 1)
            within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            start, piece = np.repeat(start, times) + within, np.repeat(piece, times)
            ids = np.where(piece < 0, byte_ids[data[start] % len(byte_ids)], piece)
        else:
            ids = np.where(piece < 0, self.vocabulary.unknown_id, piece)
        raw = ids.astype("<u4").tobytes()
        bounds = (4 * np.searchsorted(start, first)).tolist()
        return [raw[a:b] for a, b in zip(bounds, [*bounds[1:], len(raw)])]


@lru_cache(maxsize=4)
def piece_encoder(path: str, ranked: bool) -> PieceEncoder:
    """The encoder for a model file, kept by the Python worker from task to task."""
    return PieceEncoder(read_vocabulary(path, ranked))


def encode_pieces(docs: DataFrame, model: str, ranked: bool = False, id_column: str = "doc_id", text_column: str = "text", with_ids: bool = True) -> DataFrame:
    """(id, n_pieces, n_byte_pieces, ids_crc32, restored, ids) of every row, over its whole text.

    ``restored`` tells whether decoding the ids gives the text back. ``ids`` are little-endian
    unsigned 32-bit integers (null unless ``with_ids``). A null or empty text has none. Repeated
    rows and repeated or null ids get a row each, other columns are ignored, and an empty table gives an empty one.
    """

    def per_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = piece_encoder(model, ranked)
        byte_piece = np.isin(np.arange(len(encoder.vocabulary.pieces)), encoder.vocabulary.byte_ids)
        texts = [t.decode("utf-8", "replace") for t in batch["text"].to_pylist()]
        found = encoder.encode(texts)
        ids = [np.frombuffer(f, "<u4") for f in found]
        columns = {
            "id": batch["id"],
            "n_pieces": pa.array([len(i) for i in ids], pa.int64()),
            "n_byte_pieces": pa.array([int(byte_piece[i].sum()) for i in ids], pa.int64()),
            "ids_crc32": pa.array([zlib.crc32(f) for f in found], pa.int64()),
            "restored": pa.array([encoder.decode(i) == t for i, t in zip(ids, texts)], pa.bool_()),
            "ids": pa.array(found if with_ids else [None] * len(found), pa.binary()),
        }
        return pa.record_batch(columns)

    schema = "id long, n_pieces long, n_byte_pieces long, ids_crc32 long, restored boolean, ids binary"
    return map_rows(raw_text(docs, id_column, text_column), per_slice, schema)
