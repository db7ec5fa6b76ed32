"""Training sequences of related documents, by lexical retrieval.

Full windows of a long document become sequences of their own where the document is
encoded. What remains is packed in shards: each holds a BM25 inverted index of its
remainders, and an unused remainder (the seed) fills its window with its nearest unused
neighbours. The last one is cut to fit and its rest stays in the index, so only the last
window of a shard can have padding.

Terms are token ids, so the document frequencies, counted over all remainders, are as many
as the vocabulary has ids. Remainders are dealt to shards in the order of a MinHash of
their terms: similar ones lie close together, and a large group of copies is cut between
shards instead of landing in one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import map_rows, raw_text, staged
from quarry.llm.tokens import newer_characters, text_encoder

WINDOW = 2048
SHARD_TOKENS = 2_000_000
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
# Terms that more than one text in so many holds have their weights in full rows, which add up faster than lists.
COMMON = 8

_MIX = np.uint32(2654435761)
PIECES = "id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary, likeness long"
PACKED = "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def _cut_windows(vocabulary: str, end_id: int, window: int):
    """A row for each full window of a document, and one with its ids for the remainder."""
    end, newer = end_id.to_bytes(4, "little"), newer_characters()

    def per_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = text_encoder(vocabulary, newer)
        out = []
        for doc_id, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
            ids = encoder.encode(text.decode("utf-8", "replace")) + end
            total = len(ids) // 4
            full = total - total % window
            for start in range(0, full, window):
                piece = ids[4 * start : 4 * (start + window)]
                out.append((doc_id, start, window, zlib.crc32(piece), total, None, None))
            if full < total:
                rest = np.frombuffer(ids, "<u4", offset=4 * full)
                likeness = int((rest.astype(np.uint32) * _MIX ^ (rest >> 7)).min())
                out.append((doc_id, full, total - full, None, total, rest.tobytes(), likeness))
        kinds = [pa.binary() if "binary" in c else pa.int64() for c in PIECES.split(", ")]
        names = [c.split()[0] for c in PIECES.split(", ")]
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

    return per_slice


def _terms_per_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
    found = [np.unique(np.frombuffer(ids, "<u4")) for ids in batch["ids"].to_pylist()]
    terms, n = np.unique(np.concatenate(found), return_counts=True)
    return pa.record_batch({"term": pa.array(terms.astype(np.int64)), "n": pa.array(n.astype(np.int64))})


def document_frequencies(remainders: DataFrame) -> tuple[np.ndarray, int]:
    """(remainders holding each token id, all remainders); no longer than the vocabulary."""
    counts = map_rows(remainders.select("ids"), _terms_per_slice, "term long, n long")
    rows = counts.groupBy("term").agg(F.sum("n").alias("n")).collect()
    held = np.zeros(max((r.term for r in rows), default=0) + 1)
    for row in rows:
        held[row.term] = row.n
    return held, remainders.count()


class LexicalIndex:
    """BM25 inverted index of some token sequences: per term, who holds it and the weight there."""

    def __init__(self, texts: list[np.ndarray], rarity: np.ndarray) -> None:
        sizes = np.array([len(t) for t in texts])
        owner = np.repeat(np.arange(len(texts)), sizes)
        keys, times = np.unique(np.concatenate(texts).astype(np.int64) * len(texts) + owner, return_counts=True)
        terms, self.holders = np.divmod(keys, len(texts))
        norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * sizes / sizes.mean())
        self.weights = rarity[terms] * times * (SATURATION + 1) / (times + norm[self.holders])
        self.starts = np.searchsorted(terms, np.arange(len(rarity) + 1))
        by_holder = np.argsort(self.holders, kind="stable")
        self._own = np.split(by_holder, np.cumsum(np.bincount(self.holders, minlength=len(texts)))[:-1])
        self._terms, self.size = terms, len(texts)
        common = np.flatnonzero(np.diff(self.starts) * COMMON > len(texts))
        self._row_of = np.full(len(rarity), -1)
        self._row_of[common] = np.arange(len(common))
        self._rows = np.zeros((len(common), len(texts)), dtype=np.float32)
        rows = self._row_of[terms]
        self._rows[rows[rows >= 0], self.holders[rows >= 0]] = self.weights[rows >= 0]

    def scores(self, seed: int) -> np.ndarray:
        """BM25 score of every sequence for all terms of the seed."""
        terms = self._terms[self._own[seed]]
        rows = self._row_of[terms]
        found = self._rows[rows[rows >= 0]].sum(axis=0, dtype=np.float32).astype(np.float64)
        spans = [slice(a, b) for a, b in zip(self.starts[terms[rows < 0]].tolist(), self.starts[terms[rows < 0] + 1].tolist())]
        if spans:
            holders = np.concatenate([self.holders[s] for s in spans])
            found += np.bincount(holders, np.concatenate([self.weights[s] for s in spans]), self.size)
        return found


def fill_windows(texts: list[np.ndarray], rarity: np.ndarray, window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(text, start in it, length, sequence, offset) of pieces that hold each id of ``texts`` once."""
    index = LexicalIndex(texts, rarity)
    start = np.zeros(len(texts), dtype=np.int64)
    left = np.array([len(t) for t in texts])
    sequence = 0
    for seed in range(len(texts)):
        while left[seed]:
            length = min(window, int(left[seed]))
            yield seed, int(start[seed]), length, sequence, 0
            start[seed], left[seed], filled = start[seed] + length, left[seed] - length, length
            if filled < window:
                scores = np.where(left > 0, index.scores(seed), -1.0)
                near = _nearest_first(scores)
                for other in near:
                    if scores[other] < 0 or filled == window:
                        break
                    length = min(window - filled, int(left[other]))
                    yield other, int(start[other]), length, sequence, filled
                    start[other], left[other], filled = start[other] + length, left[other] - length, filled + length
            sequence += 1


def _nearest_first(scores: np.ndarray, at_once: int = 32) -> Iterator[int]:
    """Row numbers by falling score, sorted a few at a time as most windows need only those."""
    if len(scores) > at_once:
        top = np.argpartition(-scores, at_once)[:at_once]
        yield from top[np.lexsort((top, -scores[top]))].tolist()
        scores = scores.copy()
        scores[top] = -2.0
    yield from np.argsort(-scores, kind="stable").tolist()


def _pack_shard(rarity: np.ndarray, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        rows = pa.Table.from_batches(parts).sort_by([(c, "ascending") for c in ("likeness", "id", "start", "ids_crc32")])
        texts = [np.frombuffer(ids, "<u4") for ids in rows["ids"].to_pylist()]
        doc = rows["id"].to_pylist()  # may hold nulls
        base, total = (rows[c].to_numpy() for c in ("start", "doc_tokens"))
        first = TaskContext.get().partitionId() << 32
        out = [
            (doc[i], base[i] + start, length, zlib.crc32(texts[i][start : start + length].tobytes()), total[i], 2 * (first + sequence) + 1, offset)
            for i, start, length, sequence, offset in fill_windows(texts, rarity, window)
        ]
        names = [c.split()[0] for c in PACKED.split(", ")]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*out)], names=names)

    return run


def pack_sequences(
    docs: DataFrame, vocabulary: str, end_id: int, window: int = WINDOW, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Pack every id of every text into sequences of at most ``window`` ids.

    Returns the pieces: (id, start, length, ids_crc32, doc_tokens, sequence_id, offset), where
    ``start`` counts the document's ids before the piece and ``offset`` the sequence's.
    ``end_id`` follows each document, so a null or empty text is one id long. Rows with the
    same id are packed one by one; an empty table gives no sequences. Other columns are
    ignored. Of equally close neighbours the first in the shard's order comes next.
    """
    pieces = staged(map_rows(raw_text(docs, id_column, text_column), _cut_windows(vocabulary, end_id, window), PIECES), "pieces")
    remainders = pieces.where("ids IS NOT NULL")
    held, count = document_frequencies(remainders)
    rarity = np.log(1 + (count - held + 0.5) / (held + 0.5))
    tokens = remainders.agg(F.sum("length")).first()[0] or 0
    shards = max(1, -(-tokens // SHARD_TOKENS))
    packed = remainders.repartitionByRange(shards, "likeness", "id").mapInArrow(_pack_shard(rarity, window), PACKED)
    full = pieces.where("ids IS NULL").select(
        "id", "start", "length", "ids_crc32", "doc_tokens",
        (2 * F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
    )
    return full.unionByName(packed)
