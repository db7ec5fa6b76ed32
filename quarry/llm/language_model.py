"""Quality by language-model perplexity: a word model of trusted text scores every document.

The model is an interpolated modified Kneser-Ney model over word trigrams. It grows with the
trusted text: all trigrams are kept, in shards by the hash of their words, and no task holds
more than a shard.

Documents are scored in slices, and slices in a few rounds, so that the disk never holds the questions of all. A slice asks every shard once for each of its distinct
n-grams, so a common n-gram costs a slice no more than a rare one, and the answers meet the
slice's texts again. A document is rejected when its perplexity lies above what nearly all
trusted documents of its language reach that the model has not seen.
"""

from __future__ import annotations

import unicodedata
import uuid
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quarry.llm.staging import raw_text, shuffles_removed
from quarry.workspace import fresh_folder

# Trusted documents in ten that set the thresholds instead of training the model.
HELD_OUT = 1
LANGUAGE_SHARES = 256
QUANTILE = 0.99
SLICE_BYTES = 4_000_000
CACHED_BYTES = 50_000
COUNTED_AT_ONCE = 1_000_000
# Bytes of trusted text that a shard of the model stands for.
LEAST_SHARDS, SHARD_BYTES = 64, 8_000_000
# Parts in which the model is counted, rounds in which texts are scored, and the least text for another one.
PARTS, ROUNDS, PART_BYTES = 10, 7, 8_000_000

_SPACE, _SINGLE, _LETTER = 0, 1, 2
# Scripts written without spaces: each character counts as a word.
_UNSPACED = ((0x0E00, 0x109F), (0x1780, 0x17FF), (0x2E80, 0xA4CF), (0xF900, 0xFAFF))
_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
)
_BEFORE_TEXT = np.int64(0)


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Whether each character below U+20000 is space, a word of its own, or part of a word."""
    table = np.full(0x20001, _SINGLE, dtype=np.uint8)
    for code in range(0x20000):
        kind = unicodedata.category(chr(code))
        if kind[0] in "LMN":
            table[code] = _LETTER
        elif kind[0] in "ZC":
            table[code] = _SPACE
    for first, last in _UNSPACED:
        part = table[first : last + 1]
        part[part == _LETTER] = _SINGLE
    return table


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd number, and those of its inverse."""
    return tuple(np.multiply.accumulate(np.full(size, p)) for p in (_P3, np.uint64(pow(int(_P3), -1, 2**64))))


def _rotated(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


def _extended(key: np.ndarray | np.uint64, word: np.ndarray) -> np.ndarray:
    """The key of an n-gram with one more word behind it."""
    key = key + _P5 + np.uint64(8) ^ _rotated(word.view(np.uint64) * _P2, 31) * _P1
    key = _rotated(key, 27) * _P1 + _P4
    key = (key ^ key >> np.uint64(33)) * _P2
    key = (key ^ key >> np.uint64(29)) * _P3
    return key ^ key >> np.uint64(32)


def gram_keys(*words: np.ndarray) -> np.ndarray:
    """The value of Spark's ``xxhash64`` of columns of longs."""
    return reduce(_extended, words, np.uint64(42)).view(np.int64)


def _few_at_once(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in short lists, whose arrays fit the processor's cache."""
    start, size = 0, 0
    for end, text in enumerate(texts, 1):
        size += len(text)
        if size >= CACHED_BYTES or end == len(texts):
            yield texts[start:end]
            start, size = end, 0


def trigrams_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of each word of all texts in turn and of the two before it, and each text's number of words."""
    decoded = [t.decode("utf-8", "replace") for t in texts]
    ends = np.cumsum([0, *map(len, decoded)])
    joined = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    kinds = _kinds()[np.minimum(joined, 0x20000).astype(np.intp)]
    letter = kinds == _LETTER
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    text_starts = ends[:-1][np.diff(ends) > 0]
    first[text_starts] = letter[text_starts]
    starts = np.flatnonzero(first | (kinds == _SINGLE))
    n_words = np.diff(np.searchsorted(starts, ends))
    if not len(starts):
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, n_words
    # Each letter times a power of its place in all texts; its word's first place is divided out of the sum.
    powers, inverse = _powers(max(len(joined), 2 * CACHED_BYTES))
    letters = (joined.astype(np.uint64) + _P5) * _P2
    letters *= powers[: len(joined)]
    letters *= kinds != _SPACE
    sums = np.append(np.uint64(0), np.cumsum(letters))[np.append(starts, len(letters))]
    c = gram_keys((np.diff(sums) * inverse[starts] * _P3).view(np.int64))
    b, a = np.empty_like(c), np.empty_like(c)
    b[1:], a[2:] = c[:-1], c[:-2]
    opening = (np.cumsum(n_words) - n_words)[n_words > 0]
    b[opening] = a[opening] = _BEFORE_TEXT
    second = (opening + 1)[n_words[n_words > 0] > 1]
    a[second] = _BEFORE_TEXT
    return a, b, c, n_words


def _in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
    """The texts of a column ``text``, in lists of about ``SLICE_BYTES``."""
    waiting, size = [], 0
    for batch in batches:
        for text in batch["text"].to_pylist():
            waiting.append(text)
            size += len(text)
            if size >= SLICE_BYTES:
                yield waiting
                waiting, size = [], 0
    if waiting:
        yield waiting


def _in_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the keys, and whether each key in that order differs from the one before.

    Places take the keys' lowest bits while sorting, which is several times faster than ``argsort``. Keys
    that differ in those bits alone may stand in any order, so that one of them may count as new twice.
    """
    low = np.int64((1 << len(keys).bit_length()) - 1)
    order = np.sort(keys & ~low | np.arange(len(keys))) & low
    ordered = keys[order]
    first = np.ones(len(keys), dtype=bool)
    first[1:] = ordered[1:] != ordered[:-1]
    return order, first


_WORDS = pa.schema([("bytes", pa.int64()), ("size", pa.int64()), ("words", pa.binary()), ("places", pa.binary())])


def _number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each slice of texts: its distinct words, frequent ones first, and the place there of each word in turn.

    Two empty words stand before each text.
    """
    for texts in _in_slices(batches):
        found = []
        for few in _few_at_once(texts):
            _, _, c, n_words = trigrams_of(few)
            found.append(np.insert(c, np.repeat((np.cumsum(n_words) - n_words)[n_words > 0], 2), _BEFORE_TEXT))
        words = np.concatenate(found)
        order, first = _in_order(words)
        starts = np.flatnonzero(first)
        by_count = np.argsort(-np.diff(np.append(starts, len(words))))
        rank, places = np.empty_like(by_count), np.empty_like(words)
        rank[by_count] = np.arange(len(by_count))
        places[order] = rank[np.cumsum(first) - 1]
        row = {
            "bytes": sum(map(len, texts)), "size": len(words),
            "words": words[order[starts[by_count]]].tobytes(), "places": _packed_counts(places[None]),
        }
        yield from pa.Table.from_pylist([row], _WORDS).to_batches()


_TRIGRAMS = pa.schema([("shard", pa.int32()), ("size", pa.int64()), ("words", pa.binary()), ("counts", pa.binary())])


def _trigrams_around(part: int, parts: int, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Of each row of numbered words, the trigrams whose middle word belongs to a part of all words."""
    for numbered in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        words = np.frombuffer(numbered["words"], np.int64)
        places = _unpacked_counts(numbered["places"], 1, numbered["size"])[0]
        own = words.view(np.uint64) % np.uint64(parts) == part
        at = np.flatnonzero(own[places[1:-1]] & (words != _BEFORE_TEXT)[places[2:]])
        yield np.stack([words[places[at + i]] for i in range(3)])


def _many_at_once(found: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Arrays of trigrams joined to about ``COUNTED_AT_ONCE`` each, so that few repeat between them."""
    waiting, size = [], 0
    for trigrams in found:
        waiting.append(trigrams)
        size += trigrams.shape[1]
        if size >= COUNTED_AT_ONCE:
            yield np.concatenate(waiting, axis=1)
            waiting, size = [], 0
    if size:
        yield np.concatenate(waiting, axis=1)


def _count_trigrams(part: int, parts: int, shards: int):
    """Counts of the trigrams whose middle word belongs to one of several parts of all words.

    A middle word's trigrams go to several shards by the word before it, as one word may be in very many.
    """
    bits = shards.bit_length() - 1
    low = (1 << bits // 2) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for a, b, c in _many_at_once(_trigrams_around(part, parts, batches)):
            order, first = _in_order(gram_keys(a, b, c))
            at = order[first]
            a, b, c, n = a[at], b[at], c[at], np.diff(np.append(np.flatnonzero(first), len(order)))
            shard = _shard_of(b, shards) & ~low | _shard_of(a, shards) & low
            order, _ = _in_order(shard << 63 - bits | (b.view(np.uint64) >> np.uint64(bits + 1)).view(np.int64))
            words, n, ends = np.stack([b, a, c])[:, order], n[order], np.searchsorted(shard[order], np.arange(shards + 1))
            rows = [
                {"shard": s, "size": j - i, "words": pa.compress(words[:, i:j].tobytes(), "zstd", asbytes=True), "counts": _packed_counts(n[None, i:j])}
                for s, (i, j) in enumerate(pairwise(ends.tolist())) if i < j
            ]
            yield from pa.Table.from_pylist(rows, _TRIGRAMS).to_batches()

    return run


def _packed(values: np.ndarray) -> bytes:
    """Numbers, compressed with their first bytes together, then their second, and so on."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T), "zstd", asbytes=True)


def _unpacked(packed: bytes, n: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    raw = np.frombuffer(pa.decompress(packed, n * size, "zstd"), np.uint8)
    return np.ascontiguousarray(raw.reshape(size, n).T).view(kind).ravel()


_WIDTHS = {1: np.uint8, 2: np.uint16, 4: np.uint32, 8: np.int64}


def _packed_counts(counts: np.ndarray) -> bytes:
    """Rows of counts in as many bytes each as the largest of all needs; the first byte tells how many."""
    largest = int(counts.max(initial=0))
    width = next(w for w, kind in _WIDTHS.items() if largest <= np.iinfo(kind).max)
    return bytes([width]) + _packed(counts.astype(_WIDTHS[width]).ravel())


def _unpacked_counts(packed: bytes, kinds: int, n: int) -> np.ndarray:
    return _unpacked(packed[1:], kinds * n, _WIDTHS[packed[0]]).reshape(kinds, n)


def _packed_keys(keys: np.ndarray) -> bytes:
    """Ordered keys by their distances, which have fewer bytes."""
    return _packed(np.diff(keys, prepend=np.int64(0)))


def _unpacked_keys(packed: bytes, n: int) -> np.ndarray:
    return np.cumsum(_unpacked(packed, n, np.int64))


_SUMS = ("size", "grams", "sum", "n1", "n2", "n3", "n4")
_GRAMS = pa.schema([("shard", pa.int32()), ("words", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()), *((n, pa.int64()) for n in _SUMS)])


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    if (keys[1:] > keys[:-1]).all():
        return keys, counts
    order = np.argsort(keys)
    keys, counts = keys[order], counts[:, order]
    first = np.diff(keys, prepend=keys[:1] - 1) != 0
    if first.all():
        return keys, counts
    return keys[first], np.add.reduceat(counts, np.flatnonzero(first), axis=1, dtype=np.int64)


def _described(shard: int, words: int, keys: np.ndarray, counts: np.ndarray) -> dict:
    own = counts[0]
    return {
        "shard": shard, "words": words, "size": len(keys), "keys": _packed_keys(keys), "counts": _packed_counts(counts),
        "grams": int((own > 0).sum()), "sum": int(own.sum()), **{f"n{k}": int((own == k).sum()) for k in (1, 2, 3, 4)},
    }


_PAIRS = -2


def _runs(shards: int, words: int, keys: np.ndarray, counts: np.ndarray, content: np.ndarray | None = None) -> list[dict]:
    """Ordered keys (or ``content``, what they are made of) and their counts, a row for each shard."""
    ends = _shard_bounds(keys, shards).tolist()
    return [
        {
            "shard": s, "words": words, "size": j - i, "counts": _packed_counts(counts[:, i:j]),
            "keys": _packed_keys(keys[i:j]) if content is None else pa.compress(content[:, i:j].tobytes(), "zstd", asbytes=True),
        }
        for s, (i, j) in enumerate(pairwise(ends)) if i < j
    ]


def _continued(n: np.ndarray) -> np.ndarray:
    """What an n-gram's continuation with count ``n`` adds to the five counts of the n-gram."""
    return np.stack([np.zeros_like(n), n, n == 1, n == 2, n > 2]).astype(np.int64)


def _own(n: np.ndarray) -> np.ndarray:
    return np.stack([n, *[np.zeros_like(n)] * 4])


def _join_trigrams(shards: int):
    """From the trigrams of many slices: their counts, those of the pairs they continue, and the pairs that end them."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        b, a, c = np.concatenate(
            [np.frombuffer(pa.decompress(r["words"], 24 * r["size"], "zstd"), np.int64).reshape(3, -1) for r in rows], axis=1
        )
        n = np.concatenate([_unpacked_counts(r["counts"], 1, r["size"])[0] for r in rows])
        keys = gram_keys(a, b, c)
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        n, at = np.add.reduceat(n[order], first, dtype=np.int64), order[first]
        a, b, c = a[at], b[at], c[at]
        made = _runs(shards, 3, keys[first], n[None])
        made += _runs(shards, 2, *_merged(gram_keys(a, b), _continued(n)))
        pairs = gram_keys(b, c)
        order = np.argsort(pairs)
        pairs = pairs[order]
        first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
        times = np.diff(np.append(first, len(pairs)))
        made += _runs(shards, _PAIRS, pairs[first], times[None], np.stack([b, c])[:, order[first]])
        return pa.Table.from_pylist(made, _GRAMS)

    return run


def _pack(shards: int):
    """The counts of a shard's n-grams.

    Of each n-gram: its own count, and of the n-grams that continue it the sum of their counts
    and how many have a count of one, of two, and of more. The own count of fewer than three words is
    the number of different words before them. Single words are counted for their own shards.
    """

    def run(rows: pa.Table) -> pa.Table:
        shard, made = rows["shard"][0].as_py(), []
        three = _grams_of(rows, 3)
        if len(three[0]):
            made.append(_described(shard, 3, *three))
        pairs = rows.filter(pc.equal(rows["words"], _PAIRS)).to_pylist()
        keys, counts = _grams_of(rows, 2)
        if pairs:
            b, c = np.concatenate(
                [np.frombuffer(pa.decompress(r["keys"], 16 * r["size"], "zstd"), np.int64).reshape(2, -1) for r in pairs], axis=1
            )
            ends = gram_keys(b, c)
            order = np.argsort(ends)
            ends = ends[order]
            first = np.flatnonzero(np.append(True, ends[1:] != ends[:-1]))
            n = np.concatenate([_unpacked_counts(r["counts"], 1, r["size"])[0] for r in pairs])[order]
            n = np.add.reduceat(n, first, dtype=np.int64)
            b, c = b[order[first]], c[order[first]]
            keys, counts = _merged(np.append(keys, ends[first]), np.append(counts, _own(n), axis=1))
            made += _runs(shards, 1, *_merged(np.append(b, c), np.append(_continued(n), _own(np.ones_like(n)), axis=1)))
        if len(keys):
            made.append(_described(shard, 2, keys, counts))
        return pa.Table.from_pylist(made, _GRAMS)

    return run


def _grams_of(model: pa.Table, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of a shard's n-grams of so many words, from all parts."""
    kinds = 1 if words == 3 else 5  # nothing continues a trigram
    keys, counts = [np.zeros(0, np.int64)], [np.zeros((kinds, 0), np.uint8)]
    for row in model.filter(pc.equal(model["words"], words)).to_pylist():
        keys.append(_unpacked_keys(row["keys"], row["size"]))
        counts.append(_unpacked_counts(row["counts"], kinds, row["size"]))
    return _merged(np.concatenate(keys), np.concatenate(counts, axis=1))


def _join_parts(*words: int):
    """A shard's rows, with one row for all n-grams of each of these numbers of words."""

    def run(model: pa.Table) -> pa.Table:
        joined = [_described(model["shard"][0].as_py(), n, *_grams_of(model, n)) for n in words]
        others = model.filter(pc.invert(pc.is_in(model["words"], pa.array(words, pa.int32()))))
        return pa.concat_tables([others.select(_GRAMS.names).cast(_GRAMS), pa.Table.from_pylist(joined, _GRAMS)])

    return run


def _discounts(by_count: Row) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts for counts of one, two, and three or more."""
    once, twice = by_count.n1 or 0, by_count.n2 or 0
    share = once / (once + 2 * twice) if once and twice else 0.5
    discounts = []
    for k in (1, 2, 3):
        same, next_one = by_count[f"n{k}"] or 0, by_count[f"n{k + 1}"] or 0
        guess = k - (k + 1) * share * next_one / same if same and next_one else 0.5 * k
        discounts.append(min(max(guess, 0.05), k - 0.05))
    return tuple(discounts)


class Model(NamedTuple):
    """Counts of all n-grams in a table bucketed by shard, and what turns them into probabilities."""

    table: str
    shards: int
    discounts: tuple[tuple[float, float, float], ...]  # for one, two and three words
    total: float
    unseen: float  # probability of a word that trusted text does not hold


def _text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.length("text"))).first()[0] or 0


def _save_words(texts: DataFrame, ids: DataFrame | None) -> str:
    """A table of the texts' numbered words, made in parts so that only a part of all texts is shuffled at a time."""
    table, parts = f"quarry_words_{uuid.uuid4().hex[:12]}", 1 if ids is None else min(PARTS, 1 + _text_bytes(texts) // PART_BYTES)
    for part in range(parts):
        some = texts
        if ids is not None:
            # A merge join at every size: disk use then follows the input instead of jumping when the ids outgrow a broadcast.
            some = texts.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).join(ids.hint("merge"), "id")
        with shuffles_removed(texts.sparkSession):
            numbered = some.select("text").mapInArrow(_number_words, from_arrow_schema(_WORDS))
            numbered.write.mode("append").format("parquet").saveAsTable(table)
    return table


def fit_model(trusted: DataFrame, ids: DataFrame | None = None) -> Model | None:
    """The model of all texts in column ``text`` (UTF-8 bytes); None if they hold no word.

    With ``ids``, only texts whose ``id`` is among them count. Words are read from the texts once. Trigrams
    are then counted in up to ``PARTS`` parts, one after the other, so that only a part of
    them lies uncompressed on disk. The table stays until it is dropped.
    """
    spark, words = trusted.sparkSession, _save_words(trusted, ids)
    size = spark.table(words).agg(F.sum("bytes")).first()[0] or 0
    shards, parts = LEAST_SHARDS, min(PARTS, 1 + size // PART_BYTES)
    while shards * SHARD_BYTES < size:
        shards *= 2
    table, buckets = f"quarry_ngrams_{uuid.uuid4().hex[:12]}", shards // 4

    def save(grams: DataFrame, whole: Column) -> None:
        with shuffles_removed(spark):
            rows = grams.withColumn("whole", whole).write.mode("append").partitionBy("whole").bucketBy(buckets, "shard")
            rows.format("parquet").saveAsTable(table)

    for part in range(parts):
        # All trigrams around a middle word are in one part, and so are all that end in a pair of words.
        counted = spark.table(words).mapInArrow(_count_trigrams(part, parts, shards), from_arrow_schema(_TRIGRAMS))
        joined = counted.groupBy("shard").applyInArrow(_join_trigrams(shards), from_arrow_schema(_GRAMS))
        packed = joined.groupBy("shard").applyInArrow(_pack(shards), from_arrow_schema(_GRAMS))
        packed = packed.repartition(buckets, "shard").groupBy("shard").applyInArrow(_join_parts(1), from_arrow_schema(_GRAMS))
        save(packed, F.col("words") == 3)
    spark.sql(f"DROP TABLE {words}")
    # Several parts count the same words and pairs. Joined once, they take less disk, and no reader joins them again.
    in_parts = spark.table(table).where("NOT whole").groupBy("shard")
    save(in_parts.applyInArrow(_join_parts(1, 2), from_arrow_schema(_GRAMS)), F.lit(True))
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (whole = false)")
    sums = {r.words: r for r in spark.table(table).groupBy("words").agg(*[F.sum(c).alias(c) for c in _SUMS]).collect()}
    if not sums or not sums[1].grams:
        spark.sql(f"DROP TABLE {table}")
        return None
    single, discounts = sums[1], tuple(_discounts(sums[n]) for n in (1, 2, 3))
    held_back = np.dot(discounts[0], [single.n1, single.n2, single.grams - single.n1 - single.n2])
    return Model(table, shards, discounts, float(single["sum"]), float(held_back) / single["sum"] / (single.grams + 1))


def _keys_of(texts: list[bytes]) -> tuple[dict[int, np.ndarray], np.ndarray, np.ndarray]:
    """(keys of the trigram, the pair and the word that end at each word in turn, where texts begin, words of each text).

    The last pair and the last word are those before a text.
    """
    start = np.array([_BEFORE_TEXT])
    no_words, found = gram_keys(start, start), []
    for few in _few_at_once(texts):
        _, b, c, n_words = trigrams_of(few)
        opening = b == _BEFORE_TEXT
        pairs = gram_keys(b, c)
        # The two words before a word are the pair that ends there, unless a text begins.
        trigrams = _extended(np.where(opening, no_words, np.roll(pairs, 1)).view(np.uint64), c).view(np.int64)
        found.append((trigrams, pairs, c, opening, n_words))
    trigrams, pairs, words, opening, n_words = (np.concatenate(x) for x in zip(*found))
    return {3: trigrams, 2: np.append(pairs, no_words), 1: np.append(words, start)}, opening, n_words


def _places_of(keys: np.ndarray) -> np.ndarray:
    """Where each key stands among the distinct keys in order."""
    order, first = _in_order(keys)
    places = np.empty(len(keys), dtype=np.int64)
    places[order] = np.cumsum(first) - 1
    return places


def _shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shards are ranges of the keys, so that a slice's answers in shard order are in the order of its keys."""
    return (keys >> np.int64(65 - shards.bit_length())) + shards // 2


def _shard_bounds(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard begins among ordered keys; the last bound is their number."""
    firsts = np.arange(shards, dtype=np.int64) * (2**64 // shards) + np.int64(-(2**63)) if shards > 1 else np.array([-(2**63)])
    return np.append(np.searchsorted(keys, firsts), len(keys))


_ASKED = pa.schema([("slice", pa.int64()), ("shard", pa.int32()), ("words", pa.int32()), ("size", pa.int64()), ("keys", pa.binary())])


def _ask(shards: int):
    """The distinct n-gram keys of a slice's texts, a row for each shard and number of words."""

    def run(texts: pa.Table) -> pa.Table:
        slice_, rows = texts["slice"][0].as_py(), []
        for words, keys in _keys_of(texts["text"].to_pylist())[0].items():
            order, first = _in_order(keys)
            keys = keys[order[first]]
            for shard, (i, j) in enumerate(pairwise(_shard_bounds(keys, shards).tolist())):
                if i < j:
                    rows.append({"slice": slice_, "shard": shard, "words": words, "size": j - i, "keys": _packed_keys(keys[i:j])})
        return pa.Table.from_pylist(sorted(rows, key=lambda r: r["shard"]), _ASKED)

    return run


def _answer(asked: pa.Table, model: pa.Table) -> pa.Table:
    """For each row of keys the counts that the model holds of them, zeros for unknown ones."""
    found, rows = [b""] * asked.num_rows, asked.select(["words", "size", "keys"]).to_pylist()
    for words in {r["words"] for r in rows}:
        own = [i for i, r in enumerate(rows) if r["words"] == words]
        wanted = np.concatenate([_unpacked_keys(rows[i]["keys"], rows[i]["size"]) for i in own])
        keys, held = _grams_of(model, words)
        counts = np.zeros((len(held), len(wanted)), held.dtype)
        if len(keys):
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            known = np.flatnonzero(keys[at] == wanted)
            counts[:, known] = held[:, at[known]]
        for i, (first, end) in zip(own, pairwise(np.cumsum([0, *(rows[i]["size"] for i in own)]).tolist())):
            found[i] = _packed_counts(counts[:, first:end])
    return asked.drop_columns("keys").append_column("found", pa.array(found, pa.binary()))


def _answers_of(answers: pa.Table, words: int) -> np.ndarray:
    """Counts of a slice's distinct n-grams of so many words, in the order of their keys."""
    kinds = 1 if words == 3 else 5
    rows = answers.filter(pc.equal(answers["words"], words)).sort_by("shard").select(["found", "size"]).to_pylist()
    return np.concatenate([np.zeros((kinds, 0), np.uint8), *(_unpacked_counts(r["found"], kinds, r["size"]) for r in rows)], axis=1)


def _score(model: Model, keep: tuple[str, ...]):
    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        keys, opening, n_words = _keys_of(texts["text"].to_pylist())
        places = {words: _places_of(k) for words, k in keys.items()}
        counts = {words: _answers_of(answers, words) for words in keys}

        def discounted(words: int) -> np.ndarray:
            own = counts[words][0]
            kept = (own - np.array([0.0, *model.discounts[words - 1]])[np.minimum(own, 3)]).astype(np.float32)
            return kept[places[words][: len(opening)]]

        p = discounted(1) / model.total + model.unseen
        for words in (2, 3):
            _, after, *by_count = counts[words - 1]
            before = places[words - 1]
            context = np.where(opening, before[-1], np.roll(before[:-1], 1))
            held_back = np.dot(model.discounts[words - 1], by_count).astype(np.float32)[context]
            total = after.astype(np.float32)[context]
            p = np.where(total > 0, (discounted(words) + held_back * p) / np.maximum(total, 1), p)
        sums = np.concatenate([[0.0], np.cumsum(np.log2(p), dtype=np.float64)])
        ends = np.cumsum(n_words)
        bits = -(sums[ends] - sums[ends - n_words]) / np.maximum(n_words, 1)
        found = pa.array(np.exp2(bits), mask=n_words == 0)
        return pa.table([texts["id"], found, *(texts[k] for k in keep)], names=["id", "perplexity", *keep])

    return run


def perplexities(docs: DataFrame, model: Model, *keep: str) -> DataFrame:
    """(id, perplexity per word, kept columns) of every row with columns ``id`` and ``text`` (bytes).

    A text without words has no perplexity (null). Texts are scored in up to ``ROUNDS`` rounds, each
    of which reads ``docs`` again, so that only one round's questions and answers lie on disk.
    """
    spark, size = docs.sparkSession, _text_bytes(docs)
    rounds = min(ROUNDS, 1 + size // PART_BYTES)
    slices = rounds * (1 + size // rounds // min(SLICE_BYTES, max(SLICE_BYTES // 4, size // rounds // 16)))
    number = F.pmod(F.xxhash64("id", "text"), F.lit(slices)).alias("slice")
    texts = docs.select(number, "id", "text", *keep)
    kept = "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema.fields) if keep else ""
    schema, folder = f"id long, perplexity double{kept}", fresh_folder(spark, "perplexities")
    for i in range(rounds):
        some = texts.where(F.col("slice") % rounds == i)
        asked = some.groupBy("slice").applyInArrow(_ask(model.shards), from_arrow_schema(_ASKED))
        answers = (
            asked.groupBy("shard").cogroup(spark.table(model.table).groupBy("shard"))
            .applyInArrow(_answer, "slice long, shard int, words int, size long, found binary")
        )
        scored = some.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(_score(model, keep), schema)
        with shuffles_removed(spark):
            scored.write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def classify(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    trusted_column: str = "quality",
) -> DataFrame:
    """(id, lang, perplexity, threshold, kept) of every row of ``docs``.

    Documents with a positive ``trusted_column`` in ``labels`` train the model, but for a
    tenth that sets the thresholds: per language, the ``QUANTILE`` of their perplexities.
    A language without such documents, or a null one, gets the highest
    threshold of all. Texts without words are rejected. Without trusted text every text
    with a byte in it is kept and has no perplexity. Repeated rows and repeated ids get a row each, other
    columns are ignored, and an empty table gives an empty one. Texts of any length are read whole.
    """
    trusted = (
        labels.where(F.col(trusted_column) > 0).select(F.col(id_column).cast("long").alias("id")).where("id IS NOT NULL").distinct()
    )
    held_out = F.pmod(F.xxhash64("id"), F.lit(10)) < HELD_OUT
    language = F.col(language_column).cast("string").alias("lang")
    texts = raw_text(docs, id_column, text_column, language)
    spark = docs.sparkSession
    model = fit_model(texts, trusted.where(~held_out))
    if model is None:
        return texts.select(
            "id", "lang", F.lit(None).cast("double").alias("perplexity"), F.lit(None).cast("double").alias("threshold"),
            (F.length("text") > 0).alias("kept"),
        )
    scored = perplexities(texts, model, "lang")
    spark.sql(f"DROP TABLE {model.table}")
    limits = (
        scored.join(trusted.where(held_out), "id")
        .groupBy("lang")
        .agg(F.percentile_approx("perplexity", QUANTILE, 10_000).alias("own_threshold"))
        .where("lang IS NOT NULL AND own_threshold IS NOT NULL")
    )
    widest = limits.agg(F.max("own_threshold")).first()[0]
    threshold = F.coalesce(F.col("own_threshold"), F.lit(widest).cast("double"))
    # One language may hold most rows, so each is joined in many shares.
    spread = limits.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(LANGUAGE_SHARES - 1))))
    share = F.pmod(F.xxhash64("id"), F.lit(LANGUAGE_SHARES)).cast("int")
    judged = scored.withColumn("share", share).join(spread, ["lang", "share"], "left").withColumn("threshold", threshold)
    kept = F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))
    return judged.select("id", "lang", "perplexity", "threshold", kept.alias("kept"))
