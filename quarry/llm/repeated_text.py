"""Removal of long passages that repeat anywhere in a corpus, byte for byte.

Every string of the wanted length names one of its short substrings, its anchor, by the least
hash; equal strings name equal anchors. Neighbouring strings with one anchor form a stretch. Only
texts whose anchors occur again can hold a repeat, and copies of a stretch are folded to the earliest before
their texts are compared. The stretches that share an anchor then meet in one task, where the
suffix order tells which of their strings are equal (:mod:`quarry.llm.suffixes`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import map_rows, staged, whole_groups
from quarry.llm.suffixes import prefix_classes

ANCHOR_BYTES = 24
# String starts looked at together; their hashes stay in the processor's cache.
STARTS_AT_ONCE = 1 << 16
# Stretches of an anchor that one task compares. Strings of a more frequent anchor are
# matched by their hash instead, spread over all tasks.
STRETCHES_TOGETHER = 20_000

# Texts that share an id are told apart by this many bits of a hash, above the place of a byte.
TWIN_BITS, PLACE_BITS = 25, 35
STRETCH = "anchor long, content long, id long, place long, size int"


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(id, place, text): the text as bytes and the place of its first byte."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), text.alias("text"))
    return texts.select("id", F.shiftleft(F.pmod(F.xxhash64("text"), F.lit(1 << TWIN_BITS)), PLACE_BITS).alias("place"), "text")


def _anchor_hashes(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every run of ``ANCHOR_BYTES`` bytes."""
    count = len(text) - ANCHOR_BYTES + 1
    words = np.ndarray(len(text) - 7, "<u8", np.ascontiguousarray(text), strides=(1,))
    mixed = np.zeros(count, np.uint64)
    for k in range(0, ANCHOR_BYTES, 8):
        mixed = (mixed ^ words[k : k + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _first_least(hashes: np.ndarray, window: int) -> np.ndarray:
    """Where the first of the least hashes among each ``window`` neighbours is."""
    at, least, width = np.arange(len(hashes)), hashes, 1
    while width < window:
        step = min(width, window - width)
        later = least[step:] < least[:-step]
        at = np.where(later, at[step:], at[:-step])
        least = hashes[at]
        width += step
    return at


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans in order of their starts, with overlapping and touching ones made one."""
    reach = np.maximum.accumulate(ends)
    fresh = np.append(True, starts[1:] > reach[:-1])
    return starts[fresh], reach[np.append(fresh[1:], True)]


def _stretches(batch: pa.RecordBatch, length: int) -> pa.RecordBatch | None:
    """The stretches of some texts.

    Stretches that the same text holds earlier have no anchor: they are known to repeat.
    """
    sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
    ends = np.cumsum(sizes)
    whole = b"".join(t.as_py() for t in batch["text"])
    text = np.frombuffer(whole, np.uint8)
    found = []
    for at in range(0, len(text) - length + 1, STARTS_AT_ONCE):
        part = text[at : at + STARTS_AT_ONCE + length - 1]
        hashes = _anchor_hashes(part)
        anchors = _first_least(hashes, length - ANCHOR_BYTES + 1)
        starts = np.arange(at, at + len(anchors))
        row = np.searchsorted(ends, starts, side="right")
        inside = starts + length <= ends[row]
        fresh = inside & np.append(True, (anchors[1:] != anchors[:-1]) | ~inside[:-1])
        last = inside & np.append(fresh[1:] | ~inside[1:], True)
        found.append((row[fresh], starts[fresh], starts[last] + length, hashes[anchors[fresh]]))
    if not found:
        return None
    row, start, end, anchor = (np.concatenate(columns) for columns in zip(*found))
    if not len(row):
        return None
    content = np.array([xxhash.xxh3_64_intdigest(whole[a:b]) for a, b in zip(start.tolist(), end.tolist())], np.uint64)
    order = np.lexsort((start, content, anchor, row))
    again = np.zeros(len(row), bool)
    again[order[1:]] = np.logical_and.reduce([c[order[1:]] == c[order[:-1]] for c in (row, anchor, content)])
    repeated = _merged(start[again], end[again]) if again.any() else (start[:0], end[:0])
    known = np.searchsorted(ends, repeated[0], side="right")
    rows = np.concatenate([row[~again], known])
    place = np.concatenate([start[~again], repeated[0]]) - (ends - sizes)[rows] + batch["place"].to_numpy()[rows]
    hidden = np.arange(len(rows)) >= len(rows) - len(known)
    padding = np.zeros(len(known), np.int64)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.append(anchor[~again].view(np.int64), padding), mask=hidden),
            pa.array(np.append(content[~again].view(np.int64), padding), mask=hidden),
            batch["id"].take(pa.array(rows)), pa.array(place),
            pa.array(np.concatenate([end[~again] - start[~again], repeated[1] - repeated[0]]).astype(np.int32)),
        ],
        [column.split()[0] for column in STRETCH.split(", ")],
    )


def _repeats_within(rows: pa.Table, length: int) -> pa.RecordBatch:
    """Spans of some stretches that start earlier in another of them."""
    texts = rows["text"].to_pylist()
    sizes = np.array([len(t) for t in texts], np.int64)
    symbols = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.uint16) + 1
    begins = np.cumsum(sizes + 1) - sizes - 1
    symbols[begins + sizes] = 0
    classes = prefix_classes(symbols, length)
    strings = sizes - length + 1
    row = np.repeat(np.arange(len(texts)), strings)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
    # Arrow keeps null ids out of numpy's integers; they count as the smallest.
    ids = rows["id"].combine_chunks().fill_null(np.iinfo(np.int64).min).to_numpy()
    place, equal = rows["place"].to_numpy()[row] + offset, classes[begins[row] + offset]
    order = np.lexsort((place, ids[row], equal))
    begins_class = np.append(True, equal[order[1:]] != equal[order[:-1]])
    first = order[np.maximum.accumulate(np.where(begins_class, np.arange(len(row)), 0))]
    later = np.empty(len(row), bool)
    # Repeated rows bring the same string of the same text again.
    later[order] = (place[order] != place[first]) | (ids[row[order]] != ids[row[first]])
    begun = later & ~(np.append(False, later[:-1]) & (offset > 0))
    ended = later & ~(np.append(later[1:], False) & (offset < strings[row] - 1))
    return pa.RecordBatch.from_arrays(
        [rows["id"].combine_chunks().take(pa.array(row[begun])), pa.array(place[begun]), pa.array((place[ended] - place[begun] + length).astype(np.int32))],
        ["id", "place", "size"],
    )


def _matches(left: DataFrame, right: DataFrame, *keys: str) -> Column:
    condition = [left[k].eqNullSafe(right[k]) for k in keys]
    return condition[0] if len(condition) == 1 else condition[0] & condition[1]


def _later_copies(rows: DataFrame, *keys: str) -> DataFrame:
    """Spans of the rows that have an earlier row with the same keys."""
    where = F.struct("id", "place")
    first = rows.groupBy(*keys).agg(F.min(where).alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies")
    return rows.join(first, [*keys]).where(where > F.col("first")).select("id", "place", "size")


def repeated_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 100) -> DataFrame:
    """(id, place, size) of byte runs that together cover every repeat in the texts.

    A repeat is a string of ``length`` bytes that also starts earlier: in a text of smaller id, or further up in
    the same text. ``place`` counts from the ``place`` that :func:`_texts` gives the text. Spans may overlap.
    """
    texts = _texts(docs, id_column, text_column)
    stretches = staged(map_rows(texts, lambda batch: _stretches(batch, length), STRETCH), "stretches")
    anchored = stretches.where("anchor IS NOT NULL")
    shared = anchored.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    related = staged(anchored.join(shared, "anchor", "left_semi"), "related-stretches")
    spans = [stretches.where("anchor IS NULL").select("id", "place", "size"), _later_copies(related, "anchor", "content")]

    distinct = related.groupBy("anchor", "content").agg(F.min(F.struct("id", "place", "size")).alias("first"))
    contents = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("contents")).where("contents > 1")
    compared = distinct.join(contents, "anchor").select("anchor", "contents", "first.*")
    wanted = compared.groupBy("id", F.shiftright("place", PLACE_BITS).alias("twin")).agg(
        F.collect_list(F.struct("anchor", "contents", "place", "size")).alias("stretches")
    )
    held = texts.withColumn("twin", F.shiftright("place", PLACE_BITS)).withColumnRenamed("place", "start")
    cut = F.transform("stretches", lambda s: s.withField("text", F.substring(F.col("text"), (s["place"] - F.col("start") + 1).cast("int"), s["size"])))
    joined = held.join(wanted, _matches(held, wanted, "id", "twin")).select(wanted["id"], cut.alias("stretches"))
    with_text = staged(joined.select("id", F.inline("stretches")), "stretch-texts")

    together = with_text.where(F.col("contents") <= STRETCHES_TOGETHER).repartition("anchor").sortWithinPartitions("anchor")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in whole_groups(batches, ["anchor"]):
            if rows.num_rows:
                yield _repeats_within(rows, length)

    spans.append(together.mapInArrow(compare, "id long, place long, size int"))
    strings = F.transform(
        F.sequence(F.lit(0), F.col("size") - length),
        lambda k: F.struct((F.col("place") + k).alias("place"), F.xxhash64(F.substring("text", k + 1, F.lit(length))).alias("string")),
    )
    frequent = with_text.where(F.col("contents") > STRETCHES_TOGETHER).select("anchor", "id", F.inline(strings))
    spans.append(_later_copies(frequent.withColumn("size", F.lit(length)), "anchor", "string"))
    return spans[0].unionByName(spans[1]).unionByName(spans[2]).unionByName(spans[3])


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 100) -> DataFrame:
    """(id, n_bytes, removed, kept) of every text: the byte runs taken out, and the bytes left.

    Every byte is removed that a string of ``length`` bytes covers which also starts earlier, in a
    text of smaller id or further up in the same text, as the texts stood before any removal.
    ``removed`` lists the runs as (start, end), none touching the next. A null text counts as an empty one, a
    null id as the smallest. Rows equal in id and text count as one text and get equal results; different
    texts of one id are ordered by a hash. Other columns are ignored, and an empty table gives an
    empty one. Texts of any length are read whole.
    """
    texts = _texts(docs, id_column, text_column).withColumn("twin", F.shiftright("place", PLACE_BITS))
    spans = staged(repeated_spans(docs, id_column, text_column, length), "repeated-spans")
    found = spans.groupBy("id", F.shiftright("place", PLACE_BITS).alias("twin")).agg(
        F.collect_list("place").alias("places"), F.collect_list("size").alias("sizes")
    )
    joined = texts.join(found, _matches(texts, found, "id", "twin"), "left").select(texts["id"], "place", "text", "places", "sizes")
    return map_rows(joined, _without_spans, "id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def _without_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    removed, kept = [], []
    for place, text, places, sizes in zip(*(batch[c] for c in ("place", "text", "places", "sizes"))):
        text, runs = text.as_py(), []
        if places.is_valid:
            starts = places.values.to_numpy() - place.as_py()
            order = np.argsort(starts)
            runs = list(zip(*(side.tolist() for side in _merged(starts[order], (starts + sizes.values.to_numpy())[order]))))
        removed.append([{"start": a, "end": b} for a, b in runs])
        borders = [0, *(border for run in runs for border in run), len(text)]
        kept.append(b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2])))
    sizes = pc.binary_length(batch["text"]).cast(pa.int64())
    spans = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
    return pa.RecordBatch.from_arrays([batch["id"], sizes, spans, pa.array(kept, pa.binary())], ["id", "n_bytes", "removed", "kept"])
