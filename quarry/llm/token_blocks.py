"""Token ids on disk in patched frame-of-reference blocks.

Ids are cut into blocks of ``BLOCK_IDS``. A block stores its smallest id, and the distance
of each id from it in as many bits as ``PACKED_SHARE`` of the distances need. Larger
distances are exceptions: their place and full distance stand in a list after the packed
bits. An index of block starts leads the blocks, so any of them can be read on its own.

Layout, little-endian: ids (u32), blocks (u32), start of each block and of the end (u32 each);
per block: smallest id (u32), bits per distance (u8), exceptions (u16), packed distances,
places (u16 each), distances (u32 each).

A token table is a folder of Parquet files whose rows are segments: whole documents in
ascending id order with their lengths, and their ids as one run of blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.staging import ROWS_AT_ONCE, map_rows, raw_text
from quarry.llm.tokens import newer_characters, text_encoder

BLOCK_IDS = 512
PACKED_SHARE = 0.95
SEGMENT_IDS = 1 << 18
HEAD_BYTES = 7


def _packed(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of unsigned 32-bit values as rows of ``width``-bit values."""
    bits = np.unpackbits(values.astype("<u4").view(np.uint8), axis=1, bitorder="little")
    return np.packbits(bits.reshape(len(values), -1, 32)[:, :, :width].reshape(len(values), -1), axis=1, bitorder="little")


def _unpacked(rows: np.ndarray, width: int) -> np.ndarray:
    bits = np.zeros((len(rows), BLOCK_IDS, 32), dtype=np.uint8)
    bits[:, :, :width] = np.unpackbits(rows, axis=1, bitorder="little").reshape(len(rows), BLOCK_IDS, width)
    return np.packbits(bits.reshape(len(rows), -1), axis=1, bitorder="little").view("<u4")


def encode_blocks(ids: np.ndarray) -> bytes:
    """Unsigned 32-bit ids as patched frame-of-reference blocks."""
    count = -(-len(ids) // BLOCK_IDS)
    head = np.array([len(ids), count], dtype="<u4").tobytes()
    if not count:
        return head + np.zeros(1, "<u4").tobytes()
    filled = np.full(count * BLOCK_IDS, ids[-1], dtype=np.uint32)
    filled[: len(ids)] = ids
    blocks = filled.reshape(count, BLOCK_IDS)
    smallest = blocks.min(axis=1)
    distance = blocks - smallest[:, None]
    rank = int(np.ceil(PACKED_SHARE * BLOCK_IDS)) - 1
    widths = np.ceil(np.log2(np.partition(distance, rank, axis=1)[:, rank].astype(float) + 1)).astype(int)
    too_large = (distance.astype(np.uint64) >> widths[:, None].astype(np.uint64)) > 0
    packed: list[bytes] = [b""] * count
    for width in np.unique(widths[widths > 0]).tolist():
        chosen = np.flatnonzero(widths == width)
        for i, row in zip(chosen.tolist(), _packed(distance[chosen], width)):
            packed[i] = row.tobytes()
    out = []
    for i in range(count):
        places = np.flatnonzero(too_large[i])
        lead = int(smallest[i]).to_bytes(4, "little") + bytes([widths[i]]) + len(places).to_bytes(2, "little")
        out.append(lead + packed[i] + places.astype("<u2").tobytes() + distance[i, places].astype("<u4").tobytes())
    starts = np.cumsum([0, *map(len, out)]).astype("<u4")
    return head + starts.tobytes() + b"".join(out)


def decode_blocks(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of blocks ``first`` to ``last`` (exclusive; all blocks by default)."""
    total, count = np.frombuffer(data, "<u4", 2).tolist()
    last = count if last is None else min(last, count)
    if first >= last:
        return np.zeros(0, dtype=np.uint32)
    starts = np.frombuffer(data, "<u4", count + 1, 8)[first : last + 1].astype(np.int64) + 8 + 4 * (count + 1)
    raw = np.frombuffer(data, np.uint8)
    widths = raw[starts[:-1] + 4].astype(int)
    out = np.zeros((last - first, BLOCK_IDS), dtype=np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        chosen = np.flatnonzero(widths == width)
        size = BLOCK_IDS * width // 8
        out[chosen] = _unpacked(raw[starts[chosen, None] + HEAD_BYTES + np.arange(size)], width)
    for i in range(last - first):
        at = int(starts[i])
        exceptions = int.from_bytes(data[at + 5 : at + 7], "little")
        if exceptions:
            at += HEAD_BYTES + BLOCK_IDS * int(widths[i]) // 8
            out[i, np.frombuffer(data, "<u2", exceptions, at)] = np.frombuffer(data, "<u4", exceptions, at + 2 * exceptions)
        out[i] += np.uint32(int.from_bytes(data[int(starts[i]) : int(starts[i]) + 4], "little"))
    return out.ravel()[: total - first * BLOCK_IDS if last == count else None]


SEGMENTS = "shard long, segment long, doc_ids array<long>, lengths array<long>, blocks binary"


def _segments(vocabulary: str, end_id: int):
    """Encode a partition in its order; a segment closes after ``SEGMENT_IDS`` ids, at a document's end."""
    end, newer = end_id.to_bytes(4, "little"), newer_characters()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, segment = text_encoder(vocabulary, newer), TaskContext.get().partitionId(), 0
        doc_ids, lengths, parts, waiting = [], [], [], 0

        def closed() -> pa.RecordBatch:
            blocks = encode_blocks(np.frombuffer(b"".join(parts), "<u4"))
            columns = ([shard], [segment], [doc_ids], [lengths])
            lists = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            arrays = [pa.array(c, kind) for c, kind in zip(columns, lists)]
            return pa.record_batch([*arrays, pa.array([blocks], pa.binary())], names=[c.split()[0] for c in SEGMENTS.split(", ")])

        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                for doc_id, text in zip(rows["id"].to_pylist(), rows["text"].to_pylist()):
                    ids = encoder.encode(text.decode("utf-8", "replace")) + end
                    doc_ids.append(doc_id)
                    lengths.append(len(ids) // 4)
                    parts.append(ids)
                    waiting += len(ids) // 4
                    if waiting >= SEGMENT_IDS:
                        yield closed()
                        doc_ids, lengths, parts, waiting, segment = [], [], [], 0, segment + 1
        if doc_ids:
            yield closed()

    return run


def write_tokens(docs: DataFrame, folder: str, vocabulary: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text and write a token table to ``folder``, in ascending id order.

    ``end_id`` follows each document. A null text counts as empty and an id that occurs
    several times has a document for each row; rows without an id come first. Other columns
    are ignored, and an empty table gives a table without documents.
    """
    ordered = raw_text(docs, id_column, text_column).repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(_segments(vocabulary, end_id), SEGMENTS).write.option("compression", "uncompressed").parquet(folder)


def read_tokens(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """(id, start, n_tokens, ids_crc32, ids) of every document in a token table.

    ``start`` counts the ids of all documents before it. ``ids`` are little-endian unsigned
    32-bit integers (null unless ``with_ids``), ``ids_crc32`` is their checksum.
    """

    def per_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        shard, segment, doc, start, length, crc, ids = ([] for _ in range(7))
        for row in batch.to_pylist():
            data = decode_blocks(row["blocks"]).astype("<u4").tobytes()
            ends = np.cumsum(row["lengths"]).tolist()
            doc += row["doc_ids"]
            start += [0, *ends[:-1]]
            length += row["lengths"]
            own = [data[4 * a : 4 * b] for a, b in zip([0, *ends[:-1]], ends)]
            ids += own if with_ids else [None] * len(own)
            crc += map(zlib.crc32, own)
            shard += [row["shard"]] * len(ends)
            segment += [row["segment"]] * len(ends)
        columns = {"shard": shard, "segment": segment, "id": doc, "start": start, "n_tokens": length, "ids_crc32": crc}
        arrays = {name: pa.array(values, pa.int64()) for name, values in columns.items()}
        return pa.record_batch(arrays | {"ids": pa.array(ids, pa.binary())})

    table = spark.read.schema(SEGMENTS).parquet(folder)
    documents = map_rows(
        table,
        per_slice,
        "shard long, segment long, id long, start long, n_tokens long, ids_crc32 long, ids binary",
        rows_at_once=4,
    )
    before = segment_starts(table)
    return documents.join(before, ["shard", "segment"]).select(
        "id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", "ids"
    )


def segment_starts(table: DataFrame) -> DataFrame:
    """(shard, segment, ids before it): sums within each shard, then over the few shards."""
    sizes = table.select("shard", "segment", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    within = Window.partitionBy("shard").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    across = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n"))
    shards = shards.select("shard", F.coalesce(F.sum("n").over(across), F.lit(0)).alias("shards_before"))
    return (
        sizes.withColumn("own_before", F.coalesce(F.sum("n").over(within), F.lit(0)))
        .join(shards, "shard")
        .select("shard", "segment", (F.col("own_before") + F.col("shards_before")).alias("before"))
    )
