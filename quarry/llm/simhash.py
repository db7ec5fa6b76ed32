"""Near-duplicate texts by SimHash fingerprints and a generalised pigeonhole search.

A fingerprint has 64 bits; two texts are linked when at most ``max_distance`` bits differ.
The bits are grouped into partitions, correlated bits together, and each partition i gets
a threshold t(i) with sum(t(i) + 1) = max_distance + 1. Were every partition i to differ
in more than t(i) bits, the whole would differ in more than ``max_distance``; so linked
fingerprints agree within t(i) bits in some partition, where a probe with up to t(i)
flipped bits finds them. Dynamic programming picks the thresholds with the least
estimated work. Estimates only steer the plan: each candidate is verified on all 64 bits,
and no link is lost whatever they say.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.staging import in_tiles, map_rows, raw_text, staged, whole_groups

BITS = 64
HASH_SEED = 42
SAMPLE_FINGERPRINTS = 4096
SAMPLE_PAIRS = 1_000_000
# Work of keying, shuffling and sorting one probe, in comparisons of two fingerprints.
PROBE_COST = 400
BLOCK_ROWS = 512

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_OFFSETS = np.arange(8) * 256


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The unsigned 64-bit fingerprint of a UTF-8 text (0 without words).

    Words are runs without ASCII white space, A-Z in lower case. A bit is set when it is
    set in over half of the hashes of all shingles, repeats included.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    count = len(words) - width + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, count)
    by_byte = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS).ravel(), minlength=2048)
    ones = (by_byte.reshape(8, 256) @ _BITS_OF_BYTE).ravel()
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """(id, fp) of every row; ``fp`` holds the fingerprint's bits as a signed long."""

    def per_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        made = np.array([fingerprint(t, shingle_words) for t in batch["text"].to_pylist()], dtype=np.uint64)
        return pa.record_batch({"id": batch["id"], "fp": pa.array(made.view(np.int64))})

    return map_rows(raw_text(docs, id_column, text_column), per_slice, "id long, fp long")


def correlated_partitions(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Group the columns of a 0/1 matrix into ``parts`` groups, correlated columns together."""
    spread = bits.std(axis=0)
    centred = np.where(spread > 0, (bits - bits.mean(axis=0)) / np.where(spread > 0, spread, 1), 0.0)
    likeness = np.abs(centred.T @ centred) / len(bits)
    free = list(range(bits.shape[1]))
    groups = []
    for left in range(parts, 0, -1):
        group = [free.pop(0)]
        while len(group) < round((len(free) + len(group)) / left):
            best = max(free, key=lambda b: (likeness[b, group].sum(), -b))
            free.remove(best)
            group.append(best)
        groups.append(sorted(group))
    return groups


def _close_share(bits: np.ndarray, pairs: np.ndarray, group: list[int], most: int) -> np.ndarray:
    """Estimated share of all pairs that differ in at most 0..``most`` bits of a partition.

    The larger of what sampled pairs show and what independent bits of the same
    frequencies would give, which also covers shares too small for the sample.
    """
    ones = bits[:, group].mean(axis=0)
    exact = np.ones(1)
    for p in ones:
        exact = np.convolve(exact, [p * p + (1 - p) ** 2, 2 * p * (1 - p)])
    mask = np.uint64(sum(1 << b for b in group))
    seen = np.bincount(np.bitwise_count(pairs & mask), minlength=BITS + 1) / max(1, len(pairs))
    return np.maximum(np.cumsum(exact)[: most + 1], np.cumsum(seen)[: most + 1])


def probe_plan(sample: np.ndarray, rows: int, max_distance: int) -> list[tuple[list[int], int]]:
    """(bits, threshold) of each partition to probe, with the least estimated work.

    For each number of partitions, dynamic programming allocates the thresholds (-1 leaves
    a partition out) so that threshold + 1 sums to ``max_distance`` + 1.
    """
    sample = sample.astype(np.uint64) if len(sample) else np.zeros(1, np.uint64)
    rows = max(rows, 1)  # without rows every plan would cost nothing
    bits = ((sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(float)
    draw = np.random.default_rng(0)
    pairs = np.empty(0, np.uint64)
    if len(sample) > 1:
        left = draw.integers(0, len(sample), SAMPLE_PAIRS)
        right = (left + draw.integers(1, len(sample), SAMPLE_PAIRS)) % len(sample)
        pairs = sample[left] ^ sample[right]
    best: tuple[float, list[tuple[list[int], int]]] | None = None
    for parts in range(1, max_distance + 2):
        groups = correlated_partitions(bits, parts)
        plans: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for group in groups:
            close = _close_share(bits, pairs, group, max_distance)
            probes = np.cumsum([_choose(len(group), d) for d in range(max_distance + 1)])
            extended: dict[int, tuple[float, list[tuple[list[int], int]]]] = {}
            for used, (cost, plan) in plans.items():
                for threshold in range(-1, max_distance - used + 1):
                    more = 0.0
                    if threshold >= 0:
                        more = rows * PROBE_COST * probes[threshold] + rows * rows / 2 * close[threshold]
                    total = used + threshold + 1
                    if total not in extended or cost + more < extended[total][0]:
                        chosen = [*plan, (group, threshold)] if threshold >= 0 else plan
                        extended[total] = (cost + more, chosen)
            plans = extended
        found = plans[max_distance + 1]
        if best is None or found[0] < best[0]:
            best = found
    return best[1]


def _choose(n: int, k: int) -> int:
    out = 1
    for i in range(k):
        out = out * (n - i) // (i + 1)
    return out


def _signed(bits: list[int] | tuple[int, ...]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >= 1 << 63 else value


def _probes(distinct: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """Each fingerprint under its own value in every probed partition and the values near it."""
    probes = []
    for part, (group, threshold) in enumerate(plan):
        for flips in range(threshold + 1):
            for chosen in combinations(group, flips):
                value = F.col("fp").bitwiseAND(F.lit(_signed(group)))
                value = value.bitwiseXOR(F.lit(_signed(chosen))) if chosen else value
                probes.append(F.struct(F.lit(part).alias("part"), value.alias("value"), F.lit(flips > 0).alias("flipped")))
    return distinct.select("node", "fp", F.explode(F.array(*probes)).alias("p")).select("node", "fp", "p.*")


def _links_in_tiles(max_distance: int):
    """Verify the candidates of whole tiles; each set of linked rows becomes a star."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in whole_groups(batches, ["part", "value", "tile_x", "tile_y"]):
            sizes = np.diff(np.append(starts, rows.num_rows))
            end = np.repeat(starts + sizes, sizes)
            fp, node = rows["fp"].to_numpy(), rows["node"].to_numpy()
            flipped = rows["flipped"].to_numpy(zero_copy_only=False)
            left, right = [], []
            at = np.arange(rows.num_rows)
            for lag in range(1, int(sizes.max())):
                at = at[at + lag < end[at]]
                close = np.bitwise_count((fp[at] ^ fp[at + lag]).view(np.uint64)) <= max_distance
                close &= ~(flipped[at] & flipped[at + lag])
                left.append(at[close])
                right.append(at[close] + lag)
            if not left:
                continue
            a, b = np.concatenate(left), np.concatenate(right)
            root = star_roots(a, b, node)
            linked = root != node
            yield pa.record_batch({"a": pa.array(node[linked]), "b": pa.array(root[linked])})

    return run


def star_roots(a: np.ndarray, b: np.ndarray, node: np.ndarray) -> np.ndarray:
    """The smallest node that each row reaches by the links (a, b) between row numbers."""
    root = node.copy()
    while len(a):
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
        if np.array_equal(root, before):
            break
    return root


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """(id, fp, component) of every row of ``docs``.

    ``component`` is the smallest id reachable by links, the row's own included. Texts with
    equal fingerprints meet as one row before the search, so copies add no candidates. A
    null or empty text, or one of white space, has fingerprint 0 and is linked like any
    other. Rows with the same id each get a row. Rows without an id link nothing; they take
    the component of an equal fingerprint, or null. An empty table gives an empty result.
    """
    prints = staged(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    distinct = staged(prints.groupBy("fp").agg(F.min("id").alias("node")), "distinct-fingerprints")
    rows = distinct.count()
    sample = [r.fp for r in distinct.orderBy(F.xxhash64("fp")).select("fp").limit(SAMPLE_FINGERPRINTS).collect()]
    plan = probe_plan(np.array(sample, dtype=np.int64).view(np.uint64), rows, max_distance)
    probes = _probes(distinct.where("node IS NOT NULL"), plan)
    shared = (
        probes.groupBy("part", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.min("flipped").alias("only_flipped"))
        .where("n > 1 AND NOT only_flipped")
        .drop("only_flipped")
    )
    tiles = in_tiles(probes.join(shared, ["part", "value"]), ["part", "value"], "node", "n", BLOCK_ROWS)
    links = tiles.drop("n").mapInArrow(_links_in_tiles(max_distance), "a long, b long")
    found = connected_components(links)
    nodes = distinct.join(found, "node", "left").select("fp", F.coalesce("component", "node").alias("component"))
    return prints.join(nodes, "fp").select("id", "fp", "component")
