"""Fill-in-the-middle examples: texts cut in three and rearranged around marks.

A text is a row of units: runs of Latin letters, and every other character by itself. Two
hashed cut points give prefix, middle and suffix. Each batch is one pipeline of Arrow
kernels over all of its units at once; no text is looped over in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import raw_text

# The marks before prefix, suffix and middle; a text that holds one stays as it is.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = "<[PSM]>"
# A unit as UTF-8 bytes: letters, another ASCII character, or a longer character whole.
UNIT = rb"([A-Za-z]+|[\x00-@\[-`{-\x7f]|[\xc0-\xff][\x80-\xbf]*)"
# A byte that UTF-8 never uses parts the units.
BETWEEN = b"\xff"
# Texts processed at once hold about this many bytes (a longer text goes alone).
BATCH_BYTES = 4 << 20

PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20


def _draw(seed: int, number: int) -> Column:
    """The ``number``-th 32 bits of a hash of the seed and the row's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch cut where its texts reach ``BATCH_BYTES``."""
    at, held = 0, 0
    for row, size in enumerate(pc.binary_length(batch["text"]).to_pylist()):
        if held and held + size > BATCH_BYTES:
            yield batch.slice(at, row - at)
            at, held = row, 0
        held += size
    if batch.num_rows > at:
        yield batch.slice(at)


def _remainder(value: pa.Array, by: pa.Array) -> pa.Array:
    return pc.subtract(value, pc.multiply(pc.divide(value, by), by))


def _joined(units: pa.Array, parents: pa.Array, wanted: pa.Array, rows: int) -> pa.Array:
    """Per row the units of one role, in order, as one string."""
    kept = parents.filter(wanted)
    counted = pc.value_counts(kept)
    sizes = pc.fill_null(pc.take(counted.field("counts"), pc.index_in(pa.array(np.arange(rows)), counted.field("values"))), 0)
    offsets = pa.concat_arrays([pa.array([0], pa.int64()), pc.cumulative_sum(sizes)])
    lists = pa.LargeListArray.from_arrays(offsets, units.filter(wanted))
    return pc.binary_join(lists, pa.scalar(b"", units.type)).cast(pa.large_string())


def _rearranged(batch: pa.RecordBatch) -> pa.RecordBatch:
    text = batch["text"].cast(pa.large_binary())
    parted = pc.split_pattern(pc.replace_substring_regex(text, pattern=UNIT, replacement=rb"\1" + BETWEEN), pattern=BETWEEN)
    # A separator follows each unit, so each list ends in an empty string.
    n = pc.subtract(pc.list_value_length(parted), 1).cast(pa.int64())
    units, parents = pc.list_flatten(parted), pc.list_parent_indices(parted).cast(pa.int64())
    starts = pc.subtract(pc.cumulative_sum(pc.add(n, 1)), pc.add(n, 1))
    ordinal = pc.subtract(pa.array(np.arange(len(units))), pc.take(starts, parents))
    cuts = [_remainder(batch[h], pc.add(n, 1)) for h in ("h0", "h1")]
    first, second = pc.min_element_wise(*cuts), pc.max_element_wise(*cuts)
    before = pc.less(ordinal, pc.take(first, parents))
    after = pc.greater_equal(ordinal, pc.take(second, parents))
    prefix, middle, suffix = (
        _joined(units, parents, role, len(text)) for role in (before, pc.and_not(pc.invert(before), after), after)
    )
    plain = pc.or_(batch["plain"], pc.or_(pc.equal(n, 0), pc.match_substring_regex(text, pattern=MARKS)))
    form = pc.if_else(plain, "plain", pc.if_else(batch["suffix_first"], "spm", "psm"))
    mark = {m: pa.scalar(m, pa.large_string()) for m in (PREFIX, SUFFIX, MIDDLE)}
    end = pa.scalar("", pa.large_string())
    output = pc.case_when(
        pc.make_struct(plain, batch["suffix_first"]),
        text.cast(pa.large_string()),
        pc.binary_join_element_wise(mark[SUFFIX], suffix, mark[PREFIX], prefix, mark[MIDDLE], middle, end),
        pc.binary_join_element_wise(mark[PREFIX], prefix, mark[SUFFIX], suffix, mark[MIDDLE], middle, end),
    )
    hidden = pa.scalar(None, pa.int64())
    sizes = [pc.if_else(plain, hidden, pc.utf8_length(part).cast(pa.int64())) for part in (prefix, middle)]
    return pa.RecordBatch.from_arrays(
        [batch["id"], n, form.cast(pa.string()), *sizes, output.cast(pa.string())],
        ["id", "n", "form", "prefix_chars", "middle_chars", "output"],
    )


def rearrange(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 1,
    plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
) -> DataFrame:
    """(id, n, form, prefix_chars, middle_chars, output) of every text.

    ``n`` counts units. The form is 'psm' (prefix, suffix, middle), 'spm' (suffix, prefix,
    middle) or 'plain': the text itself, for ``plain_percent`` of the ids, for empty texts and for
    texts that hold a mark. ``seed`` and the id alone decide cuts and form, so a rerun repeats them and
    repeated ids share them. A null text counts as an empty one, a null id as an id without digits;
    other columns are ignored, and an empty table gives an empty one. A text of any length is
    processed whole.
    """
    drawn = raw_text(docs, id_column, text_column).select(
        "id", "text", _draw(seed, 0).alias("h0"), _draw(seed, 1).alias("h1"),
        (_draw(seed, 2) % 100 >= 100 - plain_percent).alias("plain"),
        (_draw(seed, 3) % 100 < suffix_first_percent).alias("suffix_first"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(_rearranged, _slices(batch))

    return drawn.mapInArrow(run, "id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text behind an output of :func:`rearrange`."""
    parts = F.split(output, MARKS)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
