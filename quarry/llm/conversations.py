"""Repair of conversations: the cheapest edits that give every one the shape of a dialogue.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Each turn becomes one symbol for its role and its fault. Conversations share most of
their symbol sequences, so a batch of them is compressed with Re-Pair (Larsson and Moffat,
"Off-line dictionary-based compression", 2000): the most frequent pair of neighbours becomes a
new symbol until no pair repeats. Every rule gets one table of the cheapest ways between the
states of the dialogue, made from the tables of its two parts, and all conversations that hold
the rule use that table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.staging import staged

BLANKS = " \t\n\x0b\f\r"
SENTENCE_ENDS = ".!?"
# Turns in one piece of a long conversation while its sequence is put together.
PIECE_TURNS = 4096

ROLES = "sua-"  # system, user, assistant, any other
FAULTS = "_bdt"  # none, blank, duplicate, truncated
ORDERLY = {"su", "ua", "au"}

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

# States of a dialogue: nothing yet, after a system, a user and an assistant turn. It may end in the
# first and the last.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)

# Text put together from parts that rules share: a string, or a pair of ropes.
Rope = str | tuple
# The cheapest way from one state to another: its cost and the initials of its edits.
Way = tuple[int, Rope]


def _text_of(rope: Rope) -> str:
    parts, waiting = [], [rope]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            waiting += (part[1], part[0])
    return "".join(parts)


def _better(a: Way | None, b: Way) -> Way:
    """The cheaper way; of equally cheap ones, the one whose initials come first."""
    if a is None or b[0] < a[0]:
        return b
    return b if b[0] == a[0] and _text_of(b[1]) < _text_of(a[1]) else a


def _next_role(state: int) -> int:
    return ASSISTANT if state == USER else USER


def _inserted(state: int) -> Iterator[tuple[int, Way]]:
    """States reached by inserted turns; a third one only repeats what fewer reach."""
    for n in range(3):
        yield state, (INSERT_COST * n, "I" * n)
        state = _next_role(state)


@dataclass(frozen=True)
class Stretch:
    """What a run of turns amounts to: its outer roles, faults, and ways between states."""

    first: str
    last: str
    blank: int
    duplicate: int
    truncated: int
    illegal: int
    ways: dict[int, dict[int, Way]]


def _single(symbol: int) -> Stretch:
    """One turn, with the turns that may be inserted before it."""
    role, fault = ROLES[symbol // len(FAULTS)], FAULTS[symbol % len(FAULTS)]
    ways: dict[int, dict[int, Way]] = {}
    for start in range(4):
        found = ways[start] = {}
        for state, (cost, inserts) in _inserted(start):
            edits = [(state, DELETE_COST, "D")]
            if fault in "_t":
                extra = TRUNCATED_COST if fault == "t" else 0
                edits.append((_next_role(state), extra + REROLE_COST, "R"))
                if role == "s" and state == START:
                    edits.append((SYSTEM, extra, "K"))
                elif role == "sua"[_next_role(state) - 1]:
                    edits.append((_next_role(state), extra, "K"))
            for end, more, initial in edits:
                found[end] = _better(found.get(end), (cost + more, inserts + initial))
    return Stretch(role, role, int(fault == "b"), int(fault == "d"), int(fault == "t"), 0, ways)


def _through(ways: dict[int, Way], after: dict[int, dict[int, Way]]) -> dict[int, Way]:
    """Ways to some states carried on through the next stretch."""
    found: dict[int, Way] = {}
    for middle, (cost, edits) in ways.items():
        for end, (more, others) in after[middle].items():
            if end not in found or cost + more <= found[end][0]:
                found[end] = _better(found.get(end), (cost + more, (edits, others)))
    return found


def _counted(a: Stretch, b: Stretch) -> Stretch:
    return Stretch(
        a.first, b.last, a.blank + b.blank, a.duplicate + b.duplicate, a.truncated + b.truncated,
        a.illegal + b.illegal + (a.last + b.first not in ORDERLY), {},
    )


def _followed(a: Stretch, b: Stretch) -> Stretch:
    return replace(_counted(a, b), ways={start: _through(ways, b.ways) for start, ways in a.ways.items()})


def _from_start(a: Stretch, b: Stretch) -> Stretch:
    """As :func:`_followed`, for a stretch that begins a conversation."""
    return replace(_counted(a, b), ways={START: _through(a.ways[START], b.ways)})


def grammar(sequences: list[np.ndarray], symbols: int) -> tuple[list[tuple[int, int]], list[np.ndarray]]:
    """Re-Pair over some sequences: (the two parts of each rule, the shortened sequences).

    Rule k is the symbol ``symbols`` + k. No pair of neighbours is left twice.
    """
    joined = np.concatenate([np.append(s, -1) for s in sequences]).astype(np.int64)
    rules: list[tuple[int, int]] = []
    while True:
        width = symbols + len(rules)
        pairs = np.where((joined[:-1] >= 0) & (joined[1:] >= 0), joined[:-1] * width + joined[1:], -1)
        found, counts = np.unique(pairs[pairs >= 0], return_counts=True)
        if not len(counts) or counts.max() < 2:
            break
        pair = found[counts.argmax()]
        at = np.flatnonzero(pairs == pair)
        # In a run of one symbol every other pair overlaps the one before it.
        fresh = np.append(True, np.diff(at) > 1)
        run_start = at[np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))]
        at = at[(at - run_start) % 2 == 0]
        rules.append(divmod(int(pair), width))
        joined[at] = width
        joined = np.delete(joined, at + 1)
    return rules, np.split(joined, np.flatnonzero(joined < 0) + 1)[:-1]


def cheapest_repairs(sequences: list[str]) -> list[tuple[int, int, int, int, int, str]]:
    """(blank, duplicate, truncated, illegal, cost, audit) of every sequence of turn symbols."""
    known = len(ROLES) * len(FAULTS)
    rules, shortened = grammar([np.frombuffer(s.encode(), np.uint8) - ord("A") for s in sequences], known)
    stretches = [_single(symbol) for symbol in range(known)]
    for left, right in rules:
        stretches.append(_followed(stretches[left], stretches[right]))
    results = []
    for symbols in shortened:
        whole = reduce(_from_start, (stretches[s] for s in symbols[:-1]))
        best: Way | None = None
        for state, way in whole.ways[START].items():
            for end, (cost, inserts) in _inserted(state):
                if end in ENDS:
                    best = _better(best, (way[0] + cost, (way[1], inserts)))
        results.append((whole.blank, whole.duplicate, whole.truncated, whole.illegal, best[0], _text_of(best[1])))
    return results


def _turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, digest); the last four give the order of turns."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        text.alias("text"), F.md5(text.cast("binary")).alias("digest"),
    )


def _symbol(role: Column, fault: Column) -> Column:
    number = F.when(role.startswith("s"), 0).when(role.startswith("u"), 1).when(role.startswith("a"), 2).otherwise(3)
    return F.chr(F.lit(ord("A")) + number * len(FAULTS) + fault)


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """(conv_id, gaps, symbols): one character for role and fault of each turn, in order."""
    spoken = F.rtrim(F.col("text"), F.lit(BLANKS))
    fault = F.when(spoken == "", 1).when(F.instr(F.lit(SENTENCE_ENDS), F.right(spoken, F.lit(1))) == 0, 3).otherwise(0)
    told = _turns(conversations).select("conv_id", "turn", "role", "digest", fault.alias("fault"))
    told = told.groupBy("conv_id", "turn", "role", "digest", "fault").agg(F.count(F.lit(1)).alias("copies"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())) > 1
    again = F.when(F.col("fault") == 1, 1).otherwise(2)
    first = F.when(earlier, again).otherwise(F.col("fault"))
    symbols = F.concat(_symbol(F.col("role"), first), F.repeat(_symbol(F.col("role"), again), F.col("copies").cast("int") - 1))
    pieces = (
        told.withColumn("symbols", symbols)
        .groupBy("conv_id", F.floor(F.col("turn") / PIECE_TURNS).alias("piece"))
        .agg(
            F.sort_array(F.collect_list(F.struct("turn", "role", "digest", "symbols"))).alias("turns"),
            F.min("turn").alias("first"), F.max("turn").alias("last"),
        )
    )
    pieces = pieces.select(
        "conv_id", "piece", "first", "last", F.array_join("turns.symbols", "").alias("symbols"),
        F.size(F.array_distinct(F.array_compact("turns.turn"))).alias("numbers"),
    )
    return pieces.groupBy("conv_id").agg(
        F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"),
        F.array_join(F.sort_array(F.collect_list(F.struct("piece", "symbols")))["symbols"], "").alias("symbols"),
    )


def assess(conversations: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) of every conversation.

    ``conversations`` has the columns conv_id, turn, role and text; others are ignored. Turns are
    taken in order of their number, nulls first, then of role and MD5 of the text. A turn's first fault
    counts: blank (white space only), duplicate (role and text as in an earlier turn) or truncated (no
    '.', '!' or '?' at its end). ``gaps`` counts missing turn numbers, ``illegal`` the neighbours whose roles
    can't follow each other. The audit has one initial per edit, in order: Keep, Rerole, Delete or
    Insert; of equally cheap audits it is the first in ASCII order. A null role or text counts as an
    empty one, repeated rows as duplicate turns, and a null conv_id as one conversation. An
    empty table gives an empty one.
    """
    schema = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                distinct = batch["symbols"].dictionary_encode()
                repaired = cheapest_repairs(distinct.dictionary.to_pylist())
                columns = [pa.array(values).take(distinct.indices) for values in zip(*repaired)]
                yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["gaps"], *columns], names)

    return turn_sequences(conversations).select(F.col("conv_id").cast("long").alias("conv_id"), "gaps", "symbols").mapInArrow(run, schema)


class _Editor:
    """Applies the audit of one conversation to its turns as they arrive."""

    def __init__(self, conversation: int | None, audit: str):
        self.conversation, self.audit, self.at, self.state, self.position = conversation, audit, 0, START, 0

    def _spoken(self, role: str, text: str, edit: str) -> tuple:
        self.position += 1
        return self.conversation, self.position - 1, role, text, edit

    def _new_role(self) -> str:
        self.state = _next_role(self.state)
        return "user" if self.state == USER else "assistant"

    def inserts(self) -> Iterator[tuple]:
        while self.audit[self.at : self.at + 1] == "I":
            self.at += 1
            yield self._spoken(self._new_role(), "", "I")

    def turn(self, role: str, text: str) -> Iterator[tuple]:
        yield from self.inserts()
        edit = self.audit[self.at]
        self.at += 1
        if edit == "K":
            self.state = START + 1 + ROLES.index(role[0])
            yield self._spoken(role, text, edit)
        elif edit == "R":
            yield self._spoken(self._new_role(), text, edit)


REPAIRED = "conv_id long, position long, role string, text string, edit string"


def repair(conversations: DataFrame, assessed: DataFrame) -> DataFrame:
    """(conv_id, position, role, text, edit) of every turn after the edits of :func:`assess`.

    Inserted turns have an empty text. Each conversation's turns are neighbours, in order, in one
    partition, and are passed on one by one, so that a conversation of any length fits. A
    conversation whose turns are all deleted has no rows.
    """
    turns = _turns(conversations).withColumn("is_turn", F.lit(True))
    audits = assessed.select("conv_id", F.col("audit").alias("text"), F.lit(False).alias("is_turn"))
    together = turns.withColumn("conv_id", F.col("conv_id").cast("long")).unionByName(audits, allowMissingColumns=True)
    order = ["conv_id", "is_turn", "turn", "role", "digest"]
    ready = together.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "is_turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        editor = None
        for batch in batches:
            rows: list[tuple] = []
            for conversation, is_turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if is_turn:
                    rows += editor.turn(role, text)
                else:
                    rows += editor.inserts() if editor else ()
                    editor = _Editor(conversation, text)
            yield _batch(rows)
        yield _batch(list(editor.inserts()) if editor else [])

    return ready.mapInArrow(run, REPAIRED)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [c.split()[0] for c in REPAIRED.split(", ")])


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): SHA-256 of each repaired conversation as lines of ``role:text``.

    Takes the direct result of :func:`repair`, whose partitions hold whole conversations.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conversation, position, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "position", "role", "text"))):
                if position == 0:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conversation, hashlib.sha256()
                digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield _digests(done)
        yield _digests([(current, digest.hexdigest())] if digest else [])

    def _digests(done: list[tuple]) -> pa.RecordBatch:
        ids, digests = zip(*done) if done else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], ["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(run, "conv_id long, repaired_sha256 string")


def repaired_conversations(conversations: DataFrame) -> DataFrame:
    """The assessment of every conversation with the SHA-256 of its repaired form."""
    assessed = staged(assess(conversations), "conversation-audits")
    digests = transcript_digests(repair(conversations, assessed)).withColumnRenamed("conv_id", "repaired_id")
    joined = assessed.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left")
    return joined.select(*assessed.columns, F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))
