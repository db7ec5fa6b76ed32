"""Fill-in-the-middle forms, removal of repeats and conversation repair against brute force."""

import hashlib
import heapq
import random
import re

import numpy as np
import pytest

from quarry.llm import conversations, fill_in_middle, repeated_text, suffixes

DOCUMENTS = "doc_id long, text string, id int, place string"


def middle_form(number, text):
    """(n, form, prefix_chars, middle_chars, output) of a text, unit by unit."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if number is None else number}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    before, middle, after = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(before), len(middle), f"<S>{after}<P>{before}<M>{middle}"
    return len(units), "psm", len(before), len(middle), f"<P>{before}<S>{after}<M>{middle}"


def test_middle_filling_matches_a_loop_over_units(spark):
    draw = random.Random(1)
    texts = ["".join(draw.choices(["word", "Ab", " ", "\n", "\0", "é", "猫", "\U0001f600", "<", "1", "\r"], k=draw.randint(1, 60))) for _ in range(150)]
    texts += [None, "", "a", "<P> is a mark", "ends with <M>", "<S", "word " * 300_000]
    rows = [(i, t, 7, "x") for i, t in enumerate(texts)] + [(None, "no id", None, None), (3, texts[3], 7, "x")]
    made = fill_in_middle.rearrange(spark.createDataFrame(rows, DOCUMENTS))
    got = made.withColumn("text", fill_in_middle.restored(made["output"], made["form"])).collect()
    wanted = [(i, *middle_form(i, t or ""), t or "") for i, t, *_ in rows]
    assert sorted(map(tuple, got), key=str) == sorted(wanted, key=str)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle.rearrange(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_equal_strings_share_a_class():
    draw = random.Random(2)
    for length in (1, 2, 5, 16):
        texts = ["".join(draw.choices("ab", k=draw.randint(0, 50))) for _ in range(8)]
        symbols = np.concatenate([[*(ord(c) for c in t), 0] for t in texts])
        classes, at, seen = suffixes.prefix_classes(symbols, length), 0, {}
        for text in texts:
            for k in range(len(text) - length + 1):
                seen.setdefault(text[k : k + length], set()).add(int(classes[at + k]))
            at += len(text) + 1
        assert all(len(found) == 1 for found in seen.values())
        assert len(set().union(*seen.values())) == len(seen)


def without_repeats(texts, length):
    """(n_bytes, removed, kept) of texts in order, looking up every string of ``length`` bytes."""
    seen, results = set(), []
    for text in texts:
        covered = np.zeros(len(text), bool)
        for k in range(len(text) - length + 1):
            if text[k : k + length] in seen:
                covered[k : k + length] = True
            seen.add(text[k : k + length])
        borders = np.flatnonzero(np.diff(np.concatenate([[0], covered, [0]]))).tolist()
        results.append((len(text), list(zip(borders[::2], borders[1::2])), bytes(b for b, c in zip(text, covered) if not c)))
    return results


@pytest.mark.parametrize("together", [repeated_text.STRETCHES_TOGETHER, 1])
def test_removed_bytes_match_a_search_for_every_string(spark, monkeypatch, together):
    monkeypatch.setattr(repeated_text, "STRETCHES_TOGETHER", together)
    draw = random.Random(3)
    prose = lambda size: "".join(draw.choices("etaoin shrdlu\n\0é", k=size))
    shared = [prose(size) for size in (99, 100, 130, 400)]
    texts = [prose(draw.randint(0, 300)) + draw.choice(shared) + prose(draw.randint(0, 80)) for _ in range(60)]
    texts += [texts[5], shared[1], shared[0], None, "", "=" * 250, "ab" * 180, prose(70_000) + shared[3], "x" + texts[7][3:]]
    rows = [(i * 3, t, 7, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:3] + [(None, shared[2], 1, None)], DOCUMENTS).repartition(5)
    found = repeated_text.remove_repeats(docs).collect()
    got = {r.id: (r.n_bytes, [tuple(x) for x in r.removed], bytes(r.kept)) for r in found}
    wanted = without_repeats([shared[2].encode(), *((t or "").encode() for t in texts)], 100)
    assert got == dict(zip([None, *(i * 3 for i in range(len(texts)))], wanted))
    assert len(found) == len(rows) + 4


def test_texts_of_one_id_are_cut_apart(spark):
    passage = "".join(random.Random(4).choices("etaoin shrdlu", k=200))
    docs = spark.createDataFrame([(1, "first " + passage, 0, ""), (1, passage + " second", 0, "")], DOCUMENTS)
    assert sorted(len(r.kept) for r in repeated_text.remove_repeats(docs).collect()) in ([6, 207], [7, 206])
    assert repeated_text.remove_repeats(docs.limit(0)).count() == 0


def cheapest(initials, faults):
    """(cost, audit): the shortest path over turns and states of a dialogue, in plain steps."""
    waiting, done = [(0, "", 0, "")], set()
    while waiting:
        cost, audit, turn, last = heapq.heappop(waiting)
        if turn == len(initials) and last in ("", "a"):
            return cost, audit
        if (turn, last) in done:
            continue
        done.add((turn, last))
        wanted = "a" if last == "u" else "u"
        steps = [(5, "I", turn, wanted)]
        if turn < len(initials):
            steps.append((2, "D", turn + 1, last))
            if faults[turn] not in ("blank", "duplicate"):
                extra = 5 * (faults[turn] == "truncated")
                steps.append((extra + 1, "R", turn + 1, wanted))
                if initials[turn] == wanted or (initials[turn], last) == ("s", ""):
                    steps.append((extra, "K", turn + 1, initials[turn]))
        for more, edit, *place in steps:
            heapq.heappush(waiting, (cost + more, audit + edit, *place))


def repaired_by_hand(turns):
    """The whole row of a conversation from its (turn, role, text) in order."""
    seen, faults = set(), []
    for _, role, text in turns:
        spoken = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not spoken else "duplicate" if (role, text) in seen else "" if spoken[-1] in ".!?" else "truncated")
        seen.add((role, text))
    numbers = [t for t, *_ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [role[:1] or "-" for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit = cheapest(initials, faults)
    lines, left, last = [], iter(turns), ""
    for edit in audit:
        _, role, text = (None, "", "") if edit == "I" else next(left)
        if edit != "D":
            role = role if edit == "K" else "assistant" if last == "u" else "user"
            last = role[0]
            lines.append(f"{role}:{text}")
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_repairs_are_the_cheapest(spark):
    draw = random.Random(5)
    # Made-up chat turns.
    says = ["Hello.", "What is it?", "Fine!", "and then", "", " \n", "No. ", " ", "Well.\x0b"]
    talks = {c: [(t, draw.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]), draw.choice(says)) for t in range(draw.randint(1, 12))] for c in range(200)}
    talks[300] = [(None, "user", "Hello."), (4, "user", "Hello."), (9, "assistant", "Fine!")]
    talks[301] = [(None, "user", "Hello.")]
    talks[302] = [(t, "user" if t % 2 else "system", f"Turn {t // 3}.") for t in range(9000)]
    talks[None] = [(1, "user", "Hello."), (2, "assistant", "Hello.")]
    rows = [(c, t, role, text or None, 5) for c, turns in talks.items() for t, role, text in turns]
    draw.shuffle(rows)
    found = conversations.repaired_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, digest int"))
    assert {r.conv_id: tuple(r)[1:] for r in found.collect()} == {c: repaired_by_hand(turns) for c, turns in talks.items()}
    assert conversations.repaired_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_repeated_rows_are_duplicates(spark):
    rows = [(1, 1, "user", "Hello.")] * 3 + [(1, 2, "assistant", " ")] * 2
    row = conversations.assess(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).first()
    assert (row.duplicate, row.blank, row.illegal, row.cost, row.audit) == (2, 2, 3, 10, "DDDDD")


def test_grammar_repeats_no_pair():
    draw = np.random.default_rng(6)
    sequences = [draw.integers(0, 4, size) for size in (1, 2, 40, 300, 300)] + [np.zeros(77, int)]
    rules, shortened = conversations.grammar(sequences, 4)

    def spelled(symbol):
        return [symbol] if symbol < 4 else [s for part in rules[symbol - 4] for s in spelled(part)]

    assert [[s for symbol in left[left >= 0] for s in spelled(int(symbol))] for left in shortened] == [s.tolist() for s in sequences]
