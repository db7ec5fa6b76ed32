"""Properties of the column expressions against plain-Python statements of the same rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions.keys import canonical_whole_number, model_key
from quarry.functions.tokens import tokens

SEPARATORS = " \t\n\r\f"
WHITE = " \t\n\x0b\f\r"


def python_whole(text):
    """The integer a whole-number text spells, or None."""
    m = re.fullmatch(f"[{re.escape(WHITE)}]*([+-]?[0-9]+)[{re.escape(WHITE)}]*", text or "")
    return int(m.group(1)) if m else None


def python_key(text):
    value = python_whole(text)
    return value if value is not None and -(2**63) <= value < 2**63 else None


def python_tokens(text):
    return [t for t in re.split(f"[{re.escape(SEPARATORS)}]+", text or "") if t]


texts = st.lists(
    st.one_of(
        st.none(),
        st.from_regex(r"[ \t]{0,2}[+-]?0{0,3}[0-9]{1,6}[ \t]{0,2}", fullmatch=True),
        st.text(alphabet=st.sampled_from(list("0123456789+-.xX \t ab")), max_size=8),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_model_key_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "m string")
    got = [tuple(r) for r in df.select(model_key(F.col("m")), canonical_whole_number(F.col("m"))).collect()]
    assert [g[0] for g in got] == [python_key(v) for v in values]
    assert [g[1] for g in got] == [None if python_whole(v) is None else str(python_whole(v)) for v in values]


lines = st.lists(
    st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("aA,é \t\n\r\f  xy")), max_size=30)),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=lines)
def test_tokens_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(tokens(F.col("t"))).collect()]
    assert got == [python_tokens(v) for v in values]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ids=st.lists(st.integers(min_value=-(2**63), max_value=2**63 - 1), min_size=1, max_size=50))
def test_hash_bucket_matches_python_md5(spark, ids):
    import hashlib

    from quarry.functions.hashing import hash_bucket

    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    got = [r[0] for r in df.select(hash_bucket(F.col("id"))).collect()]
    expected = [int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100 for i in ids]
    assert got == expected


def _render(fields):
    def one(text):
        return '"' + text.replace('"', '""') + '"' if (";" in text or '"' in text) else text

    return ";".join(one(f) for f in fields)


field_lists = st.lists(
    st.lists(st.text(alphabet=st.sampled_from(list('ab ;"é7.,')), max_size=6), min_size=1, max_size=20),
    min_size=1,
    max_size=30,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=field_lists)
def test_export_split_matches_the_written_fields(spark, lines):
    from quarry.sources.exports import FIELD_NAMES, field_count, text_fields

    df = spark.createDataFrame([(_render(f),) for f in lines], "line string")
    got = df.select(field_count(F.col("line")).alias("n"), text_fields(F.col("line")).alias("f")).collect()
    for fields, row in zip(lines, got):
        assert row.n == len(fields)
        expected = [(v if v != "" else None) for v in fields[: len(FIELD_NAMES)]]
        expected += [None] * (len(FIELD_NAMES) - len(expected))
        assert list(row.f) == expected
