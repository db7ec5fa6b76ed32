import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from quarry.jobs.common import Outputs
from quarry.plans import exports as q
from quarry.sources.exports import FIELD_NAMES, decimal_number, parse_export, whole_number
from tests import export_python_reading as ref


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def case(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, ref.load(data_dir)


def test_file_load_matches_python_reading(spark, case):
    data_dir, rows = case
    got = {}
    for r in q.listing_file_load(spark, data_dir).collect():
        got.setdefault((r.file_name, r.line_no), []).append(r)
    expected = {}
    for r in rows:
        expected.setdefault((r["file_name"], r["line_no"]), []).append(r)
    assert got.keys() == expected.keys()
    for key, versions in expected.items():
        assert len(got[key]) == len(versions)
        spark_row = got[key][0].asDict()
        for name in FIELD_NAMES:
            assert ref.same(spark_row[name], versions[0]["values"][name]), (key, name, spark_row[name], versions[0]["values"][name])


def test_quarantine_matches_python_reading(spark, case):
    data_dir, rows = case
    expected = {(r["file_name"], r["line_no"], p) for r in rows for p in r["problems"]}
    got = [tuple(r) for r in q.export_quarantine(spark, data_dir).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected


def test_published_lines_and_listings_are_replaced_by_a_second_run(spark, case, tmp_path):
    data_dir, rows = case
    export, listings = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("listing_export", "listings"))
    outputs = Outputs(spark, str(tmp_path), f"twice_{uuid.uuid4().hex}")
    for _ in range(2):
        q.publish_quarantine(export, outputs)
        merged = q.publish_current_listings(listings, export, outputs)
    before = sorted(merged.drop("latitude").collect(), key=lambda r: r.id)
    merged = q.publish_current_listings(merged, export, outputs)
    assert sorted(merged.drop("latitude").collect(), key=lambda r: r.id) == before
    raw = {(r.file_name, r.line_no): r.raw for r in export.collect()}
    failing = {(r["file_name"], r["line_no"]) for r in rows if r["problems"]}
    bad = spark.table(outputs.name("export_quarantine")).collect()
    assert {(r.file_name, r.line_no) for r in bad} == failing
    assert all(r.raw == raw[r.file_name, r.line_no] for r in bad)
    good = spark.table(outputs.name("accepted_lines"))
    assert good.columns == export.columns
    accepted = export.where("line_no > 0").collect()
    assert good.count() == sum((r.file_name, r.line_no) not in failing for r in accepted)
    assert merged.count() == merged.select("id").distinct().count() > 0


def test_latest_state_matches_python_reading(spark, case):
    data_dir, rows = case
    expected = ref.latest(rows)
    got = {r.id: r.asDict() for r in q.export_latest_state(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    for key, (snap, values) in expected.items():
        assert got[key]["snapshot_date"] == snap
        for name in FIELD_NAMES:
            assert ref.same(got[key][name], values[name]), (key, name)


def test_late_files_and_daily_counts(spark, case):
    data_dir, rows = case
    import pyarrow.parquet as pq

    table = pq.read_table(f"{data_dir}/listing_export.parquet").to_pylist()
    arrival = {}
    for r in table:
        arrival[r["file_name"]] = min(arrival.get(r["file_name"], r["received_at"]), r["received_at"])
    late = {}
    for name, at in arrival.items():
        end = dt.datetime.combine(ref.snapshot(name) + dt.timedelta(days=1), dt.time())
        hours = (at - end).total_seconds() / 3600
        if hours > 24:
            late[name] = hours
    got = {r.file_name: r.hours_late for r in q.late_export_files(spark, data_dir).collect()}
    assert got.keys() == late.keys()
    for name in got:
        assert abs(got[name] - late[name]) < 1e-9

    per_date = {}
    for r in table:
        d = per_date.setdefault(ref.snapshot(r["file_name"]), {"files": set(), "lines": set(), "ids": set()})
        d["files"].add(r["file_name"])
        if r["line_no"] > 0:
            d["lines"].add((r["file_name"], r["line_no"]))
    for r in rows:
        if r["values"]["id"] is not None:
            per_date[ref.snapshot(r["file_name"])]["ids"].add(r["values"]["id"])
    got = {r.snapshot_date: r for r in q.export_daily_counts(spark, data_dir).collect()}
    assert got.keys() == per_date.keys()
    for day, d in per_date.items():
        row = got[day]
        assert (row.files, row.lines, row.listings) == (len(d["files"]), len(d["lines"]), len(d["ids"]))
        assert row.late_files == sum(1 for f in d["files"] if f in late)


def test_snapshot_merge_and_price_changes(spark, case):
    data_dir, rows = case
    import pyarrow.parquet as pq

    snapshot = {r["id"]: r for r in pq.read_table(f"{data_dir}/listings.parquet").to_pylist()}
    newest = ref.latest(rows)
    merged = {r.id: r.asDict() for r in q.listing_snapshot_merge(spark, data_dir).collect()}
    assert merged.keys() == snapshot.keys() | newest.keys()
    for key, row in merged.items():
        source = newest[key][1] if key in newest else snapshot[key]
        for name in FIELD_NAMES:
            assert ref.same(row[name], source[name]), (key, name)
    changes = {r.id: (r.old_price, r.new_price, r.change) for r in q.price_changes(spark, data_dir).collect()}
    expected = {}
    for key, (_, values) in newest.items():
        if key in snapshot and snapshot[key]["price"] is not None and values["price"] is not None:
            if snapshot[key]["price"] != values["price"]:
                expected[key] = (snapshot[key]["price"], values["price"], values["price"] - snapshot[key]["price"])
    assert changes == expected


def test_field_quality_matches_python_reading(spark, case):
    data_dir, rows = case
    kinds = dict(ref.FIELDS)
    expected = {}
    for r in rows:
        fields = ref.split(r["line"])
        padded = fields + [None] * (len(ref.FIELDS) - len(fields))
        for i, (name, kind) in enumerate(ref.FIELDS):
            text = padded[i]
            if text in (None, ""):
                state = "empty"
            elif kind == "whole":
                state = "valid" if ref.WHOLE.match(text) else "malformed"
            elif kind == "decimal":
                state = "valid" if ref.DECIMAL.match(text) else "malformed"
            elif kind == "date":
                state = "valid" if ref.typed(name, kind, text) is not None else "malformed"
            else:
                state = "valid"
            key = (ref.snapshot(r["file_name"]), name)
            counts = expected.setdefault(key, {"lines": 0, "empty": 0, "malformed": 0, "valid": 0})
            counts["lines"] += 1
            counts[state] += 1
    got = {(r.snapshot_date, r.column_name): {"lines": r.lines, "empty": r.empty, "malformed": r.malformed, "valid": r.valid}
           for r in q.export_field_quality(spark, data_dir).collect()}
    assert kinds and got == expected


SQL_CASES = [
    (q.listing_file_load, q.LISTING_FILE_LOAD_SQL),
    (q.export_latest_state, q.EXPORT_LATEST_STATE_SQL),
    (q.listing_snapshot_merge, q.LISTING_SNAPSHOT_MERGE_SQL),
    (q.price_changes, q.PRICE_CHANGES_SQL),
    (q.late_export_files, q.LATE_EXPORT_FILES_SQL),
    (q.export_daily_counts, q.EXPORT_DAILY_COUNTS_SQL),
    (q.export_quarantine, q.EXPORT_QUARANTINE_SQL),
    (q.export_file_profile, q.EXPORT_FILE_PROFILE_SQL),
    (q.export_field_quality, q.EXPORT_FIELD_QUALITY_SQL),
    (q.listing_price_history, q.LISTING_PRICE_HISTORY_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[f.__name__ for f, _ in SQL_CASES])
def test_matches_sql(spark, case, query, sql):
    from tests.oracle import assert_same

    data_dir, _ = case
    assert_same(query(spark, data_dir), data_dir, sql)


def test_export_files_read_like_export_lines(spark, case, tmp_path):
    import collections
    import os

    import pyarrow.parquet as pq

    from quarry.sources.exports import read_export_files

    data_dir, _ = case
    table = pq.read_table(f"{data_dir}/listing_export.parquet").to_pylist()
    files = collections.defaultdict(dict)
    for r in table:
        files[r["file_name"]][r["line_no"]] = r["raw"]
    for name, lines in files.items():
        path = tmp_path / name
        os.makedirs(path.parent, exist_ok=True)
        path.write_bytes(b"".join(lines[i] + b"\n" for i in sorted(lines)))
    from_files = collections.Counter(
        (os.path.relpath(r.file_name.removeprefix("file:"), tmp_path),) + tuple(repr(v) for v in r[1:])
        for r in read_export_files(spark, str(tmp_path)).collect()
    )
    distinct_lines = {(r["file_name"], r["line_no"]) for r in table if r["line_no"] != 0}
    from_lines = collections.Counter(
        (r.file_name,) + tuple(repr(v) for v in r[2:])
        for r in q.listing_file_load(spark, data_dir).dropDuplicates(["file_name", "line_no"]).collect()
    )
    assert sum(from_lines.values()) == len(distinct_lines)
    assert from_files == from_lines


def test_snapshot_merge_is_idempotent(spark, sf001, tmp_path):
    merged = q.listing_snapshot_merge(spark, sf001)
    merged.write.parquet(str(tmp_path / "listings.parquet"))
    spark.read.parquet(f"{sf001}/listing_export.parquet").write.parquet(str(tmp_path / "listing_export.parquet"))
    again = q.listing_snapshot_merge(spark, str(tmp_path))

    def rows(df):
        return sorted(repr(tuple(r)) for r in df.collect())

    assert rows(again) == rows(merged)


def test_very_long_quoted_name(spark, tmp_path):
    # A made-up line whose name holds a million characters, separators and doubled quotes among them.
    name = 'ab;c""' * 170_000
    line = f'7;"{name}";1;h;g;n;1.5;2.5;r;100;1;0;;;1;30'
    row = ("exports/2026-01-01/batch-1.csv", 1, dt.datetime(2026, 1, 1, 5), line.encode("cp1251"))
    frame = spark.createDataFrame([row], "file_name string, line_no int, received_at timestamp, raw binary")
    frame.write.parquet(str(tmp_path / "listing_export.parquet"))
    assert q.listing_file_load(spark, str(tmp_path)).first()["name"] == name.replace('""', '"')
    assert q.export_quarantine(spark, str(tmp_path)).count() == 0


def test_numbers_are_read_by_one_match_and_a_cast(spark):
    texts = ["+007", "-0", " 12\x0b", "\t5\n", "99999999999", "1.5", "-.5e-3 ", "5.", "", "1 2", "1d", "NaN", None]
    read = [whole_number(F.col("t"), "int").alias("i"), decimal_number(F.col("t")).alias("d")]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, t string").select("n", *read)
    assert [r.i for r in found.sort("n").collect()] == [7, 0, 12, 5] + [None] * 9
    assert [r.d for r in found.sort("n").collect()] == [7.0, 0.0, 12.0, 5.0, 99999999999.0, 1.5, -0.0005, 5.0] + [None] * 5
    assert "regexp_extract" not in str(read)


def test_typed_lines_do_not_count_their_fields(spark, sf001):
    parsed = parse_export(spark.read.parquet(f"{sf001}/listing_export.parquet"))
    assert "regexp_replace" not in parsed._jdf.queryExecution().optimizedPlan().toString()
