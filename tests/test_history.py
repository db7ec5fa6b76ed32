"""Listing history, folder loads and daily summaries against a plain-Python reading of the same files."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from quarry.jobs import export_folder_load, listing_history
from quarry.jobs.common import Outputs
from quarry.operators.cleaning import STORED_COLUMNS
from quarry.plans import history
from quarry.sources.exports import FIELD_NAMES, parse_export
from quarry.workspace import fresh_folder
from tests import export_python_reading as ref


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def case(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, ref.load(data_dir)


def dated(rows):
    """{id: [(date, values)]} in order of date, the last arrival of each date."""
    best = {}
    for r in rows:
        if r["values"]["id"] is not None:
            order = (r["received_at"], r["file_name"], r["line_no"])
            days = best.setdefault(r["values"]["id"], {})
            day = ref.snapshot(r["file_name"])
            if day not in days or order > days[day][0]:
                days[day] = (order, r["values"])
    return {i: [(day, days[day][1]) for day in sorted(days)] for i, days in best.items()}


def plain(values):
    return tuple("NaN" if v != v else v for v in values)


def expected_history(rows):
    wanted = set()
    for found in dated(rows).values():
        changes = [f for k, f in enumerate(found) if not k or plain(f[1].values()) != plain(found[k - 1][1].values())]
        for (day, values), after in zip(changes, [*changes[1:], (None, None)]):
            wanted.add((values["id"], day, after[0], *plain(values[n] for n in FIELD_NAMES[1:])))
    return wanted


def test_history_matches_python_reading(spark, case):
    data_dir, rows = case
    got = [plain(r) for r in history.listing_history(spark, data_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_history(rows)


def test_history_is_the_same_in_any_order_of_files(spark, odd_dir):
    export = spark.read.parquet(f"{odd_dir}/listing_export.parquet")
    wanted = expected_history(ref.load(odd_dir))
    late_first = [export.where("crc32(file_name) % 3 = 2"), export.where("crc32(file_name) % 3 = 0"), export.where("crc32(file_name) % 3 < 2")]
    outputs = Outputs(spark, f"{fresh_folder(spark, 'history-test')}/out", f"history_{uuid.uuid4().hex}")
    for part in late_first:
        table = listing_history.run(spark, parse_export(part), outputs)
    assert {plain(r) for r in table.select(*listing_history.HISTORY_COLUMNS).collect()} == wanted
    failing = parse_export(export).withColumn("name", F.expr("IF(id > 0, raise_error('stopped'), name)"))
    with pytest.raises(Exception, match="stopped"):
        listing_history.run(spark, failing, outputs)
    assert {plain(r) for r in spark.table(outputs.name("listing_history")).select(*listing_history.HISTORY_COLUMNS).collect()} == wanted


def test_daily_summaries_match_a_recomputation_of_each_day(spark, case):
    data_dir, rows = case
    days = [ref.snapshot(r["file_name"]) for r in rows]
    wanted = {}
    for number in range((max(days) - min(days)).days + 1):
        day = min(days) + dt.timedelta(number)
        for found in dated(rows).values():
            held = [values for since, values in found if since <= day]
            if held and all(held[-1][c] is not None for c in STORED_COLUMNS) and held[-1]["availability_365"] > 15:
                wanted.setdefault((day, held[-1]["neighbourhood_group"]), []).append(held[-1]["price"])
    got = {(r.as_of, r.neighbourhood_group): tuple(r)[2:] for r in history.price_distribution_backfill(spark, data_dir).collect()}
    assert got.keys() == wanted.keys()
    for key, prices in wanted.items():
        assert got[key] == (pytest.approx(sum(prices) / len(prices)), min(prices), max(prices), len(prices))


def test_few_nodes_cover_any_run_of_days(spark):
    runs = spark.range(17).selectExpr("CAST(id AS int) AS a").crossJoin(spark.range(18).selectExpr("CAST(id AS int) AS b")).where("a < b")
    for row in runs.select("a", "b", history.tree_nodes(runs["a"], runs["b"], 5).alias("nodes")).collect():
        covered = [day for n in row.nodes for day in range(n.place << n.level, (n.place + 1) << n.level)]
        assert sorted(covered) == list(range(row.a, row.b)) and len(row.nodes) <= 8


# Made-up export files: different line ends, blank lines, a header alone, quoted separators.
HEADER = ";".join(FIELD_NAMES)
FILES = {
    "exports/2026-01-01/batch-1.csv": f"{HEADER}\n1;\"A; \"\"b\"\"\";5\n\n   \n2;Дом\n",
    "exports/2026-01-01/batch-2.csv": f"{HEADER}\r\n3;x;7\r\n4;y;;;;;;;;12\r\n",
    "exports/2026-01-02/batch-1.csv": f"{HEADER}\r5;z\r",
    "exports/2026-01-03/batch-1.csv": f"{HEADER}\n",
}


def test_folder_loads_take_each_file_once(spark, tmp_path):
    folder, output = tmp_path / "in", str(tmp_path / "out")
    for name, text in FILES.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode("cp1251"))
        if name.endswith("-01/batch-2.csv"):
            continue
        export_folder_load.run(spark, str(folder), output)
    assert export_folder_load.run(spark, str(folder), output) == 0
    got = sorted((r.file_name[8:], str(r.snapshot_date), r.id, r.name, r.host_id) for r in export_folder_load.read_loaded(spark, output).collect())
    assert got == [
        ("2026-01-01/batch-1.csv", "2026-01-01", 1, 'A; "b"', 5), ("2026-01-01/batch-1.csv", "2026-01-01", 2, "Дом", None),
        ("2026-01-01/batch-2.csv", "2026-01-01", 3, "x", 7), ("2026-01-01/batch-2.csv", "2026-01-01", 4, "y", None),
        ("2026-01-02/batch-1.csv", "2026-01-02", 5, "z", None),
    ]


def test_a_stopped_folder_load_is_repeated_whole(spark, tmp_path, monkeypatch):
    folder, output = tmp_path / "in", str(tmp_path / "out")
    (folder / "exports/2026-01-01").mkdir(parents=True)
    (folder / "exports/2026-01-01/batch-1.csv").write_text(f"{HEADER}\n1;a\n")
    with monkeypatch.context() as stopped:
        # The application stops while it writes its rows.
        read = export_folder_load.read_export_files
        stopped.setattr(export_folder_load, "read_export_files", lambda *a: read(*a).withColumn("name", F.raise_error(F.lit("stopped")).cast("string")))
        with pytest.raises(Exception, match="stopped"):
            export_folder_load.run(spark, str(folder), output)
    assert export_folder_load.run(spark, str(folder), output) == 1
    assert export_folder_load.read_loaded(spark, output).count() == 1
