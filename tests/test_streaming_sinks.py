import pytest

from quarry.sources.published import publish_table
from quarry.streaming.changes import append_changes, compact, read_changes
from quarry.streaming.common import (
    file_stream,
    overwrite_each_batch,
    read_published,
    run_until_done,
    start,
    upsert_each_batch,
)


def test_upsert_sink_survives_a_replayed_batch(spark, tmp_path):
    out = str(tmp_path / "table")
    write = upsert_each_batch(out, "id")
    schema = "id bigint, v string"
    write(spark.createDataFrame([(1, "a"), (2, "b")], schema), 0)
    write(spark.createDataFrame([(2, "B"), (3, "c")], schema), 1)
    # The same batch again, as after a failure before its commit.
    write(spark.createDataFrame([(2, "B"), (3, "c")], schema), 1)
    assert sorted(map(tuple, read_published(spark, out).collect())) == [(1, "a"), (2, "B"), (3, "c")]
    write(spark.createDataFrame([(1, "A")], schema), 2)
    write(spark.createDataFrame([(4, "d")], schema), 4)
    assert sorted(map(tuple, read_published(spark, out).collect())) == [(1, "A"), (2, "B"), (3, "c"), (4, "d")]


def test_upsert_sink_replays_the_first_batch(spark, tmp_path):
    out = str(tmp_path / "table")
    write = upsert_each_batch(out, "id")
    batch = spark.createDataFrame([(1, "a")], "id bigint, v string")
    write(batch, 0)
    write(batch, 0)
    assert [tuple(r) for r in read_published(spark, out).collect()] == [(1, "a")]


def test_replacing_sink_keeps_the_last_table_when_a_batch_stops_half_way(spark, tmp_path):
    out = str(tmp_path / "table")
    write = overwrite_each_batch(out)
    write(spark.range(3), 0)
    write(spark.range(5), 1)
    # A result that fails while it is written, as when an application is stopped.
    failing = spark.range(9).selectExpr("IF(id < 8, id, raise_error('stopped')) AS id")
    with pytest.raises(Exception, match="stopped"):
        write(failing, 2)
    assert read_published(spark, out).count() == 5
    write(spark.range(9), 2)
    assert read_published(spark, out).count() == 9


def _published(spark, output):
    return sorted(map(tuple, read_published(spark, output).collect()))


def _current(spark, output):
    return sorted(map(tuple, read_changes(spark, output, "id").collect()))


@pytest.mark.parametrize("make_sink,read", [(lambda out: upsert_each_batch(out, "id"), _published), (append_changes, _current)], ids=["table", "log"])
def test_a_new_checkpoint_over_an_old_table_loses_nothing(spark, tmp_path, make_sink, read):
    def _replayed(spark, source, output, checkpoint):
        stream = file_stream(spark, source, "id bigint, v string", files_per_batch=1)
        run_until_done(start(stream, checkpoint, make_sink(output), "append"))
        return read(spark, output)

    source, output = str(tmp_path / "source"), str(tmp_path / "table")
    for rows in ([(0, "old"), (1, "old"), (2, "x")], [(0, "new"), (1, "new"), (3, "y")]):
        spark.createDataFrame(rows, "id bigint, v string").coalesce(1).write.mode("append").parquet(source)
    first = _replayed(spark, source, output, str(tmp_path / "first"))
    again = _replayed(spark, source, output, str(tmp_path / "second"))
    clean = _replayed(spark, source, str(tmp_path / "clean"), str(tmp_path / "third"))
    assert first == again == clean and len(clean) == 4
    spark.createDataFrame([(2, "z")], "id bigint, v string").coalesce(1).write.mode("append").parquet(source)
    assert _replayed(spark, source, output, str(tmp_path / "second")) == [(i, "z" if i == 2 else v) for i, v in clean]


def test_a_replaced_table_can_be_its_own_input(spark, tmp_path):
    name, path = "own_input", str(tmp_path / "table")
    publish_table(spark.range(3), name, path)
    for _ in range(3):
        publish_table(spark.table(name).selectExpr("id + 1 AS id"), name, path)
    assert sorted(r.id for r in spark.table(name).collect()) == [3, 4, 5]
    failing = spark.table(name).selectExpr("IF(id < 5, id, raise_error('stopped')) AS id")
    with pytest.raises(Exception, match="stopped"):
        publish_table(failing, name, path)
    assert read_published(spark, path).count() == spark.table(name).count() == 3
    assert publish_table(spark.range(2).selectExpr("id", "'a' AS v"), name, path).columns == ["id", "v"]


def test_a_log_of_changes_holds_only_what_changed(spark, tmp_path):
    out, schema = str(tmp_path), "id bigint, v string"
    write = append_changes(out)
    write(spark.createDataFrame([(1, "a"), (2, "b")], schema), 0)
    for _ in range(2):  # the same batch again, as after a failure before its commit
        write(spark.createDataFrame([(2, None), (3, "c")], schema), 1)
    assert _current(spark, out) == [(1, "a"), (2, None), (3, "c")]
    assert spark.read.parquet(f"{out}/changes/None/1").count() == 2
    for _ in range(2):
        compact(spark, out, "id")
        assert _current(spark, out) == [(1, "a"), (2, None), (3, "c")]
    write(spark.createDataFrame([(1, "A")], schema), 2)
    failing = spark.createDataFrame([(3, "x")], schema).selectExpr("id", "raise_error('stopped') AS v")
    with pytest.raises(Exception, match="stopped"):
        write(failing, 3)
    assert _current(spark, out) == [(1, "A"), (2, None), (3, "c")]
