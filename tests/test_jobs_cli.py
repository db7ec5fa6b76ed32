"""The applications run on their own, from input locations to published tables."""

import os
import subprocess
import sys

import pyarrow.parquet as pq

from quarry.streaming.changes import read_changes

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(module: str, *args: str, cwd: str | None = None) -> None:
    env = dict(os.environ, PYSPARK_SUBMIT_ARGS="--master local[2] --conf spark.ui.enabled=false pyspark-shell", PYTHONPATH=REPO)
    subprocess.run([sys.executable, "-m", module, *args], check=True, env=env, cwd=cwd, timeout=600)


def test_maker_coverage_application(tmp_path):
    (tmp_path / "product").mkdir()
    (tmp_path / "pc").mkdir()
    (tmp_path / "product" / "part-0.csv").write_text(
        "A,1232,PC\nA,1233,PC\nB,1121,PC\nE,1260,PC\nE,2112,PC\nC,1750,Laptop\nD,\\N,PC\n", encoding="utf-8"
    )
    (tmp_path / "pc" / "part-0.csv").write_text(
        "1,1232,500,64,5,12x,600\n2,1121,750,128,14,40x,850\n3,1233,500,64,5,12x,600\n4,1260,500,32,10,12x,350\n",
        encoding="utf-8",
    )
    out = tmp_path / "out"
    for _ in range(2):
        _run(
            "quarry.jobs.maker_coverage", "--product", str(tmp_path / "product"), "--stock", str(tmp_path / "pc"),
            "--output", str(out), cwd=str(tmp_path),
        )
    makers = sorted(pq.read_table(str(out / "pc_makers")).column("maker").to_pylist())
    assert makers == ["A", "B", "D"]


def test_word_count_application(tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text(" a  A a, a\nb\r\n\n", encoding="utf-8")
    _run("quarry.jobs.word_count", "--input", str(tmp_path / "in"), "--output", str(tmp_path / "out"), cwd=str(tmp_path))
    lines = []
    for name in sorted(os.listdir(tmp_path / "out")):
        if name.startswith("part-"):
            lines += (tmp_path / "out" / name).read_text(encoding="utf-8").splitlines()
    assert sorted(lines) == sorted(["a\t2", "A\t1", "a,\t1", "b\t1"])


def test_stream_application_resumes_from_checkpoint(spark, tmp_path):
    import pyarrow as pa

    source = tmp_path / "source"
    source.mkdir()
    # Made-up text lines arriving in two files, with a restart in between.
    pq.write_table(pa.table({"file_name": ["f", "f"], "line_no": [0, 1], "line": ["a b", "b c"]}), str(source / "1.parquet"))
    args = ["word-counts", "--source", str(source), "--output", str(tmp_path / "out"), "--checkpoint", str(tmp_path / "cp")]
    _run("quarry.jobs.streams", *args, cwd=str(tmp_path))
    pq.write_table(pa.table({"file_name": ["g"], "line_no": [0], "line": ["c c a"]}), str(source / "2.parquet"))
    _run("quarry.jobs.streams", *args, cwd=str(tmp_path))
    counts = {"a": 2, "b": 2, "c": 3}
    assert {r.word: r["count"] for r in read_changes(spark, str(tmp_path / "out"), "word").collect()} == counts
    _run("quarry.jobs.streams", "word-counts", "--compact", "--output", str(tmp_path / "out"), cwd=str(tmp_path))
    assert {r.word: r["count"] for r in read_changes(spark, str(tmp_path / "out"), "word").collect()} == counts


def test_daily_price_application_from_raw_files(tmp_path, data_root):
    # A rerun over the same files must leave the same predictions.
    import collections

    table = pq.read_table(os.path.join(data_root, "odd", "listing_export.parquet")).to_pylist()
    files = collections.defaultdict(dict)
    for r in table:
        files[r["file_name"]][r["line_no"]] = r["raw"]
    for name, lines in files.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(b"".join(lines[i] + b"\n" for i in sorted(lines)))
    args = ["--export", str(tmp_path / "in"), "--export-format", "files", "--model", str(tmp_path / "model"),
            "--output", str(tmp_path / "out")]
    _run("quarry.jobs.price_daily", *args, cwd=str(tmp_path))
    first = pq.read_table(str(tmp_path / "out" / "price_prediction")).to_pylist()
    _run("quarry.jobs.price_daily", *args, cwd=str(tmp_path))
    second = pq.read_table(str(tmp_path / "out" / "price_prediction")).to_pylist()
    def key(row):
        return (row["id"], row["prediction"])

    assert len(first) > 0 and sorted(first, key=key) == sorted(second, key=key)
    assert (tmp_path / "model" / "stages").is_dir()
    assert pq.read_table(str(tmp_path / "out" / "price_distribution")).num_rows > 0


def test_listing_preparation_application(tmp_path, data_root):
    export = os.path.join(data_root, "sf0.01", "listing_export.parquet")
    out = tmp_path / "out"
    args = ["--export", export, "--output", str(out)]
    _run("quarry.jobs.listing_preparation", *args, cwd=str(tmp_path))
    _run("quarry.jobs.listing_preparation", *args, cwd=str(tmp_path))
    summary = pq.read_table(str(out / "price_distribution")).to_pylist()
    assert summary and sum(r["count"] for r in summary) > 0
    handed_off = [p for p in os.listdir(out / "processed_listings") if p.startswith("part-")]
    assert handed_off


def test_preparation_training_and_scoring_as_separate_applications(tmp_path, data_root):
    # Three applications share only files: the hand-off table, the model and the holdout.
    export = os.path.join(data_root, "sf0.01", "listing_export.parquet")
    prep, train, score = tmp_path / "prep", tmp_path / "train", tmp_path / "score"
    _run("quarry.jobs.listing_preparation", "--export", export, "--keep-id", "--output", str(prep), cwd=str(tmp_path))
    _run(
        "quarry.jobs.price_training", "--processed", str(prep / "processed_listings"), "--with-id", "--split", "hash",
        "--model", str(tmp_path / "model"), "--output", str(train), cwd=str(tmp_path),
    )
    _run(
        "quarry.jobs.price_scoring", "--holdout", str(train / "test_data"), "--model", str(tmp_path / "model"),
        "--output", str(score), cwd=str(tmp_path),
    )
    _run(
        "quarry.jobs.price_daily", "--export", export, "--model", str(tmp_path / "daily-model"),
        "--output", str(tmp_path / "daily"), cwd=str(tmp_path),
    )

    def rows(path):
        return sorted((r["id"], round(r["prediction"], 6)) for r in pq.read_table(str(path)).to_pylist())

    separate = rows(score / "price_prediction")
    assert separate and separate == rows(tmp_path / "daily" / "price_prediction")
