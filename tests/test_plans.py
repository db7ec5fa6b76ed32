"""Physical plans: no Python row functions, filters and column pruning reach the scans,
and skew-prone steps aggregate before they shuffle."""

import contextlib
import io

import pytest

from quarry.plans import catalogue, draws, exports, listings, words


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


QUERIES = [
    catalogue.maker_coverage, catalogue.coverage_counts, catalogue.catalogue_audit, catalogue.maker_stock_value,
    listings.price_quantiles_by_group, listings.host_listing_counts, listings.geo_cell_density,
    exports.export_latest_state, exports.listing_snapshot_merge, exports.export_daily_counts,
    words.top_words, words.words_per_file, draws.run_completeness, draws.value_histogram,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_functions_in_plan(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_cleaning_filter_and_pruning_reach_the_scan(spark, sf001):
    text = _formatted(listings.group_room_prices(spark, sf001))
    assert "PushedFilters: [IsNotNull(availability_365), GreaterThan(availability_365,15)" in text
    assert "ReadSchema: struct<neighbourhood_group:string,neighbourhood:string,room_type:string,price:int," in text
    assert "host_id" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_coverage_reads_only_needed_columns(spark, sf001):
    text = _formatted(catalogue.maker_coverage(spark, sf001))
    assert "PushedFilters: [IsNotNull(type), EqualTo(type,PC)]" in text
    assert "ReadSchema: struct<model:int>" in text


def test_partial_aggregation_before_shuffle(spark, sf001):
    plan = _plan(words.word_counts(spark.read.parquet(f"{sf001}/text_lines.parquet")))
    assert plan.count("HashAggregate") >= 2
    assert "partial_count" in plan


@pytest.mark.parametrize("plan", ["prepared", "quarantine", "field_quality", "latest", "profile"])
def test_export_lines_parsed_once(spark, sf001, plan):
    from quarry.jobs.listing_preparation import prepared_rows
    from quarry.sources.exports import checked_lines, parse_export, quarantine_split

    export = spark.read.parquet(f"{sf001}/listing_export.parquet")
    frames = {
        "prepared": lambda: prepared_rows(parse_export(export)),
        "quarantine": lambda: quarantine_split(checked_lines(export))[1],
        "field_quality": lambda: exports.export_field_quality(spark, sf001),
        "latest": lambda: exports.export_latest_state(spark, sf001),
        "profile": lambda: exports.export_file_profile(spark, sf001),
    }
    text = _formatted(frames[plan]())
    filters = [line for line in text.splitlines() if line.startswith("Condition")]
    assert all("from_csv" not in line for line in filters)
    assert text.count("from_csv") <= 2  # the step that parses, and its list of outputs
