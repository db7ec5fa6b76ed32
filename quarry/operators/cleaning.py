"""Cleaning of rental listings before summaries and modelling.

The hand-off keeps eight stored columns. Rows with a null in any of them are dropped,
then rows available 15 days a year or fewer. Values are not trimmed or case-folded, and
repeats, zero, negative and extreme prices all stay: cleaning removes incomplete and
rarely available listings, nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The listing columns of the hand-off table, in table order.
CATEGORICAL = ("neighbourhood_group", "neighbourhood", "room_type")
NUMERIC = ("minimum_nights", "number_of_reviews", "calculated_host_listings_count", "availability_365")
STORED_COLUMNS = (*CATEGORICAL, "price", *NUMERIC)

# The 16 listing columns with their SQL types, in table order.
LISTING_COLUMNS = (
    ("id", "bigint"), ("name", "string"), ("host_id", "bigint"), ("host_name", "string"),
    ("neighbourhood_group", "string"), ("neighbourhood", "string"), ("latitude", "double"),
    ("longitude", "double"), ("room_type", "string"), ("price", "int"), ("minimum_nights", "int"),
    ("number_of_reviews", "int"), ("last_review", "date"), ("reviews_per_month", "double"),
    ("calculated_host_listings_count", "int"), ("availability_365", "int"),
)
LISTING_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in LISTING_COLUMNS)

MIN_AVAILABILITY = 15


def clean_listings(listings: DataFrame, keep: Sequence[str] = (), min_availability: int = MIN_AVAILABILITY) -> DataFrame:
    """Stored columns (after the ``keep`` pass-through columns) of complete, available rows.

    Filters sit directly on the scan, so Parquet readers skip row groups by their
    statistics and only the selected columns are read.
    """
    columns = [*keep, *STORED_COLUMNS]
    return (
        listings.select(*columns)
        .dropna(how="any", subset=list(STORED_COLUMNS))
        .where(F.col("availability_365") > F.lit(min_availability))
    )
