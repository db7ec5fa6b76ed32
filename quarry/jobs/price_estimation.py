"""Price estimation job: listings and a saved price model in; estimates for listings without a price out.

Loads the model that the training job saved. Listings count once, with all stored columns but the price
complete and more than 15 available days a year. Those with a category value that the model has never seen get no estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.jobs.common import Outputs, parser, session
from quarry.models.price import LABEL, load_model
from quarry.operators.cleaning import CATEGORICAL, clean_listings
from quarry.sources.published import publish_table


def unpriced(listings: DataFrame) -> DataFrame:
    """The otherwise clean listings that have no price, one row per id."""
    without = listings.where(F.col(LABEL).isNull()).withColumn(LABEL, F.lit(0))
    return clean_listings(without, keep=("id",)).drop(LABEL).dropDuplicates(["id"])


def run(spark: SparkSession, listings: DataFrame, model_path: str, outputs: Outputs) -> DataFrame:
    """Replace the table ``price_estimates`` and return it."""
    estimates = load_model(model_path).transform(unpriced(listings)).select("id", "prediction", *CATEGORICAL)
    return publish_table(estimates, outputs.name("price_estimates"), outputs.path("price_estimates"))


def main(argv: list[str] | None = None) -> None:
    p = parser(__doc__.splitlines()[0])
    p.add_argument("--listings", required=True, help="Parquet table of listings")
    p.add_argument("--model", required=True, help="model location")
    args = p.parse_args(argv)
    spark = session("price-estimation")
    run(spark, spark.read.parquet(args.listings), args.model, Outputs(spark, args.output, args.database))


if __name__ == "__main__":
    main()
