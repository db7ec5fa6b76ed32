"""Daily price run: raw export lines to price predictions in one application.

Preparation (keeping the listing id), training on a hash split of the ids and scoring
run in order. Every output is written in overwrite mode and the model is saved with
overwrite, so a rerun, or a run after a stop at any point, leaves the same tables and
model as one clean run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.jobs import listing_preparation, price_scoring, price_training
from quarry.jobs.common import Outputs, parser, session


def run(spark: SparkSession, parsed: DataFrame, model_path: str, outputs: Outputs) -> DataFrame:
    """Run preparation, training and scoring on typed export rows; returns ``price_prediction``."""
    listing_preparation.run(spark, parsed, outputs, keep_id=True)
    processed = spark.table(outputs.name("processed_listings"))
    holdout = price_training.run(spark, processed, model_path, outputs, split="hash")
    return price_scoring.run(spark, holdout, model_path, outputs)


def main(argv: list[str] | None = None) -> None:
    p = parser(__doc__.splitlines()[0])
    p.add_argument("--export", required=True, help="export files, or a Parquet table of their lines")
    p.add_argument("--export-format", choices=("lines", "files"), default="lines")
    p.add_argument("--model", required=True, help="model location")
    args = p.parse_args(argv)
    spark = session("price-daily")
    parsed = listing_preparation.read_export(spark, args.export, args.export_format)
    run(spark, parsed, args.model, Outputs(spark, args.output, args.database))


if __name__ == "__main__":
    main()
