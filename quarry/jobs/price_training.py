"""Price model training job: cleaned listings in; saved model and holdout table out.

Splits the cleaned rows into training (about 80%) and holdout (about 20%), fits the
price pipeline on the training rows only, saves it (vocabularies and coefficients
together, replacing an earlier model) and writes the holdout rows to ``test_data``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.jobs.common import Outputs, parser, session
from quarry.jobs.listing_preparation import read_handoff
from quarry.models.price import fit_price_model, hash_split, random_split, save_model
from quarry.operators.cleaning import STORED_COLUMNS
from quarry.sources.tables import save_as_table


def run(spark: SparkSession, rows: DataFrame, model_path: str, outputs: Outputs, split: str = "random") -> DataFrame:
    """Fit, save and publish; returns the ``test_data`` table.

    ``split='random'`` is Spark's seeded ``randomSplit``; ``split='hash'`` assigns rows by an
    md5 bucket of ``id`` and does not depend on partitioning.
    """
    rows = rows.dropna(how="any", subset=list(STORED_COLUMNS))
    train, holdout = hash_split(rows) if split == "hash" else random_split(rows)
    save_model(fit_price_model(train), model_path)
    save_as_table(holdout, outputs.name("test_data"), outputs.path("test_data"))
    return spark.table(outputs.name("test_data"))


def main(argv: list[str] | None = None) -> None:
    p = parser(__doc__.splitlines()[0])
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--table", help="catalog table of cleaned listings")
    source.add_argument("--processed", help="location of the hand-off files of listing_preparation")
    p.add_argument("--with-id", action="store_true", help="the hand-off files start with the listing id")
    p.add_argument("--model", required=True, help="model location")
    p.add_argument("--split", choices=("random", "hash"), default="random")
    args = p.parse_args(argv)
    spark = session("price-training")
    rows = spark.table(args.table) if args.table else read_handoff(spark, args.processed, args.with_id)
    run(spark, rows, args.model, Outputs(spark, args.output, args.database), args.split)


if __name__ == "__main__":
    main()
