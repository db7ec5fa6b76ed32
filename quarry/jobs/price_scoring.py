"""Price scoring job: saved model and holdout table in; table ``price_prediction`` out.

Loads the model saved by the training job, adds the predicted price to every holdout row
whose categories were seen in training (others are dropped), and publishes the
predictions with the eight stored columns, replacing the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.jobs.common import Outputs, parser, session
from quarry.models.price import load_model, score
from quarry.sources.tables import save_as_table


def run(spark: SparkSession, holdout: DataFrame, model_path: str, outputs: Outputs) -> DataFrame:
    keep = ("id",) if "id" in holdout.columns else ()
    predictions = score(load_model(model_path), holdout, keep)
    save_as_table(predictions, outputs.name("price_prediction"), outputs.path("price_prediction"))
    return spark.table(outputs.name("price_prediction"))


def main(argv: list[str] | None = None) -> None:
    p = parser(__doc__.splitlines()[0])
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--table", help="catalog table of holdout rows")
    source.add_argument("--holdout", help="location of the test_data Parquet files")
    p.add_argument("--model", required=True, help="model location")
    args = p.parse_args(argv)
    spark = session("price-scoring")
    holdout = spark.table(args.table) if args.table else spark.read.parquet(args.holdout)
    run(spark, holdout, args.model, Outputs(spark, args.output, args.database))


if __name__ == "__main__":
    main()
