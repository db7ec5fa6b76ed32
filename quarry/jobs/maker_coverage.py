"""Catalogue coverage job: files in, table ``pc_makers`` out.

Reads the catalogue and the stock as headerless comma-separated files against fixed
schemas (``\\N`` is null), publishes them as the views ``product`` and ``pc``, and writes
the makers whose every catalogue model of the type is in stock, replacing the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.jobs.common import Outputs, parser, session
from quarry.plans.catalogue import covered_makers
from quarry.sources.delimited import PC_SCHEMA, PRODUCT_SCHEMA, csv_scan_typed
from quarry.sources.tables import register_views, save_as_table, table_scan


def run(spark: SparkSession, product_path: str, stock_path: str, outputs: Outputs, type_value: str = "PC") -> DataFrame:
    register_views(
        spark,
        {
            "product": csv_scan_typed(spark, product_path, PRODUCT_SCHEMA),
            "pc": csv_scan_typed(spark, stock_path, PC_SCHEMA),
        },
    )
    makers = covered_makers(table_scan(spark, "product"), table_scan(spark, "pc"), type_value)
    save_as_table(makers, outputs.name("pc_makers"), outputs.path("pc_makers"))
    return spark.table(outputs.name("pc_makers"))


def main(argv: list[str] | None = None) -> None:
    p = parser(__doc__.splitlines()[0])
    p.add_argument("--product", required=True, help="catalogue files (maker,model,type)")
    p.add_argument("--stock", required=True, help="stock files (id,model,speed,ram,c2,c3,price)")
    p.add_argument("--type", default="PC")
    args = p.parse_args(argv)
    spark = session("maker-coverage")
    run(spark, args.product, args.stock, Outputs(spark, args.output, args.database), args.type)


if __name__ == "__main__":
    main()
