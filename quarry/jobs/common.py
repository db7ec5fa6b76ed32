"""Shared plumbing of the applications: sessions, arguments and output locations."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from quarry.sources.tables import ensure_database, qualified
from quarry.workspace import fresh_folder


def session(app_name: str) -> SparkSession:
    """The application's session; master, resources and folders come from spark-submit."""
    return SparkSession.builder.appName(app_name).getOrCreate()


def parser(description: str) -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(description=description)
    p.add_argument("--output", required=True, help="folder holding the published tables")
    p.add_argument("--database", default=None, help="catalog database of the published tables")
    return p


class Outputs:
    """Published tables of one job: catalog names in ``database``, files under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        ensure_database(spark, database, f"{self.root}/_database" if database else None)

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Outputs":
        """Outputs of one run in a new folder and a new database of their own."""
        folder = fresh_folder(spark, label)
        return cls(spark, folder, "quarry_" + folder.rsplit("-", 1)[-1])

    def name(self, table: str) -> str:
        return qualified(table, self.database)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"
