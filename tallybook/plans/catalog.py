"""Catalog tables that change together.

A catalog replaces one entry at a time, so five tables can't be pointed at new files in one step.
Here only one entry ever changes: a view that holds the rows of all tables, each in a column of its
own.  The tables that readers see are views of it, made once.  A query resolves that view once, however many of
the tables it joins, so it sees all of them before a change or all of them after it.  Spark drops the
other tables' branches when it plans, which leaves a plain scan of the files.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

EVERYTHING = "all_tables"


def switch_tables(spark: SparkSession, namespace: str, folder: str, names: list[str]) -> None:
    """Point the tables ``<namespace>.<name>`` at ``<folder>/<name>``, all at once; the namespace is made if absent."""
    types = {name: spark.read.parquet(os.path.join(folder, name)).schema.simpleString() for name in names}

    def branch(name: str) -> str:
        cells = [f"struct(*) AS `{n}`" if n == name else f"CAST(NULL AS {types[n]}) AS `{n}`" for n in names]
        return f"SELECT '{name}' AS table_name, {', '.join(cells)} FROM parquet.`{os.path.join(folder, name)}`"

    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{EVERYTHING}` AS " + " UNION ALL ".join(map(branch, names)))
    for name in names:
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS `{namespace}`.`{name}` AS "
            f"SELECT `{name}`.* FROM `{namespace}`.`{EVERYTHING}` WHERE table_name = '{name}'"
        )
