"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotyard.session import new_run_dir


def stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written as Parquet and read again.

    That cuts the lineage, survives lost executors, and tells the planner the
    table's true size, from which it chooses how to join.
    """
    path = new_run_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def numbered(rows: DataFrame, name: str = "row") -> DataFrame:
    """``rows`` with a number of its own for each, so that NULL and repeated ids do no harm.

    The numbers follow the place of each row in its input and are the same whenever the
    rows are read. That holds for tables read from files, as all steps here get them; write
    (``stored``) the result of a shuffle first.
    """
    others = [column for column in rows.columns if column.lower() != name.lower()]
    return rows.select(*others, F.monotonically_increasing_id().alias(name))
