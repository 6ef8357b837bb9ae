"""What each load changed, as far as the marts count it.

Beside the fact table, every merge stores its changed rows: the id, the mart group it was counted in
before (none for a new id) and the group it is counted in now. Marts follow from these without reading
the fact table again, and however many loads lie between two refreshes, each counts once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.dates import incident_day
from emberline.operators.marts import AREA_DIMENSIONS, COUNT_COLUMN, DATE_COLUMN
from emberline.schema import KEY

GROUP = (DATE_COLUMN, *AREA_DIMENSIONS)


def _folder(fact_root: str, snapshot: int) -> str:
    return f"{fact_root.rstrip('/')}/row_changes/{snapshot:06d}"


def matched_groups(current: DataFrame, ids: DataFrame) -> DataFrame:
    """The id and mart columns of the stored rows that a merge is about to change."""
    return current.select(KEY, *GROUP).join(ids.select(KEY), KEY, "left_semi").checkpoint()


def store_changes(before: DataFrame, after: DataFrame, fact_root: str, snapshot: int) -> None:
    """Store the changed rows of the load that published ``snapshot``. ``before`` holds the id and mart
    columns of the rows it matched, ``after`` those of all its rows."""
    def group(name: str):
        return F.struct(incident_day(F.col(DATE_COLUMN)).alias(DATE_COLUMN), *AREA_DIMENSIONS).alias(name)

    (after.select(KEY, group("after")).join(before.select(KEY, group("before")), KEY, "left")
     .write.parquet(_folder(fact_root, snapshot)))


def changes_of(spark: SparkSession, fact_root: str, snapshots: Iterable[int]) -> DataFrame | None:
    """The changed rows of these loads, or None if one of them stored none."""
    try:
        return spark.read.parquet(*[_folder(fact_root, n) for n in snapshots])
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def updated_counts(mart: DataFrame, changes: DataFrame) -> DataFrame:
    """The all-days mart after ``changes``: a row leaves its old group and joins its new one, and
    a group without rows disappears."""
    signed = changes.selectExpr("inline(array(struct(after AS g, 1L AS n), struct(before AS g, -1L AS n)))")
    signed = signed.where("g IS NOT NULL").selectExpr("g.*", f"n AS {COUNT_COLUMN}")
    return (mart.unionByName(signed).groupBy(*GROUP).agg(F.sum(COUNT_COLUMN).alias(COUNT_COLUMN))
            .where(F.col(COUNT_COLUMN) != 0))
