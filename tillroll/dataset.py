"""The eight input tables and the analysis time, as one object."""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import SCHEMAS

TABLE_NAMES = tuple(SCHEMAS)


class AnalysisDateError(ValueError):
    """The analysis-time table does not hold exactly one non-NULL timestamp."""


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of `table`, cast to the declared types."""
    return df.select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields]
    )


class Dataset:
    """Input tables plus the validated analysis time `as_of`.

    Tables are lazy DataFrames; nothing is read until a job runs an action.
    The analysis time is read once, with one aggregate, and is then a literal in
    every plan, so filters on it reach the Parquet scan.

    Timestamps are wall-clock values without a zone; Spark measures their
    differences through the session time zone, so the session is set to UTC,
    where every day has 24 hours.

    `lines` is a plan: each job reads only the columns it needs, from the files
    as they are then.  `history` feeds several branches of most jobs; it is
    written once to a new shared folder when a job first needs it and belongs to
    this object alone, so a new Dataset always sees the current tables.
    """

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame]):
        missing = [t for t in TABLE_NAMES if t not in tables]
        if missing:
            raise ValueError(f"missing tables: {missing}")
        self.spark = spark
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.tables = {t: conform(tables[t], t) for t in TABLE_NAMES}

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> "Dataset":
        """Read `<folder>/<table>.parquet` for each of the eight tables.

        The declared schemas are given to the reader, so no file footer is
        read to infer them.
        """
        folder = folder.rstrip("/")
        return cls(
            spark,
            {
                t: spark.read.schema(SCHEMAS[t]).parquet(f"{folder}/{t}.parquet")
                for t in TABLE_NAMES
            },
        )

    def __getattr__(self, name: str) -> DataFrame:
        tables = self.__dict__.get("tables", {})
        if name in tables:
            return tables[name]
        raise AttributeError(name)

    def with_lines(self, lines: DataFrame) -> "Dataset":
        """A copy that takes its lines from `lines`, e.g. a stored common-data
        table written by refresh_views, instead of joining the tables again."""
        copy = Dataset(self.spark, self.tables)
        copy.__dict__["lines"] = lines
        return copy

    def with_tables(self, **replace: DataFrame) -> "Dataset":
        tables = dict(self.tables)
        tables.update(replace)
        return Dataset(self.spark, tables)

    @cached_property
    def as_of(self) -> datetime:
        """The single analysis time; raises AnalysisDateError otherwise."""
        from tillroll.plans.validation import analysis_date_status

        row = analysis_date_status(self.date_of_analysis_formation).first()
        if not row["valid"]:
            raise AnalysisDateError(
                f"date_of_analysis_formation must hold exactly one non-NULL "
                f"timestamp; it has {row['rows']} rows, {row['non_null']} non-NULL"
            )
        return row["as_of"]

    @cached_property
    def lines(self) -> DataFrame:
        """Receipt lines joined to every partner (the common-data view)."""
        from tillroll.plans.facts import common_data

        return common_data(self, self.as_of)

    @cached_property
    def history(self) -> DataFrame:
        """Purchase history with the per-purchase partials the metrics need."""
        from tillroll.plans.facts import history_detail
        from tillroll.sources.staging import stored

        return stored(history_detail(self.lines), "history")

    def register_views(self) -> list[str]:
        """Register the eight tables and the five analysis views as temporary
        views, so they can be queried with spark.sql.  Returns their names."""
        from tillroll.plans.customers import customers
        from tillroll.plans.facts import purchase_history
        from tillroll.plans.groups import groups, periods

        views = dict(self.tables)
        views.update(
            common_data=self.lines,
            purchase_history=purchase_history(self.history),
            periods=periods(self.history, self.as_of),
            groups=groups(self.history, self.as_of),
            customers=customers(self.lines, self.as_of),
        )
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return list(views)
