"""The append-only history of all metric values."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
)

from ridelens.metrics.names import Metric
from ridelens.schemas import METRICS, build_schema
from ridelens.sources.files import AtomicFolder, empty_dataframe
from ridelens.sources.tables import AppendTable

#: Provenance columns: the group a row describes and the source record or message that produced it.
PROVENANCE_SCHEMA = build_schema(
    group_key=StringType(), record_kind=StringType(), source_seq=LongType()
)

# Maps envelope schema type names to Spark types. Fields of any other type are stored as strings.
_DECLARED_TYPES = {
    "int8": ByteType(),
    "int16": ShortType(),
    "int32": IntegerType(),
    "int64": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
}

_INTERNAL_SCHEMA = build_schema(
    unfit_extras=MapType(StringType(), StringType()), family=StringType()
)
_OTHER_FAMILY = "other"
_FIRST_COMMIT = "initial"
_COMPACTION = "compaction-"
_RESERVED_NAMES = [
    *METRICS.names,
    *PROVENANCE_SCHEMA.names,
    *_INTERNAL_SCHEMA.names,
    "commit",
    "extras",
    "is_old",
]


class MetricsTable:
    """A metrics table partitioned by metric family, so single-metric reads benefit from partition pruning.

    In addition to the eight standard columns, the table has one nullable column per declared extra
    field. Extra values that cannot be cast to their column's type are preserved as strings in
    the ``unfit_extras`` map.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.extra_fields = AppendTable(
            spark,
            f"{path}/_extra/fields",
            "column_name string, declared_type string, first_seq long",
        )
        self._plans = AppendTable(
            spark, f"{path}/_compactions/plans", "replaced string"
        )

    def create(self, initial_df: DataFrame | None = None) -> MetricsTable:
        """Create the table if it does not exist, optionally seeding it with ``initial_df``."""
        table = self._table()
        if initial_df is not None:
            self.append(initial_df, _FIRST_COMMIT)
        elif not table.has(_FIRST_COMMIT):
            # An empty partitioned write produces no files, but other readers need one to infer the schema.
            commit_dir = AtomicFolder(
                self.spark, table.folder.child(f"commit={_FIRST_COMMIT}")
            )
            commit_dir.add(
                f"family={_OTHER_FAMILY}", empty_dataframe(self.spark, METRICS)
            )
        return self

    def has(self, commit: str) -> bool:
        """Return whether the commit has completed."""
        return self._table().has(commit)

    def append(self, df: DataFrame, commit: str) -> None:
        """Append metrics, with optional ``PROVENANCE_SCHEMA`` columns and ``extras`` map (field name to string)."""
        extra_columns = self._extra_columns() if "extras" in df.columns else []
        if extra_columns:
            df = _with_extra_columns(df, extra_columns)
        table = self._table(extra_columns)
        missing = {
            field.name: F.lit(None).cast(field.dataType)
            for field in table.schema
            if field.name not in df.columns
        }
        table.append(
            df.withColumns(missing | {"family": _metric_family(F.col("metrictype"))}),
            commit,
        )

    def read(self, metric_type: str | None = None) -> DataFrame:
        """Read the standard columns, optionally filtered to an exact ``metric_type``."""
        df = self._live_rows()
        if metric_type is not None:
            df = df.filter(
                (F.col("family") == _metric_family(F.lit(metric_type)))
                & (F.col("metrictype") == metric_type)
            )
        return df.select(*METRICS.names)

    def read_with_provenance(self, commits: list[str] | None = None) -> DataFrame:
        """Read the standard and ``PROVENANCE_SCHEMA`` columns, optionally filtered to the given ``commits``."""
        df = self._live_rows()
        if commits is not None:
            df = df.filter(F.col("commit").isin(commits))
        return df.select(*METRICS.names, *PROVENANCE_SCHEMA.names)

    def read_with_extras(self) -> DataFrame:
        """Read the standard and extra columns. A column is null in rows written before it was added."""
        return self._live_rows(self._extra_columns()).drop(
            "commit", "family", *PROVENANCE_SCHEMA.names
        )

    def describe_extras(self) -> DataFrame:
        """Return one row per extra field, with its declaration and its populated and null row counts."""
        extra_columns = self._extra_columns()
        df = self._live_rows(extra_columns)
        populated_fields = F.concat(
            _non_null_fields(extra_columns),
            F.coalesce(F.map_keys("unfit_extras"), F.array()),
        )
        counts_df = (
            df.select(F.explode(populated_fields).alias("column_name"))
            .groupBy("column_name")
            .count()
        )
        return (
            self.extra_fields.read()
            .join(counts_df, "column_name", "left")
            .withColumn("filled_rows", F.coalesce("count", F.lit(0)))
            .withColumn(
                "null_rows", df.agg(F.count("*")).scalar() - F.col("filled_rows")
            )
            .drop("count")
        )

    def compact(
        self, archive: MetricsTable, flag_old_rows: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Move rows where ``flag_old_rows`` sets ``is_old`` to true into ``archive``, and compact the rest.

        The commits to replace are recorded first, so concurrent commits are preserved and retries are
        idempotent. The compacted commit supersedes them atomically. Only one compaction may run at a time.
        """
        last_compaction = self._last_compaction()
        name = f"{_COMPACTION}{int(last_compaction.removeprefix(_COMPACTION) if last_compaction else 0) + 1:010d}"
        if not self._plans.has(name):
            existing_commits = [
                (commit,) for commit in self._table().commits_backwards()
            ]
            self._plans.append(
                self.spark.createDataFrame(
                    existing_commits, self._plans.schema
                ).coalesce(1),
                name,
            )
        extra_columns = self._extra_columns()
        flagged_df = flag_old_rows(
            self._live_rows(extra_columns).filter(self._is_replaced_by(name))
        )
        if extra_columns:
            new_fields_df = self.extra_fields.read().join(
                archive.extra_fields.read(), "column_name", "anti"
            )
            archive.extra_fields.append(new_fields_df, name)
        for table, commit, is_old in (
            (archive, f"from-{name}", True),
            (self, name, False),
        ):
            table._table(extra_columns).append(
                flagged_df.filter(F.col("is_old") == is_old).hint(
                    "rebalance", "family"
                ),
                commit,
            )

    def replaced_commits(self) -> list[str]:
        """Return commits superseded by compaction. Their directories can be deleted once no reader needs them."""
        return self._replaced_by(self._last_compaction())

    def _live_rows(self, extra_columns: list[Row] | None = None) -> DataFrame:
        """Read active rows. If a compaction commits between the two listings, read the commits it replaces instead."""
        last_compaction = self._last_compaction()
        is_newer_compaction = F.col("commit").startswith(_COMPACTION) & (
            F.col("commit") > (last_compaction or "")
        )
        return (
            self._table(extra_columns)
            .read_with_commit()
            .filter(~is_newer_compaction & ~self._is_replaced_by(last_compaction))
        )

    def _last_compaction(self) -> str | None:
        return self._table().last_commit(f"{_COMPACTION}*")

    def _replaced_by(self, compaction: str | None) -> list[str]:
        return (
            [row.replaced for row in self._plans.read(compaction).collect()]
            if compaction
            else []
        )

    def _is_replaced_by(self, compaction: str | None) -> Column:
        return F.col("commit").isin(self._replaced_by(compaction))

    def _table(self, extra_columns: list[Row] | None = None) -> AppendTable:
        extras_schema = build_schema(
            **{column.stored_as: _column_type(column) for column in extra_columns or []}
        )
        return AppendTable(
            self.spark,
            self.path,
            build_schema(METRICS, PROVENANCE_SCHEMA, extras_schema, _INTERNAL_SCHEMA),
            ["family"],
        )

    def _extra_columns(self) -> list[Row]:
        columns = (
            self.extra_fields.read()
            .withColumn("stored_as", _sanitize_column_name(F.col("column_name")))
            .collect()
        )
        return sorted(
            columns, key=lambda column: (column.first_seq, column.column_name)
        )


def _metric_family(metric_type: Column) -> Column:
    """Return a metric type's partition value. Unknown types share one, since their names may not be path-safe."""
    return F.when(
        metric_type.isin([metric.value for metric in Metric]), metric_type
    ).otherwise(_OTHER_FAMILY)


def _sanitize_column_name(name: Column) -> Column:
    """Convert an arbitrary, case-sensitive field name to a safe column name that is unique ignoring case."""
    is_valid = (
        name.rlike(r"\A[a-z][a-z0-9_]*\z")
        & ~name.contains("__")
        & ~name.isin(_RESERVED_NAMES)
    )
    normalized = F.regexp_replace(F.lower(name), "[^a-z0-9]", "_")
    return F.when(is_valid, name).otherwise(
        F.concat(normalized, F.lit("__"), F.md5(name))
    )


def _column_type(column: Row) -> DataType:
    return _DECLARED_TYPES.get(column.declared_type, StringType())


def _non_null_fields(columns: list[Row]) -> Column:
    """Return an array of the extra field names whose columns are non-null in each row."""
    return F.array_compact(
        F.array(
            *[
                F.when(F.col(col.stored_as).isNotNull(), col.column_name)
                for col in columns
            ]
        )
    )


def _with_extra_columns(df: DataFrame, columns: list[Row]) -> DataFrame:
    casts = {
        col.stored_as: F.col("extras")[F.lit(col.column_name)].try_cast(
            _column_type(col)
        )
        for col in columns
    }
    # Bind the field names to a lambda variable so they are computed once per row rather than once per map entry.
    uncast_extras = F.transform(
        F.array(_non_null_fields(columns)),
        lambda populated_fields: F.map_filter(
            "extras", lambda name, _: ~F.array_contains(populated_fields, name)
        ),
    )
    return df.withColumns(casts).withColumn("unfit_extras", uncast_extras[0])
