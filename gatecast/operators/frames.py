"""Select, validate and conform DataFrame columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from gatecast.functions.general import any_of
from gatecast.schemas import Table

_CATEGORICAL_METADATA_KEY = "categorical"


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns, listing all of them."""

    def __init__(self, missing: Sequence[str], source: str = "The input"):
        super().__init__(f"{source} lacks required columns: {', '.join(missing)}")
        self.missing = list(missing)


def column_positions(
    columns: Sequence[str], required: Sequence[str], source: str = "The input"
) -> list[int]:
    """Return the index of each required name's first case-insensitive match in ``columns``."""
    lowercase_columns = [name.lower() for name in columns]
    missing = [name for name in required if name.lower() not in lowercase_columns]
    if missing:
        raise MissingColumnsError(missing, source)
    return [lowercase_columns.index(name.lower()) for name in required]


def require_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Select the required columns in the given order and case, or raise an error listing all missing ones."""
    positions = column_positions(df.columns, required)
    return df.select(
        [df[position].alias(name) for name, position in zip(required, positions)]
    )


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast ``df`` to the schema of ``table``, filling missing columns with their default or null."""
    existing = {name.lower() for name in df.columns}
    missing = [name for name in table.names if name.lower() not in existing]
    filled_df = df.withColumns(
        {name: F.expr(table.defaults.get(name, "NULL")) for name in missing}
    )
    return filled_df.selectExpr(
        *[
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in table.types.items()
        ]
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns(
        {name: F.when(~F.isnan(name), F.col(name)) for name in float_columns}
    )


def empty_text_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null for CSV export, since few downstream tools distinguish them."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns({name: F.nullif(name, F.lit("")) for name in string_columns})


def filter_by_origin(flights: DataFrame, origin: str | None) -> DataFrame:
    """Return the flights departing from ``origin``, or all flights if it is ``None``."""
    return flights if origin is None else flights.where(F.col("origin") == origin)


def filter_by_month(df: DataFrame, time_column: str, month: int | None) -> DataFrame:
    """Return the rows in calendar ``month`` of any year, or all rows if it is ``None``."""
    return df if month is None else df.where(F.month(time_column) == month)


def filter_rows_with_nulls(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.where(any_of(F.col(name).isNull() for name in columns))


def mark_categorical(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Tag numeric columns as categorical in their metadata, preserving their type and sort order."""
    for name in columns:
        df = df.withMetadata(
            name, {**df.schema[name].metadata, _CATEGORICAL_METADATA_KEY: True}
        )
    return df


def get_numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def get_categorical_columns(df: DataFrame) -> list[str]:
    """Return the names of string columns and of columns tagged by :func:`mark_categorical`."""
    return [field.name for field in df.schema if _is_categorical(field)]


def _is_categorical(field: StructField) -> bool:
    return isinstance(field.dataType, StringType) or field.metadata.get(
        _CATEGORICAL_METADATA_KEY, False
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], dtype: str, id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value`` rows, so that one job can process them all."""
    value_columns = [F.col(name).cast(dtype).alias(name) for name in columns]
    return df.unpivot(list(id_columns), value_columns, "column_name", "value")
