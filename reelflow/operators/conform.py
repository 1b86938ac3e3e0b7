"""Table specs and the conform step: cast raw delivery rows to a stored schema.

A spec names the stored columns with their types, the merge key, the columns that
hold epoch seconds (stored as UTC text) and value ranges outside which a value is
stored as NULL. Columns are chosen by name, so the order of input columns does not
matter and extra columns are dropped; a missing column is an analysis error.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.functions.ratings import MAX_RATING, MIN_RATING
from reelflow.functions.time import epoch_to_text


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    keys: tuple[str, ...]
    epoch_columns: tuple[str, ...] = ()
    ranges: tuple[tuple[str, float, float], ...] = field(default=())

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{c}` {t}" for c, t in self.columns)


RATINGS = TableSpec(
    name="ratings",
    columns=(("userId", "int"), ("movieId", "int"), ("rating", "double"), ("timestamp", "string")),
    keys=("userId", "movieId"),
    epoch_columns=("timestamp",),
    ranges=(("rating", MIN_RATING, MAX_RATING),),
)

MOVIES = TableSpec(
    name="movies",
    columns=(("movieId", "int"), ("title", "string"), ("genres", "string")),
    keys=("movieId",),
)

# A tags delivery replaces every stored tag of each movie it names, so the key is movieId.
TAGS = TableSpec(
    name="tags",
    columns=(("userId", "int"), ("movieId", "int"), ("tag", "string"), ("timestamp", "string")),
    keys=("movieId",),
    epoch_columns=("timestamp",),
)

SPECS = {s.name: s for s in (RATINGS, MOVIES, TAGS)}


def _cast(c: Column, type_name: str, strict: bool) -> Column:
    return c.cast(type_name) if strict else c.try_cast(type_name)


def conform_column(df: DataFrame, spec: TableSpec, name: str, type_name: str,
                   strict: bool = True) -> Column:
    c = df[name]
    if name in spec.epoch_columns:
        epoch = _cast(c, "bigint", strict)
        return epoch_to_text(epoch).alias(name)
    value = _cast(c, type_name, strict)
    for col_name, lo, hi in spec.ranges:
        if col_name == name:
            value = F.when(value.between(F.lit(lo), F.lit(hi)), value)
    return value.alias(name)


def conform(df: DataFrame, spec: TableSpec, strict: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Cast raw rows to ``spec``'s stored schema; one output row per input row.

    Columns named in ``keep`` follow as they are.

    ``strict`` fails the job on a value that does not cast (ANSI casts); with
    ``strict=False`` such values become NULL instead.
    """
    return df.select(*[conform_column(df, spec, n, t, strict) for n, t in spec.columns], *keep)


def empty_table(spark, spec: TableSpec) -> DataFrame:
    """An empty DataFrame with the stored schema of ``spec``."""
    return spark.createDataFrame([], spec.ddl)
