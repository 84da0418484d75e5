"""Learn the levels of categorical columns and encode them as integer codes or indicators.

Levels are named ``<column>=<text>`` and are sensitive to case, whitespace and accents. Null is a
separate level, ``<column> is null``. The most frequent level is the reference, with ties broken by
name in ascending code-point order.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
)

from cohortspark.functions.values import quoted
from cohortspark.session import create_small_dataframe

# Maximum total size of a column's level names for its dictionary to be collected and broadcast.
_MAX_NAME_BYTES = 32 << 20

_NUMERIC_TYPES = (NumericType, BooleanType, NullType)
_CATEGORICAL_TYPES = (StringType, IntegralType, BooleanType, DateType, NullType)


def check_columns(
    df: DataFrame,
    required: Sequence[str] = (),
    numeric: Sequence[str] = (),
    categorical: Sequence[str] = (),
) -> None:
    """Raise one ValueError listing any missing columns, invalid types and conflicting roles."""
    types = {field.name: field.dataType for field in df.schema}
    expected = [*required, *numeric, *categorical]
    missing = [name for name in expected if name not in types]
    errors = [f"it has no columns named {', '.join(missing)}"] if missing else []
    for names, role, allowed_types in (
        (numeric, "numeric", _NUMERIC_TYPES),
        (categorical, "levels", _CATEGORICAL_TYPES),
    ):
        errors += [
            f"column {name} is {types[name].simpleString()} and cannot be read as {role}"
            for name in names
            if name in types and not isinstance(types[name], allowed_types)
        ]
    duplicates = dict.fromkeys(name for name in categorical if expected.count(name) > 1)
    errors += [f"column {name} is given two roles" for name in duplicates]
    if errors:
        raise ValueError(f"The table cannot be analysed: {'; '.join(errors)}.")


def level_of(column: str) -> Column:
    """Return an expression for each row's level name."""
    text = F.col(quoted(column)).cast("string")
    return F.coalesce(F.concat(F.lit(f"{column}="), text), F.lit(f"{column} is null"))


def level_counts(
    df: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute the row count ``n`` and ``aggregates`` by ``variable`` and ``level`` in one scan."""
    pairs = [
        F.struct(F.lit(c).alias("variable"), level_of(c).alias("level"))
        for c in columns
    ]
    pair_array = F.array(*pairs).cast("array<struct<variable: string, level: string>>")
    grouped = df.withColumn("_pair", F.explode(pair_array)).groupBy(
        "_pair.variable", "_pair.level"
    )
    return grouped.agg(F.count("*").alias("n"), *aggregates)


@dataclass(frozen=True)
class LevelDictionary:
    """The ordered levels of each column, with their row counts."""

    levels: Mapping[str, Mapping[str, int]]

    @classmethod
    def learn(
        cls, counts_df: DataFrame, columns: Sequence[str], max_levels: int
    ) -> Self:
        """Build the dictionary from the output of ``level_counts``, which is evaluated twice.

        Raises ValueError if a column exceeds ``max_levels`` or the size limit for level names.
        """
        sizes_df = counts_df.groupBy("variable").agg(
            F.count("*"), F.sum(F.octet_length("level"))
        )
        for column, n_levels, n_bytes in sizes_df.collect():
            if n_levels > max_levels or n_bytes > _MAX_NAME_BYTES:
                raise ValueError(
                    f"Column {column} has {n_levels} levels in {n_bytes} bytes, but at most "
                    f"{max_levels} in {_MAX_NAME_BYTES} can be used here. Merge the rare ones."
                )
        levels = {column: {} for column in columns}
        for row in sorted(counts_df.collect(), key=lambda row: (-row.n, row.level)):
            levels[row.variable][row.level] = row.n
        return cls(levels)

    @property
    def code_columns(self) -> list[str]:
        """The names of the columns added by ``coded``."""
        return [f"_code{idx}" for idx in range(len(self.levels))]

    def coded(self, df: DataFrame) -> DataFrame:
        """Add each column's level index (0 for the reference), dropping rows with unseen levels."""
        for code_col, (column, levels) in zip(self.code_columns, self.levels.items()):
            lookup_df = create_small_dataframe(
                df.sparkSession, enumerate(levels), f"{code_col} int, _level string"
            )
            df = df.withColumn("_level", level_of(column)).join(
                F.broadcast(lookup_df), "_level"
            )
        return df.drop("_level")

    def indicators(self) -> dict[str, Column]:
        """Return a 0/1 column per non-reference level. Unseen levels are encoded as the reference.

        Spark column names are case-insensitive, so colliding names get a suffix such as ``(2)``.
        """
        columns, name_counts = {}, Counter()
        for column, levels in self.levels.items():
            for level in list(levels)[1:]:
                name = level
                while name_counts[name.lower()]:
                    name_counts[name.lower()] += 1
                    name = f"{name} ({name_counts[name.lower()]})"
                name_counts[name.lower()] = 1
                columns[name] = (level_of(column) == level).cast("int")
        return columns
