"""Lazily loaded source tables, validated against their declared schemas."""

import uuid
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from typing import Self

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cohortspark.session import run_together
from cohortspark.sources.schemas import SCHEMAS

_MISSING_TABLE_ERRORS = {
    "PATH_NOT_FOUND",
    "TABLE_OR_VIEW_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
}


class SchemaError(ValueError):
    """Raised when a source table or column is missing, or a column has the wrong type."""


class Sources:
    """Storage-independent access to a study's source tables.

    ``load`` returns a table by name, or None if it is missing. ``fingerprint`` returns a string
    that changes whenever the named tables do; without it, stored results are never reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        load: Callable[[str], DataFrame | None],
        fingerprint: Callable[[list[str]], str] | None = None,
    ):
        self.spark = spark
        self._load = load
        self._describe = fingerprint
        self._opened: dict[str, DataFrame | None] = {}

    @classmethod
    def of(cls, spark: SparkSession, source: "Source") -> "Sources":
        """Return a ``Sources`` instance as is, or create one from a folder of Parquet tables."""
        return (
            source
            if isinstance(source, Sources)
            else cls.from_folder(spark, str(source))
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> Self:
        """Create sources from files or folders at ``<folder>/<name>.<file_format>``."""

        def get_table_path(name: str) -> str:
            return f"{folder.rstrip('/')}/{name}.{file_format}"

        return cls(
            spark,
            lambda name: spark.read.load(get_table_path(name), format=file_format),
            lambda names: _hash_file_listing(
                spark, [get_table_path(name) for name in names]
            ),
        )

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, database: str, release: str | None = None
    ) -> Self:
        """Create sources from a catalog database. Pass the data ``release`` to allow resuming."""
        fingerprint = (lambda names: f"{database}@{release}") if release else None
        return cls(spark, lambda name: spark.table(f"{database}.{name}"), fingerprint)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> Self:
        """Create sources from a mapping of table names to DataFrames."""
        return cls(spark, frames.get)

    def replacing(self, **overrides: DataFrame) -> "Sources":
        """Return a copy with some tables overridden, for example by a streaming micro-batch."""
        return Sources(
            self.spark,
            lambda name: overrides[name] if name in overrides else self.open(name),
        )

    def open(self, name: str) -> DataFrame | None:
        """Return a table without schema validation, or None if it is missing."""
        if name not in self._opened:
            try:
                self._opened[name] = self._load(name)
            except AnalysisException as error:
                if error.getCondition() not in _MISSING_TABLE_ERRORS:
                    raise
                self._opened[name] = None
        return self._opened[name]

    def check(self, required: Mapping[str, Iterable[str]]) -> None:
        """Validate schemas, raising one error for all missing tables, columns and wrong types."""
        self._open_all(required)
        errors = [
            message
            for name in required
            for message in self._problems(name, required[name])
        ]
        if errors:
            raise SchemaError("Unusable source tables: " + "; ".join(errors))

    def read(self, name: str, *columns: str) -> DataFrame:
        """Validate and select the given columns of a table, defaulting to all declared columns."""
        columns = columns or tuple(SCHEMAS[name])
        self.check({name: columns})
        return self._opened[name].selectExpr(*columns)

    def version(self, names: Iterable[str]) -> str:
        """Return a fingerprint that changes whenever these tables do, skipping missing tables."""
        existing = self._open_all(names) if self._describe else []
        return self._describe(sorted(existing)) if existing else uuid.uuid4().hex

    def _open_all(self, names: Iterable[str]) -> list[str]:
        names = list(names)
        run_together(
            self.spark, [partial(self.open, n) for n in names if n not in self._opened]
        )
        return [name for name in names if self._opened[name] is not None]

    def _problems(self, name: str, columns: Iterable[str]) -> Iterable[str]:
        df = self._opened[name]
        if df is None:
            yield f"table {name} is absent"
            return
        actual_types = dict(df.dtypes)
        for column in columns:
            if column not in actual_types:
                yield f"column {name}.{column} is absent"
            elif actual_types[column] != SCHEMAS[name][column]:
                yield f"column {name}.{column} is {actual_types[column]}, not {SCHEMAS[name][column]}"


Source = str | Sources


def _hash_file_listing(spark: SparkSession, paths: list[str]) -> str:
    """Hash the paths, sizes and modification times of all files without opening them."""
    files = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    listing = files.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    )
    count, digest = listing.first()
    return f"{count}:{digest}"
