"""A table store that also registers its tables as bucketed tables in the session catalog.

Tables with the same bucketing can be joined and grouped on their key without a shuffle, both by
this library and in external SQL. The catalog entries are external tables over the store's
directories, so replacing a table deletes no files, and a session with an empty catalog can
re-register the tables without rewriting them.
"""

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortspark.functions.values import quoted, text_literal
from cohortspark.sources.files import Folder
from cohortspark.sources.store import TableStore

ROWS_PER_BUCKET = 1_000_000

_MIN_BUCKETS, _MAX_BUCKETS = 8, 65_536

# Table property that marks a catalog table as owned by this library and records its DDL.
_DECLARATION_PROPERTY = "cohortspark.declaration"


def compute_bucket_count(n_rows: int) -> int:
    """Return a power-of-two bucket count, so the layout changes only when a table doubles."""
    return min(
        max(1 << (n_rows // ROWS_PER_BUCKET).bit_length(), _MIN_BUCKETS), _MAX_BUCKETS
    )


class CatalogStore(TableStore):
    """Stores ``tables`` bucketed by ``key`` and registers them as ``<database>.<name>``.

    Other tables are stored as in ``TableStore``. A table that has a different layout or has been
    updated is rewritten on the next read. If the catalog has a table of the same name that this
    class did not register, it is left untouched and ValueError is raised.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None,
        database: str,
        tables: Sequence[str],
        key: str,
        buckets: int,
    ):
        if not 1 <= buckets <= _MAX_BUCKETS:
            raise ValueError(
                f"The number of buckets must lie between 1 and {_MAX_BUCKETS}."
            )
        super().__init__(spark, location and Folder(spark, str(location)).absolute())
        self._database = database
        self._tables = tables
        self._key = key
        self._buckets = buckets
        self._marker = f"_in_{buckets}_buckets_of_{key}"
        if not spark.catalog.databaseExists(quoted(database)):
            spark.sql(f"CREATE DATABASE {quoted(database)}")
        for name in tables:
            self._declaration(name)

    def read(self, name: str, periods: Iterable[int] | None = None) -> DataFrame:
        """Read the latest version of a table and sync its catalog entry."""
        df = super().read(name, periods)
        if name not in self._tables:
            return df
        location, *updates = self.locations(name)
        if updates or not Folder(self.spark, location).exists(self._marker):
            return self.write(name, df, self.stamp(name))
        self._declare(name, df, location)
        return self.spark.table(self._full_name(name))

    def write(self, name: str, df: DataFrame, stamp: str = "") -> DataFrame:
        """Overwrite a table, update its catalog entry and return the stored rows."""
        super().write(name, df, stamp)
        return self.read(name)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: str,
        gone: DataFrame | None = None,
        stamp: str = "",
    ) -> None:
        """Upsert rows and compact immediately, since catalog tables cannot merge on read."""
        super().upsert(name, df, key, gone, stamp)
        self.read(name)

    def _write_files(self, name: str, df: DataFrame, path: str) -> None:
        if name not in self._tables:
            return super()._write_files(name, df, path)
        # Bucketing requires saveAsTable. The table is external, so dropping it keeps the files.
        staging_table = self._full_name(f"draft_{uuid.uuid4().hex}")
        writer = df.repartition(self._buckets, self._key).write.option("path", path)
        bucketed_writer = writer.bucketBy(self._buckets, self._key).sortBy(self._key)
        bucketed_writer.saveAsTable(
            staging_table, format="parquet"
        )  # One file per bucket.
        self.spark.sql(f"DROP TABLE {staging_table}")
        Folder(self.spark, path).create_text(self._marker, "")

    def _declare(self, name: str, df: DataFrame, location: str) -> None:
        """Register a table at ``location``. Atomic unless the schema or bucketing has changed."""
        table = self._full_name(name)
        key = quoted(self._key)
        path_sql = text_literal(location)
        columns = ", ".join(f"{quoted(column)} {dtype}" for column, dtype in df.dtypes)
        bucket_spec = (
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self._buckets:d} BUCKETS"
        )
        ddl = f"({columns}) USING parquet {bucket_spec}"
        if self._declaration(name) == ddl:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {path_sql}")
            return
        properties = f"TBLPROPERTIES ('{_DECLARATION_PROPERTY}' = {text_literal(ddl)})"
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.sql(f"CREATE TABLE {table} {ddl} LOCATION {path_sql} {properties}")

    def _declaration(self, name: str) -> str | None:
        table = self._full_name(name)
        if not self.spark.catalog.tableExists(table):
            return None
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {table}").collect())
        if _DECLARATION_PROPERTY not in properties:
            raise ValueError(
                f"The catalog already has a table {table} from somewhere else."
            )
        return properties[_DECLARATION_PROPERTY]

    def _full_name(self, name: str) -> str:
        return f"{quoted(self._database)}.{quoted(name)}"
