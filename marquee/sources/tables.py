"""The lake: raw tables, staged batches and published marts.

Raw chart tables are kept by ``load_dt`` (a date), the unit of replacement: a
re-run writes exactly the dates it carries and never touches the others (see
:mod:`marquee.sources.dated`). Marts are written to a fresh versioned folder first
and only then swapped in, so a failed rebuild leaves the previous version readable.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee import schemas
from marquee.functions import load_date_sql
from marquee.session import new_run_dir
from marquee.sources.dated import DatedTable, locks, new_version, own_folders
from marquee.sources.storage import fingerprint, remove_own_folder

RAW_TABLES: dict[str, tuple[StructType, bool]] = {
    "daily_boxoffice": (schemas.RAW_DAILY, True),
    "weekly_boxoffice": (schemas.RAW_WEEKLY, True),
    "movie_details": (schemas.RAW_DETAIL, False),
}

DYNAMIC = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}


LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def size_partition_listing(spark: SparkSession) -> None:
    """Size partition-folder listing to the cluster when the session keeps Spark's default.

    Raw tables hold one folder per load date. Spark lists more than a few
    dozen folders with a job of up to 10000 tasks, one per folder; on a small
    cluster those tiny tasks cost more than the listing. Twice the default
    parallelism (at most 10000) keeps listing parallel without the overhead.
    """
    if spark.conf.get(LISTING_PARALLELISM, "10000") == "10000":
        wanted = min(10000, 2 * spark.sparkContext.defaultParallelism)
        spark.conf.set(LISTING_PARALLELISM, str(wanted))


#: Versions of a published table that stay readable.
KEPT_VERSIONS = 3
#: Table property that lists the kept versions of a published table.
VERSION_LOG = "marquee.versions"


@dataclass(frozen=True)
class PublishedVersion:
    """One version of a published table: where its files lie, and what its publisher called it."""

    folder: str
    label: str


class Lake:
    """Databases and storage for one deployment of the box-office tables.

    ``root`` is a shared folder (object store or HDFS on a cluster); table
    data lives under it. ``raw_db`` holds raw tables and staging views,
    ``mart_db`` the dimension and facts.
    """

    def __init__(self, spark: SparkSession, root: str, raw_db: str = "raw_data", mart_db: str = "analytics"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw_db = raw_db
        self.mart_db = mart_db
        self._versions: dict[str, tuple[str, object]] = {}
        size_partition_listing(spark)

    @classmethod
    def shared(cls, spark: SparkSession) -> "Lake":
        """The lasting lake: databases ``raw_data`` and ``analytics``, stored in the session's warehouse folder."""
        return cls(spark, spark.conf.get("spark.sql.warehouse.dir"))

    @classmethod
    def scratch(cls, spark: SparkSession, name: str, raw_db: str | None = None, mart_db: str | None = None) -> "Lake":
        """A lake of its own: a fresh folder and databases ``<name>_<run>_raw`` and ``<name>_<run>_mart``."""
        root = new_run_dir(spark, name)
        run = root.rsplit("-", 1)[-1]
        return cls(spark, root, raw_db or f"{name}_{run}_raw", mart_db or f"{name}_{run}_mart")

    # -- names and paths -------------------------------------------------
    def raw(self, table: str) -> str:
        return f"{self.raw_db}.{table}"

    def mart(self, table: str) -> str:
        return f"{self.mart_db}.{table}"

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def exists(self, qualified: str) -> bool:
        return self.spark.catalog.tableExists(qualified)

    # -- raw tables ------------------------------------------------------
    def ensure_raw_table(self, table: str, name: str | None = None) -> str:
        """Create database and raw table ``table`` (declared schema) if absent; return its name."""
        schema, partitioned = RAW_TABLES[table]
        qualified = self.raw(name or table)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.raw_db}")
        if partitioned:
            self.dated(qualified).create(schema)
        elif not self.exists(qualified):
            location = self.path(self.raw_db, name or table, new_version())
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({schemas.ddl(schema)}) USING parquet LOCATION '{location}'")
        return qualified

    def dated(self, qualified: str, by: str = "load_dt") -> DatedTable:
        """A table by load date, or by another date column."""
        return DatedTable(self.spark, qualified, self.path(*qualified.split(".", 1)), by)

    def ensure_raw_tables(self) -> list[str]:
        return [self.ensure_raw_table(t) for t in RAW_TABLES]

    def read(self, qualified: str) -> DataFrame:
        return self.spark.table(qualified)

    def replace_load_dates(self, qualified: str, rows: DataFrame) -> None:
        """Replace exactly the load dates present in ``rows``; other dates stay, and so does all if the load fails."""
        self.dated(qualified).replace_dates(rows)

    def overwrite(self, qualified: str, rows: DataFrame) -> None:
        """Replace the whole content of a raw table in one step; what fails before leaves it as it is."""
        target = self.spark.table(qualified)
        if "load_dt" in target.columns:
            self.dated(qualified).replace_all(rows)
        else:
            self.publish(qualified, rows.select(*(rows[f.name].cast(f.dataType).alias(f.name) for f in target.schema)))

    def append(self, qualified: str, rows: DataFrame) -> None:
        columns = self.spark.table(qualified).columns
        if "load_dt" in columns:
            self.dated(qualified).add(rows)
        else:
            rows.select(*columns).write.insertInto(qualified, overwrite=False)

    def drop_load_dates(self, qualified: str, dates: Iterable[str]) -> None:
        """Remove every row of the named load dates (``yyyy-MM-dd``); absent dates are fine."""
        self.dated(qualified).drop_dates(dates)

    def load_delivery(self, table: str, path: str, rows: DataFrame) -> str:
        """A raw table by load date with the rows delivered at ``path``; return its name.

        Each delivery is loaded once: as long as its files stay the same, later
        calls return the table that is there.
        """
        qualified = self.raw(f"{table}_delivery_{fingerprint(self.spark, path)}")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.raw_db}")
        self.dated(qualified).create(RAW_TABLES[table][0], as_date_column(rows))
        return qualified

    def copy_table(self, source: str, table: str, lake: "Lake") -> str:
        """Make raw table ``table`` hold the rows of ``source`` (of ``lake``) without copying them; return its name."""
        qualified = self.ensure_raw_table(table)
        self.dated(qualified).copy_from(lake.dated(source))
        return qualified

    # -- published tables ------------------------------------------------
    def publish(self, qualified: str, rows: DataFrame, label: str = "") -> int:
        """Write ``rows`` as a new version of ``qualified`` and swap it in; return the row count.

        The new version is written to its own folder. Only after that write
        succeeds does the table point at it, so readers see either the old or
        the new version, never a partial one. The latest versions stay readable
        (see :meth:`versions`); files of older ones that this process wrote are removed.
        """
        db, table = qualified.split(".", 1)
        version = self.path(db, table, new_version())
        rows.write.mode("errorifexists").parquet(version)
        own_folders.add(version)
        written = self.spark.read.schema(rows.schema).parquet(version)
        self._versions[qualified] = (version, rows.schema)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
        with locks[qualified]:
            earlier = self.versions(qualified)
            kept = [*earlier, PublishedVersion(version, label)][-KEPT_VERSIONS:]
            log = json.dumps([asdict(v) for v in kept], ensure_ascii=False).replace("\\", "\\\\").replace("'", "\\'")
            if self.exists(qualified) and schemas.ddl(self.spark.table(qualified).schema) == schemas.ddl(rows.schema):
                self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{version}'")
                self.spark.sql(f"ALTER TABLE {qualified} SET TBLPROPERTIES ('{VERSION_LOG}' = '{log}')")
                self.spark.catalog.refreshTable(qualified)
            else:
                self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")
                self.spark.sql(
                    f"CREATE TABLE {qualified} ({schemas.ddl(rows.schema)}) USING parquet LOCATION '{version}' "
                    f"TBLPROPERTIES ('{VERSION_LOG}' = '{log}')"
                )
        for old in {v.folder for v in earlier}.difference(v.folder for v in kept) & own_folders:
            remove_own_folder(self.spark, old)
            own_folders.discard(old)
        return written.count()

    def versions(self, qualified: str) -> list[PublishedVersion]:
        """The versions of a published table that are still readable, oldest first."""
        if not self.exists(qualified):
            return []
        properties = {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {qualified}").collect()}
        return [PublishedVersion(**v) for v in json.loads(properties.get(VERSION_LOG, "[]"))]

    def read_version(self, version: PublishedVersion) -> DataFrame:
        return self.spark.read.parquet(version.folder)

    def publish_mart(self, table: str, rows: DataFrame) -> int:
        return self.publish(self.mart(table), rows)

    def published(self, qualified: str) -> DataFrame:
        """The exact version this lake last published to ``qualified``.

        Unlike reading the table by name, a later re-publish by another run
        does not change what this DataFrame returns.
        """
        version, schema = self._versions[qualified]
        return self.spark.read.schema(schema).parquet(version)


def as_date_column(df: DataFrame, column: str = "load_dt") -> DataFrame:
    """Read a text load date (yyyy-MM-dd or yyyyMMdd) as a date."""
    return df.withColumn(column, F.expr(load_date_sql(f"`{column}`")))
