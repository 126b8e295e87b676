"""Tables by load date whose content changes in one step.

A table's name is a view over its current version, a table partitioned by
``load_dt``. A load first writes its rows to a folder of its own. Then a new
version is registered whose partitions point to those files for the dates that
were loaded, and to the files that are there already for all other dates. Last,
the view is switched to it. So a load writes only the dates it carries, a load that
fails at any point leaves the old rows, and readers see a load whole or not at all.

Loads of one application may run at the same time: they write side by side and
register one after the other, each on top of the version it then finds. Loads of
one table by several applications at once belong behind a scheduler's lock.

Copying a table registers its partitions under another name and copies no rows.
"""

from __future__ import annotations

import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee import schemas
from marquee.sources.storage import list_folders, read_text, remove_own_folder, write_text

#: Versions of a table that stay readable, also for queries that began before as many loads.
KEPT_VERSIONS = 10
#: Partitions registered by one statement.
PARTITIONS_PER_STATEMENT = 1000

NO_DATE = "__HIVE_DEFAULT_PARTITION__"

locks: defaultdict[str, threading.RLock] = defaultdict(threading.RLock)
#: Folders that this process wrote and that no other table points to.
own_folders: set[str] = set()

#: Folders by partition name, such as load_dt=2021-03-01.
Partitions = dict[str, str]


def new_version() -> str:
    return f"v_{uuid.uuid4().hex[:12]}"


def spread_by_date(rows: DataFrame, column: str = "load_dt") -> DataFrame:
    """Range-partition rows on the date (then chart keys) before a partitioned write.

    Each task then holds a contiguous run of dates and writes one file per
    date it holds, instead of every input task writing a file for every date.
    Range bounds come from a sample, so a date holding a large share of the
    rows is split across several tasks by its chart keys, and the explicit
    partition count keeps adaptive execution from folding all dates into one
    writer task.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [c for c in (column, "showRange", "movieCd") if c in rows.columns]
    return rows.repartitionByRange(n, *keys)


class DatedTable:
    """One table by load date, or by another date column ``by``; its loads are written under ``root``."""

    def __init__(self, spark: SparkSession, qualified: str, root: str, by: str = "load_dt"):
        self.spark, self.qualified, self.root, self.by = spark, qualified, root, by

    def create(self, schema: StructType, rows: DataFrame | None = None) -> None:
        """Create the table, with these rows or empty, unless it exists; it never exists without its rows."""
        with locks[self.qualified]:
            if not self.spark.catalog.tableExists(self.qualified):
                self._switch({} if rows is None else self._write(rows, schema), schemas.ddl(schema), [])

    def partitions(self) -> Partitions:
        """Where the rows of each load date lie."""
        lines = read_text(self.spark, self._properties()["marquee.partitions"]).splitlines()
        return dict(line.split("\t") for line in lines)

    def _write(self, rows: DataFrame, schema: StructType) -> Partitions:
        """Write rows to a new folder, without changing the table; return their partitions."""
        folder = f"{self.root}/{new_version()}"
        out = rows.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema))
        spread_by_date(out, self.by).write.mode("errorifexists").partitionBy(self.by).parquet(folder)
        own_folders.add(folder)
        return {name: f"{folder}/{name}" for name in list_folders(self.spark, folder)}

    def change(self, changed: Callable[[Partitions], Partitions]) -> None:
        """Make a new version from the current one's partitions and switch to it."""
        with locks[self.qualified]:
            properties = self._properties()
            history = [v for v in properties["marquee.versions"].split(",") if v]
            stored = self.partitions()
            partitions = changed(stored)
            if partitions != stored:
                self._switch(partitions, schemas.ddl(self.spark.table(self.qualified).schema), history)

    def replace_dates(self, rows: DataFrame) -> None:
        """Replace the dates that occur in ``rows``; all others keep their files."""
        written = self._write(rows, self.spark.table(self.qualified).schema)
        if written:
            self.change(lambda partitions: partitions | written)

    def replace_all(self, rows: DataFrame) -> None:
        written = self._write(rows, self.spark.table(self.qualified).schema)
        self.change(lambda _: written)

    def add(self, rows: DataFrame) -> None:
        """Add rows to their dates, whose files are written anew."""
        there = self.rows_of_dates(rows)
        self.replace_dates(there.unionByName(rows.select(*there.columns)))

    def rows_of_dates(self, rows: DataFrame) -> DataFrame:
        """The table's rows of all dates that occur in ``rows``."""
        dates = rows.select(F.col(self.by).alias("wanted_dt")).distinct()
        return self.spark.table(self.qualified).join(dates, F.col(self.by).eqNullSafe(F.col("wanted_dt")), "left_semi")

    def drop_dates(self, dates: Iterable[str]) -> None:
        """Drop the partitions of these dates (``yyyy-MM-dd``); absent ones are fine."""
        gone = {f"{self.by}={d}" for d in dates}
        self.change(lambda partitions: {name: folder for name, folder in partitions.items() if name not in gone})

    def copy_from(self, source: "DatedTable") -> None:
        """Hold the rows of another table, whose files are then used by both."""
        with locks[source.qualified]:
            partitions = source.partitions()
            own_folders.difference_update(_loads(partitions))
        self.change(lambda _: partitions)

    def _properties(self) -> dict[str, str]:
        return {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified}").collect()}

    def _switch(self, partitions: Partitions, ddl: str, history: list[str]) -> None:
        version = new_version()
        table, folder = f"{self.qualified}_{version}", f"{self.root}/{version}"
        listing = f"{folder}/_partitions"
        write_text(self.spark, listing, "".join(f"{name}\t{place}\n" for name, place in sorted(partitions.items())))
        self.spark.sql(f"CREATE TABLE {table} ({ddl}) USING parquet PARTITIONED BY ({self.by}) LOCATION '{folder}'")
        values = {name: name.removeprefix(f"{self.by}=") for name in partitions}
        named = [
            f"PARTITION ({self.by} = {'NULL' if values[name] == NO_DATE else repr(values[name])}) LOCATION '{place}'"
            for name, place in partitions.items()
        ]
        for start in range(0, len(named), PARTITIONS_PER_STATEMENT):
            self.spark.sql(f"ALTER TABLE {table} ADD {' '.join(named[start : start + PARTITIONS_PER_STATEMENT])}")
        kept = [*history, version][-KEPT_VERSIONS:]
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified} TBLPROPERTIES "
            f"('marquee.partitions' = '{listing}', 'marquee.versions' = '{','.join(kept)}') AS SELECT * FROM {table}"
        )
        self._retire([v for v in history if v not in kept], kept)

    def _retire(self, versions: list[str], kept: list[str]) -> None:
        """Forget old versions, and remove the loads of this process that only they used."""
        if not versions:
            return
        listed = {v: read_text(self.spark, f"{self.root}/{v}/_partitions").splitlines() for v in (*versions, *kept)}
        loads = {v: _loads(dict(line.split("\t") for line in lines)) for v, lines in listed.items()}
        for version in versions:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified}_{version}")
            for folder in (loads[version] & own_folders).difference(*(loads[v] for v in kept)):
                remove_own_folder(self.spark, folder)
                own_folders.discard(folder)


def _loads(partitions: Partitions) -> set[str]:
    return {folder.rsplit("/", 1)[0] for folder in partitions.values()}
