"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder deletes it first, so a failed job loses the data. Here every write
goes to a new ``version=N`` folder and is committed by a marker file. An interrupted job therefore
changes nothing, and running queries keep their files. Old versions are never deleted here;
``Versions.superseded`` lists them for a retention job. Concurrent writers are not supported.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.runtime.filesystem import Location

VERSION = "version"
# A full version replaces all earlier versions, and a patch applies on top of them. A merged version
# compacts all patches since the base version recorded in its metadata.
FULL_MARKER = "_FULL"
PATCH_MARKER = "_PATCH"
MERGED_MARKER = "_MERGED"
BASE_NUMBER_FILE = "_BASE"
LOAD_NUMBER_FILE = "_LOAD"
# Compaction rewrites the whole table once patches reach this fraction of the base size in bytes.
REWRITE_THRESHOLD = 0.5


class Versions:
    """Manage the version folders under one location.

    The folder is listed on first use and around full versions. Version numbers are consecutive, so
    patches are found by probing the next one, and streaming cost does not grow with table history.
    """

    def __init__(self, folder: Location) -> None:
        self.folder = folder
        self._known = range(0)

    def begin(self) -> Location:
        """Return the location of the next version, which is invisible to readers until committed."""
        return self._at(self._numbers().stop)

    @staticmethod
    def commit(version: Location, marker: str = FULL_MARKER) -> None:
        (version / marker).make_marker()

    def live(self) -> list[Location]:
        """Return the latest full version and the patches that apply to it, oldest first."""
        live_versions = []
        for version, marker in self._newest_first():
            live_versions.append(version)
            if marker == MERGED_MARKER:
                live_versions.append(
                    self._at(int((version / BASE_NUMBER_FILE).read_bytes()))
                )
            if marker != PATCH_MARKER:
                break
        return live_versions[::-1]

    def newest(self) -> Location | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next((version for version, _ in self._newest_first()), None)

    def current(self) -> Location:
        """Return the latest committed version, raising ``FileNotFoundError`` if there is none."""
        if version := self.newest():
            return version
        raise FileNotFoundError(f"Nothing has been loaded into {self.folder.path} yet.")

    def superseded(self) -> list[Location]:
        """Return the non-live folders, committed or abandoned, older than the latest version."""
        live_numbers = {parse_version_number(version.path) for version in self.live()}
        older_numbers = range(max(live_numbers, default=0))
        return [
            self._at(n)
            for n in self._listed()
            if n in older_numbers and n not in live_numbers
        ]

    def _newest_first(self) -> Iterator[tuple[Location, str]]:
        for number in reversed(self._numbers()):
            version = self._at(number)
            marker = next(
                (
                    marker
                    for marker in (FULL_MARKER, PATCH_MARKER, MERGED_MARKER)
                    if (version / marker).exists()
                ),
                None,
            )
            if marker:
                yield version, marker

    def _numbers(self) -> range:
        if not self._ends_with_patches():
            numbers = self._listed()
            self._known = range(numbers[0], numbers[-1] + 1) if numbers else range(1, 1)
            return self._known
        while self._at(self._known.stop).exists():
            self._known = range(self._known.start, self._known.stop + 1)
        return self._known

    def _ends_with_patches(self) -> bool:
        """Return whether the last two known versions are patches, so no numbering gap can follow.

        A first or full version may be followed by a gap, as retention deletes its patches earlier.
        """
        return len(self._known) > 1 and all(
            any(
                (self._at(number) / marker).exists()
                for marker in (PATCH_MARKER, MERGED_MARKER)
            )
            for number in self._known[-2:]
        )

    def _listed(self) -> list[int]:
        names = self.folder.names()
        return sorted(
            parse_version_number(name)
            for name in names
            if name.startswith(f"{VERSION}=")
        )

    def _at(self, number: int) -> Location:
        return self.folder / f"{VERSION}={number}"


def parse_version_number(path: str) -> int:
    """Parse the version number from a ``version=N`` folder path."""
    return int(path.rpartition("=")[2])


def write_rows(rows: DataFrame, schema: StructType, folder: Location) -> int:
    """Write ``rows`` to a new folder with the given schema and return the observed row count."""
    observation = Observation()
    rows.to(schema).observe(observation, F.count("*").alias("rows")).write.parquet(
        folder.path
    )
    return observation.get["rows"]


def read_rows(folder: Location, schema: StructType) -> DataFrame:
    return folder.spark.read.schema(schema).parquet(folder.path)


class VersionedTable:
    """A table that supports overwrite and append. It reads as empty until the first write."""

    def __init__(self, folder: Location, schema: StructType) -> None:
        self.versions = Versions(folder)
        self.schema = schema

    def exists(self) -> bool:
        return self.versions.newest() is not None

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._scan(self.versions.live()).drop(VERSION)

    def last_written(self) -> DataFrame:
        """Return only the rows written in the latest version."""
        return self._scan([self.versions.current()]).drop(VERSION)

    def replace(self, rows: DataFrame) -> None:
        self._commit(rows, FULL_MARKER)

    def patch(self, rows: DataFrame, load_number: int | None = None) -> None:
        """Append ``rows`` to the table, recording ``load_number`` in the same commit."""
        self._commit(rows, PATCH_MARKER, {LOAD_NUMBER_FILE: load_number})

    def has_load(self, load_number: int) -> bool:
        """Return whether a load with this number or a higher one has been committed."""
        latest_version = self.versions.newest()
        if not (latest_version and (latest_version / LOAD_NUMBER_FILE).exists()):
            return False
        return int((latest_version / LOAD_NUMBER_FILE).read_bytes()) >= load_number

    def _commit(
        self,
        rows: DataFrame,
        marker: str,
        metadata: Mapping[str, int | None] | None = None,
    ) -> None:
        version = self.versions.begin()
        self._write(rows.to(self.schema), version)
        for name, number in (metadata or {}).items():
            if number is not None:
                (version / name).write_bytes(str(number).encode())
        Versions.commit(version, marker)

    def _write(self, rows: DataFrame, version: Location) -> None:
        rows.write.parquet(version.path)

    def _scan(self, folders: Iterable[Location]) -> DataFrame:
        """Read the given table folders, including each row's version number."""
        root = self.versions.folder
        schema = schemas.build_schema(self.schema, **{VERSION: schemas.INT})
        paths = [folder.path for folder in folders]
        if not paths:
            return create_literal_df(root.spark, [], schema)
        reader = root.spark.read.schema(schema).option("basePath", root.path)
        return reader.parquet(*paths).select(*schema.names)


class KeyedTable(VersionedTable):
    """A merge-on-read table where a patch replaces all rows for its keys, including null keys.

    Only changed keys are written. After ``max_patches``, the patches are compacted into one to keep
    reads cheap. The whole table is rewritten only when they are a large fraction of its size.
    """

    def __init__(
        self,
        folder: Location,
        schema: StructType,
        keys: Sequence[str],
        max_patches: int = 32,
    ) -> None:
        super().__init__(folder, schema)
        self.keys = keys
        self.max_patches = max_patches

    def read(self) -> DataFrame:
        return self._newest_rows(self.versions.live())

    def patch(self, rows: DataFrame, load_number: int | None = None) -> None:
        """Upsert ``rows`` by key, compacting once ``max_patches`` is reached."""
        super().patch(rows, load_number)
        base, *patches = self.versions.live()
        if len(patches) < self.max_patches:
            return
        if sum(patch.size() for patch in patches) >= REWRITE_THRESHOLD * base.size():
            self._commit(self.read(), FULL_MARKER, {LOAD_NUMBER_FILE: load_number})
        else:
            metadata = {
                LOAD_NUMBER_FILE: load_number,
                BASE_NUMBER_FILE: parse_version_number(base.path),
            }
            self._commit(self._newest_rows(patches), MERGED_MARKER, metadata)

    def _newest_rows(self, versions: Sequence[Location]) -> DataFrame:
        rows = self._scan(versions)
        if len(versions) > 1:
            latest_version = F.max(VERSION).alias("_newest")
            patched_keys = (
                self._scan(versions[1:]).groupBy(*self.keys).agg(latest_version)
            )
            is_current = f"_newest IS NULL OR _newest = {VERSION}"
            rows = (
                null_safe_join(rows, patched_keys, self.keys)
                .filter(is_current)
                .drop("_newest")
            )
        return rows.drop(VERSION)


class PartitionedTable(VersionedTable):
    """A table with dynamic partition overwrite: a patch replaces only the partitions it contains."""

    def __init__(
        self, folder: Location, schema: StructType, partition_col: str
    ) -> None:
        super().__init__(folder, schema)
        self.partition = partition_col

    def read(self) -> DataFrame:
        version_by_partition = {
            name: version
            for version in self.versions.live()
            for name in version.names()
            if name.startswith(f"{self.partition}=")
        }
        return self._scan(
            version / name for name, version in version_by_partition.items()
        ).drop(VERSION)

    def _write(self, rows: DataFrame, version: Location) -> None:
        """Write by partition, rebalancing to avoid small files and to split large partitions."""
        rebalanced_df = rows.hint("rebalance", self.partition)
        rebalanced_df.write.partitionBy(self.partition).parquet(version.path)
