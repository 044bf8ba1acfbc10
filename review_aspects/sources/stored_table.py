"""A versioned Parquet table with atomic commits and idempotent writes."""

import dataclasses
import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit, unix_micros
from pyspark.sql.types import StructType

from review_aspects.functions.constants import create_local_df
from review_aspects.operators.ranking import top_n_per_group
from review_aspects.session import broadcast_if_small, checkpoint
from review_aspects.sources.filesystem import FileSystem, ManagedFolders, escape_glob

_WRITE = "_write"


class Arrivals(NamedTuple):
    """A delivery's source, inclusive ``received_at`` range in epoch microseconds, and row count."""

    source: str
    first: int
    last: int
    rows: int

    @classmethod
    def of(cls, rows: DataFrame, source: str) -> "Arrivals":
        """Compute the ``received_at`` range and row count. Empty input gives an empty range."""
        micros = unix_micros("received_at")
        first, last, count = rows.agg(
            F.min(micros), F.max(micros), F.count("*")
        ).first()
        return cls(source, first, last, count) if count else cls(source, 0, -1, 0)

    def overlaps(self, other: "Arrivals") -> bool:
        ranges_overlap = max(self.first, other.first) <= min(self.last, other.last)
        return ranges_overlap and self.source == other.source


Delivery = Arrivals | str | int
"""Identifies one load: by what arrived, by a name, or by the rising number of a stream's batch."""


@dataclasses.dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    keys: Sequence[str] = ()
    precedence: Sequence[str] = ()
    folders: Sequence[str] = ()
    names: Sequence[str] = ()
    arrivals: Sequence[Sequence] = ()
    last_batch: int = -1

    def holds(self, delivery: Delivery) -> bool:
        if isinstance(delivery, int):
            return delivery <= self.last_batch
        if isinstance(delivery, str):
            return delivery in self.names
        loaded_ranges = [Arrivals(*fields) for fields in self.arrivals]
        for loaded_range in loaded_ranges:
            if loaded_range != delivery and loaded_range.overlaps(delivery):
                raise ValueError(
                    f"{delivery} overlaps {loaded_range}, which is already loaded"
                )
        return delivery in loaded_ranges

    def including(self, delivery: Delivery) -> "_Version":
        if isinstance(delivery, int):
            return dataclasses.replace(self, last_batch=delivery)
        if isinstance(delivery, str):
            return dataclasses.replace(self, names=[*self.names, delivery])
        return dataclasses.replace(self, arrivals=[*self.arrivals, delivery])


class StoredTable:
    """A table that writes each change to a new directory and commits it with a version manifest.

    The manifest lists the active data directories and committed deliveries. A run that fails before
    the commit leaves the table unchanged. ``delivery`` is the idempotency key: deliveries that are
    already committed are skipped. Concurrent writers are not supported.

    With ``keys``, the table is merge-on-read and each change stores one row per affected key. Reads
    return the row with the highest ``precedence`` values per key, breaking ties by latest write.
    Readers may omit both arguments.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        precedence: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._layout = {"keys": list(keys), "precedence": list(precedence)}
        self._files = FileSystem(spark, path)
        self._own = ManagedFolders(self._files, f"{path}/data")

    def read(
        self, fallback_schema: str | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot.

        If the table does not exist, return an empty DataFrame with ``fallback_schema``, or raise
        ``FileNotFoundError`` if none is given.

        ``matching`` contains some or all key columns and filters the rows before any shuffle. It is
        evaluated more than once, so it should be materialized.
        """
        version = self._current_version()
        if version.schema is not None:
            return self._read(version, matching)
        if fallback_schema is None:
            raise FileNotFoundError(f"no table at {self._path}")
        return create_local_df(self._spark, [], fallback_schema)

    def holds(self, delivery: Delivery) -> bool:
        """Return whether the delivery is committed. Raises ``ValueError`` on a partial overlap."""
        return self._current_version().holds(delivery)

    def append(self, rows: DataFrame, delivery: Delivery) -> None:
        """Idempotently append a delivery's rows without reading existing data."""
        version = self._version_to_change()
        if not version.holds(delivery):
            self._publish(version.including(delivery), rows, version.folders)

    def merge(
        self,
        updates: DataFrame,
        delivery: Delivery,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert ``updates`` by key, unless the delivery is already committed.

        ``merge_fn`` receives the union of the updates and the existing rows with matching keys, and
        must return one row per key.
        """
        version = self._version_to_change()
        if version.holds(delivery):
            return
        if version.folders:
            updates = checkpoint(updates)
            updates = self._read(version, updates).unionByName(
                updates, allowMissingColumns=True
            )
        self._publish(version.including(delivery), merge_fn(updates), version.folders)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, preserving the delivery history."""
        self._publish(self._version_to_change(), rows, kept=())

    def compact(self) -> None:
        """Compact the table into one data directory that can be read without a shuffle.

        Deletes superseded directories written by this instance, so DataFrames read earlier must be
        reloaded. Directories from other runs are retained; see ``superseded_folders``.
        """
        version = self._current_version()
        if len(version.folders) > 1:
            self._publish(version, self._read(version).hint("rebalance"), kept=())
        self._own.remove_all_but(self._current_version().folders)

    def superseded_folders(self) -> list[str]:
        """List data directories unreferenced by the current version, for a retention job to delete.

        Call this only when no writer is running, because uncommitted output is also listed.
        """
        active = self._current_version().folders
        data_dir = f"{self._path}/data"
        return [
            f"{data_dir}/{name}"
            for name in self._files.names(data_dir)
            if name not in active
        ]

    def _version_file(self, number: int) -> str:
        return f"{self._path}/versions/{number:012}.json"

    def _current_version(self) -> _Version:
        """Load the latest version. Numbers are contiguous, so exponential search avoids listing."""
        number, step = 0, 1
        while step:
            if self._files.exists(self._version_file(number + step)):
                number, step = number + step, 2 * step
            else:
                step //= 2
        if not number:
            return _Version(**self._layout)
        return _Version(**json.loads(self._files.read_text(self._version_file(number))))

    def _version_to_change(self) -> _Version:
        version = self._current_version()
        if version != dataclasses.replace(version, **self._layout):
            raise ValueError(f"the table at {self._path} has the keys {version.keys}")
        return version

    def _read(self, version: _Version, matching: DataFrame | None = None) -> DataFrame:
        paths = [escape_glob(f"{self._path}/data/{name}") for name in version.folders]
        schema = StructType.fromJson(version.schema)
        columns = schema.fieldNames()
        df = self._spark.read.schema(schema.add(_WRITE, "long")).parquet(*paths)
        if matching is not None:
            join_keys = [key for key in version.keys if key in matching.columns]
            df = _semi_join_on_keys(df, matching.select(*join_keys))
        if version.keys and len(paths) > 1:
            order_by = [desc_nulls_last(name) for name in (*version.precedence, _WRITE)]
            df = top_n_per_group(df, version.keys, order_by, 1)
        return df.select(*columns)

    def _publish(
        self, previous: _Version, rows: DataFrame, kept: Sequence[str]
    ) -> None:
        number = previous.number + 1
        dir_name = self._own.new_name()
        df = rows.withColumn(_WRITE, lit(number).cast("long"))
        sorted_df = df.sortWithinPartitions(*previous.keys) if previous.keys else df
        sorted_df.write.parquet(f"{self._path}/data/{dir_name}")
        version = dataclasses.replace(
            previous,
            number=number,
            schema=rows.schema.jsonValue(),
            folders=[*kept, dir_name],
        )
        temp_path = f"{self._path}/versions/{uuid.uuid4().hex}.draft"
        self._files.create_text(temp_path, json.dumps(dataclasses.asdict(version)))
        self._files.rename(temp_path, self._version_file(number))


def _semi_join_on_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``rows`` with a null-safe semi join on ``keys``.

    Files are sorted by key, so a range filter on the first key column skips most of them.
    """
    key = col(keys.columns[0])
    min_key, max_key = keys.agg(F.min(key), F.max(key)).first()
    keys_df = broadcast_if_small(
        keys.toDF(*[f"wanted_{name}" for name in keys.columns])
    )
    condition = [col(name).eqNullSafe(col(f"wanted_{name}")) for name in keys.columns]
    return rows.filter(key.between(min_key, max_key) | key.isNull()).join(
        keys_df, condition, "semi"
    )
