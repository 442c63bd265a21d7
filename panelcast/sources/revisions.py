"""Crash-safe partitioned Parquet tables written incrementally in numbered batches (deliveries).

Each batch has its own directory, and rewriting the batch replaces only that directory. A job
that replays batch n reads the snapshot from ``before`` n, which makes the replay idempotent.
A batch reads and writes only the partitions it affects.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.columns import DELIVERY
from panelcast.functions.expressions import quoted
from panelcast.operators.revision import deduplicate_by_latest_delivery
from panelcast.sources import filesystem

PART = "part"


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning settings, fixed once a table is written. Aim for a few GB per partition."""

    period_days: int = 182
    stock_buckets: int = 2
    id_span: int = 10_000_000
    id_ranges: int = 4096

    def by_id(self, id_col: str) -> str:
        """Return SQL for an ID's range partition. Ranges wrap around to cap the partition count."""
        return (
            f"pmod(coalesce({quoted(id_col)}, 0) div {self.id_span}, {self.id_ranges})"
        )

    def by_date(self, date_col: str) -> str:
        """Return SQL for a date's period index."""
        return f"floor(unix_date(date({quoted(date_col)})) / {self.period_days})"


DEFAULT_LAYOUT = PartitionLayout()


@dataclass(frozen=True)
class IncrementalTable:
    """A table that appends each batch, or upserts it when given non-null ``keys``.

    ``partition`` is an integer SQL expression that must be equal for all versions of a row. Each
    partition has a base directory plus deltas from later batches. Once it exceeds ``max_deltas``
    deltas, it is compacted into a new base, keeping rows that match the SQL predicate ``retain``.
    """

    spark: SparkSession
    path: str
    partition: str
    keys: Sequence[str] = ()
    retain: str = "true"
    max_deltas: int = 16

    def next_number(self) -> int:
        """Return the next batch number, reusing the number of an uncommitted batch."""
        manifest = self._state(None)
        return manifest["number"] + 1 if manifest else 0

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct partition values of ``rows``."""
        return {row[0] for row in rows.selectExpr(self.partition).distinct().collect()}

    def read(
        self, before: int | None = None, only: Collection[int] | None = None
    ) -> DataFrame | None:
        """Read current rows from all or ``only`` some partitions; None before the first batch."""
        manifest = self._state(before)
        return manifest and self._current(manifest, only).drop(DELIVERY)

    def versions(
        self, before: int | None = None, only: Collection[int] | None = None
    ) -> DataFrame | None:
        """Like ``read``, but skip deduplication and include each row version's ``delivery``."""
        manifest = self._state(before)
        return manifest and self._scan(
            manifest, _live_partition_folders(manifest, only)
        )

    def write(self, number: int, rows: DataFrame, *, regroup: bool = True) -> None:
        """Write a batch. It becomes visible only once its commit marker, written last, exists.

        With ``regroup=False`` the rows are not shuffled, and each task writes a file per partition.
        """
        rows = rows.withColumn(DELIVERY, F.lit(number).cast("long"))
        previous_manifest = self._state(number)
        live = previous_manifest["partitions"] if previous_manifest else {}
        for part, folder in self._store(rows, f"{DELIVERY}={number}", regroup).items():
            live.setdefault(part, []).append(folder)
        layout = {"partition": self.partition, "schema": rows.schema.jsonValue()}
        manifest = {"number": number, **layout, "partitions": live}

        if to_compact := [
            int(part) for part in live if len(live[part]) > 1 + self.max_deltas
        ]:
            retained = self._current(manifest, to_compact).filter(self.retain)
            bases = self._store(retained, f"{DELIVERY}={number}/_merged")
            manifest["partitions"] = {
                part: live[part] for part in live if int(part) not in to_compact
            }
            manifest["partitions"] |= {part: [folder] for part, folder in bases.items()}
        filesystem.write_json(self.spark, self._marker(number), manifest)

    def live_folders(self) -> list[str]:
        """List the current snapshot's data directories. Others are left to a retention policy."""
        manifest = self._state(None)
        return (
            sorted(self._paths(_live_partition_folders(manifest, None)))
            if manifest
            else []
        )

    def _store(
        self, rows: DataFrame, folder: str, regroup: bool = True
    ) -> dict[str, str]:
        partitioned = rows.withColumn(PART, F.expr(self.partition))
        partitioned = partitioned.hint("rebalance", PART) if regroup else partitioned
        writer = partitioned.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy(PART).parquet(f"{self.path}/{folder}")
        names = filesystem.list_names(self.spark, f"{self.path}/{folder}")
        return {
            n.partition("=")[2]: f"{folder}/{n}"
            for n in names
            if n.startswith(f"{PART}=")
        }

    def _current(self, manifest: dict, only: Collection[int] | None) -> DataFrame:
        live = _live_partition_folders(manifest, only)
        with_deltas = [folders for folders in live if len(folders) > 1]
        if not self.keys or not with_deltas:
            return self._scan(manifest, live)
        bases = self._scan(manifest, (folders[:1] for folders in with_deltas))
        deltas = self._scan(manifest, (folders[1:] for folders in with_deltas))
        return (
            self._scan(manifest, (folders for folders in live if len(folders) == 1))
            .unionByName(
                bases.join(deltas.select(*self.keys), list(self.keys), "left_anti")
            )
            .unionByName(deduplicate_by_latest_delivery(deltas, self.keys))
        )

    def _scan(self, manifest: dict, folder_lists: Iterable[list[str]]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(manifest["schema"]))
        return reader.parquet(*self._paths(folder_lists))

    def _paths(self, folder_lists: Iterable[list[str]]) -> list[str]:
        return [
            f"{self.path}/{folder}" for folders in folder_lists for folder in folders
        ]

    def _state(self, before: int | None) -> dict | None:
        """Load the last committed batch's manifest, which lists each partition's directories."""

        def iter_batch_ids_desc() -> Iterable[int]:
            if before:
                yield before - 1
            names = filesystem.list_names(self.spark, self.path)
            batch_ids = [
                int(n.partition("=")[2]) for n in names if n.startswith(f"{DELIVERY}=")
            ]
            yield from sorted(
                (n for n in batch_ids if before is None or n < before), reverse=True
            )

        markers = (
            filesystem.read_marker(self.spark, self._marker(n))
            for n in iter_batch_ids_desc()
        )
        manifest = next(filter(None, markers), None)
        if manifest and manifest.get("partition") != self.partition:
            raise ValueError(f"{self.path} was written with another layout")
        return manifest

    def _marker(self, number: int) -> str:
        return f"{self.path}/{DELIVERY}={number}/_delivered.json"


def _live_partition_folders(
    manifest: dict, only: Collection[int] | None
) -> list[list[str]]:
    live = manifest["partitions"]
    return [live[part] for part in live if only is None or int(part) in only]
