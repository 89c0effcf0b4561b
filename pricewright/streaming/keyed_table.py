"""A Parquet table that supports streaming upserts and exposes the latest row per key."""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from pricewright.functions.sql import literal, quote, quoted
from pricewright.operators.frames import aggregate
from pricewright.sources.folders import Folder


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: each part holds the changes of one or more batches, and reads take the latest row per key.

    Recent parts are compacted with the preceding part once they reach half its row count. A small batch therefore
    never rewrites the table, and both write amplification and the number of parts per read are logarithmic.
    Each numbered commit lists the live parts, so a crash never exposes a partial write and no directory listing
    is needed. Parts not referenced by the latest commit are left for the owner's retention policy to clean up.
    """

    folder: Folder
    schema: StructType
    keys: Sequence[str]

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._current_rows(list(self.live_parts())).select(
            *quoted(self.schema.names)
        )

    def live_parts(self) -> dict[str, int]:
        """Return the folder name and row count of each live part, oldest first."""
        return self._last_commit()["parts"]

    def merge(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert a batch containing at most one row per key. Replaying a batch is idempotent."""
        last_commit = self._last_commit()
        if batch_id <= last_commit["batch_id"]:
            # A replayed batch must still be evaluated for the streaming state to advance.
            updates.write.format("noop").mode("append").save()
            return
        older_parts = last_commit["parts"]
        recent_parts = self._write_part(
            updates.selectExpr("*", f"{literal(batch_id)} AS _batch")
        )
        while older_parts and 2 * sum(recent_parts.values()) >= next(
            reversed(older_parts.values())
        ):
            recent_parts.update([older_parts.popitem()])
        if len(recent_parts) > 1:
            recent_parts = self._write_part(self._current_rows(list(recent_parts)))
        commit = {
            "number": last_commit["number"] + 1,
            "batch_id": batch_id,
            "parts": older_parts | recent_parts,
        }
        (self.folder / "commits").write_document(str(commit["number"]), commit)

    def _last_commit(self) -> dict[str, Any]:
        """Find the latest commit by exponential search. Relies on commits being numbered from 1 without gaps."""
        commits, upper_bound = self.folder / "commits", 1
        while commits.has_document(str(upper_bound)):
            upper_bound *= 2
        last_number = bisect_left(
            range(1, upper_bound),
            True,
            key=lambda number: not commits.has_document(str(number)),
        )
        return (
            commits.read_document(str(last_number))
            if last_number
            else {"number": 0, "batch_id": -1, "parts": {}}
        )

    def _write_part(self, df: DataFrame) -> dict[str, int]:
        name = f"part-{uuid.uuid4().hex}"
        return {name: self.folder.write_table(name, df).count()}

    def _current_rows(self, parts: Sequence[str]) -> DataFrame:
        storage_schema = StructType([*self.schema, StructField("_batch", LongType())])
        df = self.folder.spark.read.schema(storage_schema).parquet(
            *((self.folder / name).path for name in parts)
        )
        return self._newest(df) if len(parts) > 1 else df

    def _newest(self, df: DataFrame) -> DataFrame:
        aggregations = {
            name: f"max_by({quote(name)}, _batch)"
            for name in df.columns
            if name not in self.keys
        }
        return aggregate(df, self.keys, aggregations)
