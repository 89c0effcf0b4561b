"""A folder of result tables and JSON documents on any Spark-supported file system."""

from __future__ import annotations

import json
import logging
import math
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from pricewright.runtime import get_output_root

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Folder:
    """An append-only output folder. Attempting to overwrite a table or document raises an error."""

    spark: SparkSession
    path: str

    @classmethod
    def for_run(cls, spark: SparkSession, job: str, path: str | None = None) -> Folder:
        """Return the folder at `path`, or a unique one for this run of `job` under the session's output root."""
        folder = cls(
            spark,
            str(path) if path else f"{get_output_root(spark)}/{job}-{uuid.uuid4().hex}",
        )
        log.info("%s writes to %s", job, folder.path)
        return folder

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def write_table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a Parquet table and read it back, so that downstream steps do not recompute it."""
        path = (self / name).path
        df.write.parquet(path, partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_csv(self, name: str, df: DataFrame, append: bool = False) -> None:
        """Write or append to a CSV table, with headers, standard quoting and microsecond-precision timestamps."""
        writer = df.write.options(
            header=True,
            escape='"',
            timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
            timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        writer.csv((self / name).path, mode="append" if append else "error")

    def read_table(self, name: str) -> DataFrame:
        """Read a Parquet table from this folder."""
        return self.spark.read.parquet((self / name).path)

    def write_document(self, name: str, content: Any) -> None:
        """Write `<name>.json` atomically. Rows are serialized as objects and non-finite numbers as null."""
        text = json.dumps(_to_json_value(content), indent=2, default=str)
        (file_system, path), (_, temp_path) = self._locate(
            f"{name}.json"
        ), self._locate(f".{uuid.uuid4().hex}.draft")
        if file_system.exists(path):
            raise FileExistsError(f"{self.path}/{name}.json already exists")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not file_system.rename(temp_path, path):
            raise OSError(f"{self.path}/{name}.json could not be written")

    def has_document(self, name: str) -> bool:
        """Return whether `<name>.json` exists."""
        file_system, path = self._locate(f"{name}.json")
        return file_system.exists(path)

    def first_bytes(self, name: str, n_bytes: int) -> bytes:
        """Read up to `n_bytes` bytes from the start of a file."""
        file_system, path = self._locate(name)
        stream = file_system.open(path)
        try:
            return bytes(stream.readNBytes(n_bytes))
        finally:
            stream.close()

    def read_document(self, name: str) -> Any:
        """Read `<name>.json`."""
        file_system, path = self._locate(f"{name}.json")
        if not file_system.exists(path):
            raise FileNotFoundError(f"{self.path} holds no {name}.json")
        stream = file_system.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def report(self, **metrics: Any) -> None:
        """Log a job's summary metrics and write them to `report.json`."""
        log.info("%s: %s", self.path, metrics)
        self.write_document("report", metrics)

    def folders_holding(self, file_name: str) -> list[str]:
        """Return the sorted names of the immediate subfolders that contain the given file."""
        file_system, pattern = self._locate(f"*/{file_name}")
        statuses = file_system.globStatus(pattern) or []
        return sorted(status.getPath().getParent().getName() for status in statuses)

    def _locate(self, name: str) -> tuple[Any, Any]:
        # PySpark has no single-file API, so use the Hadoop FileSystem API, as Spark's own writers do.
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def sanitize_path_component(text: str) -> str:
    """Sanitize text from a table or a plan, such as a column name, for use as a single path component."""
    return re.sub(r"[^\w-]", "_", text).lstrip("_") or "unnamed"


def _to_json_value(value: Any) -> Any:
    if isinstance(value, Row):
        value = value.asDict()
    if isinstance(value, Mapping):
        return {str(key): _to_json_value(item) for key, item in value.items()}
    if isinstance(value, (list, tuple)):
        return [_to_json_value(item) for item in value]
    return None if isinstance(value, float) and not math.isfinite(value) else value
