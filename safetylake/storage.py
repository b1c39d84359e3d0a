"""Storage helpers for tables and small text files on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any
from urllib.parse import quote, unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 CSV. Whitespace and quoted line breaks are preserved so that text round-trips unchanged.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable across tasks, so cap their size.
CSV_RECORDS_PER_FILE = 250_000
_FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

_RUN_PREFIX = "run-"


@dataclass(frozen=True)
class Folder:
    """A path or URI bound to the Spark session that reads and writes it.

    Tables at caller-supplied paths are never overwritten. Overwrite mode applies only inside a run's subfolder,
    where any existing data must come from an earlier attempt of the same run.
    """

    spark: SparkSession
    path: str
    _within_run: bool = False

    def __truediv__(self, name: str) -> "Folder":
        return replace(self, path=f"{self.path.rstrip('/')}/{name}")

    @property
    def write_mode(self) -> str:
        return "overwrite" if self._within_run else "errorifexists"

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    @cached_property
    def hadoop_path(self) -> JavaObject:
        return self._hadoop("Path")(self.path)

    @cached_property
    def file_system(self) -> JavaObject:
        return self.hadoop_path.getFileSystem(self._configuration)

    @property
    def _configuration(self) -> JavaObject:
        return self.spark.sparkContext._jsc.hadoopConfiguration()

    def _hadoop(self, class_name: str) -> Any:
        return getattr(
            self.spark.sparkContext._jvm, f"org.apache.hadoop.fs.{class_name}"
        )

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def create(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def _visible_names(self) -> Iterator[str]:
        statuses = (
            self.file_system.listStatus(self.hadoop_path) if self.exists() else ()
        )
        names = (status.getPath().getName() for status in statuses)
        return (name for name in names if not name.startswith(("_", ".")))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        return sorted(self._visible_names())

    def is_empty(self) -> bool:
        return not any(self._visible_names())

    def of_run(self, run_id: str) -> "Folder":
        """Return a run's subfolder. Run IDs are free text, so they are URL-encoded to prevent path traversal."""
        return replace(self / (_RUN_PREFIX + quote(run_id, safe="")), _within_run=True)

    def run_ids(self) -> list[str]:
        """Return the IDs of the runs that have a subfolder here."""
        return [
            unquote(name.removeprefix(_RUN_PREFIX))
            for name in self.names()
            if name.startswith(_RUN_PREFIX)
        ]

    def copy_to(self, target: "Folder") -> None:
        """Copy a small folder, such as a saved model. Use Spark to copy data tables."""
        copy_args = (
            self.file_system,
            self.hadoop_path,
            target.file_system,
            target.hadoop_path,
            False,
        )
        self._hadoop("FileUtil").copy(*copy_args, self._configuration)

    def write_text(self, name: str, text: str) -> None:
        """Write to a hidden temporary file and rename it, so that readers never see a partial write."""
        temp_path = (self / f"_draft-{uuid.uuid4().hex}").hadoop_path
        stream = self.file_system.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        rename_enum = self._hadoop("Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop("FileContext").getFileContext(
            self.file_system.getUri(), self._configuration
        )
        context.rename(temp_path, (self / name).hadoop_path, options)

    def read_text(self, name: str) -> str:
        stream = self.file_system.open((self / name).hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_json(self, name: str, document: Any) -> None:
        self.write_text(name, json.dumps(document, indent=2, default=str) + "\n")

    def read_json(self, name: str) -> Any:
        """Return the parsed JSON file, or None if it does not exist."""
        return json.loads(self.read_text(name)) if (self / name).exists() else None

    def write_table(self, df: DataFrame, **options: Any) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame that reads it back."""
        df.write.options(**options).parquet(self.path, mode=self.write_mode)
        return self.read_table(df.schema)

    def read_table(self, schema: StructType | str, **options: Any) -> DataFrame:
        return self.spark.read.schema(schema).options(**options).parquet(self.path)

    def write_csv(
        self, df: DataFrame, *, append: bool = False, gzip: bool = False
    ) -> None:
        compression = _FAST_GZIP if gzip else {}
        writer = df.write.options(
            **CSV_DIALECT, **compression, maxRecordsPerFile=CSV_RECORDS_PER_FILE
        )
        writer.csv(self.path, mode="append" if append else self.write_mode)

    def read_csv(self, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).options(**CSV_DIALECT).csv(self.path)


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of a file or folder listed by ``DataFrame.inputFiles``."""
    file = Folder(spark, unquote(uri))
    return file.file_system.getContentSummary(file.hadoop_path).getLength()
