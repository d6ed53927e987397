"""The output directory for a job's tables, exports and reports."""

import uuid
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from toxledger import reporting
from toxledger.sources import filesystem
from toxledger.sources.buckets import Buckets
from toxledger.sources.scratch import get_checkpoint_dir
from toxledger.sources.tables import MissingTableError, table_path

# CSV options compatible with spreadsheets and pandas. Spark's defaults would trim values and escape
# quotes with backslashes.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Workspace:
    """A directory of named outputs. Saving to an existing name overwrites only that output.

    The previous output stays readable until its replacement is fully written, and is then moved to
    ``_superseded``. Nothing is ever deleted. If ``folder`` is omitted, a new directory under the
    cluster's shared checkpoint directory is used.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        if folder is None:
            folder = filesystem.join(
                get_checkpoint_dir(spark), f"job-{uuid.uuid4().hex}"
            )
        self.spark = spark
        self.folder = str(folder)
        self._schemas: dict[str, StructType] = {}

    def path(self, *names: str) -> str:
        """Return the path of an entry in the workspace."""
        return filesystem.join(self.folder, *names)

    def has(self, name: str) -> bool:
        """Return whether table ``name`` has been committed."""
        path = table_path(self.folder, name)
        return filesystem.recover_interrupted_publish(
            self.spark, path
        ) and filesystem.is_committed(self.spark, path)

    def save(
        self, df: DataFrame, name: str, buckets: Buckets | None = None
    ) -> DataFrame:
        """Write ``df`` as Parquet, bucketed if ``buckets`` is given, and read it back."""
        write_func = partial(buckets.write, df) if buckets else df.write.parquet
        path = self._publish(table_path(self.folder, name), write_func)
        self._schemas[name] = df.schema
        return self.spark.read.schema(df.schema).parquet(path)

    def load(self, name: str) -> DataFrame:
        """Read a saved table. Partial output from an interrupted write is treated as missing."""
        if not self.has(name):
            raise MissingTableError(
                f"The table '{name}' is not stored in {self.folder}: "
                "run the stage that writes it first."
            )
        # Schema inference triggers a Spark job, so reuse the schema cached by save() if available.
        cached_schema = self._schemas.get(name)
        reader = (
            self.spark.read.schema(cached_schema) if cached_schema else self.spark.read
        )
        return reader.parquet(table_path(self.folder, name))

    def buckets(self, name: str) -> Buckets | None:
        """Return the bucket spec of table ``name``, or ``None`` if it is not bucketed."""
        return Buckets.of_folder(self.spark, table_path(self.folder, name))

    def load_bucketed(self, name: str) -> DataFrame:
        """Like :meth:`load`, but preserve any bucketing so joins and aggregations can use it."""
        df, buckets = self.load(name), self.buckets(name)
        path = table_path(self.folder, name)
        return buckets.read(self.spark, path, df.schema) if buckets else df

    def save_csv(self, df: DataFrame, name: str) -> DataFrame:
        """Export ``df`` as UTF-8 CSV with a header and read it back with the original schema.

        Nulls and empty strings are both written as empty fields and are read back as null.
        """
        path = self._publish(
            self.path(f"{name}.csv"), df.write.options(**_CSV_OPTIONS).csv
        )
        reader = self.spark.read.schema(df.schema).options(**_CSV_OPTIONS)
        return reader.csv(path, multiLine=True, mode="FAILFAST")

    def save_json(self, df: DataFrame, name: str) -> None:
        """Export ``df`` as JSON Lines."""
        self._publish(
            self.path(f"{name}.json"), df.write.option("ignoreNullFields", False).json
        )

    def load_json(self, name: str, schema: str) -> DataFrame:
        """Read a table exported by :meth:`save_json`."""
        path = self.path(f"{name}.json")
        if not (
            filesystem.recover_interrupted_publish(self.spark, path)
            and filesystem.is_committed(self.spark, path)
        ):
            raise MissingTableError(
                f"There is no complete '{name}.json' in {self.folder}"
            )
        return self.spark.read.json(path, schema, mode="FAILFAST")

    def report(self, name: str, metrics: Mapping[str, Any]) -> None:
        """Log summary metrics and write them to ``reports/NAME.json``."""
        text = reporting.report(name, metrics)
        filesystem.write_text(
            self.spark, self.path("reports", f"{name}.json"), text + "\n"
        )

    def _publish(self, path: str, write_func: Callable[[str], None]) -> str:
        filesystem.publish_folder(self.spark, path, write_func)
        reporting.log.info("wrote %s", path)
        return path
