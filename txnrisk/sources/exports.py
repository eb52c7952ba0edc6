"""CSV exports of predictions and metrics for SQL tables and dashboards."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnrisk.sources import files
from txnrisk.sources.addresses import FixedPathPublisher
from txnrisk.sources.tables import register_table, create_small_dataframe

_RUN_FOLDER_PATTERN = re.compile(r"run_id=(-?\d+)")


@dataclass(frozen=True)
class CsvExportSpec:
    """Schema and format of a CSV export. Column names use the same case as the header."""

    name: str
    columns: tuple[tuple[str, str], ...]
    header: bool

    @property
    def schema(self) -> str:
        """The DDL schema for reading, with lowercase column names."""
        return ", ".join(
            f"{name.lower()} {data_type}" for name, data_type in self.columns
        )

    def project(self, df: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Select ``passthrough_columns``, then the export columns cast to their declared types."""
        exported = [
            F.col(name.lower()).cast(data_type).alias(name)
            for name, data_type in self.columns
        ]
        return df.select(*passthrough_columns, *exported)

    def write(
        self,
        df: DataFrame,
        folder: str,
        single_file: bool = False,
        by: Sequence[str] = (),
    ) -> None:
        """Write CSV files to a new folder, optionally partitioned by the columns in ``by``.

        By default each task writes its own part files. With ``single_file``, each folder gets one
        file regardless of size: lines are still formatted in parallel, but one task writes them.
        """
        names = [name for name, _ in self.columns]
        # The writer receives a single string column whose name is the header line.
        line = F.to_csv(F.struct(*names)).alias(",".join(names))
        lines = self.project(df, *by).select(*by, line)
        if single_file:
            lines = lines.repartition(*by) if by else lines.repartition(1)
        writer = lines.write.partitionBy(*by).option("maxRecordsPerFile", 0)
        writer.csv(folder, header=self.header, sep="\t", quote="")

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read an export written by :meth:`write`."""
        return spark.read.csv(folder, schema=self.schema, header=self.header)

    @property
    def table_options(self) -> dict[str, str]:
        """The CSV options for a catalog table backed by this export."""
        return {"header": str(self.header).lower()}

    def register(
        self, spark: SparkSession, database: str, table: str, folder: str
    ) -> str:
        """Register the output of :meth:`write` as an external table and return its name."""
        schema = StructType.fromDDL(self.schema)
        return register_table(
            spark, database, table, folder, schema, "csv", self.table_options
        )


PREDICTIONS = CsvExportSpec(
    "predictions_csv",
    tuple(
        (name, "double") for name in ("Time_seconds", "Amount", "class", "prediction")
    ),
    header=True,
)
METRICS = CsvExportSpec(
    "metrics", (("metric", "string"), ("value", "double")), header=False
)


class RunExports:
    """A CSV export partitioned by model run. Publishing overwrites only the runs in the input."""

    def __init__(
        self, spark: SparkSession, output_dir: str, export: CsvExportSpec
    ) -> None:
        self.spark = spark
        self.export = export
        self.addresses = FixedPathPublisher(spark, output_dir)
        self.folder = files.join(output_dir, export.name)

    @property
    def _schema(self) -> str:
        return f"run_id bigint, {self.export.schema}"

    def publish(self, df: DataFrame, single_file: bool = True) -> None:
        """Export each run in ``df`` to ``run_id=<id>``, as one file or as parallel part files."""
        with self.addresses.replacing(within=self.export.name) as staging_dir:
            self.export.write(
                df, files.join(staging_dir, self.export.name), single_file, ["run_id"]
            )

    def folders(self) -> dict[int, str]:
        """Map each run ID to its partition folder."""
        matches = map(
            _RUN_FOLDER_PATTERN.fullmatch, files.list_names(self.spark, self.folder)
        )
        return {
            int(match[1]): files.join(self.folder, match[0])
            for match in matches
            if match
        }

    def read(self) -> DataFrame:
        """Read the exports of all runs, including the ``run_id`` column."""
        if not files.list_names(self.spark, self.folder):
            return create_small_dataframe(self.spark, [], self._schema)
        pattern = files.escape_glob(self.folder)
        df = self.spark.read.csv(
            pattern, schema=self._schema, header=self.export.header
        )
        return df.select(*StructType.fromDDL(self._schema).names)

    def register(self, database: str, table: str) -> str:
        """Register the current exports as an external table partitioned by run; return its name."""
        return register_table(
            self.spark,
            database,
            table,
            self.folder,
            StructType.fromDDL(self._schema),
            file_format="csv",
            options=self.export.table_options,
            partition_by="run_id",
            partitions=self.folders(),
        )
