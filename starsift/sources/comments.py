"""Read comment collections from any Spark data source using an explicit schema."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType, NumericType, StringType, StructField, StructType

from starsift.operators.quality import UnusableCollectionError
from starsift.session import SCAN_PARTITIONS_SETTING
from starsift.sources import files
from starsift.sources.tables import Table

WORDS_SCHEMA = "words ARRAY<STRING>"
# Labels of any numeric type are cast to DOUBLE, so one schema covers both ratings and binary labels.
COMMENT_SCHEMA = f"doc_id BIGINT, product_id BIGINT, posted_at TIMESTAMP_NTZ, {WORDS_SCHEMA}, classify DOUBLE"
FEED_SCHEMA = f"doc_id BIGINT, revision INT, product_id BIGINT, posted_at TIMESTAMP_NTZ, {WORDS_SCHEMA}"

# These columns are read as null when missing from the source, unless the job explicitly requires them.
OPTIONAL_COLUMNS = frozenset({"product_id", "posted_at", "classify"})
LABEL = ("classify",)

_SELF_DESCRIBING_FORMATS = ("parquet", "orc", "avro")
_BATCH_BYTES_PER_CORE = 512 << 20


@dataclass(frozen=True)
class Source:
    """Data source for a collection. ``options`` are passed to the Spark reader and override session defaults.

    ``id_field`` and ``label_field`` name the source fields mapped to ``doc_id`` and ``classify``. IDs may be
    integers or strings; without a stored type, a custom ID field is read as a string. Connectors configured
    through options need no location::

        Source(format="mongodb", options={"database": "shop", "collection": "comments"}, id_field="_id")
    """

    location: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    id_field: str = "doc_id"
    label_field: str = "classify"

    def __post_init__(self):
        object.__setattr__(self, "location", self.location and str(self.location))

    def read(
        self,
        spark: SparkSession,
        schema: str | None = None,
        needs: Collection[str] = (),
    ) -> DataFrame:
        """Read as a batch, using the stored schema if none is given. Result tables are also supported.

        Raise an error if a declared column is missing from the source, unless it is optional and not in ``needs``.
        """
        if schema is None:
            return self._renamed(
                spark.read.load(self._folder(spark), self.format, **self.options)
            )
        df = self._load(spark, spark.read, self._folder(spark), schema, needs)
        if self.format not in (*_SELF_DESCRIBING_FORMATS, "text") and not df.isEmpty():
            # Without a stored schema, treat all-null columns as missing. The scan stops at the first non-null value.
            for name in _get_required_columns(schema, needs):
                if df.filter(F.col(name).isNotNull()).isEmpty():
                    raise self._missing(name)
        return df

    def stream(
        self, spark: SparkSession, schema: str, needs: Collection[str] = ()
    ) -> DataFrame:
        """Read as a stream. A file backlog is split into bounded micro-batches, unless overridden by the options."""
        if self._folder(spark) != self.location:
            raise ValueError(
                f"{self.location} is a result table, whose later writes a stream would miss or count twice. "
                f"To stream its present rows, name {self._folder(spark)}."
            )
        reader, location = spark.readStream, self.location
        if location and "maxfilespertrigger" not in map(str.lower, self.options):
            reader = reader.option(
                "maxBytesPerTrigger",
                _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
            )
        if location and files.is_file(spark, location):
            # File streams require a folder or a glob, so convert a single file path to a glob.
            folder, separator, filename = location.rpartition("/")
            location = f"{folder}{separator}{{{filename}}}"
        return self._load(spark, reader, location, schema, needs)

    def _folder(self, spark: SparkSession) -> str | None:
        """Return the source location or, for a result table, its current data folder."""
        if (
            self.location
            and self.format == "parquet"
            and (table := Table(spark, self.location)).folders()
        ):
            if not table.is_compact():
                raise ValueError(
                    f"The table at {self.location} holds unmerged batches; compact it first."
                )
            return table.folders()[0]
        return self.location

    def _load(
        self,
        spark: SparkSession,
        reader: DataFrameReader | DataStreamReader,
        location: str | None,
        schema: str,
        needs: Collection[str],
    ) -> DataFrame:
        stored_types = self._stored_types(spark, location)
        for name in _get_required_columns(schema, needs) if stored_types else ():
            if self._field(name).lower() not in stored_types:
                raise self._missing(name)

        fields, casts = [], {}
        for column in StructType.fromDDL(schema):
            data_type = stored_types.get(self._field(column.name).lower())
            if isinstance(data_type, NumericType) and isinstance(
                column.dataType, NumericType
            ):
                casts[column.name] = F.col(column.name).cast(column.dataType)
            elif column.name == "doc_id" and (
                isinstance(data_type, StringType) or self.id_field != "doc_id"
            ):
                data_type = StringType()
            else:
                data_type = column.dataType
            fields.append(StructField(self._field(column.name), data_type))
        df = reader.load(
            location, format=self.format, schema=StructType(fields), **self.options
        )
        return self._renamed(df).withColumns(casts)

    def _stored_types(
        self, spark: SparkSession, location: str | None
    ) -> dict[str, DataType]:
        """Map lowercase column names to stored types. Empty if the format has no schema or no files exist yet."""
        if self.format not in _SELF_DESCRIBING_FORMATS:
            return {}
        try:
            stored_schema = spark.read.load(
                location, self.format, **self.options
            ).schema
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return {}
        return {column.name.lower(): column.dataType for column in stored_schema}

    def _field(self, column: str) -> str:
        return {"doc_id": self.id_field, "classify": self.label_field}.get(
            column, column
        )

    def _renamed(self, df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed(
            {self.id_field: "doc_id", self.label_field: "classify"}
        )

    def _missing(self, column: str) -> UnusableCollectionError:
        return UnusableCollectionError(
            f"Column '{self._field(column)}' of {self.location or self.format} is missing."
        )


def read_comments(
    spark: SparkSession,
    source: Source,
    schema: str = COMMENT_SCHEMA,
    needs: Collection[str] = (),
) -> DataFrame:
    """Read and optionally repartition comments, as tokenizing and hashing cost several times as much as the scan."""
    return repartition_scan(source.read(spark, schema, needs))


def repartition_scan(df: DataFrame) -> DataFrame:
    """Repartition into ``spark.starsift.scanPartitions`` partitions. If that setting is unset, skip the shuffle."""
    num_partitions = df.sparkSession.conf.get(SCAN_PARTITIONS_SETTING, None)
    return df.repartition(int(num_partitions)) if num_partitions else df


def _get_required_columns(schema: str, needs: Collection[str]) -> list[str]:
    return [
        name
        for name in StructType.fromDDL(schema).names
        if name in needs or name not in OPTIONAL_COLUMNS
    ]
