"""Input table schemas, with batch and streaming readers that validate against them."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, struct, to_json, xxhash64
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from reviewlens.sources import files

# Stored types that are accepted in place of a declared one.
_ACCEPTED_TYPES = {
    DoubleType: NumericType,
    LongType: IntegralType,
    TimestampType: (TimestampType, TimestampNTZType),
}

# Cap the micro-batch size so that stopping a stream partway through a backlog loses only minutes of work.
_BATCH_BYTES_PER_CORE = 2**30


class SchemaError(ValueError):
    """Raised when a table is missing a required column or has a column of the wrong type."""


@dataclass(frozen=True)
class Table:
    """A table stored as ``<folder>/<name>.parquet``, which may be a single file or a directory."""

    name: str
    schema: StructType
    optional: tuple[str, ...] = ()

    @property
    def record(self) -> StructType:
        """The schema of a raw source record."""
        return self.schema

    def path(self, folder: str) -> str:
        """Return the table's path within a data folder."""
        return files.join_path(folder, f"{self.name}.parquet")

    def needing(self, *columns: str) -> "Table":
        """Return a copy of this table definition in which only ``columns`` are required."""
        return replace(
            self,
            optional=tuple(name for name in self.schema.names if name not in columns),
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate ``df`` against the declared schema and upcast numeric columns, without triggering a Spark job.

        Timestamps without a time zone are interpreted as UTC, and extra columns pass through.
        Raises ``SchemaError`` listing every missing or mistyped column.
        """
        actual_types = {field.name: field.dataType for field in df.schema}
        errors, casts = [], {}
        for field in self.schema:
            expected = field.dataType
            actual = actual_types.get(field.name)
            if actual is None:
                if field.name not in self.optional:
                    errors.append(f"column {field.name} is missing")
            elif not isinstance(
                actual, _ACCEPTED_TYPES.get(type(expected), type(expected))
            ):
                errors.append(
                    f"column {field.name} is {actual.simpleString()}, not {expected.typeName()}"
                )
            elif isinstance(expected, NumericType) and actual != expected:
                casts[field.name] = col(field.name).cast(expected)
            elif isinstance(actual, TimestampNTZType):
                casts[field.name] = concat(field.name, lit("Z")).cast(expected)
        if errors:
            raise SchemaError(f"Table {self.name}: {'; '.join(errors)}")
        return df.withColumns(casts) if casts else df

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the table and validate its schema."""
        return self.conform(spark.read.parquet(self.path(folder)))

    def stream(
        self, spark: SparkSession, folder: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a schema-validated stream that picks up new files.

        The schema is fixed at startup: inferred from existing files if there are any, otherwise the declared one.
        """
        path = self.path(folder)
        has_files = any(
            not name.startswith(("_", ".")) for name in files.list_dir(spark, path)
        )
        reader = spark.readStream.schema(
            spark.read.parquet(path).schema if has_files else self.schema
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option(
                "maxBytesPerTrigger",
                spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE,
            )
        if files.is_file(spark, path):
            # File sources require a directory or a glob, so convert the path to a glob matching only this file.
            path = f"{path[:-1]}[{path[-1]}]"
        return self.conform(reader.parquet(path))


class _ReviewTable(Table):
    """Adds a content hash as a surrogate key if ``review_id`` is absent. Identical rows get the same key."""

    @property
    def record(self) -> StructType:
        return StructType([field for field in self.schema if field.name != "review_id"])

    def conform(self, df: DataFrame) -> DataFrame:
        if "review_id" not in df.columns:
            df = df.select(xxhash64(to_json(struct("*"))).alias("review_id"), "*")
        return super().conform(df)


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_TEXT = StringType()
_WHOLE = LongType()
_REAL = DoubleType()
_FLAG = BooleanType()
_INSTANT = TimestampType()

_REVIEW_CONTENT_FIELDS = dict(
    rating=_REAL,
    title=_TEXT,
    text=_TEXT,
    images=ArrayType(_struct(image_url=_TEXT, attachment_type=_TEXT)),
    asin=_TEXT,
    parent_asin=_TEXT,
    user_id=_TEXT,
    timestamp=_WHOLE,
    helpful_vote=_WHOLE,
    verified_purchase=_FLAG,
)
_SOURCE_LINE_SCHEMA = _struct(line_id=_WHOLE, source_file=_TEXT, line=_TEXT)

REVIEWS = _ReviewTable(
    "reviews",
    _struct(review_id=_WHOLE, **_REVIEW_CONTENT_FIELDS),
    ("title", "asin", "user_id"),
)
PRODUCTS = Table(
    "products",
    _struct(
        parent_asin=_TEXT, title=_TEXT, price=_TEXT, main_category=_TEXT, store=_TEXT
    ),
    ("title", "main_category", "store"),
)
REVIEW_LINES = Table("review_lines", _SOURCE_LINE_SCHEMA)
PRODUCT_LINES = Table("product_lines", _SOURCE_LINE_SCHEMA)
REVIEW_UPDATES = Table(
    "review_updates",
    _struct(
        update_id=_WHOLE,
        review_id=_WHOLE,
        changed_at=_INSTANT,
        is_deleted=_FLAG,
        **_REVIEW_CONTENT_FIELDS,
    ),
    REVIEWS.optional,
)
SCORE_LOG = Table(
    "score_log",
    _struct(
        review_id=_WHOLE,
        model_name=_TEXT,
        scored_at=_INSTANT,
        probability=_REAL,
        audit_votes=_WHOLE,
    ),
)
SAVED_MODEL = Table("saved_model", _struct(feature=_TEXT, idf=_REAL, coefficient=_REAL))
STOP_WORDS = Table("stop_words", _struct(word=_TEXT))
