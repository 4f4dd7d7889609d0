"""Raw dump ingestion: JSON Lines comments and stories, the CSV of hand labels.

Readers take declared schemas, so no inference pass runs over the (bzip2-compressed,
splittable) input; the codec follows from the file extension.  Broken JSON lines are
kept aside instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpulse import schemas, storage
from civicpulse.sources.snapshots import write_snapshot

CORRUPT_COL = "_corrupt_record"


def read_json_dump(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read JSON Lines with a declared schema (or with inference over every line if None)."""
    reader = spark.read
    if schema is None:
        reader = reader.option("samplingRatio", 1.0)
    else:
        reader = reader.schema(schema)
    return reader.option("mode", "PERMISSIVE").json(path)


def read_label_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the label CSV by its header; every column stays text, white space kept."""
    return (
        spark.read.schema(schemas.LABELS)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", False)
        .csv(path)
    )


def ingest(spark: SparkSession, sources: dict[str, tuple[str, str]], out_dir: str,
           overwrite: bool = False) -> DataFrame:
    """Copy raw inputs to Parquet snapshots and report rows read and written per source.

    `sources` maps a source name to (format, path) with format 'json' or 'csv'.  The
    schema of a JSON source is the declared schema of that table name.
    """
    # Observed metrics leave a session unable to ship models that MLlib trains in it, so the
    # dumps are read in a session of their own.
    reading, rows = spark.newSession(), []
    for name, (fmt, path) in sources.items():
        if fmt == "json":
            df = read_json_dump(reading, path, schemas.BY_NAME[name])
        elif fmt == "csv":
            df = read_label_csv(reading, path)
        else:
            raise ValueError(f"unknown format {fmt}")
        target = f"{out_dir}/{name}"
        seen = Observation()
        write_snapshot(df.observe(seen, F.count(F.lit(1)).alias("n")), target, overwrite=overwrite)
        rows.append((name, seen.get["n"], spark.read.parquet(target).count()))
    schema = "source string, rows_read bigint, rows_written bigint"
    return spark.createDataFrame(rows, schema)


def read_json_with_quarantine(spark: SparkSession, path: str, schema: T.StructType,
                              out_dir: str) -> dict[str, DataFrame]:
    """Parse a JSON Lines dump, setting each broken line aside with its raw text.

    One pass reads the dump and writes it partitioned by outcome; ``parsed`` rows keep
    the declared columns and ``corrupt`` rows keep the raw line.  A line is broken if it
    is no JSON object; a field of another type than declared only becomes NULL.  Blank
    lines are skipped by the reader.  Returns the two outputs read back.
    """
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT_COL, T.StringType())])
    raw = (
        spark.read.schema(with_corrupt)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COL)
        .json(path)
    )
    broken = F.col(CORRUPT_COL).isNotNull() & F.json_object_keys(CORRUPT_COL).isNull()
    tagged = raw.withColumn(
        "outcome", F.when(broken, "corrupt").otherwise("parsed")
    )
    write_snapshot(tagged, out_dir, partition_by=["outcome"])
    stored = spark.read.schema(tagged.schema).parquet(out_dir)
    return {
        "parsed": stored.where(F.col("outcome") == "parsed").drop("outcome", CORRUPT_COL),
        "corrupt": stored.where(F.col("outcome") == "corrupt").select(CORRUPT_COL),
    }


def ingest_json(spark: SparkSession, path: str, schema: T.StructType, target: str) -> None:
    """Copy a JSON Lines dump to a Parquet snapshot at `target`, without its broken lines.

    Those stay in ``<target>.lines``.  The dump is read once; a finished copy that an
    interrupted run left there is used.
    """
    lines = f"{target}.lines"
    if not storage.exists(spark, lines):
        read_json_with_quarantine(spark, path, schema, lines)
    if storage.exists(spark, f"{lines}/outcome=parsed"):
        storage.rename(spark, f"{lines}/outcome=parsed", target)
    else:
        write_snapshot(spark.createDataFrame([], schema), target)


def inferred_schema_table(spark: SparkSession, path: str) -> DataFrame:
    """Column names and inferred Spark SQL types of a JSON Lines dump (all lines read)."""
    inferred = read_json_dump(spark, path, None).schema
    rows = [(f.name, f.dataType.simpleString().upper()) for f in inferred.fields]
    return spark.createDataFrame(rows, "column_name string, data_type string")
