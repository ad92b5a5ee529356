"""Bulk load of shop extracts delivered as CSV files.

Files are read with the declared schema (never inferred): UTF-8, comma
separated, a header line, double quotes where needed, an empty field for
null, ISO-8601 timestamps with an offset and decimals with a point. Records
that do not fit are not dropped silently: they are set aside as text with
the file they came from and the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tendero.session import ensure_settings
from tendero.sources.tables import EXTRACTS, TableSpec

CORRUPT = "_corrupt_record"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
SHOP_EXTRACTS = ("shopper", "catalog_product", "purchase_order", "order_line", "order_payment")

# Stands for a quoted empty field while a file is read, as Spark would take it for a null.
EMPTY = "\ufdd0"

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv_extract(df: DataFrame, path: str) -> None:
    """Write rows in the delivery format the loader reads."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).option("emptyValue", '""').csv(path)


def read_csv_extract(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Parse CSV files with the declared schema; a record that does not fit keeps its text in ``_corrupt_record``."""
    schema = T.StructType([*spec.read_schema.fields, T.StructField(CORRUPT, T.StringType())])
    texts = [name for name, kind in spec.columns if kind == T.StringType()]
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("emptyValue", EMPTY)
        # Quoted values may hold line breaks, so a file is read by one task.
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .schema(schema)
        .csv(path)
        .withColumns({name: F.when(F.col(name) == EMPTY, "").otherwise(F.col(name)) for name in texts})
        .withColumn("_file", F.input_file_name())
    )


def _reason(spec: TableSpec) -> F.Column:
    """'wrong field count' when the record does not split into the declared columns, else 'unparsable value'."""
    as_text = ", ".join(f"{c} STRING" for c in spec.names) + ", __bad STRING"
    reparsed = F.from_csv(
        F.col(CORRUPT), as_text,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "__bad", **{k: v for k, v in CSV_OPTIONS.items() if k != "header"}},
    )
    return F.when(reparsed["__bad"].isNotNull(), F.lit("wrong field count")).otherwise(F.lit("unparsable value"))


def ingest_csv(spark: SparkSession, csv_root: str, target: str, names=SHOP_EXTRACTS) -> DataFrame:
    """Load ``csv_root/<extract>/`` into typed tables under ``target``; return (table, rows_read, rows_malformed).

    Parsed records are staged once, then split into the typed table and the
    malformed records (as JSON text with file and reason).
    """
    ensure_settings(spark)
    report = []
    for name in names:
        spec = EXTRACTS[name]
        staged_path = f"{target}/_staged/{name}"
        read_csv_extract(spark, f"{csv_root}/{name}", spec).write.mode("errorifexists").parquet(staged_path)
        staged = spark.read.parquet(staged_path)
        good = staged.where(F.col(CORRUPT).isNull()).select(*spec.names)
        bad = staged.where(F.col(CORRUPT).isNotNull()).select(
            F.col("_file").alias("file"), F.col(CORRUPT).alias("record"), _reason(spec).alias("reason")
        )
        good.write.mode("errorifexists").parquet(f"{target}/{name}")
        bad.write.mode("errorifexists").json(f"{target}/_malformed/{name}")
        rows_read = spark.read.schema(spec.read_schema).parquet(f"{target}/{name}").count()
        rows_bad = spark.read.schema("file string, record string, reason string").json(f"{target}/_malformed/{name}").count()
        report.append((name, rows_read, rows_bad))
    return spark.createDataFrame(report, "table string, rows_read bigint, rows_malformed bigint")
