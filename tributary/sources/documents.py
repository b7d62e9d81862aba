"""Document-store collections through Spark's MongoDB connector.

The connector is not bundled with Spark; these functions need it on the
classpath. Connection and collection always come from the caller. The
payload transforms (flat string documents, id field dropped) are separate
functions, so they can be checked without a store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STORE_ID_FIELD = "_id"


def as_documents(df: DataFrame) -> DataFrame:
    """One flat document per row: every field as a string, missing as null."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def from_documents(docs: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """Rows of a collection: the store's id dropped; with ``schema``, its
    columns as text (a missing field gives NULL)."""
    if schema is None:
        return docs.drop(STORE_ID_FIELD)
    present = set(docs.columns)
    return docs.select(*[(F.col(f.name) if f.name in present else F.lit(None))
                         .cast(f.dataType).alias(f.name) for f in schema.fields])


def write_documents(df: DataFrame, options: dict[str, str]) -> None:
    """Append rows as documents; never replaces the collection."""
    as_documents(df).write.format("mongodb").mode("append").options(**options).save()


def read_documents(spark: SparkSession, options: dict[str, str],
                   schema: T.StructType | None = None) -> DataFrame:
    """Scan a collection; the schema is inferred from the documents unless given."""
    reader = spark.read.format("mongodb").options(**options)
    return from_documents(reader.load(), schema)
