"""Silver kept from deliveries that may repeat: every distinct row counts once."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealerflow.plans.cleaning import clean_listings
from dealerflow.plans.reports import row_digest
from dealerflow.schema import BRONZE_COLUMNS, SILVER_SCHEMA
from dealerflow.sources.tables import make_folder, move_into_place

# Delivered silver rows with the digest of the bronze row each comes from.
DELIVERED_SCHEMA = T.StructType([T.StructField("digest", T.StringType()), T.StructField("listing_id", T.StringType()),
                                 *SILVER_SCHEMA.fields])


def read_delivered(spark: SparkSession, table: str) -> DataFrame:
    """The silver table that ``load_delivery`` adds to, with digest and listing_id."""
    make_folder(spark, table)
    return spark.read.schema(DELIVERED_SCHEMA).option("recursiveFileLookup", "true").parquet(table)


def load_delivery(bronze: DataFrame, table: str) -> None:
    """Clean the delivered rows that ``table`` does not hold yet and add them to it.

    Rows are the same if all columns but the file name are equal.  Only their digests
    are compared with the table's, and the new rows appear in one step, so a load
    that fails leaves nothing and can be run again.  One load may run at a time.

    Same rows have the same listing date.  Each load is stored by date, and only what the
    table holds between the delivery's first and last date is read, so a delivery of recent
    listings isn't compared with all earlier ones.
    """
    spark = bronze.sparkSession
    first, last = bronze.agg(F.min("listed_date"), F.max("listed_date")).first()
    known = read_delivered(spark, table).where(F.col("listed_date").between(F.lit(first), F.lit(last))).select("digest")
    rows = bronze.withColumn("digest", row_digest(BRONZE_COLUMNS))
    silver = clean_listings(rows, keep=["digest", "listing_id"]).dropDuplicates(["digest"])
    written = f"{table.rstrip('/')}/.load-{uuid4().hex}"
    new = silver.join(known, "digest", "left_anti")
    new.repartitionByRange("listed_date", "digest").sortWithinPartitions("listed_date").write.parquet(written)
    move_into_place(spark, written, f"{table.rstrip('/')}/load-{uuid4().hex}")
