"""Loading tables with declared schemas.

Schemas are declared, never inferred: inference reads the data twice and
guesses differently from file to file. CSV rows that do not fit the schema
are kept and flagged instead of being silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"


def _schema(ddl: str) -> str:
    return ddl


# Declared schemas (DDL) of the raw exports the analyses read.
SCHEMAS: dict[str, str] = {
    "listings": _schema(
        "listing_id BIGINT, published_at TIMESTAMP_NTZ, locality STRING, last_price DOUBLE, "
        "total_area DOUBLE, rooms INT, living_area DOUBLE, kitchen_area DOUBLE, "
        "ceiling_height DOUBLE, floor INT, floors_total INT, is_apartment BOOLEAN, "
        "balcony INT, city_centre_m DOUBLE, airport_m DOUBLE, days_active DOUBLE"),
    "venues": _schema(
        "venue_id BIGINT, name STRING, category STRING, address STRING, district STRING, "
        "hours STRING, rating DOUBLE, chain INT, seats INT, price_level STRING, "
        "avg_bill_text STRING"),
    "shows": _schema(
        "show_id BIGINT, show_name STRING, event_type STRING, city STRING, region STRING, "
        "venue_name STRING, organizer STRING, age_limit INT"),
    "ticket_orders": _schema(
        "order_id BIGINT, user_id BIGINT, created_ts TIMESTAMP_NTZ, show_id BIGINT, "
        "device STRING, currency_code STRING, revenue DOUBLE, total DOUBLE, "
        "tickets_count INT, service_name STRING"),
    "companies": _schema(
        "company_id BIGINT, name STRING, category_code STRING, status STRING, "
        "founded_at DATE, closed_at DATE, country_code STRING, domain STRING, "
        "employees BIGINT, description STRING"),
    "funding_rounds": _schema(
        "funding_round_id BIGINT, company_id BIGINT, funded_at DATE, round_type STRING, "
        "raised_amount DOUBLE, pre_money_valuation DOUBLE, participants INT, "
        "is_first_round INT, is_last_round INT"),
    "acquisitions": _schema(
        "acquisition_id BIGINT, acquiring_company_id BIGINT, acquired_company_id BIGINT, "
        "term_code STRING, price_amount DOUBLE, acquired_at DATE"),
    "players": _schema("player_id BIGINT, nickname STRING, race STRING, payer INT, level INT"),
    "game_purchases": _schema(
        "transaction_id BIGINT, player_id BIGINT, item_code INT, amount DOUBLE, "
        "bought_at TIMESTAMP_NTZ, seller_id STRING"),
    "app_events": _schema(
        "user_id BIGINT, event_dt TIMESTAMP_NTZ, event_name STRING, details DOUBLE, "
        "received_at TIMESTAMP_NTZ"),
    "ab_participants": _schema(
        "user_id BIGINT, ab_test STRING, `group` STRING, first_date DATE, region STRING, "
        "device STRING"),
    "reading_sessions": _schema(
        "session_id BIGINT, user_id BIGINT, city STRING, started_at TIMESTAMP_NTZ, "
        "kind STRING, duration_ms BIGINT, book_id BIGINT"),
}


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, declared: bool = False) -> DataFrame:
    """Read table ``name`` under ``base``; with ``declared`` the file is read
    through the declared schema in :data:`SCHEMAS` instead of its footer."""
    reader = spark.read
    if declared:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def load_table(spark: SparkSession, path: str | list[str], fmt: str = "parquet",
               schema: T.StructType | str | None = None, header: bool = True,
               flag_malformed: bool = True, required: list[str] | None = None) -> DataFrame:
    """Read Parquet, or CSV with a declared schema.

    For CSV a schema is required. Malformed lines are kept: their fields are
    NULL where they did not parse, the raw line is in ``_corrupt_record`` and
    ``malformed`` is true. A line that parses but leaves one of the
    ``required`` columns empty is malformed too. Good lines have
    ``malformed`` false. (Spark refuses a query on raw CSV that reads only
    the corrupt-record column; naming ``required`` columns keeps a plain
    filter on ``malformed`` valid.)
    """
    if fmt == "parquet":
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    if fmt != "csv":
        raise ValueError(f"unsupported format {fmt!r}")
    if schema is None:
        raise ValueError("CSV needs a declared schema")
    reader = spark.read.option("header", str(header).lower()).option("mode", "PERMISSIVE")
    if not flag_malformed:
        return reader.schema(schema).csv(path)
    if isinstance(schema, str):
        with_corrupt = f"{schema}, {CORRUPT_COLUMN} STRING"
    else:
        with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    df = (reader.option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
          .schema(with_corrupt).csv(path))
    flag = F.col(CORRUPT_COLUMN).isNotNull()
    for c in required or []:
        flag = flag | F.col(c).isNull()
    return df.withColumn("malformed", flag)
