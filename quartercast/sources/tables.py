"""Read the job's source and stored tables from a folder with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quartercast.schemas import SOURCE_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Read table ``name`` stored as ``{folder}/{name}.{fmt}`` with its declared schema.

    Parquet keeps its own column order, so the declared schema is applied by
    name and the result is projected to the declared column order.
    """
    schema = SOURCE_SCHEMAS[name]
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true")
    if options:
        reader = reader.options(**options)
    return reader.load(f"{folder}/{name}.{fmt}").select(*schema.fieldNames())


@dataclass(frozen=True)
class Sources:
    """The four warehouse tables the daily sales extraction reads."""

    product_sales: DataFrame
    order_headers: DataFrame
    billing_accounts: DataFrame
    domain_industry: DataFrame


def read_sources(spark: SparkSession, folder: str, fmt: str = "parquet") -> Sources:
    """Read sale lines, order headers, billing accounts and the industry map."""
    return Sources(
        product_sales=read_table(spark, folder, "product_sales", fmt),
        order_headers=read_table(spark, folder, "order_headers", fmt),
        billing_accounts=read_table(spark, folder, "billing_accounts", fmt),
        domain_industry=read_table(spark, folder, "domain_industry", fmt),
    )


def read_catalog_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read table ``name`` of a catalog ``database``, cast to its declared schema."""
    schema = SOURCE_SCHEMAS[name]
    table = spark.table(f"{database}.{name}")
    return table.select(*[table[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_catalog_sources(spark: SparkSession, database: str) -> Sources:
    """The four extraction tables from a catalog database instead of a folder."""
    return Sources(**{name: read_catalog_table(spark, database, name)
                      for name in ("product_sales", "order_headers", "billing_accounts",
                                   "domain_industry")})
