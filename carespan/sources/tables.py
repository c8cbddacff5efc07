"""Reading the source tables with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from carespan.sources.cohorts import in_cohort
from carespan.sources.schemas import SOURCE_SCHEMAS


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan one source table with its declared schema (no inference)."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(location, name))


class Tables:
    """Lazily scanned source tables of one location.

    Each attribute is a DataFrame over ``<location>/<name>.parquet``.  Any
    table can be replaced by another DataFrame with the same columns (for
    instance a partitioned JDBC read or a registered table) through
    ``overrides``.  With a ``cohort``, a table of ``patientId``, only rows of
    these patients are read.
    """

    def __init__(self, spark: SparkSession, location: str,
                 overrides: dict[str, DataFrame] | None = None, cohort: DataFrame | None = None):
        self.spark = spark
        self.location = location
        self._overrides = dict(overrides or {})
        self._cohort = cohort

    def get(self, name: str) -> DataFrame:
        if self._cohort is None:
            return self._whole(name)
        return in_cohort(self._whole(name), name, self._cohort, self._whole("enc"))

    def _whole(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        return read_table(self.spark, self.location, name)

    @cached_property
    def users(self) -> DataFrame:
        return self.get("users")

    @cached_property
    def patients(self) -> DataFrame:
        return self.get("patients")

    @cached_property
    def doctors(self) -> DataFrame:
        return self.get("doctors")

    @cached_property
    def edi_facilities(self) -> DataFrame:
        return self.get("edi_facilities")

    @cached_property
    def enc(self) -> DataFrame:
        return self.get("enc")

    @cached_property
    def insurancedetail(self) -> DataFrame:
        return self.get("insurancedetail")

    @cached_property
    def itemdict(self) -> DataFrame:
        return self.get("itemdict")

    @cached_property
    def social(self) -> DataFrame:
        return self.get("social")

    @cached_property
    def problemlist(self) -> DataFrame:
        return self.get("problemlist")

    @cached_property
    def workinghourssets(self) -> DataFrame:
        return self.get("workinghourssets")

    @cached_property
    def workhours(self) -> DataFrame:
        return self.get("workhours")

    @cached_property
    def visittyperules(self) -> DataFrame:
        return self.get("visittyperules")


def read_tables(spark: SparkSession, location: str,
                overrides: dict[str, DataFrame] | None = None) -> Tables:
    return Tables(spark, location, overrides)


def catalog_tables(spark: SparkSession, database: str) -> Tables:
    """The source tables registered in a catalog database, each projected and
    cast to its declared schema (a missing column fails at analysis)."""
    overrides = {}
    for name, schema in SOURCE_SCHEMAS.items():
        table = spark.table(f"{database}.{name}")
        overrides[name] = table.select(*[table[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return Tables(spark, f"catalog:{database}", overrides)
