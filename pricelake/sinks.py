"""Table sinks: where the layers are stored and the write policies they use.

A :class:`Lake` is a folder of tables (Parquet by default; the format is a
parameter, so a Delta-enabled cluster can pass ``"delta"``).  Tables keyed by
city are stored in a fixed number of city buckets, so the number of files does
not follow the number of cities and a refresh reads and replaces only the
buckets of changed cities.

Writes ask adaptive execution to *rebalance* rows by the partition column
(``REBALANCE`` hint) instead of a fixed ``repartition``: skewed cities are
split across tasks, and small ones are coalesced, so file sizes stay even.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricelake.session import new_run_dir

CITY_BUCKETS = 64
CITY_BUCKET = "city_bucket"


def city_bucket() -> Column:
    """The bucket in which a row's ``city_code`` is stored."""
    return F.pmod(F.hash("city_code"), F.lit(CITY_BUCKETS)).alias(CITY_BUCKET)


def buckets_of(cities: DataFrame) -> list[int]:
    """The buckets of some cities: at most ``CITY_BUCKETS`` numbers, whatever the number of cities."""
    return [r[0] for r in cities.select(city_bucket()).distinct().collect()]


@dataclass(frozen=True)
class Lake:
    spark: SparkSession
    root: str
    fmt: str = "parquet"

    @classmethod
    def fresh(cls, spark: SparkSession, job: str, fmt: str = "parquet") -> "Lake":
        """A new, empty lake under the session's checkpoint folder."""
        return cls(spark, new_run_dir(spark, job), fmt)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(
        self,
        df: DataFrame,
        name: str,
        mode: str = "overwrite",
        partition_by: tuple[str, ...] = (),
        replace_partitions: bool = False,
    ) -> None:
        """Write ``df`` as table ``name``.

        ``replace_partitions`` overwrites only the partitions present in
        ``df`` (dynamic partition overwrite), leaving the others untouched.
        """
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        writer = df.write.format(self.fmt).mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if replace_partitions:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.save(self.path(name))

    def write_by_city(
        self, df: DataFrame, name: str, mode: str = "overwrite", replace_partitions: bool = False
    ) -> None:
        """Write ``df`` in city buckets; with ``replace_partitions`` only the buckets present in it."""
        if CITY_BUCKET not in df.columns:
            df = df.withColumn(CITY_BUCKET, city_bucket())
        self.write(df, name, mode, (CITY_BUCKET,), replace_partitions)

    def replace_buckets(self, df: DataFrame, name: str, buckets: list[int], shrinking: bool = False) -> None:
        """Replace the city buckets ``buckets`` of table ``name`` by the rows of ``df``, which all lie in them.

        A bucket without rows in ``df`` keeps its old ones, unless ``shrinking``; looking for such buckets costs a pass over ``df``.
        """
        if CITY_BUCKET not in df.columns:
            df = df.withColumn(CITY_BUCKET, city_bucket())
        left = {r[0] for r in df.select(CITY_BUCKET).distinct().collect()} if shrinking else set(buckets)
        self.write_by_city(df, name, replace_partitions=True)
        for bucket in sorted(set(buckets) - left):
            self._empty_bucket(name, bucket, self.spark.createDataFrame([], df.drop(CITY_BUCKET).schema))

    def _empty_bucket(self, name: str, bucket: int, nothing: DataFrame) -> None:
        nothing.write.format(self.fmt).mode("overwrite").save(f"{self.path(name)}/{CITY_BUCKET}={bucket}")

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read.format(self.fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.path(name))

    def exists(self, name: str) -> bool:
        jvm = self.spark._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return fs.exists(hadoop_path)


#: A property of every database that holds a set of tables made here; others are never written to.
OWNED = "pricelake.tables"


class NamedLake(Lake):
    """A lake whose tables lie in the session's catalog under a database name, so that later runs find them again.

    Writing replaces a table's rows in place; no second copy stays.  Only databases that this class created are
    written to.
    """

    @classmethod
    def of(cls, spark: SparkSession, name: str, fmt: str = "parquet") -> "NamedLake":
        """The set of tables called ``name``, which is created if there is none."""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` WITH DBPROPERTIES ('{OWNED}' = 'true')")
        described = spark.sql(f"DESCRIBE DATABASE EXTENDED `{name}`").where("info_name = 'Properties'").first()
        if described is None or OWNED not in described["info_value"]:
            raise ValueError(f"the database {name} holds other tables; choose another name")
        return cls(spark, name, fmt)

    def path(self, name: str) -> str:
        return f"`{self.root}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.path(name))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        return self.spark.table(self.path(name))

    def write(
        self, df: DataFrame, name: str, mode: str = "overwrite", partition_by: tuple[str, ...] = (), replace_partitions: bool = False
    ) -> None:
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        if replace_partitions and self.exists(name):
            self._replace_partitions(df.select(*self.read(name).columns), name)
        else:
            df.write.format(self.fmt).mode(mode).partitionBy(*partition_by).saveAsTable(self.path(name))

    def _empty_bucket(self, name: str, bucket: int, nothing: DataFrame) -> None:
        columns = ", ".join(f"`{c}`" for c in self.read(name).columns if c != CITY_BUCKET)
        self.spark.sql(f"INSERT OVERWRITE {self.path(name)} PARTITION ({CITY_BUCKET} = {bucket}) SELECT {columns} FROM {{nothing}}", nothing=nothing)

    def _replace_partitions(self, df: DataFrame, name: str) -> None:
        # Inserting by table name takes this from the session, not from the writer.
        mode = "spark.sql.sources.partitionOverwriteMode"
        before = self.spark.conf.get(mode)
        self.spark.conf.set(mode, "dynamic")
        try:
            df.write.mode("overwrite").insertInto(self.path(name))
        finally:
            self.spark.conf.set(mode, before)
