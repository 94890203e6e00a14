"""Permanent numbers for rows that keep arriving."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

RUN, ID = "run_no", "id"


class NumberedRows:
    """Rows under ``path`` with the run that stored them and a permanent id.

    Every run starts above the highest id stored so far, so ids never change or
    repeat and later runs have greater ones.  One run at a time may write.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.columns = schema.fieldNames()
        self.schema = StructType([*schema.fields, StructField(ID, LongType()), StructField(RUN, IntegerType())])

    def read(self) -> DataFrame:
        """All numbered rows: their columns, ``run_no`` and ``id``."""
        try:
            rows = self.spark.read.schema(self.schema).parquet(self.path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            rows = self.spark.createDataFrame([], self.schema)
        return rows.select(*self.columns, RUN, ID)

    def add(self, rows: DataFrame, run: Column | None = None) -> None:
        """Number ``rows`` as the next run, or as several that ``run`` counts
        from 0, and store them.

        Tasks take ranges of runs, split further by a hash where a run is large,
        and ids grow from task to task.
        """
        last = self.read().agg(F.coalesce(F.max(ID), F.lit(0)).alias("id"), F.coalesce(F.max(RUN), F.lit(-1)).alias("run")).first()
        number = (F.lit(last["run"] + 1) + (F.lit(0) if run is None else run)).cast("int")
        placed = rows.select(*self.columns, number.alias(RUN))
        placed = placed.repartitionByRange(RUN, F.xxhash64(*self.columns)).sortWithinPartitions(RUN)
        ids = F.monotonically_increasing_id() + F.lit(last["id"] + 1)
        placed.select(*self.columns, ids.alias(ID), RUN).write.mode("append").partitionBy(RUN).parquet(self.path)
