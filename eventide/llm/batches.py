"""Small helpers that the corpus operators share: Arrow batches of texts, and tables cut from their lineage."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventide.sources.sinks import work_folder

#: Rows handled at a time in a Python worker; bounds memory when texts are long.
ROWS = 256


def map_column(df: DataFrame, id_col: str, value_col: str, columns: str, make: Callable[[], Callable[[list], dict]]) -> DataFrame:
    """``id_col`` and new columns (a DDL string) computed from the values of ``value_col``.

    ``make`` runs once per task and returns the function that turns a list of
    values into a dictionary of equally long lists. Other columns are dropped
    before the rows leave the JVM, so their names can't clash.
    """
    source = df.select(df[id_col].alias("id"), df[value_col].alias("value"))
    made = StructType.fromDDL(columns)
    schema = StructType([*df.select(df[id_col]).schema.fields, *made.fields])
    types, names = to_arrow_schema(made).types, schema.names

    def run(batches):
        compute = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                out = compute(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(out[n], t) for n, t in zip(names[1:], types, strict=True))], names)

    return source.mapInArrow(run, schema)


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir`` that all machines share; where it is unset, a local session gets a temporary one."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or work_folder(spark, "corpus"))
    return context.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df``, computed now and kept in the shared folder, so later reads and lost executors don't repeat the work."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def noted(ids: DataFrame) -> DataFrame:
    """``ids``, written to the shared folder first: Spark then knows their size, and sends them to the texts instead of moving texts while they are few."""
    folder = f"{shared_folder(ids.sparkSession)}/ids-{uuid.uuid4()}"
    ids.write.parquet(folder)
    return ids.sparkSession.read.parquet(folder)


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is not in ``ids``, a table of one column of the same name."""
    return docs.join(noted(ids), ids.columns, "left_anti").select(docs.columns)
