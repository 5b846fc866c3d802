"""Bringing quarantined rows back into a loaded table once their fault is mended."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeep.operators.dedup import keep_latest
from feedkeep.operators.lineage import tag_ingestion_time
from feedkeep.plans.ingest import rejects_schema
from feedkeep.session import shared_dir
from feedkeep.sinks.tables import REJECT_CSV_OPTIONS, recover_swap, register_table, replace_rejects, write_merge
from feedkeep.sources.tables import path_exists
from feedkeep.spec import DatasetSpec

#: A date and a time to the second: T or a space between, one-digit fields, a fraction, a Z or an offset.
FULL_TIME_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}[T ]\d{1,2}:\d{1,2}:\d{1,2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$"


def repair_times(spark: SparkSession, spec: DatasetSpec, target: str, rejected: str,
                 at: dt.datetime | None = None, register: bool = True) -> DataFrame:
    """Merge rejected rows whose event time is only misformatted into the table at ``target``.

    Of a key's repaired rows the latest counts. It is inserted if the key is
    new and replaces the table's row only if it is later. The table gains the
    column ``repaired``, true on such rows. Other rejected rows stay in the
    quarantine at ``rejected``, whose earlier content is kept beside it. Run
    again after a crash, it gives the same table. Returns the table.
    """
    time = spec.event_time
    columns = [c for c in spec.output if c != "repaired"]
    recover_swap(spark, rejected)
    if path_exists(spark, rejected):
        schema = rejects_schema(spark, spec)
        rows = spark.read.schema(schema).options(**REJECT_CSV_OPTIONS).csv(rejected)
        text = F.col(time.raw_as)
        read = rows.withColumn("_time", F.when(text.rlike(FULL_TIME_PATTERN), text.try_cast("timestamp")))
        sound = F.col("_time").isNotNull()
        for name in spec.required:
            sound = sound & F.col(name).isNotNull()
        mended = (read.filter(sound).withColumn(time.name, F.col("_time"))
                  .withColumn(time.date_name, F.to_date("_time")))
        latest = tag_ingestion_time(keep_latest(mended, spec.keys, [F.col(time.name).desc()]), at)
        loaded = spark.read.parquet(target).select(*spec.keys, F.col(time.name).alias("_loaded"))
        newer = (latest.join(loaded, list(spec.keys), "left")
                 .filter(F.col("_loaded").isNull() | (F.col(time.name) > F.col("_loaded")))
                 .select(*columns, F.lit(True).alias("repaired")))
        shared_dir(spark)
        # The merge overwrites what this was compared with.
        newer = newer.checkpoint()
        done = write_merge(newer, target, spec.keys, spec.partition_by, evolve=True)
        if register:
            register_table(spark, spec.database, spec.name, target, partitioned=bool(spec.partition_by),
                           refresh_schema=bool(done.get("added")), partition_by=spec.partition_by)
        replace_rejects(read.filter(~sound).select(*schema.names), rejected)
    table = spark.read.option("mergeSchema", "true").parquet(target)
    repaired = F.coalesce("repaired", F.lit(False)) if "repaired" in table.columns else F.lit(False)
    return table.select(*columns, repaired.alias("repaired"))
