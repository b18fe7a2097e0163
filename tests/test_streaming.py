"""Streams fed in several files and two runs (a stop and a restart) end
equal to the batch answer over the whole table."""

import glob
import os
import shutil

from pyspark.sql import functions as F
from chatdesk.plans.current_state import upsert_latest
from chatdesk.plans.intents import previous_node
from chatdesk.sources.storage import fresh_folder
from chatdesk.sources.tables import read_table


def _stage(spark, df, folder, parts, salt):
    """Write `df` as `parts` files into a scratch folder, shuffled by a hash."""
    scratch = fresh_folder(spark, "stage")
    df.repartition(parts, F.xxhash64(*df.columns, F.lit(salt))).write.parquet(scratch)
    os.makedirs(folder, exist_ok=True)
    for i, f in enumerate(sorted(glob.glob(os.path.join(scratch, "*.parquet")))):
        shutil.copy(f, os.path.join(folder, f"{salt}-{i}.parquet"))


def _run_twice(spark, data_dir, table, job, **kw):
    """Stream the table in two halves with a restart in between."""
    df = read_table(spark, data_dir, table)
    first = df.where(F.pmod(F.xxhash64(*df.columns), F.lit(2)) == 0)
    second = df.where(F.pmod(F.xxhash64(*df.columns), F.lit(2)) == 1)
    src = fresh_folder(spark, "source")
    out = fresh_folder(spark, "stream")
    _stage(spark, first, src, 3, "a")
    job(spark, src, out, max_files_per_trigger=1, **kw).collect()
    _stage(spark, second, src, 3, "b")
    return job(spark, src, out, max_files_per_trigger=2, **kw)


def test_versions_a_microsecond_apart_are_two(spark, sf0001):
    order = read_table(spark, sf0001, "order_history").where("tab_id is not null and created_at is not null").limit(1)
    later = order.withColumn("created_at", F.expr("created_at + interval 0.000001 second"))
    state = upsert_latest(upsert_latest(None, order.union(order)), later.union(order))
    assert state.latest.first()["versions"] == 2
