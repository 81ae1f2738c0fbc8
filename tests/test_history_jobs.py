"""Jobs on archived weeks and single payments, compared with SQL over the same tables."""

import datetime as _dt
import tempfile

import pytest
from pyspark.sql import functions as F
from spendcast.plans import stream_jobs as sj
from spendcast.sources.schemas import SCHEMAS
from tests.helpers import assert_same_rows


def test_alerts_do_not_depend_on_batches(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="alerts-")
    payments = spark.read.schema(SCHEMAS["payment_log"]).parquet(f"{odd_dir}/payment_log.parquet")
    bounds = payments.approxQuantile("seq", [0.3, 0.6], 0.0)
    for low, high in zip([-1, *bounds], [*bounds, 1e18]):
        # Each arrival repeats the last rows of the one before, as late copies.
        arrived = payments.where(F.col("seq").between(low - 20, high)).coalesce(1)
        arrived.write.mode("append").parquet(f"{work}/source")
        alerts = sj.stream_spend_alerts(spark, f"{work}/source", f"{work}/alerts", f"{work}/checkpoint")
    assert_same_rows(alerts, odd_dir, sj.SPEND_JUMP_ALERTS_SQL)
