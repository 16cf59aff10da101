"""Laws checked over the landed sample tables (TEST_DATA_DIR/sf0.001)."""

import os

import pytest
from pyspark.sql import functions as F

from shoplake.plans import  traffic


@pytest.fixture(scope="module")
def sf(data_dir):
    path = os.path.join(data_dir, "sf0.001")
    if not os.path.exists(os.path.join(path, "app_log_msgs.parquet")):
        pytest.skip("sample tables missing")
    return path


def test_daily_first_law(spark, sf):
    flagged = traffic.flag_daily_first_visits(spark, sf)
    bad = (flagged.groupBy("visit_date")
           .agg(F.sum("is_daily_first").alias("uv"), F.countDistinct("mid").alias("mids"))
           .where(F.col("uv") != F.col("mids")))
    assert bad.count() == 0
