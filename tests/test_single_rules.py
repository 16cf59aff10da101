"""One small hand-worked case for each operator whose rule no other test would notice."""

import datetime as dt

import pytest

from builders import change_topic, env_a, ms
from shoplake.operators import profiles as pf
from shoplake.operators.changes import decode_changes
from shoplake.plans import jobs

AT = dt.datetime(2026, 3, 2, 10)


def _changes(spark, values):
    return decode_changes(change_topic(spark, values))


def _row(table, **columns):
    return env_a(table, "r", columns, ts_ms=ms(0))


CATALOGUE = [
    _row("base_category1", id=1, name="手机"), _row("base_category2", id=5, name="phones", category1_id=1),
    _row("base_category3", id=9, name="smart", category2_id=5), _row("base_category3", id=8, name="lost", category2_id=77),
    _row("spu_info", id=3, spu_name="P"), _row("base_trademark", id=4, tm_name="TCL"),
    _row("sku_info", id=1, sku_name="one", spu_id=3, tm_id=4, category3_id=9),
    _row("sku_info", id=2, sku_name="two", spu_id=66, tm_id=4, category3_id=8),
]


def test_category_hierarchy_drops_orphans(spark):
    assert list(map(tuple, pf.category_hierarchy(_changes(spark, CATALOGUE)).collect())) == [("9", "smart", "phones", "手机")]


@pytest.mark.parametrize("name", ["logs", "changes", "dimensions", "facts", "moderation"])
def test_a_job_that_runs_again_changes_nothing(spark, data_dir, tmp_path, name):
    def written():
        return {str(p.relative_to(tmp_path)): spark.read.parquet(str(p)).count() for p in sorted((tmp_path / "out").iterdir())}

    jobs.JOBS[name](spark, f"{data_dir}/sf0.001", str(tmp_path / "out"))
    first = written()
    jobs.JOBS[name](spark, f"{data_dir}/sf0.001", str(tmp_path / "out"))
    assert written() == first and any(first.values())
