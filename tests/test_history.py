"""Publishing history by whole months, deleting rows, and the freshness marker."""

import tempfile

import pytest
from pyspark.sql import functions as F

from costweave.plans import history as H
from costweave.plans import history_jobs
from costweave.plans.inputs import BillStages
from costweave.operators import versions as V
from costweave.schemas import VERSION_COLUMNS


def test_publish_delete_and_marker(spark, data_dir):
    stages = BillStages(spark, f"{data_dir}/sf0.001")
    resolved = V.resolve_bill_versions(stages.versions, stages.estimated_flags)
    schema = H.history_schema(resolved)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    months = sorted(r.bill_month for r in resolved.select("bill_month").distinct().collect())
    history = H.publish_scope(spark, resolved, months[-2:], f"{root}/h", f"{root}/m")
    assert sorted(r.bill_month for r in history.select("bill_month").distinct().collect()) == months[-2:]
    first_rows = sorted(map(tuple, history.select("file_id", "line_no", "total_cost").collect()))
    latest_stop = history.agg(F.max("bill_stop")).first()[0]
    estimated = H.estimated_view(history).count()
    again = H.publish_scope(spark, resolved, months[-2:], f"{root}/h", f"{root}/m")
    assert sorted(map(tuple, again.select("file_id", "line_no", "total_cost").collect())) == first_rows
    marker = spark.read.parquet(f"{root}/m").collect()
    assert len(marker) == 1
    assert marker[0].bill_stop == latest_stop
    rewritten = H.delete_where(spark, f"{root}/h", schema, F.col("is_estimated"))
    after = H.read_history(spark, f"{root}/h", schema)
    assert after.where(F.col("is_estimated")).count() == 0 and after.count() == len(first_rows) - estimated
    emptied = H.publish_scope(spark, resolved.limit(0), months[-2:], f"{root}/h", None)
    assert emptied.count() == 0
    assert rewritten >= (1 if estimated else 0)


def bill(spark, rows):
    """Made-up history lines: month, payer, delivery, line, project and cost; all other columns are NULL."""
    given = spark.createDataFrame(rows, "bill_month string, payer_account_id string, file_id long, line_no long, project string, "
                                  "unblended_cost double")
    return given.select(*[F.col(c) if c in given.columns else F.lit(None).cast("timestamp_ntz" if c.startswith("bill_st") else "string").alias(c)
                          for c in VERSION_COLUMNS])


def months_of(history):
    return sorted((row.bill_month, row.file_id) for row in history.collect())


def test_a_stop_between_any_two_writes_leaves_the_old_history(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/h"
    old = bill(spark, [("2024-01", "p", 1, 1, "a", 1.0), ("2024-02", "p", 2, 1, "a", 1.0), ("2024-03", "p", 3, 1, "a", 1.0)])
    new = bill(spark, [("2024-02", "p", 5, 1, "b", 2.0), ("2024-04", "p", 6, 1, "b", 2.0), ("2024-01", "p", 7, 1, "b", 2.0)])
    schema = H.history_schema(old)
    H.overwrite_history(old, path)
    before = months_of(old)

    def stopped(*args):
        raise KeyboardInterrupt
    # The writes are the months' rows and then the snapshot: stop after none, and after the first.
    for step in ("_current_snapshot", "_switch"):
        with monkeypatch.context() as patch:
            patch.setattr(H, step, stopped)
            with pytest.raises(KeyboardInterrupt):
                H.replace_months(spark, new, ["2024-02", "2024-03", "2024-04"], path)
        assert months_of(H.read_history(spark, path, schema)) == before
    H.replace_months(spark, new, ["2024-02", "2024-03", "2024-04"], path)
    assert months_of(H.read_history(spark, path, schema)) == [("2024-01", 1), ("2024-02", 5), ("2024-04", 6)]
    assert H.delete_where(spark, path, schema, F.col("file_id") == 5) == 1
    assert months_of(H.read_history(spark, path, schema)) == [("2024-01", 1), ("2024-04", 6)]
    H.overwrite_history(old.limit(0), path)
    assert H.read_history(spark, path, schema).count() == 0


def test_changed_bills_by_hand(spark):
    old = bill(spark, [("2024-01", "p", 1, 1, "a", 1.0), ("2024-01", "p", 1, 2, None, 2.0), ("2024-01", "q", 2, 1, None, 1.0),
                       ("2024-02", "p", 3, 1, "a", 1.0), ("2023-12", "p", 9, 1, "a", 1.0)])
    new = bill(spark, [("2024-01", "p", 1, 1, "A", 1.0), ("2024-01", "p", 1, 2, "a", None), ("2024-01", "q", 2, 1, None, 1.0),
                       ("2024-02", "p", 4, 1, "b", 1.0), ("2024-03", "p", 5, 1, "a", 1.0)])
    assert sorted(map(tuple, H.changed_bills(old, new).collect())) == [
        ("p", "2024-01", "retagged", 2, 1.0), ("p", "2024-02", "replaced", 0, 0.0), ("p", "2024-03", "new", 0, 0.0),
        ("q", "2024-01", "same", 0, 0.0)]


def test_restated_history_equals_a_rebuilt_one(spark, data_dir, tmp_path):
    base, root = f"{data_dir}/sf0.001", str(tmp_path)
    before = history_jobs.rebuild_history(spark, base, history_jobs.PUBLISHED_AT, root)
    changes = history_jobs.restate_changed_months(spark, base, root=root)
    assert {row.status for row in changes.collect()} >= {"replaced", "same"}
    after = H.read_history(spark, f"{root}/history", before.schema)
    rebuilt = history_jobs.rebuild_history(spark, base, H.DEFAULT_AS_OF)
    assert after.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(after).count() == 0
    assert {row.status for row in history_jobs.restate_changed_months(spark, base, root=root).collect()} == {"same"}


def test_partial_refresh_is_seeded_from_stored_traced_month(spark, data_dir):
    from costweave.plans.refresh import billing_refresh
    from costweave.session import scratch_path
    base = f"{data_dir}/sf0.01"
    warehouse = scratch_path(spark, "warehouse")
    cols = ["file_id", "line_no", "project", "total_cost"]
    full = billing_refresh(spark, base, warehouse, scope="all")
    want = sorted(map(tuple, full.where(F.col("bill_month") == "2017-09").select(*cols).collect()))
    partial = billing_refresh(spark, base, warehouse, scope="2017-09..2017-09")
    got = sorted(map(tuple, partial.where(F.col("bill_month") == "2017-09").select(*cols).collect()))
    assert got == want and got
