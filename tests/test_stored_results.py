"""Outputs that jobs store beside the rows they return."""

from costweave.operators.checks import write_quarantine
from costweave.plans import billing_jobs, history, history_jobs


def test_quarantine_holds_each_failed_line_once(spark, tmp_path):
    items = spark.createDataFrame([(1, 1, "x"), (1, 2, "y"), (2, 1, "z")], "file_id long, line_no long, product_name string")
    failed = spark.createDataFrame([(1, 2, "repeat"), (1, 2, "bad_date")], "file_id long, line_no long, check string")
    write_quarantine(failed, items, f"{tmp_path}/quarantine")
    rows = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert [(r.file_id, r.line_no, r.product_name, r.checks) for r in rows] == [(1, 2, "y", ["bad_date", "repeat"])]


def test_allocated_bill_is_stored_by_month(spark, data_dir):
    bill = billing_jobs.allocate_costs(spark, f"{data_dir}/sf0.001")
    assert all("/allocated_bill-" in f and "/bill_month=" in f for f in bill.inputFiles())
    lines = billing_jobs.trace_projects(spark, f"{data_dir}/sf0.001").count()
    assert bill.count() == lines > 0


def test_restating_a_month_keeps_the_rest_of_an_existing_history(spark, data_dir, tmp_path):
    base, root = f"{data_dir}/sf0.001", str(tmp_path)
    restated = history_jobs.restate_month(spark, base, "2017-10", root)

    def months():
        stored = history.read_history(spark, f"{root}/history", restated.schema)
        return {r.bill_month: r["count"] for r in stored.groupBy("bill_month").count().collect()}

    first = restated.count()
    second = history_jobs.restate_month(spark, base, "2017-11", root).count()
    assert first and second and months() == {"2017-10": first, "2017-11": second}
    history_jobs.restate_month(spark, base, "2017-10", root)
    assert months() == {"2017-10": first, "2017-11": second}
