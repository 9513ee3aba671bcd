"""Plans that keep bill lines where they are: what a task holds or a job shuffles must not follow the size of the bill."""

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from costweave.operators import reports
from costweave.operators.checks import REPEAT, line_checks
from costweave.plans import history_jobs
from costweave.plans.inputs import BillStages
from costweave.sources.csv_io import OPEN_FILES_SETTING, write_quoted_csv
from costweave.sources.tables import read_table


def final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_scan_task_reads_a_bounded_part_of_a_table(spark, tmp_path):
    spark.range(10_000_000).select("id", F.xxhash64("id").alias("x")).coalesce(1).write.option("parquet.block.size", 4 << 20).parquet(f"{tmp_path}/t")
    assert spark.read.parquet(f"{tmp_path}/t").rdd.getNumPartitions() >= 7


def test_allocated_lines_meet_their_pools_without_a_shuffle(spark, data_dir):
    lines = BillStages(spark, f"{data_dir}/sf0.001").allocated
    assert "hashpartitioning(payer_account_id" not in final_plan(lines)


def test_merged_history_allocates_final_deliveries_alone(spark, data_dir, monkeypatch):
    asked = []
    allocate = BillStages.allocated_deliveries
    monkeypatch.setattr(BillStages, "allocated_deliveries", lambda self, files: asked.append(files) or allocate(self, files))
    merged = history_jobs.merge_history(spark, f"{data_dir}/sf0.001")
    ids = {row.file_id for row in merged.select("file_id").distinct().collect()}
    assert len(asked) == 1 and {row.file_id for row in asked[0].select("file_id").collect()} == ids


def test_exported_csv_is_compressed(spark, tmp_path):
    write_quoted_csv(spark.range(9).select(F.lit("text").alias("t")), f"{tmp_path}/out")
    assert list(tmp_path.glob("out/*.csv.gz")) and not list(tmp_path.glob("out/*.csv"))


def test_restated_lines_meet_their_projects_without_a_shuffle(spark, data_dir):
    stages = BillStages(spark, f"{data_dir}/sf0.001")
    plan = final_plan(stages.resolved())
    assert "hashpartitioning(payer_account_id" not in plan and "hashpartitioning(file_id" not in plan


def test_repeats_are_found_by_hashes_of_lines(spark, data_dir):
    items = read_table(spark, f"{data_dir}/sf0.001", "bill_items").limit(50)
    again = items.withColumn("line_no", F.col("line_no") + 1_000_000)
    files = BillStages(spark, f"{data_dir}/sf0.001").files
    found = line_checks(items.unionByName(again), files).where(F.col("check") == REPEAT)
    assert found.where("line_no >= 1000000").count() == 50


def test_csv_of_many_months_is_written_without_sorting_lines(spark, tmp_path, monkeypatch):
    before, during = spark.conf.get(OPEN_FILES_SETTING), []
    write = DataFrameWriter.csv
    monkeypatch.setattr(DataFrameWriter, "csv", lambda self, path: during.append(int(spark.conf.get(OPEN_FILES_SETTING))) or write(self, path))
    lines = spark.range(3000).select("id", (F.col("id") % 24).alias("bill_month")).coalesce(1)
    write_quoted_csv(lines, f"{tmp_path}/out", ["bill_month"])
    assert during[0] >= 24 and spark.conf.get(OPEN_FILES_SETTING) == before
    assert len(list(tmp_path.glob("out/bill_month=*/*.csv.gz"))) == 24
    assert spark.read.option("header", True).csv(f"{tmp_path}/out").distinct().count() == 3000


def test_project_report_hashes_lines_where_they_are_read(spark, data_dir):
    report = reports.cost_by_project_month(BillStages(spark, f"{data_dir}/sf0.001").allocated)
    first = [line for line in final_plan(report).splitlines() if "Aggregate(" in line and "partial_sum(cast(total_cost" in line]
    assert first and all("HashAggregate" in line for line in first)
