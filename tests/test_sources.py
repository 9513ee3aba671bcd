"""Zipped bill archives and inventory JSON round trips, on small files the test builds."""

import csv
import datetime
import io
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from costweave.plans import intake_jobs
from costweave.sources import inventory, zipped


def test_zipped_bills_align_by_header(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up bill lines; the second archive has its columns in another order and lacks user:Project.
    first = 'InvoiceID,RecordType,UnBlendedCost,user:Project\ninv-1,LineItem,1.5,alpha\ninv-1,Rounding,-0.1,\n'
    second = 'user:Name,RecordType,InvoiceID,UnBlendedCost\nweb,"LineItem",Estimated,"2,5"\n'
    for name, text in [("detail-bill-1-2024-01.csv.zip", first), ("detail-bill-1-2024-02.csv.zip", second),
                       ("other-2024-01.csv.zip", first)]:
        with zipfile.ZipFile(f"{folder}/{name}", "w") as z:
            z.writestr(name[:-4], text)
    rows = sorted(zipped.scan_zipped_bills(spark, folder, "detail-bill-").collect(),
                  key=lambda r: (r.file_name, r.line_no))
    assert [(r.file_name[-15:], r.line_no, r.invoice_id, r.record_type, r.unblended_cost, r.user_project,
             r.user_name) for r in rows] == [
        ("2024-01.csv.zip", 1, "inv-1", "LineItem", "1.5", "alpha", None),
        ("2024-01.csv.zip", 2, "inv-1", "Rounding", "-0.1", None, None),
        ("2024-02.csv.zip", 1, "Estimated", "LineItem", "2,5", None, "web"),
    ]
    assert "user:Project" not in rows[2].header_columns


def test_archives_load_as_one_bill_wherever_they_are_split(spark, tmp_path):
    # Made-up lines: a value with a line break and a quote, a total line, and headers in two orders.
    lines = [("LineItem", "one\n\"two\"", "1.5"), ("InvoiceTotal", "", "9"), ("LineItem", "NA", "2"), ("Rounding", "r", "-0.1"), ("LineItem", "", "")]
    for file_id, cut in ((7, 2), (8, 4)):
        (tmp_path / "in" / str(file_id)).mkdir(parents=True)
        with zipfile.ZipFile(tmp_path / "in" / str(file_id) / f"b-{file_id}-2024-0{file_id}.csv.zip", "w") as archive:
            for name, part in (("a.csv", lines[:cut]), ("b.csv", lines[cut:])):
                text = io.StringIO(newline="")
                order = [2, 0, 1] if name == "a.csv" else [0, 1, 2]
                rows = csv.writer(text)
                rows.writerows([row[k] for k in order] for row in [("RecordType", "ItemDescription", "UnBlendedCost"), *part])
                archive.writestr(name, text.getvalue())
            archive.writestr("notes.txt", "not a bill")
    at = datetime.datetime(2024, 9, 1)
    files = spark.createDataFrame([(i, f"b-{i}-2024-0{i}.csv.zip", at, f"2024-0{i}") for i in (7, 8)],
                                  "file_id long, file_name string, delivered_at timestamp_ntz, bill_month string")
    bill = intake_jobs.ingest_archives(spark, f"{tmp_path}/in", files, f"{tmp_path}/bill")
    for file_id in (7, 8):
        found = sorted(bill.where(F.col("file_id") == file_id).select("line_seq", "line_no", "item_description", "unblended_cost", "project").collect())
        assert [tuple(row)[1:] for row in found] == [(1, 'one\n"two"', 1.5, "shared-services"), (3, None, 2.0, "shared-services"),
                                                     (5, None, None, "shared-services"), (4, "r", -0.1, "shared-services")]
    # A damaged archive stops the run before any month is written.
    (tmp_path / "in" / "8" / "b-8-2024-08.csv.zip").write_bytes(b"PK not an archive")
    with pytest.raises(Exception, match="zip"):
        intake_jobs.ingest_archives(spark, f"{tmp_path}/in", files, f"{tmp_path}/other")
    assert not (tmp_path / "other").exists()


def test_first_usable_lines_of_the_hand_kept_lists_count(spark, tmp_path):
    (tmp_path / "cost_tags.csv").write_text('user:Project,ProjectGroup,CostDivision\n"a","g\n1","d"\n"a","g2","d"\n,"g3","NA"\n" a","g4",\n')
    (tmp_path / "resource_overrides.csv").write_text('ResourceId,Project\n"i-1",""\n"i-1","p ""x"""\n"i-1","q"\n,"r"\n')
    found = sorted(map(tuple, intake_jobs.tag_lines_in_effect(spark, str(tmp_path)).collect()), key=lambda row: row[:2])
    assert found == [
        ("cost_tags", 1, None, "a", "g\n1", "d", True), ("cost_tags", 2, None, "a", "g2", "d", False),
        ("cost_tags", 3, None, None, "g3", None, False), ("cost_tags", 4, None, " a", "g4", None, True),
        ("resource_overrides", 1, "i-1", None, None, None, False), ("resource_overrides", 2, "i-1", 'p "x"', None, None, True),
        ("resource_overrides", 3, "i-1", "q", None, None, False), ("resource_overrides", 4, None, "r", None, None, False)]


def test_inventory_json_declared_schema(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/eips.json", "w") as fh:
        fh.write('{"public_ip": "192.0.2.1", "account_id": "000000000001", "domain": "vpc", "extra": 1}\n')
        fh.write('{"public_ip": "192.0.2.2", "account_id": "000000000001", "instance_id": ""}\n')
    df = inventory.scan_inventory(spark, folder, "elastic_ips")
    rows = sorted(df.collect(), key=lambda r: r.public_ip)
    assert [(r.public_ip, r.instance_id, r.domain) for r in rows] == [("192.0.2.1", None, "vpc"),
                                                                      ("192.0.2.2", "", None)]
    assert "extra" not in df.columns


def test_every_archive_member_is_read_by_a_task_of_its_own(spark, tmp_path):
    for number in range(5):
        with zipfile.ZipFile(tmp_path / f"b-{number}.csv.zip", "w") as archive:
            for name in ("a.csv", "b.csv"):
                archive.writestr(name, "InvoiceID\nx\n")
    lines = zipped.read_archives(zipped.list_archives(spark, str(tmp_path)))
    assert lines.count() == 10
    assert sum("archive_lines" in name for name in lines.inputFiles()) >= 10
