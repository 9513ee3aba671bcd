"""Fleet and version jobs against their reference SQL, run by DuckDB over the same tables."""

import pytest

from costweave.plans import fleet_jobs, history_jobs
from costweave.plans import fleet_reference_sql as fref
from costweave.plans import reference_sql as ref
from tests.test_reference_sql import _duck, _rows, _same

CASES = [
    (fleet_jobs.security_group_ports, fref.GROUP_PORT_LABELS),
    (fleet_jobs.flatten_addresses, fref.FLAT_ADDRESSES),
    (fleet_jobs.flatten_load_balancers, fref.FLAT_BALANCER_MEMBERS),
    (fleet_jobs.flatten_instances, fref.FLAT_INSTANCES),
    (fleet_jobs.instance_platforms, fref.INSTANCE_PLATFORMS),
    (fleet_jobs.reservation_gaps, fref.RESERVATION_GAPS),
    (fleet_jobs.volume_tag_changes, fref.VOLUME_TAG_CHANGES),
    (fleet_jobs.open_web_instances, fref.OPEN_WEB_INSTANCES),
    (fleet_jobs._exposure, fref.INSTANCE_EXPOSURE),
    (history_jobs.promotable_months, fref.PROMOTABLE_MONTHS),
    (history_jobs.missing_bill_months, fref.MISSING_BILL_MONTHS),
    (history_jobs.resolve_bill_versions, ref.RESOLVED_VERSIONS),
    (history_jobs.refresh_latest, ref.OPEN_MONTHS_REFRESH),
    (history_jobs.estimate_vs_final_delta, ref.ESTIMATE_FINAL_DELTA),
    (fleet_jobs.flatten_reservations, fref.FLAT_RESERVATIONS),
    (fleet_jobs.idle_elastic_ips, fref.IDLE_ADDRESSES),
    (fleet_jobs.instance_bill_tag_mismatch, ref.INSTANCE_BILL_TAG_MISMATCH),
    (fleet_jobs.untagged_instance_cost, ref.UNTAGGED_INSTANCE_COST),
    (history_jobs.rebuild_history, ref.RESOLVED_VERSIONS),
    (history_jobs.merge_history, ref.MERGED_FINAL_BILLS),
    (history_jobs.month_over_month_change, ref.MONTH_OVER_MONTH),
    (history_jobs.scan_month_scope, ref.SCOPE_MONTHS),
    (history_jobs.export_month_csv, ref.EXPORTED_MONTHS),
    (history_jobs.append_bill_exports, ref.APPENDED_EXPORT_ROWS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference(spark, data_dir, job, sql):
    base = f"{data_dir}/sf0.01"
    got = job(spark, base).toPandas()
    want = _duck(base).sql(sql).df()
    assert list(got.columns) == list(want.columns)
    assert _same(_rows(got), _rows(want))


def test_refresh_twice_changes_nothing(spark, data_dir):
    from costweave.plans.refresh import billing_refresh
    from costweave.session import scratch_path
    base = f"{data_dir}/sf0.001"
    warehouse = scratch_path(spark, "warehouse")
    first = sorted(map(tuple, billing_refresh(spark, base, warehouse).select("file_id", "line_no", "total_cost")
                       .collect()))
    second = sorted(map(tuple, billing_refresh(spark, base, warehouse).select("file_id", "line_no", "total_cost")
                        .collect()))
    assert first == second and first
