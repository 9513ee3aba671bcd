"""Each bill job against its reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from costweave.plans import billing_jobs as jobs
from costweave.plans import reference_sql as ref

CASES = [
    ("normalize_project_tag", ref.CLEANED_PROJECT_TAG),
    ("filter_record_types", ref.FILTERED_RECORD_TYPES),
    ("align_tag_columns", ref.ALIGNED_TAG_COLUMNS),
    ("usage_epochs", ref.USAGE_EPOCH_SECONDS),
    ("month_keys", ref.MONTH_NEIGHBOURS),
    ("trace_within_month", ref.PROJECTS_WITHIN_MONTH),
    ("trace_from_overrides", ref.PROJECTS_FROM_OVERRIDES),
    ("trace_from_next_month", ref.PROJECTS_FROM_NEXT_MONTH),
    ("tag_monitoring_usage", ref.MONITORING_PROJECTS),
    ("join_cost_tags", ref.LINE_COST_TAGS),
    ("label_special_items", ref.LINE_LABELS),
    ("bill_period", ref.BILL_PERIODS),
    ("estimated_months", ref.DELIVERY_ESTIMATE_FLAGS),
    ("allocate_costs", ref.ALLOCATED_BILL),
    ("untagged_rate", ref.BILL_UNTAGGED_RATES),
    ("pool_effective_rates", ref.POOL_RATES),
    ("cost_by_division_month", ref.DIVISION_MONTH_COST),
    ("cost_by_project_month", ref.PROJECT_MONTH_COST),
    ("unmapped_project_spend", ref.UNMAPPED_PROJECT_SPEND),
    ("tag_coverage_by_account", ref.ACCOUNT_TAG_COVERAGE),
    ("top_resources_by_cost", ref.TOP_RESOURCES_BY_COST),
    ("heavy_hitter_resources", ref.HEAVY_HITTER_RESOURCES),
    ("daily_cost_by_account", ref.DAILY_ACCOUNT_COST),
    ("null_rate_extract", ref.NULL_RATE_LINES),
    ("force_product_project", ref.FORCED_PRODUCT_PROJECT),
    ("distinct_projects", ref.DISTINCT_BILL_PROJECTS),
    ("month_cost_tags", ref.MONTH_PROJECT_MAP),
    ("union_cost_tags", ref.STACKED_COST_TAGS),
    ("untagged_spend_by_resource", ref.UNTAGGED_RESOURCE_SPEND),
    ("projected_month_cost", ref.PROJECTED_MONTH_COST),
    ("cost_anomalies", ref.ACCOUNT_COST_ANOMALIES),
    ("bill_line_checks", ref.LINE_CHECK_FAILURES),
]


def _duck(base):
    con = duckdb.connect()
    for path in glob.glob(f"{base}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(value):
    if value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, np.ndarray) or isinstance(value, list):
        return tuple(_canon(v) for v in value)
    if isinstance(value, np.generic):
        value = value.item()
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if hasattr(value, "to_pydatetime"):
        return value.to_pydatetime()
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime.combine(value, dt.time())
    return value


def _rows(pdf):
    out = []
    for rec in pdf.itertuples(index=False):
        out.append(tuple(_canon(None if v is None or (isinstance(v, float) and math.isnan(v)) else v)
                         for v in rec))
    return sorted(out, key=lambda row: repr([round(v, 3) if isinstance(v, float) else v for v in row]))


def _same(got, want):
    """Whether all rows agree, doubles to nine significant digits."""
    return len(got) == len(want) and all(
        math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if isinstance(a, float) and isinstance(b, float) else a == b
        for one, two in zip(got, want, strict=True) for a, b in zip(one, two, strict=True))


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01"])
def test_job_matches_reference(spark, data_dir, name, sql, scale):
    base = f"{data_dir}/{scale}"
    got = getattr(jobs, name)(spark, base).toPandas()
    want = _duck(base).sql(sql).df()
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    assert _same(_rows(got), _rows(want))


@pytest.mark.parametrize("name,sql", [c for c in CASES if c[0] in
                                      ("allocate_costs", "trace_from_next_month", "cost_by_project_month")])
def test_odd_rows(spark, data_dir, name, sql):
    """The same jobs over the table copy with nulls, repeated rows and repeated keys."""
    base = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd") if not os.path.isdir(
        f"{data_dir}/odd") else f"{data_dir}/odd"
    if not os.path.isdir(base):
        pytest.skip("no odd-rows copy next to the test data")
    got = getattr(jobs, name)(spark, base).toPandas()
    want = _duck(base).sql(sql).df()
    assert len(got) == len(want)
    assert _same(_rows(got), _rows(want))
