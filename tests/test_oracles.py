"""Every query with oracle SQL, compared with DuckDB over the same tables."""

import os

import pytest

from cartlens.plans import (
    log_jobs,
    log_queries,
    log_sql,
    receipt_queries,
    receipt_sql,
    report_jobs,
    sales_jobs,
    saved_count_queries,
    table_jobs,
)
from tests.oracle import assert_same_rows, duck

ALIASES = {"basket_text_export": table_jobs.run_basket_text_export_job}


def _query(name):
    if name in ALIASES:
        return ALIASES[name]
    for module in (log_queries, receipt_queries, saved_count_queries):
        if hasattr(module, name):
            return getattr(module, name)
    for module in (report_jobs, table_jobs, log_jobs, sales_jobs):
        if hasattr(module, "run_" + name):
            return getattr(module, "run_" + name)
    raise KeyError(name)


def _cases():
    out = []
    for module in (log_sql, receipt_sql):
        for const in sorted(dir(module)):
            if const.endswith("_SQL"):
                out.append((const[:-4].lower(), getattr(module, const)))
    return out


CASES = _cases()


@pytest.mark.parametrize("folder", ["odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_oracle_sql(spark, name, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(_query(name)(spark, data_dir), duck(data_dir), sql)
