"""Compare each job that can be expressed in SQL with its reference query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from tellerline.jobs import discover_jobs
from tellerline.plans.plain_sql import load_sql_statements
from tellerline.session import configured
from tellerline.sources.scratch import kept
from tellerline.sources.tables import SCHEMAS
from tests.conftest import LARGE_BANK_SETTINGS
from tests.support import assert_same_rows

JOBS = discover_jobs()
STATEMENTS = load_sql_statements()


@pytest.fixture(scope="module", params=["sample", "awkward"])
def bank_and_results(request, spark):
    """Run the jobs concurrently, since query planning dominates their runtime on small inputs."""
    bank = request.getfixturevalue(f"{request.param}_bank")
    spark_conf = LARGE_BANK_SETTINGS if request.param == "awkward" else {}
    with configured(spark, spark_conf), ThreadPoolExecutor(6) as pool:
        return bank, {
            job: pool.submit(lambda job_fn: kept(job_fn(spark, bank)), JOBS[job])
            for job in STATEMENTS
        }


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(bank_and_results, job):
    bank, futures = bank_and_results
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{bank}/{table}.parquet'")
        relation = conn.sql(STATEMENTS[job])
        expected_columns = relation.columns
        expected_rows = relation.fetchall()

    result_df = futures[job].result()

    assert expected_rows, "the comparison would prove nothing"
    assert result_df.columns == expected_columns
    assert_same_rows(result_df, expected_rows)
