"""Every job against its SQL or its brute-force version, on sample tables and on odd ones."""

import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from importlib import import_module

import pyarrow as pa
import pytest

from tests import brute_force
from tests.helpers import rows_of, read_table_rows, values_of
from tests.odd_tables import write_edge_case_tables
from vaultloom import Warehouse, jobs
from vaultloom.execution import default_setting
from vaultloom.jobs.expected import load_expected_sql
from vaultloom.operators.skew import HOT_KEY_ROWS_SETTING


def discover_functions(package, *leading_params: str) -> dict:
    """Return the public functions in a package's modules whose first two parameters are ``leading_params``."""
    module_names = (
        info.name
        for info in pkgutil.iter_modules(package.__path__)
        if info.name != "common"
    )
    return {
        name: function
        for module in (
            import_module(f"{package.__name__}.{name}") for name in module_names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and tuple(inspect.signature(function).parameters)[:2] == leading_params
    }


JOBS = discover_functions(jobs, "spark", "data_dir")
BRUTE_FORCE_CHECKS = discover_functions(brute_force, "rows", "tables")
EXPECTED_SQL = load_expected_sql()

# These jobs run twice against the same warehouse to verify that they are idempotent.
RERUN_JOBS = {
    "address_history_load",
    "credit_link_load",
    "incremental_extract",
    "movie_dimension_upsert",
    "movie_vault_incremental_load",
    "movie_vault_load",
    "multi_source_load",
    "reject_replay",
    "review_vault_load",
    "sat_delete_detection",
    "sat_history_archive",
    "vault_load_restart",
    "vault_reopen_load",
}


@pytest.fixture(scope="module", params=["sample tables", "odd tables"])
def tables(request, spark, data_dir, tmp_path_factory):
    """Yield a directory of input tables. The edge-case variant also exercises the hot-key code paths."""
    if request.param == "sample tables":
        yield data_dir
        return
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(edge_case_dir, data_dir)
    with default_setting(spark, HOT_KEY_ROWS_SETTING, "3"):
        yield str(edge_case_dir)


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Yield a result future per selected job. Jobs run concurrently because each leaves most cores idle."""

    def run_job(name: str) -> list[pa.Table]:
        if name not in RERUN_JOBS:
            return [JOBS[name](spark, tables).toArrow()]
        warehouse = Warehouse.scratch(spark)
        return [JOBS[name](spark, tables, warehouse).toArrow() for _ in range(2)]

    selected_tests = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_job, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


def test_ingestion_timestamps_fall_within_run_and_are_stable_across_actions(
    spark, data_dir
):
    start = datetime.now(UTC)
    ingested_df = JOBS["ingest_time"](spark, data_dir)
    end = datetime.now(UTC)
    timestamps = values_of(ingested_df, "ingested_at")
    assert start <= timestamps[0] and timestamps[-1] <= end
    assert values_of(ingested_df, "ingested_at") == timestamps


def test_scores_with_link_key_are_stored_with_model_record_source(
    spark, tables, warehouse
):
    scores = rows_of(
        JOBS["recommend_score_sat"](spark, tables, warehouse), "row_id", "score"
    )
    keyed_row_ids = {
        row["row_id"]
        for row in read_table_rows(tables, "review_feed")
        if f"{row['test_field'] or ''}{row['firm'] or ''}".strip(" ")
        and (row["job_title"] or "").strip(" ")
    }
    stored_rows = rows_of(
        warehouse.table("reviews", "review_score_sat"), "row_id", "score", "rsrc"
    )
    assert stored_rows and stored_rows == [
        (*score, "recommend_model") for score in scores if score[0] in keyed_row_ids
    ]
