"""Check that every query expressible in SQL exactly matches its DuckDB reference result."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.support import assert_tables_equal, run_sql
from vanehouse.queries import all_queries

QUERIES = all_queries()

# Approximate and model-based queries, which are tested separately.
WITHOUT_SQL = {
    "approx_box_quartiles",
    "approx_distinct_keys",
    "climate_clusters",
    "rain_probability",
    "temperature_correction",
    "volume_anomalies",
}

# Queries whose generated IDs only need to be unique and above the target table's maximum ID.
WITH_GENERATED_IDS = {
    "append_staging": "fact_weather_hourly_staging",
    "transform_and_load": "fact_weather_hourly",
}


def mask_generated_ids(result, table_name, data_dir):
    """Assert that IDs are unique, then replace those above the stored maximum with null."""
    max_id = run_sql(f"SELECT greatest(max(id), 0) FROM {table_name}", data_dir)[0][
        0
    ].as_py()
    ids = result["id"].to_pylist()
    assert len(set(ids)) == len(ids)
    masked_ids = pa.array(
        [None if row_id > max_id else row_id for row_id in ids], pa.int64()
    )
    return result.set_column(0, "id", masked_ids)


def get_reference_sql(query_name):
    return getattr(
        importlib.import_module(f"{QUERIES[query_name].__module__}_sql"),
        query_name.upper(),
    )


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since query planning dominates on small tables."""

    def run_query(tables, name):
        return QUERIES[name](spark, folders[tables]).toArrow()

    selected_items = request.session.items
    cases = [
        item.callspec.params for item in selected_items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["tables"], case["name"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sf0.01", "odd", "empty"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - WITHOUT_SQL))
def test_query_matches_sql(results, folders, name, tables):
    result = results[tables, name].result()
    if name in WITH_GENERATED_IDS:
        result = mask_generated_ids(result, WITH_GENERATED_IDS[name], folders[tables])
    assert_tables_equal(result, run_sql(get_reference_sql(name), folders[tables]))
