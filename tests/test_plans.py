"""Run every plan on the supplied, edge-case and empty datasets, comparing with reference SQL where available."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from ratelake.plans import sql
from ratelake.plans.directory import PLANS
from tests.awkward_tables import write_tables
from tests.support import assert_same_rows, run_sql

DATASETS = ("supplied", "awkward", "empty")
PLANS_WITH_NONDETERMINISTIC_IDS = {
    "upsert_daily_rates": "upserted_rows",
    "append_daily_rates": "appended_rows",
}
PLANS_WITHOUT_SQL = sorted(
    PLANS.keys() - {*sql.names(), *PLANS_WITH_NONDETERMINISTIC_IDS}
)

pytestmark = pytest.mark.parametrize("dataset", DATASETS)


@pytest.fixture(scope="module")
def folders(spark, small_data, tmp_path_factory) -> dict[str, str]:
    return {
        "supplied": small_data,
        "awkward": write_tables(tmp_path_factory.mktemp("awkward"), seed=1),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), seed=None),
    }


@pytest.fixture(scope="module")
def running(spark, folders, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit the plans of all selected tests to a thread pool, since a single plan leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_plan(plan: str, dataset: str) -> pa.Table:
        return PLANS[plan](spark, folders[dataset]).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        (case["plan"], case["dataset"]): pool.submit(
            run_plan, case["plan"], case["dataset"]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running, plan, dataset) -> pa.Table:
    return running[plan, dataset].result()


@pytest.mark.parametrize("plan", sql.names())
def test_plan_matches_reference_sql(result, folders, plan, dataset):
    assert_same_rows(result, run_sql(folders[dataset], plan))


@pytest.mark.parametrize("plan", PLANS_WITH_NONDETERMINISTIC_IDS)
def test_loaded_table_matches_reference_sql_and_has_unique_ids(
    result, folders, plan, dataset
):
    assert_same_rows(
        result.drop_columns("id"),
        run_sql(folders[dataset], PLANS_WITH_NONDETERMINISTIC_IDS[plan]),
    )
    assert pc.count_distinct(result["id"]).as_py() == result.num_rows


@pytest.mark.parametrize("plan", PLANS_WITHOUT_SQL)
def test_plan_without_sql_returns_finite_floats(result, plan, dataset):
    for column in result.columns:
        if pa.types.is_floating(column.type):
            assert (
                column.null_count == 0
                and pc.all(pc.is_finite(column), min_count=0).as_py()
            )
