from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from casechatter.plans.countries import CountryList
from casechatter.queries.directory import discover_queries
from casechatter.session import build_session
from casechatter.storage.lake import Lake
from tests.support import awkward
from tests.support.rows import make_dataset_df, collect_sorted_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a local session that allows two attempts per task, to mimic task retries on a cluster."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": 8,
            "spark.driver.memory": "3g",
            "spark.buffer.pageSize": "2m",
            "spark.sql.codegen.cache.maxEntries": 1000,
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds the sample datasets sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dataset(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def large_dataset(sample_data) -> str:
    return str(sample_data / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dataset(spark, tmp_path_factory) -> str:
    return awkward.write_dataset(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dataset(spark, tmp_path_factory) -> str:
    return awkward.write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def answer(spark, tmp_path_factory) -> Callable[..., list[tuple]]:
    """Return a helper that runs a named query on the given tables plus the four test countries and returns sorted rows."""

    def run_query(query: str, **tables: list) -> list[tuple]:
        dataset_dir = awkward.write_dataset(
            tmp_path_factory.mktemp(query), {"countries": awkward.COUNTRIES, **tables}
        )
        return collect_sorted_rows(discover_queries()[query](spark, dataset_dir))

    return run_query


@pytest.fixture
def lake(spark) -> Lake:
    return Lake.temporary(spark)


@pytest.fixture(scope="session")
def countries(spark) -> CountryList:
    return CountryList(
        make_dataset_df(spark, "countries", awkward.COUNTRIES),
        make_dataset_df(spark, "country_overrides", awkward.OVERRIDES),
    )
