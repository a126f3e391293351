import os
from pathlib import Path

import pytest

from logsieve import build_session
from logsieve.plans.settings import MIN_BLOCK_ROWS_KEY
from tests.odd_site import write_edge_case_site
from tests.sql_results import SqlResults


@pytest.fixture(scope="session")
def spark():
    """A SparkSession in a time zone with daylight saving time, which must not affect any result."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.driver.memory": "6g",
        # Test runtime is dominated by query planning and compilation, not execution.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("local[*]", settings)


@pytest.fixture
def plan_of(capsys):
    """A function that returns a DataFrame's physical plan as text."""

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def tiny_blocks(spark):
    """Lowers the block size so small groups are split, as very large ones are in production."""
    spark.conf.set(MIN_BLOCK_ROWS_KEY, "3")
    yield
    spark.conf.unset(MIN_BLOCK_ROWS_KEY)


@pytest.fixture(params=["whole groups", "split groups"])
def any_blocks(request):
    """Runs a test once with unsplit groups and once with `tiny_blocks`."""
    if request.param == "split groups":
        request.getfixturevalue("tiny_blocks")


@pytest.fixture(scope="session")
def sample_sites() -> Path:
    """The folder containing the sample sites at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory) -> str:
    """The path to a small site of synthetic edge-case rows."""
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_site(folder)
    return str(folder)


@pytest.fixture(scope="session", params=["sample site", "odd site"])
def site_folder(request, sample_sites, odd_folder) -> str:
    """Runs a test once on a sample site and once on the edge-case site."""
    return odd_folder if request.param == "odd site" else str(sample_sites / "sf0.01")


@pytest.fixture(scope="session")
def exact(site_folder) -> SqlResults:
    """The tables in `site_folder` and the reference SQL results computed from them."""
    return SqlResults(site_folder)
