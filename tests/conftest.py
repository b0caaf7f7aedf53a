import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from footfall.session import CHAIN_LINKS_PER_TASK, HOT_KEY_ROWS, build_session
from tests.made_up import EdgeCaseInputs

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a non-UTC session to expose any dependence on the session time zone."""
    settings = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parent.parent),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[4]", settings)


@pytest.fixture
def configure(spark) -> Iterator:
    """Override session settings for one test and restore them afterward."""
    original_settings = {}

    def set_conf(setting: str, value: object) -> None:
        original_settings.setdefault(setting, spark.conf.get(setting, None))
        spark.conf.set(setting, str(value))

    yield set_conf
    for setting, value in original_settings.items():
        if value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Force large-input code paths on small data: split hot keys and disable broadcast joins."""
    configure(HOT_KEY_ROWS.setting, 20)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def long_walks(configure) -> None:
    configure(CHAIN_LINKS_PER_TASK.setting, 6)


def sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def supplied() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def supplied_large() -> str:
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return EdgeCaseInputs().write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "storage root")
