import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from lexigraph.runtime import build_session


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session(
        "local[8]",
        "lexigraph-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "8g",
        },
    )
    yield s
    s.stop()


@pytest.fixture()
def sf_dir():
    return data_dir("sf0.01")


@pytest.fixture()
def small_dir():
    return data_dir("sf0.001")
