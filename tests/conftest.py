import os
import tempfile

import pytest

from pulsefold.session import local_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="pulsefold-ckpt-")
    s = local_session(
        "local[4]",
        shuffle_partitions=4,
        extra={"spark.checkpoint.dir": ckpt, "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"},
    )
    yield s


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_dir(), "odd")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_dir(), "sf0.001")
