import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def tables_dir(scale: str = "sf0.01") -> str:
    root = os.environ["TEST_DATA_DIR"]
    return str(Path(root) / scale)


@pytest.fixture(scope="session")
def spark():
    from ridelog.session import build_session
    s = build_session("ridelog-tests", master="local[4]", shuffle_partitions=8)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def tables():
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "odd")
