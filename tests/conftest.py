import os
import tempfile
from pathlib import Path

import pytest

from screenprep.session import local_session


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = local_session(cores=8, shuffle_partitions=8, checkpoint_dir=checkpoints)
    yield session


@pytest.fixture(scope="session")
def tables():
    """Folder of the smallest generated table set."""
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def odd_tables():
    """Small tables with NULLs, repeated rows and repeated keys."""
    path = data_dir() / "odd"
    if not path.exists():
        pytest.skip("no odd table set next to the scale-factor folders")
    return str(path)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
