import os

import pytest

from tallybook.session import local_session


def data_dir(scale: str) -> str:
    """Folder of the test tables at one scale (``sf0.001``, ``sf0.01``, ``odd``...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(cores=4, shuffle_partitions=8, app="tallybook-tests")
    session.conf.set("spark.tallybook.output.dir", str(tmp_path_factory.mktemp("output")))
    yield session
    session.stop()
