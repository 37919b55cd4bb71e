import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from cohortlab.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("cohortlab-tests", cores=4, shuffle_partitions=8)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cohortlab-test-"))
    yield session
    session.stop()
