import os
import tempfile

import pytest

from motiflane.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session("motiflane-tests", cores=4, shuffle_partitions=4)
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="motiflane-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def tables():
    """The folder of the smallest copy of the tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def brute_distance(motif, line, include_last=False):
    """Least window distance and leftmost offset, by definition."""
    k = len(motif)
    nw = len(line) - k + (1 if include_last else 0)
    best, at = k + 1, -1
    for p in range(max(nw, 0)):
        h = sum(1 for a, b in zip(motif, line[p : p + k]) if a != b)
        if h < best:
            best, at = h, p
    return best, at
