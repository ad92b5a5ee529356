import os

import pytest

from shop_helpers import data_dir
from tendero.session import build_session

@pytest.fixture(scope="session")
def spark():
    os.environ.setdefault("TZ", "UTC")
    s = build_session("local[4]", shuffle_partitions=8, app="tendero-tests")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)
