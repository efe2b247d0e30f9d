"""Tests comparing every SQL-expressible query with its reference SQL."""

import pytest

from tallyhouse.queries import get_query_registry
from tests.support import LARGE_DATA_SETTINGS, data_folder
from tests.sweep import selected_names, sweep


@pytest.fixture(scope="module")
def sample_checks(request, spark):
    with sweep(
        spark, selected_names(request, "test_on_sample_data"), data_folder("sf0.001")
    ) as checks:
        yield checks


@pytest.fixture(scope="module")
def awkward_checks(request, spark, awkward_folder):
    query_names = selected_names(request, "test_on_awkward_rows_as_if_large")
    with sweep(spark, query_names, awkward_folder, LARGE_DATA_SETTINGS) as checks:
        yield checks


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in get_query_registry().values())
