"""Shared fixtures for the Spark session and test data."""

import pytest
from tests.campus import Campus
from tests.roughen import write_dirty_copy
from tests.support import create_local_session, sample_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def campus(spark):
    return Campus(spark)


@pytest.fixture(scope="session")
def rough_tables(tmp_path_factory):
    """Copy the sample tables, injecting nulls, duplicates and skewed keys wherever source data may contain them."""
    return write_dirty_copy(sample_folder("sf0.01"), tmp_path_factory.mktemp("rough"))
