"""Each query with a plain-SQL statement of its result must agree with it."""

import os

import pytest

from tests.oracle import assert_same
from tidemark import jobs
from tidemark.reference_sql import available, reference_sql


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, folder_name):
    folder = os.path.join(data_root, folder_name)
    assert_same(getattr(jobs, name)(spark, folder), folder, reference_sql(name))
