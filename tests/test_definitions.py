"""Verify that every job with a SQL definition returns the same result as its reference query."""

import pytest

from rangeledger.definitions import has_definition
from rangeledger.jobs import JOBS
from tests.support import assert_matches_reference

pytestmark = [
    pytest.mark.concurrent,
    pytest.mark.parametrize("name", [name for name in JOBS if has_definition(name)]),
]


def test_matches_reference_on_sample_data(spark, sample_dir, name):
    assert_matches_reference(JOBS[name](spark, sample_dir), name, sample_dir)


def test_matches_reference_on_dirty_data_with_many_partitions(cluster, dirty_dir, name):
    assert_matches_reference(JOBS[name](cluster, dirty_dir), name, dirty_dir)
