"""Tests that sharding, packing and SimHash grouping are deterministic when lost shuffle output is recomputed."""

import pytest

from tallyhouse.llm import queries
from tests.helpers import collect_multiset, losing_shuffle_output


@pytest.mark.parametrize(
    "job", [queries.shard_slots, queries.packed_pieces, queries.simhash_groups]
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, typical_dir, job):
    with losing_shuffle_output(spark):
        recomputed = collect_multiset(job(spark, typical_dir))
    assert recomputed == collect_multiset(job(spark, typical_dir))
