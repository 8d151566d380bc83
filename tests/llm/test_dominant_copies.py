"""Query plan tests under data skew: half the rows share one text and a null ID, and nothing can be broadcast."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, sha2, when, xxhash64

from tallyhouse.llm.line_dedup import remove_repeated_runs
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.operators.staging import stage
from tests.helpers import collect_multiset, settings
from tests.test_scale import LARGE_TABLE_CONF, executed_plan

N_TEXTS = 2000


@pytest.fixture(scope="module")
def corpus(spark):
    """Return N_TEXTS distinct three-line texts plus N_TEXTS duplicates of the first. Each row has a unique source."""
    doc_id = when(col("id") < N_TEXTS, col("id"))
    lines = (F.hex(xxhash64(coalesce(doc_id, lit(0)), lit(line))) for line in range(3))
    source = sha2(col("id").cast("string"), 512)
    columns = {"doc_id": doc_id, "text": concat_ws("\n", *lines), "source": source}
    return stage(
        spark.range(2 * N_TEXTS, numPartitions=8).withColumns(columns).drop("id")
    )


def test_line_dedup_uses_skew_joins_for_duplicate_texts(spark, corpus):
    with settings(spark, LARGE_TABLE_CONF):
        deduped_df = remove_repeated_runs(corpus)
        joins = [
            line
            for line in executed_plan(deduped_df).splitlines()
            if "LeftOuter" in line
        ]
        assert joins and all("skew=true" in join for join in joins)
    assert collect_multiset(deduped_df.filter("text = ''"), "doc_id") == {
        (None,): N_TEXTS
    }


def test_near_dedup_partially_aggregates_before_single_text_shuffle(spark, corpus):
    with settings(spark, LARGE_TABLE_CONF):
        deduped_df = drop_near_duplicates(corpus)
        plan_above_scan = executed_plan(deduped_df).split("FileScan")[0]
    assert plan_above_scan.count("Exchange") == 1
    assert "partial_first" in plan_above_scan.split("Exchange")[1]
    assert collect_multiset(deduped_df, "doc_id") == {
        (doc_id,): 1 for doc_id in range(N_TEXTS)
    }
