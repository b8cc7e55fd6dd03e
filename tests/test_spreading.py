"""Test that small inputs are repartitioned for parallelism and large inputs are not shuffled."""

from chartledger.jobs.snapshots import FEED_ACCEPTED, FEED_REJECTS, quarantine
from chartledger.model import FEED
from chartledger.operators.skew import spread
from chartledger.plans.feed import rejected, validate
from chartledger.sources.tables import read_table
from tests.support import assert_same_rows


def test_single_file_feed_is_quarantined_in_parallel(spark, store, large_dir):
    feed_df = read_table(spark, large_dir, FEED)
    quarantine(store, feed_df)
    assert len(store.read(FEED_ACCEPTED).inputFiles()) > 2
    assert store.count(FEED_ACCEPTED) + store.count(FEED_REJECTS) == feed_df.count()
    expected_df = rejected(validate(feed_df)).select(FEED_REJECTS.columns)
    assert_same_rows(store.read(FEED_REJECTS), expected_df)


def test_large_table_is_not_repartitioned(spark, large_dir, as_on_a_cluster):
    feed_df = read_table(spark, large_dir, FEED)
    assert spread(feed_df) is feed_df
