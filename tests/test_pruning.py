"""Jobs read only the columns they use, and hold no more than they need."""

from __future__ import annotations

import re

from walletlake.operators import profiles
from walletlake.plans import cases, growth, margins
from walletlake.plans import features as feature_jobs
from walletlake.plans import profiles as profile_jobs
from walletlake.sources.tables import read_table


def test_latest_versions_dont_read_unused_columns(spark, sf_dir):
    plan = growth.cohort_retention(spark, sf_dir)._jdf.queryExecution().toString()
    operations = [s for s in re.findall(r"FileScan parquet \[([^\]]*)\]", plan) if "updated_at#" in s]
    assert operations and not any("details#" in s or "note#" in s for s in operations)


def test_rules_share_one_table_of_current_rows(spark, sf_dir):
    files = cases.every_alert(spark, sf_dir).inputFiles()
    assert files and not any("/operations.parquet" in f or "/card_transactions.parquet" in f for f in files)


def test_case_files_share_one_table_of_current_rows(spark, sf_dir):
    files = profile_jobs.subject_profile(spark, sf_dir).inputFiles()
    assert files and not any("/operations.parquet" in f or "/card_transactions.parquet" in f for f in files)


def test_cohorts_find_current_operations_and_margins_once(spark, sf_dir):
    files = growth.retention_by_traits(spark, sf_dir).inputFiles()
    assert {re.search("cohort-users|current-operations|$", f).group() for f in files} == {"cohort-users", "current-operations"}


def test_user_margins_find_current_card_rows_once(spark, sf_dir):
    plan = margins.user_margins(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Aggregate \[provider_transaction_id", plan)


def test_percentiles_value_payments_once(spark, sf_dir):
    files = feature_jobs.transfer_percentile_in_history(spark, sf_dir).inputFiles()
    assert files and all("ranked-payments" in f for f in files)


def test_operations_with_arrays_are_not_sorted(spark, sf_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        feeds = [read_table(spark, sf_dir, name) for name in ("operations", "identity_links", "app_events")]
        plan = profiles.transfer_context(*feeds)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(re.findall(r"ShuffledHashJoin .*LeftOuter", plan)) == 2
    assert not re.search(r"SortMergeJoin .*LeftOuter", plan)
