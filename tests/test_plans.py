"""Tests for the physical plan properties that determine job performance at scale."""

import re

from ledgermend.operators.lines import number_lines, filter_valid_requests
from ledgermend.operators.selection import select_eligible_payments
from ledgermend.plans.selection import select_by_configured_query
from ledgermend.reports import backlog, eligibility, run_audits
from ledgermend.sources.tables import InputTables
from tests.support import get_final_plan, settings

FULL_PLAN_SETTINGS = {"spark.sql.maxMetadataStringLength": "5000"}


def test_selection_pushes_down_filters_and_shuffles_once(spark, sample_dir):
    tables = InputTables(spark, sample_dir)
    with settings(spark, FULL_PLAN_SETTINGS):
        built_in_plan = get_final_plan(
            select_eligible_payments(tables.payments, tables.rules)
        )
        configured_plan = get_final_plan(select_by_configured_query(spark, sample_dir))
    for plan in (built_in_plan, configured_plan):
        pushed_filters = " ".join(re.findall(r"PushedFilters: \[(.*?)\]", plan))
        assert "EqualTo(payment_status_cd,Posting_Error)" in pushed_filters
        assert "EqualTo(billing_application_cd,ENS)" in pushed_filters
        assert "GreaterThanOrEqual(payment_create_dt,2025-02-01" in pushed_filters
        assert "IsNotNull(vendor_payment_id)" in pushed_filters
        assert "EqualTo(rule_nm,VendorForPayment)" in pushed_filters
        assert re.search(r"BroadcastHashJoin .* LeftSemi", plan)
        assert plan.count("Exchange hashpartitioning") == 1


def test_lines_are_parsed_once_without_python_udfs(spark, sample_dir):
    plan = get_final_plan(
        filter_valid_requests(InputTables(spark, sample_dir).request_lines).select(
            "request_id"
        )
    )
    assert plan.count("parseJson") == 1
    assert "Python" not in plan
    assert "Exchange" not in plan


def test_line_numbering_window_is_partitioned_by_slice(spark, sample_dir):
    plan = get_final_plan(number_lines(InputTables(spark, sample_dir).request_lines))
    (partition_spec,) = re.findall(
        r"windowspecdefinition\((.*?), byte_offset#\w+ ASC", plan
    )
    assert "_slice" in partition_spec


def test_top_n_reports_apply_group_limit_before_shuffle(spark, sample_dir):
    for report in (
        backlog.top_backlog_accounts,
        eligibility.sample_requests_for_review,
    ):
        assert re.search(
            r"WindowGroupLimit .* 20, Partial",
            get_final_plan(report(spark, sample_dir)),
        )


def test_response_log_audit_prunes_text_columns(spark, sample_dir):
    with settings(spark, FULL_PLAN_SETTINGS):
        plan = get_final_plan(run_audits.find_double_postings(spark, sample_dir))
    assert "response_id" in plan
    assert not re.search(r"response_body|request:string|business_nm", plan)
