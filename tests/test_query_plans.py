"""Tests that query plans read only the required data and stay in the JVM where possible."""

import re
from unittest.mock import patch

import pytest

from classmill.operators import headers
from classmill.operators.joins import Lookup
from classmill.plans.digits import stored_tree
from classmill.plans.pages import features, stored_network
from classmill.plans.passengers import evaluation, scoring
from classmill.sources.tables import read_table
from tests.support import get_physical_plan


def test_svm_evaluation_uses_one_pruned_scan_and_one_aggregation(spark, awkward_dir):
    plan = get_physical_plan(evaluation.passenger_svm_evaluate(spark, awkward_dir))
    (read_schema,) = re.findall("ReadSchema: (.*)", plan)
    assert not re.search("name|ticket|cabin|recorded_at", read_schema)
    assert "PushedFilters: [In(survived, [0,1])]" in plan
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert "Python" not in plan


@pytest.mark.parametrize("job", [features.web_page_minmax_scale])
def test_fitted_scaler_is_projection_only(spark, awkward_dir, job):
    assert not re.search(
        "Exchange|Join|Python", get_physical_plan(job(spark, awkward_dir))
    )


def test_tree_inference_avoids_python_udfs_and_joins(spark, awkward_dir):
    plan = get_physical_plan(stored_tree.digit_split_accuracy(spark, awkward_dir))
    assert not re.search("Join|Python", plan)


def test_preview_avoids_global_sort(spark, awkward_dir):
    plan = get_physical_plan(stored_tree.digit_preview(spark, awkward_dir))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_worst_errors_scores_each_page_once_and_limits_before_shuffle(
    spark, awkward_dir
):
    plan = get_physical_plan(stored_network.web_page_worst_errors(spark, awkward_dir))
    assert len(re.findall(r"\) ArrowEvalPython", plan)) == 1
    assert "10, Partial" in plan


def test_header_detection_and_audit_do_not_sort_or_shuffle_text(
    spark, awkward_dir, no_broadcast
):
    with patch.object(headers, "Lookup", wraps=Lookup) as lookup_spy:
        audit_df = headers.audit_files(
            read_table(spark, awkward_dir, "digit_lines"), ","
        )
    detection_plan = get_physical_plan(lookup_spy.call_args.args[0])
    assert "Sort" not in detection_plan
    shuffle_and_sort_inputs = re.findall(
        r"\) (?:Exchange|Sort)\nInput.*", detection_plan + get_physical_plan(audit_df)
    )
    assert shuffle_and_sort_inputs
    assert not re.search(r"\b(line|_text)#", "".join(shuffle_and_sort_inputs))


def test_ranking_shuffles_checkpointed_rows_once(spark, awkward_dir, many_slices):
    plan = get_physical_plan(scoring.passenger_ticket_ranking(spark, awkward_dir))
    assert len(re.findall(r"\) Exchange\nInput.*passenger_id", plan)) == 1
