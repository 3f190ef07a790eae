"""Tests for the physical plan properties that keep jobs efficient at scale."""

import re

import pytest

from ledgerwing.plans.catalog import get_jobs
from ledgerwing.session import settings
from tests.support import get_physical_plan

EAGER_JOB_PATTERN = re.compile(
    "stream|cluster|merge$|export|validated_load|cleaning|store$|documents$"
)


@pytest.fixture(scope="module")
def plans(spark, sample_dir) -> dict[str, str]:
    """Return the physical plan of each job whose main work is evaluated lazily."""
    lazy_jobs = {
        name: job
        for name, job in get_jobs().items()
        if not EAGER_JOB_PATTERN.search(name)
    }
    return {
        name: get_physical_plan(job(spark, sample_dir))
        for name, job in lazy_jobs.items()
    }


def find_matching_plans(plans: dict[str, str], pattern: str) -> set[str]:
    return {name for name, plan in plans.items() if re.search(pattern, plan)}


def test_plans_have_no_joins_or_broadcasts(plans):
    assert not find_matching_plans(plans, "Join|Cartesian|Broadcast")


def test_python_runs_only_in_vectorized_udfs(plans):
    assert find_matching_plans(plans, "Python") == {
        "custom_function_cube",
        "custom_function_in_sql",
    }
    assert not find_matching_plans(plans, "BatchEvalPython")


def test_row_number_windows_run_only_after_top_k(plans):
    after_top_k = r"Window \[.*\n.*(TakeOrderedAndProject|WindowGroupLimit)"
    bounded_summary_jobs = {"approx_product_price_quartiles"}
    assert find_matching_plans(plans, r"Window \[row_number") == find_matching_plans(
        plans, after_top_k
    )
    assert (
        find_matching_plans(plans, r"Window \[")
        == find_matching_plans(plans, after_top_k) | bounded_summary_jobs
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        (
            "top_customer_days",
            {"quantity", "invoice_date", "unit_price", "customer_id"},
        ),
        ("customer_partition_profile", {"customer_id"}),
        ("line_json_roundtrip", {"invoice_no", "description"}),
        ("quantity_price_correlation", {"quantity", "unit_price"}),
        ("period_lengths", {"period_id", "start_text", "end_text"}),
    ],
)
def test_scans_prune_unused_columns(plans, name, columns):
    [schema] = re.findall(r"ReadSchema: struct<(.*)>", plans[name])
    assert set(re.findall(r"(\w+):", schema)) == columns


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("rare_routes", "LessThan(flight_count,2)"),
        ("postage_lines", "EqualTo(stock_code,DOT)"),
        ("expensive_lines", "GreaterThan(unit_price,250.0)"),
        ("lines_except_invoice", "Not(EqualTo(invoice_no,536365))"),
    ],
)
def test_filters_are_pushed_down(plans, name, pushed):
    assert pushed in plans[name].partition("PushedFilters")[2]


def test_time_split_pushes_down_date_range_filters(spark, sample_dir):
    get_jobs()["prepared_time_split"](spark, sample_dir)
    assert "LessThan(invoice_date" in get_physical_plan(spark.table("training_lines"))
    assert "GreaterThanOrEqual(invoice_date" in get_physical_plan(
        spark.table("test_lines")
    )


def test_no_line_is_parsed_twice(plans):
    assert len(find_matching_plans(plans, r"split\(line_text")) > 5
    for name in find_matching_plans(plans, r"split\(line_text"):
        assert plans[name].count("split(line_text") == 1, name
    from_json_pattern = (
        r"from_json\(StructField\(items\w+,ArrayType\(StructType\(StructField"
    )
    assert len(find_matching_plans(plans, from_json_pattern)) > 5
    for name in find_matching_plans(plans, from_json_pattern):
        assert len(re.findall(from_json_pattern, plans[name])) == 1, name


def test_parsing_codegen_stays_within_jit_method_size_limit(spark, sample_dir, capsys):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for name, job in get_jobs().items():
            if re.search("csv|json|period", name) and not EAGER_JOB_PATTERN.search(
                name
            ):
                job(spark, sample_dir).explain("codegen")
                method_sizes = re.findall(
                    r"maxMethodCodeSize:(\d+)", capsys.readouterr().out
                )
                assert max(map(int, method_sizes)) <= 8000, name


def test_peak_hours_applies_window_group_limit_before_shuffle(plans):
    assert re.search(r"WindowGroupLimit .*Partial", plans["customer_peak_hours"])
