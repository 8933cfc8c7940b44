"""Tests for the CLI and the job registry."""

import re

import pytest

from mealgrid.cli import build_parser, main
from mealgrid.registry import find_jobs
from tests.builders import day, form, tab
from tests.checks import collect_sorted_rows


def test_runs_job_with_job_specific_options(spark, data, out, tmp_path):
    data.add(
        day_tabs=tab(1, {"a": 450}),
        order_forms=[form(1, "aki", "a"), form(2, "aki", "a", week="04-24")],
    )
    result_path = str(tmp_path / "result")
    options = [
        "--data-dir",
        data.path,
        "--week-start",
        "2023-05-01",
        "--output-dir",
        str(out),
        "--save-to",
        result_path,
    ]
    main(["weekly_report", *options])
    assert collect_sorted_rows(spark.read.parquet(result_path)) == [
        (1, day("05-01"), day("05-01"), "a", 450, 1)
    ]
    assert (out / "weekly_reports" / "week_start=2023-05-01").is_dir()


@pytest.mark.parametrize(
    "arguments", ["no_such_job", "daily_run --run-date 2023-02-30", "row_cap --cap x"]
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([*arguments.split(), "--data-dir", "anywhere"])
    assert exc_info.value.code == 2


def test_every_job_has_help(capsys):
    parser = build_parser()
    assert "weekly_report" in parser.format_help()
    for name in find_jobs():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "--data-dir" in capsys.readouterr().out


def test_documented_jobs_match_registry(request):
    text = (request.config.rootpath / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert set(re.findall(r"^\| `(\w+)`", text, re.MULTILINE)) == find_jobs().keys()
