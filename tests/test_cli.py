import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallywatch.catalog import REPORTS
from tallywatch.cli import main
from tallywatch.session import object_store_settings
from tests.builders import (
    CSV_HEADER,
    app_end,
    arrow_table,
    as_line,
    pod,
    poll,
    write_lines,
)
from tests.checks import run_reference_query, rows


def test_every_report_is_listed_with_a_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(REPORTS)
    assert all(description.endswith(".") for description in descriptions.values())


def test_every_report_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "reports.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)` ", guide, re.MULTILINE) == list(REPORTS)


def test_report_command_writes_all_rows(spark, tmp_path, odd_tables):
    main(["report", "pod_roles", odd_tables, "--output", str(tmp_path / "roles")])
    assert rows(pq.read_table(tmp_path / "roles")) == rows(
        run_reference_query("pod_roles", odd_tables)
    )


def test_sales_job_prints_report(spark, tmp_path, capsys):
    write_lines(
        tmp_path / "raw" / "a.csv",
        CSV_HEADER,
        "1,ann,mug,Home,2,5,2024-01-15,North",
        "2,bob",
    )
    main(["batch", "sales", str(tmp_path / "raw"), str(tmp_path / "out")])
    stdout = capsys.readouterr().out
    assert "Read 2 records, kept 1, removed 1." in stdout
    assert "('ann', 1, 10.0, 1)" in stdout


def test_batch_and_streaming_jobs_accept_polls_directory(spark, tmp_path, capsys):
    source = tmp_path / "polls"
    source.mkdir()
    pq.write_table(
        arrow_table("poll_docs", [poll(1, app="some-app")]), source / "first.parquet"
    )
    for command in (
        ["batch", "telemetry"],
        ["stream", "--max-files-per-batch", "1", "connections"],
    ):
        main([*command, str(source), str(tmp_path / command[0])])
        assert "some-app" in capsys.readouterr().out


def test_tls_is_disabled_only_for_http_endpoints():
    key = "spark.hadoop.fs.s3a.connection.ssl.enabled"
    endpoints = ("http://store.invalid:9000", "https://store.invalid", "store.invalid")
    assert [object_store_settings(endpoint)[key] for endpoint in endpoints] == [
        "false",
        "true",
        "true",
    ]


def test_two_input_jobs_require_both_directories(spark, tmp_path, capsys):
    polls_dir, logs_dir, feed_dir = (
        str(tmp_path / name) for name in ("polls", "logs", "feed")
    )
    driver = pod("d", "Succeeded", "driver", spark_app_selector="some-app")
    pq.write_to_dataset(arrow_table("poll_docs", [poll(1, pods=[driver])]), polls_dir)
    write_lines(Path(logs_dir, "some-app"), as_line(app_end(1)))
    main(["batch", "run-audit", polls_dir, logs_dir, str(tmp_path / "audit")])
    assert re.search(r"some-app.*complete.*succeeded", capsys.readouterr().out)
    main(["stream", "event-feed", polls_dir, feed_dir])
    main(["batch", "feed-repair", polls_dir, feed_dir, str(tmp_path / "repair")])
    assert rows(pq.read_table(tmp_path / "repair" / "feed"), "entity", "action") == [
        ("d", "completed")
    ]
    with pytest.raises(SystemExit, match="polls, logs"):
        main(["batch", "run-audit", polls_dir, str(tmp_path / "audit")])
