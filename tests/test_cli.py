from __future__ import annotations

from datetime import date
from pathlib import Path

from tallyhouse.cli import build_parser, main
from tallyhouse.jobs import discover_jobs

from .shop import order


def test_options_are_derived_from_job_signatures():
    arguments = "report_metric_extracts --data-dir feeds --today 2026-01-02 --metrics aov net_sales".split()
    options = build_parser().parse_args(arguments)
    assert (options.today, options.metrics) == (date(2026, 1, 2), ["aov", "net_sales"])
    options = build_parser().parse_args(
        "order_state_upsert --data-dir feeds --full-refresh --files-per-batch 2".split()
    )
    assert (options.full_refresh, options.files_per_batch, options.every) == (
        True,
        2,
        None,
    )


def test_help_and_docs_list_every_job():
    listings = (
        build_parser().format_help(),
        (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(),
    )
    assert [
        job for job in discover_jobs() for listing in listings if job not in listing
    ] == []


def test_jobs_and_reports_write_to_warehouse(shop, capsys, configure):
    configure({"spark.sql.session.timeZone": "UTC"})
    shop.deliver("order_versions", order(1, "2025-03-04", 250))
    dir_args = ["--data-dir", str(shop.data_dir), "--out-dir", shop.warehouse.root]
    main(["fact_orders", *dir_args])
    main(["channel_period_comparison", *dir_args, "--today", "2025-03-05"])
    assert shop.stored("fact_orders", "date_key") == [(20250304,)]
    assert shop.stored("channel_period_comparison", "net_sales") == [(250,)]
    assert "250.00" in capsys.readouterr().out
