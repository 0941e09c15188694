"""Streaming forms equal their batch forms, also after a restart on the same checkpoint."""

from __future__ import annotations

from datetime import UTC, datetime

from souk.plans import accounts, catalog, payments, reports, streams
from souk.sources.tables import read_table
from support import data_root, rows_of_spark


def split_log(spark, root, folder):
    """The log in two parts that land one after the other, the second repeating some rows of the first."""
    log = read_table(spark, root, "api_requests")
    cut = log.approxQuantile("seq", [0.5], 0.0)[0]
    first = log.filter(log.seq <= cut)
    return folder / "api_requests.parquet", [first, log.filter(log.seq > cut).unionByName(first.filter("seq % 3 = 0"))]


def linked(root, folder):
    """A folder with all tables of `root` but the log."""
    import os

    for name in os.listdir(root):
        if not name.startswith("api_requests"):
            (folder / name).symlink_to(os.path.join(root, name))


def test_replays_across_files_change_nothing(spark, tmp_path):
    root, live = data_root("sf0.01"), tmp_path / "live"
    live.mkdir()
    linked(root, live)
    path, parts = split_log(spark, root, live)
    for part in parts:  # each run continues where the last one stopped
        part.coalesce(1).write.mode("append").parquet(str(path))
        routed = rows_of_spark(streams.route_payment_events_streamed(spark, str(live), str(tmp_path / "routes")))
        subscribed = rows_of_spark(streams.replay_subscriptions_streamed(spark, str(live), str(tmp_path / "subscriptions")))
        assert routed == rows_of_spark(payments.route_payment_events(spark, str(live)))
        assert subscribed == rows_of_spark(accounts.replay_subscriptions(spark, str(live)))


def test_reports_are_as_of_the_refresh(spark, tmp_path):
    root = data_root("sf0.001")
    fresh = rows_of_spark(streams.refresh_seller_reports(spark, root, str(tmp_path), as_of=None))
    now = datetime.now(UTC).strftime("%Y-%m-%d %H:%M:%S")
    assert fresh == rows_of_spark(reports.seller_basic_report(spark, root, as_of=now))


def test_webhook_stream_equals_batch_and_restarts(spark, tmp_path):
    root = data_root("sf0.01")
    first = rows_of_spark(streams.route_payment_events_streamed(spark, root, str(tmp_path)))
    again = rows_of_spark(streams.route_payment_events_streamed(spark, root, str(tmp_path)))
    batch = rows_of_spark(payments.route_payment_events(spark, root))
    assert first == batch
    assert again == batch


def test_view_stream_equals_batch(spark, tmp_path):
    root = data_root("sf0.01")
    assert rows_of_spark(streams.log_item_views_streamed(spark, root, str(tmp_path))) == rows_of_spark(
        catalog.log_item_views(spark, root)
    )


def test_report_export_round_trip(spark, tmp_path):
    root = data_root("sf0.01")
    back = streams.export_reports_json(spark, root, str(tmp_path))
    assert back.count() > 0
    assert "revenue_by_month" in back.columns
    import json

    lines = [json.loads(x) for p in (tmp_path / "pro").glob("*.json") for x in p.read_text().splitlines()]
    assert lines and all(set(x) == set(back.columns) for x in lines)
