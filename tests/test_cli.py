"""Test CLI workflows end to end on the smallest sample dataset."""

from __future__ import annotations

import pytest

from starreel.cli import main
from starreel.schema import EXPORT_LINES, FACTS, FEED
from starreel.sources.csv_exports import write_exports
from starreel.sources.store import Store
from starreel.sources.tables import read_table
from starreel.streaming.loading import RESOLVED_RECORDS


@pytest.fixture
def run(spark, capsys):
    def run_command(*arguments, status=0) -> str:
        assert main([str(argument) for argument in arguments]) == status
        return capsys.readouterr().out

    return run_command


def test_build_maintain_and_query(spark, run, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    exports_dir = tmp_path / "exports"
    warehouse = tmp_path / "warehouse"
    write_exports(read_table(spark, data_dir, EXPORT_LINES), str(exports_dir))

    def count_facts() -> int:
        return Store(spark, warehouse).read(FACTS).count()

    assert "United States" in run("build", exports_dir, warehouse)
    count_by_position = count_facts()
    assert "[cast]" in run("import", exports_dir, warehouse, "--by-header")
    run("load", warehouse, "--incremental")
    count_by_header = count_facts()
    run("apply-feed", data_dir / "catalog_feed.parquet", warehouse)
    count_after_feed = count_facts()
    run("remove", data_dir / "removal_requests.parquet", warehouse)
    assert 0 < count_by_position < count_by_header < count_facts() < count_after_feed

    run("compact", warehouse)
    assert "tables/dim_contenido" in run("unused", warehouse)
    assert "broken links: 0" in run("check", warehouse)
    assert f"|{count_facts()}" in run(
        "sql", warehouse, "SELECT count(*) FROM v_catalogo_completo"
    )
    assert "q06_top_directors" in run(
        "report", warehouse, tmp_path / "reports", "--match", "items"
    )
    run("query", warehouse, "reporting.type_share", "--output", tmp_path / "shares")
    assert spark.read.parquet(str(tmp_path / "shares")).count() == 2

    feed_dir = tmp_path / "inbox"
    stream_dir = tmp_path / "live"
    read_table(spark, data_dir, FEED).write.parquet(str(feed_dir))
    run("watch-feed", "fact-lookup", feed_dir, stream_dir, "--warehouse", warehouse)
    assert (
        not Store(spark, stream_dir)
        .read(RESOLVED_RECORDS)
        .filter("NOT pending")
        .isEmpty()
    )


def test_adopted_warehouse_fails_integrity_check_until_repaired(
    run, data_root, tmp_path
):
    run("adopt", data_root / "sf0.001", tmp_path)
    assert "broken links: 0" not in run("check", tmp_path, status=1)
    run("repair", tmp_path)
    assert "broken links: 0" in run("check", tmp_path)
    assert "fact_catalogo" in run("register", tmp_path, "adopted", "--buckets", 2)
    assert "Version 4" in run("restore", tmp_path, 1)
    run("check", tmp_path, status=1)


def test_reconcile_retry_correct_and_report(spark, run, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    exports_dir = tmp_path / "exports"
    warehouse = tmp_path / "warehouse"
    feed_dir = tmp_path / "inbox"
    stream_dir = tmp_path / "live"
    write_exports(
        read_table(spark, data_dir, EXPORT_LINES), str(exports_dir), record_end="\n"
    )
    read_table(spark, data_dir, FEED).write.parquet(str(feed_dir))

    assert "header_ok" in run("reconcile", exports_dir, warehouse)
    run("watch-feed", "fact-lookup", feed_dir, stream_dir, "--warehouse", warehouse)
    assert "loaded" not in run("retry", warehouse, "--pending", stream_dir)
    run("apply-feed", feed_dir, warehouse)
    assert "duplicate" in run("retry", warehouse, "--pending", stream_dir)
    run("correct", feed_dir, warehouse)
    assert "broken links: 0" in run("check", warehouse)
    assert "q06_top_directors" in run(
        "report", warehouse, tmp_path / "reports", "--headings"
    )


def test_train_and_publish_deliveries_write_to_output_dirs(run, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    run("train", "market-types", data_dir, tmp_path / "markets")
    assert (tmp_path / "markets" / "predictions").is_dir()
    run(
        "publish-deliveries", data_dir / "catalog_feed.parquet", tmp_path / "deliveries"
    )
    assert (tmp_path / "deliveries" / "tables" / "published_records").is_dir()


def test_lists_queries_with_descriptions(run):
    assert "The ten countries with most productions." in run("queries")


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["query", "{}", "no.such"], "no query"),
        (["register", "{}", "default"], "exists already"),
        (["load", "{}"], "Staging is empty"),
        (["watch-feed", "fact-lookup", "{}", "{}"], "needs --warehouse"),
    ],
)
def test_invalid_usage_exits_with_error_message(run, tmp_path, arguments, complaint):
    with pytest.raises(SystemExit, match=complaint):
        run(*(argument.format(tmp_path) for argument in arguments))
