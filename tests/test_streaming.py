"""Failure recovery tests for streaming jobs. Full results are compared with SQL elsewhere."""

import datetime as dt
from pathlib import Path

import pytest

from linemill.cli import main
from linemill.sources.tables import DATED_LINE_SCHEMA, read_table_stream
from linemill.sources.text import read_lines_stream
from linemill.streaming.logs import (
    HourlyAccessStream,
    LogCleaningStream,
    LogRoutingStream,
)
from linemill.streaming.orders import AwaitProductsStream, OrderLookupStream
from linemill.streaming.traffic import (
    FlowDeduplicationStream,
    FlowTotalsStream,
    QuotaAlertStream,
)
from linemill.streaming.words import WordCountStream
from tests.odd_rows import ACCESS_LINES
from tests.support import (
    assert_same_rows,
    make_flow_line,
    utc_timestamp,
    make_line_rows,
    create_lines_df,
    settings,
    patch_to_fail_once,
    write_files,
    read_output_bytes,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


class Inbox:
    def __init__(self, spark, folder):
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.next_id = 1

    def land(self, lines, day, file_path="a.txt"):
        lines_df = create_lines_df(
            self.spark, make_line_rows(lines, file_path, self.next_id, day)
        )
        lines_df.coalesce(1).write.mode("append").parquet(self.folder)
        self.next_id += len(lines)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "inbox")


def catch_up(job, *inboxes):
    session = job.source_session()
    job.catch_up(
        *(
            read_table_stream(session, inbox.folder, DATED_LINE_SCHEMA)
            for inbox in inboxes
        )
    )


def remove_batch_commit(job, batch_id):
    """Simulate a crash after the output is written but before Spark commits the batch."""
    for commit_file in list(
        Path(job.store).glob(f"checkpoints/*/commits/*{batch_id}*")
    ):
        commit_file.unlink()


def test_flow_totals_update_each_batch_and_replay_is_idempotent(spark, tmp_path, inbox):
    job = FlowTotalsStream(spark, tmp_path / "store")
    inbox.land([make_flow_line("136", 1, 2), "bad"], day=1)
    catch_up(job, inbox)
    assert_same_rows(job.read(), [("136", 1, 2, 3, 0)])
    remove_batch_commit(job, 0)
    inbox.land([make_flow_line("136", 10, 0), make_flow_line("150", 5, 5)], day=2)
    catch_up(job, inbox)
    assert_same_rows(job.read().filter("bucket = 0"), [("136", 11, 2, 13, 0)])
    assert_same_rows(job.quarantine(), [("a.txt", "too_few_fields", "bad")])


def test_lines_are_deduplicated_across_restart(spark, tmp_path, inbox, monkeypatch):
    line_a = make_flow_line("a", 2**63 - 1, 2)
    line_b = make_flow_line("b", 3, 4)
    job = FlowDeduplicationStream(spark, tmp_path / "store")
    inbox.land([line_a, line_a], day=1)
    patch_to_fail_once(monkeypatch, job.records, "append")
    with pytest.raises(Exception, match="stopped"):
        catch_up(job, inbox)
    inbox.land([line_b, line_a, line_a + "\t", line_b], day=25)
    catch_up(job, inbox)
    assert_same_rows(job.records.read_commit("batch-0"), [(line_a, "a", 2**63 - 1, 2)])
    assert_same_rows(
        job.read().select("line"), [(line_a,), (line_a + "\t",), (line_b,)]
    )


def test_late_data_updates_hourly_aggregate(spark, tmp_path, inbox):
    job = HourlyAccessStream(spark, tmp_path / "store")
    for day, lines in [
        (1, [ACCESS_LINES[4], ACCESS_LINES[0]]),
        (20, [ACCESS_LINES[4]]),
    ]:
        inbox.land(lines, day)
        catch_up(job, inbox)
    assert_same_rows(
        job.read(),
        [(dt.datetime(1969, 12, 31, 23), 2, 0, 10), (utc_timestamp(30, 23), 1, 0, 5)],
    )


def test_quota_alert_is_emitted_exactly_once_in_triggering_batch(
    spark, tmp_path, inbox, monkeypatch
):
    job = QuotaAlertStream(spark, tmp_path / "store", quota=10)
    inbox.land([make_flow_line("a", 6, 0), make_flow_line("b", 9, 0)], day=1)
    catch_up(job, inbox)
    flows = [("a", 4), ("a", -8), ("b", -5), ("b", 5)]
    inbox.land([make_flow_line(phone, up_flow, 0) for phone, up_flow in flows], day=2)
    patch_to_fail_once(monkeypatch, job.usage, "upsert")
    with pytest.raises(Exception, match="stopped"):
        catch_up(job, inbox)
    inbox.land([make_flow_line("a", 50, 0), make_flow_line("b", 1, 0)], day=3)
    catch_up(job, inbox)
    first_alert = ("a", dt.date(2024, 4, 1), 3, utc_timestamp(3), 10)
    assert_same_rows(job.alerts.read_commit("batch-1"), [first_alert])
    assert_same_rows(
        job.read(), [first_alert, ("b", dt.date(2024, 4, 1), 8, utc_timestamp(4), 10)]
    )


def test_log_routing_is_exactly_once_after_partial_write(spark, tmp_path):
    job = LogRoutingStream(spark, tmp_path / "store", substring="x")
    lines_df = read_lines_stream(
        spark, write_files(tmp_path / "inbox", {"1": ["x", ""]})
    )
    job.catch_up(lines_df)
    remove_batch_commit(job, 0)
    write_files(tmp_path / "inbox", {"2": ["x", "y"]})
    write_files(
        tmp_path / "store/routes", {"route=target/part-never-committed.txt": ["x"]}
    )
    job.catch_up(lines_df)
    assert_same_rows(
        job.read(), [("target", "x")] * 2 + [("other", ""), ("other", "y")]
    )


def test_order_lookup_quarantines_invalid_orders(spark, tmp_path, inbox):
    products_df = create_lines_df(spark, make_line_rows(["1\tpen", "1\tquill"]))
    job = OrderLookupStream(spark, tmp_path / "store", products_df)
    inbox.land(["A\t1\t007", "B\t1\tx", "C\t01\t1"], day=1)
    catch_up(job, inbox)
    remove_batch_commit(job, 0)
    catch_up(job, inbox)
    assert_same_rows(job.read(), [(1, "A", "quill", 7), (3, "C", None, 1)])
    assert_same_rows(job.quarantine(), [(2, "a.txt", "bad_amount", "B\t1\tx")])


def test_pending_orders_join_late_products_after_restart(
    spark, tmp_path, inbox, monkeypatch
):
    product_inbox = Inbox(spark, tmp_path / "products")
    job = AwaitProductsStream(spark, tmp_path / "store")
    product_inbox.land(["1\tpen"], day=1, file_path="pd_5")
    inbox.land(["A\t1\t1", "B\t2\t1", "C\t3\t1"], day=1)
    catch_up(job, inbox, product_inbox)
    assert_same_rows(job.waiting().select("id"), [("B",), ("C",)])

    product_inbox.land(["1\tolder", "2\tink"], day=2, file_path="pd_4")
    product_inbox.land(["2\trenamed"], day=3, file_path="pd_6")
    inbox.land(["D\t1\t1", "E\t2\t1"], day=3)
    patch_to_fail_once(monkeypatch, job.catalog, "upsert")
    with pytest.raises(Exception, match="stopped"):
        catch_up(job, inbox, product_inbox)
    assert_same_rows(
        job.read().select("id", "pname"), [("A", "pen"), ("B", None), ("C", None)]
    )
    catch_up(job, inbox, product_inbox)
    assert_same_rows(
        job.read().select("id", "pname", "released_at"),
        [
            ("A", "pen", utc_timestamp(2)),
            ("B", "ink", utc_timestamp(3)),
            ("C", None, None),
            ("D", "pen", utc_timestamp(4)),
            ("E", "renamed", utc_timestamp(4)),
        ],
    )


def test_pending_order_state_stays_bounded(spark, tmp_path, inbox):
    product_inbox = Inbox(spark, tmp_path / "products")
    job = AwaitProductsStream(spark, tmp_path / "store", max_deltas=2)
    for day in range(1, 6):
        product_inbox.land([f"{day - 1}\tpen"], day)
        inbox.land([f"A\t{day}\t1"], day)
        catch_up(job, inbox, product_inbox)
        assert job.held.read().count() <= 2
        assert max(len(table.live_folders()) for table in (job.held, job.catalog)) <= 2
    assert_same_rows(
        job.read().select("pid", "pname"), zip("12345", ["pen"] * 4 + [None])
    )


def test_log_cleaning_is_exactly_once_after_mid_batch_failure(spark, tmp_path):
    job = LogCleaningStream(spark, tmp_path / "store", min_fields=2)
    files = {"1": ["a b", "a b", "short"], "2": ["c d", "stop here"]}
    lines_df = read_lines_stream(spark, write_files(tmp_path / "inbox", files))
    with pytest.raises(Exception, match="stopped"):
        job.catch_up(
            lines_df.filter("assert_true(line != 'stop here', 'stopped') IS NULL")
        )
    write_files(tmp_path / "inbox", {"3": ["e f"]})
    job.catch_up(lines_df)
    assert_same_rows(
        job.read(), zip("11223", ["a b", "a b", "c d", "stop here", "e f"])
    )


def test_cli_processes_new_files_incrementally(spark, tmp_path):
    for files in [{"a": ["x y"]}, {"b": ["x"]}]:
        input_dir = write_files(tmp_path / "inbox", files)
        assert main(["word_count_stream", input_dir, f"{tmp_path}/store"]) == 0
    counts_df = WordCountStream(spark, tmp_path / "store").read()
    assert_same_rows(counts_df.select("word", "cnt"), [("x", 2), ("y", 1)])


def test_log_routing_preserves_raw_bytes(spark, tmp_path):
    # The input intentionally contains an invalid UTF-8 byte.
    input_dir = write_files(tmp_path / "inbox", {"a": b"x\xff\n"})
    assert (
        main(["log_routing_stream", input_dir, f"{tmp_path}/store", "--substring", "x"])
        == 0
    )
    assert read_output_bytes(tmp_path / "store/routes/route=target") == b"x\xff\n"
