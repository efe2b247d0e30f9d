"""Multi-batch streaming tests covering restarts, crashes and batch replays."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.schemas import CUSTOMERS, ORDERS
from tallyhouse.session import overridden
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import (
    INPUT_SCHEMAS,
    read_table,
    stream_parquet,
    stream_table,
    table_path,
)
from tallyhouse.streaming import closing, customers, landing, orders
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    customer,
    make_df,
    order,
    collect_rows,
    count_scanned_rows,
    stored_customer,
    write_parquet,
    write_tables,
)

BATCHES = 3
ROWS_PER_PARQUET_PAGE = 20_000


class CrashingStore(TableStore):
    """Store that fails just before or just after a commit, always before Spark checkpoints the batch as complete."""

    def __init__(self, store: TableStore, after_commit: bool):
        super().__init__(store.spark, store.location)
        self._after_commit = after_commit

    def publish(self, snapshot):
        if self._after_commit:
            super().publish(snapshot)
        raise OSError("crashed on purpose")


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with overridden(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def run_in_batches(spark, store, awkward_folder, tmp_path):
    """Split the shuffled feeds into batches and restart the job for each one. The second batch is replayed."""

    def run(start_query, *input_names):
        feed_names = [name for name in input_names if name.endswith("_feed")]
        for name in feed_names:
            (tmp_path / name).mkdir()
        input_dfs = [
            stream_parquet(spark, str(tmp_path / name), INPUT_SCHEMAS[name])
            for name in feed_names
        ]
        input_dfs += [
            read_table(spark, awkward_folder, name)
            for name in input_names
            if name not in feed_names
        ]
        for batch_id in range(BATCHES):
            for name in feed_names:
                rows = pq.read_table(table_path(awkward_folder, name))
                pq.write_table(
                    rows[batch_id::BATCHES], tmp_path / name / f"{batch_id}.parquet"
                )
            if batch_id == 1:
                with pytest.raises(StreamingQueryException, match="on purpose"):
                    start_query(
                        *input_dfs, CrashingStore(store, after_commit=True)
                    ).awaitTermination()
            else:
                start_query(*input_dfs, store).awaitTermination()
        assert store.snapshot().version == BATCHES
        return store.snapshot()

    return run


def test_routed_messages_match_sql(run_in_batches, awkward_folder):
    snapshot = run_in_batches(orders.route_messages, "order_feed", "stored_customers")
    assert_matches_sql(
        orders.read_routed_messages(snapshot), "stream_validate_orders", awkward_folder
    )


def test_current_orders_and_daily_metrics_match_sql(run_in_batches, awkward_folder):
    snapshot = run_in_batches(orders.track_orders, "order_feed", "stored_customers")
    assert_matches_sql(
        orders.read_current_orders(snapshot), "stream_upsert_orders", awkward_folder
    )
    assert_matches_sql(
        snapshot[orders.DAILY_FIGURES], "stream_daily_metrics", awkward_folder
    )


def test_earliest_signups_match_sql(run_in_batches, awkward_folder):
    snapshot = run_in_batches(customers.track_earliest_signups, "customer_feed")
    assert_matches_sql(
        customers.EARLIEST_SIGNUPS.read(snapshot),
        "stream_earliest_signup",
        awkward_folder,
    )


def test_reject_alerts_match_sql_and_are_logged(run_in_batches, awkward_folder):
    snapshot = run_in_batches(customers.watch_rejects, "customer_feed")
    hourly_df = customers.HOURLY_REJECTS.read(snapshot)
    assert_matches_sql(hourly_df, "stream_reject_alerts", awkward_folder)
    assert (
        set()
        < set(collect_rows(hourly_df.where("alert")))
        <= set(collect_rows(snapshot[customers.ALERT_LOG].drop("batch")))
    )


def test_alert_log_records_resolved_alerts(spark, store, tmp_path):
    (tmp_path / "feed").mkdir()
    for batch_id, emails in enumerate(
        [["broken"], ["a@shop.example"] * 19, ["a@shop.example"]]
    ):
        rows = [
            (100 * batch_id + n, at("2025-03-01"), *customer(1, email))
            for n, email in enumerate(emails)
        ]
        write_parquet(
            tmp_path / "feed" / f"{batch_id}.parquet", rows, CUSTOMERS.feed_schema
        )
        feed_df = stream_parquet(spark, str(tmp_path / "feed"), CUSTOMERS.feed_schema)
        customers.watch_rejects(feed_df, store).awaitTermination()
    alert_log_df = store.snapshot()[customers.ALERT_LOG].select(
        "batch", "message_count", "alert"
    )
    assert_same_rows(alert_log_df, [(0, 1, True), (1, 20, False)])


def test_small_batch_scan_does_not_grow_with_table_size(spark, tmp_path):
    scanned_row_counts = []
    for size in (200_000, 1_000_000):
        with TableStore(spark, str(tmp_path / str(size))).change() as txn:
            orders.CURRENT_ORDERS.upsert(
                txn, spark.range(size).selectExpr(f"id * 7 % {size} AS order_id")
            )
            matched_df = orders.CURRENT_ORDERS.read(
                txn.commit(), make_df([(5,), (size - 5,), (None,)], "order_id bigint")
            )
        assert matched_df.count() == 2
        scanned_row_counts.append(count_scanned_rows(matched_df))
    assert max(scanned_row_counts) <= 2 * ROWS_PER_PARQUET_PAGE


def test_backlog_daily_close_is_independent_of_batch_size(
    spark, awkward_folder, tmp_path
):
    (tmp_path / "feed").mkdir()
    messages = pq.read_table(table_path(awkward_folder, "order_feed"))
    for part in range(BATCHES):
        pq.write_table(messages[part::BATCHES], tmp_path / "feed" / f"{part}.parquet")
    results = []
    for files_per_trigger in (BATCHES, 1):
        feed_df = spark.readStream.schema(ORDERS.feed_schema).load(
            f"{tmp_path}/feed", maxFilesPerTrigger=files_per_trigger
        )
        store = TableStore(spark, str(tmp_path / f"books {files_per_trigger}"))
        snapshot = closing.close_days(
            feed_df, read_table(spark, awkward_folder, "stored_customers"), store
        )
        assert snapshot.version == BATCHES // files_per_trigger + 1
        results.append(sorted(collect_rows(closing.get_daily_close_status(snapshot))))
    assert results[0] == results[1] and any(
        orders_count for _, _, orders_count, *_ in results[0]
    )


def test_orders_awaiting_customers_match_sql(run_in_batches, awkward_folder):
    snapshot = run_in_batches(
        customers.await_customers, "order_feed", "customer_feed", "stored_customers"
    )
    assert_matches_sql(
        customers.read_held_orders(snapshot), "stream_await_customers", awkward_folder
    )


def test_repeated_message_is_deduplicated_before_shuffle(spark, store, tmp_path):
    skewed_rows = [
        (n % 3 and n, at("2025-03-01"), *customer(n % 3 and n)) for n in range(90_000)
    ]
    feed_df = stream_table(
        spark, write_tables(tmp_path, customer_feed=skewed_rows), "customer_feed"
    )
    query = customers.watch_rejects(feed_df, store)
    query.awaitTermination()
    assert collect_rows(
        customers.HOURLY_REJECTS.read(store.snapshot()).select("message_count")
    ) == [(60_001,)]
    (dedupe_state,) = [
        operator
        for operator in query.lastProgress.stateOperators
        if operator.operatorName == "dedupe"
    ]
    assert dedupe_state.customMetrics["numDroppedDuplicateRows"] < 10


def test_running_stream_picks_up_new_customers(spark, store, warehouse, tmp_path):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    feed_df = stream_parquet(spark, str(feed_dir), ORDERS.feed_schema)
    query = orders.route_messages(
        feed_df, lambda: warehouse.read("customers"), store, every="100 milliseconds"
    )
    try:
        for n in (1, 2):
            warehouse.restore(
                {"customers": make_df([stored_customer(n)], CUSTOMERS.schema)}
            )
            write_parquet(
                tmp_path / "next",
                [(n, at("2025-03-01"), *order(n, 2))],
                ORDERS.feed_schema,
            )
            (tmp_path / "next").rename(feed_dir / f"{n}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    outcomes_df = orders.read_routed_messages(store.snapshot()).select(
        "message_id", "outcome"
    )
    assert_same_rows(outcomes_df, [(1, "missing_customer_fk"), (2, "clean")])


def test_stream_fails_on_missing_or_stale_checkpoint(spark, store, awkward_folder):
    feed_df = stream_table(spark, awkward_folder, "customer_feed")
    with store.change() as txn:
        txn.marks["last_batch_of_watch_rejects"] = 5
        txn.commit()
    with pytest.raises(FileNotFoundError, match="is gone"):
        customers.watch_rejects(feed_df, store)
    store.folder.write_text("streams/watch_rejects/leftover", [])
    with pytest.raises(StreamingQueryException, match="tables hold batch 5"):
        customers.watch_rejects(feed_df, store).awaitTermination()


def test_daily_close_publishes_once_and_stores_late_messages_separately(
    spark, store, tmp_path
):
    feed_dir = tmp_path / "feed"
    customers_df = make_df([stored_customer(1)], CUSTOMERS.schema)
    feed_dir.mkdir()

    def process_batch(*messages):
        rows = [
            (
                message_id,
                at(f"2025-03-0{sent_at}"),
                *order(order_id, 1, f"2025-03-0{day}", total=total),
            )
            for message_id, sent_at, order_id, day, total in messages
        ]
        write_parquet(feed_dir / f"{rows[0][0]}.parquet", rows * 2, ORDERS.feed_schema)
        feed_df = stream_parquet(spark, str(feed_dir), ORDERS.feed_schema)
        closing.close_days(feed_df, customers_df, store, grace=timedelta(days=1))
        return sorted(
            (day.day, *metrics)
            for day, *metrics in collect_rows(
                closing.get_daily_close_status(store.snapshot())
            )
        )

    first_batch = [
        (1, "1T10:00", 10, 1, "1"),
        (2, "2T23:59", 10, 1, "2"),
        (3, "1T11:00", 11, 1, "4"),
        (4, "1", 12, 1, "x"),
    ]
    assert process_batch(*first_batch) == [(1, "open", 2, 6, 3, 0)]

    on_time_date_change = (5, "2T12:00", 11, 2, "4")
    late_update = (6, "3T00:00", 10, 1, "8")
    frozen_order_update = (7, "3T01:00", 11, 2, "8")
    assert process_batch(on_time_date_change, late_update, frozen_order_update) == [
        (1, "closed", 1, 2, 2, 1),
        (2, "open", 1, 4, 4, 1),
    ]

    delayed_order = (8, "1T12:00", 13, 1, "8")
    already_counted_order = (9, "5T00:00", 10, 5, "8")
    new_order = (10, "5T00:00", 14, 5, "3")
    daily_status = process_batch(
        delayed_order, already_counted_order, new_order, first_batch[0]
    )
    assert daily_status == [
        (1, "closed", 1, 2, 2, 2),
        (2, "closed", 1, 4, 4, 1),
        (5, "open", 1, 3, 3, 1),
    ]
    assert_same_rows(
        store.snapshot()[closing.LATE_MESSAGES].select("message_id"),
        [(6,), (7,), (8,), (9,)],
    )
    assert_same_rows(
        store.snapshot()[closing.UNUSABLE_MESSAGES].select("message_id"), [(4,)]
    )


def test_landing_files_are_staged_exactly_once_despite_crashes(spark, store, tmp_path):
    def write_landing_file(relative_path, text):
        path = Path(tmp_path, "landing", relative_path)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)

    def run_staging(target_store):
        landing.stage_folder(str(tmp_path / "landing"), target_store).awaitTermination()

    write_landing_file("2025-01-01/north/customers.csv", "customer_id\n1\n1\n")
    write_landing_file("2025-01-01/north/notes.txt", "not a delivery")
    for after_commit in (False, True):
        with pytest.raises(StreamingQueryException, match="on purpose"):
            run_staging(CrashingStore(store, after_commit))
    # The second record is deliberately malformed: it has an extra field.
    write_landing_file("2025-01-02/north/customers.csv", "customer_id\n2\n3,4\n")
    write_landing_file("2025-01-02/north/orders.jsonl", "\n")
    write_landing_file("2025-01-02/north/order_items.csv", "")
    run_staging(store)

    snapshot = store.snapshot()
    assert_same_rows(
        snapshot["staged_customers"].select("customer_id"), [("1",), ("1",)]
    )
    first_day = date(2025, 1, 1)
    second_day = date(2025, 1, 2)
    expected = [
        (first_day, "customers", 2, 0, 2),
        (second_day, "customers", 2, 1, 0),
        (second_day, "orders", 0, 0, 0),
    ]
    expected.append((second_day, "order_items", 0, 0, 0))
    assert_same_rows(snapshot[landing.FILE_LEDGER].drop("file_path"), expected)
