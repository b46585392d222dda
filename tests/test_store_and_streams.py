"""Loads into a store: re-runs add nothing, landing-by-landing and restarted loads equal
one full load, and streams survive a restart without loss or duplicates."""

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

from pyspark.sql import functions as F
from pyspark.sql import types as T

from portfolake.jobs import loads as load_jobs
from portfolake.plans import ingest, loads, portfolio, timeseries
from portfolake.schemas import TRADES
from portfolake.sources.landed import landed_path, read_landed
from portfolake.sources.store import TableStore
from portfolake.streaming import pipelines as sp
from portfolake.streaming import running


def fresh_store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-"))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rerun_adds_nothing(spark, small):
    store = fresh_store(spark)
    inputs = [read_landed(spark, small, t) for t in ("instruments", "prices", "trades")]
    first = ingest.load_market(store, *inputs)
    before = {t: rows(store.read(t)) for t in ("instruments", "prices", "trades")}
    second = ingest.load_market(store, *inputs)
    assert [c.rows_stored for c in second] == [0, 0, 0]
    assert all(c.rows_read == c.rows_rejected + c.rows_skipped + c.rows_stored for c in first + second)
    assert {t: rows(store.read(t)) for t in ("instruments", "prices", "trades")} == before


def test_landing_by_landing_equals_full_load(spark, small):
    full = rows(load_jobs.load_trades(spark, small))
    store = fresh_store(spark)
    store.create_missing()
    ingest.load_instruments(store, read_landed(spark, small, "instruments"))
    trades = read_landed(spark, small, "trades")
    ingest.load_trades_incremental(store, trades, landings_per_job=40, stop_after="2020-06-30 23:59:59")
    pending = [t for t in ingest.landings(trades) if t not in store.committed_batches("trades")]
    ingest.stage_landings(store, trades, pending[:1])  # a batch cut off before it was published
    assert len(store.committed_batches("trades")) < len(ingest.landings(trades)) + 1
    ingest.load_trades_incremental(store, trades, landings_per_job=40)
    assert rows(store.read("trades")) == full


def test_a_large_landing_is_written_by_several_tasks(spark):
    """Trades are made up for the test."""
    store = fresh_store(spark)
    store.create_missing()
    instruments = spark.sql("SELECT 5L instrument_id, '' sector_name, '' country_name, '' index_name, '' instrument_type, 'a' source_file, 1L line_no")
    ingest.load_instruments(store, instruments)
    landed = spark.range(0, 20_000, 1, 4).selectExpr(
        "id customer_id", "'' execution_time", "'BUY' direction", "CAST(1 AS decimal(18,6)) execution_size",
        "CAST(1 AS decimal(18,6)) execution_price", "5L instrument_id", "'f' source_file", "id line_no",
        "TIMESTAMP_NTZ '2020-01-02 23:00:00' landed_at",
    )
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "10000")
    try:
        ingest.load_trades_incremental(store, landed)
    finally:
        spark.conf.set(size, before)
    assert store.read("trades").count() == 20_000
    assert len(store.read("trades").inputFiles()) > 1


def test_restarted_load_does_not_list_the_table_for_every_landing(spark, small, monkeypatch, tmp_path):
    landed_at = [dt.datetime(2020, 6, 20, 23) + dt.timedelta(days=k) for k in range(30)]
    trades = [(k, "2020-06-01 10:00:00.000000", "BUY", D(1), D(1), 7, f"f{k}", 2, t) for k, t in enumerate(landed_at)]
    columns = [*TRADES.columns, "source_file", "line_no", "landed_at"]
    schema = T.StructType([read_landed(spark, small, "trades").schema[c] for c in columns])
    spark.createDataFrame(trades, schema).write.parquet(landed_path(str(tmp_path), "trades"))
    schema = read_landed(spark, small, "instruments").schema
    known = {"instrument_id": 7, "source_file": "i", "line_no": 2}
    instruments = spark.createDataFrame([tuple(known.get(c) for c in schema.names)], schema)
    instruments.write.parquet(landed_path(str(tmp_path), "instruments"))
    listed, list_batches = [], TableStore.committed_batches
    monkeypatch.setattr(TableStore, "committed_batches", lambda self, name: listed.append(name) or list_batches(self, name))
    assert load_jobs.restart_trade_load(spark, str(tmp_path)).count() == len(landed_at)
    assert len(listed) < len(landed_at)


def test_stream_restart_is_exactly_once(spark, small):
    store = fresh_store(spark)
    store.create_missing()
    ingest.load_instruments(store, read_landed(spark, small, "instruments"))
    checkpoint = os.path.join(store.root, "_checkpoints", "ingest")
    sp.ingest_trades(spark, landed_path(small, "trades"), store, checkpoint)
    once = rows(store.read("trades"))
    sp.ingest_trades(spark, landed_path(small, "trades"), store, checkpoint)
    assert rows(store.read("trades")) == once
    expected = rows(loads.stored_trades(read_landed(spark, small, "trades"), store.read("instruments")))
    assert once == expected


def test_streams_of_part_files_fill_one_store(spark, small):
    """Two folders of part files, one stream each; one stops after every file and goes on."""
    trades = read_landed(spark, small, "trades")
    store = fresh_store(spark)
    store.create_missing()
    ingest.load_instruments(store, read_landed(spark, small, "instruments"))
    early = trades.filter("landed_at < timestamp'2020-07-01'")
    halves = {"early": early, "late": trades.exceptAll(early)}
    for name, half in halves.items():
        folder = f"{store.root}/landed-{name}"
        for n in range(3):
            half.filter(f"pmod(hash(customer_id), 3) = {n}").coalesce(1).write.mode("append").parquet(folder)
            sp.ingest_trades(spark, folder, store, f"{store.root}/_checkpoints/{name}", files_per_batch=1)
    expected = loads.stored_trades(trades, store.read("instruments")).select("customer_id", "execution_time")
    assert rows(store.read("trades").select("customer_id", "execution_time")) == rows(expected)


def plain_results(store):
    """Each running result computed from the whole stored table at once."""
    hours = running.VOLUME_WINDOWS.part(store.read("trade_landings"))
    newest = portfolio.latest_prices(store.read("prices")).select("date", "latest_price", "instrument_id")
    totals = portfolio.trade_totals(store.read("trades"))
    return [
        (running.NET_POSITIONS, totals.selectExpr("*", "qty_buys - qty_sells")),
        (running.LATEST_PRICES, newest),
        (running.VOLUME_WINDOWS, hours),
        (running.CUSTOMER_SESSIONS, timeseries.customer_sessions(store.read("trades"))),
    ]


def test_running_results_survive_stops_and_replays(spark, small):
    """Files are stored in no order of time and streamed one by one; the last micro-batch runs twice."""
    store = fresh_store(spark)
    store.create_missing()
    ingest.load_instruments(store, read_landed(spark, small, "instruments"))
    trades, prices = (read_landed(spark, small, t) for t in ("trades", "prices"))
    instruments = store.read("instruments")
    landings = loads.stored_trades(trades, instruments).join(
        trades.groupBy("customer_id", "execution_time").agg(
            *(F.min(c).alias(c) for c in ("source_file", "line_no", "landed_at"))
        ),
        ["customer_id", "execution_time"],
    )
    tables = {"trades": landings, "trade_landings": landings, "prices": loads.stored_prices(prices, instruments)}
    for name, table in tables.items():
        for n in range(3):
            store.commit(name, table.filter(f"pmod(hash(*), 3) = {n}").coalesce(1), f"part-{n}")
    results = running.result_store(spark, f"{store.root}/_results")
    for result, expected in plain_results(store):
        checkpoint = f"{store.root}/_checkpoints/{result.parts.name}"
        sp.keep_current(result, store, results, checkpoint, files_per_batch=1)
        assert len(results.committed_batches(result.parts.name)) == 3
        assert rows(running.current(result, results)) == rows(expected)
        # Without its last commit the stream runs that micro-batch again.
        last = max((n for n in os.listdir(f"{checkpoint}/commits") if n.isdigit()), key=int)
        for name in (last, f".{last}.crc"):
            os.remove(f"{checkpoint}/commits/{name}")
        sp.keep_current(result, store, results, checkpoint, files_per_batch=1)
        assert rows(running.current(result, results)) == rows(expected)


def test_a_late_trade_writes_one_row_and_joins_two_sessions(spark):
    """Trades are made up for the test; every second part is folded."""
    results = running.result_store(spark, tempfile.mkdtemp(prefix="results-"))

    def add(label, *times):
        made_up = [(1, f"2020-03-02 {t}:00.000000", "BUY", D(2), D(5), 7) for t in times]
        running.add_rows(running.CUSTOMER_SESSIONS, results, spark.createDataFrame(made_up, TRADES.schema), label, most_parts=2)

    def sessions():
        got = running.current(running.CUSTOMER_SESSIONS, results)
        return sorted((f"{r.session_start:%H:%M}", f"{r.session_end:%H:%M}", r.n_trades, r.turnover) for r in got.collect())

    add("a", "10:00", "10:50", "23:50")
    assert sessions() == [("10:00", "10:00", 1, 10), ("10:50", "10:50", 1, 10), ("23:50", "23:50", 1, 10)]
    add("b", "10:25")
    assert results.read("customer_sessions", "b").count() == 1
    assert sessions() == [("10:00", "10:50", 3, 30), ("23:50", "23:50", 1, 10)]
    assert results.read("customer_sessions").count() == 2
    add("b", "10:25")
    add("c", "11:20", "11:51")
    assert sessions() == [("10:00", "11:20", 4, 40), ("11:51", "11:51", 1, 10), ("23:50", "23:50", 1, 10)]


def test_half_written_rejects_are_completed(spark):
    store = fresh_store(spark)
    os.makedirs(f"{store.root}/_rejects/trades/_staging/run-cut-off")
    store.write_rejects("trades", spark.range(3), "run")
    assert store.read_rejects("trades").count() == 3
