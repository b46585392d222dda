"""Loads into a ``TableStore``: validate, write rejects, append unseen keys.

A load run validates its input, writes the rejected rows with their reasons,
computes the rows to append (first valid row per key in arrival order whose
key is not stored yet) and publishes them as one batch.  Re-running a load on
the same input appends an empty batch, so it adds no rows.

``load_trades_incremental`` loads trades one landing (distinct ``landed_at``)
at a time: every landing becomes its own batch, published in landing order.
Several landings are planned in one Spark job -- first-write-wins over a
group of landings in arrival order keeps exactly the rows that loading them
one by one would keep -- and their batches are then published one after the
other.  A stopped run leaves a prefix of landings published; a restart skips
those and continues with the first landing not published.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portfolake.operators.keys import first_per_key, skip_stored
from portfolake.plans import fx, loads
from portfolake.schemas import ARRIVAL_ORDER, DEFAULT_BASE_CURRENCY, DEFAULT_FX_RANGE, DELIVERIES, TRADES
from portfolake.sources.csv_files import read_csv_by_header
from portfolake.sources.json_files import read_payload_files
from portfolake.sources.store import TableStore


@dataclass(frozen=True)
class LoadCounts:
    table_name: str
    rows_read: int
    rows_rejected: int
    rows_skipped: int
    rows_stored: int


def run_label() -> str:
    return dt.datetime.now(dt.UTC).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _publish_counted(store: TableStore, table: str, new_rows: DataFrame, label: str) -> int:
    staging = store.stage(table, new_rows, label)
    stored = store.spark.read.parquet(staging).count()
    store.publish(table, staging, label)
    return stored


def _load_keyed(
    store: TableStore, table: str, landed: DataFrame, validated: DataFrame, label: str
) -> LoadCounts:
    """Validation keeps every row, so what needs only the landed rows never waits for it."""
    spec = store.specs[table]
    rejects_path = store.write_rejects(table, loads.rejects(validated, table), label)
    valid = loads.text_as_empty(validated.filter(loads.is_valid()), spec)
    first = first_per_key(valid, spec.key, ARRIVAL_ORDER[table])
    new_rows = skip_stored(first, store.read_near(table, landed), spec.key).select(*spec.columns)
    read = landed.count()
    rejected = store.spark.read.parquet(rejects_path).count()
    stored = _publish_counted(store, table, new_rows, label)
    return LoadCounts(table, read, rejected, read - rejected - stored, stored)


def load_instruments(store: TableStore, landed: DataFrame, label: str | None = None) -> LoadCounts:
    return _load_keyed(store, "instruments", landed, loads.validate_instruments(landed), label or run_label())


def load_prices(store: TableStore, landed: DataFrame, label: str | None = None) -> LoadCounts:
    validated = loads.validate_prices(landed, store.read("instruments"))
    return _load_keyed(store, "prices", landed, validated, label or run_label())


def load_trades(store: TableStore, landed: DataFrame, label: str | None = None) -> LoadCounts:
    validated = loads.validate_trades(landed, store.read("instruments"))
    return _load_keyed(store, "trades", landed, validated, label or run_label())


def load_prefixes(store: TableStore, landed: DataFrame, label: str | None = None) -> LoadCounts:
    """The lookup has no key: accepted rows are appended as they are."""
    label = label or run_label()
    validated = loads.validate_prefixes(landed)
    store.write_rejects("prefixes", validated.filter(~loads.is_valid()), label)
    accepted = validated.filter(loads.is_valid()).select("last_digit", "currency")
    read = landed.count()
    stored = _publish_counted(store, "prefixes", accepted, label)
    return LoadCounts("prefixes", read, read - stored, 0, stored)


def load_fx_rates(
    store: TableStore,
    payloads: DataFrame,
    label: str | None = None,
    date_range: tuple[str, str] = DEFAULT_FX_RANGE,
    base: str = DEFAULT_BASE_CURRENCY,
) -> LoadCounts:
    """Parses payloads, writes payload and rate rejects, appends first-seen rates."""
    label = label or run_label()
    rejects_path = store.write_rejects("currencies", fx.fx_rejects(payloads, date_range), label)
    candidates = fx.rate_candidates(payloads, date_range)
    new_rows = fx.stored_rates(candidates, store.read("currencies"), base)
    read = candidates.count()
    stored = _publish_counted(store, "currencies", new_rows, label)
    rejected = store.spark.read.parquet(rejects_path).count()
    return LoadCounts("currencies", read, rejected, read - stored, stored)


def load_market(
    store: TableStore,
    instruments: DataFrame,
    prices: DataFrame,
    trades: DataFrame,
    label: str | None = None,
) -> list[LoadCounts]:
    """Creates missing tables, then loads instruments, prices and trades in that order."""
    label = label or run_label()
    store.create_missing()
    return [
        load_instruments(store, instruments, label),
        load_prices(store, prices, label),
        load_trades(store, trades, label),
    ]


def load_delivery(
    store: TableStore, folder: str, feeds: tuple[str, ...] = tuple(DELIVERIES), payload_glob: str = "*.json"
) -> list[LoadCounts]:
    """Loads a folder of delivered files: one sub-folder of headed CSV files per feed, and ``fx_payloads`` with responses.

    Instruments come before the feeds that refer to them.  Lines whose cells
    don't match their header are written to the rejects of ``<feed>_lines``.
    Loading the same files again stores nothing new, except for prefixes, which
    have no key.
    """
    label = run_label()
    store.create_missing()
    keyed = {"instruments": load_instruments, "prices": load_prices, "trades": load_trades, "prefixes": load_prefixes}
    counts = []
    for feed in feeds:
        if feed == "fx_payloads":
            counts.append(load_fx_rates(store, read_payload_files(store.spark, f"{folder}/{feed}", payload_glob), label))
        else:
            text = store.specs[feed].text_as_empty
            rows, ragged = read_csv_by_header(store.spark, f"{folder}/{feed}", DELIVERIES[feed], text)
            store.write_rejects(f"{feed}_lines", ragged, label)
            counts.append(keyed[feed](store, rows, label))
    return counts


# -- landing by landing ----------------------------------------------------------


def landing_label_col() -> "F.Column":
    """Batch label of a landing, derived from landed_at in the session time zone."""
    return F.concat(F.lit("L"), F.date_format("landed_at", "yyyyMMddHHmmssSSSSSS"))


def landings(landed: DataFrame, stop_after: str | None = None) -> list[str]:
    """Labels of the distinct landings in landing order (one value per landing, not per row).

    ``stop_after`` (``yyyy-MM-dd HH:mm:ss``) keeps only landings at or before it.
    """
    df = landed.select("landed_at").distinct()
    if stop_after is not None:
        df = df.filter(F.col("landed_at") <= F.to_timestamp(F.lit(stop_after)))
    rows = df.select(landing_label_col().alias("label")).orderBy("label").collect()
    return [r["label"] for r in rows]


def load_trades_incremental(
    store: TableStore,
    landed: DataFrame,
    landings_per_job: int = 256,
    stop_after: str | None = None,
) -> int:
    """Loads trades landing by landing; returns the number of landings published.

    ``stop_after`` ends the run after the last landing at or before it, as an
    operator stopping the loader would.
    """
    store.create_missing(["trades"])
    done = store.committed_batches("trades")
    todo = [t for t in landings(landed, stop_after) if t not in done]
    published = 0
    for start in range(0, len(todo), landings_per_job):
        group = todo[start : start + landings_per_job]
        staging = stage_landings(store, landed, group)
        for label in group:
            store.publish_from_many("trades", staging, label)
            published += 1
    return published


def _label_time(label: str) -> str:
    """``LyyyyMMddHHmmssffffff`` back to ``yyyy-MM-dd HH:mm:ss.ffffff``."""
    t = label[1:]
    return f"{t[0:4]}-{t[4:6]}-{t[6:8]} {t[8:10]}:{t[10:12]}:{t[12:14]}.{t[14:20]}"


def stage_landings(store: TableStore, landed: DataFrame, group: list[str]) -> str:
    """Plans a group of landings, in landing order, against the current store and stages one batch per landing."""
    # Bounds on the plain column, which the Parquet scan can prune on; labels are made for new rows only.
    times = [F.lit(_label_time(x)).cast("timestamp_ntz") for x in group]
    landed_at = F.col("landed_at")
    batch = landed.filter((landed_at >= times[0]) & (landed_at <= times[-1]) & landed_at.isin(times))
    validated = loads.validate_trades(batch, store.read("instruments"))
    store.write_rejects(
        "trades", loads.rejects(validated, "trades"), f"{group[0]}-{uuid.uuid4().hex[:6]}"
    )
    valid = loads.text_as_empty(validated.filter(loads.is_valid()), TRADES)
    first = first_per_key(valid, TRADES.key, ARRIVAL_ORDER["trades"])
    # One file per landing folder, but several tasks and files for a very large landing.
    new_rows = skip_stored(first, store.read_near("trades", batch), TRADES.key)
    new_rows = new_rows.withColumn("_landing", landing_label_col()).hint("rebalance", F.col("_landing"))
    return store.stage_many("trades", new_rows, "_landing")
