"""Load the branches' daily file deliveries, with each day loaded atomically.

Days are validated independently within the same Spark jobs by including the date in every key. Only the decision to
commit a day depends on earlier days, and it only requires knowing which days share a key.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bit_xor,
    coalesce,
    col,
    collect_set,
    lit,
    regexp_replace,
    when,
    xxhash64,
)

from tallyhouse.functions.times import time_literal
from tallyhouse.jobs.load import LoadReport
from tallyhouse.jobs.staging import Staging
from tallyhouse.jobs.warehouse import Warehouse
from tallyhouse.operators.frames import summary_frame, union_all
from tallyhouse.operators.joins import semi_join
from tallyhouse.plans.integrity import CONSTRAINTS, audit_tables
from tallyhouse.plans.validation import DEFAULT_OPTIONS, ValidationOptions
from tallyhouse.schemas import ENTITIES, SOURCE_FILE, Tables
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.landing import known_files, landed_records
from tallyhouse.sources.store import StoreTransaction, Snapshot

log = logging.getLogger(__name__)

DAY = "delivery_date"

# Number of days per batch when processing a backlog. Each day uses one bit of a 64-bit mask.
DAYS_PER_PASS = 31

_LOADED = "loaded_deliveries"
_LOADED_FILES = "loaded_delivery_files"
_STORED_BIT = 1


@dataclass(frozen=True)
class Delivery:
    """Load result for one day: `loaded`, or rejected as `unreadable`, `violation` or `conflict`.

    A loaded day is reported as `changed` if its files differ from those originally loaded; the difference is not
    loaded. `rows_offered` holds row counts per table and is empty for an unreadable day. `rows_stored` holds the total
    per entity after this day. `causes` lists the reasons for a rejection, for troubleshooting.
    """

    outcome: str
    rows_offered: dict[str, int]
    rows_stored: dict[str, int]
    causes: Sequence[str] = ()


class _DeliveryManifest(NamedTuple):
    """The entities delivered for one day, with the file count and a fingerprint of the file paths."""

    entities: list[str]
    files: list[int]


def load_deliveries(
    files_df: DataFrame,
    warehouse: Warehouse,
    options: ValidationOptions = DEFAULT_OPTIONS,
) -> dict[date, Delivery]:
    """Append every sound day of `files` to the warehouse, oldest first, going on after days that are refused.

    Loaded days are recorded in the same commit as their rows, so another run skips them and reports what it recorded.
    Refused days are tried again, since their files may have been mended.
    """
    manifests = _collect_manifests_by_day(files_df)
    marks = warehouse.snapshot().marks
    if undated_manifest := manifests.pop(None, None):
        log.warning(
            "%d files are in no date folder and are not loaded",
            undated_manifest.files[0],
        )
    deliveries = {
        day: _get_recorded_delivery(marks, day, manifests[day])
        for day in manifests
        if str(day) in marks.get(_LOADED, {})
    }
    pending_days = sorted(manifests.keys() - deliveries.keys())
    for start in range(0, len(pending_days), DAYS_PER_PASS):
        batch = {
            day: manifests[day] for day in pending_days[start : start + DAYS_PER_PASS]
        }
        with warehouse.change() as change:
            deliveries |= _load_days(change, files_df, batch, options)
    return dict(sorted(deliveries.items()))


def build_delivery_report(
    spark: SparkSession, deliveries: dict[date, Delivery]
) -> DataFrame:
    """Build a report with one row per day and entity. Input row counts are null for unreadable days."""
    report_rows = []
    for day, delivery in deliveries.items():
        for entity in ENTITIES:
            rows_clean, rows_quarantined = map(
                delivery.rows_offered.get, (entity.name, entity.quarantine_table)
            )
            rows_in = rows_clean + rows_quarantined if delivery.rows_offered else None
            rows_stored = delivery.rows_stored[entity.name]
            report_rows.append(
                (
                    day,
                    entity.name,
                    delivery.outcome,
                    rows_in,
                    rows_clean,
                    rows_quarantined,
                    rows_stored,
                )
            )
    counts_schema = (
        "rows_in bigint, rows_clean bigint, rows_quarantined bigint, rows_stored bigint"
    )
    return summary_frame(
        spark,
        report_rows,
        f"{DAY} date, entity string, outcome string, {counts_schema}",
    )


def _collect_manifests_by_day(
    files_df: DataFrame,
) -> dict[date | None, _DeliveryManifest]:
    # Hash only the path from the date folder onward, so moving the landing folder does not change the fingerprint.
    relative_path = regexp_replace("file_path", r".*/(?=\d{4}-\d\d-\d\d/)", "")
    fingerprint = array(F.count("*"), bit_xor(xxhash64(relative_path)))
    manifests_df = (
        known_files(files_df).groupBy(DAY).agg(collect_set("entity"), fingerprint)
    )
    return {day: _DeliveryManifest(*fields) for day, *fields in manifests_df.collect()}


def _get_recorded_delivery(
    marks: dict, day: date, manifest: _DeliveryManifest
) -> Delivery:
    delivery = Delivery(**marks[_LOADED][str(day)])
    loaded_fingerprint = marks.get(_LOADED_FILES, {}).get(str(day), manifest.files)
    if loaded_fingerprint == manifest.files:
        return delivery
    cause = f"its {manifest.files[0]} files are not the {loaded_fingerprint[0]} that were loaded"
    log.warning("The delivery of %s has changed: %s", day, cause)
    return replace(delivery, outcome="changed", causes=[cause])


def _load_days(
    change: StoreTransaction,
    files_df: DataFrame,
    manifests: dict[date, _DeliveryManifest],
    options: ValidationOptions,
) -> dict[date, Delivery]:
    """Stage all days in `manifests` together, then accept or reject each one in order."""
    files_df = files_df.where(col(DAY).isin(*map(time_literal, manifests)))
    staging = Staging(change, options, scope=[DAY])
    for entity in ENTITIES:
        staging.validate(
            entity,
            landed_records(files_df, entity).withColumnRenamed(
                "file_path", SOURCE_FILE
            ),
        )
    day_bits = {
        day: _STORED_BIT << position for position, day in enumerate(manifests, start=1)
    }
    row_counts, violations, conflict_masks, rows_stored, _ = run_in_parallel(
        staging.spark,
        [
            lambda: staging.tally().collect(),
            lambda: audit_tables(staging.tables, [DAY])
            .where("violations > 0")
            .collect(),
            lambda: _find_key_conflicts(staging.tables, change.base, day_bits),
            lambda: {
                entity.name: change.base[entity.name].count() for entity in ENTITIES
            },
            staging.write_quarantine,
        ],
    )

    deliveries, loaded_mask = {}, _STORED_BIT
    for day, (entities, fingerprint) in manifests.items():
        report = LoadReport.from_tally(row for row in row_counts if row[DAY] == day)
        missing_file_errors = [
            f"{entity.name}: no file"
            for entity in ENTITIES
            if entity.name not in entities
        ]
        causes = {
            "unreadable": missing_file_errors
            + [f"{breach.table}: malformed records" for breach in report.breaches],
            "violation": sorted(
                f"{row.table_name}: {row.constraint_name}"
                for row in violations
                if row[DAY] == day
            ),
            "conflict": (
                ["an id or email is stored already"]
                if conflict_masks[day] & loaded_mask
                else []
            ),
        }
        if rejection := next(
            (outcome for outcome, errors in causes.items() if errors), None
        ):
            rows_offered = {} if rejection == "unreadable" else report.rows_offered
            deliveries[day] = Delivery(
                rejection, rows_offered, rows_stored, causes[rejection]
            )
            staging.refuse(day)
            log.warning(
                "The delivery of %s is refused as %s: %s",
                day,
                rejection,
                causes[rejection],
            )
        else:
            loaded_mask |= day_bits[day]
            rows_stored = {
                name: count + report.rows_offered[name]
                for name, count in rows_stored.items()
            }
            deliveries[day] = Delivery("loaded", report.rows_offered, rows_stored)
            staging.admit(day)
            change.marks.setdefault(_LOADED, {})[str(day)] = asdict(deliveries[day])
            change.marks.setdefault(_LOADED_FILES, {})[str(day)] = fingerprint
    if loaded_mask != _STORED_BIT:
        staging.commit()
    return deliveries


def _find_key_conflicts(
    staged_tables: Tables, snapshot: Snapshot, day_bits: dict[date, int]
) -> dict[date, int]:
    """For each day, the bits of all days with which it shares a unique key, and of the warehouse if it has one."""
    day_bit = coalesce(
        *[when(col(DAY) == time_literal(day), bit) for day, bit in day_bits.items()]
    ).cast("bigint")
    key_mask_dfs = []
    for table, constraints in CONSTRAINTS.items():
        for key in constraints.keys.values():
            key_bits_df = staged_tables[table].select(*key, day_bit.alias("holders"))
            if not snapshot.is_empty:
                conflicts_df = semi_join(staged_tables[table], snapshot[table], key)
                key_bits_df = key_bits_df.union(
                    conflicts_df.select(*key, lit(_STORED_BIT))
                )
            key_mask_dfs.append(
                key_bits_df.groupBy(*key)
                .agg(bit_or("holders").alias("holders"))
                .select("holders")
            )
    day_mask_exprs = [
        f"coalesce(bit_or(holders) FILTER (WHERE holders & {bit} != 0), 0)"
        for bit in day_bits.values()
    ]
    return dict(
        zip(
            day_bits,
            union_all(key_mask_dfs)
            .where("bit_count(holders) > 1")
            .selectExpr(*day_mask_exprs)
            .first(),
        )
    )
