"""Reclaim the storage that refreshes, live batches and archiving leave behind in a store.

A store never overwrites files, so every change leaves superseded folders, and every failed job leaves
partially written ones. A folder has *expired* once no version that was current within the grace period
references it and no writer can still publish it. Current rows never expire, regardless of age.

The library deletes only what the running process wrote, so a wrong path can never cause data loss.
This keeps the store small during a live job or a long load. Expired paths from earlier runs are
returned as a list, for cleanup with the site's own storage tools.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millgain.functions.clock import day_of
from millgain.functions.numbers import finite_or
from millgain.functions.sql import identifier, alias_columns
from millgain.sources.folder import Folder
from millgain.sources.store import MANIFESTS, Store, Table, manifest_name

log = logging.getLogger(__name__)

# How long after a delivery its source may resend it.
REPLAY_WINDOW = timedelta(days=30)

# Another process's write is assumed to have crashed if it is still unpublished after this long.
DEFAULT_GRACE_PERIOD = timedelta(days=1)


class ReclaimResult(NamedTuple):
    """Expired paths that were either ``removed``, or ``left`` in place because another run wrote them."""

    removed: list[str]
    left: list[str]


def _compact_store(store: Store, tables: list[Table], replay_window: timedelta) -> None:
    """Compact the tables and expire old delivery records, unless a job is writing to the store.

    A write can only be published as the version directly after its base version. Publishing a new version
    would therefore invalidate a write in progress, and is also what makes an abandoned write safe to delete.
    """
    pending_writes = [
        write
        for name in store.root.names()
        for write in store.writes(name)
        if write.version > store.version
    ]
    if any(
        store.may_be_writing(write, DEFAULT_GRACE_PERIOD) for write in pending_writes
    ):
        log.info("a job is writing to %s, so nothing is compacted", store.path)
        return
    with store.publishing(even_if_unchanged=bool(pending_writes)):
        store.forget_deliveries(before=time.time() - replay_window.total_seconds())
        for table in tables:
            table.compact()


def _find_expired_paths(
    store: Store, tables: list[Table], grace_period: timedelta
) -> Iterator[str]:
    """Yield the tables' expired folders, then the manifests superseded before the grace period."""
    cutoff, referenced_folders = time.time() - grace_period.total_seconds(), set()
    for version in store.history():
        referenced_folders |= version.folders
        if version.published_at <= cutoff:
            break
    else:
        return
    referenced_writes = {folder.rpartition("/")[0] for folder in referenced_folders}
    for write in (
        write
        for table in tables
        for write in store.writes(table.name)
        if write.version <= version.number
    ):
        if write.folder in referenced_writes:
            folders = (
                f"{write.folder}/{name}"
                for name in Folder(store.spark, f"{store.path}/{write.folder}").names()
            )
            yield from (
                folder
                for folder in folders
                if "=" in folder and folder not in referenced_folders
            )
        else:
            yield write.folder
    yield from (
        f"{MANIFESTS}/{manifest_name(number)}"
        for number in store.versions()
        if number < version.number
    )


def _reclaim(
    store: Store, tables: list[Table], grace_period: timedelta, replay_window: timedelta
) -> ReclaimResult:
    if min(grace_period, replay_window) < timedelta(0):
        raise ValueError("the grace period and the replay window cannot be negative")
    _compact_store(store, tables, replay_window)
    result = ReclaimResult([], [])
    for path in _find_expired_paths(store, tables, grace_period):
        (result.removed if store.root.remove_own(path) else result.left).append(
            f"{store.path}/{path}"
        )
    log.info(
        "%s: %d expired paths removed, %d of other runs left",
        store.path,
        *map(len, result),
    )
    return result


def reclaim(
    table: Table, grace_period: timedelta, replay_window: timedelta = REPLAY_WINDOW
) -> ReclaimResult:
    """Compact a table's small files and delete data that was superseded at least ``grace_period`` ago.

    The grace period must be longer than any job that reads the table. Delivery records older than
    ``replay_window`` are also dropped; replays of newer deliveries are still deduplicated. Other tables,
    unmanaged files and writes in progress are untouched. Interrupting or rerunning the job changes no current row.
    """
    table.store.reload()
    return _reclaim(table.store, [table], grace_period, replay_window)


def reclaim_store(
    store: Store, grace_period: timedelta, replay_window: timedelta = REPLAY_WINDOW
) -> ReclaimResult:
    """Apply ``reclaim`` to all tables in a store."""
    store.reload()
    return _reclaim(store, store.tables(), grace_period, replay_window)


def measure_storage_footprint(table: Table, time_column: str) -> DataFrame:
    """Count a table's current rows (``n_rows``) and the rows in all its files (``n_rows_on_disk``) per ``row_date``.

    ``abs_total`` sums the absolute values of the current rows' finite doubles, as a checksum to verify
    that a job left them unchanged.
    """
    row_date = day_of(time_column).alias("row_date")
    double_values = F.array(
        *(
            identifier(field.name)
            for field in table.schema
            if field.dataType.typeName() == "double"
        )
    )
    abs_sum = F.aggregate(
        double_values.cast("array<double>"),
        F.lit(0.0),
        lambda acc, x: acc + F.abs(finite_or(x, 0.0)),
    )
    current = table.read().select(row_date, abs_sum.alias("size"))
    return (
        current.unionByName(
            table.read_all_files().select(row_date), allowMissingColumns=True
        )
        .groupBy("row_date")
        .agg(
            *alias_columns(
                n_rows="count(size)",
                abs_total="zeroifnull(sum(size))",
                n_rows_on_disk="count_if(size IS NULL)",
            )
        )
    )
