"""A streaming job's read volume must scale with micro-batch size, not with the number of previous batches."""

from collections import defaultdict
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from eventlens.jobs import ads, logins, orders
from eventlens.sinks.tables import COMPACT_EVERY, UpsertTable
from eventlens.sources.tables import AD_CLICK_EVENTS, LOG_LINES, ORDER_EVENTS
from eventlens.streaming.job import Job
from tests.support import write_stream_file

BATCHES = 2 * COMPACT_EVERY + 1
KEYS = 2
START = 1_741_000_000
# Each case is (job function, input table, job parameters, factory building a row without ``seq`` from a key and timestamp).
CASES = {
    "blacklist": (
        ads.keep_blacklist,
        AD_CLICK_EVENTS,
        {"cap": 2},
        lambda key, ts: (key, 7, "north", "port", ts),
    ),
    "logins": (
        logins.alert_on_arriving_pairs,
        LOG_LINES,
        {},
        lambda key, ts: ("login", f"{key},192.0.2.1,fail,{ts}"),
    ),
    "orders": (
        orders.keep_order_states,
        ORDER_EVENTS,
        {},
        lambda key, ts: (key, "modify", None, ts),
    ),
}


@pytest.fixture
def rows_to_read(monkeypatch) -> dict[str, list[int]]:
    """Record, per upsert table, the row count of the files a read would scan after each batch."""
    row_counts = defaultdict(list)
    original_write = UpsertTable.write

    def write_and_measure(table: UpsertTable, *args, **kwargs) -> None:
        original_write(table, *args, **kwargs)
        files = (unquote(urlparse(file).path) for file in table.read().inputFiles())
        row_counts[table.folder.path].append(
            sum(pq.read_metadata(file).num_rows for file in files)
        )

    monkeypatch.setattr(UpsertTable, "write", write_and_measure)
    return row_counts


@pytest.mark.concurrent
@pytest.mark.parametrize("name", CASES)
def test_read_volume_is_bounded_for_repeated_keys(spark, tmp_path, rows_to_read, name):
    run_job, table, params, make_row = CASES[name]
    source_dir = tmp_path / name / "source"
    output_dir = str(tmp_path / name / "output")
    for batch in range(BATCHES):
        seq_range = range(2 * KEYS * batch, 2 * KEYS * (batch + 1))
        write_stream_file(
            source_dir,
            [(seq, *make_row(seq % KEYS, START + seq)) for seq in seq_range],
            table,
        )

    run_job(Job(spark, str(source_dir), output_dir, files_per_batch=1), **params)

    counts_per_table = [
        row_counts
        for path, row_counts in rows_to_read.copy().items()
        if path.startswith(output_dir)
    ]
    assert counts_per_table and all(
        len(row_counts) == BATCHES for row_counts in counts_per_table
    )
    for row_counts in counts_per_table:
        assert (
            max(row_counts[COMPACT_EVERY:])
            <= max(row_counts[:COMPACT_EVERY])
            <= KEYS * COMPACT_EVERY
        )
        assert row_counts[-1] == KEYS
