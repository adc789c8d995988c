"""Check plans that read gzipped files against reference decompression and per-line validation."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from forgelens.analytics.reports import CONTROL_COLUMNS
from forgelens.plans.sql import statement
from forgelens.tables import FEED_LINES, FILE_FETCHES, MANIFEST
from tests.support import by_hand
from tests.support.builders import START, at
from tests.support.frames import (
    make_arrow_table,
    assert_rows,
    load_table,
    collect_dicts,
    collect_tuples,
)

HOURS = [at(hours=offset) for offset in range(144)]
FILENAMES = [f"{hour:%Y-%m-%d}-{hour.hour}.json.gz" for hour in HOURS]
EXTRACTION_SQL = f"WITH arrivals AS ({statement('shared/line_arrivals')}), {statement('shared/extraction')}"


@pytest.fixture
def fetches(spark, location):
    return sorted(load_table(location, FILE_FETCHES), key=lambda row: row["fetch_id"])


@pytest.fixture
def manifest(location):
    return load_table(location, MANIFEST)


@pytest.fixture
def deliveries(fetches, database):
    """Return the HTTP 200 fetches with their decompression status and line validation results."""
    successful_fetches = [dict(row) for row in fetches if row["http_status"] == 200]
    for row in successful_fetches:
        row["status"], row["text"] = by_hand.decompress_body(row["body"])
        numbered_lines = by_hand.split_numbered_lines(row["text"])
        row["lines"] = [
            {"line_no": line_no, "line": line} for line_no, line in numbered_lines
        ]
    lines = load_feed_lines(database, successful_fetches)
    validation_results = database.sql(
        f"""{EXTRACTION_SQL}
            SELECT line_id, reject_reason, event_id, event_type, bad_path,
                   event_type NOT IN ({statement("shared/known_types")}) AS unknown
            FROM ({statement("shared/checked_lines")}) LEFT JOIN shaped ON arrival_no = line_id"""
    )
    for result in collect_dicts(validation_results.to_arrow_table()):
        lines[result["line_id"]].update(result)
    for row in successful_fetches:
        row["events"] = [line for line in row["lines"] if line["reject_reason"] is None]
    return successful_fetches


def load_feed_lines(database, deliveries) -> list[dict]:
    """Replace the ``feed_lines`` view with the deliveries' lines, in order, and return them."""
    lines = [line for row in deliveries for line in row["lines"]]
    rows = [(line_id, START, line["line"]) for line_id, line in enumerate(lines)]
    database.register("unpacked", make_arrow_table(FEED_LINES, rows))
    database.execute("CREATE OR REPLACE VIEW feed_lines AS FROM unpacked")
    return lines


@pytest.fixture
def after_loading(database, deliveries):
    """Return a function that queries the rows extracted from the files in the load window."""
    load_feed_lines(
        database, [row for row in deliveries if row["filename"] in FILENAMES]
    )
    return lambda query: database.sql(f"{EXTRACTION_SQL} {query}").to_arrow_table()


def get_file_key(row) -> tuple:
    return row["feed_id"], row["filename"]


def get_first_complete_deliveries(deliveries) -> dict:
    first_by_file = {}
    for row in deliveries:
        if row["status"] == "done":
            first_by_file.setdefault(get_file_key(row), row)
    return first_by_file


def group_rows_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def test_archive_scan(result_of, deliveries):
    expected = [
        (
            row["fetch_id"],
            line["line_no"],
            by_hand.parse_file_hour(row["filename"]),
            line["line"],
        )
        for row in deliveries
        for line in row["lines"]
    ]
    assert_rows(result_of("archive_scan"), expected)


def test_file_integrity(result_of, deliveries):
    expected = []
    for row in deliveries:
        body_size = len(row["body"] or b"")
        content_length = row["content_length"]
        missing_bytes = None if content_length is None else content_length - body_size
        uncompressed_size = len(row["text"]) if row["status"] == "done" else None
        expected.append(
            (
                row["fetch_id"],
                *get_file_key(row),
                row["status"],
                body_size,
                missing_bytes,
                uncompressed_size,
            )
        )
    assert_rows(result_of("file_integrity"), expected)


def test_hour_range_scan(result_of, deliveries):
    files_by_name = group_rows_by(
        get_first_complete_deliveries(deliveries).values(), "filename"
    )
    expected = [
        (
            hour,
            filename,
            len(files_by_name[filename]),
            sum(len(row["lines"]) for row in files_by_name[filename]),
        )
        for hour, filename in zip(HOURS, FILENAMES)
    ]
    assert_rows(result_of("hour_range_scan"), expected)


def test_truncated_salvage(result_of, deliveries):
    complete_files = get_first_complete_deliveries(deliveries)
    expected = [
        (
            row["fetch_id"],
            e["line_no"],
            e["event_id"],
            e["event_type"],
            get_file_key(row) in complete_files,
        )
        for row in deliveries
        for e in row["events"]
        if row["status"] == "truncated"
    ]
    assert_rows(result_of("truncated_salvage"), expected)


def test_ingest_quality(result_of, deliveries):
    expected = []
    for filename, rows in group_rows_by(deliveries, "filename").items():
        lines = [line for row in rows for line in row["lines"]]
        statuses = Counter(row["status"] for row in rows)
        reasons = Counter(line["reject_reason"] for line in lines)
        anomaly_counts = [
            sum(bool(line[flag]) for line in lines) for flag in ("unknown", "bad_path")
        ]
        file_counts = (len(rows), statuses["truncated"], statuses["corrupt"])
        line_counts = (
            len(lines),
            reasons["json"],
            reasons["validation"],
            reasons[None],
        )
        expected.append((filename, *file_counts, *line_counts, *anomaly_counts))
    assert_rows(result_of("ingest_quality"), expected)


def test_feed_delivery_report(result_of, fetches, deliveries):
    complete_ids = {row["fetch_id"] for row in deliveries if row["status"] == "done"}
    expected = []
    for feed_id, rows in group_rows_by(fetches, "feed_id").items():
        fetches_by_file = group_rows_by(rows, "filename")
        delays = []
        for attempts in fetches_by_file.values():
            if completion_times := [
                row["fetched_at"] for row in attempts if row["fetch_id"] in complete_ids
            ]:
                delay = min(completion_times) - min(
                    row["fetched_at"] for row in attempts
                )
                delays.append(delay // timedelta(seconds=1))
        failures = Counter(
            row["http_status"] for row in rows if row["fetch_id"] not in complete_ids
        )
        file_stats = (
            len(fetches_by_file),
            len(fetches_by_file) - len(delays),
            max(delays, default=None),
        )
        expected.append(
            (
                feed_id,
                len(rows),
                failures[404],
                failures[503],
                failures[200],
                *file_stats,
            )
        )
    assert_rows(result_of("feed_delivery_report"), expected)


def test_file_manifest(result_of, deliveries, manifest):
    candidates = [
        (*get_file_key(row), hour, row["fetched_at"], len(row["events"]), row["status"])
        for row in deliveries
        if (hour := by_hand.parse_file_hour(row["filename"]))
    ]
    status_rank = {"done": 0, "truncated": 1, "corrupt": 2}
    best_by_file = {}
    for row in sorted(
        collect_tuples(manifest) + candidates,
        key=lambda row: status_rank.get(row[-1], 3),
    ):
        best_by_file.setdefault(row[:2], row)
    assert_rows(result_of("file_manifest"), best_by_file.values())


def test_resume_from_mark(result_of, fetches, deliveries, manifest):
    done_hours = {
        (row["feed_id"], row["sim_hour"]) for row in manifest if row["status"] == "done"
    }
    complete_files = get_first_complete_deliveries(deliveries)
    expected = []
    for feed_id in {row["feed_id"] for row in fetches + manifest}:
        old_watermark = None
        new_watermark = None
        event_counts = []
        for hour, filename in zip(HOURS, FILENAMES):
            if (feed_id, hour) not in done_hours:
                if (feed_id, filename) not in complete_files:
                    break
                event_counts.append(len(complete_files[feed_id, filename]["events"]))
            old_watermark = old_watermark if event_counts else hour
            new_watermark = hour
        expected.append(
            (
                feed_id,
                old_watermark,
                new_watermark,
                len(event_counts),
                sum(event_counts),
            )
        )
    assert_rows(result_of("resume_from_mark"), expected)


def test_late_file_backfill(result_of, deliveries, manifest, database):
    statuses = {get_file_key(row): row["status"] for row in manifest}
    seen_ids = {
        row[0] for row in database.sql("SELECT event_id FROM stored_events").fetchall()
    }
    expected = []
    for file_key, row in get_first_complete_deliveries(deliveries).items():
        if row["filename"] in FILENAMES and statuses.get(file_key) != "done":
            new_ids = {event["event_id"] for event in row["events"]} - seen_ids
            expected.append(
                (*file_key, statuses.get(file_key), len(row["events"]), len(new_ids))
            )
            seen_ids |= new_ids
    assert_rows(result_of("late_file_backfill"), expected)


def test_ingest_archive(result_of, after_loading):
    expected = after_loading(
        """SELECT *, (SELECT count(*) FROM first_commits WHERE event_id = event.event_id)
           FROM first_events AS event"""
    )
    assert_rows(result_of("ingest_archive"), collect_tuples(expected))


def test_stream_ingest(result_of, after_loading):
    tables = ("first_events", "first_commits", "first_edges", "first_steps")
    table_counts = [
        Counter(collect_tuples(after_loading(f"SELECT repo_id FROM {name}")))
        for name in tables
    ]
    expected = [
        (*repo_key, *(counts[repo_key] for counts in table_counts))
        for repo_key in set().union(*table_counts)
    ]
    assert_rows(result_of("stream_ingest"), expected)


def test_rejected_lines(result_of, deliveries):
    expected = [
        (
            row["fetch_id"],
            *get_file_key(row),
            line["line_no"],
            line["reject_reason"],
            line["line"],
        )
        for row in deliveries
        for line in row["lines"]
        if row["filename"] in FILENAMES and line["reject_reason"]
    ]
    assert_rows(result_of("rejected_lines"), expected)


def test_load_history(result_of, deliveries, database):
    extracted_commits = database.sql(
        f"{EXTRACTION_SQL} SELECT arrival_no FROM offered_commits"
    )
    commit_counts, totals, seen_ids, expected = (
        Counter(extracted_commits.fetchall()),
        [0] * 8,
        set(),
        [],
    )
    for row in (row for row in deliveries if row["filename"] in FILENAMES):
        reasons, events = (
            Counter(line["reject_reason"] for line in row["lines"]),
            row["events"],
        )
        deltas = [1, row["status"] != "done", reasons["json"], reasons["validation"]]
        deltas += [
            sum(bool(event[flag]) for event in events)
            for flag in ("unknown", "bad_path")
        ]
        deltas += [
            len(events),
            sum(commit_counts[event["line_id"],] for event in events),
        ]
        totals = [total + delta for total, delta in zip(totals, deltas)]
        seen_ids |= {event["event_id"] for event in events}
        expected.append(
            (row["fetch_id"], *get_file_key(row), len(events), *totals, len(seen_ids))
        )
    assert_rows(result_of("load_history"), expected)


def test_follow_replaced_files(result_of, deliveries):
    versions_by_file, expected = defaultdict(list), []
    for row in deliveries:
        if row["filename"] in FILENAMES and all(
            v["status"] != "done" for v in versions_by_file[get_file_key(row)]
        ):
            versions_by_file[get_file_key(row)].append(row)
    for file_key, versions in versions_by_file.items():
        best = min(
            versions,
            key=lambda row: ["done", "truncated", "corrupt"].index(row["status"]),
        )
        first_ids, *later_id_sets = (
            {event["event_id"] for event in row["events"]} for row in versions
        )
        outcome = (
            best["status"],
            len(best["events"]),
            len(set().union(*later_id_sets) - first_ids),
        )
        expected.append((*file_key, versions[0]["status"], *outcome))
    assert_rows(result_of("follow_replaced_files"), expected)


def test_archive_to_reports(result_of, after_loading, database):
    increment_by_table = {
        "stored_events": "new_events",
        "push_commits": "new_commits",
        "actor_repo_contributions": "new_edges",
        "funnel_events": "new_steps",
    }
    for table, increment in increment_by_table.items():
        merged = after_loading(
            f"SELECT * FROM {table} UNION ALL BY NAME SELECT * FROM {increment}"
        )
        database.register(f"merged_{table}", merged)
        database.execute(f"CREATE OR REPLACE VIEW {table} AS FROM merged_{table}")
    expected = []
    for name, column in CONTROL_COLUMNS.items():
        rows = collect_dicts(database.sql(statement(name)).to_arrow_table())
        expected.append((name, len(rows), sum(row[column] or 0 for row in rows)))
    assert_rows(result_of("archive_to_reports"), expected)
