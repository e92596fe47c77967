"""Access-log parsing and sliding windows on hand-made lines, on tables and
on a stream fed in several files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tessera.operators import weblogs
from tessera.streaming import logs as streams

# Made up for the test: log lines in plain, combined, odd and junk forms.
HAND_LINES = [
    '10.0.0.1 - - [01/Jan/2024:00:00:05 +0000] "GET /a HTTP/1.1" 200 512',
    'web.example.org - - [01/Jan/2024:00:00:10 +0000] "GET /a HTTP/1.1" 304 -',
    'localhost - - [01/Jan/2024:01:00:29 +0100] "POST /b?x=1" 500 7',
    '10.0.0.2 - - [01/Jan/2024:00:00:30 +0000] "GET /a HTTP/1.1" 200 99 "-" "curl/8"',
    "garbage",
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame([(x,) for x in HAND_LINES], "value STRING")


def test_fields(lines):
    rows = weblogs.parse_access_log(lines).collect()
    got = [(r.host, r.endpoint, r.protocol, r.status, r.content_size) for r in rows]
    assert got == [
        ("10.0.0.1", "/a", "HTTP/1.1", 200, 512),
        ("web.example.org", "/a", "HTTP/1.1", 304, None),
        ("localhost", "/b?x=1", None, 500, 7),
        ("10.0.0.2", "/a", "HTTP/1.1", 200, 99),
        (None, None, None, None, None),
    ]
    assert rows[2].event_time == dt.datetime(2024, 1, 1, 0, 0, 29)
    assert rows[2].timestamp == "01/Jan/2024:01:00:29 +0100"
    assert all(v is None for v in rows[4].asDict().values())


def test_odd_offsets_and_dates(spark):
    # Made up for the test: unsigned and negative offsets, an impossible date.
    values = [
        'h - - [04/Mar/2024:00:25:57 0000] "GET /x HTTP/2.0" 200 1',
        'h - - [03/Mar/2024:19:00:00 -0500] "GET /x" 200 1',
        'h - - [31/Feb/2024:00:00:00 +0000] "GET /x" 200 1',
        'h - - [04/Mar/2024:00:00:00 +0000] "-" 408 -',
        'a"b - - [04/Mar/2024:00:00:00 +0000] "GET /q HTTP/1.1" 200 5 "ref" "agent"',
    ]
    rows = weblogs.parse_access_log(spark.createDataFrame([(v,) for v in values], "value STRING")).collect()
    assert rows[0].event_time == dt.datetime(2024, 3, 4, 0, 25, 57)
    assert rows[1].event_time == dt.datetime(2024, 3, 4, 0, 0, 0)
    assert rows[2].host == "h" and rows[2].event_time is None
    assert (rows[3].method, rows[3].endpoint, rows[3].status) == ("-", None, 408)
    assert (rows[4].host, rows[4].endpoint, rows[4].content_size) == ('a"b', "/q", 5)


def _window_counts(counts, key="endpoint"):
    midnight = dt.datetime(2024, 1, 1)
    return {
        (int((r.window_start - midnight).total_seconds()), r[key]): r["count"] for r in counts.collect()
    }


def test_sliding_windows_of_logged_time(lines):
    counts = weblogs.sliding_window_counts(weblogs.parse_access_log(lines))
    assert _window_counts(counts) == {
        (-20, "/a"): 1, (-10, "/a"): 2, (0, "/a"): 2, (10, "/a"): 2, (20, "/a"): 1, (30, "/a"): 1,
        (0, "/b?x=1"): 1, (10, "/b?x=1"): 1, (20, "/b?x=1"): 1,
    }


def test_top_per_window_ranks_by_count_then_key(lines):
    counts = weblogs.sliding_window_counts(weblogs.parse_access_log(lines))
    top = weblogs.top_per_window(counts, "endpoint", 1).collect()
    by_start = {r.window_start.second + 60 * r.window_start.minute: (r.endpoint, r.rank) for r in top
                if r.window_start.day == 1}
    assert by_start[0] == ("/a", 1) and by_start[20] == ("/a", 1)


def test_report_and_late_lines(spark, lines):
    report = weblogs.access_log_parse_report(lines.unionByName(lines.limit(1))).first().asDict()
    assert report == {"lines": 6, "parsed": 5, "unparsed": 1, "blank": 0, "no_protocol": 1,
                      "no_size": 1, "combined": 1, "repeated": 1}
    stamped = spark.createDataFrame(
        [(HAND_LINES[0], dt.datetime(2024, 1, 1, 0, 1, 5, 1)), (HAND_LINES[1], dt.datetime(2024, 1, 1, 0, 1, 10))],
        "value STRING, arrived_at TIMESTAMP",
    )
    late = weblogs.late_log_lines(stamped, 60).collect()
    assert [(r.value, r.lateness_seconds) for r in late] == [(HAND_LINES[0], 60)]


def test_stream_in_two_files_equals_batch(spark, lines):
    folder = tempfile.mkdtemp(prefix="logs-")
    out = tempfile.mkdtemp(prefix="out-")
    checkpoint = tempfile.mkdtemp(prefix="cp-")
    with open(os.path.join(folder, "a.log"), "w") as handle:
        handle.write("\n".join(HAND_LINES[:2]) + "\n")
    query = streams.start_window_leaderboard(spark, folder, out, checkpoint, available_now=True)
    streams.run_to_completion(query)
    with open(os.path.join(folder, "b.log"), "w") as handle:
        handle.write("\n".join(HAND_LINES[2:]) + "\n")
    query = streams.start_window_leaderboard(spark, folder, out, checkpoint, available_now=True)
    streams.run_to_completion(query)
    streamed = streams.read_leaderboard(spark, out)
    batch = weblogs.sliding_window_counts(weblogs.parse_access_log(lines))
    assert _window_counts(streamed) == _window_counts(batch)
    ordered = [r["count"] for r in streamed.collect()]
    assert ordered == sorted(ordered, reverse=True)


def test_growing_leaderboard_writes_only_what_changed(spark, lines):
    folder, out, checkpoint = (tempfile.mkdtemp(prefix="growing-") for _ in range(3))
    for i, batch in enumerate([HAND_LINES[:3], HAND_LINES[3:], HAND_LINES[:1]]):
        with open(os.path.join(folder, f"{i}.log"), "w") as handle:
            handle.write("\n".join(batch) + "\n")
        streams.run_to_completion(streams.start_growing_leaderboard(spark, folder, out, checkpoint, available_now=True))
    written = spark.read.parquet(out)
    everything = lines.unionByName(lines.where(lines.value == HAND_LINES[0]))
    assert _window_counts(streams.read_growing_leaderboard(spark, out)) == _window_counts(
        weblogs.sliding_window_counts(weblogs.parse_access_log(everything)))
    # The last line lies in three windows; no other total was written again.
    assert written.count() <= 3 * len(HAND_LINES)
    # A batch that is replayed after a crash appends its totals again.
    before = _window_counts(streams.read_growing_leaderboard(spark, out))
    written.limit(5).write.mode("append").parquet(out)
    assert _window_counts(streams.read_growing_leaderboard(spark, out)) == before


def test_event_time_sources(spark):
    stamped = spark.createDataFrame(
        [(HAND_LINES[0], dt.datetime(2024, 1, 1, 0, 0, 9))], "value STRING, arrived_at TIMESTAMP"
    )
    parsed = weblogs.parse_access_log(stamped, keep=("arrived_at",))
    assert weblogs.with_event_time(parsed, "log").first().event_time == dt.datetime(2024, 1, 1, 0, 0, 5)
    assert weblogs.with_event_time(parsed, "arrival").first().event_time == dt.datetime(2024, 1, 1, 0, 0, 9)
    assert weblogs.with_event_time(parsed, "clock").first().event_time is not None
    with pytest.raises(ValueError):
        weblogs.with_event_time(parsed, "sundial")


def test_parsed_table_stream_writes_each_line_once(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="records-"), "incoming")
    out = os.path.join(tempfile.mkdtemp(prefix="out-"), "table")
    checkpoint = tempfile.mkdtemp(prefix="cp-")
    arrived = [dt.datetime(2024, 1, 1, 0, 1, i) for i in range(len(HAND_LINES))]
    records = list(zip(HAND_LINES + HAND_LINES[:1], arrived + arrived[:1]))
    schema = "value STRING, arrived_at TIMESTAMP"
    spark.createDataFrame(records[:3], schema).write.mode("append").parquet(folder)
    streams.run_to_completion(streams.start_parsed_log_table(spark, folder, out, checkpoint, available_now=True))
    spark.createDataFrame(records[3:], schema).write.mode("append").parquet(folder)
    streams.run_to_completion(streams.start_parsed_log_table(spark, folder, out, checkpoint, available_now=True))
    streams.run_to_completion(streams.start_parsed_log_table(spark, folder, out, checkpoint, available_now=True))
    table = streams.read_table_output(spark, out)
    assert table.count() == len(records)
    assert table.where("host = '10.0.0.1'").count() == 2


def test_incremental_top_per_window_equals_batch(spark, lines):
    folder = tempfile.mkdtemp(prefix="logs-")
    out = os.path.join(tempfile.mkdtemp(prefix="out-"), "ranked")
    work = tempfile.mkdtemp(prefix="work-")
    checkpoint = tempfile.mkdtemp(prefix="cp-")
    # Made up for the test: a late line for an early window arrives last.
    late = '10.0.0.9 - - [01/Jan/2024:00:00:06 +0000] "GET /b?x=1 HTTP/1.1" 200 1'
    batches = [HAND_LINES[:2], HAND_LINES[2:], [late, late]]
    for i, batch in enumerate(batches):
        with open(os.path.join(folder, f"{i}.log"), "w") as handle:
            handle.write("\n".join(batch) + "\n")
        query = streams.start_top_per_window_incremental(
            spark, folder, out, work, checkpoint, k=1, period_seconds=60, available_now=True
        )
        streams.run_to_completion(query)
    everything = spark.createDataFrame([(x,) for b in batches for x in b], "value STRING")
    expected = weblogs.top_per_window(
        weblogs.sliding_window_counts(weblogs.parse_access_log(everything)), "endpoint", 1
    )
    got = streams.read_ranked_windows(spark, out)

    def as_set(df):
        return {(r.window_start, r.rank, r.endpoint, r["count"]) for r in df.collect()}

    assert as_set(got) == as_set(expected)


def test_incremental_top_keeps_no_counts_of_its_own(spark):
    folder, out, work, checkpoint = (tempfile.mkdtemp(prefix="ranked-") for _ in range(4))
    # Made up for the test: /c overtakes /a, and /b stays behind both.
    for i, endpoints in enumerate(["aabc", "cc", "b"]):
        with open(os.path.join(folder, f"{i}.log"), "w") as handle:
            handle.writelines(f'h - - [01/Jan/2024:00:00:05 +0000] "GET /{e} HTTP/1.1" 200 1\n' for e in endpoints)
        streams.run_to_completion(streams.start_top_per_window_incremental(spark, folder, out, work, checkpoint, k=2, available_now=True))
    got = {(r.rank, r.endpoint, r["count"]) for r in streams.read_ranked_windows(spark, out).collect()}
    assert got == {(1, "/c", 3), (2, "/a", 2)}
    assert os.listdir(work) == ["changes"]


def test_incremental_top_reads_only_the_newest_ranks(spark):
    folder, out, work, checkpoint = (tempfile.mkdtemp(prefix="newest-") for _ in range(4))
    # Made up for the test: one line a minute, a broken one, then the first minute again.
    line = 'h - - [01/Jan/2024:00:0{}:05 +0000] "GET /a HTTP/1.1" 200 1'
    for i, text in enumerate([line.format(0), line.format(1), "broken", line.format(0)]):
        with open(os.path.join(folder, f"{i}.log"), "w") as handle:
            handle.write(text + "\n")
        streams.run_to_completion(streams.start_top_per_window_incremental(
            spark, folder, out, work, checkpoint, k=2, period_seconds=600, available_now=True))
    ranked = streams.read_ranked_windows(spark, out)
    versions = {int(file.split("batch_version=")[1].split("/")[0]) for file in ranked.inputFiles()}
    assert versions == {3}
    assert sorted(r["count"] for r in ranked.collect()) == [1, 1, 1, 2, 2, 2]


def test_incremental_top_survives_a_stop_between_its_writes(spark, monkeypatch):
    folder, out, work, checkpoint = (tempfile.mkdtemp(prefix="stopped-") for _ in range(4))

    def run(number, batch):
        with open(os.path.join(folder, f"{number}.log"), "w") as handle:
            handle.write("\n".join(batch) + "\n")
        streams.run_to_completion(streams.start_top_per_window_incremental(
            spark, folder, out, work, checkpoint, k=5, period_seconds=60, available_now=True))

    def stop(*_):
        raise RuntimeError("stopped after the counts were written")

    def ranks(df):
        return {(r.window_start, r.rank, r.endpoint, r["count"]) for r in df.collect()}

    def expected(batch):
        rows = spark.createDataFrame([(x,) for x in batch], "value STRING")
        return ranks(weblogs.top_per_window(weblogs.sliding_window_counts(weblogs.parse_access_log(rows)), "endpoint", 5))

    run(0, HAND_LINES)
    with monkeypatch.context() as patched:
        patched.setattr(streams, "top_per_window", stop)
        with pytest.raises(Exception, match="stopped after"):
            run(1, HAND_LINES[:1])
    assert ranks(streams.read_ranked_windows(spark, out)) == expected(HAND_LINES)
    run(2, HAND_LINES[:2])
    assert ranks(streams.read_ranked_windows(spark, out)) == expected([*HAND_LINES, *HAND_LINES[:1], *HAND_LINES[:2]])


def test_generic_stream_writer_appends_parsed_lines(spark):
    from tessera.sources.sinks import write_stream

    folder = tempfile.mkdtemp(prefix="logs-")
    with open(os.path.join(folder, "a.log"), "w") as handle:
        handle.write("\n".join(HAND_LINES) + "\n")
    out = os.path.join(tempfile.mkdtemp(prefix="out-"), "parsed")
    parsed = weblogs.parse_access_log(streams.stream_lines(spark, folder))
    query = write_stream(parsed, "parsed_lines_check", tempfile.mkdtemp(prefix="cp-"), fmt="parquet",
                         mode="append", path=out, available_now=True)
    streams.run_to_completion(query)
    assert spark.read.parquet(out).count() == len(HAND_LINES)


def _simulate_watermark(runs, delay, slide=10, length=30):
    """Closed-window counts as a watermarked append-mode stream emits them
    when each run is one micro-batch followed by an empty one: a (line,
    window) pair counts when the window ends after the watermark of its
    batch, and a window is emitted once the watermark reaches its end."""
    watermark = float("-inf")
    latest = None
    state, emitted = {}, {}
    for lines in runs:
        for second, endpoint in lines:
            first = second // slide * slide
            for start in range(first - length + slide, first + 1, slide):
                if start + length > watermark:
                    state[(start, endpoint)] = state.get((start, endpoint), 0) + 1
        batch_latest = max(second for second, _ in lines)
        latest = batch_latest if latest is None else max(latest, batch_latest)
        watermark = max(watermark, latest - delay)
        for key in [k for k in state if k[0] + length <= watermark]:
            emitted[key] = state.pop(key)
    return emitted


def test_watermarked_counts_match_a_simulation(spark):
    def line(second, endpoint):
        minute, sec = divmod(second, 60)
        # Made up for the test: request lines at chosen seconds after midnight.
        return f'h - - [01/Jan/2024:00:{minute:02d}:{sec:02d} +0000] "GET {endpoint} HTTP/1.1" 200 1'

    runs = [
        [(0, "/a"), (15, "/a"), (40, "/b")],
        [(200, "/c"), (5, "/late")],
        [(400, "/d"), (100, "/gone"), (125, "/partly")],
    ]
    folder = tempfile.mkdtemp(prefix="logs-")
    out = os.path.join(tempfile.mkdtemp(prefix="out-"), "closed")
    checkpoint = tempfile.mkdtemp(prefix="cp-")
    for i, lines in enumerate(runs):
        with open(os.path.join(folder, f"{i}.log"), "w") as handle:
            handle.write("\n".join(line(s, e) for s, e in lines) + "\n")
        query = streams.start_watermarked_window_counts(
            spark, folder, out, checkpoint, watermark="1 minute", available_now=True
        )
        streams.run_to_completion(query)
    midnight = dt.datetime(2024, 1, 1)
    got = {
        (int((r.window_start - midnight).total_seconds()), r.endpoint): r["count"]
        for r in spark.read.parquet(out).collect()
    }
    assert got == _simulate_watermark(runs, 60)
    assert (120, "/partly") in got and not any(e == "/gone" for _, e in got)


def test_complete_mode_top_per_window_equals_batch(spark, lines):
    folder = tempfile.mkdtemp(prefix="logs-")
    out = os.path.join(tempfile.mkdtemp(prefix="out-"), "ranked")
    checkpoint = tempfile.mkdtemp(prefix="cp-")
    for i, batch in enumerate([HAND_LINES[:3], HAND_LINES[3:]]):
        with open(os.path.join(folder, f"{i}.log"), "w") as handle:
            handle.write("\n".join(batch) + "\n")
        streams.run_to_completion(
            streams.start_top_per_window(spark, folder, out, checkpoint, k=1, available_now=True)
        )
    expected = weblogs.top_per_window(weblogs.sliding_window_counts(weblogs.parse_access_log(lines)), "endpoint", 1)

    def as_set(df):
        return {(r.window_start, r.rank, r.endpoint, r["count"]) for r in df.collect()}

    assert as_set(streams.read_table_output(spark, out)) == as_set(expected)


def test_leaderboard_with_rocksdb_state(spark, lines):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    folder = tempfile.mkdtemp(prefix="logs-")
    out = tempfile.mkdtemp(prefix="out-")
    checkpoint = tempfile.mkdtemp(prefix="cp-")
    with open(os.path.join(folder, "a.log"), "w") as handle:
        handle.write("\n".join(HAND_LINES) + "\n")
    try:
        streams.use_rocksdb_state(spark)
        streams.run_to_completion(
            streams.start_window_leaderboard(spark, folder, out, checkpoint, available_now=True)
        )
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
    batch = weblogs.sliding_window_counts(weblogs.parse_access_log(lines))
    assert _window_counts(streams.read_leaderboard(spark, out)) == _window_counts(batch)


@pytest.mark.parametrize("ending", ["\r", "\n", "\r\n"])
def test_line_ending_in_a_line_break_does_not_parse(spark, ending):
    line = '10.0.0.1 - - [04/Mar/2024:00:00:01 +0000] "GET /a HTTP/1.1" 200 5'
    parsed = weblogs.parse_access_log(spark.createDataFrame([(line,), (line + ending,)], "value STRING")).collect()
    assert parsed[0].host == "10.0.0.1"
    assert all(v is None for v in parsed[1])


def test_sessions_end_after_the_gap_and_not_at_it(spark):
    # Made-up requests: seconds of the day, endpoint, bytes.
    start = dt.datetime(2024, 1, 1, 23, 0, 0)
    sent = {"a": [(0, "/x", 5), (1800, "/y", None), (1800, "/y", 1), (3600, None, 2), (5401, "/x", None)],
            "A": [(0, "/x", 1)], "busy": [(i % 4000, f"/{i % 7}", 1) for i in range(20_000)]}
    rows = [(host, endpoint, size, start + dt.timedelta(seconds=s)) for host, lines in sent.items() for s, endpoint, size in lines]
    parsed = spark.createDataFrame([*rows, (None, "/x", 1, start), ("a", "/x", 1, None)],
                                   "host string, endpoint string, content_size long, event_time timestamp").repartition(5)
    got = {(r.host, (r.session_start - start).seconds, (r.session_end - start).seconds, r.requests, r.endpoints, r.bytes)
           for r in weblogs.client_sessions(parsed).collect()}
    assert got == {("a", 0, 3600, 4, 2, 8), ("a", 5401, 5401, 1, 1, 0), ("A", 0, 0, 1, 1, 1), ("busy", 0, 3999, 20_000, 7, 20_000)}


def test_log_without_a_parsable_line_gives_empty_tables(spark):
    folder, board, top, work = (tempfile.mkdtemp(prefix="junk-") for _ in range(4))
    with open(os.path.join(folder, "a.log"), "w") as handle:
        handle.write("made-up junk\n\n")
    streams.run_to_completion(streams.start_window_leaderboard(spark, folder, board, tempfile.mkdtemp(prefix="cp-"), available_now=True))
    assert streams.read_leaderboard(spark, board).count() == 0
    streams.run_to_completion(streams.start_top_per_window_incremental(spark, folder, top, work, tempfile.mkdtemp(prefix="cp-"), available_now=True))
    got = streams.read_ranked_windows(spark, top)
    assert got.columns == ["window_start", "window_end", "rank", "endpoint", "count"] and got.count() == 0


def test_moves_cross_slots_but_not_the_gap(spark):
    # Made-up requests: seconds of the day, endpoint.  Half-hour slots end at multiples of 1800.
    start = dt.datetime(2024, 1, 1)
    sent = {"a": [(1790, "/x"), (1790, "/w"), (1810, "/y"), (3610, "/z"), (5411, "/x")], "b": [(0, "/x"), (1, "/x")]}
    rows = [(host, endpoint, start + dt.timedelta(seconds=s), start) for host, lines in sent.items() for s, endpoint in lines]
    parsed = spark.createDataFrame(rows, "host string, endpoint string, event_time timestamp, arrived_at timestamp")
    got = {(r.from_endpoint, r.to_endpoint, r.moves, r.share) for r in weblogs.page_transitions(parsed).collect()}
    assert got == {("/w", "/x", 1, 1.0), ("/x", "/y", 1, 0.5), ("/x", "/x", 1, 0.5), ("/y", "/z", 1, 1.0)}
