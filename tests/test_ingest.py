"""Raw line parsing: valid layouts, malformed lines and the file report."""

from __future__ import annotations

import datetime as dt

from feedrank.plans import ingest
from feedrank.schemas import LOG_LINE_SCHEMA
from feedrank.sources import loglines

# Lines made up for the test, some of them deliberately broken.
LINES = [
    ("posts/posts3.dat", 1, "2024-01-01T08:00:00.120+0000|1|7||user 7"),
    ("posts/posts3.dat", 2, '2024-01-01T08:00:00.120+0100|2|7|"quoted|user 7'),
    ("posts/posts3.dat", 3, "2024-01-01T08:00:00.120+0100|3|7|"),
    ("posts/posts3.dat", 4, "2024-02-30T08:00:00.120+0000|4|7|x|y"),
    ("posts/posts3.dat", 5, "2024-01-01 08:00:00|5|7|x|y"),
    ("comments/comments3.dat", 1, "2024-01-01T09:00:00.000+0000|11|8|first|user 8||1"),
    ("comments/comments3.dat", 2, "2024-01-01T10:00:00.008+0000|12|7|second|user 7|11|"),
    ("comments/comments3.dat", 3, "2024-01-01T10:00:00.008+0000|13|7|third|user 7|11"),
    ("comments/comments3.dat", 4, "2024-01-01T10:00:00.008+0000|14|7|x|u|0|5"),
    ("comments/comments3.dat", 5, "2024-01-01T10:00:00.008+0000|1x|7|x|u||5"),
    ("comments/comments3.dat", 6, "2024-01-01T10:00:00.008+0000|15|7|x|u|11|\r"),
    ("likes/likes3.dat", 1, "2024-01-01T11:00:00.000+0000|9|11"),
    ("likes/likes3.dat", 1, "2024-01-01T11:00:00.000+0000|9|11"),
    ("likes/likes3.dat", 2, "2024-01-01T11:00:00.000+0000| 9 |11"),
    ("likes/likes3.dat", 3, ""),
    ("friendships/friendships3.dat", 1, "2024-01-01T12:00:00.000-0230|9|7"),
    ("friendships/friendships3.dat", 2, "2024-01-01T12:00:00.000+0000|9|7|1"),
]


def checked(spark):
    return loglines.parse_log_lines(spark.createDataFrame(LINES, LOG_LINE_SCHEMA))


def test_valid_rows_are_typed(spark):
    c = checked(spark)
    posts = {r.post_id: r for r in loglines.typed_rows(c, "posts").collect()}
    assert set(posts) == {1, 2}
    assert posts[1].post == "" and posts[1].user_name == "user 7" and posts[1].day == 3
    assert posts[1].ts == dt.datetime(2024, 1, 1, 8, 0, 0, 120000)
    assert posts[2].post == '"quoted'
    assert posts[2].ts == dt.datetime(2024, 1, 1, 7, 0, 0, 120000)
    comments = {r.comment_id: r for r in loglines.typed_rows(c, "comments").collect()}
    assert set(comments) == {11, 12, 13, 14}
    assert (comments[11].comment_replied, comments[11].post_commented) == (None, 1)
    assert (comments[12].comment_replied, comments[12].post_commented) == (11, None)
    assert (comments[13].comment_replied, comments[13].post_commented) == (11, None)
    assert (comments[14].comment_replied, comments[14].post_commented) == (None, 5)
    likes = loglines.typed_rows(c, "likes").collect()
    assert [(r.user_id, r.comment_id, r.line_no) for r in likes] == [(9, 11, 1)]
    friends = loglines.typed_rows(c, "friendships").collect()
    assert [(r.user_id_1, r.user_id_2, r.ts) for r in friends] == [(9, 7, dt.datetime(2024, 1, 1, 14, 30))]


def test_rejected_lines_and_report(spark):
    c = checked(spark)
    bad = {(r.path, r.line_no): r.reason for r in loglines.rejected_lines(c).collect()}
    assert set(bad) == {
        ("posts/posts3.dat", 3),
        ("posts/posts3.dat", 4),
        ("posts/posts3.dat", 5),
        ("comments/comments3.dat", 5),
        ("comments/comments3.dat", 6),
        ("likes/likes3.dat", 2),
        ("likes/likes3.dat", 3),
        ("friendships/friendships3.dat", 2),
    }
    report = {r.path: (r.kind, r.day, r.lines, r.loaded, r.rejected) for r in loglines.file_report(c).collect()}
    assert report["likes/likes3.dat"] == ("likes", 3, 3, 1, 2)
    assert report["posts/posts3.dat"] == ("posts", 3, 5, 2, 3)


def test_every_line_lands_once(spark, small):
    report = ingest.ingest_daily_logs(spark, small)
    totals = report.agg({"lines": "sum", "loaded": "sum", "rejected": "sum"}).first()
    assert totals["sum(loaded)"] + totals["sum(rejected)"] == totals["sum(lines)"]
    distinct = spark.read.parquet(f"{small}/log_lines.parquet").select("path", "line_no").distinct().count()
    assert totals["sum(lines)"] == distinct


def test_merge_twice_inserts_nothing(spark, tiny, scratch_dir):
    first = {r.kind: r for r in ingest.merge_logs_into_feed(spark, tiny, None).collect()}
    assert all(r.after == r.before + r.inserted for r in first.values())
    target = f"{scratch_dir}/feed"
    from feedrank.sources.feed import load_feed

    feed = load_feed(spark, tiny)
    for kind in ("posts", "comments", "likes", "friendships"):
        from feedrank.schemas import FEED_TABLES

        feed.table(kind).write.parquet(f"{target}/{FEED_TABLES[kind]}")
    once = {r.kind: r.inserted for r in ingest.merge_logs_into_feed(spark, tiny, target).collect()}
    twice = {r.kind: r.inserted for r in ingest.merge_logs_into_feed(spark, tiny, target).collect()}
    assert once == {k: r.inserted for k, r in first.items()}
    assert all(v == 0 for v in twice.values())


def test_daily_files_round_trip(spark, scratch_dir):
    import os

    from feedrank.sources import files

    # Lines made up for the test; one comment line is deliberately broken.
    layout = {
        "posts/posts1.dat": ["2024-01-01T08:00:00.120+0000|1|7||user 7"],
        "posts/posts2.dat": ["2024-01-02T08:00:00.000+0000|2|8|hello|user 8"],
        "comments/comments2.dat": [
            "2024-01-02T09:00:00.000+0000|11|8|first|user 8||1",
            "2024-01-02T10:00:00.008+0000|12|7|second|user 7|11|",
            "2024-01-02T10:00:00.008+0000|13|7|bad|user 7|11|\r",
        ],
        "likes/likes2.dat": ["2024-01-02T11:00:00.000+0000|9|11"],
        "friendships/friendships2.dat": ["2024-01-02T12:00:00.000+0000|9|7"],
    }
    for rel, lines in layout.items():
        path = os.path.join(scratch_dir, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as out:
            out.write("\n".join(lines) + "\n")
    loaded = files.read_log_files(spark, scratch_dir, on_error="drop")
    posts = sorted((r.post_id, r.post, r.day) for r in loaded.tables["posts"].collect())
    assert posts == [(1, "", 1), (2, "hello", 2)]
    comments = sorted((r.comment_id, r.comment_replied, r.post_commented) for r in loaded.tables["comments"].collect())
    assert comments == [(11, None, 1), (12, 11, None)]
    assert [r.reason for r in loaded.rejected.collect()] == ["bad_post_commented"]
    only_day_1 = files.read_days(spark, scratch_dir, "posts", 1, 1)
    assert [r.post_id for r in only_day_1.collect()] == [1]
    assert files.read_likes(spark, scratch_dir).count() == 1
    assert files.read_friendships(spark, scratch_dir).first().user_id_1 == 9
    try:
        files.read_log_files(spark, scratch_dir)
    except ValueError as err:
        assert "comments/comments2.dat" in str(err)
    else:
        raise AssertionError("a malformed line must fail the load by default")


def test_ids_that_end_in_a_carriage_return_are_rejected(spark):
    # Lines made up for the test.
    stamp = "2025-04-02T00:00:00.000+0000"
    lines = [
        ("likes/likes61.dat", 1, f"{stamp}|9|11\r"),
        ("friendships/friendships61.dat", 1, f"{stamp}|9|7\r"),
        ("comments/comments61.dat", 1, f"{stamp}|5|7|text|user|11|\r"),
        ("comments/comments61.dat", 2, f"{stamp}|6|7|text|user||1\r"),
        ("likes/likes61.dat", 2, f"{stamp}|9|11"),
    ]
    frame = spark.createDataFrame(lines, "path string, line_no long, line string")
    checked = loglines.parse_log_lines(frame)
    assert loglines.typed_rows(checked, "likes").count() == 1
    assert loglines.rejected_lines(checked).count() == 4


def test_quarantine_keeps_other_kinds_of_the_same_day(spark, scratch_dir):
    from feedrank.plans.ingest import write_typed_tables

    # Lines made up for the test; both are broken on purpose.
    for kind in ("likes", "friendships"):
        line = [(f"{kind}/{kind}61.dat", 1, "broken")]
        frame = spark.createDataFrame(line, "path string, line_no long, line string")
        write_typed_tables(loglines.parse_log_lines(frame), scratch_dir)
    kept = spark.read.parquet(f"{scratch_dir}/rejected_lines")
    assert {row.kind for row in kept.collect()} == {"likes", "friendships"}
