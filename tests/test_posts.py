"""Daily and event-time post rankings against plain-Python day loops."""

from __future__ import annotations

import datetime as dt

import brute

from feedrank.operators import lifetimes
from feedrank.plans import posts_daily

UTC = dt.timezone.utc


def naive(ts):
    return ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts


def test_daily_ranking_matches_day_loop(spark, tiny, odd):
    for folder in (tiny, odd):
        scores, life, _, _ = brute.daily_run(folder)
        got = [tuple(r) for r in posts_daily.top_posts_daily(spark, folder).orderBy("day", "rank").collect()]
        assert got == brute.top_k_daily(scores, 3)
        all_scores = {(r.day, r.post_id): r.score for r in posts_daily.post_scores_daily(spark, folder).collect()}
        assert all_scores == scores
        got_life = {r.post_id: (r.birth_day, r.expiry_day) for r in posts_daily.post_lifetimes_daily(spark, folder).collect()}
        assert got_life == life


def test_live_counts_and_item_scores(spark, tiny):
    scores, life, counted, last = brute.daily_run(tiny)
    counts = {r.day: (r.live_posts, r.with_negative_item) for r in posts_daily.live_post_counts_daily(spark, tiny).collect()}
    for t in range(1, last + 1):
        live = [p for (d, p) in scores if d == t]
        neg = [p for p in live if any(b < t - 10 for _, b in counted[p] if b <= t)]
        assert counts[t] == (len(live), len(neg))
    day = 30
    items = {(r.post_id, r.comment_id): r.score for r in posts_daily.item_scores_daily(spark, tiny, day).collect()}
    expected = {}
    for pid, (birth, expiry) in life.items():
        if birth <= day < expiry:
            for cid, b in counted[pid]:
                if b <= day:
                    expected[(pid, cid)] = 10 - (day - b)
    assert items == expected


def test_ranking_changes_follow_lists(spark, tiny):
    scores, _, _, last = brute.daily_run(tiny)
    top = brute.top_k_daily(scores, 3)
    lists = {t: [p for (d, _, p, _) in top if d == t] for t in range(1, last + 1)}
    expected = []
    prev: list = []
    for t in range(1, last + 1):
        if lists[t] != prev:
            expected.append((t, lists[t]))
        prev = lists[t]
    got = [(r.day, r.post_ids) for r in posts_daily.post_ranking_changes(spark, tiny).orderBy("day").collect()]
    assert got == expected


ITEMS_SCHEMA = "post_id long, comment_id long, ts timestamp, day long"


def lifetime_of(spark, birth_days):
    rows = [(1, None if i == 0 else 100 + i, dt.datetime(2024, 1, d, 12), d) for i, d in enumerate(birth_days)]
    segs = lifetimes.daily_segments(spark.createDataFrame(rows, ITEMS_SCHEMA))
    return segs.select("expiry_day").first()[0]


def test_daily_expiry_cases(spark):
    # One post on day 1, comments on the listed days.
    assert lifetime_of(spark, [1]) == 11
    assert lifetime_of(spark, [1, 10]) == 16
    assert lifetime_of(spark, [1, 11]) == 11
    assert lifetime_of(spark, [1, 12, 12, 12, 12, 12]) == 11


def event_expiry_of(spark, stamps):
    rows = [(1, None if i == 0 else 100 + i, t, 1) for i, t in enumerate(stamps)]
    out = lifetimes.event_expiry(spark.createDataFrame(rows, ITEMS_SCHEMA)).first()["expires"]
    return out


def test_event_expiry_cases(spark):
    noon = dt.datetime(2024, 1, 1, 12)
    day = dt.timedelta(days=1)
    assert event_expiry_of(spark, [noon]) == noon + 10 * day
    assert event_expiry_of(spark, [noon, noon + 9 * day]) == noon + 19 * day
    # A comment exactly at the expiry instant is too late.
    assert event_expiry_of(spark, [noon, noon + 10 * day]) == noon + 10 * day
    assert event_expiry_of(spark, [noon, noon + 10 * day - dt.timedelta(hours=1)]) == noon + 20 * day - dt.timedelta(hours=1)
