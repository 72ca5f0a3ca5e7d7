"""Plain-Python versions of the jobs, written as directly as the rules read.

They loop over days and follow chains one step at a time, so they are slow
but easy to check by eye; the tests compare the Spark jobs against them.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pandas as pd
import pyarrow.parquet as pq

UTC = dt.timezone.utc
DAY = dt.timedelta(days=1)


def load(folder: str, table: str) -> pd.DataFrame:
    return pq.read_table(f"{folder}/{table}.parquet").to_pandas()


def _key(v):
    """Sort key with NULL after every value."""
    missing = v is None or (isinstance(v, float) and v != v) or v is pd.NaT
    return (1, 0) if missing else (0, v)


def _val(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "item"):
        return v.item()
    return v


def records(df: pd.DataFrame) -> list[dict]:
    return [{k: _val(v) for k, v in row.items()} for row in df.to_dict("records")]


def earliest(rows: list[dict], key: str, order: list[str]) -> dict:
    best: dict = {}
    for r in rows:
        k = r[key]
        cand = tuple(_key(r[c]) for c in order)
        if k not in best or cand < best[k][0]:
            best[k] = (cand, r)
    return {k: v[1] for k, v in best.items()}


POST_ORDER = ["day", "ts", "user_id", "post", "user_name"]
COMMENT_ORDER = ["day", "ts", "user_id", "comment", "user_name", "comment_replied", "post_commented"]


def roots(posts: dict, comments: dict) -> dict:
    """comment_id -> (post_id or None, depth or None, status)."""
    out = {}
    for cid in comments:
        seen = set()
        cur = cid
        depth = 0
        res = None
        while True:
            if cur in seen:
                res = (None, None, "cycle")
                break
            seen.add(cur)
            row = comments.get(cur)
            if row is None:
                res = (None, None, "unknown_parent")
                break
            depth += 1
            if row["comment_replied"] is not None:
                cur = row["comment_replied"]
                continue
            if row["post_commented"] is not None:
                p = row["post_commented"]
                res = (p, depth, "rooted") if p in posts else (None, None, "unknown_parent")
                break
            res = (None, None, "no_parent")
            break
        out[cid] = res
    return out


def daily_run(folder: str, initial: int = 10):
    """Naive day loop. Returns (scores {(day, post): total}, lifetimes
    {post: (birth, expiry)}, counted {post: [(comment_id or None, birth)]})."""
    p_rows = records(load(folder, "feed_posts"))
    c_rows = records(load(folder, "feed_comments"))
    posts = earliest(p_rows, "post_id", POST_ORDER)
    comments = earliest(c_rows, "comment_id", COMMENT_ORDER)
    rts = roots(posts, comments)
    last_day = max([r["day"] for r in p_rows] + [r["day"] for r in c_rows])
    by_day_posts = defaultdict(list)
    for pid, r in posts.items():
        by_day_posts[r["day"]].append(pid)
    by_day_comments = defaultdict(list)
    for cid, r in comments.items():
        post, _, status = rts[cid]
        if status == "rooted":
            by_day_comments[r["day"]].append((cid, post))
    live: dict = {}
    dead: set = set()
    counted = defaultdict(list)
    scores = {}
    lifetimes = {}
    for t in range(1, last_day + 1):
        for pid in by_day_posts.get(t, []):
            live[pid] = [t]
            counted[pid].append((None, t))
            lifetimes[pid] = [t, None]
        for cid, pid in by_day_comments.get(t, []):
            if pid in live:
                live[pid].append(t)
                counted[pid].append((cid, t))
        for pid, births in live.items():
            scores[(t, pid)] = sum(initial - (t - b) for b in births)
        for pid in list(live):
            nxt = sum(initial - (t + 1 - b) for b in live[pid])
            if nxt <= 0:
                lifetimes[pid][1] = t + 1
                del live[pid]
                dead.add(pid)
    # Posts still live at the end: continue the decay without new items.
    for pid, births in live.items():
        t = last_day
        while True:
            t += 1
            if sum(initial - (t - b) for b in births) <= 0:
                lifetimes[pid][1] = t
                break
    return scores, {k: tuple(v) for k, v in lifetimes.items()}, counted, last_day


def top_k_daily(scores: dict, k: int) -> list[tuple]:
    per = defaultdict(list)
    for (t, pid), s in scores.items():
        per[t].append((-s, pid))
    out = []
    for t in sorted(per):
        for rank, (neg, pid) in enumerate(sorted(per[t])[:k], start=1):
            out.append((t, rank, pid, -neg))
    return out


def components(nodes: set, pairs: set) -> dict:
    """node -> smallest node of its component, by breadth-first search."""
    adj = defaultdict(set)
    for a, b in pairs:
        adj[a].add(b)
        adj[b].add(a)
    label = {}
    for n in sorted(nodes):
        if n in label:
            continue
        stack = [n]
        label[n] = n
        while stack:
            x = stack.pop()
            for y in adj[x]:
                if y in nodes and y not in label:
                    label[y] = n
                    stack.append(y)
    return label


def daily_ranges(folder: str) -> dict:
    """(day, comment_id) -> range, by the daily rules."""
    c_rows = records(load(folder, "feed_comments"))
    l_rows = records(load(folder, "comment_likes"))
    f_rows = records(load(folder, "friend_links"))
    first = {}
    for r in c_rows:
        first[r["comment_id"]] = min(first.get(r["comment_id"], 10**9), r["day"])
    likers = defaultdict(set)
    for r in l_rows:
        if first.get(r["comment_id"]) == r["day"]:
            likers[(r["day"], r["comment_id"])].add(r["user_id"])
    edge_day = {}
    for r in f_rows:
        a, b = r["user_id_1"], r["user_id_2"]
        if a == b:
            continue
        key = (min(a, b), max(a, b))
        edge_day[key] = min(edge_day.get(key, 10**9), r["day"])
    out = {}
    for cid, d in first.items():
        users = likers.get((d, cid), set())
        pairs = {p for p, fd in edge_day.items() if fd <= d and p[0] in users and p[1] in users}
        lab = components(users, pairs)
        sizes = defaultdict(int)
        for v in lab.values():
            sizes[v] += 1
        out[(d, cid)] = max(sizes.values()) if sizes else 0
    return out


EVENT_POST_ORDER = ["ts", "day", "user_id", "post", "user_name"]
EVENT_COMMENT_ORDER = ["ts", "day", "user_id", "comment", "user_name", "comment_replied", "post_commented"]


def event_threads(folder: str):
    """post_id -> (post ts, expiry, [item ts, ...]) by the event rules."""
    posts = earliest(records(load(folder, "feed_posts")), "post_id", EVENT_POST_ORDER)
    comments = earliest(records(load(folder, "feed_comments")), "comment_id", EVENT_COMMENT_ORDER)
    rts = roots(posts, comments)
    items = defaultdict(list)
    for pid, r in posts.items():
        items[pid].append(r["ts"])
    for cid, r in comments.items():
        post, _, status = rts[cid]
        if status == "rooted" and r["ts"] >= posts[post]["ts"]:
            items[post].append(r["ts"])
    out = {}
    for pid, tss in items.items():
        tss = sorted(tss)
        exp = None
        for i, t in enumerate(tss):
            if i + 1 == len(tss) or tss[i + 1] - t >= 10 * DAY:
                exp = t + 10 * DAY
                break
        out[pid] = (posts[pid]["ts"], exp, [t for t in tss if t < exp])
    return out


def event_score(ts, at):
    return max(0, 10 - int((at - ts) // DAY))


def event_top(threads: dict, at, k: int = 3):
    live = []
    for pid, (born, exp, tss) in threads.items():
        if born <= at < exp:
            s = sum(event_score(t, at) for t in tss if t <= at)
            if s > 0:
                live.append((-s, pid))
    return [(rank, pid, -neg) for rank, (neg, pid) in enumerate(sorted(live)[:k], start=1)]


def window_ranges(folder: str, at, window: dt.timedelta) -> dict:
    """comment_id -> (likers, range) for the comments in the window at ``at``."""
    c_rows = records(load(folder, "feed_comments"))
    l_rows = records(load(folder, "comment_likes"))
    f_rows = records(load(folder, "friend_links"))
    first = {}
    for r in c_rows:
        cid = r["comment_id"]
        first[cid] = min(first[cid], r["ts"]) if cid in first else r["ts"]
    cands = {c for c, t in first.items() if at - window <= t <= at}
    likers = defaultdict(set)
    for r in l_rows:
        if r["comment_id"] in cands and r["ts"] <= at:
            likers[r["comment_id"]].add(r["user_id"])
    pairs = set()
    for r in f_rows:
        a, b = r["user_id_1"], r["user_id_2"]
        if a != b and r["ts"] <= at:
            pairs.add((min(a, b), max(a, b)))
    out = {}
    for c in cands:
        users = likers.get(c, set())
        sub = {p for p in pairs if p[0] in users and p[1] in users}
        sizes = defaultdict(int)
        for v in components(users, sub).values():
            sizes[v] += 1
        out[c] = (len(users), max(sizes.values()) if sizes else 0)
    return out


def change_feed(threads: dict, k: int = 3):
    """(instant, ids, scores) whenever the event-time top-k changes."""
    instants = set()
    for born, exp, tss in threads.values():
        for t in tss:
            for n in range(0, 11):
                instants.add(t + n * DAY)
    out = []
    prev = None
    for at in sorted(instants):
        top = event_top(threads, at, k)
        state = ([p for _, p, _ in top], [s for _, _, s in top])
        if prev is None and not state[0]:
            continue
        if state != prev:
            out.append((at, state[0], state[1]))
            prev = state
    return out


def known_by(folder: str, table: str, day: int) -> list[dict]:
    return [r for r in records(load(folder, table)) if r["day"] <= day]


def event_threads_from(p_rows: list[dict], c_rows: list[dict]):
    posts = earliest(p_rows, "post_id", EVENT_POST_ORDER)
    comments = earliest(c_rows, "comment_id", EVENT_COMMENT_ORDER)
    rts = roots(posts, comments)
    items = defaultdict(list)
    for pid, r in posts.items():
        items[pid].append(r["ts"])
    for cid, r in comments.items():
        post, _, status = rts[cid]
        if status == "rooted" and r["ts"] >= posts[post]["ts"]:
            items[post].append(r["ts"])
    out = {}
    for pid, tss in items.items():
        tss = sorted(tss)
        for i, t in enumerate(tss):
            if i + 1 == len(tss) or tss[i + 1] - t >= 10 * DAY:
                exp = t + 10 * DAY
                break
        out[pid] = (posts[pid]["ts"], exp, [t for t in tss if t < exp])
    return out


def stream_event_posts(folder: str, last: int, k: int = 3):
    """Top-k at each close over rows known by then, with retired posts."""
    p_all = records(load(folder, "feed_posts"))
    c_all = records(load(folder, "feed_comments"))
    retired: set = set()
    out = []
    origin = dt.datetime(2025, 2, 1, tzinfo=UTC)
    for t in range(1, last + 1):
        at = origin + t * DAY
        th = event_threads_from([r for r in p_all if r["day"] <= t], [r for r in c_all if r["day"] <= t])
        live = []
        for pid, (born, exp, tss) in th.items():
            if born > at or pid in retired:
                continue
            if at >= exp:
                retired.add(pid)
                continue
            s = sum(event_score(x, at) for x in tss if x <= at)
            if s > 0:
                live.append((-s, pid))
        out += [(t, rank, pid, -neg) for rank, (neg, pid) in enumerate(sorted(live)[:k], start=1)]
    return out
