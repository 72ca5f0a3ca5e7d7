"""Friends who discuss the top posts, compared with a plain walk over the tables."""

from __future__ import annotations

import collections

import brute

from feedrank.plans import posts_daily, topic_communities


def expected(folder: str, tops: list[tuple[int, int, int]]) -> set[tuple]:
    posts = brute.earliest(brute.records(brute.load(folder, "feed_posts")), "post_id", brute.POST_ORDER)
    comments = brute.earliest(brute.records(brute.load(folder, "feed_comments")), "comment_id", brute.COMMENT_ORDER)
    links = [(r["user_id_1"], r["user_id_2"], r["day"]) for r in brute.records(brute.load(folder, "friend_links"))]
    threads = collections.defaultdict(list)
    for comment, (post, _, _) in brute.roots(posts, comments).items():
        if post is not None and comments[comment]["day"] >= posts[post]["day"]:
            threads[post].append(comments[comment])
    found = set()
    for day, rank, post in tops:
        wrote = collections.Counter(r["user_id"] for r in [posts[post], *threads[post]] if r["day"] <= day)
        pairs = {(a, b) for a, b, since in links if a in wrote and b in wrote and a != b and since <= day}
        groups = collections.defaultdict(list)
        for user, label in brute.components(set(wrote), pairs).items():
            groups[label].append(user)
        _, label = min((-len(users), label) for label, users in groups.items())
        found |= {(day, rank, post, user, wrote[user]) for user in groups[label]}
    return found


def test_communities_of_top_posts(spark, odd):
    tops = [(r.day, r.rank, r.post_id) for r in posts_daily.top_posts_daily(spark, odd).collect()]
    got = [tuple(r) for r in topic_communities.hot_topic_communities(spark, odd).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(odd, tops)
    assert len(got) > len(tops)
