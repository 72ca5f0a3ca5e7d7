"""Influence of users compared with a direct solution of its equations."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from feedrank.plans import influence

ACTS_SQL = """
WITH c AS (
    SELECT DISTINCT ON (comment_id) comment_id, user_id, comment_replied, post_commented
    FROM '{0}/feed_comments.parquet'
    ORDER BY comment_id, day, ts, user_id, comment NULLS LAST, user_name NULLS LAST,
             comment_replied NULLS LAST, post_commented NULLS LAST
), p AS (
    SELECT DISTINCT ON (post_id) post_id, user_id FROM '{0}/feed_posts.parquet' ORDER BY post_id, day, ts, user_id
)
SELECT l.user_id, c.user_id FROM (SELECT DISTINCT user_id, comment_id FROM '{0}/comment_likes.parquet') l
JOIN c USING (comment_id)
UNION ALL SELECT a.user_id, c.user_id FROM c a JOIN c ON c.comment_id = a.comment_replied
UNION ALL SELECT a.user_id, p.user_id FROM c a JOIN p ON p.post_id = a.post_commented WHERE a.comment_replied IS NULL
"""
USERS_SQL = """
SELECT user_id FROM '{0}/feed_posts.parquet' UNION SELECT user_id FROM '{0}/feed_comments.parquet'
UNION SELECT user_id FROM '{0}/comment_likes.parquet'
"""


def solved(users: list[int], acts: list[tuple[int, int]]) -> dict[int, float]:
    place = {user: i for i, user in enumerate(users)}
    weights = np.zeros((len(users), len(users)))
    for src, dst in acts:
        if src != dst:
            weights[place[dst], place[src]] += 1
    given = weights.sum(axis=0)
    dealt = np.where(given > 0, weights / np.maximum(given, 1), 1 / len(users))
    right = np.full(len(users), 0.15 / len(users))
    return dict(zip(users, np.linalg.solve(np.eye(len(users)) - 0.85 * dealt, right)))


def test_influence_solves_its_equations(spark, odd):
    users = [u for (u,) in duckdb.sql(USERS_SQL.format(odd)).fetchall()]
    expected = solved(users, duckdb.sql(ACTS_SQL.format(odd)).fetchall())
    got = {r.user_id: r.influence for r in influence.user_influence(spark, odd).collect()}
    assert got.keys() == expected.keys()
    assert max(abs(got[u] / expected[u] - 1) for u in got) < 1e-3
    assert sum(got.values()) == pytest.approx(1)


def test_influence_of_few_users(spark):
    users = spark.createDataFrame([(u,) for u in (1, 2, 3, 4)], "user_id long")
    # A closed circle of two, one user who attends to them and one who attends to nobody.
    acts = [(1, 2), (2, 1), (3, 1), (3, 1), (3, 2)]
    links = spark.createDataFrame([(1, 2, 1), (2, 1, 1), (3, 1, 2), (3, 2, 1)], "src long, dst long, weight long")
    got = {r.user_id: r.influence for r in influence.link_influence(users, links).collect()}
    assert got == pytest.approx(solved([1, 2, 3, 4], acts), rel=1e-3)
    assert influence.link_influence(users.limit(0), links.limit(0)).isEmpty()
