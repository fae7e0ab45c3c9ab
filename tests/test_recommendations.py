"""Movies liked by the same people, against reference SQL and a brute-force version."""

import random

import pytest

from streamtables.plans import recommendations
from tests.conftest import assert_same_rows, rows_of


def brute_force(likes, top):
    fans = {}
    for user, movie in likes:
        fans.setdefault(movie, set()).add(user)
    out = []
    for movie, own in fans.items():
        near = [(-len(own & theirs) / len(own | theirs), other, len(own & theirs))
                for other, theirs in fans.items() if other != movie and own & theirs]
        out += [(movie, rank, other, common, float(f"{-share:.9g}"))
                for rank, (share, other, common) in enumerate(sorted(near)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("most_likes", [0, 4, 12, 1000])
def test_busy_users_change_nothing(spark, most_likes):
    pick = random.Random(11)
    likes = {(0, m) for m in range(90)} | {(1, m) for m in range(0, 120, 2)} | {(2, m) for m in range(40, 70)}
    likes |= {(pick.randrange(3, 60), int(120 * pick.random() ** 2)) for _ in range(260)}
    df = spark.createDataFrame(sorted(likes), "userId int, movieId int")
    got = rows_of(recommendations.most_similar(df, top=4, most_likes=most_likes))
    assert sorted(got.elements()) == brute_force(likes, 4)


@pytest.mark.parametrize("part_movies", [20, 8192])
def test_busy_users_are_never_joined_with_themselves(spark, monkeypatch, part_movies):
    """Users who like many movies would give a row for each two of them."""
    joined, share = [], recommendations._shared

    def noted(likes, *args):
        joined.append(likes.groupBy("userId").count().selectExpr("coalesce(max(count), 0)").first()[0])
        return share(likes, *args)

    monkeypatch.setattr(recommendations, "_shared", noted)
    likes = {(u, m) for u in range(7) for m in range(70) if m >> u & 1} | {(u, u + m) for u in range(10, 40) for m in range(3)}
    df = spark.createDataFrame(sorted(likes), "userId int, movieId int")
    got = rows_of(recommendations.most_similar(df, top=4, most_likes=5, part_movies=part_movies))
    assert sorted(got.elements()) == brute_force(likes, 4)
    assert max(joined) <= 5


@pytest.mark.parametrize("which", ["small_dir", "mid_dir", "odd_dir"])
def test_similar_movies(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(recommendations.similar_movies(spark, data_dir), data_dir, recommendations.SIMILAR_MOVIES_SQL)


def test_without_ratings(spark):
    assert recommendations.most_similar(spark.createDataFrame([], "userId int, movieId int")).count() == 0
