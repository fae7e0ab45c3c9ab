"""People who liked this movie also liked: movies ranked by how much their fans overlap.

A user is a fan of every movie that one of their ratings likes. Pairing all
movies of a user with each other is cheap for a user who likes a few, and
gives far too many rows for one who likes everything. So only users with up to
``most_likes`` movies are paired by a join. For busier users the movies are
dealt into parts, and a task counts for two parts how many busy fans each two
movies share. It adds the pairs from the join and returns the closest movies
only, so no table ever holds the pairs of busy users.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtables.plans.ratings import DECODED_RATINGS_SQL, accepted
from streamtables.sources.tables import read_table
from streamtables.streaming.replay import materialize

LIKED = 4.0


def fans(lines: DataFrame, liked: float = LIKED) -> DataFrame:
    """Each user once with each movie that they rated ``liked`` or better at least once."""
    return accepted(lines).where(F.col("rating") >= liked).select("userId", "movieId").distinct()


def _first(df: DataFrame, keys: list[str], order: list, count: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", place).where(F.col("rank") <= count)


def _shared(likes: DataFrame) -> DataFrame:
    """How many users each movie shares with each other one."""
    others = likes.select("userId", F.col("movieId").alias("similarId"))
    pairs = (likes.join(others, "userId").where("movieId < similarId")
             .groupBy("movieId", "similarId").agg(F.count(F.lit(1)).alias("common")))
    return pairs.unionByName(pairs.select(F.col("similarId").alias("movieId"), F.col("movieId").alias("similarId"), "common"))


def _closest(top: int, cells: int = 1 << 17) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each movie of one part, those of another part that can be among its ``top`` closest.

    Takes the movies and busy fans of both parts and the fans shared otherwise.
    Works on some movies at a time, so that about ``cells`` counts are held.
    """
    def side(lists: pa.Table, which: int) -> tuple[np.ndarray, ...]:
        own = lists.filter(pc.equal(lists["side"], which))
        flat = lambda rows, name: np.asarray(pc.list_flatten(rows[name]))
        named, likes = own.filter(pc.is_null(own["userId"])), own.filter(pc.is_valid(own["userId"]))
        movies, fans = flat(named, "movies"), flat(named, "fans")
        order = np.argsort(movies)
        users = np.repeat(np.asarray(likes["userId"]), np.asarray(pc.list_value_length(likes["movies"])))
        return movies[order], fans[order], users, np.searchsorted(movies[order], flat(likes, "movies"))

    def run(lists: pa.Table, pairs: pa.Table) -> pa.Table:
        movies, fans, users, liked = side(lists, 0)
        others, other_fans, other_users, other_liked = side(lists, 1)
        order = np.argsort(other_users, kind="stable")
        other_users, other_liked = other_users[order], other_liked[order]
        order = np.argsort(liked, kind="stable")
        users, liked = users[order], liked[order]
        # Each like leads to the run of movies that the same user likes in the other part.
        starts = np.searchsorted(other_users, users)
        lengths = np.searchsorted(other_users, users, side="right") - starts
        ends = np.append(0, np.cumsum(lengths))
        at = np.searchsorted(movies, np.asarray(pairs["movieId"]))
        order = np.argsort(at, kind="stable")
        at, known = at[order], np.asarray(pairs["common"])[order]
        to = np.searchsorted(others, np.asarray(pairs["similarId"]))[order]
        width, found = len(others), [(movies[:0], others[:0], known[:0], known[:0].astype(float))]
        step = max(1, cells // max(1, width))
        for first in range(0, len(movies) if width else 0, step):
            some = slice(first, min(first + step, len(movies)))
            common = np.zeros((some.stop - first) * width, np.int64)
            i, last = np.searchsorted(liked, [first, some.stop])
            while i < last:
                j = min(last, max(i + 1, int(np.searchsorted(ends, ends[i] + cells))))
                runs = np.repeat(starts[i:j] - (ends[i:j] - ends[i]), lengths[i:j]) + np.arange(ends[j] - ends[i])
                common += np.bincount(np.repeat((liked[i:j] - first) * width, lengths[i:j]) + other_liked[runs], minlength=len(common))
                i = j
            i, j = np.searchsorted(at, [first, some.stop])
            common[(at[i:j] - first) * width + to[i:j]] += known[i:j]
            common = common.reshape(-1, width)
            common[movies[some, None] == others] = 0
            overlap = common / (fans[some, None] + other_fans - common)
            least = np.partition(overlap, -top, axis=1)[:, -top] if width > top else np.zeros(len(overlap))
            x, y = np.nonzero((overlap >= least[:, None]) & (common > 0))
            # Of equally close movies those with the smallest ids count, and they come first.
            equal = np.cumsum(overlap[x, y] == least[x])
            before = np.append(0, equal)[np.searchsorted(x, x)]
            keep = (overlap[x, y] > least[x]) | (equal - before <= top)
            x, y = x[keep], y[keep]
            found.append((movies[x + first], others[y], common[x, y], overlap[x, y]))
        return pa.table(dict(zip(("movieId", "similarId", "common_fans", "overlap"), map(np.concatenate, zip(*found)))))
    return run


def most_similar(likes: DataFrame, top: int = 10, most_likes: int = 200, part_movies: int = 8192) -> DataFrame:
    """The ``top`` movies whose fans overlap most with each movie's fans.

    ``likes`` holds each pair of ``userId`` and ``movieId`` once. Overlap is the
    number of common fans divided by that of all fans of either movie; equal
    overlaps go by movie id. ``most_likes`` and ``part_movies``, the movies in
    a part, change the work, never the result.
    """
    counts = likes.groupBy("userId").agg((F.count(F.lit(1)) > most_likes).alias("busy"))
    likes = materialize(likes.join(counts, "userId"))
    movies = materialize(likes.groupBy("movieId").agg(F.count(F.lit(1)).alias("fans")))
    parts = max(1, -(-movies.count() // part_movies))
    part = lambda movie: F.pmod(F.xxhash64(movie), F.lit(parts)).cast("int")

    # Each part's movies with their fans, and what each busy user likes of it.
    named = movies.groupBy(part("movieId").alias("part")).agg(F.collect_list(F.struct("movieId", "fans")).alias("m"))
    named = named.select("part", F.lit(None).cast("int").alias("userId"), F.col("m.movieId").alias("movies"), F.col("m.fans").alias("fans"))
    busy = likes.where("busy").groupBy(part("movieId").alias("part"), "userId").agg(F.collect_list("movieId").alias("movies"))
    lists = materialize(named.unionByName(busy.withColumn("fans", F.lit(None).cast("array<long>"))))
    every = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    both = (lists.select(F.col("part").alias("at"), every.alias("to"), F.lit(0).alias("side"), "userId", "movies", "fans")
            .unionByName(lists.select(every.alias("at"), F.col("part").alias("to"), F.lit(1).alias("side"), "userId", "movies", "fans")))
    direct = _shared(likes.where("not busy").select("userId", "movieId"))
    direct = direct.select(part("movieId").alias("at"), part("similarId").alias("to"), "*")
    close = both.groupBy("at", "to").cogroup(direct.groupBy("at", "to")).applyInArrow(
        _closest(top), "movieId int, similarId int, common_fans long, overlap double")
    return (_first(close, ["movieId"], [F.desc("overlap"), F.col("similarId")], top)
            .select("movieId", "rank", "similarId", "common_fans", "overlap"))


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each movie, the ten others whose fans overlap most with its own."""
    return most_similar(fans(read_table(spark, data_dir, "rating_lines")))


# Reference SQL (DuckDB) over a view named rating_lines.
SIMILAR_MOVIES_SQL = f"""
WITH likes AS (SELECT DISTINCT userId, movieId FROM ({DECODED_RATINGS_SQL}) WHERE reason IS NULL AND rating >= {LIKED}),
sizes AS (SELECT movieId, count(*) AS fans FROM likes GROUP BY movieId),
pairs AS (SELECT a.movieId, b.movieId AS similarId, count(*) AS common_fans
          FROM likes a JOIN likes b ON a.userId = b.userId AND a.movieId <> b.movieId GROUP BY ALL),
scored AS (SELECT p.*, common_fans / (m.fans + s.fans - common_fans) AS overlap
           FROM pairs p JOIN sizes m ON m.movieId = p.movieId JOIN sizes s ON s.movieId = p.similarId),
ranked AS (SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY overlap DESC, similarId) AS rank FROM scored)
SELECT movieId, rank, similarId, common_fans, overlap FROM ranked WHERE rank <= 10
"""
