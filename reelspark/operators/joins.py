"""Joins across the link tables.

Films reach people through ``film_cast`` and genres through ``film_genre``,
both many-to-many.  Every helper here takes de-duplicated inputs (films and
people one row per id, links as distinct pairs) and uses inner equi-joins, so
links to a missing film, person or genre drop out.

Scale notes: the genre dictionary is tiny and fixed, so it is broadcast after a
size check.  People are joined on ``actor_id``, where a few people hold a large
share of all credits: listings deal the credits of such people over many join
keys, and the aggregating helpers below reduce credits per person *before*
joining people, so a hot person becomes one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.sources.catalog import bounded_broadcast

# The genre dictionary does not grow with the catalogue; this bound guards the
# broadcast in case a caller passes something much larger.
GENRE_BROADCAST_MAX_ROWS = 10_000


def genre_pairs(films: DataFrame, film_genre: DataFrame, genres: DataFrame,
                film_cols: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (movie_id, genre_id) pairs whose film and genre exist.

    Returns movie_id, genre_id, genre_name and the requested film columns.
    ``films`` must be one row per id.
    """
    pairs = film_genre.select("movie_id", "genre_id").distinct()
    names = bounded_broadcast(
        genres.select(F.col("id").alias("genre_id"), F.col("name").alias("genre_name")),
        GENRE_BROADCAST_MAX_ROWS)
    film_side = films.select(F.col("id").alias("movie_id"), *film_cols)
    return pairs.join(names, "genre_id").join(film_side, "movie_id")


def cast_links(films: DataFrame, film_cast: DataFrame, film_cols: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (movie_id, actor_id) pairs whose film exists, with film columns.

    People are not joined yet; callers aggregate first and then join people.
    """
    pairs = film_cast.select("movie_id", "actor_id").distinct()
    film_side = films.select(F.col("id").alias("movie_id"), *film_cols)
    return pairs.join(film_side, "movie_id")


def with_person(df: DataFrame, people: DataFrame, person_cols: tuple[str, ...] = (),
                on: str = "actor_id") -> DataFrame:
    """Inner-join people (one row per id) on ``on``; unknown people drop out."""
    side = people.select(F.col("id").alias(on), *person_cols)
    return df.join(side, on)


#: A key that holds more than this share of all rows is joined in parts.
FREQUENT_SHARE = 0.001
_PARTS = 64


def spread_join(df: DataFrame, side: DataFrame, on: str) -> DataFrame:
    """Inner-join ``side``, which has one row per ``on``, without gathering a frequent key's rows in one task.

    Keys above :data:`FREQUENT_SHARE` of all rows, at most a thousand, are broadcast.
    Their rows are dealt over parts, and ``side`` has their row once for each part.
    """
    keys = df.groupBy(on).agg(F.count(F.lit(1)).alias("_n"))
    least = FREQUENT_SHARE * (keys.agg(F.sum("_n")).first()[0] or 0)
    frequent = F.broadcast(keys.where(F.col("_n") > least).select(on, F.lit(_PARTS).alias("_parts")))
    own = F.pmod(F.xxhash64(*df.columns), F.col("_parts"))
    dealt = df.join(frequent, on, "left").withColumn("_part", F.coalesce(own, F.lit(0).cast("bigint"))).drop("_parts")
    copies = F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("_parts", F.lit(1)).cast("bigint") - 1))
    repeated = side.join(frequent, on, "left").withColumn("_part", copies).drop("_parts")
    return dealt.join(repeated, [on, "_part"]).drop("_part")


def film_cast_listing(films: DataFrame, film_cast: DataFrame, people: DataFrame) -> DataFrame:
    """One row per existing film-person pair with film and person details."""
    pairs = film_cast.select("movie_id", "actor_id").distinct()
    persons = people.select(F.col("id").alias("actor_id"), "name", F.col("popularity").alias("actor_popularity"))
    film_side = films.select(F.col("id").alias("movie_id"), "title", F.col("popularity").alias("movie_popularity"))
    listed = spread_join(pairs, persons, "actor_id").join(film_side, "movie_id")
    return listed.select("movie_id", "title", "actor_id", "name", "movie_popularity", "actor_popularity")


def film_genre_listing(films: DataFrame, film_genre: DataFrame, genres: DataFrame) -> DataFrame:
    """One row per existing film-genre pair with title, genre name, date and revenue."""
    return genre_pairs(films, film_genre, genres, ("title", "release_date", "revenue")).select(
        "movie_id", "title", "genre_id", "genre_name", "release_date", "revenue")


def existing_cast(film_cast: DataFrame, people: DataFrame) -> DataFrame:
    """Distinct cast pairs whose person exists (films not checked).

    The person ids without a people row are found first, from the distinct
    person ids of the links (a partial aggregate, so a person credited in a
    large share of all films is one row); the pairs are then anti-joined with
    that usually small set, which adaptive execution broadcasts once it has
    measured it, instead of shuffling every pair by person id.
    """
    pairs = film_cast.select("movie_id", "actor_id").distinct()
    unknown = (pairs.select("actor_id").distinct()
               .join(people.select(F.col("id").alias("actor_id")), "actor_id", "left_anti"))
    return pairs.join(unknown, "actor_id", "left_anti")
