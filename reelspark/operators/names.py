"""Find stored names by misspelled ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelspark.functions.text import strip_space
from reelspark.session import checkpoint_root


def compared(name: str) -> Column:
    """A name without white space around it and in lower case."""
    return F.lower(strip_space(F.col(name)))


def shortened(name: str, characters: int) -> Column:
    """All texts that remain of a name when up to ``characters`` of its characters are left out."""
    found = F.array(F.col(name))
    for _ in range(characters):
        less = F.transform(found, lambda n: F.transform(F.sequence(F.lit(1), F.greatest(F.length(n), F.lit(1))),
                                                        lambda at: F.overlay(n, F.lit(""), at, F.lit(1))))
        found = F.array_distinct(F.concat(found, F.flatten(less)))
    return found


def names_within(typed: DataFrame, names: DataFrame, distance: int) -> DataFrame:
    """Pairs ``(typed_name, called)`` of two columns of different names that are at most ``distance`` apart.

    Both sides are shuffled: a name has far more remainders than its size in the
    stored table lets Spark expect, so they must not be broadcast.
    """
    asked, known = (side.select(name, F.explode(shortened(name, distance)).alias("rest")).select(name, F.xxhash64("rest").alias("rest"))
                    for side, name in ((typed, "typed_name"), (names, "called")))
    return (asked.join(known.hint("merge"), "rest").where(F.levenshtein("typed_name", "called", distance) >= 0)
            .select("typed_name", "called").distinct())


def nearest_names(typed: DataFrame, people: DataFrame, max_distance: int = 2) -> DataFrame:
    """The people whose names are nearest to each typed name: ``(typed_name, actor_id, name, distance)``.

    ``typed`` has a column ``typed_name``, ``people`` the columns ``id`` and ``name``.
    The distance is the number of characters to insert, delete or replace; names
    further away than ``max_distance`` don't count.  Ties give several rows, null and
    empty names none, and repeated rows change nothing.

    Two names at distance d become equal when up to d characters are left out of
    each, so they meet in a join on what remains, and no name is compared with all
    others.  The search begins with equal names and goes on only for typed names
    that have found nobody, which keeps the long lists of remainders to a few names.
    """
    checkpoint_root(typed.sparkSession)
    people = people.select(F.col("id").alias("actor_id"), "name", compared("name").alias("called")).where("called <> ''").distinct()
    names = people.select("called").distinct().checkpoint()
    still_open = typed.select(compared("typed_name").alias("typed_name")).where("typed_name <> ''").distinct().checkpoint()
    found = None
    for distance in range(max_distance + 1):
        if found is not None and still_open.isEmpty():
            break
        near = names_within(still_open, names, distance).withColumn("distance", F.lit(distance)).checkpoint()
        still_open = still_open.join(near, "typed_name", "left_anti").checkpoint()
        found = near if found is None else found.union(near)
    return found.join(people.hint("merge"), "called").select("typed_name", "actor_id", "name", "distance")
