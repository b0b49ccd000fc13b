"""How people are connected through shared films."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.session import checkpoint_root


def steps_from(pairs: DataFrame, start: int, not_through: tuple[int, ...] = ()) -> DataFrame:
    """Fewest shared-film steps from ``start`` to every person of the cast ``pairs`` (movie_id, actor_id).

    The search goes outwards step by step.  Each step joins the people reached last
    with their films and those films with their cast, and every person and every film
    is visited once, so all steps together read each pair a few times.  A path may end
    at the people in ``not_through`` but not lead through them, unless they are the start.
    Returns ``actor_id``, ``steps`` (null if there is no path) and ``via``: the lowest
    id that comes before the person on a shortest path.
    """
    checkpoint_root(pairs.sparkSession)
    pairs = pairs.select("movie_id", "actor_id").distinct().checkpoint()
    people = pairs.select("actor_id").distinct()
    reached = (people.where(F.col("actor_id") == start)
               .select("actor_id", F.lit(0).alias("steps"), F.lit(None).cast("bigint").alias("via")).checkpoint())
    frontier, films, steps = reached, pairs.select("movie_id").limit(0), 0
    while not frontier.isEmpty():
        steps += 1
        passing = frontier.select("actor_id") if steps == 1 else frontier.select("actor_id").where(~F.col("actor_id").isin(*not_through))
        opened = (pairs.join(passing, "actor_id").groupBy("movie_id").agg(F.min("actor_id").alias("via"))
                  .join(films, "movie_id", "left_anti").checkpoint())
        frontier = (pairs.join(opened, "movie_id").groupBy("actor_id").agg(F.min("via").alias("via"))
                    .join(reached, "actor_id", "left_anti").select("actor_id", F.lit(steps).alias("steps"), "via").checkpoint())
        films = films.union(opened.select("movie_id"))
        reached = reached.union(frontier)
    return people.join(reached, "actor_id", "left")
