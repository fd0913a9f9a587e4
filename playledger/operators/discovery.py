"""Discovery jobs: albums and artists a listener has not heard yet.

They are built from the listening data itself and compare no pairs of
listeners or artists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.text import casefold
from playledger.operators.reports import top_genres
from playledger.operators.topk import top_k


def favourite_artists(plays: DataFrame, per_listener: int) -> DataFrame:
    """Each listener's most played credited artist ids (ties by id)."""
    credits = plays.select(
        "listener_id", "played_at", F.explode(F.arrays_zip("artist_ids", "artist_names")).alias("a"),
    ).where(F.col("a.artist_ids").isNotNull())
    counts = credits.groupBy("listener_id", F.col("a.artist_ids").alias("artist_id")).agg(
        F.count(F.lit(1)).alias("artist_plays"),
        F.max_by("a.artist_names", "played_at").alias("artist_name"),
    )
    order = [F.col("artist_plays").desc(), F.col("artist_id").asc()]
    return top_k(counts, order, per_listener, ("listener_id",)).drop("rank")


def artist_albums(plays: DataFrame) -> DataFrame:
    """Albums heard with each credited artist, with how many listeners heard them."""
    credited = plays.where(F.col("album_id").isNotNull()).select(
        "listener_id", "album_id", "album_name", "album_release_date",
        F.explode(F.array_distinct("artist_ids")).alias("artist_id"),
    ).where(F.col("artist_id").isNotNull())
    return credited.groupBy("artist_id", "album_id").agg(
        F.max("album_name").alias("album_name"),
        F.max("album_release_date").alias("album_release_date"),
        F.count_distinct("listener_id").alias("album_listeners"),
    )


def albums_in_reach(favourites: DataFrame, albums: DataFrame, names: DataFrame, played: DataFrame, order: list[Column], k: int) -> DataFrame:
    """Per listener, the first albums of each favourite artist: ``k`` more than they may know of."""
    pair = ["listener_id", "artist_id"]
    of_name = albums.groupBy("artist_id", "_folded").agg(F.count(F.lit(1)).alias("albums"))
    known = names.join(of_name, ["artist_id", "_folded"]).select(*pair, "albums").unionByName(
        played.join(albums.select("album_id", "artist_id"), "album_id").select(*pair, F.lit(1).cast("long").alias("albums")))
    reach = favourites.select(*pair).join(known.groupBy(*pair).agg(F.sum("albums").alias("known")), pair, "left")
    places = reach.select(*pair, F.explode(F.sequence(F.lit(1), (F.coalesce("known", F.lit(0)) + k).cast("int"))).alias("place"))
    ranking = albums.select("artist_id", "album_id", F.row_number().over(Window.partitionBy("artist_id").orderBy(*order)).alias("place"))
    return places.join(ranking, ["artist_id", "place"]).select("listener_id", "album_id").distinct()


def album_recommendations(plays: DataFrame, favourites_per_listener: int = 5, k: int = 10) -> DataFrame:
    """Albums of each listener's favourite artists that the listener never played.

    A release counts as known when the listener played its album id or an
    album of the same artist with the same case-folded name (re-releases).
    Ranked by how many listeners played the album, then newest release, then
    album id.  ``plays`` is read several times and should be stored.

    An artist's albums are ranked once for everybody.  Who knows ``m`` of them
    finds ``k`` new ones among the first ``m + k``, so only these are looked at: the
    rows grow with what listeners have played, not with the catalogue.
    """
    favourites = favourite_artists(plays, favourites_per_listener)
    released = plays.groupBy("album_id").agg(F.max("album_release_date").alias("album_release_date"))
    albums = artist_albums(plays).drop("album_release_date").join(released, "album_id").withColumn("_folded", casefold(F.col("album_name")))
    heard = plays.where(F.col("album_id").isNotNull()).select(
        "listener_id", "album_id", casefold(F.col("album_name")).alias("_folded"),
        F.explode(F.array_distinct("artist_ids")).alias("artist_id"),
    )
    # Albums of plays that name no artist count as heard, too.
    played = plays.where(F.col("album_id").isNotNull()).select("listener_id", "album_id").distinct()
    names = heard.select("listener_id", "artist_id", "_folded").distinct()
    order = [F.col("album_listeners").desc(), F.col("album_release_date").desc_nulls_last(), F.col("album_id").asc()]
    near = albums_in_reach(favourites, albums, names, played, order, k).join(played, ["listener_id", "album_id"], "left_anti")

    # An album of several favourite artists counts for each of them.
    candidates = near.join(albums, "album_id").join(favourites, ["listener_id", "artist_id"])
    unheard = candidates.join(names, ["listener_id", "artist_id", "_folded"], "left_anti")
    best = unheard.groupBy("listener_id", "album_id").agg(
        F.max("album_listeners").alias("album_listeners"),
        F.max("album_name").alias("album_name"),
        F.max("album_release_date").alias("album_release_date"),
        F.min_by("artist_name", F.struct(F.col("artist_plays") * -1, F.col("artist_id"))).alias("because_of"),
    )
    return top_k(best, order, k, ("listener_id",)).select(
        "listener_id", "rank", "album_id", "album_name", "album_release_date", "because_of", "album_listeners",
    )


def artist_recommendations(plays: DataFrame, tags: DataFrame, names: DataFrame, favourites: int = 10, k: int = 10) -> DataFrame:
    """Artists a listener never played, from each of their favourite genres.

    ``plays`` is read several times and should be stored; ``names`` has
    (artist_id, artist_name).  Artists of a genre are ranked by plays once for
    everybody.  Who has played ``m`` artists of a genre finds ``k`` new ones among
    its first ``m + k``, so only that part of the ranking is looked at: the rows
    grow with what listeners have played, not with the catalogue.
    """
    heard = plays.select("listener_id", F.explode(F.array_distinct("artist_ids")).alias("artist_id")).where(F.col("artist_id").isNotNull())
    heard = heard.groupBy("listener_id", "artist_id").agg(F.count(F.lit(1)).alias("plays"))
    popular = heard.groupBy("artist_id").agg(F.sum("plays").alias("play_count"))
    known = heard.join(tags, "artist_id").groupBy("listener_id", "genre").agg(F.count(F.lit(1)).alias("known"))
    liked = top_genres(plays, tags, favourites, ("listener_id",)).select("listener_id", "genre").join(known, ["listener_id", "genre"])
    deepest = (liked.agg(F.max("known")).first()[0] or 0) + k
    order = [F.col("play_count").desc(), F.col("artist_id").asc()]
    ranking = top_k(popular.join(tags, "artist_id"), order, deepest, ("genre",)).withColumnRenamed("rank", "place")
    places = liked.select("listener_id", "genre", F.explode(F.sequence(F.lit(1), (F.col("known") + k).cast("int"))).alias("place"))
    fresh = places.join(ranking, ["genre", "place"]).join(heard.select("listener_id", "artist_id"), ["listener_id", "artist_id"], "left_anti")
    best = top_k(fresh, [F.col("place").asc()], k, ("listener_id", "genre"))
    return best.join(names, "artist_id", "left").select("listener_id", "genre", "rank", "artist_id", "artist_name", "play_count")


def _by_shared_tags(sets: DataFrame, artists: DataFrame) -> DataFrame:
    """Every artist that shares a tag with a set, by a join on single tags."""
    left = sets.select("tag_set", F.explode("tags").alias("tag"))
    right = artists.select("artist_id", F.col("tags").alias("other"), F.explode("tags").alias("tag"))
    return left.join(right, "tag").select("tag_set", "artist_id", "other").distinct()


def similar_artists(tagged: DataFrame, k: int = 10, most_tags: int = 8) -> DataFrame:
    """Per artist the ``k`` others with the most similar tag sets (Jaccard), exactly.

    ``tagged`` has one row per artist: artist_id and its distinct ``tags``.  Comparing all
    artists that share a popular tag would take the square of their number.  Instead,
    artists are listed under every combination of their tags, those with the fewest
    tags first and then by id.  Of the artists that hold a given combination, none
    listed earlier is less similar to a set that shares just this combination, so each
    list ends after ``k + 1`` artists, and a set looks at the lists of its own
    combinations.  Equal tag sets are looked up once.  The few artists with more than
    ``most_tags`` tags, for which there would be too many combinations, are compared
    with everybody who shares a tag.
    """
    artists = tagged.select("artist_id", F.array_sort("tags").alias("tags")).where(F.size("tags") > 0)
    artists = artists.withColumn("tag_set", F.array_join("tags", "\x1f"))
    sets = artists.select("tag_set", "tags").distinct()
    few = F.size("tags") <= most_tags
    empty = F.array(F.array().cast("array<string>"))
    combinations = F.aggregate("tags", empty, lambda made, tag: F.concat(made, F.transform(made, lambda some: F.array_append(some, tag))))
    held = F.explode(F.filter(combinations, lambda some: F.size(some) > 0)).alias("combination")
    listed = top_k(artists.where(few).select("artist_id", F.col("tags").alias("other"), held),
                   [F.size("other").asc(), F.col("artist_id").asc()], k + 1, ("combination",)).drop("rank")
    near = sets.where(few).select("tag_set", held).join(listed, "combination").select("tag_set", "artist_id", "other").distinct()
    met = near.unionByName(_by_shared_tags(sets.where(few), artists.where(~few))).unionByName(_by_shared_tags(sets.where(~few), artists))
    shared = F.size(F.array_intersect(F.split("tag_set", "\x1f"), "other"))
    scored = met.withColumn("shared_tags", shared).withColumn(
        "similarity", F.col("shared_tags") / (F.size(F.split("tag_set", "\x1f")) + F.size("other") - F.col("shared_tags")))
    order = [F.col("similarity").desc(), F.col("similar_artist_id").asc()]
    best = top_k(scored.withColumnRenamed("artist_id", "similar_artist_id"), order, k + 1, ("tag_set",))
    others = artists.select("artist_id", "tag_set").join(best.drop("rank"), "tag_set").where("artist_id != similar_artist_id")
    return top_k(others, order, k, ("artist_id",)).select("artist_id", "rank", "similar_artist_id", "similarity", "shared_tags")
