"""Catalog dimensions, release preference, canonical recordings and
metadata documents.

The catalog is a set of snapshot tables (artists, recordings, releases with
nested tracks, cover art and tags).  Everything here is a join or an
aggregation over them; nested documents are built last, per entity, and each
holds only that entity's own children.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.functions.ranking import group_row_number, top_k
from playtrail.functions.text import text_key
from playtrail.session import checkpoint_dir

VARIOUS_ARTISTS = "Various Artists"
# Placeholder artists that are not real performers.
PLACEHOLDER_ARTISTS = ["[unknown]", "[no artist]", "[anonymous]", "[traditional]", "Various Artists"]

# Preferred release group types: primaries in order, then secondaries in order.
PRIMARY_TYPE_ORDER = ["Album", "Single", "EP", "Other", "Broadcast", None]
SECONDARY_TYPE_ORDER = [
    None,
    "Soundtrack",
    "Mixtape/Street",
    "Remix",
    "Audiobook",
    "Audio drama",
    "Spokenword",
    "Interview",
    "Demo",
    "Live",
    "Field recording",
    "Compilation",
    "DJ-mix",
]
# Plain albums, singles and EPs come before any type with a secondary.
PREFERRED_TYPE_PAIRS = [("Album", None), ("Single", None), ("EP", None)]
# Preferred release formats: digital, then video, then analogue.
FORMAT_ORDER = ["Digital Media", "CD", "SACD", "DVD", '12" Vinyl', '7" Vinyl', "Cassette"]
# Rows whose artist, title and release names total this many characters are not matched.
MAX_NAME_CHARS = 500


def type_pair_order() -> list[tuple[str | None, str | None]]:
    pairs = list(PREFERRED_TYPE_PAIRS)
    for p in PRIMARY_TYPE_ORDER:
        for s in SECONDARY_TYPE_ORDER:
            if (p, s) not in pairs:
                pairs.append((p, s))
    return pairs


def _type_rank() -> Column:
    pairs = type_pair_order()
    mapping = F.create_map(
        *[x for i, (p, s) in enumerate(pairs) for x in (F.lit(f"{p or ''}|{s or ''}"), F.lit(i))]
    )
    key = F.concat(F.coalesce("primary_type", F.lit("")), F.lit("|"), F.coalesce("secondary_type", F.lit("")))
    return F.coalesce(F.element_at(mapping, key), F.lit(len(pairs)))


def _format_rank() -> Column:
    mapping = F.create_map(*[x for i, f in enumerate(FORMAT_ORDER) for x in (F.lit(f), F.lit(i))])
    return (
        F.when(F.col("format").isNull(), F.lit(len(FORMAT_ORDER) + 1))
        .otherwise(F.coalesce(F.element_at(mapping, F.col("format")), F.lit(len(FORMAT_ORDER))))
    )


def various_artist_releases(releases: DataFrame, artists: DataFrame) -> DataFrame:
    """Release ids whose credit names the artist called Various Artists."""
    va = artists.where(F.col("artist_name") == VARIOUS_ARTISTS).select("artist_mbid")
    credited = releases.select("release_mbid", F.explode("artists.artist_mbid").alias("artist_mbid"))
    return credited.join(va, "artist_mbid", "left_semi").select("release_mbid").distinct()


def rank_releases(releases: DataFrame, artists: DataFrame) -> DataFrame:
    """One global preference rank per release, 1 being the most preferred."""
    va = various_artist_releases(releases, artists).withColumn("is_va", F.lit(True))
    keyed = releases.join(va, "release_mbid", "left").select(
        "release_mbid",
        F.coalesce("is_va", F.lit(False)).alias("is_va"),
        _type_rank().alias("type_rank"),
        _format_rank().alias("format_rank"),
        "date_year",
        F.coalesce("date_month", F.lit(12)).alias("date_month"),
        F.coalesce("date_day", F.lit(28)).alias("date_day"),
        "country",
        "artist_credit_id",
        "release_group_name",
    )
    order = [
        F.col("is_va").asc(),
        F.col("type_rank").asc(),
        F.col("format_rank").asc(),
        F.col("date_year").asc_nulls_last(),
        F.col("date_month").asc(),
        F.col("date_day").asc(),
        F.col("country").asc_nulls_last(),
        F.col("artist_credit_id").asc_nulls_last(),
        F.col("release_group_name").asc_nulls_last(),
        F.col("release_mbid").asc(),
    ]
    # Chunks follow the leading sort keys, so each numbering window holds one
    # (credit kind, type, format, year) slice of the catalog.
    chunk = F.struct("is_va", "type_rank", "format_rank", F.col("date_year").isNull().alias("y0"), "date_year")
    return group_row_number(keyed, [], order, "rank", chunk).select(
        "release_mbid", F.col("rank").cast("bigint").alias("rank")
    )


def release_tracks(releases: DataFrame) -> DataFrame:
    """One row per (release, track)."""
    return releases.select("release_mbid", F.explode("tracks").alias("t")).select(
        "release_mbid", "t.medium", "t.position", "t.recording_mbid"
    )


def catalog_rows(recordings: DataFrame, releases: DataFrame) -> DataFrame:
    """Matchable (release, track) rows with the names a lookup key is built from."""
    tracks = release_tracks(releases).select("release_mbid", "recording_mbid").distinct()
    rec = recordings.select("recording_mbid", "artist_credit_id", "artist_credit_name", "recording_name")
    rel = releases.select("release_mbid", "release_name")
    rows = tracks.join(rec, "recording_mbid").join(rel, "release_mbid")
    total = F.length("artist_credit_name") + F.length("recording_name") + F.coalesce(F.length("release_name"), F.lit(0))
    return rows.where(total < MAX_NAME_CHARS)


def canonical_recordings(
    recordings: DataFrame, releases: DataFrame, ranks: DataFrame, with_release: bool = False
) -> DataFrame:
    """One catalog row per lookup key, from the most preferred release."""
    rows = catalog_rows(recordings, releases).join(ranks, "release_mbid")
    parts = ["artist_credit_name", "recording_name"] + (["release_name"] if with_release else [])
    keyed = rows.withColumn("combined_lookup", text_key(*parts))
    best = top_k(keyed, ["combined_lookup"], [F.col("rank").asc(), F.col("recording_mbid").asc()], 1, "pick")
    return best.select(
        "combined_lookup",
        "artist_credit_id",
        "artist_credit_name",
        "recording_mbid",
        "recording_name",
        "release_mbid",
        "release_name",
        F.col("rank").alias("score"),
    )


def recording_release_redirect(releases: DataFrame, ranks: DataFrame) -> DataFrame:
    """Each recording on some release: the most preferred release holding it."""
    tracks = release_tracks(releases).select("release_mbid", "recording_mbid").distinct().join(ranks, "release_mbid")
    best = tracks.groupBy("recording_mbid").agg(F.min(F.struct("rank", "release_mbid")).alias("b"))
    return best.select("recording_mbid", F.col("b.release_mbid").alias("release_mbid"))


def release_redirects(releases: DataFrame, ranks: DataFrame) -> DataFrame:
    """Every release to the most preferred one of its album: ``kind``, ``from_mbid``, ``to_mbid``."""
    ranked = releases.select("release_mbid", "release_group_mbid").join(ranks, "release_mbid")
    group_best = ranked.groupBy("release_group_mbid").agg(F.min(F.struct("rank", "release_mbid")).alias("b"))
    return ranked.join(group_best, "release_group_mbid").select(
        F.lit("release").alias("kind"), F.col("release_mbid").alias("from_mbid"), F.col("b.release_mbid").alias("to_mbid")
    )


def canonical_redirects(recordings: DataFrame, releases: DataFrame, ranks: DataFrame) -> DataFrame:
    """Redirect rows ``(kind, from_mbid, to_mbid)`` for recordings, recording
    releases and releases."""
    canon = canonical_recordings(recordings, releases, ranks).select(
        "combined_lookup", F.col("recording_mbid").alias("to_mbid")
    )
    keyed = catalog_rows(recordings, releases).select(
        F.col("recording_mbid").alias("from_mbid"),
        text_key("artist_credit_name", "recording_name").alias("combined_lookup"),
    )
    rec = (
        keyed.join(canon, "combined_lookup")
        .where(F.col("from_mbid") != F.col("to_mbid"))
        .groupBy("from_mbid")
        .agg(F.min("to_mbid").alias("to_mbid"))
        .select(F.lit("recording").alias("kind"), "from_mbid", "to_mbid")
    )
    rec_rel = recording_release_redirect(releases, ranks).select(
        F.lit("recording_release").alias("kind"),
        F.col("recording_mbid").alias("from_mbid"),
        F.col("release_mbid").alias("to_mbid"),
    )
    return rec.unionByName(rec_rel).unionByName(release_redirects(releases, ranks))


def match_exact(msid_texts: DataFrame, canonical: DataFrame) -> DataFrame:
    """Text ids whose artist-plus-title key equals a canonical lookup key."""
    keyed = msid_texts.select("recording_msid", text_key("artist_credit", "recording").alias("combined_lookup"))
    return keyed.join(canonical.select("combined_lookup", "recording_mbid", "release_mbid"), "combined_lookup").select(
        "recording_msid", "recording_mbid", "release_mbid"
    )


# ---------------------------------------------------------------------------
# Dimensions
# ---------------------------------------------------------------------------


def credit_dims(recordings: DataFrame, releases: DataFrame) -> DataFrame:
    """Credit members ``(artist_credit_id, position, artist_mbid, artist_credit_name, join_phrase)``."""
    from_rec = recordings.groupBy("artist_credit_id").agg(F.min_by("artists", "recording_mbid").alias("artists"))
    from_rel = (
        releases.groupBy("artist_credit_id")
        .agg(F.min_by("artists", "release_mbid").alias("artists"))
        .join(from_rec.select("artist_credit_id"), "artist_credit_id", "left_anti")
    )
    credits = from_rec.unionByName(from_rel)
    return credits.select("artist_credit_id", F.posexplode("artists").alias("position", "a")).select(
        "artist_credit_id",
        F.col("position").cast("int").alias("position"),
        "a.artist_mbid",
        "a.artist_credit_name",
        "a.join_phrase",
    )


def _first_usable_image() -> Column:
    usable = F.filter(
        "cover_art", lambda c: c["is_front"] & (F.coalesce(c["mime_type"], F.lit("")) != "application/pdf")
    )
    return F.array_min(
        F.transform(
            usable,
            lambda c: F.struct(
                F.coalesce(c["ordering"], F.lit(2**31 - 1)).alias("ordering"), c["caa_id"].alias("caa_id")
            ),
        )
    )["caa_id"]


def pick_cover_art(releases: DataFrame) -> DataFrame:
    """Each release's cover: its own first front image, else one from another edition."""
    own = releases.select(
        "release_mbid", "release_group_mbid", "date_year", "date_month", "date_day", _first_usable_image().alias("own")
    )
    with_image = own.where(F.col("own").isNotNull())
    group_best = with_image.groupBy("release_group_mbid").agg(
        F.min(
            F.struct(
                F.col("date_year").isNull().alias("y0"),
                "date_year",
                F.col("date_month").isNull().alias("m0"),
                "date_month",
                F.col("date_day").isNull().alias("d0"),
                "date_day",
                "release_mbid",
                "own",
            )
        ).alias("b")
    )
    joined = own.join(group_best, "release_group_mbid", "left")
    has_own = F.col("own").isNotNull()
    return joined.select(
        "release_mbid",
        F.when(has_own, F.col("own")).otherwise(F.col("b.own")).alias("caa_id"),
        F.when(has_own, F.col("release_mbid")).otherwise(F.col("b.release_mbid")).alias("caa_release_mbid"),
    )


def group_first_year(releases: DataFrame) -> DataFrame:
    return releases.groupBy("release_group_mbid").agg(F.min("date_year").alias("first_release_year"))


def release_dims(releases: DataFrame) -> DataFrame:
    covers = pick_cover_art(releases)
    return (
        releases.join(group_first_year(releases), "release_group_mbid")
        .join(covers, "release_mbid")
        .select(
            "release_mbid",
            "release_group_mbid",
            "release_name",
            F.col("artist_credit_name").alias("album_artist_name"),
            F.transform("artists", lambda a: a["artist_mbid"]).alias("artist_credit_mbids"),
            F.col("first_release_year").cast("int").alias("first_release_year"),
            "caa_id",
            "caa_release_mbid",
        )
    )


# ---------------------------------------------------------------------------
# Tags
# ---------------------------------------------------------------------------


def group_tags(releases: DataFrame) -> DataFrame:
    """Each release group's tag list, from its release with the least id."""
    return releases.groupBy("release_group_mbid").agg(F.min_by("group_tags", "release_mbid").alias("group_tags"))


def recording_groups(releases: DataFrame) -> DataFrame:
    """Distinct (recording, release group) pairs of the catalog."""
    return (
        releases.select("release_group_mbid", F.explode("tracks.recording_mbid").alias("recording_mbid"))
        .distinct()
    )


def tag_votes(recordings: DataFrame, artists: DataFrame, releases: DataFrame) -> DataFrame:
    """``(recording_mbid, source, tag, tag_count, genre)`` before summing, from
    the recording itself, its credited artists and its release groups."""
    own = recordings.select("recording_mbid", F.explode("tags").alias("t")).select(
        "recording_mbid", F.lit("recording").alias("source"), "t.tag", "t.tag_count", "t.genre"
    )
    artist_tags = artists.select("artist_mbid", F.explode("tags").alias("t")).select(
        "artist_mbid", "t.tag", "t.tag_count", "t.genre"
    )
    rec_artists = recordings.select("recording_mbid", F.explode(F.array_distinct("artist_mbids")).alias("artist_mbid"))
    by_artist = rec_artists.join(artist_tags, "artist_mbid").select(
        "recording_mbid", F.lit("artist").alias("source"), "tag", "tag_count", "genre"
    )
    gtags = group_tags(releases).select("release_group_mbid", F.explode("group_tags").alias("t")).select(
        "release_group_mbid", "t.tag", "t.tag_count", "t.genre"
    )
    by_group = recording_groups(releases).join(gtags, "release_group_mbid").select(
        "recording_mbid", F.lit("release_group").alias("source"), "tag", "tag_count", "genre"
    )
    return own.unionByName(by_artist).unionByName(by_group)


def recording_tags(recordings: DataFrame, artists: DataFrame, releases: DataFrame, genres_only: bool = False) -> DataFrame:
    summed = (
        tag_votes(recordings, artists, releases)
        .groupBy("recording_mbid", "source", "tag")
        .agg(F.sum("tag_count").alias("tag_count"), F.bool_or(F.coalesce("genre", F.lit(False))).alias("genre"))
        .where(F.col("tag_count") > 0)
    )
    if genres_only:
        summed = summed.where("genre")
    return summed


# ---------------------------------------------------------------------------
# Documents
# ---------------------------------------------------------------------------


def sorted_tags(col: str) -> Column:
    """A tag list as ``(tag, tag_count)`` by count descending, then tag; empty if none."""
    keyed = F.transform(
        F.coalesce(F.col(col), F.array()),
        lambda t: F.struct((-t["tag_count"]).alias("k"), t["tag"].alias("tag"), t["tag_count"].alias("tag_count")),
    )
    return F.transform(
        F.sort_array(keyed), lambda t: F.struct(t["tag"].alias("tag"), t["tag_count"].alias("tag_count"))
    )


def recording_documents(recordings: DataFrame, releases: DataFrame, ranks: DataFrame) -> DataFrame:
    redirect = recording_release_redirect(releases, ranks)
    covers = pick_cover_art(releases).select("release_mbid", "caa_id")
    names = releases.select("release_mbid", "release_name")
    rel = redirect.join(names, "release_mbid").join(covers, "release_mbid")
    return recordings.join(rel, "recording_mbid", "left").select(
        "recording_mbid",
        "recording_name",
        "artist_credit_name",
        "artists",
        "length",
        sorted_tags("tags").alias("tags"),
        "release_mbid",
        "release_name",
        "caa_id",
    )


def artist_documents(artists: DataFrame, releases: DataFrame) -> DataFrame:
    groups = releases.groupBy("release_group_mbid").agg(
        F.min_by("release_group_name", "release_mbid").alias("release_group_name"),
        F.min("date_year").alias("first_release_year"),
    )
    credited = (
        releases.select("release_group_mbid", F.explode("artists.artist_mbid").alias("artist_mbid"))
        .distinct()
        .join(groups, "release_group_mbid")
    )
    per_artist = credited.groupBy("artist_mbid").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("first_release_year").isNull().alias("y0"),
                    "first_release_year",
                    "release_group_mbid",
                    "release_group_name",
                )
            )
        ).alias("g")
    )
    docs = artists.join(per_artist, "artist_mbid", "left")
    return docs.select(
        "artist_mbid",
        "artist_name",
        "artist_type",
        "country_code",
        "begin_year",
        sorted_tags("tags").alias("tags"),
        F.transform(
            F.coalesce(F.col("g"), F.array()),
            lambda x: F.struct(
                x["release_group_mbid"].alias("release_group_mbid"),
                x["release_group_name"].alias("release_group_name"),
                x["first_release_year"].cast("int").alias("first_release_year"),
            ),
        ).alias("release_groups"),
    )


def release_group_documents(releases: DataFrame, recordings: DataFrame, ranks: DataFrame) -> DataFrame:
    ranked = releases.join(ranks, "release_mbid")
    canon = top_k(ranked, ["release_group_mbid"], [F.col("rank").asc()], 1, "pick")
    covers = pick_cover_art(releases).select("release_mbid", "caa_id")
    tracks = (
        canon.select("release_mbid", F.explode("tracks").alias("t"))
        .select("release_mbid", "t.medium", "t.position", "t.recording_mbid")
        .join(recordings.select("recording_mbid", "recording_name", "length"), "recording_mbid", "left")
        .groupBy("release_mbid")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("medium", "position", "recording_mbid", "recording_name", "length"))
            ).alias("tracks")
        )
    )
    return (
        canon.select("release_group_mbid", "release_mbid", "release_group_name", "artist_credit_name", "group_tags")
        .join(covers, "release_mbid", "left")
        .join(tracks, "release_mbid", "left")
        .select(
            "release_group_mbid",
            "release_mbid",
            "release_group_name",
            "artist_credit_name",
            sorted_tags("group_tags").alias("tags"),
            "caa_id",
            F.coalesce("tracks", F.array().cast("array<struct<medium:int,position:int,recording_mbid:string,recording_name:string,length:int>>")).alias("tracks"),
        )
    )


def resolve_ids(pairs: DataFrame, redirects: DataFrame, recordings: DataFrame, msid_texts: DataFrame) -> DataFrame:
    """Resolve ``(recording_msid, recording_mbid)`` pairs to canonical metadata.

    The catalog id follows its merge redirect if there is one, else stays if
    it is in the catalog; with a resolved id the names come from the catalog
    and the release from the recording's canonical release.  Otherwise the
    submitted text of the text id is used, with no release.  Unknown ids are
    kept as rows with nulls.
    """
    rec_redirect = redirects.where(F.col("kind") == "recording").select(
        F.col("from_mbid").alias("recording_mbid"), F.col("to_mbid").alias("redirected")
    )
    known = recordings.select(F.col("recording_mbid").alias("resolved_mbid"), "recording_name", "artist_credit_name")
    rel = redirects.where(F.col("kind") == "recording_release").select(
        F.col("from_mbid").alias("resolved_mbid"), F.col("to_mbid").alias("release_mbid")
    )
    step = pairs.join(rec_redirect, "recording_mbid", "left").join(
        recordings.select(F.col("recording_mbid").alias("in_catalog"), F.lit(True).alias("present")),
        F.col("recording_mbid") == F.col("in_catalog"),
        "left",
    )
    resolved = step.select(
        "recording_msid",
        "recording_mbid",
        F.coalesce(F.col("redirected"), F.when(F.col("present"), F.col("recording_mbid"))).alias("resolved_mbid"),
    )
    texts = msid_texts.select(
        "recording_msid", F.col("recording").alias("t_recording"), F.col("artist_credit").alias("t_artist")
    )
    out = resolved.join(known, "resolved_mbid", "left").join(rel, "resolved_mbid", "left").join(texts, "recording_msid", "left")
    has = F.col("resolved_mbid").isNotNull()
    return out.select(
        "recording_msid",
        "recording_mbid",
        "resolved_mbid",
        F.when(has, F.col("recording_name")).otherwise(F.col("t_recording")).alias("recording_name"),
        F.when(has, F.col("artist_credit_name")).otherwise(F.col("t_artist")).alias("artist_name"),
        F.when(has, F.col("release_mbid")).alias("release_mbid"),
    )


def area_countries(areas: DataFrame) -> DataFrame:
    """The country code of every area: its own, else its nearest ancestor's.

    ``areas`` holds ``(area_id, parent_id, country_code)`` with a code only on
    areas that are countries.  Each round of pointer jumping lets an area
    without a code look ``2**round`` parents further up, until none is left to
    look.  No chain is longer than the table, which bounds the rounds; cycles
    and missing parents leave the code null.  Every round joins the last one
    with itself, so it is checkpointed: else each round would double the work.
    """
    checkpoint_dir(areas.sparkSession)
    rounds = areas.count().bit_length()
    state = areas.select("area_id", F.col("parent_id").alias("ptr"), "country_code")
    for _ in range(rounds):
        up = state.select(
            F.col("area_id").alias("ptr"), F.col("ptr").alias("up_ptr"), F.col("country_code").alias("up_code")
        )
        state = state.join(up, "ptr", "left").select(
            "area_id",
            F.when(F.col("country_code").isNull(), F.col("up_ptr")).alias("ptr"),
            F.coalesce("country_code", "up_code").alias("country_code"),
        ).checkpoint()
        if state.where("country_code is null and ptr is not null").isEmpty():
            break
    return state.select("area_id", "country_code")


def artist_countries(artists: DataFrame, areas: DataFrame) -> DataFrame:
    """Each artist's country, resolved from its area directly or through any
    ancestor area; artists without an area, or whose chain reaches no
    country, keep a null code."""
    codes = area_countries(areas)
    return artists.join(codes, "area_id", "left").select("artist_mbid", "artist_name", "area_id", "country_code")


DOCUMENT_KINDS = ["recording", "artist", "release_group"]


def touched_documents(changes: DataFrame, since, recordings: DataFrame, releases: DataFrame) -> dict[str, DataFrame]:
    """Ids of the documents a set of catalog changes can alter.

    ``changes`` holds ``(entity, mbid, changed_at)`` with entity ``artist``,
    ``recording`` or ``release``; only changes after ``since`` count.  A
    changed artist touches its credited recordings and releases.  A touched
    release touches its whole album (covers and the canonical edition are
    chosen among editions), so every recording on the album, the album and
    every artist credited on it are rebuilt; a changed recording touches the
    albums it appears on.
    """
    from playtrail.functions.columns import ts_lit

    recent = changes.where(F.col("changed_at") > ts_lit(since))
    t_art = recent.where(F.col("entity") == "artist").select(F.col("mbid").alias("artist_mbid")).distinct()
    t_rec = recent.where(F.col("entity") == "recording").select(F.col("mbid").alias("recording_mbid")).distinct()
    credits = releases.select("release_mbid", "release_group_mbid", F.explode("artists.artist_mbid").alias("artist_mbid"))
    tracks = release_tracks(releases).select("release_mbid", "recording_mbid")
    group_of = releases.select("release_mbid", "release_group_mbid")
    t_rel = (
        recent.where(F.col("entity") == "release").select(F.col("mbid").alias("release_mbid"))
        .unionByName(credits.join(t_art, "artist_mbid", "left_semi").select("release_mbid"))
        .unionByName(tracks.join(t_rec, "recording_mbid", "left_semi").select("release_mbid"))
    )
    groups = group_of.join(t_rel, "release_mbid", "left_semi").select("release_group_mbid").distinct()
    in_groups = group_of.join(groups, "release_group_mbid", "left_semi").select("release_mbid")
    rec_ids = (
        t_rec.unionByName(
            recordings.select("recording_mbid", F.explode("artist_mbids").alias("artist_mbid"))
            .join(t_art, "artist_mbid", "left_semi")
            .select("recording_mbid")
        )
        .unionByName(tracks.join(in_groups, "release_mbid", "left_semi").select("recording_mbid"))
        .distinct()
    )
    artist_ids = t_art.unionByName(
        credits.join(groups, "release_group_mbid", "left_semi").select("artist_mbid")
    ).distinct()
    return {"recording": rec_ids, "artist": artist_ids, "release_group": groups}


def _releases_of_groups(releases: DataFrame, release_ids: DataFrame) -> DataFrame:
    """Every edition of the albums of ``release_ids``."""
    groups = releases.join(release_ids, "release_mbid", "left_semi").select("release_group_mbid").distinct()
    return releases.join(groups, "release_group_mbid", "left_semi")


def refresh_documents(
    changes: DataFrame, since, recordings: DataFrame, artists: DataFrame, releases: DataFrame
) -> DataFrame:
    """Rebuild only the metadata documents touched by changes after ``since``.

    Returns ``(kind, mbid, document)`` with the document as JSON, equal to
    the full rebuild's document for every touched id.  Each kind is rebuilt
    from the slice of the catalog it reads: the touched entities and every
    edition of the albums they appear on.  Release preference compares a
    release's own attributes, so ranking a slice orders it as the whole
    catalog would.
    """
    ids = touched_documents(changes, since, recordings, releases)
    tracks = release_tracks(releases).select("release_mbid", "recording_mbid")

    recs = recordings.join(ids["recording"], "recording_mbid", "left_semi")
    rec_rels = _releases_of_groups(releases, tracks.join(ids["recording"], "recording_mbid", "left_semi").select("release_mbid"))
    rec_docs = recording_documents(recs, rec_rels, rank_releases(rec_rels, artists))

    arts = artists.join(ids["artist"], "artist_mbid", "left_semi")
    credited = releases.select("release_mbid", F.explode("artists.artist_mbid").alias("artist_mbid")).join(
        ids["artist"], "artist_mbid", "left_semi"
    )
    art_docs = artist_documents(arts, _releases_of_groups(releases, credited.select("release_mbid")))

    grp_rels = releases.join(ids["release_group"], "release_group_mbid", "left_semi")
    grp_recs = recordings.join(
        tracks.join(grp_rels.select("release_mbid"), "release_mbid", "left_semi"), "recording_mbid", "left_semi"
    )
    grp_docs = release_group_documents(grp_rels, grp_recs, rank_releases(grp_rels, artists))

    def as_json(docs: DataFrame, kind: str, key: str) -> DataFrame:
        return docs.select(F.lit(kind).alias("kind"), F.col(key).alias("mbid"), F.to_json(F.struct(*docs.columns)).alias("document"))

    return (
        as_json(rec_docs, "recording", "recording_mbid")
        .unionByName(as_json(art_docs, "artist", "artist_mbid"))
        .unionByName(as_json(grp_docs, "release_group", "release_group_mbid"))
    )
