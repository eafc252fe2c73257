"""Trend analyses over feed entries.

Inputs are the latest feed entries (reloads resolved, see
:func:`feedstar.plans.models.latest_feed_entries`) or the staged entries.
Every analysis is declarative: partial aggregation runs before each shuffle,
top-k uses ``row_number() <= k`` (planned as a window group limit that trims
map-side), and windows partition by a movie or a (date, locale) list only
after the rows have been reduced to one per day or per movie, so a movie
that trends in every list never concentrates raw rows in one task. Pairs
(of genres, of locales) are built from small per-entry or per-movie arrays,
never by joining rows with themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedstar.operators.lookup import add_names

PAGE_SIZE = 20  # entries per page of the remote feed


def _not_null(df: DataFrame, *cols: str) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def distinct_genres(genre_ids: Column) -> Column:
    """Distinct non-null ids of a genre list."""
    return F.array_distinct(F.filter(genre_ids, lambda g: g.isNotNull()))


def with_genre(df: DataFrame) -> DataFrame:
    """One row per entry and distinct non-null genre id (column ``genre_id``)."""
    return df.withColumn("genre_id", F.explode(distinct_genres(F.col("genre_ids"))))


def ordered_pairs(values: Column, left: str, right: str) -> Column:
    """All (a, b) with a < b from an array of distinct values, as an array of structs."""
    return F.flatten(F.transform(values, lambda a: F.transform(
        F.filter(values, lambda b: b > a), lambda b: F.struct(a.alias(left), b.alias(right)))))


def feed_entry_ranks(entries: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Each entry's rank in its day's locale feed: (page - 1) * page size + pos + 1.

    ``extra`` entry columns are carried along (e.g. ``genre_ids``).
    """
    e = _not_null(entries, "page", "file_locale", "file_ranking_date")
    return e.select("source_file", "pos", "movie_id", "file_locale", "file_ranking_date", "page",
                    ((F.col("page") - 1) * PAGE_SIZE + F.col("pos") + 1).cast("bigint").alias("feed_rank"),
                    *(extra or []))


def rank_movement(ranks: DataFrame) -> DataFrame:
    """Per (movie, locale, date): best rank, the previous listed date's best rank and the places climbed."""
    best = (_not_null(ranks, "movie_id", "file_locale", "file_ranking_date")
            .groupBy("movie_id", "file_locale", "file_ranking_date").agg(F.min("feed_rank").alias("best_rank")))
    w = Window.partitionBy("movie_id", "file_locale").orderBy("file_ranking_date")
    return (best.withColumn("prev_date", F.lag("file_ranking_date").over(w))
            .withColumn("prev_rank", F.lag("best_rank").over(w))
            .withColumn("places_climbed", F.col("prev_rank") - F.col("best_rank")))


def genre_rank_share(ranks: DataFrame, top: int = 20) -> DataFrame:
    """Per (date, locale, genre): its share of the day's top ranks, weighted by position.

    An entry ranked r <= top weighs top + 1 - r and counts once per distinct
    genre it carries; the share is the genre's weight over the weight of all
    top-ranked entries of that list (entries without genres included).
    """
    e = (_not_null(ranks, "file_ranking_date", "file_locale").where(F.col("feed_rank") <= top)
         .withColumn("w", (F.lit(top + 1) - F.col("feed_rank")).cast("bigint")))
    marker = F.array(F.lit(None).cast("bigint"))
    keys = F.concat(marker, F.coalesce(distinct_genres(F.col("genre_ids")), F.array().cast("array<bigint>")))
    weights = (e.select("file_ranking_date", "file_locale", "w", F.explode(keys).alias("genre_id"))
               .groupBy("file_ranking_date", "file_locale", "genre_id").agg(F.sum("w").alias("weight")))
    total = F.max(F.when(F.col("genre_id").isNull(), F.col("weight"))).over(
        Window.partitionBy("file_ranking_date", "file_locale"))
    return (weights.withColumn("share", F.col("weight") / total).where(F.col("genre_id").isNotNull())
            .select("file_ranking_date", "file_locale", "genre_id", "weight", "share"))


def daily_genre_counts(entries: DataFrame) -> DataFrame:
    """Per (date, locale, genre): entries and distinct movies carrying the genre."""
    e = with_genre(_not_null(entries, "file_ranking_date", "file_locale", "movie_id"))
    return e.groupBy("file_ranking_date", "file_locale", "genre_id").agg(
        F.count(F.lit(1)).alias("n_entries"), F.count_distinct("movie_id").alias("n_movies"))


def genre_popularity_stats(entries: DataFrame, dim_genres: DataFrame) -> DataFrame:
    """Per (locale, genre): entries, mean and max popularity, mean in-range vote."""
    e = with_genre(_not_null(entries, "file_locale"))
    vote = F.when(F.col("vote_average").between(0, 10), F.col("vote_average"))
    stats = e.groupBy("file_locale", "genre_id").agg(
        F.count(F.lit(1)).alias("n_entries"), F.avg("popularity").alias("avg_popularity"),
        F.max("popularity").alias("max_popularity"), F.avg(vote).alias("avg_vote"))
    named = add_names(stats, dim_genres, "genre_id", "genre_id", "genre_name")
    return named.select("file_locale", "genre_id", "genre_name", "n_entries", "avg_popularity",
                        "max_popularity", "avg_vote")


def movie_trend_summary(ranks: DataFrame) -> DataFrame:
    """Per movie: days, locales and lists it trended in, first/last date, best rank."""
    per_list = (_not_null(ranks, "movie_id")
                .groupBy("movie_id", "file_ranking_date", "file_locale")
                .agg(F.min("feed_rank").alias("best")))
    return per_list.groupBy("movie_id").agg(
        F.count_distinct("file_ranking_date").alias("n_days"),
        F.count_distinct("file_locale").alias("n_locales"),
        F.count(F.lit(1)).alias("n_lists"),
        F.min("file_ranking_date").alias("first_date"),
        F.max("file_ranking_date").alias("last_date"),
        F.min("best").alias("best_rank"))


def top_movies_per_day(entries: DataFrame, k: int = 10) -> DataFrame:
    """The k most popular distinct movies per (date, locale); ties by smaller movie id."""
    e = _not_null(entries, "file_ranking_date", "file_locale", "movie_id", "popularity")
    # Best entry per movie in a list: highest popularity, then smallest non-null title.
    best = F.min_by("title", F.struct(-F.col("popularity"), F.col("title").isNull(), F.col("title")))
    per_movie = e.groupBy("file_ranking_date", "file_locale", "movie_id").agg(
        F.max("popularity").alias("popularity"), best.alias("title"))
    w = Window.partitionBy("file_ranking_date", "file_locale").orderBy(F.col("popularity").desc(),
                                                                       F.col("movie_id").asc())
    ranked = per_movie.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("file_ranking_date", "file_locale", "rank", "movie_id", "title", "popularity")


def locale_overlap_by_day(entries: DataFrame) -> DataFrame:
    """Per date and pair of locales present that date: movies in each and in both.

    Movies are grouped by the set of locales listing them; pairs are expanded
    once per distinct set and weighted by its movie count, so the work grows
    with the number of distinct locale sets, not with movies. Every branch
    starts from the per-movie locale sets, so the entries are read once.
    """
    sets = (_not_null(entries, "file_ranking_date", "file_locale", "movie_id")
            .groupBy("file_ranking_date", "movie_id")
            .agg(F.array_sort(F.collect_set("file_locale")).alias("locales")))
    combos = sets.groupBy("file_ranking_date", "locales").agg(F.count(F.lit(1)).alias("movies"))
    per_locale = (combos.select("file_ranking_date", "movies", F.explode("locales").alias("file_locale"))
                  .groupBy("file_ranking_date", "file_locale").agg(F.sum("movies").alias("n")))
    both = (combos.select("file_ranking_date", "movies",
                          F.explode(ordered_pairs(F.col("locales"), "locale_a", "locale_b")).alias("p"))
            .groupBy("file_ranking_date", "p.locale_a", "p.locale_b").agg(F.sum("movies").alias("n_both")))
    present = (per_locale.groupBy("file_ranking_date")
               .agg(F.array_sort(F.collect_list("file_locale")).alias("locales"))
               .select("file_ranking_date",
                       F.explode(ordered_pairs(F.col("locales"), "locale_a", "locale_b")).alias("p"))
               .select("file_ranking_date", "p.locale_a", "p.locale_b"))
    a = per_locale.select("file_ranking_date", F.col("file_locale").alias("locale_a"), F.col("n").alias("n_a"))
    b = per_locale.select("file_ranking_date", F.col("file_locale").alias("locale_b"), F.col("n").alias("n_b"))
    keys = ["file_ranking_date", "locale_a", "locale_b"]
    out = (present.join(a, ["file_ranking_date", "locale_a"]).join(b, ["file_ranking_date", "locale_b"])
           .join(both, keys, "left"))
    return out.select(*keys, F.col("n_a").cast("bigint"), F.col("n_b").cast("bigint"),
                      F.coalesce("n_both", F.lit(0)).cast("bigint").alias("n_both"))


def title_localization(entries: DataFrame, reference_locale: str = "en_us") -> DataFrame:
    """Per locale: (date, movie) pairs shared with the reference locale and how many differ in titles.

    Title sets per (date, locale, movie) are gathered per (date, movie), at
    most one element per locale, and compared with the reference locale's
    set inside that row, so the entries are read once and nothing is joined.
    """
    e = _not_null(entries, "file_ranking_date", "file_locale", "movie_id", "title")
    titles = (e.groupBy("file_ranking_date", "file_locale", "movie_id")
              .agg(F.array_sort(F.collect_set("title")).alias("titles")))
    per_movie = titles.groupBy("file_ranking_date", "movie_id").agg(
        F.collect_list(F.struct("file_locale", "titles")).alias("lists"))
    ref = F.filter("lists", lambda x: x["file_locale"] == reference_locale)
    with_ref = per_movie.where(F.size(ref) > 0).select(
        ref[0]["titles"].alias("ref_titles"),
        F.explode(F.filter("lists", lambda x: x["file_locale"] != reference_locale)).alias("l"))
    return (with_ref.groupBy(F.col("l.file_locale").alias("file_locale"))
            .agg(F.count(F.lit(1)).alias("n_shared"),
                 F.count_if(F.col("l.titles") != F.col("ref_titles")).alias("n_differs")))


def vote_count_growth(entries: DataFrame) -> DataFrame:
    """Change of each movie's vote count between consecutive listed dates, per locale."""
    e = _not_null(entries, "movie_id", "file_locale", "file_ranking_date", "vote_count")
    daily = e.groupBy("movie_id", "file_locale", "file_ranking_date").agg(F.max("vote_count").alias("vote_count"))
    w = Window.partitionBy("movie_id", "file_locale").orderBy("file_ranking_date")
    return (daily.withColumn("prev_date", F.lag("file_ranking_date").over(w))
            .withColumn("prev_vote_count", F.lag("vote_count").over(w))
            .withColumn("delta", F.col("vote_count") - F.col("prev_vote_count")))


def genre_cooccurrence(entries: DataFrame) -> DataFrame:
    """Distinct movies per pair of genres listed together in one entry."""
    e = _not_null(entries, "movie_id")
    ids = F.array_sort(distinct_genres(F.col("genre_ids")))
    pairs = (e.select("movie_id", F.explode(ordered_pairs(ids, "genre_a", "genre_b")).alias("p"))
             .select("movie_id", "p.genre_a", "p.genre_b").distinct())
    return pairs.groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("n_movies"))


def language_genre_matrix(entries: DataFrame, dim_languages: DataFrame) -> DataFrame:
    """Distinct movies per (original language, genre) with the language's English name."""
    e = with_genre(_not_null(entries, "movie_id", "language_code"))
    m = e.groupBy("language_code", "genre_id").agg(F.count_distinct("movie_id").alias("n_movies"))
    named = add_names(m, dim_languages, "language_code", "language_iso_code", "language_name")
    return named.select("language_code", "language_name", "genre_id", "n_movies")


def _listed_days(entries: DataFrame) -> DataFrame:
    return (_not_null(entries, "movie_id", "file_locale", "file_ranking_date")
            .select("movie_id", "file_locale", "file_ranking_date").distinct())


def new_entrants(entries: DataFrame) -> DataFrame:
    """Per (locale, movie): first listed date and the number of later listed dates."""
    return _listed_days(entries).groupBy("file_locale", "movie_id").agg(
        F.min("file_ranking_date").alias("first_date"), (F.count(F.lit(1)) - 1).alias("n_later_days"))


def trend_streaks(entries: DataFrame) -> DataFrame:
    """Per (movie, locale): longest run of consecutive listed dates, its start, number of runs."""
    days = _listed_days(entries)
    w = Window.partitionBy("movie_id", "file_locale").orderBy("file_ranking_date")
    # Consecutive dates share (date - position); each such group is one streak.
    runs = (days.withColumn("_grp", F.date_sub("file_ranking_date", F.row_number().over(w)))
            .groupBy("movie_id", "file_locale", "_grp")
            .agg(F.count(F.lit(1)).alias("len"), F.min("file_ranking_date").alias("start")))
    return runs.groupBy("movie_id", "file_locale").agg(
        F.max("len").cast("int").alias("longest"),
        F.min_by("start", F.struct(-F.col("len"), F.col("start"))).alias("streak_start"),
        F.count(F.lit(1)).alias("n_streaks"))


def release_to_trend_lag(entries: DataFrame) -> DataFrame:
    """Per locale: movies by days between release and first trending date, bucketed."""
    e = _not_null(entries, "movie_id", "file_locale", "file_ranking_date")
    per_movie = (e.groupBy("file_locale", "movie_id")
                 .agg(F.min("file_ranking_date").alias("first_date"), F.max("release_date").alias("release"))
                 .where(F.col("release").isNotNull()))
    lag = F.datediff("first_date", "release")
    bucket = (F.when(lag < 0, "before_release").when(lag <= 7, "0-7").when(lag <= 30, "8-30")
              .when(lag <= 365, "31-365").otherwise("older"))
    return per_movie.groupBy("file_locale", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n_movies"))


def popularity_disagreements(entries: DataFrame) -> DataFrame:
    """(date, movie) listed in two or more locales with two or more popularity values."""
    e = _not_null(entries, "movie_id", "file_ranking_date", "file_locale", "popularity")
    return (e.groupBy("file_ranking_date", "movie_id")
            .agg(F.count_distinct("file_locale").alias("n_locales"),
                 F.count_distinct("popularity").alias("n_values"),
                 F.min("popularity").alias("min_popularity"), F.max("popularity").alias("max_popularity"))
            .where((F.col("n_locales") >= 2) & (F.col("n_values") >= 2)))


def language_share_by_locale(entries: DataFrame, dim_languages: DataFrame) -> DataFrame:
    """Per (date, locale): share of listed movies in each original language (NULL included)."""
    e = _not_null(entries, "movie_id", "file_locale", "file_ranking_date")
    per_movie = (e.groupBy("file_ranking_date", "file_locale", "movie_id")
                 .agg(F.min("language_code").alias("language_code")))
    counts = per_movie.groupBy("file_ranking_date", "file_locale", "language_code").agg(
        F.count(F.lit(1)).alias("n_movies"))
    total = F.sum("n_movies").over(Window.partitionBy("file_ranking_date", "file_locale"))
    shares = counts.withColumn("share", F.col("n_movies") / total)
    named = add_names(shares, dim_languages, "language_code", "language_iso_code", "language_name")
    return named.select("file_ranking_date", "file_locale", "language_code", "language_name", "n_movies", "share")


def movie_titles_by_locale(entries: DataFrame) -> DataFrame:
    """Per (movie, locale): latest title, whether an overview exists, whether the title is original."""
    from feedstar.operators.reload import latest_per_key
    e = _not_null(entries, "movie_id", "file_locale")
    latest = latest_per_key(e, ["movie_id", "file_locale"], [F.col("file_ranking_date").desc_nulls_last(),
                                        F.col("ingestion_ts").desc_nulls_last(),
                                        F.col("source_file").asc_nulls_last(), F.col("pos").asc()])
    return latest.select(
        "movie_id", "file_locale", "title",
        (F.col("overview").isNotNull() & (F.col("overview") != "")).alias("has_overview"),
        F.coalesce(F.col("title") == F.col("original_title"), F.lit(False)).alias("is_original"),
        F.col("file_ranking_date").alias("last_date"))


def weekly_genre_share(entries: DataFrame) -> DataFrame:
    """Per (locale, ISO week, genre): share of the week's entries and change from the week before.

    One aggregation counts entries per genre and, through a marker row per
    entry, the week's total; the previous week is a join of that small
    aggregate with itself shifted by seven days.
    """
    e = (_not_null(entries, "file_ranking_date", "file_locale")
         .withColumn("week_start", F.date_trunc("week", "file_ranking_date").cast("date")))
    marker = F.array(F.struct(F.lit(True).alias("total"), F.lit(None).cast("bigint").alias("genre_id")))
    genres = F.transform(F.coalesce(distinct_genres(F.col("genre_ids")), F.array().cast("array<bigint>")),
                         lambda g: F.struct(F.lit(False).alias("total"), g.alias("genre_id")))
    counted = (e.select("file_locale", "week_start", F.explode(F.concat(marker, genres)).alias("k"))
               .groupBy("file_locale", "week_start", "k.total", "k.genre_id").agg(F.count(F.lit(1)).alias("n")))
    week = Window.partitionBy("file_locale", "week_start")
    # The branches below prune this aggregate differently, which defeats exchange reuse; keeping the
    # small aggregate (one row per locale, week and genre) makes all of them read the entries once.
    with_total = (counted.withColumn("week_total", F.max(F.when(F.col("total"), F.col("n"))).over(week))
                  .persist(StorageLevel.MEMORY_AND_DISK))
    cur = (with_total.where(~F.col("total"))
           .select("file_locale", "week_start", "genre_id", F.col("n").alias("n_entries"),
                   (F.col("n") / F.col("week_total")).alias("share")))
    prev = cur.select("file_locale", F.date_add("week_start", 7).alias("week_start"), "genre_id",
                      F.col("share").alias("_prev"))
    prev_weeks = (with_total.where(F.col("total"))
                  .select("file_locale", F.date_add("week_start", 7).alias("week_start"),
                          F.lit(True).alias("_had_entries")))
    out = (cur.join(prev, ["file_locale", "week_start", "genre_id"], "left")
           .join(prev_weeks, ["file_locale", "week_start"], "left"))
    prev_share = F.when(F.col("_had_entries"), F.coalesce(F.col("_prev"), F.lit(0.0)))
    return (out.withColumn("prev_share", prev_share)
            .select("file_locale", "week_start", "genre_id", "n_entries", "share", "prev_share",
                    (F.col("share") - F.col("prev_share")).alias("change")))


def missing_overviews(entries: DataFrame) -> DataFrame:
    """Per locale: distinct movies, those with no non-empty overview in any entry, and the share."""
    e = _not_null(entries, "movie_id", "file_locale")
    per_movie = e.groupBy("file_locale", "movie_id").agg(
        F.max(F.coalesce(F.col("overview") != "", F.lit(False))).alias("has"))
    return (per_movie.groupBy("file_locale")
            .agg(F.count(F.lit(1)).alias("n_movies"), F.count_if(~F.col("has")).alias("n_missing"))
            .withColumn("missing_share", F.col("n_missing") / F.col("n_movies")))


def duplicate_feed_entries(stg: DataFrame) -> DataFrame:
    """(date, locale, movie) found in two or more page files; staged rows carry ``source_file``."""
    e = _not_null(stg, "movie_id", "file_locale", "file_ranking_date", "source_file")
    return (e.groupBy("file_ranking_date", "file_locale", "movie_id")
            .agg(F.count_distinct("source_file").alias("n_files"), F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_files") >= 2))


def unused_genres(dim_genres: DataFrame, stg: DataFrame) -> DataFrame:
    """Current genres carried by no staged entry."""
    used = stg.select(F.explode("genre_ids").alias("genre_id")).where(F.col("genre_id").isNotNull()).distinct()
    return dim_genres.join(used, "genre_id", "left_anti").select("genre_id", "genre_name")


def orphan_genre_ids(fact: DataFrame, dim_genres: DataFrame) -> DataFrame:
    """Fact genre ids with no dimension row: fact rows and distinct movies per id."""
    f = fact.where(F.col("genre_id").isNotNull())
    orphans = f.join(dim_genres.select("genre_id"), "genre_id", "left_anti")
    return orphans.groupBy("genre_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                           F.count_distinct("movie_id").alias("n_movies"))


def orphan_language_codes(stg: DataFrame, dim_languages: DataFrame) -> DataFrame:
    """Staged language codes matching no dimension code exactly, with their row counts."""
    counts = (stg.where(F.col("language_code").isNotNull()).groupBy("language_code")
              .agg(F.count(F.lit(1)).alias("n_entries")))
    codes = dim_languages.select(F.col("language_iso_code").alias("language_code"))
    return counts.join(codes, "language_code", "left_anti")


def language_name_collisions(dim_languages: DataFrame) -> DataFrame:
    """Trimmed English names held by two or more codes, with the sorted codes."""
    name = F.regexp_replace("language_name", r"^\s+|\s+$", "")
    d = dim_languages.where(F.col("language_name").isNotNull()).withColumn("_name", name)
    return (d.groupBy("_name")
            .agg(F.array_sort(F.collect_list("language_iso_code")).alias("codes"))
            .where(F.size("codes") >= 2)
            .select(F.col("_name").alias("language_name"), "codes", F.size("codes").cast("bigint").alias("n_codes")))


def locale_comparison(enriched: DataFrame, locale_a: str = "en_us", locale_b: str = "pt_br") -> DataFrame:
    """Per genre: distinct movies that trended in locale a, in locale b, and in both."""
    e = _not_null(enriched, "movie_id", "genre_id").where(F.col("file_locale").isin(locale_a, locale_b))
    per_movie = e.groupBy("genre_id", "movie_id").agg(
        F.bool_or(F.col("file_locale") == locale_a).alias("in_a"),
        F.bool_or(F.col("file_locale") == locale_b).alias("in_b"),
        F.max("genre_name").alias("genre_name"))
    return per_movie.groupBy("genre_id").agg(
        F.max("genre_name").alias("genre_name"),
        F.count_if("in_a").alias("movies_a"), F.count_if("in_b").alias("movies_b"),
        F.count_if(F.col("in_a") & F.col("in_b")).alias("movies_both"))


def _first_listings(entries: DataFrame) -> DataFrame:
    """Each movie's first ranking date in each locale."""
    return (_not_null(entries, "movie_id", "file_locale", "file_ranking_date").groupBy("movie_id", "file_locale")
            .agg(F.min("file_ranking_date").alias("first_date")))


def movie_views(entries: DataFrame, apart: Sequence[str] = ()) -> DataFrame:
    """One row per movie, ranking date and locale: its best feed rank and its greatest popularity and vote values.

    Each value is taken by itself over all entries of the movie that day; NULLs count only where there is nothing else.
    Entries that differ in the columns ``apart`` give rows of their own.
    """
    rank = (F.col("page") - 1) * PAGE_SIZE + F.col("pos") + 1
    return _not_null(entries, "movie_id", "file_ranking_date", "file_locale").groupBy("movie_id", "file_ranking_date", "file_locale", *apart).agg(
        F.min(rank).alias("feed_rank"), *[F.max(c).alias(c) for c in ("popularity", "vote_average", "vote_count")])


def locale_rank_agreement(ranks: DataFrame) -> DataFrame:
    """Per day and pair of locales: Spearman's correlation of the order in which they list the movies they share.

    A movie's place is its best rank of the day. Shared movies are ranked anew in both locales, equal places
    getting their mean rank. The correlation is NULL when either order has no two different places.
    """
    places = (_not_null(ranks, "movie_id").groupBy("file_ranking_date", "movie_id", "file_locale").agg(F.min("feed_rank").alias("place"))
              .groupBy("file_ranking_date", "movie_id").agg(F.collect_list(F.struct("file_locale", "place")).alias("lists")))
    pairs = places.select("file_ranking_date", F.explode(ordered_pairs(F.col("lists"), "a", "b")).alias("pair")).select(
        "file_ranking_date", F.col("pair.a.file_locale").alias("locale_a"), F.col("pair.b.file_locale").alias("locale_b"),
        F.col("pair.a.place").alias("a"), F.col("pair.b.place").alias("b"))
    lists = ["file_ranking_date", "locale_a", "locale_b"]
    shared = F.count(F.lit(1)).over(Window.partitionBy(*lists))

    def from_mean(place: str) -> Column:
        """Twice the distance of a movie's mean rank from the middle of the list, a whole number."""
        order = Window.partitionBy(*lists).orderBy(place)
        return 2 * F.rank().over(order) + F.count(F.lit(1)).over(order.rangeBetween(0, 0)) - shared - 2

    ranked = pairs.select(*lists, from_mean("a").alias("a"), from_mean("b").alias("b"))
    sums = ranked.groupBy(*lists).agg(F.count(F.lit(1)).alias("n_shared"), F.sum(F.col("a") * F.col("b")).cast("double").alias("ab"),
                                      F.sum(F.col("a") * F.col("a")).cast("double").alias("aa"), F.sum(F.col("b") * F.col("b")).cast("double").alias("bb"))
    return sums.select(*lists, "n_shared", F.when((F.col("aa") > 0) & (F.col("bb") > 0),
                                                  F.col("ab") / F.sqrt(F.col("aa") * F.col("bb"))).alias("rank_correlation"))


def trend_retention(entries: DataFrame) -> DataFrame:
    """Per locale and days since a movie's first listing: how many movies could be listed again, and how many were.

    A movie counts for a day only if the locale has a list on it. Movies are counted by first date
    before they meet the calendar of lists, so the join is as small as the number of days.
    """
    listed = _not_null(entries, "movie_id", "file_locale", "file_ranking_date").select("movie_id", "file_locale", "file_ranking_date").distinct()
    first = _first_listings(listed)
    since = F.date_diff("file_ranking_date", "first_date").alias("days_since_first")
    again = listed.join(first, ["movie_id", "file_locale"]).groupBy("file_locale", since).agg(F.count(F.lit(1)).alias("n_listed"))
    cohorts = first.groupBy("file_locale", "first_date").agg(F.count(F.lit(1)).alias("n"))
    calendar = listed.select("file_locale", "file_ranking_date").distinct()
    movies = (cohorts.join(calendar, "file_locale").where("file_ranking_date >= first_date")
              .groupBy("file_locale", since).agg(F.sum("n").alias("n_movies")))
    n_listed = F.coalesce("n_listed", F.lit(0))
    return movies.join(again, ["file_locale", "days_since_first"], "left").select(
        "file_locale", "days_since_first", "n_movies", n_listed.alias("n_listed"), (n_listed / F.col("n_movies")).alias("share"))


def locale_release_windows(entries: DataFrame, reference_locale: str = "en_us") -> DataFrame:
    """Per other locale, how many days after its first listing in the reference locale a movie was first listed there."""
    lists = _first_listings(entries).groupBy("movie_id").agg(
        F.min(F.when(F.col("file_locale") == reference_locale, F.col("first_date"))).alias("reference"),
        F.collect_list(F.struct("file_locale", "first_date")).alias("lists"))
    each = lists.where("reference is not null").select("reference", F.explode("lists").alias("list")).where(
        F.col("list.file_locale") != reference_locale)
    lags = each.groupBy(F.col("list.file_locale").alias("file_locale"), F.date_diff("list.first_date", "reference").alias("lag_days")).agg(
        F.count(F.lit(1)).alias("n_movies"))
    return lags.withColumn("share", F.col("n_movies") / F.sum("n_movies").over(Window.partitionBy("file_locale")))


def trend_cube(entries: DataFrame, dim_genres: DataFrame) -> DataFrame:
    """Entries, distinct movies and mean popularity by month, locale and genre, with every subtotal; NULL stands for all.

    An entry counts once per distinct genre in rows with a genre, and once in the others. Entries are first summed
    per movie, so the subtotals are made from one row per movie, month, locale and genre.
    """
    genre = F.coalesce(distinct_genres(F.col("genre_ids")), F.array().cast("array<bigint>"))
    each = _not_null(entries, "movie_id", "file_ranking_date", "file_locale").select(
        F.trunc("file_ranking_date", "month").alias("month"), "file_locale", "movie_id", "popularity",
        F.explode(F.concat(F.array(F.lit(None).cast("bigint")), genre)).alias("genre_id"))
    fixed = ["genre_id", "movie_id"]
    per_movie = each.groupBy("month", "file_locale", *fixed).agg(
        F.count(F.lit(1)).alias("n"), F.sum("popularity").alias("sum"), F.count("popularity").alias("n_known"))
    subtotals = per_movie.groupingSets([[*fixed, "month", "file_locale"], [*fixed, "month"], [*fixed, "file_locale"], fixed],
                                       *fixed, "month", "file_locale").agg(*[F.sum(c).alias(c) for c in ("n", "sum", "n_known")])
    cells = subtotals.groupBy("month", "file_locale", "genre_id").agg(
        F.sum("n").alias("n_entries"), F.count(F.lit(1)).alias("n_movies"), F.try_divide(F.sum("sum"), F.sum("n_known")).alias("avg_popularity"))
    return add_names(cells, dim_genres, "genre_id", "genre_id", "genre_name").select(
        "month", "file_locale", "genre_id", "genre_name", "n_entries", "n_movies", "avg_popularity")


def feed_value_drift(entries: DataFrame, days: int = 28) -> DataFrame:
    """Per locale and ranking date, how far popularity and votes moved from those of the ``days`` calendar days before.

    The distance is the two-sample Kolmogorov-Smirnov statistic: the greatest difference between the shares of values
    up to any number. Values are counted first, so a day hands on one row per distinct value. Dates without values, or
    without any before them, have no row.
    """
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                       for m in ("popularity", "vote_average", "vote_count")])
    counts = (_not_null(entries, "file_locale", "file_ranking_date").select("file_locale", "file_ranking_date", F.inline(values))
              .where("value is not null").groupBy("file_locale", "measure", "file_ranking_date", "value").agg(F.count(F.lit(1)).alias("n")))
    day = ["file_locale", "measure", "file_ranking_date"]
    judged = counts.select(*day).distinct()
    ahead = F.explode(F.sequence("_from", F.date_add("_from", days)))
    near = counts.withColumnRenamed("file_ranking_date", "_from").select("*", ahead.alias("file_ranking_date")).join(judged, day, "left_semi")
    today = F.col("_from") == F.col("file_ranking_date")
    per_value = near.groupBy(*day, "value").agg(F.sum(F.when(today, F.col("n")).otherwise(0)).alias("day"),
                                                F.sum(F.when(today, 0).otherwise(F.col("n"))).alias("before"))
    whole, upto = Window.partitionBy(*day), Window.partitionBy(*day).orderBy("value")
    sums = per_value.select(*day, F.sum("day").over(whole).alias("n_day"), F.sum("before").over(whole).alias("n_before"),
                            F.sum("day").over(upto).alias("day"), F.sum("before").over(upto).alias("before")).where("n_before > 0")
    return sums.groupBy(*day, "n_day", "n_before").agg(
        F.max(F.abs(F.col("day") / F.col("n_day") - F.col("before") / F.col("n_before"))).alias("distance")).select(
        "file_locale", "file_ranking_date", "measure", "n_day", "n_before", "distance")
