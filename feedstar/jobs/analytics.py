"""Entry points for the trend analyses over the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedstar.jobs.common import entries, feed, fresh_warehouse, raw
from feedstar.plans import analytics as A
from feedstar.plans import forecast, models, view_changes
from feedstar.sources import tables


def current_dims(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(dim_genres, dim_languages) computed from the raw lookup lists without writing tables."""
    stg_g = models.stg_genres(raw(spark, folder, tables.RAW_GENRES))
    dim_g = models.dim_from_history(models.snapshot_history(None, stg_g, "genre_id", "genre_name"),
                                    "genre_id", "genre_name")
    dim_l = models.dim_languages(models.stg_languages(raw(spark, folder, tables.RAW_LANGUAGES)))
    return dim_g, dim_l


def staged(spark: SparkSession, folder: str) -> DataFrame:
    """Staged entries with their page's file key, computed from the raw feed."""
    return models.stg_movies(feed(spark, folder), with_lineage=True)


def feed_entry_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Each entry's position in its day's locale feed."""
    return A.feed_entry_ranks(entries(spark, folder))


def rank_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Best rank per movie, locale and date against the previous listed date."""
    return A.rank_movement(A.feed_entry_ranks(entries(spark, folder)))


def genre_rank_share(spark: SparkSession, folder: str) -> DataFrame:
    """Position-weighted share of each genre in the top 20 of each list."""
    return A.genre_rank_share(A.feed_entry_ranks(entries(spark, folder), extra=["genre_ids"]))


def daily_genre_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Entries and distinct movies per ranking date, locale and genre."""
    return A.daily_genre_counts(entries(spark, folder))


def genre_popularity_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Entries, popularity and vote statistics per locale and genre."""
    dim_g, _ = current_dims(spark, folder)
    return A.genre_popularity_stats(entries(spark, folder), dim_g)


def movie_trend_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Days, locales, lists, first/last date and best rank per movie."""
    return A.movie_trend_summary(A.feed_entry_ranks(entries(spark, folder)))


def top_movies_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most popular distinct movies per ranking date and locale."""
    return A.top_movies_per_day(entries(spark, folder))


def locale_overlap_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Movies in each and in both locales, per date and locale pair."""
    return A.locale_overlap_by_day(entries(spark, folder))


def title_localization(spark: SparkSession, folder: str) -> DataFrame:
    """Per locale: movies shared with en_us on a day and how many differ in title."""
    return A.title_localization(entries(spark, folder))


def vote_count_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Vote count change between consecutive listed dates per movie and locale."""
    return A.vote_count_growth(entries(spark, folder))


def genre_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct movies per pair of genres listed together."""
    return A.genre_cooccurrence(entries(spark, folder))


def language_genre_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct movies per original language and genre, with the language name."""
    _, dim_l = current_dims(spark, folder)
    return A.language_genre_matrix(entries(spark, folder), dim_l)


def new_entrants(spark: SparkSession, folder: str) -> DataFrame:
    """First listed date per locale and movie, and later listed dates."""
    return A.new_entrants(entries(spark, folder))


def trend_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Longest run of consecutive listed dates per movie and locale."""
    return A.trend_streaks(entries(spark, folder))


def release_to_trend_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Movies per locale by days from release to first trending."""
    return A.release_to_trend_lag(entries(spark, folder))


def popularity_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Movies whose popularity differs between locales on one date."""
    return A.popularity_disagreements(entries(spark, folder))


def language_share_by_locale(spark: SparkSession, folder: str) -> DataFrame:
    """Share of listed movies per original language, per date and locale."""
    _, dim_l = current_dims(spark, folder)
    return A.language_share_by_locale(entries(spark, folder), dim_l)


def movie_titles_by_locale(spark: SparkSession, folder: str) -> DataFrame:
    """Each movie's latest title and overview presence per locale."""
    return A.movie_titles_by_locale(entries(spark, folder))


def weekly_genre_share(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly genre share of entries per locale, with the change from the week before."""
    return A.weekly_genre_share(entries(spark, folder))


def missing_overviews(spark: SparkSession, folder: str) -> DataFrame:
    """Per locale: distinct movies lacking any non-empty overview."""
    return A.missing_overviews(entries(spark, folder))


def duplicate_feed_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Movies listed in two or more page files of one date and locale."""
    return A.duplicate_feed_entries(staged(spark, folder))


def unused_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Current genres carried by no staged entry."""
    dim_g, _ = current_dims(spark, folder)
    return A.unused_genres(dim_g, staged(spark, folder))


def orphan_genre_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Fact genre ids no genre dimension row knows."""
    dim_g, _ = current_dims(spark, folder)
    return A.orphan_genre_ids(models.fact_movies_genres(staged(spark, folder)), dim_g)


def orphan_language_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Staged language codes with no exactly equal dimension code."""
    _, dim_l = current_dims(spark, folder)
    return A.orphan_language_codes(staged(spark, folder), dim_l)


def language_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """English language names held by two or more codes."""
    _, dim_l = current_dims(spark, folder)
    return A.language_name_collisions(dim_l)


def locale_comparison(spark: SparkSession, folder: str, locale_a: str = "en_us",
                      locale_b: str = "pt_br") -> DataFrame:
    """Per genre: distinct movies in each of two locales and in both."""
    dim_g, dim_l = current_dims(spark, folder)
    enriched = models.star_enrich(models.fact_movies_genres(staged(spark, folder)), dim_g, dim_l)
    return A.locale_comparison(enriched, locale_a, locale_b)


def fct_movie_views(spark: SparkSession, folder: str) -> DataFrame:
    """Replace and return the fact table of popularity per movie, ranking date and locale."""
    wh = fresh_warehouse(spark, "movie_views")
    tables.overwrite(A.movie_views(entries(spark, folder)), wh.path("fct_movie_views"))
    return wh.read(spark, "fct_movie_views")


def locale_rank_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and pair of locales, how alike they order the movies they share."""
    return A.locale_rank_agreement(A.feed_entry_ranks(entries(spark, folder)))


def trend_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per locale, the share of movies listed again a number of days after their first listing."""
    return A.trend_retention(entries(spark, folder))


def locale_release_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per locale, the days between a movie's first listing there and in en_us."""
    return A.locale_release_windows(entries(spark, folder))


def movie_views_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the fact table of movie popularity load by load; returns the rows that each load inserted, updated or deleted."""
    wh = fresh_warehouse(spark, "view_changes")
    view_changes.refresh(spark, feed(spark, folder), wh)
    return wh.read(spark, view_changes.CHANGES)


def trend_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Entries, distinct movies and mean popularity by month, locale and genre, with every subtotal."""
    dim_g, _ = current_dims(spark, folder)
    return A.trend_cube(entries(spark, folder), dim_g)


def feed_value_drift(spark: SparkSession, folder: str, days: int = 28) -> DataFrame:
    """Per locale, day and measure, how far the values moved from those of the weeks before."""
    return A.feed_value_drift(entries(spark, folder), days)


def trend_forecast(spark: SparkSession, folder: str, test_from: str = "2025-01-01") -> DataFrame:
    """For each movie listed since ``test_from``, the learned probability that its locale's next list has it too."""
    return forecast.trend_forecast(entries(spark, folder), test_from)
