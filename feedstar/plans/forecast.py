"""Which movies stay: the probability that a listed movie is in its locale's next list too.

A logistic regression learns from all lists before a date. What it knows of a movie comes
from the lists up to the one it is judged in: its place and popularity there, how often the
locale's last lists had it, and how many locales list it that day.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedstar.plans.analytics import movie_views
from feedstar.session import scratch_dir

#: Numbers of the locale's last lists in which a movie's listings are counted.
SPANS = (1, 3, 10)
FEATURES = ["place", "popular", "votes", "age", "is_first", "locales", *[f"in_last_{n}" for n in SPANS]]


def cases(entries: DataFrame) -> DataFrame:
    """One row per locale, ranking date and movie listed, with its features and whether the next list has it (NULL: no next list yet)."""
    views = movie_views(entries)
    dates = Window.partitionBy("file_locale").orderBy("file_ranking_date")
    calendar = views.select("file_locale", "file_ranking_date").distinct().select(
        "*", F.row_number().over(dates).alias("list"), F.lead("file_ranking_date").over(dates).alias("next_date"))
    history = Window.partitionBy("file_locale", "movie_id").orderBy("list")
    known = F.coalesce(F.lead("list").over(history) == F.col("list") + 1, F.lit(False))
    first = F.min("list").over(history)
    listed = views.join(calendar, ["file_locale", "file_ranking_date"]).withColumn(
        "locales", F.count(F.lit(1)).over(Window.partitionBy("movie_id", "file_ranking_date")))
    features = {
        "place": F.log1p(F.greatest(F.coalesce("feed_rank", F.lit(1000)), F.lit(0))),
        "popular": F.log1p(F.greatest(F.coalesce("popularity", F.lit(0)), F.lit(0))),
        "votes": F.log1p(F.greatest(F.coalesce("vote_count", F.lit(0)), F.lit(0))),
        "age": F.log1p(F.col("list") - first), "is_first": F.col("list") == first, "locales": F.log("locales")} | {
        f"in_last_{n}": F.count(F.lit(1)).over(history.rangeBetween(-n, -1)) / n for n in SPANS}
    return listed.select("file_locale", "file_ranking_date", "movie_id", "next_date", F.when(F.col("next_date").isNotNull(), known).alias("listed_next"),
                         *[c.cast("double").alias(name) for name, c in features.items()])


def trend_forecast(entries: DataFrame, test_from: str) -> DataFrame:
    """``p_next`` for every movie listed on or after ``test_from``, learned only from lists before it.

    While there are no such cases, or all ended alike, everything gets their smoothed share.
    """
    start = F.lit(test_from).cast("date")
    # Written once, since counting, learning and judging would each resolve the whole feed again.
    spark, folder = entries.sparkSession, scratch_dir(entries.sparkSession, "forecast-cases")
    listed = cases(entries)
    listed.write.parquet(folder)
    found = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(spark.read.schema(listed.schema).parquet(folder))
    past = found.where(F.col("next_date") < start).select("features", F.col("listed_next").cast("double").alias("label"))
    n, stayed = past.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    judged = found.where(F.col("file_ranking_date") >= start)
    if 0 < stayed < n:
        model = LogisticRegression(regParam=1 / n).fit(past)
        judged = model.transform(judged).withColumn("p_next", vector_to_array("probability")[1])
    else:
        judged = judged.withColumn("p_next", F.lit((stayed + 1) / (n + 2)))
    return judged.select("file_locale", "file_ranking_date", "movie_id", "listed_next", "p_next")
