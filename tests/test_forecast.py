"""The forecast of relisted movies: outcomes by brute force, held-out quality, and no look at later lists."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from feedstar.plans import forecast

SCHEMA = "page long, pos int, movie_id long, popularity double, vote_average double, vote_count long, file_locale string, file_ranking_date date"
START = dt.date(2025, 1, 1)
TEST_FROM = START + dt.timedelta(days=60)


def lists(days):
    """Two locales with a list on most days; movies with even ids are popular and stay for weeks, most others go after a day."""
    rnd, rows = random.Random(5), []
    for locale in ("en_us", "pt_br"):
        current = set()
        for day in range(90):
            if rnd.random() < 0.1:
                continue
            current = {m for m in current if rnd.random() < (0.05 if m % 2 else 0.95)}
            while len(current) < 10:
                current.add(2 * rnd.randrange(200) + (rnd.random() < 0.9))
            rows += [(1, pos, m, None if m % 7 == 0 else 5.0 if m % 2 else 50.0, None, 3, locale, START + dt.timedelta(days=day)) for pos, m in enumerate(sorted(current))]
    rows += [rows[0], (None, 0, 401, None, None, None, "en_us", START), (1, 0, None, 1.0, 1.0, 1, "en_us", START), (1, 0, 1, 1.0, 1.0, 1, None, START)]
    return [r for r in rows if r[7] < START + dt.timedelta(days=days)]


def forecasts(spark, rows):
    found = forecast.trend_forecast(spark.createDataFrame(rows, SCHEMA).coalesce(1), TEST_FROM.isoformat()).collect()
    out = {tuple(r)[:3]: (r.listed_next, r.p_next) for r in found}
    assert len(out) == len(found)
    return out


def test_outcomes_quality_and_no_look_ahead(spark):
    rows = lists(90)
    listed = {(r[6], r[7], r[2]) for r in rows if r[6] and r[2] is not None}
    dates = {loc: sorted({d for where, d, _ in listed if where == loc}) for loc in ("en_us", "pt_br")}

    def outcome(loc, day, movie):
        later = [d for d in dates[loc] if d > day]
        return (loc, later[0], movie) in listed if later else None

    got = forecasts(spark, rows)
    assert {k: v[0] for k, v in got.items()} == {k: outcome(*k) for k in listed if k[1] >= TEST_FROM}
    past = [outcome(*k) for k in listed if any(k[1] < d < TEST_FROM for d in dates[k[0]])]
    share = sum(past) / len(past)

    def loss(pairs):
        return sum(-math.log(p if stayed else 1 - p) for stayed, p in pairs) / len(pairs)

    judged = [v for v in got.values() if v[0] is not None]
    assert len(past) > 1000 and loss(judged) < 0.8 * loss([(stayed, share) for stayed, _ in judged])
    earlier = forecasts(spark, lists(70))
    assert earlier and all(got[k][1] == pytest.approx(v[1], rel=1e-6) for k, v in earlier.items())


def test_without_past_lists_every_movie_gets_one_share(spark):
    late = [r for r in lists(90) if r[7] >= TEST_FROM]
    assert {p for _, p in forecasts(spark, late).values()} == {0.5}
    assert forecasts(spark, lists(50)) == {}


def test_the_feed_is_resolved_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = lists(90)
    entries = spark.createDataFrame(rows, SCHEMA).coalesce(1).mapInArrow(counted, SCHEMA)
    assert forecast.trend_forecast(entries, TEST_FROM.isoformat()).count() > 0
    # The lists' calendar is a second reading of the same entries.
    assert read.value <= 2 * len(rows)
