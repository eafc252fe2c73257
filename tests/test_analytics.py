"""Analyses checked against brute-force Python over small generated entries with odd rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedstar.plans import analytics as A

SCHEMA = ("source_file string, page long, pos int, movie_id long, title string, original_title string, "
          "overview string, release_date date, language_code string, popularity double, vote_average double, "
          "vote_count long, genre_ids array<long>, file_locale string, file_ranking_date date, ingestion_ts timestamp")


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(7)
    out = []
    for i in range(400):
        day = dt.date(2025, 1, 1) + dt.timedelta(days=rnd.randrange(12))
        locale = rnd.choice(["en_us", "pt_br", "fr_fr", None] if i % 37 else [None])
        movie = rnd.choice([12, 12, 12, 1, 2, 3, 4, 5, None]) if i % 53 else None
        genres = rnd.choice([[1, 2], [2, 1, 1], [], None, [3, None], [1, 2, 3], [4]])
        title = rnd.choice(["A", "B", "a", " A", None])
        out.append((f"k{i % 40}", 1 + i % 3, i % 20, movie, title, "A", rnd.choice(["", "x", None, " "]),
                    day - dt.timedelta(days=rnd.randrange(-5, 60)), rnd.choice(["en", "EN", "fr", None]),
                    rnd.choice([1.0, 2.0, 2.0, 3.5]), rnd.choice([5.0, -1.0, 11.0, None]), rnd.randrange(100),
                    genres, locale, day if i % 41 else None, dt.datetime(2025, 1, 1) + dt.timedelta(hours=i)))
    return out


@pytest.fixture(scope="module")
def entries(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _valid(rows, *fields):
    idx = {n: i for i, n in enumerate(c.split()[0] for c in SCHEMA.split(", "))}
    return [r for r in rows if all(r[idx[f]] is not None for f in fields)], idx


def test_locale_overlap(entries, rows):
    got = {(r.file_ranking_date, r.locale_a, r.locale_b): (r.n_a, r.n_b, r.n_both)
           for r in A.locale_overlap_by_day(entries).collect()}
    v, i = _valid(rows, "file_ranking_date", "file_locale", "movie_id")
    sets = defaultdict(set)
    for r in v:
        sets[(r[i["file_ranking_date"]], r[i["file_locale"]])].add(r[i["movie_id"]])
    want = {}
    for (d, a), ma in sets.items():
        for (d2, b), mb in sets.items():
            if d == d2 and a < b:
                want[(d, a, b)] = (len(ma), len(mb), len(ma & mb))
    assert got == want


def test_genre_cooccurrence(entries, rows):
    got = {(r.genre_a, r.genre_b): r.n_movies for r in A.genre_cooccurrence(entries).collect()}
    v, i = _valid(rows, "movie_id")
    pairs = defaultdict(set)
    for r in v:
        ids = sorted({g for g in (r[i["genre_ids"]] or []) if g is not None})
        for x in ids:
            for y in ids:
                if x < y:
                    pairs[(x, y)].add(r[i["movie_id"]])
    assert got == {k: len(s) for k, s in pairs.items()}


def test_trend_streaks(entries, rows):
    got = {(r.movie_id, r.file_locale): (r.longest, r.streak_start, r.n_streaks)
           for r in A.trend_streaks(entries).collect()}
    v, i = _valid(rows, "movie_id", "file_locale", "file_ranking_date")
    days = defaultdict(set)
    for r in v:
        days[(r[i["movie_id"]], r[i["file_locale"]])].add(r[i["file_ranking_date"]])
    want = {}
    for k, ds in days.items():
        ds = sorted(ds)
        runs, start, length = [], ds[0], 1
        for a, b in zip(ds, ds[1:]):
            if (b - a).days == 1:
                length += 1
            else:
                runs.append((length, start))
                start, length = b, 1
        runs.append((length, start))
        best = max(x[0] for x in runs)
        want[k] = (best, min(s for n, s in runs if n == best), len(runs))
    assert got == want


def test_top_movies(entries, rows):
    got = [(r.file_ranking_date, r.file_locale, r.rank, r.movie_id, r.title, r.popularity)
           for r in A.top_movies_per_day(entries, k=3).collect()]
    v, i = _valid(rows, "file_ranking_date", "file_locale", "movie_id", "popularity")
    best = {}
    for r in v:
        k = (r[i["file_ranking_date"]], r[i["file_locale"]], r[i["movie_id"]])
        cand = (r[i["popularity"]], r[i["title"]])
        cur = best.get(k)
        if cur is None or cand[0] > cur[0] or (cand[0] == cur[0] and (cur[1] is None or (cand[1] is not None and cand[1] < cur[1]))):
            best[k] = cand
    lists = defaultdict(list)
    for (d, loc, m), (p, t) in best.items():
        lists[(d, loc)].append((-p, m, t))
    want = []
    for (d, loc), items in lists.items():
        for rank, (negp, m, t) in enumerate(sorted(items)[:3], 1):
            want.append((d, loc, rank, m, t, -negp))
    assert sorted(got, key=str) == sorted(want, key=str)


def test_vote_count_growth(entries, rows):
    got = {(r.movie_id, r.file_locale, r.file_ranking_date): (r.vote_count, r.prev_date, r.delta)
           for r in A.vote_count_growth(entries).collect()}
    v, i = _valid(rows, "movie_id", "file_locale", "file_ranking_date", "vote_count")
    best = defaultdict(int)
    for r in v:
        k = (r[i["movie_id"]], r[i["file_locale"]], r[i["file_ranking_date"]])
        best[k] = max(best.get(k, -1), r[i["vote_count"]])
    want = {}
    for (m, loc, d), vc in best.items():
        earlier = [(d2, v2) for (m2, l2, d2), v2 in best.items() if (m2, l2) == (m, loc) and d2 < d]
        prev = max(earlier) if earlier else (None, None)
        want[(m, loc, d)] = (vc, prev[0], vc - prev[1] if prev[1] is not None else None)
    assert got == want


def test_weekly_genre_share(entries, rows):
    got = {(r.file_locale, r.week_start, r.genre_id): (r.n_entries, round(r.share, 9),
                                                       None if r.prev_share is None else round(r.prev_share, 9))
           for r in A.weekly_genre_share(entries).collect()}
    v, i = _valid(rows, "file_ranking_date", "file_locale")
    total, counts = defaultdict(int), defaultdict(int)
    for r in v:
        d = r[i["file_ranking_date"]]
        week = d - dt.timedelta(days=d.weekday())
        total[(r[i["file_locale"]], week)] += 1
        for g in {g for g in (r[i["genre_ids"]] or []) if g is not None}:
            counts[(r[i["file_locale"]], week, g)] += 1
    want = {}
    for (loc, week, g), n in counts.items():
        prev_week = week - dt.timedelta(days=7)
        prev = None
        if (loc, prev_week) in total:
            prev = round(counts.get((loc, prev_week, g), 0) / total[(loc, prev_week)], 9)
        want[(loc, week, g)] = (n, round(n / total[(loc, week)], 9), prev)
    assert got == want


def test_title_localization_and_disagreements(entries, rows):
    got = {r.file_locale: (r.n_shared, r.n_differs) for r in A.title_localization(entries).collect()}
    v, i = _valid(rows, "file_ranking_date", "file_locale", "movie_id", "title")
    titles = defaultdict(set)
    for r in v:
        titles[(r[i["file_ranking_date"]], r[i["file_locale"]], r[i["movie_id"]])].add(r[i["title"]])
    want = defaultdict(lambda: [0, 0])
    for (d, loc, m), ts in titles.items():
        ref = titles.get((d, "en_us", m))
        if loc != "en_us" and ref is not None:
            want[loc][0] += 1
            want[loc][1] += ts != ref
    assert got == {k: tuple(x) for k, x in want.items()}

    dis = {(r.file_ranking_date, r.movie_id): (r.n_locales, r.n_values) for r in
           A.popularity_disagreements(entries).collect()}
    v, i = _valid(rows, "file_ranking_date", "file_locale", "movie_id", "popularity")
    locs, vals = defaultdict(set), defaultdict(set)
    for r in v:
        k = (r[i["file_ranking_date"]], r[i["movie_id"]])
        locs[k].add(r[i["file_locale"]])
        vals[k].add(r[i["popularity"]])
    assert dis == {k: (len(locs[k]), len(vals[k])) for k in locs if len(locs[k]) >= 2 and len(vals[k]) >= 2}


def test_language_share_sums_to_one(spark, entries):
    dim = spark.createDataFrame([("en", "English")], "language_iso_code string, language_name string")
    out = A.language_share_by_locale(entries, dim)
    sums = out.groupBy("file_ranking_date", "file_locale").agg({"share": "sum"}).collect()
    assert all(abs(r[2] - 1.0) < 1e-9 for r in sums)
    assert {r.language_name for r in out.where("language_code = 'EN'").collect()} == {None}


def test_rank_movement(entries, rows):
    ranks = A.feed_entry_ranks(entries)
    got = {(r.movie_id, r.file_locale, r.file_ranking_date): (r.best_rank, r.prev_date, r.places_climbed)
           for r in A.rank_movement(ranks).collect()}
    v, i = _valid(rows, "movie_id", "file_locale", "file_ranking_date", "page")
    best = {}
    for r in v:
        k = (r[i["movie_id"]], r[i["file_locale"]], r[i["file_ranking_date"]])
        rank = (r[i["page"]] - 1) * 20 + r[i["pos"]] + 1
        best[k] = min(best.get(k, rank), rank)
    want = {}
    for (m, loc, d), b in best.items():
        earlier = [(d2, b2) for (m2, l2, d2), b2 in best.items() if (m2, l2) == (m, loc) and d2 < d]
        prev = max(earlier) if earlier else (None, None)
        want[(m, loc, d)] = (b, prev[0], prev[1] - b if prev[1] is not None else None)
    assert got == want


def test_genre_rank_share(entries, rows):
    ranks = A.feed_entry_ranks(entries, extra=["genre_ids"])
    got = {(r.file_ranking_date, r.file_locale, r.genre_id): (r.weight, round(r.share, 9))
           for r in A.genre_rank_share(ranks, top=5).collect()}
    v, i = _valid(rows, "file_ranking_date", "file_locale", "page")
    totals, weights = defaultdict(int), defaultdict(int)
    for r in v:
        rank = (r[i["page"]] - 1) * 20 + r[i["pos"]] + 1
        if rank > 5:
            continue
        key = (r[i["file_ranking_date"]], r[i["file_locale"]])
        totals[key] += 6 - rank
        for g in {g for g in (r[i["genre_ids"]] or []) if g is not None}:
            weights[key + (g,)] += 6 - rank
    assert got == {k: (w, round(w / totals[k[:2]], 9)) for k, w in weights.items()}


def _mean_ranks(places):
    ordered = sorted(places)
    return [ordered.index(p) + (ordered.count(p) + 1) / 2 for p in places]


def test_locale_rank_agreement(entries, rows):
    best = {}
    for r in _valid(rows, "page", "movie_id", "file_locale", "file_ranking_date")[0]:
        key = (r[14], r[13], r[3])
        best[key] = min(best.get(key, 10 ** 9), (r[1] - 1) * 20 + r[2] + 1)
    want = {}
    for day in {k[0] for k in best}:
        for a, b in (("en_us", "fr_fr"), ("en_us", "pt_br"), ("fr_fr", "pt_br")):
            shared = [m for d, loc, m in best if (d, loc) == (day, a) and (day, b, m) in best]
            if shared:
                x, y = (_mean_ranks([best[day, loc, m] for m in shared]) for loc in (a, b))
                constant = len(set(x)) == 1 or len(set(y)) == 1
                want[day, a, b] = (len(shared), None if constant else pytest.approx(statistics.correlation(x, y)))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in A.locale_rank_agreement(A.feed_entry_ranks(entries)).collect()}
    assert got == want and any(r is not None for _, r in want.values())


def test_rank_agreement_of_equal_ties_and_reversed_orders(spark):
    places = {"aa": [1, 2, 2, 3, 9], "bb": [10, 20, 20, 30, 31], "cc": [9, 3, 2, 2, 1], "dd": [4] * 5}
    ranks = spark.createDataFrame([(dt.date(2025, 1, 1), loc, m, p) for loc, all_ in places.items() for m, p in enumerate(all_)],
                                  "file_ranking_date date, file_locale string, movie_id long, feed_rank long")
    got = {(r.locale_a, r.locale_b): r.rank_correlation for r in A.locale_rank_agreement(ranks).collect()}
    x, y = _mean_ranks(places["aa"]), _mean_ranks(places["cc"])
    assert got["aa", "bb"] == 1.0 and got["aa", "cc"] == pytest.approx(statistics.correlation(x, y))
    assert [got[k] for k in (("aa", "dd"), ("bb", "dd"), ("cc", "dd"))] == [None] * 3


def test_trend_retention_and_release_windows(entries, rows):
    listed = {(r[13], r[14], r[3]) for r in _valid(rows, "movie_id", "file_locale", "file_ranking_date")[0] if r[14] != dt.date(2025, 1, 5)}  # a day without lists
    first = {}
    for loc, day, movie in listed:
        first[loc, movie] = min(first.get((loc, movie), day), day)
    want = defaultdict(lambda: [0, 0])
    for (loc, movie), start in first.items():
        for day in {d for where, d, _ in listed if where == loc and d >= start}:
            want[loc, (day - start).days][0] += 1
            want[loc, (day - start).days][1] += (loc, day, movie) in listed
    some = entries.where("file_ranking_date <> '2025-01-05' or file_ranking_date is null")
    got = {(r.file_locale, r.days_since_first): [r.n_movies, r.n_listed] for r in A.trend_retention(some).collect()}
    assert got == dict(want) and all(n == [len([1 for x in first if x[0] == loc])] * 2 for (loc, k), n in got.items() if k == 0)
    lags = defaultdict(int)
    for (loc, movie), start in first.items():
        if loc != "en_us" and ("en_us", movie) in first:
            lags[loc, (start - first["en_us", movie]).days] += 1
    windows = A.locale_release_windows(some).collect()
    assert {(r.file_locale, r.lag_days): r.n_movies for r in windows} == dict(lags)
    assert sum(r.share for r in windows if r.file_locale == "fr_fr") == pytest.approx(1)


def test_movie_views(entries, rows):
    groups = defaultdict(list)
    for r in _valid(rows, "movie_id", "file_locale", "file_ranking_date")[0]:
        groups[r[3], r[14], r[13]].append(r)
    def greatest(found, i):
        return max((r[i] for r in found if r[i] is not None), default=None)

    want = {k: (min((r[1] - 1) * 20 + r[2] + 1 for r in g), greatest(g, 9), greatest(g, 10), greatest(g, 11)) for k, g in groups.items()}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in A.movie_views(entries).collect()} == want


def test_trend_cube(spark, entries, rows):
    dim = spark.createDataFrame([(1, "Action"), (2, None)], "genre_id long, genre_name string")
    groups = defaultdict(list)
    for r in _valid(rows, "movie_id", "file_locale", "file_ranking_date")[0]:
        for month, locale in itertools.product((r[14].replace(day=1), None), (r[13], None)):
            for genre in [None, *{g for g in r[12] or [] if g is not None}]:
                groups[month, locale, genre].append(r)
    want = {k: ("Action" if k[2] == 1 else None, len(g), len({r[3] for r in g}), pytest.approx(statistics.mean(r[9] for r in g))) for k, g in groups.items()}
    got = A.trend_cube(entries, dim).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want and len(got) == len(want)
    unknown = A.trend_cube(entries.withColumn("popularity", F.lit(None).cast("double")), dim)
    assert unknown.where("avg_popularity is not null").count() == 0 and unknown.count() == len(want)


def test_feed_value_drift(entries, rows):
    want = {}
    listed = _valid(rows, "file_locale", "file_ranking_date")[0]
    for locale, day in {(r[13], r[14]) for r in listed}:
        for measure, i in (("popularity", 9), ("vote_average", 10), ("vote_count", 11)):
            now = [r[i] for r in listed if (r[13], r[14]) == (locale, day) and r[i] is not None]
            old = [r[i] for r in listed if r[13] == locale and 0 < (day - r[14]).days <= 3 and r[i] is not None]
            if now and old:
                distance = max(abs(sum(v <= x for v in now) / len(now) - sum(v <= x for v in old) / len(old)) for x in now + old)
                want[locale, day, measure] = (len(now), len(old), pytest.approx(distance))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in A.feed_value_drift(entries, 3).collect()} == want
