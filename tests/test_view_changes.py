"""Changes of the fact table of movie popularity, against the table built anew after every load."""

from __future__ import annotations

import random

from feedstar.plans import analytics, build, models, view_changes
from feedstar.sources import tables
from tests.conftest import entry, feed_key, page_json, raw_feed

COLUMNS = [*view_changes.KEY, *view_changes.VALUES]


def some_loads():
    """Twelve loads over few pages: reloads with the same, other or no entries, two texts at one time, odd keys."""
    rnd = random.Random(3)
    keys = [feed_key("en_us", "20250101"), feed_key("en_us", "20250101", 2), feed_key("pt_br", "20250101"), feed_key("en_us", "20250102"), None, "odd"]
    rows = []
    for n in range(12):
        for _ in range(rnd.randrange(1, 5)):
            movies = [entry(rnd.choice([1, 2, 3, None]), pop=rnd.choice([1.0, 2.0, None]), votes=rnd.choice([5, None])) for _ in range(rnd.randrange(4))]
            rows.append((page_json(movies, rnd.choice([1, 1, 2, None])), rnd.choice(keys), f"2025-01-{n + 1:02} 06:00:00"))
    return rows


def states(spark, rows):
    """The whole fact table after each load."""
    out = {}
    for ts in sorted({r[2] for r in rows}):
        views = analytics.movie_views(models.latest_feed_entries(raw_feed(spark, [r for r in rows if r[2] <= ts]).coalesce(1)))
        out[ts] = {tuple(r)[:3]: tuple(r)[3:] for r in views.select(*COLUMNS).collect()}
    return out


def test_changes_equal_the_differences_between_whole_tables(spark, workdir):
    rows = some_loads()
    want, before = [], {}
    wanted = states(spark, rows)
    for ts, now in wanted.items():
        want += [(ts, *k, "delete", None, None, None, None) for k in before.keys() - now.keys()]
        want += [(ts, *k, "update" if k in before else "insert", *v) for k, v in now.items() if k not in before or before[k] != v]
        before = now
    assert {r[4] for r in want} == {"insert", "update", "delete"}

    def found(df):
        return sorted(((str(r[0]), *r[1:]) for r in df.collect()), key=str)

    assert found(view_changes.changes_by_load(raw_feed(spark, rows).coalesce(1))) == sorted(want, key=str)
    wh = build.Warehouse(workdir)
    for upto in ("2025-01-05", "2025-01-06 12", "2025-01-31"):
        view_changes.refresh(spark, raw_feed(spark, [r for r in rows if r[2] <= upto]).coalesce(1), wh)
        last = max(ts for ts in wanted if ts <= upto)
        assert {tuple(r)[:3]: tuple(r)[3:] for r in wh.read(spark, view_changes.VIEWS).select(*COLUMNS).collect()} == wanted[last]
    assert found(wh.read(spark, view_changes.CHANGES)) == sorted(want, key=str)
    number = tables.current_version(spark, wh.path(view_changes.CHANGES))["number"]
    view_changes.refresh(spark, raw_feed(spark, rows), wh)
    assert tables.current_version(spark, wh.path(view_changes.CHANGES))["number"] == number == 3
