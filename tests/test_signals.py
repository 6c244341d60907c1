"""Hotspots and news matches on small inputs whose results are known. All events and articles are made up."""

from __future__ import annotations

import datetime as dt

from eventlens.operators import signals

EVENTS = "event_date date, source string, event_id string, location string, latitude double, longitude double, " \
         "fatalities double, attack_like_event int"
ARTICLES = "link string, feed string, ts timestamp, event_date date, title string, summary string, urgency_hits int"
DAY = dt.date(2026, 3, 5)


def test_lone_busy_cell_among_distant_ones(spark):
    rows = [(DAY, "log", f"{cell}-{i}", "x", 20.0 + 3 * cell, 30.0, 0.0, 1)
            for cell, count in enumerate([1, 1, 1, 5]) for i in range(count)]
    # Repeats, other kinds of events and rows without a position change nothing.
    rows += rows + [(DAY, "log", "other", "x", 20.0, 30.0, 0.0, 0), (DAY, "log", "nowhere", "x", None, 30.0, 0.0, 1)]
    found = {r.attacks: r for r in signals.attack_hotspots(spark.createDataFrame(rows, EVENTS)).collect()}
    assert (found[5].z, found[5].hotspot, found[5].lat_bin) == (1.732051, False, 29.0)
    assert found[1].z < 0


def test_places_are_named_by_whole_words_only(spark):
    events = [(DAY, "log", "1", " Tel  Marom", 1.0, 1.0, 2.0, 1), (DAY, "log", "1", "tel marom", 1.0, 1.0, 2.0, 1),
              (DAY, "log", "2", "Qal'a (North)", 1.0, 1.0, None, 1), (DAY, "log", "3", "  ", 1.0, 1.0, 0.0, 1)]

    def article(link: str, days: int, title: str | None, summary: str | None = None, hits: int = 1) -> tuple:
        day = DAY + dt.timedelta(days)
        return link, "feed", dt.datetime.combine(day, dt.time(6)), day, title, summary, hits

    articles = [article("a", 1, "Drone strike near TEL\tMarom"), article("b", 0, "Strike near Tel Maroms"),
                article("c", 2, None, "attack: qal'a (north), tel marom."), article("d", 3, "Strike on Tel Marom"),
                article("e", 0, "Tel Marom", hits=0)]
    found = {r.place: r for r in signals.match_news(
        spark.createDataFrame(events, EVENTS), spark.createDataFrame(articles + articles, ARTICLES)).collect()}
    assert set(found) == {"tel marom", "qal'a (north)"}
    first = found["tel marom"]
    assert (first.attacks, first.lethal, first.articles, first.feeds, first.first_reported.day) == (1, True, 2, 1, 6)
    assert (found["qal'a (north)"].articles, found["qal'a (north)"].lethal) == (1, False)


def test_texts_are_not_copied_for_each_of_their_words(spark):
    found = signals.match_news(spark.createDataFrame([], EVENTS), spark.createDataFrame([], ARTICLES))
    left, by_word = [found._jdf.queryExecution().analyzed()], []
    while left:
        node = left.pop()
        sides = [node.children().apply(i) for i in range(node.children().size())]
        left += sides
        if node.nodeName() == "Join" and "word#" in node.condition().toString():
            by_word += [side.output().mkString(" ") for side in sides]
    assert len(by_word) == 2 and not any("text#" in columns for columns in by_word)
