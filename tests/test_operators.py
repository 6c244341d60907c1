"""Operators on small hand-built rows, including nulls, repeats and ties, against brute force."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from eventlens.functions.jsonish import first_source_url, keywords_from_tags
from eventlens.functions.numbers import coerce_number, first_digits
from eventlens.operators import evaluate, history, keys, scan

D0 = dt.date(2026, 1, 1)


def day(n: int) -> dt.date:
    return D0 + dt.timedelta(days=n - 1)


def test_trailing_history_excludes_the_day_itself(spark):
    rows = [("r", day(d), 1, float(f)) for d, f in
            [(1, 1), (1, 10), (1, 100), (8, 1000), (8, 10000), (9, 100000)]]
    df = spark.createDataFrame(rows, "region string, event_date date, attack_like_event int, fatalities double")
    out = {r.event_date: r for r in history.daily_history(df, days=(7,)).collect()}
    assert out[day(1)].past_fatalities_7d == 0
    assert out[day(8)].past_fatalities_7d == 111
    assert out[day(9)].past_fatalities_7d == 11000
    assert out[day(8)].past_attacks_7d == 3


def test_days_since_last_attack_counts_same_day_rows(spark):
    rows = [("r", day(1), "a", 0), ("r", day(2), "b", 1), ("r", day(2), "c", 1), ("r", day(5), "d", 0),
            ("r", day(9), "e", 1), ("other", day(9), "f", 0)]
    df = spark.createDataFrame(rows, "region string, event_date date, event_id string, attack_like_event int")
    df = df.withColumns({"fatalities": F.lit(0.0), "source": F.lit("s")})
    out = history.add_history(keys.with_row_key(df)).select("event_id", "days_since_last_attack").collect()
    got = {r.event_id: r.days_since_last_attack for r in out}
    assert got == {"a": 999, "b": 999, "c": 0, "d": 3, "e": 7, "f": 999}


def test_exact_copies_get_distinct_keys(spark):
    rows = [("s", "1", "x")] * 5 + [("s", "1", "y"), ("s", "", None), ("s", "", None), (None, None, None)]
    df = spark.createDataFrame(rows, "source string, event_id string, text string")
    keyed = keys.with_row_key(df, piece_rows=2)
    out = keyed.collect()
    assert len(out) == len(rows)
    assert len({r.row_key for r in out}) == len(rows)
    assert sorted((r.source, r.event_id, r.text) for r in out if r.source) == sorted(r for r in rows if r[0])
    # Keys depend on content only, so a second run gives the same set.
    assert {r.row_key for r in keys.with_row_key(df).collect()} == {r.row_key for r in out}


def test_running_sums_with_one_hot_group(spark):
    rnd = random.Random(7)
    rows = [("hot", i, rnd.randint(0, 5)) for i in range(400)] + [("cold", i, 1) for i in range(9)]
    df = spark.createDataFrame(rows, "g string, o int, v int")
    out = scan.running_sums(df, ["g"], [F.col("o")], ["v"], parts=6).collect()
    expect = {}
    for g in ("hot", "cold"):
        total = 0
        for _, o, v in sorted(r for r in rows if r[0] == g):
            total += v
            expect[(g, o)] = total
    assert {(r.g, r.o): r.cum_v for r in out} == expect


def test_exact_quantiles_interpolate(spark):
    values = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = {r.prob: r.value for r in scan.exact_quantiles(df, "x", [0.0, 0.25, 0.5, 0.75, 1.0]).collect()}
    data = np.array([v for v in values if v is not None])
    for p, v in out.items():
        assert abs(v - np.quantile(data, p)) < 1e-12


def test_grid_index_is_exact_at_thresholds(spark):
    df = spark.createDataFrame([(0.29,), (0.3,), (0.5,), (0.049,), (1.0,)], "s double")
    got = [r.i for r in df.select(evaluate.grid_index(F.col("s"), 100).alias("i")).collect()]
    assert got == [29, 30, 50, 4, 100]


def test_threshold_sweep_laws(spark):
    rnd = random.Random(3)
    rows = [("m", rnd.randint(0, 1), rnd.random()) for _ in range(300)] + [("m", 1, None)]
    df = spark.createDataFrame(rows, "by string, label int, score double").na.drop()
    out = sorted(evaluate.threshold_sweep(df).collect(), key=lambda r: r.threshold)
    assert len(out) == 91
    for a, b in zip(out, out[1:]):
        assert b.recall <= a.recall and b.predicted_positive <= a.predicted_positive
    data = [r for r in rows if r[2] is not None]
    for r in out:
        assert r.predicted_positive == sum(1 for _, _, s in data if s >= r.threshold)


def test_roc_area_matches_pair_count(spark):
    rnd = random.Random(5)
    rows = [("m", rnd.randint(0, 1), round(rnd.random(), 1)) for _ in range(200)]
    df = spark.createDataFrame(rows, "by string, label int, score double")
    auc = evaluate.roc_curve(df).first().auc
    pos = [s for _, y, s in rows if y == 1]
    neg = [s for _, y, s in rows if y == 0]
    pairs = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert abs(auc - pairs) < 1e-12


def test_text_readers(spark):
    # Made-up report texts for the test.
    df = spark.createDataFrame([("12 killed, 30 hurt",), ("1,200",), ("none",), ("",), (None,), (" 7 ",)], "t string")
    assert [r.n for r in df.select(first_digits("t").alias("n")).collect()] == [12, 1, 0, 0, 0, 7]
    nums = spark.createDataFrame([("3",), ("1d",), ("Infinity",), (" 2.5 ",), (None,), ("-4",)], "t string")
    assert [r.n for r in nums.select(coerce_number("t").alias("n")).collect()] == [3.0, 0.0, 0.0, 2.5, 0.0, -4.0]
    tags = spark.createDataFrame([('["Air_Strike", null, "air strike", "P1"]',), ("nope",), (None,)], "t string")
    assert [r.k for r in tags.select(keywords_from_tags("t").alias("k")).collect()] == [["air strike", "p1"], [], []]
    srcs = spark.createDataFrame([
        ("[{'name': 'Desk', 'url': 'https://desk.example.org/1', 'paywall': None, 'ok': True}]",),
        ('["ftp://x", "https://b.example.net/2"]',), ("https://c.example.com/3",), ("[]",), ("text",)], "t string")
    assert [r.u for r in srcs.select(first_source_url("t").alias("u")).collect()] == [
        "https://desk.example.org/1", "https://b.example.net/2", "https://c.example.com/3", None, None]


def test_white_space_fractions_and_apostrophes(spark):
    from eventlens.functions.dates import acled_date
    from eventlens.functions.jsonish import first_source_url
    from eventlens.functions.numbers import coerce_number
    from eventlens.functions.text import unknown_if_blank

    rows = [("\t4\n", "\t2026-03-01", '["https://x.org/o\'neil"]', "\t\n"),
            ("4x", "2026-03-01T23:30:00.5-05:00", "['https://y.org/a', None]", " a\t")]
    df = spark.createDataFrame(rows, "n string, d string, u string, t string")
    got = [tuple(r) for r in df.select(coerce_number("n"), acled_date("d").cast("string"), first_source_url("u"),
                                       unknown_if_blank("t")).collect()]
    assert got == [(4.0, "2026-03-01", "https://x.org/o'neil", "unknown"), (0.0, "2026-03-02", "https://y.org/a", "a")]


def test_stored_files_keep_their_order_within_partitions(spark):
    from eventlens.sources.sinks import read_stored, store_table

    rows = spark.range(200).selectExpr("id % 3 as part", "(id * 37) % 101 as value").repartition(2)
    store_table(rows, "sorted_rows", partition_by=["part"], sort_by=["value"])
    files = {}
    for name, value in read_stored(spark, "sorted_rows").selectExpr("input_file_name()", "value").collect():
        files.setdefault(name, []).append(value)
    assert len(files) > 2 and all(values == sorted(values) for values in files.values())


def test_times_need_no_seconds(spark):
    from eventlens.functions.dates import acled_date

    texts = ["2026-03-01T23:30-05:00", "2026-03-01T23:30:10-05:00", "2026-03-01T23:30:10.25Z", "2026-03-01T23:30Z", "2026-03-01T23"]
    rows = spark.createDataFrame([(text,) for text in texts], "text string").select(acled_date("text").cast("string"))
    assert [row[0] for row in rows.collect()] == ["2026-03-02", "2026-03-02", "2026-03-01", "2026-03-01", None]
