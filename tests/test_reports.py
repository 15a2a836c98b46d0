"""Frequent tags, fields of chat events and review sheets against plain Python on the same tables."""

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tidepool.operators import social as so
from tidepool.plans import sentiment, social
from tidepool.sources.tables import read_table


def check_frequent(found, exact, share):
    """``found`` has (day, tag, n, total) rows and ``exact`` a Counter of tags per day."""
    rows = {(r.day, r.tag): r for r in found.collect()}
    for day, counts in exact.items():
        total = sum(counts.values())
        for tag, n in counts.items():
            row = rows.pop((day, tag), None)
            assert row is not None or n < share * total
            assert row is None or (n >= share * total / 2 and row.total == total and abs(row.n - n) <= share * total / 2)
    assert not rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_frequent_tags_of_days_and_of_all_days(spark, data_root, scratch, scale):
    folder = os.path.join(data_root, scale)
    exact = {}
    for row in so.lower_tags_by_day(read_table(spark, folder, "posts")).collect():
        exact.setdefault(row.day, Counter())[row.tag] += 1
    path = os.path.join(scratch, "summaries")
    check_frequent(social.frequent_tags_daily(spark, folder, output=path), exact, 0.01)
    whole = so.frequent_tags(so.combine_tag_summaries(spark.read.parquet(path), F.lit("all")), 0.01)
    check_frequent(whole, {"all": sum(exact.values(), Counter())}, 0.01)


def test_frequent_tags_among_very_many(spark):
    rare = spark.range(200_000).select(F.lit("d").alias("day"), F.concat(F.lit("#r"), "id").alias("tag"))
    common = spark.range(2100).select(F.lit("d").alias("day"), F.lit("#often").alias("tag"))
    summary = so.summarise_tags(rare.union(common).repartition(8), 0.01)
    [row] = so.frequent_tags(summary, 0.01).collect()
    assert row.tag == "#often" and row.total == 202_100 and abs(row.n - 2100) <= 1010


def plain_fields(payloads):
    fields, types, bad = Counter(), Counter(), 0
    names = {str: "string", bool: "boolean", type(None): "null", list: "array", dict: "object", int: "number", float: "number"}
    for payload in payloads:
        try:
            event = json.loads(payload)
        except ValueError:
            event = None
        if not isinstance(event, dict):
            bad += 1
            continue
        kind = event.get("type") if isinstance(event.get("type"), str) else None
        types[kind] += 1
        waiting = [("", event)]
        while waiting:
            path, value = waiting.pop()
            for name, inner in value.items():
                fields[kind, path + name, names[type(inner)]] += 1
                if isinstance(inner, dict):
                    waiting.append((f"{path}{name}.", inner))
    rows = {(*key, n, types[key[0]]) for key, n in fields.items()}
    return rows | ({(None, None, "unreadable", bad, bad)} if bad else set())


def test_review_sheet(spark, data_root):
    folder = os.path.join(data_root, "odd")
    labels = {r.post_id: r.label for r in sentiment.detect_sentiment(spark, folder).collect()}
    texts = {r.post_id: r.text for r in read_table(spark, folder, "posts").collect()}
    sheet = sentiment.sentiment_review_sheet(spark, folder, n=20).collect()
    assert Counter(r.label for r in sheet) == {label: min(20, n) for label, n in Counter(labels.values()).items()}
    assert all(labels[r.post_id] == r.label and texts[r.post_id] == r.text for r in sheet)
    assert len({r.post_id for r in sheet}) == len(sheet)
    drawn = lambda **options: {r.post_id for r in sentiment.sentiment_review_sheet(spark, folder, n=20, **options).collect()}
    assert drawn() == {r.post_id for r in sheet} != drawn(seed=2)
