"""Chat events, clustering, the keyed table, topics and courses on small rows."""

from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F
from tidepool.operators import clustering as cl
from tidepool.operators import courses as cs
from tidepool.operators import keyed as kv
from tidepool.operators import topics as tp
from tidepool.plans import clustering as clusters
from tidepool.plans.clustering import repeatable_sample
from tidepool.sources.tables import COURSES, KV_STORE, KV_WRITES, TOPIC_RECORDS

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def test_bigrams_and_buckets(spark):
    texts = spark.createDataFrame([(1, ""), (2, "a"), (3, "abab"), (4, "é😀x")], "line_id long, text string")
    got = {r.line_id: r.bigrams for r in cl.char_bigrams(texts).collect()}
    assert got == {1: [], 2: ["a"], 3: ["ab", "ba", "ab"], 4: ["é😀", "😀x"]}
    counts = {(r.line_id, r.bucket): r.n for r in cl.hashed_term_counts(texts).collect()}
    assert counts[(3, 683)] == 2 and counts[(3, 220)] == 1
    assert not any(k[0] == 1 for k in counts)


def test_kmeans_separates_and_assigns_nearest(spark):
    texts = spark.createDataFrame(
        [(i, "aaaa aaaa aaaa") for i in range(10)] + [(10 + i, "zzzz yyyy zzzz") for i in range(10)]
        + [(20 + i, "qwqwqwqw") for i in range(10)] + [(99, "")], "line_id long, text string")
    model = cl.train_clusters(texts, k=3, seed=3)
    centers = cl.model_centers(model)
    labelled = {r.line_id: r.cluster for r in cl.assign_nearest(texts, centers).collect()}
    assert len({labelled[i] for i in range(10)}) == 1
    assert len({labelled[0], labelled[10], labelled[20]}) == 3
    sizes = {r.cluster: r.size for r in cl.centers_table(centers, texts).collect()}
    assert sum(sizes.values()) == 31 and all(v > 0 for v in sizes.values())


def write_texts(spark, folder):
    rows = [(i, ("aaaa", "zzzz yyyy", "qwqwqw")[i % 3] * (1 + i % 2)) for i in range(60)]
    spark.createDataFrame(rows, "line_id long, text string").write.parquet(f"{folder}/training_texts.parquet")


def test_nearest_center_needs_no_python_workers(spark, capsys):
    texts = spark.createDataFrame([(i, t) for i, t in enumerate(["", None, "a", "abab", "xyz" * 40, "é€😀"])], "line_id long, text string")
    centers = np.random.default_rng(5).random((3, 1000)) * 2
    labelled = cl.assign_nearest(texts, centers.tolist())
    vectors = texts.select("line_id", cl.bucket_count_array(F.col("text")).alias("v")).collect()
    assert {r.line_id: r.cluster for r in labelled.collect()} == {
        r.line_id: int(np.argmin(((np.array(r.v) - centers) ** 2).sum(axis=1))) for r in vectors}
    labelled.explain()
    assert "Python" not in capsys.readouterr().out


def test_bigram_vectors_need_no_python_workers(spark, capsys):
    texts = spark.createDataFrame([("",), (None,), ("a",), ("abab" * 30,)], "text string")
    vectors = cl.with_features(texts)
    for row in vectors.withColumn("v", cl.bucket_count_array(F.col("text"))).collect():
        assert row.features.toArray().tolist() == row.v
    vectors.explain()
    assert "Python" not in capsys.readouterr().out


def test_sampled_predictions_need_no_python_workers(spark, scratch, capsys):
    write_texts(spark, scratch)
    sampled = clusters.sample_cluster_predictions(spark, scratch, fraction=0.5)
    assert 0 < sampled.count() < 60
    sampled.explain()
    assert "Python" not in capsys.readouterr().out


def test_terms_of_saved_clusters_need_no_python_workers(spark, scratch, capsys):
    write_texts(spark, scratch)
    terms = clusters.cluster_terms(spark, scratch)
    assert {r.word for r in terms.collect()} >= {"zzzz", "aaaa"}
    terms.explain()
    assert "Python" not in capsys.readouterr().out


def test_assign_ties_go_to_lowest_cluster(spark):
    texts = spark.createDataFrame([(1, "")], "line_id long, text string")
    centers = [[1.0] + [0.0] * 999, [1.0] + [0.0] * 999, [0.0] * 999 + [1.0]]
    assert cl.assign_nearest(texts, centers).collect()[0].cluster == 0


def test_repeatable_sample(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "line_id")
    a = repeatable_sample(df, 0.1, 7)
    b = repeatable_sample(df.repartition(5), 0.1, 7)
    assert sorted(r.line_id for r in a.collect()) == sorted(r.line_id for r in b.collect())
    assert abs(a.count() - 2000) <= 200


def test_upsert_example(spark):
    store = spark.createDataFrame([("a", 1), ("b", 2)], KV_STORE)
    writes = spark.createDataFrame([(1, T0, "a", None), (2, T0, "b", 5), (3, T0, "c", 7), (4, T0, "d", None),
                                    (5, T0, "A", 9)], KV_WRITES)
    merged = kv.upsert(store, writes)
    assert sorted(merged.collect()) == sorted([("a", 1), ("b", 5), ("c", 7), ("d", None), ("A", 9)])
    again = kv.upsert(merged, writes)
    assert sorted(again.collect()) == sorted(merged.collect())


def test_last_write_wins_by_time_then_id(spark):
    t1 = datetime(2026, 3, 3, tzinfo=timezone.utc)
    writes = spark.createDataFrame([(1, t1, "k", 1), (3, T0, "k", 3), (2, t1, "k", 2), (4, t1, "k", None)], KV_WRITES)
    assert kv.last_writes(writes).collect()[0].last_value == 2


def test_column_stats(spark):
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate([1, 2, 3, 4, None])], KV_STORE)
    r = kv.column_stats(df).collect()[0]
    assert (r.n, r.mean, round(r.stdev, 6), r.max_value, r.min_value) == (4, 2.5, 1.118034, 4, 1)
    empty = kv.column_stats(spark.createDataFrame([("x", None)], KV_STORE)).collect()[0]
    assert (empty.n, empty.mean, empty.stdev, empty.max_value) == (0, None, None, None)


def test_message_values_decode_like_python(spark):
    raw = [b"ok", b"\xff\xfe", b"a\xc3", b"", None, "é".encode()]
    recs = spark.createDataFrame([("t", 0, i, None, v, T0, 0) for i, v in enumerate(raw)], TOPIC_RECORDS)
    got = {r.offset: r.value for r in tp.message_values(recs).collect()}
    assert got == {i: (v.decode("utf-8", "replace") if v is not None else None) for i, v in enumerate(raw)}


def test_course_fee_floor_and_round_trip(spark):
    rows = [(1, " Spark ", 4000.0, "Mumbai", 2), (2, "Ünï", 5000.0, "mumbai", None),
            (3, "x", 7000.0, "Mumbai", 3), (4, "y", None, None, 1), (4, "y", None, None, 1),
            (5, "z", 5000.5, "Mumbai ", 1), (6, "w", -0.0, "Mumbai", 1)]
    df = spark.createDataFrame(rows, COURSES)
    assert [r.fee_floor for r in cs.fee_floor(df).orderBy("id").collect()] == [5000.0, 5000.0, 7000.0, 5000.0, 5000.0, 5000.5, 5000.0]
    df.createOrReplaceTempView("courses_units")
    assert sorted(cs.fee_floor_sql(spark, "courses_units").collect()) == sorted(cs.fee_floor(df).collect())
    assert sorted(cs.venue_report(df).collect()) == sorted(cs.venue_report_sql(spark, "courses_units").collect())
    assert [r.name for r in cs.venue_report(df).collect()] == ["x"]
    back = cs.unpack_records(cs.pack_records(df))
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_keyed_writes_can_be_applied_again(spark, data_root, scratch):
    from tidepool.plans import keyed
    folder, path = f"{data_root}/sf0.001", f"{scratch}/store"
    first = sorted(keyed.keyed_upsert(spark, folder, path).collect())
    assert first and sorted(keyed.keyed_upsert(spark, folder, path).collect()) == first
    assert keyed.latest_version(spark, path) == 2


def test_venue_report_forms_agree(spark, data_root):
    from tidepool.operators import courses as cs
    courses = spark.read.parquet(f"{data_root}/sf0.001/courses.parquet")
    courses.createOrReplaceTempView("course_rows")
    key = lambda row: tuple(map(str, row))
    assert sorted(cs.venue_report(courses, cs.DEFAULT_MIN_FEE, cs.DEFAULT_VENUE).collect(), key=key) == sorted(
        cs.venue_report_sql(spark, "course_rows", cs.DEFAULT_MIN_FEE, cs.DEFAULT_VENUE).collect(), key=key)


@pytest.mark.parametrize("texts", [["aa"], ["aa", "aa", "bc"], ["", "aa", "bc", "xyz"]])
def test_models_of_few_texts_save_again_and_load(spark, scratch, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "line_id long, text string")
    path = f"{scratch}/model"
    for version in (1, 2):
        model = cl.train_clusters(rows)
        assert cl.latest_model(spark, cl.save_clusters(model, path)) == version
    centers = cl.model_centers(cl.load_clusters(path))
    assert centers == cl.model_centers(model) and len(centers) == 3
    sizes = {r.cluster: r.size for r in cl.centers_table(centers, rows).collect()}
    assert sorted(sizes) == [0, 1, 2] and sum(sizes.values()) == len(texts)
    assert sum(size > 0 for size in sizes.values()) == min(3, len(set(texts)))


def test_loading_without_a_model_fails(spark, scratch):
    with pytest.raises(FileNotFoundError):
        cl.load_clusters(f"{scratch}/none")


def test_cluster_terms_match_a_plain_count(spark):
    texts = [(0, "Red apple  apple"), (0, "red pear"), (1, "blue sky"), (1, "blue RED"), (1, ""), (2, "sky")]
    rows = spark.createDataFrame(texts, "cluster int, text string")
    words = [(c, {w.lower() for w in t.split(" ") if w}) for c, t in texts]
    want = []
    for cluster in (0, 1, 2):
        own, others = [w for c, w in words if c == cluster], [w for c, w in words if c != cluster]
        found = []
        for word in set().union(*own):
            n, rest = sum(word in w for w in own), sum(word in w for w in others)
            found.append((-(n / len(own) - rest / len(others)), word, n, n + rest))
        want += [(cluster, i + 1, word, pytest.approx(-lift), n, total)
                 for i, (lift, word, n, total) in enumerate(sorted(found)[:2])]
    assert [tuple(r) for r in cl.cluster_terms(rows, 2).orderBy("cluster", "rank").collect()] == want


def test_latest_values_keep_deletions_in_any_order(spark, scratch):
    from tidepool.operators.topics import latest_records
    records = [("t", "k", "a", 0, 1, T0), ("t", "k", None, 0, 2, T0), ("t", "j", None, 0, 3, T0), ("t", "j", "", 1, 3, T0),
               ("t", None, "x", 0, 4, T0)]
    schema = "topic string, key string, value string, partition int, offset long, timestamp timestamp"
    parts = [latest_records(spark.createDataFrame([r], schema)) for r in reversed(records)]
    merged = parts[0]
    for part in parts[1:]:
        merged = latest_records(merged.union(part))
    assert {(r.key, r.value) for r in merged.collect()} == {("k", None), ("j", "")}


def test_messages_reach_a_topic_writer(spark, scratch):
    from tidepool import sinks
    messages = spark.createDataFrame([("t", None, "a,b"), ("t", None, "a,b")], "topic string, key string, value string")
    for _ in range(2):
        sinks.topic_sink(messages, {"path": f"{scratch}/topic"}, fmt="parquet")
    assert spark.read.parquet(f"{scratch}/topic").count() == 4
