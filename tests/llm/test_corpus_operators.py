import glob
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tidepool.llm import decontamination, line_dedup, mixing, page_text, queries, sharding, simhash
from tidepool.llm.batches import BATCH_BYTES
from tidepool.llm.components import connected_components
from tidepool.session import work_root


def smallest_reached(links):
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b), near[b].add(a)
    out = {}
    for node in sorted(near):
        stack = [node] if node not in out else []
        while stack:
            x = stack.pop()
            if x not in out:
                out[x] = node
                stack.extend(near[x])
    return out


def test_components(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(30)] + [(rng.randint(100, 160), rng.randint(100, 160)) for _ in range(35)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == smallest_reached([(a, b) for a, b in links if a != b])


def test_near_fingerprints_equal_all_pairs(spark):
    rng = random.Random(7)
    values = set()
    for _ in range(25):
        base = rng.getrandbits(64)
        for _ in range(8):
            value = base
            for bit in rng.sample(range(64), rng.randint(0, 4)):
                value ^= 1 << bit
            values.add(simhash._signed(value))
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for distance in (0, 1, 3, 4):
        found = {(r.a, r.b) for r in simhash.near_fingerprints(table, distance).collect()}
        mask = (1 << 64) - 1
        assert found == {(a, b) for a in values for b in values if a < b and ((a ^ b) & mask).bit_count() <= distance}


def test_near_duplicate_groups(odd_documents, no_documents):
    groups = Counter((r.doc_id, r.component_id) for r in simhash.near_duplicates(odd_documents).collect())
    assert groups[(2, 1)] == 1 and groups[(9, 9)] == 2 and groups[(6, 4)] == 1 and groups[(None, None)] == 1 and groups[(None, 4)] == 1
    kept = simhash.drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 3, 4, 7, 8, 9, None])
    assert simhash.drop_near_duplicates(no_documents).count() == 0


def test_one_row_of_each_group_stays(spark):
    one, two, three = (" ".join(f"{word}{i}" for i in range(40)) for word in ("red", "green", "blue"))
    rows = [(5, one, "a"), (5, two, "a"), (5, two, "b"), (7, one, "a"), (None, three, "a"), (None, three, "b"), (None, two, "c"),
            (8, three + " more", "a"), (9, "", "a"), (None, None, "a")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, `group` string")
    kept = simhash.drop_near_duplicates(documents, max_distance=0)
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted(
        [(5, one), (5, two), (0, three), (8, three + " more"), (9, "")])


PASSAGE = "Which of these rivers flows through four capitals, and in which of them does it meet the Sava?"


def test_benchmark_items_exact_edited_and_absent(spark, odd_documents, no_documents):
    edited = PASSAGE.replace("rivers", "river").upper().replace(" ", "\n ")
    texts = [f"Intro text. {PASSAGE} More.", f"x {edited} y", PASSAGE[:50], PASSAGE, None, "", "Which of these flows through them?"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, PASSAGE), (2, None), (None, "no id"), (3, "short"), (4, PASSAGE)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(documents, benchmark).collect()}
    assert set(found) == {(d, i) for d in (0, 1, 3) for i in (1, 4)}
    hit = found[(0, 1)]
    assert texts[0][hit.start_char:hit.end_char] == PASSAGE[:-1] and hit.edits == 0 and found[(1, 1)].edits == 1
    assert {r.doc_id for r in decontamination.drop_leaking(documents, benchmark).collect()} == {2, 4, 5, 6}
    assert decontamination.find_leaks(odd_documents, benchmark.limit(0)).count() == 0
    assert decontamination.drop_leaking(odd_documents, benchmark).columns == odd_documents.columns
    assert decontamination.find_leaks(no_documents, benchmark).count() == 0


def test_shared_pieces_of_repetitive_texts_are_counted_in_parts(monkeypatch):
    block = decontamination.index_items([(1, "0" * 30), (2, "ab" * 20), (3, PASSAGE)], 0.06)
    points = decontamination.normalised("0" * 50 + " " + "ab" * 25 + " " + PASSAGE)[0]
    hashes = decontamination.gram_hashes(points)
    slot = np.minimum(np.searchsorted(block.grams, hashes), len(block.grams) - 1)
    at = np.flatnonzero(block.grams[slot] == hashes)
    expected = Counter()
    for i, item in enumerate(block.items):
        for a in range(len(points) - decontamination.GRAM + 1):
            for b in range(len(item) - decontamination.GRAM + 1):
                if np.array_equal(points[a:a + decontamination.GRAM], item[b:b + decontamination.GRAM]):
                    band = (a - b + block.longest) // int(block.budgets[i] + 1)
                    expected.update([(i << 40) + band, (i << 40) + band + 1])
    for size in (1, 7, 1 << 20):
        monkeypatch.setattr(decontamination, "MATCHES", size)
        bands, counts = decontamination.count_bands(at, slot[at], block)
        assert dict(zip(bands.tolist(), counts.tolist())) == expected


def test_targets_and_quotas():
    assert mixing.share_targets([10, 10, 100], [5, 2, 1], 60, 2) == [20, 20, 20]
    quotas = np.array([7, 0, 40, 3])
    dealt = mixing.split_quotas(quotas, 8, np.random.default_rng(1))
    assert (dealt.sum(axis=0) == quotas).all() and np.ptp(dealt.sum(axis=1)) <= 3


def test_mix_meets_targets(spark, odd_documents, no_documents):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.randint(1, 60)), f"s{i % 4}" if i % 5 else None) for i in range(800)]
    sizes = mixing.word_counts(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    take = lambda: sorted((r.row.source or "~", r.row.doc_id, r.row.size, r.target, tuple(r.shards))
                          for r in mixing.plan_mix(sizes).apply(sizes).collect())
    rows = take()
    assert rows == take()
    taken, targets = Counter(), {}
    for source, _, size, target, shards in rows:
        assert len(shards) <= 2 and all(0 <= s < 8 for s in shards)
        taken[source] += size * len(shards)
        targets[source] = target
    assert len(rows) == 800 and all(abs(taken[s] - t) <= 0.01 * t for s, t in targets.items())
    mixed = mixing.mix_documents(odd_documents)
    assert mixed.columns == odd_documents.columns and mixed.count() > 0
    assert mixing.mix_documents(no_documents).count() == 0


def test_mix_meets_targets_beside_a_long_document(spark):
    """One document holds a quarter of its source, wherever the cut falls."""
    rows = [(i, "hot" if i < 1000 else "other", 10 + i % 7) for i in range(3000)] + [(5000, "hot", 4300)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    for seed in range(12):
        mixed = mixing.plan_mix(sizes, weights=(1, 4), share=0.6, seed=seed).apply(sizes)
        for row in mixed.groupBy("row.source", "target").agg(F.sum(F.col("row.size") * F.size("shards")).alias("taken")).collect():
            assert row.target - 10 < row.taken <= row.target


def test_shards_have_equal_bytes_and_gapless_slots(spark, odd_documents, no_documents):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 1500, "copy").otherwise(
        F.repeat(F.lit("x"), (F.col("id") % 90).cast("int"))).alias("text"))
    size = F.length("text") + 1
    found = sharding.number_rows(sharding.shard_rows(rows, sharding.text_order_key(), size, 8)).collect()
    total = sum(len(r.text) + 1 for r in found)
    for shard in range(8):
        own = [r for r in found if r.shard == shard]
        assert abs(sum(len(r.text) + 1 for r in own) - total / 8) < 0.01 * total / 8 + 91
        assert sorted(r.slot for r in own) == list(range(len(own)))
    assert len(found) == 4000
    for table in (odd_documents, no_documents):
        sharded = sharding.shard_rows(table, sharding.text_order_key(), F.length("text"), 3)
        assert sharded.columns == odd_documents.columns and sharded.count() == table.count()
    upper = sharding.shard_rows(odd_documents.withColumnRenamed("shard", "SHARD"), sharding.text_order_key(), F.length("text"), 3)
    assert upper.columns == odd_documents.columns


def test_rows_equal_in_everything_spread_over_the_shards(spark):
    rows = spark.range(4000).select(F.when(F.col("id") < 1500, 7).otherwise(F.col("id")).alias("doc_id"), F.when(
        F.col("id") < 1500, "copy").otherwise(F.concat(F.lit("t"), (F.col("id") % 900 + 100).cast("string"))).alias("text"))
    sharded = sharding.shard_rows(rows, sharding.text_order_key(), F.length("text") + 1, 8)
    sizes = [r.n for r in sharded.groupBy("shard").agg(F.sum(F.length("text") + 1).alias("n")).collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 0.03 * sum(sizes) / 8


def test_shards_hold_whole_documents(spark, odd_documents, scratch):
    odd_documents.drop("size", "shard").write.parquet(f"{scratch}/documents.parquet")
    written = lambda: set(glob.glob(f"{work_root(spark).removeprefix('file:')}/tidepool/sharded/*"))
    before = written()
    digest = queries.byte_balanced_shards(spark, scratch)
    (folder,) = written() - before
    kept = spark.read.parquet(folder).select("doc_id", "text", "lang", "source")
    assert sorted(map(str, kept.collect())) == sorted(map(str, odd_documents.select(kept.columns).collect()))
    assert sorted(map(str, digest.select("doc_id", "size").collect())) == sorted(map(str, odd_documents.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("size")).collect()))


def test_boilerplate_lines(spark, odd_documents, no_documents):
    rows = [(i, f"Subscribe now\nstory {i}\n\nshared by two" if i < 2 else f"Subscribe now \nstory {i}\n", "a") for i in range(10)]
    rows += [(20, "Subscribe now\nlone page", "b"), (21, "Subscribe now", None), (22, None, "a")]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in line_dedup.drop_boilerplate_lines(pages, max_ratio=0.5).collect()}
    assert found[0].text == "story 0\n\nshared by two" and found[0].n_dropped == 1 and found[5].text == "story 5\n"
    assert found[20].n_dropped == found[21].n_dropped == 0 and found[22].text is None and found[22].n_lines == 0
    assert line_dedup.drop_boilerplate_lines(odd_documents).count() == odd_documents.count()
    assert line_dedup.drop_boilerplate_lines(no_documents).count() == 0


def test_common_lines_equal_the_alignment_table():
    rng = random.Random(4)
    for _ in range(200):
        a, b = (rng.choices("abcdef", k=rng.randint(0, 12)) for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        found = sorted(page_text.common_lines(a, b))
        rest = iter(b)
        assert len(found) == table[-1][-1] and all(a[i] in rest for i in found)


def test_main_text_of_pages(spark):
    # Pages made up for the test.
    article = ("<html><head><title>T</title><script>var t='</p>'</script></head><body><header>Site</header><nav><a>Menu</a></nav>"
               "<div class='cookie-notice'>We use <b>cookies</b></div><article><header><h1>Head &amp; line</h1></header>"
               "<p>One <b>bold</b>\n word<br>next<p>Two<div class=comments>nice!</div></article><aside>More</aside><footer>End</footer>")
    plain = "<div>Welcome to our site</div><p>Story {}</p><div>All rights reserved</div>"
    rows = [(1, "http://a.example/x/1", article), (2, "http://b.example/x/1", plain.format("one")),
            (3, "http://b.example/x/2", plain.format("two")), (4, None, None), (5, "http://c.example/", "just text < 5 & more"),
            (6, None, "<p>no url</p>"), (None, "http://d.example", "<p>no id</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        found = {r.page_id: r for r in page_text.extract_main_text(pages).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert found[1].text == "Head & line\nOne bold word next\nTwo" and found[1].n_chars == len(found[1].text)
    assert (found[2].text, found[3].text) == ("Story one", "Story two")
    assert (found[4].text, found[5].text, found[6].text, found[None].text) == ("", "just text < 5 & more", "no url", "no id")
    assert page_text.extract_main_text(pages.limit(0)).count() == 0


def test_long_texts_reach_python_workers_a_few_at_a_time(spark, odd_documents):
    texts = spark.range(0, 10_000, 1, 1).select(F.repeat(F.lit("ab"), 2000).alias("text"))
    held = F.pandas_udf(lambda batch: pd.Series([int(batch.str.len().sum())] * len(batch)), "long")
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    for operator in (simhash.near_duplicates, lambda docs: decontamination.drop_leaking(docs, docs.selectExpr("doc_id as item_id", "text"))):
        spark.conf.unset(setting)
        operator(odd_documents)
        assert texts.select(held("text").alias("held")).agg(F.max("held")).first()[0] <= BATCH_BYTES + 4000
