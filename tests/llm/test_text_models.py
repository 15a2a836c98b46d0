import math
import random
import tracemalloc
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tidepool.llm import language_id, line_quality, neural_lm, token_counts

ENGLISH = "the house and the garden were quiet when they came back from the market with bread and milk"
GERMAN = "das Haus und der Garten waren still als sie mit Brot und Milch vom Markt zurueck kamen"


def language_model(spark):
    rows = [("en", ENGLISH), ("de", GERMAN), (None, ENGLISH), ("en", None)]
    return language_id.train_languages(spark.createDataFrame(rows * 5, "lang string, text string"))


def test_languages_and_mixtures(spark, odd_documents, no_documents):
    model = language_model(spark)
    assert model.languages == ["de", "en"]
    found = language_id.identify([ENGLISH, GERMAN, f"{ENGLISH} {GERMAN}", None, "", "12 !?"], model)
    assert found["lang"].tolist()[:2] == ["en", "de"] and set(found["lang"][3:]) == {"und"}
    assert sorted(found["languages"][2]) == ["de", "en"] and 0.3 < found["shares"][2][1] < 0.7
    assert len(found["languages"][0]) == 1 and found["score"].between(0, 1).all()
    kept = language_id.keep_identified(odd_documents, model)
    assert kept.columns == odd_documents.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 2, 3, 8, 9, 9, None])
    assert language_id.train_languages(no_documents).languages == []
    assert language_id.identify(["text"], language_id.train_languages(no_documents))["lang"][0] == "und"


def test_mixtures_and_texts_without_a_model_are_kept(spark, odd_documents, no_documents):
    third = "la maison et le jardin etaient calmes quand ils sont revenus du marche avec du pain et du lait"
    rows = [("en", ENGLISH), ("de", GERMAN), ("fr", third)] * 5
    model = language_id.train_languages(spark.createDataFrame(rows, "lang string, text string"))
    mixed = " ".join([ENGLISH, GERMAN, third])
    assert language_id.identify([mixed], model)["share"][0] < 0.5
    assert language_id.keep_identified(spark.createDataFrame([(mixed,)], "text string"), model).count() == 1
    kept = language_id.keep_identified(odd_documents, language_id.train_languages(no_documents))
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 2, 3, 8, 9, 9, None])


def best_count(word, pieces, unknown):
    """Token counts of the best segmentations, over all ways to cut the word."""
    ways = []

    def cut(at, score, n):
        if at == len(word):
            ways.append((score, n))
        for end in range(at + 1, len(word) + 1):
            if word[at:end] in pieces:
                cut(end, score + pieces[word[at:end]], n + 1)
            if end == at + 1:
                cut(end, score + unknown, n + len(word[at:end].encode()))

    cut(0, 0.0, 0)
    top = max(score for score, _ in ways)
    return {n for score, n in ways if math.isclose(score, top)}


def test_token_counts_equal_all_segmentations(spark):
    rng = random.Random(3)
    pieces = {"".join(rng.choices("abcé", k=rng.randint(1, 4))): -rng.uniform(1, 9) for _ in range(40)}
    for trie in (token_counts.PrefixTrie(pieces), token_counts.PrefixTrie(pieces, max_nodes=5)):
        for _ in range(300):
            word = "".join(rng.choices("abcéx", k=rng.randint(1, 9)))
            assert trie.count(word) in best_count(word, pieces, trie.unknown)
    long_word = "ab" * 5000
    assert token_counts.PrefixTrie({"ab": -1.0}).count(long_word) == 5000
    texts = spark.createDataFrame([("▁ab ab",), (None,), ("",)], "text string")
    counts = texts.select(token_counts.token_count_of(F.col("text"), {"▁": -1.0, "ab": -1.0}).alias("c")).select("c.*")
    assert [tuple(r) for r in counts.collect()] == [(2, 5), (0, 0), (0, 0)]


def test_viterbi_equals_all_sequences():
    rng = np.random.default_rng(1)
    sizes = np.array([1, 4, 2, 6])
    scores, steps = rng.normal(size=sizes.sum()), rng.normal(size=(2, 2))
    labels = line_quality.viterbi(scores, steps, sizes)
    start = 0
    for n in sizes:
        value = lambda seq: sum(s * x for s, x in zip(seq, scores[start:start + n])) + sum(steps[a, b] for a, b in zip(seq, seq[1:]))
        best = max((tuple(int(b) for b in f"{i:0{n}b}") for i in range(2 ** n)), key=value)
        assert tuple(labels[start:start + n]) == best
        start += n


def test_quality_counts_and_verdict(spark, odd_documents):
    assert line_quality.repeated_words(b"a b c d e x a b c d e".split()) == 10
    assert line_quality.repeated_words(b"a a a a a a".split()) == 6
    # Made-up junk: words glued to symbols, as broken pages have them.
    good = [f"{ENGLISH} number {i}.\nThen it rained for {i} days." for i in range(20)]
    bad = [" | ".join(f"w{i}x{j}### $$$" for j in range(12)) for i in range(20)]
    documents = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    labels = documents.select("doc_id", (F.col("doc_id") < 20).cast("int").alias("quality"))
    model = line_quality.train_lines(documents, labels)
    found = line_quality.judge([good[3], bad[3], None, "", "a b\n\na b\nc"], model, 0.5)
    assert found["kept"].tolist() == [True, False, False, False, False]
    assert found.loc[4, ["n_words", "word_chars", "n_dup_lines"]].tolist() == [5, 5, 1]
    judged = odd_documents.select(line_quality.quality_of(F.col("text"), model).alias("q")).select("q.*")
    assert judged.count() == odd_documents.count()


def test_lines_are_told_apart_within_a_text():
    """Only whole texts are labelled, and most bad ones hold a good line as well."""
    rng = random.Random(6)
    plain = lambda: " ".join(rng.choices(ENGLISH.split(), k=rng.randint(6, 14))) + "."
    # Made-up junk: words glued to symbols, as broken pages have them.
    junk = lambda: " | ".join(f"{word}###" for word in rng.choices(ENGLISH.split(), k=rng.randint(6, 14)))
    good = [[plain() for _ in range(4)] for _ in range(60)]
    bad = [[junk(), junk(), plain(), junk()] if i % 3 else [junk()] * 2 for i in range(60)]
    lines = [line_quality.line_features("\n".join(text))[:2] for text in good + bad]
    model = line_quality.fit(lines, [1] * 60 + [0] * 60)
    mixed = [junk(), junk(), junk(), plain(), plain()]
    found = line_quality.judge(["\n".join(mixed), "\n".join(mixed[3:]), "\n".join(mixed[:3])], model, 0.5)["content_share"]
    words = [len(line.split()) for line in mixed]
    assert math.isclose(found[0], sum(words[3:]) / sum(words)) and found[1] == 1 and found[2] == 0


def test_language_model_scores(spark, odd_documents, no_documents):
    texts = [f"{ENGLISH} {i % 7}" for i in range(60)]
    training = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in neural_lm.score_texts(training.union(spark.createDataFrame(
        [(100, None), (101, "Unseen WORDS")], "doc_id long, text string")), training).collect()}
    counts = Counter(w for t in texts for w in neural_lm.tokens_of(t))
    total, distinct = sum(counts.values()), len(counts)
    expected = lambda text: sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in neural_lm.tokens_of(text))
    for doc_id, text in [(0, texts[0]), (100, None), (101, "Unseen WORDS")]:
        assert math.isclose(rows[doc_id].base_score, expected(text), rel_tol=1e-6)
    assert rows[101].n_known == 1 and rows[101].n_tokens == 3 and rows[0].train_tokens == total
    assert neural_lm.score_texts(odd_documents, no_documents).count() == odd_documents.count()


def test_neural_scores_beat_counts_on_held_out_text(spark):
    running = spark.range(400).select(F.repeat(F.lit(ENGLISH + " "), 40).alias("text")).coalesce(1)
    held_out = spark.createDataFrame([(1, f"{ENGLISH} {ENGLISH}")], "doc_id long, text string")
    row = neural_lm.score_texts(held_out, running).first()
    assert row.score > row.base_score + 5


def test_next_token_probabilities_sum_to_one():
    words = neural_lm.vocabulary([(neural_lm.END, 9), (b"a", 5)], {neural_lm.word_class(neural_lm.END): (9, 1), neural_lm.word_class(b"a"): (5, 1)})
    near, far, normaliser = neural_lm.LogBilinear(words.class_sizes).tables()
    assert math.isclose(np.exp(near[3] + far[8] - normaliser[3, 8]).sum(), 1, rel_tol=1e-4)


def test_probabilities_of_words_within_classes_sum_to_one():
    frequent = [(b"w%d" % i, 5000 - i) for i in range(3000)]
    totals = Counter()
    for word, n in frequent:
        totals[neural_lm.word_class(word)] += n
    words = neural_lm.vocabulary(frequent, {i: (n, 30) for i, n in totals.items()})
    model, rng = neural_lm.LogBilinear(words.class_sizes, words.trees), np.random.default_rng(2)
    n_outputs = len(words.trees.tops)
    assert n_outputs == neural_lm.N_CLASSES + 3000
    for _ in range(5):
        model.learn(rng.integers(0, n_outputs, 2000), rng)
    table = model.context_normalisers()
    assert np.allclose(table, model.tables()[2], atol=1e-4)
    for context in ([3, 8], [n_outputs - 1, 8], [2100, 2900]):
        stream = np.array([[*context, i] for i in range(n_outputs)]).ravel()
        assert math.isclose(np.exp(model.log_probabilities(stream, table)[::3]).sum(), 1, rel_tol=1e-3)


def test_normalisers_are_kept_for_contexts_seen_before(monkeypatch):
    rng = np.random.default_rng(3)
    sizes = np.ones(neural_lm.N_OUTPUTS)
    tops = np.concatenate((np.arange(neural_lm.N_OUTPUTS), np.full(50, neural_lm.N_WORDS)))
    model = neural_lm.LogBilinear(sizes, neural_lm.class_trees(tops, np.ones(len(tops))))
    model.own[:] = rng.normal(0, 1, model.own.shape)
    for scale in (1, 300):
        guess = rng.normal(0, scale, (40, neural_lm.DIMENSIONS)).astype(np.float32)
        scores = guess.astype(float) @ model.target.T.astype(float) + model.bias
        assert np.allclose(model.normalisers(guess), np.logaddexp.reduce(scores, axis=1), rtol=1e-4, atol=1e-4)
    stream, table, recent = rng.integers(0, len(tops), 5000), model.context_normalisers(), neural_lm.recent_contexts()
    asked, compute = [], model.normalisers
    monkeypatch.setattr(model, "normalisers", lambda guess: asked.append(len(guess)) or compute(guess))
    first, second = (model.log_probabilities(stream, table, recent) for _ in range(2))
    assert np.allclose(first, second, atol=1e-5) and np.allclose(first, model.log_probabilities(stream, table), atol=1e-5)
    assert asked[1] < asked[0] / 10 and asked[2] == asked[0]


def test_trained_model_reaches_the_driver_in_little_memory(spark):
    words = [b"w%d" % i for i in random.Random(6).sample(range(20_000), 20_000)]
    totals = Counter(neural_lm.word_class(word) for word in words)
    known = neural_lm.vocabulary([(word, 40) for word in words], {i: (40 * n, n) for i, n in totals.items()})
    texts = spark.createDataFrame([(b" ".join(words).decode(),)] * 2, "text string").coalesce(1)
    setting = "spark.sql.execution.arrow.pyspark.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    tracemalloc.start()
    try:
        model = neural_lm.train_model(texts, known)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
        spark.conf.set(setting, before)
    assert len(model.own) > 30_000 and model.own.any(axis=1).mean() > 0.9
    assert peak < 10 * (model.own.nbytes + model.flat.nbytes)


def test_context_decides_among_words_past_the_most_frequent(spark):
    """Words of two topics, all with the same ending, where a text keeps to one topic."""
    rng = random.Random(4)
    topic = lambda t, n: [f"{t}{rng.randrange(1500)}aa" for _ in range(n)]
    training = spark.createDataFrame([(" ".join(topic("xy"[i % 2], 300)),) for i in range(3000)], "text string").coalesce(1)
    counts = Counter(w for row in training.collect() for w in row.text.split())
    rare = [w for w, _ in counts.most_common()[1200:]]
    x, y = ([w for w in rare if w[0] == t][:300] for t in "xy")
    mixed = [w for pair in zip(x, y) for w in pair]
    held_out = spark.createDataFrame([(1, " ".join(x + y)), (2, " ".join(mixed))], "doc_id long, text string")
    apart, together = (r.score for r in neural_lm.score_texts(held_out, training).orderBy("doc_id").collect())
    assert apart > together + 20
