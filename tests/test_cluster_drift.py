"""Cluster centers follow the messages of each day, also over restarts."""

import json
import os
from datetime import date, datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.operators import clustering as cl
from tidepool.sources.tables import SCHEMAS, small_table
from tidepool.streaming import drift
from tidepool.streaming.runner import read_batches


def test_centers_follow_the_messages(spark, scratch, capsys):
    model, landing, messages, steps, checkpoint = (os.path.join(scratch, n) for n in ("model", "landing", "messages", "steps", "checkpoint"))
    texts = spark.createDataFrame([("aaaa",), ("aaaaa",), ("bcbcbc",), ("bcbc",), ("xyzxyz",)], "text string")
    with pytest.raises(FileNotFoundError):
        drift.start_steps(model, texts, steps)
    cl.save_clusters(cl.train_clusters(texts), model)
    drift.start_steps(model, texts, steps)
    # Chat messages made up for the test; the topic moves from "aa" to "aq".
    days = {2: ["aaaa", "aaqa", "bcbc"], 3: ["aqaq", "aqaqaq", ""], 5: ["aqaqaqaq", "xyz"]}
    for day, said in days.items():
        rows = [(day * 10 + i, datetime(2026, 3, day, 12, tzinfo=timezone.utc), json.dumps({"type": "message", "text": text}))
                for i, text in enumerate(said)]
        spark.createDataFrame(rows + rows[:1], SCHEMAS["chat_events"]).coalesce(1).write.mode("append").parquet(landing)
        drift.gather_messages(spark.readStream.schema(SCHEMAS["chat_events"]).parquet(landing), messages, checkpoint)
        drift.move_centers(spark, messages, steps, before=date(2026, 3, day))
    drift.move_centers(spark, messages, steps)
    drift.move_centers(spark, messages, steps)

    found = {(r.day, r.cluster): r for r in read_batches(spark, steps, drift.STEP_SCHEMA).collect()}
    assert len(found) == 12
    state = [(found[None, i].weight, np.array(found[None, i].center)) for i in range(3)]
    assert sum(w for w, _ in state) == 5
    for day, said in days.items():
        vectors = [np.array(r.v) for r in spark.createDataFrame([(t,) for t in said], "text string")
                   .select(cl.bucket_count_array(F.col("text")).alias("v")).collect()]
        nearest = [int(np.argmin([((v - c) ** 2).sum() for _, c in state])) for v in vectors]
        for i, (w, c) in enumerate(state):
            own = [v for v, n in zip(vectors, nearest) if n == i]
            weight = 0.9 * w + len(own)
            state[i] = weight, (0.9 * w * c + sum(own)) / weight if weight else c
            row = found[date(2026, 3, day), i]
            assert row.messages == len(own) and np.isclose(row.weight, weight) and np.allclose(row.center, state[i][1])
    assert np.allclose(drift.moved_centers(spark, steps), [c for _, c in state])
    capsys.readouterr()
    cl.assign_nearest(read_batches(spark, messages, drift.MESSAGE_SCHEMA), drift.moved_centers(spark, steps)).explain()
    assert "Python" not in capsys.readouterr().out


def test_small_tables_start_no_python_workers(spark, scratch, capsys):
    steps = os.path.join(scratch, "steps")
    drift._save(spark, steps, None, [(0, 0, 2.0, [1.0, 0.5]), (1, 0, 0.0, [0.0, 0.0])])
    assert [tuple(r) for r in drift._step(spark, steps, drift.START).drop("batch_id").sort("cluster").collect()] == [
        (None, 0, 0, 2.0, [1.0, 0.5]), (None, 1, 0, 0.0, [0.0, 0.0])]
    texts = spark.createDataFrame([("aaaa",)], "text string").localCheckpoint()
    for table in (small_table(spark, [(date(2026, 3, 2), 0, 1, 1.0, [1.0])], drift.STEP_SCHEMA),
                  read_batches(spark, os.path.join(scratch, "none"), drift.STEP_SCHEMA)):
        capsys.readouterr()
        table.explain()
        assert "LocalTableScan" in capsys.readouterr().out
    centers = cl.centers_table([[0.0] * cl.NUM_FEATURES], texts)
    assert [(r.cluster, r.size) for r in centers.collect()] == [(0, 1)]
