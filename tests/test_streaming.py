"""Purchase streams: batch boundaries, restarts and repeated deliveries change nothing."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from tablefit.streaming.purchases import purchase_stream, run_rates, wait


def _feed(src_dir, feed_dir, parts, which):
    """Write the purchases as numbered feed files, in arrival order."""
    raw = pd.read_parquet(os.path.join(src_dir, "auction_buys.parquet"))
    chunks = np.array_split(np.arange(len(raw)), parts)
    for i in which:
        raw.iloc[chunks[i]].to_parquet(os.path.join(feed_dir, f"auction_buys-{i:03d}.parquet"))
    return raw


def test_state_of_rates_is_kept_by_many_tasks(spark, sf001, scratch):
    query = run_rates(purchase_stream(spark, sf001), os.path.join(scratch, "rates"), os.path.join(scratch, "progress"))
    wait(query)
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds}
    tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info]
    # copies are found in one stage and purchases counted in another, each with a task per part of its state
    assert tasks.count(int(spark.conf.get("spark.sql.shuffle.partitions"))) >= 2
