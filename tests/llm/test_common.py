"""Helpers shared by the text operators."""

from __future__ import annotations

import random
import time

import numpy as np
import pyarrow as pa

from adspark.llm import pii, repeats, secret_scan
from adspark.llm.common import free_of, whole_groups


def test_free_spans_equal_comparison_with_all():
    rng = random.Random(2)
    for _ in range(200):
        taken = [(s, s + rng.randint(1, 9)) for s in rng.choices(range(60), k=rng.randint(0, 8))]
        free = free_of(taken)
        for start in range(60):
            for stop in range(start + 1, 66, 5):
                assert free(start, stop) == (not any(s < stop and start < e for s, e in taken))


def test_long_logs_take_time_in_proportion():
    # Made-up log lines with values that look like keys and phone numbers.
    log = "".join(f"token=abcdEF{i:08d}xyz id Ab{i:012d}cdEFgh1234xyzQ call 0171 {i:07d} or +49 171 {i:07d}\n" for i in range(40_000))
    begin = time.process_time()
    assert len(secret_scan.candidates(log)[0]) >= 40_000 and len(pii.candidates(log)[0]) >= 40_000
    assert time.process_time() - begin < 60


def test_only_occurring_buckets_are_listed():
    keys = np.sort(np.random.default_rng(1).integers(0, (1 << 64) - 1, 500, np.uint64))
    for buckets in (1, 7, 250_000):
        found, bounds = repeats.occurring_buckets(keys, buckets)
        assert bounds[0] == 0 and bounds[-1] == len(keys) and (np.diff(bounds) > 0).all() and (np.diff(found) > 0).all()
        assert found[-1] < buckets and len(found) <= min(buckets, len(keys))
    assert [len(x) for x in repeats.occurring_buckets(keys[:0], 5)] == [0, 1]


def test_groups_stay_whole_over_batches():
    rng = random.Random(3)
    for _ in range(300):
        keys = sorted(rng.choices(range(-4, rng.choice((-3, 0, 12))), k=rng.randint(0, 30)))
        cuts = sorted(rng.choices(range(len(keys) + 1), k=5))
        batches = [pa.record_batch({"k": pa.array(keys[a:b], pa.int64())}) for a, b in zip([0, *cuts], [*cuts, len(keys)])]
        tables = [t.column("k").to_pylist() for t in whole_groups(iter(batches), "k")]
        assert [k for t in tables for k in t] == keys and all(tables)
        assert sum(len(set(t)) for t in tables) == len(set(keys))
