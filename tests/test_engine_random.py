"""The session engine against a plain Python sessionizer on random inputs."""

from __future__ import annotations

import random

import pytest

from sessionlab.operators.metrics import session_table


def brute_force(points: dict, gap: int) -> dict:
    """Sessions per key from sorted seconds: (key, id) -> (beg, end, hits)."""
    out = {}
    for key, secs in points.items():
        secs = sorted(secs)
        sid, beg, prev, hits = 0, None, None, 0
        for e in secs:
            if prev is None or e - prev >= gap:
                if prev is not None:
                    out[(key, sid)] = (beg, prev, hits)
                sid, beg, hits = sid + 1, e, 0
            hits += 1
            prev = e
        if prev is not None:
            out[(key, sid)] = (beg, prev, hits)
    return out


def random_points(seed: int) -> dict:
    rng = random.Random(seed)
    points = {}
    for k in range(60):
        secs, t = [], rng.randrange(0, 200_000)
        for _ in range(rng.randrange(1, 40)):
            step = rng.choice([0, 0, 1, 5, 899, 900, 901, 3_000, 40_000, rng.randrange(0, 2_000)])
            t += step
            secs.append(t)
            if rng.random() < 0.1:
                secs.append(t)  # a repeated second
        points[f"k{k}"] = secs
    points[None] = [10, 20, 2_000]
    return points


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("gap,bucket", [(900, 97), (900, 86_400), (60, 1_000)])
def test_engine_matches_brute_force(spark, seed, gap, bucket):
    points = random_points(seed)
    rows = [(k, e) for k, secs in points.items() for e in secs]
    hits = spark.createDataFrame(rows, "key string, epoch_ts long")
    sessions = session_table(hits, ["key"], gap=gap, bucket_seconds=bucket, null_safe_keys=True)
    got = {(r.key, r.user_session_id): (r.beg_time, r.end_time, r.hits) for r in sessions.collect()}
    assert got == brute_force(points, gap)
