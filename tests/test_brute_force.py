"""Randomised inputs with a hot key, checked against plain Python versions of the same rules."""

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from eventlake.functions.ordering import with_positions
from eventlake.operators.features import point_in_time_join

T0 = datetime(2024, 3, 1, tzinfo=timezone.utc)
FEATURE_COLS = ("user_id string, event_type string, timestamp long, event_time timestamp, "
                "ingestion_timestamp timestamp, event_id string")


def _naive(ts):
    return None if ts is None else ts.astimezone(timezone.utc).replace(tzinfo=None)


def _feature_rows(rng, n):
    rows = []
    for i in range(n):
        user = "hot" if rng.random() < 0.34 else f"u{rng.randrange(8)}"
        et = T0 + timedelta(minutes=rng.randrange(0, 3 * 24 * 60, 7))
        created = et + timedelta(seconds=rng.choice([0, 0, 5, 60]))
        rows.append((user, rng.choice(["click", "view", "purchase"]), i, et, created, f"e{rng.randrange(n // 2)}"))
    return rows


def _brute_force(requests, feats, ttl=timedelta(days=1)):
    out = {}
    for rid, user, t in requests:
        best = None
        for f in feats:
            if user is None or f[0] != user or not (t - ttl <= f[3] <= t):
                continue
            key = (f[3], f[4], f[5], f[1], f[2])
            if best is None or key > best[0]:
                best = (key, f)
        out[rid] = None if best is None else (best[1][1], best[1][2], _naive(best[1][3]))
    return out


def test_point_in_time_matches_brute_force_with_a_hot_user(spark):
    rng = random.Random(7)
    feats = _feature_rows(rng, 400)
    requests = []
    for rid in range(150):
        user = rng.choice(["hot", "hot", "u1", "u3", "nobody", None])
        base = rng.choice(feats)[3] if rng.random() < 0.5 else T0 + timedelta(minutes=rng.randrange(4 * 24 * 60))
        t = base + rng.choice([timedelta(0), timedelta(days=1), timedelta(days=1, milliseconds=1),
                               timedelta(minutes=rng.randrange(-90, 90))])
        requests.append((rid, user, t))
    fdf = spark.createDataFrame(feats, FEATURE_COLS)
    rdf = spark.createDataFrame(requests, "request_id long, user_id string, event_timestamp timestamp")
    got = {r["request_id"]: (None if r["event_time"] is None else (r["event_type"], r["timestamp"], r["event_time"]))
           for r in point_in_time_join(rdf, fdf).collect()}
    assert got == _brute_force(requests, feats)


def test_positions_follow_the_sort_order(spark):
    rng = random.Random(11)
    rows = [(rng.choice(["a", "b", "c"]), rng.randrange(5)) for _ in range(300)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(7)
    ranked = with_positions(df, [F.col("k"), F.col("v")]).collect()
    positions = sorted(r["position"] for r in ranked)
    assert positions == list(range(1, len(rows) + 1))
    by_pos = [(r["k"], r["v"]) for r in sorted(ranked, key=lambda r: r["position"])]
    assert by_pos == sorted(rows)


def _rates_brute_force(samples, span=timedelta(minutes=5)):
    """Per tick: pairs of consecutive distinct samples inside (t - span, t]; drops count their new value."""
    out = {}
    distinct = sorted(set(samples))
    minutes = {(ts.replace(second=0, microsecond=0) + timedelta(minutes=k)) for ts, _ in distinct for k in range(7)}
    for t in sorted(minutes):
        inside = [(ts, v) for ts, v in distinct if t - span < ts <= t]
        if len({ts for ts, _ in inside}) < 2:
            continue
        inc = sum((v2 - v1) if v2 >= v1 else v2 for (_, v1), (_, v2) in zip(inside, inside[1:]))
        secs = (inside[-1][0] - inside[0][0]).total_seconds()
        out[_naive(t)] = (inc, inc / secs)
    return out


def test_counter_rate_matches_brute_force(spark):
    from eventlake.operators.timeseries import counter_rate

    rng = random.Random(5)
    samples, value, ts = [], 0.0, T0
    for _ in range(120):
        ts = ts + timedelta(seconds=rng.choice([0, 5, 15, 15, 15, 40, 200]))
        value = 0.0 if rng.random() < 0.05 else value + rng.choice([0, 0, 3, 10])
        samples.append((ts, value))
        if rng.random() < 0.1:
            samples.append((ts, value))  # an exact repeat
    df = spark.createDataFrame([("c", {"p": "0"}, t, v) for t, v in samples],
                               "metric string, labels map<string,string>, ts timestamp, value double")
    got = {r["tick"]: (r["increase"], r["rate"]) for r in counter_rate(df, "c").collect()}
    want = _rates_brute_force(samples)
    assert got.keys() == want.keys()
    for t, (inc, rate) in want.items():
        assert abs(got[t][0] - inc) < 1e-9 and abs(got[t][1] - rate) < 1e-9


def test_sustained_matches_brute_force(spark):
    from eventlake.operators.timeseries import sustained

    rng = random.Random(9)
    flags = []
    for series in ("a", "b"):
        for m in range(300):
            state = rng.choice([True, True, True, False, None])
            if state is not None:
                flags.append((series, T0 + timedelta(minutes=m), state))
    df = spark.createDataFrame(flags, "series string, tick timestamp, flag boolean")
    got = sorted((r["series"], r["active_at"], r["fired_at"], r["last_true_at"])
                 for r in sustained(df, ["series"], timedelta(minutes=5)).collect())
    want = []
    for series in ("a", "b"):
        true = sorted(t for s, t, f in flags if s == series and f)
        run = []
        for t in true + [None]:
            if run and (t is None or t - run[-1] != timedelta(minutes=1)):
                if run[-1] >= run[0] + timedelta(minutes=5):
                    want.append((series, _naive(run[0]), _naive(run[0] + timedelta(minutes=5)), _naive(run[-1])))
                run = []
            if t is not None:
                run.append(t)
    assert got == sorted(want)


def test_instant_values_match_brute_force(spark):
    import math

    from eventlake.operators.timeseries import instant_values

    rng = random.Random(13)
    samples, ts = [], T0
    for _ in range(150):
        ts = ts + timedelta(seconds=rng.choice([0, 7, 15, 15, 90, 400]))
        value = float("nan") if rng.random() < 0.05 else float(rng.randrange(10))
        samples.append((ts, value))
    df = spark.createDataFrame([("g", {"i": "x"}, t, v) for t, v in samples],
                               "metric string, labels map<string,string>, ts timestamp, value double")
    got = {r["tick"]: r["value"] for r in instant_values(df, "g").collect()}

    def rank(v):
        return (1, 0.0) if math.isnan(v) else (0, v)

    want = {}
    ticks = {t.replace(second=0, microsecond=0) + timedelta(minutes=k) for t, _ in samples for k in range(6)}
    for t in ticks:
        inside = [(s, v) for s, v in samples if t - timedelta(minutes=5) < s <= t]
        if inside:
            newest = max(s for s, _ in inside)
            want[_naive(t)] = max((v for s, v in inside if s == newest), key=rank)
    assert got.keys() == want.keys()
    for t, v in want.items():
        assert (math.isnan(v) and math.isnan(got[t])) or got[t] == v


def test_hourly_folds_equal_one_fold(spark):
    from eventlake.operators.features import materialize_incremental

    rng = random.Random(21)
    feats = _feature_rows(rng, 300)
    snapshot_rows = [(f"u{i}", "view", -i, T0 - timedelta(hours=i), T0 - timedelta(hours=i), f"s{i}") for i in range(8)]
    rows = spark.createDataFrame(feats, FEATURE_COLS)
    snapshot = spark.createDataFrame(snapshot_rows + [("hot", "click", -1, T0, T0, "s-hot")], FEATURE_COLS)
    start, hours = T0, 72
    folded = snapshot
    for k in range(0, hours, 6):
        lo = start + timedelta(hours=k)
        folded = materialize_incremental(rows, folded, lo, lo + timedelta(hours=6))
    once = materialize_incremental(rows, snapshot, start, start + timedelta(hours=hours))
    cols = once.columns
    key = lambda r: tuple(str(r[c]) for c in cols)
    assert sorted(map(key, folded.collect())) == sorted(map(key, once.collect()))
