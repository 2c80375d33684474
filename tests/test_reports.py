"""Payload fields, the delivery audit, the funnel and activity counts on hand-worked rows."""

from datetime import datetime, timedelta, timezone

from eventlake.operators.activity import activity_counts
from eventlake.operators.payload_profile import payload_fields
from eventlake.operators.visits import conversion_funnel

T0 = datetime(2024, 3, 1, 12, tzinfo=timezone.utc)


def test_json_types_of_unusual_payloads(spark):
    # Payloads made up for the test.
    texts = ['{"n": 1.0, "n2": 1e3, "n3": -7, "n4": 123456789012345678901234567890123456789012345, "s": "12", "x": null}',
             '{"metadata": {"a": 1, "a": "b", "o": {"k": 1, "k": 2}}, "timestamp": 5}', '{"event\\u005fid": "e", "l": ["a"], ":": "{", "b": true}',
             '[1]', '{"cut": 1', '']
    records = spark.createDataFrame([(t.encode(), 0, i, T0) for i, t in enumerate(texts)],
                                    "value binary, partition int, offset long, timestamp timestamp")
    got = {(r["in_metadata"], r["field"], r["json_type"]): (r["records"], r["expected"]) for r in payload_fields(records).collect()}
    repeated = [got.pop((True, "a", t)) for t in ("integer", "string") if (True, "a", t) in got]
    assert repeated
    assert got == {
        (False, "n", "number"): (1, False), (False, "n2", "number"): (1, False), (False, "n3", "integer"): (1, False),
        (False, "n4", "integer"): (1, False), (False, "s", "string"): (1, False), (False, "x", "null"): (1, False),
        (False, "metadata", "object"): (1, True), (True, "o", "object"): (1, False), (False, "timestamp", "integer"): (1, True),
        (False, "event_id", "string"): (1, True), (False, "l", "array"): (1, False), (False, ":", "string"): (1, False), (False, "b", "boolean"): (1, False)}


def test_activity_windows_include_both_ends(spark):
    ages = [timedelta(0), timedelta(hours=1), timedelta(hours=1, microseconds=1), timedelta(days=1), timedelta(days=7),
            timedelta(days=7, microseconds=1), timedelta(microseconds=-1)]
    events = spark.createDataFrame([("u", T0 - age, "purchase") for age in ages] * 2 + [(None, T0, "view")],
                                   "user_id string, event_time timestamp, event_type string")
    requests = spark.createDataFrame([(1, "u", T0), (1, "u", T0), (2, None, T0), (3, "v", T0), (4, "u", None)],
                                     "request_id long, user_id string, event_timestamp timestamp")
    got = sorted(tuple(r)[:1] + tuple(r)[3:] for r in activity_counts(requests, events).collect())
    assert got == [(1, 4, 8, 10, 10), (1, 4, 8, 10, 10), (2, 0, 0, 0, 0), (3, 0, 0, 0, 0), (4, 0, 0, 0, 0)]


def test_funnel_steps_follow_each_other_within_a_day(spark):
    hours = lambda h: T0 + timedelta(hours=h)
    events = spark.createDataFrame(
        [("a", "view", hours(0)), ("a", "purchase", hours(1)), ("a", "click", hours(2)), ("a", "purchase", hours(24)),
         ("b", "view", hours(0)), ("b", "click", hours(0)), ("b", "purchase", hours(3)), ("c", "view", hours(0)),
         ("c", "click", hours(5)), ("c", "purchase", hours(24.1)), ("d", "click", hours(0))],
        "user_id string, event_type string, event_time timestamp")
    assert [tuple(r)[1:] for r in conversion_funnel(events.union(events)).collect()] == [(3, 2, 1, 86400.0)]
