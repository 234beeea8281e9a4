"""The native daily/weekly expansion agrees with dateutil on random rules."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from termlens.operators.recurrence import DAY_CODES, expand_recurrences

rules = st.builds(
    lambda freq, interval, days, wkst, limit, count, until_days: ";".join(
        [f"FREQ={freq}"]
        + ([f"INTERVAL={interval}"] if interval > 1 else [])
        + ([f"BYDAY={','.join(days)}"] if days else [])
        + ([f"WKST={wkst}"] if wkst else [])
        + ([f"COUNT={count}"] if limit == "count" else [])
        + ([f"UNTIL={(dt.datetime(2024, 1, 3, 9) + dt.timedelta(days=until_days)).strftime('%Y%m%dT%H%M%SZ')}"]
           if limit == "until" else [])),
    st.sampled_from(["WEEKLY", "DAILY"]), st.integers(1, 3),
    st.lists(st.sampled_from(DAY_CODES), max_size=3, unique=True),
    st.sampled_from([None, "MO", "SU", "WE"]), st.sampled_from(["count", "until", "none"]),
    st.integers(1, 15), st.integers(0, 60))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rule_list=st.lists(rules, min_size=5, max_size=5))
def test_native_matches_dateutil(spark, rule_list):
    from dateutil.rrule import rrulestr

    start = dt.datetime(2024, 1, 3, 9)
    events = spark.createDataFrame(
        [(1, 1, i, "x y z", start, start + dt.timedelta(hours=1), r) for i, r in enumerate(rule_list)],
        "person_id bigint, file_id bigint, event_no int, summary string, start timestamp_ntz, "
        "`end` timestamp_ntz, rrule string")
    got = {}
    for r in expand_recurrences(events, horizon_days=90).collect():
        got.setdefault(r.event_no, []).append(r.start)
    for i, rule in enumerate(rule_list):
        expected = rrulestr("RRULE:" + rule, dtstart=start, ignoretz=True)
        if "COUNT=" in rule or "UNTIL=" in rule:
            want = list(expected)
        else:
            want = expected.between(start, start + dt.timedelta(days=90), inc=True)
        assert sorted(got.get(i, [])) == [w for w in want if w >= start], rule
