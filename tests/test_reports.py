"""Reports on events, audits and stored answers against brute-force versions, on made-up rows and the sample tables."""

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from vitrina.functions.periods import usual_periods
from vitrina.operators import sales, sessions
from vitrina.plans import jobs, loads
from vitrina.session import work_path
from vitrina.sources.tables import Tables

ANSWERS = ['{"a":["7",{}],"b":{"c":[[1.5,null],[]],"d/e":true}}', "[]", "{}", '"text {[ with brackets"', " 12 ", '" -1.50 "', "null", "false", None,
           "", "{broken", '{"k":1,"k":2}', '[{"x":"1e5"},{"x":"+3"},{"x":"a\\"]b"}]', '{"":{"":0}}', '{"n":12345678901234567890.5}']


def flat(value, path=()):
    if value and isinstance(value, (dict, list)):
        for key, inner in value.items() if isinstance(value, dict) else enumerate(value):
            yield from flat(inner, (*path, str(key)))
        return
    text = str(value).lower() if isinstance(value, bool) else value if isinstance(value, str) else None
    plain = isinstance(value, str) and re.fullmatch(r"\s*[+-]?\d+(\.\d+)?\s*", value)
    number = float(value) if plain or type(value) in (int, float) else None
    yield "/".join(path) if path else "value", text, number


def no_repeats(pairs):
    if len(dict(pairs)) < len(pairs):
        raise ValueError("repeated key")
    return dict(pairs)


def brute_measures(answer):
    try:
        return sorted(flat(json.loads(answer, object_pairs_hook=no_repeats)), key=str)
    except (TypeError, ValueError):
        return [(None, None, None)]


def measures_of(rows):
    found = defaultdict(list)
    for r in rows.collect():
        found[r.report_id].append((r.path, r.text, r.number))
    return {key: sorted(own, key=str) for key, own in found.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_measures_of_stored_answers(spark, scale):
    reports = {r.report_id: r.response_json for r in Tables(spark, data_dir(scale)).experience_reports.collect()}
    assert measures_of(jobs.experience_measures(spark, data_dir(scale))) == {i: brute_measures(a) for i, a in reports.items()}


def events_by_day(spark, folder):
    return {(r.ts.date(), r.user_id, r.event_type) for r in Tables(spark, folder).events.collect() if r.ts and r.user_id is not None}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_active_users_in_sliding_windows(spark, scale):
    seen = defaultdict(set)
    for day, user, kind in events_by_day(spark, data_dir(scale)):
        for name in {kind, "all"} - {None}:
            seen[name, day].add(user)
    last, want = max(day for _, day in seen), {}
    for name, day in list(seen):
        for ahead in range(28):
            at = day + dt.timedelta(ahead)
            if at <= last and (at, name) not in want:
                want[at, name] = [len(set().union(*(seen.get((name, at - dt.timedelta(i)), ()) for i in range(n)))) for n in (1, 7, 28)]
    found = {(r.day, r.event_type): [r.users_1, r.users_7, r.users_28] for r in jobs.active_users(spark, data_dir(scale)).collect()}
    assert found.keys() == want.keys()
    assert all(abs(a - b) <= 0.05 * b for key in want for a, b in zip(found[key], want[key]))


def test_traffic_in_all_shapes(spark):
    events = sessions.clean_events(Tables(spark, data_dir("sf0.001")).events).collect()
    counts, users, revenue = Counter(), defaultdict(set), Counter()
    for e in events:
        day = e.ts.date()
        for shape in (("day", day), ("month", day.replace(day=1)), ("all", None)):
            for kind in (e.event_type or "(none)", "all"):
                counts[*shape, kind] += 1
                users[*shape, kind].add(e.user_id)
                revenue[*shape, kind] += (e.value or 0) if e.event_type == "purchase" else 0
    found = {(r.period, r.start, r.event_type): r for r in jobs.traffic_shapes(spark, data_dir("sf0.001")).collect()}
    assert {key: r.events for key, r in found.items()} == counts
    assert all(abs(r.users - len(users[key])) <= 0.05 * len(users[key]) for key, r in found.items())
    assert all(abs((r.revenue or 0) - revenue[key]) < 1e-3 for key, r in found.items())


def test_usual_periods_end_with_short_months(spark):
    row = spark.range(1).select(*[F.array(*days).alias(name) for name, days in usual_periods(F.lit("2024-03-31").cast("date")).items()]).first()
    day = dt.date
    assert row.last_7_days == [day(2024, 3, 25), day(2024, 3, 31), day(2024, 3, 18), day(2024, 3, 24)]
    assert row.last_month == [day(2024, 2, 1), day(2024, 2, 29), day(2024, 1, 1), day(2024, 1, 31)]
    assert row.month_to_date == [day(2024, 3, 1), day(2024, 3, 31), day(2024, 2, 1), day(2024, 2, 29)]
    assert row.month_last_year == [day(2024, 3, 1), day(2024, 3, 31), day(2023, 3, 1), day(2023, 3, 31)]
    assert row.year_to_date == [day(2024, 1, 1), day(2024, 3, 31), day(2023, 1, 1), day(2023, 3, 31)]


def test_error_log_takes_each_run_once(spark):
    audits, path = Tables(spark, data_dir()).checkout_audits, work_path(spark, "error-log")
    first = audits.agg(F.min("run_id")).first()[0]
    assert loads.load_error_log(audits.filter(F.col("run_id") == first), path).select("run_id").distinct().count() == 1
    whole = loads.load_error_log(audits, path).count()
    assert whole == loads.load_error_log(audits, path).count() == audits.select(F.inline("errors")).count()


def test_sales_table_refuses_a_lookup_that_multiplies_lines(spark, monkeypatch):
    t, base = Tables(spark, data_dir("sf0.001")), sales.sales_base
    monkeypatch.setattr(sales, "sales_base", lambda *tables: base(*tables).unionByName(base(*tables)))
    with pytest.raises(ValueError, match="till lines became"):
        loads.load_sales_base(t.pos_lines, t.store_locations, t.products, work_path(spark, "doubled-sales"))
