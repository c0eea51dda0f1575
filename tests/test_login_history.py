"""Figures that build on each other, against DuckDB and plain Python."""

from collections import defaultdict
from datetime import date

import pytest

from conftest import duck
from multiset import diff, same_rows
from runnel.plans import login_history as h
from runnel.plans.login_patterns import FAIL_ALERTS_BY_USER_SQL
from runnel.session import scratch_path
from runnel.tables import read_table


def test_restatements_equal_sql_and_repeat_safely(spark, odd_dir):
    events, store = read_table(spark, odd_dir, "login_events"), scratch_path(spark, "figures")
    expected = duck(odd_dir).execute(h.DAILY_RESTATEMENTS_SQL).fetchall()
    for _ in range(2):  # the second time, every load was applied before
        got = h.daily_restatements(events, store).collect()
        assert same_rows(got, expected), diff(got, expected)


def test_load_that_broke_off_is_completed(spark):
    """The accounts of the first load are stored, its figures are not."""
    day, store = date(2024, 3, 4), scratch_path(spark, "figures")
    columns = "event_id long, user_id string, event_type string, day date"
    first = spark.createDataFrame([(1, "ann", "fail", day), (1, "ann", "fail", day), (2, None, None, day)], columns)
    spark.createDataFrame([(day, "ann")], "day date, user_id string").write.parquet(
        f"{store}/accounts/load_date=2024-03-04")
    h.apply_load(first, store, day)
    h.apply_load(spark.createDataFrame([(3, "ann", " FAIL", day), (4, "bob", "success", day)], columns),
                 store, date(2024, 3, 5))
    figures = h.earlier_loads(spark, f"{store}/figures", h.FIGURES, date.max)
    row = lambda r: (r.load_date.day, r.revision, r.new_rows, r.attempts, r.fails, r.accounts)
    assert sorted(map(row, figures.collect())) == [(4, 0, 2, 2, 1, 1), (5, 1, 2, 4, 2, 2)]
    assert [row(r) for r in h.latest_figures(figures).collect()] == [(5, 1, 2, 4, 2, 2)]


def spread(links, seeds, rounds=10):
    """The same rule in plain Python."""
    near = defaultdict(set)
    for user, ip in links:
        near["account", user].add(("address", ip))
        near["address", ip].add(("account", user))
    start = {n: 1 / len(seeds) if n[0] == "account" and n[1] in seeds else 0.0 for n in near}
    risk = start
    for _ in range(rounds):
        risk = {n: 0.85 * sum(risk[m] / len(near[m]) for m in near[n]) + 0.15 * start[n] for n in near}
    return risk


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_risk_equals_plain_python(spark, tiny_dir, odd_dir, which):
    folder = tiny_dir if which == "tiny" else odd_dir
    db = duck(folder)
    links = db.execute("SELECT DISTINCT user_id, ip FROM login_events "
                       "WHERE user_id IS NOT NULL AND ip IS NOT NULL").fetchall()
    seeds = {r[0] for r in db.execute(FAIL_ALERTS_BY_USER_SQL).fetchall()} & {user for user, _ in links}
    expected = spread(links, seeds) if seeds else {}
    rows = h.login_risk_scores(spark, folder).collect()
    assert {(r.kind, r.id): r.risk for r in rows} == pytest.approx(expected) and len(rows) == len(expected)


def test_no_seeds_no_rows(spark):
    links = spark.createDataFrame([("ann", "10.0.0.1")], "user_id string, ip string")
    assert h.spread_risk(links, links.select("user_id").where("false")).count() == 0
