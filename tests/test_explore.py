"""The exploration report on the raw match file."""

from starforge.plans.explore import explore, show_exploration
from starforge.sources.tables import read_table


def test_preview_is_first_rows_in_match_order(spark, sf001):
    raw = read_table(spark, sf001, "raw_matches")
    report = explore(raw)
    keys = ["tourney_id", "match_num", "winner_id", "loser_id"]
    got = [tuple(r[k] for k in keys) for r in report.preview.collect()]
    every = sorted((tuple(r[k] for k in keys) for r in raw.collect()), key=lambda t: tuple((v is not None, v) for v in t))
    assert got == every[:5]


def test_profile_counts_every_row_and_column(spark, sf001):
    raw = read_table(spark, sf001, "raw_matches")
    profile = explore(raw).profile.collect()
    assert [r.position for r in profile] == list(range(1, 50))
    assert {r.n_rows for r in profile} == {raw.count()}
    counts = {(r.column_name, r.value): r.n for r in explore(raw).value_counts.collect()}
    assert sum(n for (c, _), n in counts.items() if c == "surface") == raw.where("surface IS NOT NULL").count()


def test_frequent_values_of_every_column_are_shown(spark, sf001, capsys):
    report = explore(read_table(spark, sf001, "raw_matches"))
    show_exploration(report)
    shown = capsys.readouterr().err
    assert all(f"column_name={r.column_name}," in shown for r in report.profile.collect() if r.n_distinct)
