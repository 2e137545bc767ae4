"""Physical-plan properties that matter at scale, read from explain()."""

from __future__ import annotations

import pytest

from courtside.plans import dashboard, ingest


@pytest.fixture()
def plan_of(capsys):
    def read(df, mode: str = "formatted") -> str:
        capsys.readouterr()
        df.explain(mode=mode)
        return capsys.readouterr().out

    return read


@pytest.mark.parametrize(
    "job",
    [
        dashboard.season_averages,
        dashboard.opponent_averages,
        dashboard.dashboard_averages_long,
        dashboard.player_game_log,
        ingest.read_box_scores,
        ingest.flatten_box_scores,
        ingest.key_conflicts,
    ],
)
def test_no_python_evaluation(spark, sf001, plan_of, job):
    plan = plan_of(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, node


def test_date_filter_reaches_the_scan(spark, sf001, plan_of):
    text = plan_of(dashboard.opponent_averages(spark, sf001))
    assert "PushedFilters: [IsNotNull(game_date), GreaterThanOrEqual(game_date,2025-10-21)]" in text


def test_scan_reads_only_needed_columns(spark, sf001, plan_of):
    text = plan_of(dashboard.season_averages(spark, sf001))
    read = [line for line in text.splitlines() if line.strip().startswith("ReadSchema")]
    assert read and all("team_name" not in line and "created_at" not in line for line in read)


def test_player_filter_and_date_filter_both_pushed(spark, sf001, plan_of):
    text = plan_of(dashboard.scan_game_logs(spark, sf001))
    assert "EqualTo(person_id,100001)" in text and "GreaterThanOrEqual(game_date,2025-10-21)" in text


def test_top_n_is_limited_before_the_shuffle(spark, sf001, plan_of):
    assert "WindowGroupLimit" in plan_of(dashboard.last_n_games(spark, sf001))


def test_opponent_rule_needs_no_window_over_all_rows(spark, sf001, plan_of):
    # The tricode lookup is aggregated per (date, team), measured and broadcast; no Window
    # node is partitioned by (game_date, home_team_id).
    text = plan_of(dashboard.opponent_tricode(spark, sf001))
    assert "Window" not in text and "BroadcastHashJoin" in text


def test_game_log_reads_the_wide_columns_once(spark, sf001, plan_of):
    # The rank's per-day counts and the tricode lookup read narrow columns only; the stat
    # columns are scanned once.
    text = plan_of(dashboard.player_game_log(spark, sf001), "simple")
    scans_with_minutes = [line for line in text.splitlines() if "FileScan" in line and "minutes" in line]
    assert len(scans_with_minutes) == 1


def test_payloads_are_selected_before_decoding(spark, sf001, plan_of):
    assert "from_json" not in plan_of(ingest.pending_box_scores(spark, sf001))


def test_stored_keys_are_not_shuffled_for_the_key_check(spark, sf001, plan_of):
    # The batch keys are measured and broadcast; the stored key scan feeds a broadcast join.
    text = plan_of(ingest.key_conflicts(spark, sf001), "simple")
    assert "BroadcastHashJoin" in text and "LeftSemi" in text
