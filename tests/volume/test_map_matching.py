"""Tests that map matching stages one row per GPS fix, regardless of the number of nearby ways."""

from routeloom.operators import map_matching
from routeloom.operators.fixes import deduplicate_fixes
from routeloom.operators.street_map import build_way_lines
from routeloom.workspace import stage
from tests.comparison import values
from tests.inputs import at, position_row, node, way


def test_candidate_pairs_are_not_staged_and_tracks_span_hour_boundaries(
    table, monkeypatch
):
    row_counts = []

    def stage_and_count(df):
        staged = stage(df)
        row_counts.append(staged.count())
        return staged

    monkeypatch.setattr(map_matching, "stage", stage_and_count)
    monkeypatch.setattr(map_matching, "_FIXES_PER_LANE", 10, raising=False)
    nodes = [
        node(10 * n + end, 10 + end / 100, 1 + n / 20_000)
        for n in range(1, 7)
        for end in (0, 1)
    ]
    elements = table(
        "map_elements", *nodes, *(way(n, 10 * n, 10 * n + 1) for n in range(1, 7))
    )
    track_fixes = [
        position_row(3400 + 10 * n, vehicle_id=v, lon=10 + n / 5000, lat=1.00005)
        for n in range(40)
        for v in (1, 2)
    ]
    outliers = [
        position_row(3595, lon=10.0099, lat=1.00005),
        position_row(3605, lon=11.0, lat=1.0),
    ]
    matched = map_matching.match_tracks(
        deduplicate_fixes(table("positions", *track_fixes, *outliers)),
        build_way_lines(elements),
    )

    assert values(matched.ways, "vehicle_id", "way_id", "fix_count") == [
        (1, 1, 40),
        (2, 1, 40),
    ]
    assert values(matched.unmatched, "observed_at", "reason") == [
        (at(3595), "jump"),
        (at(3605), "no_way_in_reach"),
    ]
    assert matched.breaks.isEmpty()
    assert max(row_counts) == len(track_fixes) + len(outliers)
