"""Rebuilding marts after late data."""

from agora.plans import backfill, detail


def test_late_data_is_decoded_once(spark, sf0001, tmp_path, monkeypatch):
    calls = []
    monkeypatch.setattr(backfill, "staged_events", lambda *a: calls.append(a) or detail.staged_events(*a))
    assert backfill.late_data_rebuild(spark, sf0001, target=str(tmp_path)).count() > 0
    assert len(calls) == 1
