"""A rerun of the ingest replaces the table that readers find, and a failed one leaves it as it is."""

from __future__ import annotations

import pytest

from valuecraft.plans import lines


def test_rerun_replaces_the_table(spark, sf0001, tmp_path, monkeypatch):
    root = str(tmp_path)
    assert lines.ingested_path(spark, sf0001, root) is None
    rows = lines.ingest_order_lines(spark, sf0001, root).count()
    first = lines.ingested_path(spark, sf0001, root)

    lines.ingest_order_lines(spark, sf0001, root)
    second = lines.ingested_path(spark, sf0001, root)
    assert second != first
    assert lines.ingested_clean(spark, second).count() == rows
    quarantined = lines.ingested_quarantine(spark, second)
    assert quarantined.count() == lines.quarantined_lines(spark, sf0001).count()

    def stop(*args, **kwargs):
        raise RuntimeError("stopped while writing")

    monkeypatch.setattr(lines, "write_table", stop)
    with pytest.raises(RuntimeError):
        lines.ingest_order_lines(spark, sf0001, root)
    assert lines.ingested_path(spark, sf0001, root) == second
