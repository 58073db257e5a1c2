"""Test that reports with no text output never shuffle the text column, even without broadcasts."""

from __future__ import annotations

import re

import pytest

from tickloom.llm import frames, queries


@pytest.mark.parametrize(
    "report",
    [queries.benchmark_leaks, queries.license_report, queries.quality_verdicts],
)
def test_result_join_does_not_shuffle_text_column(
    spark, small_tables, monkeypatch, capsys, report
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ENTRIES", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    report(session, small_tables).explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert exchange_inputs and not any(
        "text#" in columns for columns in exchange_inputs
    )
