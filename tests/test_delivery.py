"""Damaged lines of a usage delivery are set apart with their reason, and alter no other line."""

import datetime as dt

from cohortrec.sources.delivery import ingest_lines
from cohortrec.sources.schemas import TABLES

# Made-up lines, most of them damaged on purpose.
LINES = {
    '1,10,100,"202401","87.50",2025-01-01 00:00:00.000001': None,
    '2,,100,,"",2025-01-01 00:00:00': None,
    '3,10,100,"a, ""b""\\\\n\\n\\\\\\r","\\\\",2025-01-01 00:00:00': None,
    '4,10,100,"202401"': "too_few_fields",
    '5,10,100,"202401","1",2025-01-01 00:00:00,': "too_many_fields",
    '6,x10,100,"202401","1",2025-01-01 00:00:00': "bad_value",
    '7,10,100,202401,"1",2025-01-01 00:00:00': "bad_value",
    '8,10,"100,"202401","1",2025-01-01 00:00:00': "broken_quote",
    '9,10,",,,2025-01-01 00:00:00': "broken_quote",
    '10,10,100,"2024"01,"1",2025-01-01 00:00:00': "broken_quote",
    "": "too_few_fields",
    "x": "too_few_fields",
}


def test_lines_are_kept_or_quarantined(spark, tmp_path):
    header = "log_id,user_id,item_id,period,score,logged_at"
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("\n".join([header, *LINES]) + "\n")
    (tmp_path / "in" / "b.txt").write_text("\n".join([header, *list(LINES)[:4]]) + "\n")
    rows, counts = ingest_lines(spark, str(tmp_path / "in"), TABLES["usage_log"], str(tmp_path / "quarantine"))
    assert counts == {"read": len(LINES) + 4, "kept": 3, "quarantined": 9}
    found = rows.collect()
    assert {r.line: r.reason for r in found if r.reason} == {line: reason for line, reason in LINES.items() if reason}
    assert all(r.user_id is None and r.score is None for r in found if r.reason)
    sound = {r.log_id: tuple(r)[1:5] for r in found if not r.reason}
    assert sound == {1: (10, 100, "202401", "87.50"), 2: (None, 100, None, ""), 3: (10, 100, 'a, "b"\\n\n\\\r', "\\")}
    assert next(r.logged_at for r in found if r.log_id == 1).microsecond == 1
    assert {r.log_id for r in found} == {*range(1, 11), None}
