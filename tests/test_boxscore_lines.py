"""Box-score lines through the CSV parser; all lines are made up for the test."""

from __future__ import annotations

from rinkcast.sources.boxscore import parse_boxscore, rejected_lines

NUMBERS = ",82,1,2,3,-1,,9,0,0,0,+0,0,5,6"
LINES = {
    1: "banner", 2: "Player Name,Team", 3: f'"Doe, ""Jo"" Jr.",LA,C{NUMBERS}\r', 4: f" Ann Lee ,KVR,LW{NUMBERS}", 5: "", 6: "\r",
    7: f"Ann,KVR,LW{NUMBERS},7", 8: '"Cut, of', 9: f"Ann,KVR,LW{NUMBERS.replace('82', '8x')}", 10: f"Ann,KVR,LW{NUMBERS.replace('82', '')}",
    11: ",".join(['"a"'] * 20_000), 12: ",".join(['"a"'] * 50_000), 13: '"' * 30_001, 14: f'"",,{NUMBERS}', 15: f"Zoë  ,A,D{NUMBERS}\r\r",
    16: f'Al "X" Z,A,D{NUMBERS}', 17: f'"{"a,b" * 5000}",A,D{NUMBERS}', 18: "x", 19: f"#Ann,KVR,LW{NUMBERS}", 20: f"A\\,KVR,LW{NUMBERS}",
}


def test_odd_lines_are_parsed_or_rejected_and_never_stop_the_job(spark):
    lines = spark.createDataFrame([("boxscore2015-1.csv", n, text) for n, text in LINES.items()], "file_name string, line_no int, line string")
    rows = {r.line_no: r for r in parse_boxscore(lines).collect()}
    assert {n: r.player_name for n, r in rows.items()} == {
        3: 'Doe, "Jo" Jr.', 4: " Ann Lee ", 14: "", 16: 'Al "X" Z', 17: "a,b" * 5000, 19: "#Ann", 20: "A\\"}
    assert tuple(rows[3])[2:] == (2015, 'Doe, "Jo" Jr.', "LA", "C", 82, 1, 2, 3, -1, None, 9, 0, 0, 0, 0, 0, 5, 6)
    assert rows[14].team == rows[14].pos == ""
    rejected = {r.line_no: (r.line, r.reason) for r in rejected_lines(lines).collect()}
    assert rejected == {n: (LINES[n], "not_integer" if n in (9, 10, 15) else "field_count") for n in (7, 8, 9, 10, 11, 12, 13, 15, 18)}


def test_each_line_is_parsed_once(spark, capsys):
    lines = spark.createDataFrame([("boxscore2015-1.csv", 3, LINES[4])], "file_name string, line_no int, line string")
    parse_boxscore(lines).explain()
    assert capsys.readouterr().out.count("from_csv(") == 1
