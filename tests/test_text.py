"""Word counting and line cleaning on hand-built lines with odd rows (made up for the tests)."""

import unicodedata

from tidewater.operators.text import nonblank, tokenize, word_count


def test_word_count_edge_lines(spark):
    composed = "café"
    decomposed = unicodedata.normalize("NFD", composed)
    lines = [None, "", "   ", "\t\r\n", "Stone stone\r\n", f" {composed} {decomposed} ", "lamp. , lamp.",
             "a\x0bb\x0cc", "🙂 🙂"]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id long, line string")
    got = {r.word: r["count"] for r in word_count(df, "line").collect()}
    assert got == {"Stone": 1, "stone": 1, composed: 1, decomposed: 1, "lamp.": 2, ",": 1,
                   "a": 1, "b": 1, "c": 1, "🙂": 2}
    assert sum(got.values()) == tokenize(df, "line", keep=("line_id",)).count()
    assert sorted(r.line_id for r in nonblank(df, "line").collect()) == [4, 5, 6, 7, 8]


def test_token_positions_skip_empty_tokens(spark):
    df = spark.createDataFrame([(1, "  x  y\tz ")], "line_id long, line string")
    got = [(r.position, r.token) for r in tokenize(df, "line", keep=("line_id",)).orderBy("position").collect()]
    assert got == [(0, "x"), (1, "y"), (2, "z")]
