import random
import re

import pytest

from souk.llm import jobs
from souk.llm.automaton import build, parse
from souk.llm.secret_scan import BASE_RULES, secret_spans, scanner

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
BASE_KINDS = tuple(rule.kind for rule in BASE_RULES)
# Made-up credentials for the tests.
KEY = "AKIA" + "TESTONLY" * 2
HEX = "0123456789abcdef" * 2


def by_regex(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(BASE_KINDS[rule], start, end) for start, rule, end in sorted(found)]


def base_spans(text):
    return [span for span in scanner().spans(text) if span[0] in BASE_KINDS]


def test_one_pass_finds_what_each_regex_finds():
    rng = random.Random(7)
    parts = ["password", "passwd", "Secret", "TOKEN", "api_key", "apikey", '"', "'", " ", "  ", ":", "=", "AKIA", "?",
             "ABCDEFGHIJKLMNOP", "0123456789abcdef", "abc", "x", "-", "é", "漢", "\n", "deadbeef"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        assert base_spans(text) == by_regex(text), text


def test_a_failed_match_uses_up_its_text():
    assert base_spans("password=token: abcdef") == []
    assert base_spans("password=short token: abcdef") == [("assign", 15, 28)]


def test_service_keys_are_found_beside_the_base_rules():
    text = f"é ghp_{'a1B2' * 9} and -----BEGIN RSA PRIVATE KEY-----"
    assert scanner().spans(text) == [("github", 2, 42), ("private_key", 47, 78)]


@pytest.mark.parametrize("text", ["token=" * 40_000, "a" * 300_000, "AKIA" * 60_000, "token: " * 40_000])
def test_long_texts_equal_the_regexes(text):
    assert base_spans(text) == by_regex(text)


@pytest.mark.parametrize("pattern", ["a(b|cd)*e?", "[a-c]{2,3}x", "(a|ab)(c|bcd)+", r"\x61{2}b*"])
def test_automaton_accepts_what_the_regex_accepts(pattern):
    automaton = build([parse(pattern)], anywhere=False)
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices("abcdex", k=rng.randint(0, 7)))
        state = automaton.start
        for byte in text.encode():
            state = automaton.rows[state][byte]
        assert (state >= automaton.accepting) == bool(re.fullmatch(pattern, text)), text


def test_null_empty_repeated_rows_and_clashing_columns(spark):
    rows = [(1, f"key {KEY}", "a"), (1, f"key {KEY}", "a"), (2, None, "b"), (3, "", None), (None, HEX, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = [[tuple(s) for s in r.s] for r in docs.select("*", secret_spans("text").alias("s")).collect()]
    assert found == [[("access", 4, 24)], [("access", 4, 24)], [], [], [("hex", 0, 32)]]
    assert docs.limit(0).select(secret_spans("text")).count() == 0


def test_report_over_a_table_folder(spark, tmp_path):
    docs = spark.createDataFrame([(1, f"token={KEY}"), (2, None)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    first, second = sorted(jobs.secrets(spark, str(tmp_path)).collect())
    assert (first.n_assign, first.n_access, first.n_hex, first.spans) == (1, 1, 0, "assign:0:26,access:6:26")
    assert (second.n_assign, second.spans) == (0, "")
