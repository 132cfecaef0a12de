"""Quality counts against plain Python, and verdicts on plain cases."""

from __future__ import annotations

import collections
import re

from graphloom.llm.quality import default_rules, judge_quality, order_rules

SCHEMA = "doc_id bigint, text string, words int, kept string"


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = collections.defaultdict(list)
    for i in range(len(words) - 2):
        windows[tuple(words[i:i + 3])].append(i)
    repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}
    seen, dup = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(repeated)


def prose(n, start=0):
    return " ".join(f"w{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}{'uvwxyz'[i // 100 % 6]}" + "." * (i % 12 == 11)
                    for i in range(start, start + n))


TEXTS = [None, "", " \n\t", "a", "a b", "a b c", "a b c a b c", "x x x x x", "é\U0001f600 b\x0bc\x1cd", "l\nl\n\nl\r\nl\r",
         "one two three\none two three\n \n \n", "a b c d a b c e b c d", "# | <b> $5 &amp; 3%*", "\x0b\n\x0b\n", prose(400),
         prose(200) + "\n" + prose(200), prose(60) + " x" * 61]


def test_counts(spark):
    rows = [(i, t, 1, "x") for i, t in enumerate(TEXTS)] + [(None, "a b", 1, "x")] * 2
    got = judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    for r in got:
        want = counts(r.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, repr(r.text)
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)


def test_verdicts(spark):
    # Junk made up for the test: symbols, capitals, tables, one line again and again.
    junk = [re.sub(r"(\w+)", r"\1###", prose(90)), prose(90).upper(), prose(90).replace(" ", " | "),
            "\n".join([prose(30, 10 * i) for i in range(5)] + [prose(9, 500)] * 7)]
    clean = [prose(90), prose(300).replace("w", "é"), prose(80) + " # 5%"]
    rows = [(i, t, 0, "") for i, t in enumerate(junk + clean)]
    got = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [got[i] for i in range(len(rows))] == [False] * len(junk) + [True] * len(clean)


def test_scripts_without_case(spark):
    def text(letters, stop, size=5):
        words = ["".join(letters[(i * 7 + k * (i % 5 + 1)) % len(letters)] for k in range(size)) + letters[i % len(letters)] * (i // 9 % 3)
                 for i in range(90)]
        return " ".join(w + stop * (i % 10 == 9) for i, w in enumerate(words))

    texts = [text("ابتثجحخدذرزسشصضطظعغفقكلمنهوي", "."), text("ابتجدرسشعفقلمنهوي", "؟"), text("אבגדהוזחטיכלמנסעפצקרשת", "."),
             text(["का", "कि", "मे", "रा", "न", "स", "ह", "ती", "लो", "प", "मा", "दी", "वि", "य", "ज", "गु", "ब"], "।"), text("กขคงจชซญดตถทนบปผพฟมยรลวสหอ", "", 30),
             text("的一是不了人我在有他这中大来上国", "。", 30)]
    junk = text("0123456789", ".")
    got = judge_quality(spark.createDataFrame([(i, t, 0, "") for i, t in enumerate([*texts, junk])], SCHEMA)).collect()
    assert {r.doc_id: r.kept for r in got} == {i: i < len(texts) for i in range(len(texts) + 1)}


def test_order_and_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert judge_quality(empty).collect() == []
    assert set(order_rules(empty, default_rules())) == set(default_rules())
