import re
from collections import Counter

from quarry.llm.line_quality import judge_quality
from tests.llm.texts import SCHEMA, documents, words


def counts(text):
    own, seen, repeated = words(text), set(), 0
    often = Counter(tuple(own[i:i + 3]) for i in range(len(own) - 2))
    covered = {i + k for i in range(len(own) - 2) if often[tuple(own[i:i + 3])] > 1 for k in range(3)}
    for line in (text or "").split("\n"):
        if words(line):
            repeated += line in seen
            seen.add(line)
    return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered)


def test_counts_equal_brute_force(spark):
    rows = documents(4)
    rows += [(1000 + i, t, "a") for i, t in enumerate([
        "a a a a a", "x y z\nx y z\n\n \nx y z", "a b c a b c a b", "# $ | <b> 100% & *", "a b\x1fc d\x0be"])]
    found = judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()
    for r in found:
        assert tuple(r.counts) == counts(r.text), r.text
        assert r.base_failed == (r.counts.words < 50 or 100 * r.counts.repeat_words > 50 * r.counts.words)
    assert len(found) == len(rows)


def test_lines_are_judged_before_texts(spark):
    prose = "\n".join(" ".join(f"word{i}x{j}" for j in range(12)) + "." for i in range(6))
    menu = "Home | News | Sport | Weather | Video | More"
    rows = [(1, prose, "a"), (2, f"{menu}\n{prose}\nLicensed under CC BY 4.0.", "a"),
            (3, "\n".join(f"{menu} {i} | {i + 1} | " + " | ".join(f"m{i}q{j}" for j in range(20)) for i in range(6)), "a"),
            (4, None, None), (5, "", "a")]
    found = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1].kept and found[1].clean_text == prose
    assert found[2].kept and found[2].clean_text == prose
    assert not found[3].base_failed and not found[3].kept and found[3].clean_text == ""
    assert not found[4].kept and not found[5].kept
    assert judge_quality(spark.createDataFrame([], SCHEMA)).count() == 0
