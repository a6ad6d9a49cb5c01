"""Toxicity, benchmark matches, url verdicts and preference pairs on small rows made up for the tests."""

import random
import re
from collections import Counter
from itertools import combinations

from quarry.llm.preference_format import preference_pairs
from quarry.llm.template_match import find_contamination, unsearchable
from quarry.llm.toxicity import fold, learn_lexicon, score_toxicity
from quarry.llm.url_rules import judge_urls


def test_disguised_words_score_like_plain_ones(spark):
    rows = [(f"word{i} {'vileword' if i % 4 == 0 else 'kind'} next{i} more", int(i % 4 == 0)) for i in range(400)]
    lexicon = learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert len(lexicon) == 1 and "viieword".startswith(next(iter(lexicon)))
    texts = ["a vileword", "a V1LEW0RD!", "a vіlеword", "fine words", "", None, "vilewords are here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, lexicon, exceptions=("vilewords are",)).collect()}
    assert all(scores[i] >= 0.7 for i in (0, 1, 2)) and all(scores[i] == 0 for i in (3, 4, 5, 6))
    assert fold("É1!") == " ei " and score_toxicity(docs.limit(0), {}).count() == 0


def test_words_of_fixed_phrases_and_short_words_are_learned(spark):
    toxic = [(f"word{i} {'you vileword' if i % 2 else 'just zug'} next{i} more", 1) for i in range(60)]
    copies = [("this copied text has words that stand nowhere else", 1)] * 40
    clean = [(f"word{i} you kind just zugs next{i} more", 0) for i in range(300)]
    lexicon = learn_lexicon(spark.createDataFrame(toxic + copies + clean, "text string, toxic int"))
    assert len(lexicon) == 2 and "zug " in lexicon and any("viieword".startswith(start) for start in lexicon)
    docs = spark.createDataFrame(list(enumerate(["you vileword", "a ZUG!", "two zugs", "a copied text"])), "doc_id long, text string")
    found = {r.doc_id: (r.score >= 0.7, len(r.matches)) for r in score_toxicity(docs, lexicon).collect()}
    assert found == {0: (True, 1), 1: (True, 1), 2: (False, 0), 3: (False, 0)}


def test_benchmark_items_with_new_parameters_are_found(spark):
    item = "A train leaves the old station at 60 km and reaches the river bridge after 15 minutes while another waits there"
    other = item.replace("60", "95").replace("15", "40")
    texts = [f"Some words before. {item} and after.", f"Intro here. {other}", "Nothing of the kind is written in this text at all today", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.kind) for r in find_contamination(docs, items).collect()}
    assert found == {(0, 7, "exact"), (1, 7, "reparameterised")}
    assert find_contamination(docs.limit(0), items).count() == 0


def test_an_item_beside_its_variant_is_found(spark):
    item = "A train leaves the old station at 60 km and reaches the river bridge after 15 minutes while another waits there"
    other = item.replace("60", "95").replace("15", "40")
    twice = "The red box holds 3 of the small green apples today. The red box holds 5 of the small green apples today."
    edited = item.replace("reaches", "then slowly reaches")
    texts = [f"{item}. {other}", f"Before it. {twice}", f"{other}. {edited}. {other}", f"{other}. {other.replace('95', '70')}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, twice)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.kind, r.share) for r in find_contamination(docs, items).collect()}
    assert found.keys() == {(0, 7), (1, 8), (2, 7), (3, 7)}
    assert found[0, 7] == ("exact", 1.0) and found[1, 8] == ("exact", 1.0) and found[3, 7] == ("reparameterised", 1.0)


def test_short_items_and_lists_of_names_are_found(spark):
    items = ["Who painted the ceiling?", "12 + 7 - 5 = ?", "in Anna Bert Carla Dora Emil Frida Gustav Hanna Ida Jakob", "Nobody asks this"]
    texts = [f"Some text. {items[0]} And more. {items[0]}", f"Work out {items[1]}", f"They met {items[2]} there", "12 + 8 - 5 = ? Who painted the wall?", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_contamination(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.kind, r.share) for r in found} == {(i, i, "exact", 1.0) for i in range(3)} and len(found) == 3


def test_an_item_of_one_or_two_words_is_not_searched(spark):
    docs = spark.createDataFrame([(1, "Yes. That is a text"), (2, "no more of this")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Yes."), (2, "No more"), (3, None), (4, "more of this")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in find_contamination(docs, items).collect()] == [(2, 4)]
    assert sorted(r.item_id for r in unsearchable(items).collect()) == [1, 2, 3]


def test_longest_fixed_rule_holds(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow")]
    urls = ["http://a.Example.NET/en/1?x", "https://example.net/de/1#t", "http://notnet/x", "http://net", "no scheme", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in judge_urls(pages, rules, spark.createDataFrame([], "url string, verdict string")).collect()}
    assert [(found[i].host, found[i].path, found[i].rule) for i in range(6)] == [
        ("a.example.net", "/en/1", "example.net/en/"), ("example.net", "/de/1", "net/"), ("notnet", "/x", None),
        ("net", "", None), ("", "", None), ("", "", None)]
    assert found[0].verdict == "allow" and found[1].verdict == "block" and found[5].verdict == "allow"


def test_mined_rules_equal_a_search_of_all_combinations(spark):
    rng = random.Random(5)
    name = lambda: (f"http://{rng.choice(['win', 'news', 'shop', 'blog'])}.{rng.choice(['big', 'red', 'old'])}.example/{rng.choice(['a', 'b', 'c'])}", None)[rng.random() < 0.02]
    tokens = lambda url: frozenset(re.findall("[a-z]+", url[7:])) if url else frozenset()
    wicked = lambda own: {"win", "big"} <= own or "shop" in own and "c" in own
    labels = [(url, rng.choice(["allow", "block"]) if rng.random() < 0.02 else "block" if wicked(tokens(url)) else "allow") for url in (name() for _ in range(400))]
    support, blocked = Counter(), Counter()
    for url, verdict in labels:
        for size in range(1, 6):
            for part in combinations(sorted(tokens(url)), size):
                support[part] += 1
                blocked[part] += verdict == "block"
    rules = [(max(blocked[p], n - blocked[p]) / n, max(blocked[p], n - blocked[p]), "block" if 2 * blocked[p] > n else "allow", set(p)) for p, n in support.items()]
    rules = [r for r in rules if r[0] >= 0.9 and r[1] >= 3]
    pages = [(i, name()) for i in range(80)] + [(80, "http://win.big.example/new"), (80, "http://win.big.example/new"), (81, "http://other/"), (82, "http://x/" + "long/" * 20_000)]
    found = judge_urls(spark.createDataFrame(pages, "page_id long, url string"), [], spark.createDataFrame(labels, "url string, verdict string")).collect()
    assert len(found) == len(pages)
    for row in found:
        own = tokens(dict(pages)[row.page_id])
        fitting = [r for r in rules if r[3] <= own]
        best = max((r[:2] for r in fitting), default=None)
        assert row.verdict in ({r[2] for r in fitting if r[:2] == best} or {"allow"})
        assert (row.mined is None) == (not fitting)


def test_common_turns_are_rendered_once(spark):
    turns = "conv_id long, turn long, role string, text string"
    chosen = [(1, 0, "user", "hi"), (1, 1, "assistant", "good"), (1, 1, "assistant", "good"), (2, 0, "user", None), (3, 0, "user", "only")]
    rejected = [(1, 0, "user", "hi"), (1, 1, "assistant", "bad"), (1, 2, "user", "why"), (2, 0, "user", None)]
    found = {r.conv_id: r for r in preference_pairs(spark.createDataFrame(chosen, turns), spark.createDataFrame(rejected, turns)).collect()}
    one = found[1]
    assert set(found) == {1, 2} and one.prompt == "<|user|>\nhi<|end|>\n" and one.chosen == "<|assistant|>\ngood<|end|>\n"
    assert "".join(part for part in [one.rejected]) == "<|assistant|>\nbad<|end|>\n<|user|>\nwhy<|end|>\n"
    assert [m.learn for m in one.rejected_mask] == [False, True, False, False]
    assert sum(m.chars for m in one.rejected_mask) == len(one.rejected)
    assert found[2].chosen == found[2].rejected == ""
