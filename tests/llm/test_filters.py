"""URL rules, quality rules and benchmark passages against plain versions."""

import random
import re
from collections import Counter

from slotwise.llm import decontaminate, quality_rules, url_rules
from slotwise.llm.url_rules import Rule

RULES = [
    Rule(True, "org", "/"),
    Rule(False, "example.org", "/es/"),
    Rule(False, "example.org", "/en/1"),
    Rule(True, "example.org", "/en/12/a"),
    Rule(False, "a.example.org", "/"),
    Rule(False, "com", "/de/"),
]


def plain_rule(host, path):
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: (r.host.count("."), len(r.path)), default=None)


def test_url_rules_equal_a_look_at_every_rule(spark, monkeypatch):
    hosts = ["Example.ORG", "example.org", "a.example.org", "b.a.example.org", "notexample.org", "org", "shop.com", "example.org:80", "ÉXAMPLE.com"]
    paths = ["", "/", "/es", "/es/", "/en/1", "/en/123/x", "/en/12/a", "/en/12/ab?x=/de/", "/de/#/es/", "/en//1", "?q=/es/"]
    urls = [f"{scheme}{h}{p}" for scheme in ("https://", "") for h in hosts for p in paths] + [None, "", "x://", "http://org/\n/de/"]
    pages = spark.createDataFrame([(n, u, "old") for n, u in enumerate(urls)], "id long, url string, rule string")
    one_trie = {r.id: r for r in url_rules.with_url_verdict(pages, RULES).collect()}
    for n, url in enumerate(urls):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
        rule = plain_rule(host, path)
        want = (host, path, rule and rule.host + rule.path, "allow" if rule is None or rule.allow else "block")
        assert (one_trie[n].host, one_trie[n].path, one_trie[n].rule, one_trie[n].verdict) == want, url
    monkeypatch.setattr(url_rules, "TRIE_RULES", 2)
    assert {r.id: r for r in url_rules.with_url_verdict(pages, RULES).collect()} == one_trie
    without = url_rules.with_url_verdict(pages, [], allow_others=False)
    assert {(r.rule, r.verdict) for r in without.collect()} == {(None, "block")}


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs, covered = Counter(zip(words, words[1:], words[2:], strict=False)), set()
    for n in range(len(words) - 2):
        if runs[tuple(words[n : n + 3])] > 1:
            covered |= {n, n + 1, n + 2}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_text_statistics_equal_a_plain_count(spark):
    rnd = random.Random(2)
    texts = [None, "", " \n\t ", "a", "a b", "a a a", "a a a a", "a b c a b c", "x\n\nx\n x\nx\r\n", "é漢🙂 | # \x0b\x1c\xa0 z", "word " * 30_000]
    texts += ["".join(rnd.choices(["a ", "b ", "c", "d\n", "#", " ", "\n", "!"], k=rnd.randint(0, 120))) for _ in range(300)]
    docs = spark.createDataFrame([(n, t, "old") for n, t in enumerate(texts)], "id long, text string, kept string")
    judged = quality_rules.with_quality_verdict(docs)
    for r in judged.collect():
        got = r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words
        assert got == plain_statistics(texts[r.id]), texts[r.id]
        assert r.base_failed == (got[0] < 50 or 100 * got[4] > 50 * got[0])
        assert not (r.base_failed and r.kept)
    assert judged.where("kept").count() == sum(r.kept for r in judged.collect())
    assert quality_rules.with_quality_verdict(docs.limit(0)).count() == 0


def test_clean_prose_is_kept_and_junk_is_not(spark):
    """Both texts are made up."""
    prose = " ".join(f"The house {n} of street{n} is old{n} and quiet{n}." for n in range(12))
    junk = " ".join(f"BUY{n}!! NOW{n}!!" for n in range(40))
    docs = spark.createDataFrame([(prose,), (junk,)], "text string")
    assert {r.text: r.kept for r in quality_rules.with_quality_verdict(docs).collect()} == {prose: True, junk: False}


def plain_passages(text, items, window):
    found = re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, ids = set(), set()
    for item, item_text in items:
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), item_text or ""))
        size = min(window, len(words))
        runs = {tuple(words[n : n + size]) for n in range(len(words) - size + 1)} if size else set()
        for n in range(len(found) - size + 1 if size else 0):
            if tuple(found[n : n + size]) in runs:
                hit |= set(range(n, n + size))
                ids |= {item} - {None}
    return len(found), len(hit), sorted(map(str, ids))


def test_passages_equal_a_search_for_every_window(spark):
    rnd = random.Random(3)
    words = ["a", "b", "C", "é", "d4", "漢"]

    def text(most):
        return "".join(w + rnd.choice([" ", ", ", "\n"]) for w in rnd.choices(words, k=rnd.randint(0, most)))

    items = [(n, text(12)) for n in range(20)] + [(20, None), (21, ""), (None, "a b a b"), (3, "a a a"), (3, "a a a"), (4, "!?")]
    texts = [None, "", "a", "a a a a a a", "b " * 20_000, *(text(80) for _ in range(150))]
    docs = spark.createDataFrame([(n, t, "old") for n, t in enumerate(texts)], "id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for window in (4, 10):
        for pass_bytes in (1 << 20, 200):  # one pass and several
            got = decontaminate.with_passages(docs, benchmark, window, pass_bytes=pass_bytes)
            for r in got.collect():
                assert (r.n_words, r.n_hit, sorted(r["items"])) == plain_passages(texts[r.id], items, window), texts[r.id]
    assert {r.n_hit for r in decontaminate.with_passages(docs, benchmark.limit(0)).collect()} == {0}


def test_texts_in_languages_of_any_script_are_kept(spark):
    """The sentences are made up; no word list fits the first two."""
    texts = [" ".join(s.format(n=chr(97 + n)) for n in range(20)) for s in ("Старый дом{n} стоит{n} у реки{n}.", "Το σπίτι{n} είναι{n} κοντά{n}.", "Dom{n} nie jest już{n} stary{n}.", "JETZT{n} KAUFEN{n} GRATIS{n}.")]
    judged = quality_rules.with_quality_verdict(spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "id long, text string"))
    assert {r.id: r.kept for r in judged.collect()} == {0: True, 1: True, 2: True, 3: False}
