import os
import re
from collections import Counter

import pytest

from kedai.llm.html_text import main_text, extract_main_text
from kedai.llm.license_texts import MIT
from kedai.llm.licenses import known_digests, scan_licenses
from kedai.llm.quality_rules import judge_quality, keep_good
from kedai.llm.queries import URL_RULES
from kedai.llm.url_rules import RuleTrie, UrlRule, judge_urls


def brute_force_repeats(text):
    words = re.findall("[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    return len({i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)})


def test_quality_counts_match_brute_force(spark, small_dir, docs_of):
    odd = ["", "  \n", "a", "a b c", "a b c a b c", "x " * 500, "é\x0bü c\td", "one\n\none\ntwo\n two", "a a a a"]
    texts = odd + [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").limit(60).collect()]
    got = {r.doc_id: r for r in judge_quality(docs_of(*enumerate(texts), (-1, None))).collect()}
    for i, text in enumerate(texts):
        words = re.findall("[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        assert (got[i].n_words, got[i].word_chars) == (len(words), sum(map(len, words)))
        assert got[i].n_dup_lines == len(lines) - len(set(lines))
        assert got[i].n_repeat_words == brute_force_repeats(text)
    assert got[-1].n_words == 0 and not got[-1].kept


def test_kept_rows_keep_all_columns(docs_of, prose):
    docs = docs_of((1, "the of and to " + prose(80)), (2, "short"), (3, None), (1, "the of and to " + prose(80)))
    kept = keep_good(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [1, 1]
    assert keep_good(docs.limit(0)).count() == 0


@pytest.mark.parametrize("url, rule, verdict", [
    ("http://a.example.com/en/1", "example.com/en/", "block"),
    ("http://WWW.example.com/en/1", "www.example.com/en/", "allow"),
    ("http://m.www.example.com/en/", "www.example.com/en/", "allow"),
    ("http://example.com/en", "com/", "allow"),
    ("http://x.net/fr/2?q#z", "net/fr/", "block"),
    ("http://x.net/de/2", None, "allow"),
    ("http://xcom/", None, "allow"),
    ("no host", None, "allow"),
    (None, None, "allow"),
])
def test_url_rules(spark, url, rule, verdict):
    pages = spark.createDataFrame([(1, url, "x")], "page_id int, url string, rule string")
    row = judge_urls(pages, URL_RULES).first()
    assert (row.rule, row.verdict) == (rule, verdict)


def test_block_wins_over_allow_for_the_same_entry():
    for rules in ([UrlRule("allow", "a.b"), UrlRule("block", "a.b")], [UrlRule("block", "a.b"), UrlRule("allow", "a.b")]):
        assert RuleTrie(rules).match("x.a.b", "/").verdict == "block"


def test_article_is_cut_from_its_surroundings(spark):
    page = """<html><head><title>T</title></head><body><nav><a>Home</a></nav><div class="cookie-notice">We use</div>
      <div id="story"><h1>Head &amp; line</h1><p>First   <i>para</i>graph.<p>Second<br>one.</div><div class="ad">Buy</div>
      <section id="comments"><p>Nice!</p></section><form><p>Name</p></form><script>var p = "<p>x</p>"</script><footer>(c)</footer>"""
    assert main_text(page) == "Head & line\n\nFirst paragraph.\n\nSecond one."
    assert main_text("") == main_text("<p> </p>") == main_text("<script>x") == ""
    rows = extract_main_text(spark.createDataFrame([(1, None, None, "t")], "page_id int, url string, html string, text string"))
    assert rows.first().asDict() == {"page_id": 1, "url": None, "text": "", "n_chars": 0}


def test_licences_survive_case_punctuation_and_copyright_lines(spark, docs_of):
    docs = docs_of((1, "Copyright (c) 2020 Somebody\n" + MIT.upper()), (2, "Intro\nreleased under the mit licence"), (3, "MIT"),
                   (4, None), (5, ""))
    found = {(r.doc_id, r.line, r.license) for r in scan_licenses(docs, known_digests(spark)).collect()}
    assert found == {(1, None, "MIT"), (2, 1, "MIT")}


def test_licence_files_are_found_with_their_title(spark, docs_of):
    docs = docs_of((1, "MIT License\n\nCopyright (c) 2020 Somebody\n" + MIT), (2, "The MIT License (MIT)\n" + MIT))
    assert {(r.doc_id, r.line, r.license) for r in scan_licenses(docs, known_digests(spark)).collect()} == {(1, None, "MIT"), (2, None, "MIT")}


@pytest.mark.skipif(not os.path.isdir("/usr/share/common-licenses"), reason="needs the licence texts that Debian installs")
def test_long_licences_are_found_whole(spark, docs_of):
    files = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0"}
    texts = []
    for name in files:
        with open(f"/usr/share/common-licenses/{name}", encoding="utf-8") as file:
            texts.append(file.read().upper())
    found = [(r.doc_id, r.license) for r in scan_licenses(docs_of(*enumerate(texts)), known_digests(spark)).where("line is null").collect()]
    assert sorted(found) == list(enumerate(files.values()))
