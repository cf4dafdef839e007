"""Personal data, quality rules and URL rules against plain Python (texts, numbers and addresses are made up)."""

import random
import re
from collections import Counter

from civicfeed.llm import pii
from civicfeed.llm.page_labels import label_pages
from civicfeed.llm.pii import KINDS, find_personal_data, personal_data_query
from civicfeed.llm.quality_rules import judge, with_measures
from civicfeed.llm.url_filter import RULES, judge_urls

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(d):
    return sum(x if i % 2 == 0 else 2 * x - 9 * (x > 4) for i, x in enumerate(map(int, reversed(d)))) % 10 == 0


def plain_spans(text):
    out = []
    for k, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            d = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 16 <= len(d) <= 19 and luhn(d), "phone": 8 <= len(d) <= 15}[kind]:
                out.append((k, m.start(), m.end()))
    return out


def test_personal_data_base_spans(spark):
    rng = random.Random(1)
    bits = ["a@b.c", "x_y@", "@", ".", "_", "😀", "1.2.3.4", "10.0.0.256", ".5", "4111 1111 1111 1111", "4111111111111112",
            "+1 (555) 010-9999", "+", "-", " ", "é", "12", "(", "mail", "a@b.c_d@e.f.g", "007.1.01.0", "\n"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 14))) for _ in range(600)]
    texts += [None, "", "7" * 60_000, "a." * 30_000, "+1 " * 5000, "1 " * 20_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, base string")
    got = {r.doc_id: r for r in find_personal_data(docs).collect()}
    for i, t in enumerate(texts):
        assert [tuple(s) for s in got[i].base] == plain_spans(t), t[:200]
        assert all(a.end <= b.start or b.end <= a.start for a in got[i].added for b in got[i].base)
    assert find_personal_data(docs.limit(0)).isEmpty() and len(KINDS) == 4


def test_written_out_addresses_of_a_rare_kind_are_added(spark, monkeypatch):
    monkeypatch.setattr(pii, "TRAINING_ROWS", 400)
    # All addresses and numbers are made up for the test.
    lead = lambda i: "so " + "x" * (i % 7) + " "
    texts = [lead(i) + (f"name{i}@host.org" if i % 20 == 0 else f"name{i} (at) host (dot) org" if i % 20 == 1 else f"order {5551000000 + i}")
             for i in range(3000)]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    got = {r.doc_id: [texts[r.doc_id][a.start:a.end] for a in r.added] for r in rows}
    assert got == {i: [f"name{i} (at) host (dot) org"] if i % 20 == 1 else [] for i in range(3000)}


def repeated(words):
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    n = Counter(runs)
    return len({i + k for i, r in enumerate(runs) if n[r] > 1 for k in range(8)})


def test_quality_measures(spark):
    rng = random.Random(2)
    texts = [None, "", "\n \n", "a", "#a *b $%&|<> é"]
    for _ in range(150):
        text = "".join(rng.choice("ab") + rng.choice([" ", " ", "\n", "\t", "\x0b "]) for _ in range(rng.randint(0, 60)))
        texts.append(text)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, bad int")
    for r in with_measures(docs).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated(words))


def test_quality_rules_learn_what_is_labelled(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    noisy = lambda i: i % 4 == 0
    rows = [(i, " ".join(word() + ("##" if noisy(i) else "") for _ in range(60))) for i in range(400)] + [(1000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 0 if noisy(i) else 1) for i in range(300)] + [(None, 0), (5, None), (9999, 0)], "doc_id long, quality int")
    verdicts = judge(docs, labels).collect()
    assert all(r.kept != noisy(r.doc_id) for r in verdicts if r.doc_id < 1000)
    assert [r.base_failed for r in verdicts if r.doc_id == 1000] == [True]
    assert judge(docs, labels.limit(0)).filter("kept").count() == 400
    assert judge(docs.limit(0), labels).isEmpty()
    clashing = judge(docs.limit(3).selectExpr("*", "'clash' as n_words", "'clash' as rule"), labels.limit(0))
    assert clashing.columns.count("n_words") == clashing.columns.count("rule") == 1 and clashing.first().n_words > 0


def test_url_rules(spark):
    urls = [None, "", "example.com/en/", "http://Example.COM/en/1", "https://www.example.com/en/", "http://a.www.example.com/en/x?y#z",
            "http://badexample.com/en/", "x://b.net/es/1", "http://b.net/es", "http://b.net#/fr/", "http://com", "http://com/", "a://b://c/d"]
    rows = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, template string")
    got = {r.page_id: r for r in judge_urls(rows).collect()}
    for i, url in enumerate(urls):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fit = [r for r in RULES if ("." + host).endswith("." + r.split("/")[0]) and path.startswith("/" + r.split("/", 1)[1])]
        rule = max(fit, key=len, default=None)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == (RULES[rule] if rule else "allow")


def test_pages_like_blocked_ones_are_blocked(spark):
    known = [(i, f"http://h.org/spam/{i}") for i in range(200)] + [(1000 + i, f"http://h.org/news/{i}") for i in range(200)]
    other = [(2000, "http://h.org/spam/x/"), (2001, "http://h.org/news/y")]
    rules = {"h.org/spam/1": "block", "h.org/spam/2": "block", "h.org/spam/3": "block", "h.org/spam/4": "block", "h.org/spam/5": "block",
             "h.org/spam/6": "block", "h.org/spam/7": "block", "h.org/spam/8": "block", "h.org/spam/9": "block", "h.org/news/1": "allow"}
    pages = spark.createDataFrame(known + other, "page_id long, url string")
    got = {r.page_id: r.verdict for r in judge_urls(pages, rules).collect()}
    assert (got[2000], got[2001]) == ("block", "allow")
    assert judge_urls(pages.limit(0), rules).isEmpty()


def test_templates_are_learned_from_labelled_pages_of_any_depth(spark):
    page = lambda i, kind: f"http://shop{i % 3}.org/a/b/{i}/c/{kind}/{i}"
    rows = [(i, page(i, "offers" if i % 2 else "guides")) for i in range(3000)] + [(5000, "http://other.org/a/b/1/c/offers/1"), (None, None)]
    # One page in five has a label, and one label in 50 is wrong.
    labels = [(i, (i % 2 == 1) != (i % 250 == 5)) for i in range(0, 3000, 5)] + [(None, True), (7, None)]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), {"none/": "allow"},
                     spark.createDataFrame(labels, "page_id long, spam boolean")).collect()
    assert len(got) == len(rows)
    assert {r.page_id for r in got if r.verdict == "block"} == {i for i in range(3000) if i % 2}
    assert {r.template for r in got if r.host == "shop1.org"} == {"/a/b/*/c/offers/*", "/a/b/*/c/guides/*"}


def test_page_labels(spark):
    # Made-up pages: running text, stuffed text, link lists, hidden text, and odd ones.
    text = " ".join(f"word{i}" for i in range(80))
    pages = {"<p>" + text + "</p><a href='x'>more</a>": False, "<p>" + "cheap pills now " * 60 + "</p>": True,
             "".join(f"<a href='{i}'>offer {i}</a> " for i in range(60)): True, f"<script>{text}</script><!-- {text}": None,
             "<p>short": None, None: None, "": None, "<a " * 2000: True}
    rows = spark.createDataFrame([(i, h, "clash") for i, h in enumerate(pages)], "page_id long, html string, words string")
    assert [r.spam for r in label_pages(rows).orderBy("page_id").collect()] == list(pages.values())
