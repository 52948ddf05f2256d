"""Benchmark leaks, personal data, URLs and licences over small rows made up for the tests."""

import random
import re

from saaslens.llm import decontaminate, licenses, pii, urls
from saaslens.llm.queries import SITE_RULES


def distance(item: str, text: str) -> int:
    """Edit distance to the closest part of ``text``, by the plain table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_bit_parallel_distance_equals_the_plain_table():
    rng = random.Random(1)
    for _ in range(300):
        item, text = ("".join(rng.choices("abc ", k=rng.randint(1, n))) for n in (90, 120))
        assert decontaminate.closest(item, text)[0] == distance(item, text)


def test_edited_items_are_found_and_others_left(spark):
    rng = random.Random(2)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "re") for b in ("ta", "so", "ve", "di", "pa", "gu")]
    items = [(i, " ".join(rng.choices(words, k=40))) for i in range(6)]
    benchmark = spark.createDataFrame([*items, items[0], (7, None), (8, "ta so"), (None, "x" * 40)], "item_id long, text string")
    rows, want = [(90, None), (91, ""), (92, "ta so"), (93, " ".join(rng.choices(words, k=3000)))], set()
    for i, (key, item) in enumerate(items):
        for edits in (0, 3, 7, 60):
            text = list(item)
            for at in rng.sample(range(len(text)), edits):
                text[at] = rng.choice(["", "#", "##"])
            text = " ".join(rng.choices(words, k=50)) + "\n" + "".join(text).upper().replace(" ", "  ") + " end"
            rows.append((100 * i + edits, text))
            if distance(item, decontaminate.plain(text)) <= int(0.04 * len(item)):
                want.add((100 * i + edits, key))
    rows += [(94, "some kata so ve"), (95, "ta  SO.")]
    want |= {(92, 8), (95, 8)}  # a short item counts only unchanged and as whole words
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = decontaminate.find_leaks(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want) >= 12
    assert decontaminate.find_leaks(documents, benchmark.limit(0)).collect() == []


def test_patterns_find_the_leftmost_matches():
    """Random strings of the characters that matter, compared with the plain patterns."""
    rng = random.Random(3)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(20_000):
        text = "".join(rng.choices("ab@.%1 2-", k=rng.randint(1, 30)))
        found = pii.base_spans(text)
        assert found["email"] == [m.span() for m in email.finditer(text)], text
        assert found["ip"] == [m.span() for m in ip.finditer(text) if all(int(p) < 256 for p in m[0].split("."))], text


def test_personal_data_and_revealing_words(spark):
    """Invented names, addresses and numbers; the card number is a public test number."""
    fillers = [f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(300)]
    rng = random.Random(5)
    rows = [(i, f"{' '.join(rng.choices(fillers, k=9))} Zanzibarov wrote from zan@example.org {' '.join(rng.choices(fillers, k=9))}") for i in range(12)]
    rows += [(20 + i, " ".join([*rng.choices(fillers, k=40), "wrote from"])) for i in range(600)]
    rows += [(900, "only Zanzibarov here"), (901, "call +49 (30) 1234-5678 or pay 4111 1111 1111 1111 at 10.0.0.1"), (902, None), (903, ""), (903, "")]
    rows.append((904, "9" * 100_000 + " " + "a" * 100_000 + "@"))
    documents = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in pii.find_personal_data(documents).collect()}
    assert found[900].spans == "term:5:15" and found[900].base == ""
    assert found[901].base == "ip:54:62,card:31:50,phone:5:23"
    assert found[902].spans == found[903].spans == found[904].spans == ""
    masked = {r.doc_id: r for r in pii.mask_personal_data(documents).collect()}
    assert masked[900].text == "only [TERM] here" and masked[902].text is None and masked[5].spans == "clash"
    assert masked[901].text == "call [PHONE] or pay [CARD] at [IP]"
    assert "[TERM] wrote from [EMAIL]" in masked[3].text
    assert pii.find_personal_data(documents.limit(0)).collect() == []


def test_few_documents_reveal_a_name_far_from_the_address(spark):
    """Invented names and addresses: a greeting, a long signature, and near copies of one page."""
    rng = random.Random(7)
    fillers = [f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(300)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(fillers, k=n))

    rows = [(i, f"Dear Quillfeather, {prose(80)} write to quill@example.org") for i in range(2)]
    rows += [(10 + i, f"{prose(90)} Brambleworth {'of the old mill by the river ' * 4} bram@example.org") for i in range(12)]
    page = prose(200)
    rows += [(100 + i, f"Marrowdale {page} office@example.org {i}") for i in range(9)]
    rows += [(200 + i, f"dear {prose(60)} write to of the old mill by the river") for i in range(900)]
    rows += [(2001, "so was Brambleworth"), (2002, "and Marrowdale")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    texts = {r.doc_id: r.text for r in pii.mask_personal_data(documents).collect()}
    assert texts[0].startswith("Dear [TERM], word") and "[TERM] of the old mill" in texts[10]
    assert texts[2001] == "so was [TERM]" and texts[2002] == "and Marrowdale" and texts[100].startswith("Marrowdale word")
    assert not any("[TERM]" in texts[200 + i] for i in range(900))


def test_longest_rule_wins(spark):
    cases = {
        "http://A.NET/x": "net/", "http://a.net": None, "http://b.example.net/en/1?x": "example.net/en/", "http://b.example.net/en": "net/",
        "https://example.com/de/": "example.com/de/", "https://example.com/de?/de/": None, "http://xnet/": None, "http://a.org/fr/x#y": "org/fr/",
        "foo": None, "": None, None: None, "://net/": "net/", "http://net.com/en/": None, "http:///en/": None,
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(cases)], "page_id long, url string, host string")
    got = urls.judge_urls(pages, SITE_RULES).orderBy("page_id").collect()
    assert [r.rule for r in got] == list(cases.values())
    assert (got[0].host, got[0].path, got[0].verdict) == ("a.net", "/x", "block") and got[1].verdict == "allow"


def test_trie_agrees_with_trying_every_rule():
    rng = random.Random(6)
    rules = [(rng.choice(["allow", "block"]), ".".join(rng.choices("abc", k=rng.randint(1, 3))), rng.choice(["", "/", "/x", "/x/", "/x/y", "/xy/x"])) for _ in range(40)]
    trie = urls.build_trie(rules)
    for _ in range(3000):
        host, path = ".".join(rng.choices("abcd", k=rng.randint(1, 4))), "".join(rng.choices(["/", "/x", "/xy", "/y"], k=rng.randint(0, 4)))
        fits = [(len(h + p), v == "block", h + p, v) for v, h, p in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        assert urls.judge(trie, host, path) == max(fits, default=None)


def test_licences_from_headers_and_folders(spark):
    rows = [
        ("a/LICENSE", "The project\nReleased under the MIT License."), ("a/b/c/x.py", "print(1)"), ("a/y.py", "# Licensed under the Apache License, Version 2.0."),
        ("a/b/COPYING", "This work is licensed under the GNU General Public License, version 3."), ("other/z.py", "driving licence lessons for all in town"),
        ("other/z.py", None), (None, "Licensed under CC BY-NC 4.0."), ("top.py", ""), ("a/b/d/e/w.py", None),
    ]
    files = spark.createDataFrame([(*r, "clash") for r in rows], "path string, text string, licence string")
    got = {(r.path, r.text): (r.licence, r.licence_from) for r in licenses.scan_licences(files).collect()}
    assert list(got[r] for r in rows) == [
        ("MIT", "header"), ("GPL-3.0", "folder"), ("Apache-2.0", "header"), ("GPL-3.0", "header"), (None, None),
        (None, None), (None, None), (None, None), ("GPL-3.0", "folder"),
    ]
    assert licenses.scan_licences(files.limit(0)).collect() == []
