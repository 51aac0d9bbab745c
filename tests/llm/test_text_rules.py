"""Personal data, quality rules and repeated lines against plain Python. All
texts, addresses and numbers are made up."""

import re
from collections import Counter

import pytest

from orderlens.llm import line_dedup, line_rules, pii

PII_SCHEMA = "doc_id long, text string, pii string"
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def plain_spans(text):
    out = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub(r"[^0-9]", "", m[0])
            if (kind == "ip" and max(map(int, m[0].split("."))) > 255
                    or kind == "card" and not (14 <= len(digits) <= 19 and luhn(digits))
                    or kind == "phone" and not 10 <= len(digits) <= 15):
                continue
            out.append((m.start(), rank, kind, m.end()))
    return [(k, s, e) for s, _, k, e in sorted(out)]


TEXTS = [
    None, "", "no data here", "mail a.b@example.com_c@example.org, or x@y@z.example.net.",
    "🙂 é host 10.0.0.1.2.3.4.5 and 300.1.1.1 and 001.002.003.004",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 and 4111111111111111 5",
    "+1 (555) 010-9999 call +49 30 1234567 890 12 (5", "+12345", "1.2.3.4@5.6",
    "9" * 50_000 + " " + "a" * 50_000 + " 1 2 3 4 5 6 7 8 9 0" * 3000,
    "x@example.com " * 3000,
]


def test_base_spans_equal_plain_search(spark):
    df = spark.createDataFrame([(i, t, "own") for i, t in enumerate(TEXTS)], PII_SCHEMA)
    for r in pii.find_personal_data(df).collect():
        got = [(s.kind, s.start, s.end) for s in r.pii if s.kind in pii.ALWAYS]
        assert got == plain_spans(r.text or ""), r.text and r.text[:80]
        assert all((r.text or "")[s.start:s.end] == s.text for s in r.pii)
    assert pii.find_personal_data(df.where("false")).count() == 0


def test_checksums_and_context_decide_on_further_kinds(spark):
    texts = ["IBAN GB82 WEST 1234 5698 7654 32 please", "IBAN GB83 WEST 1234 5698 7654 32 please",
             "DE89370400440532013000", "my SSN is 123-45-6789", "part 123-45-6789", "call (555) 010-1234", "order 555-010-1234"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kinds = {r.doc_id: [s.kind for s in r.pii if s.kind not in pii.ALWAYS] for r in pii.find_personal_data(df).collect()}
    assert kinds == {0: ["iban"], 1: [], 2: ["iban"], 3: ["ssn"], 4: [], 5: ["local_phone"], 6: []}
    clean = {r.doc_id: r.text for r in pii.redact(df).collect()}
    assert clean[3] == "my SSN is <ssn>" and clean[4] == texts[4]


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_plain_counts(spark):
    phrase = " ".join(f"w{i}" for i in range(8))
    texts = [None, "", " \n\t", "a b c", phrase, f"{phrase} {phrase}", f"{phrase} x {phrase} y\n{phrase}", "a " * 500,
             "one line\none line\n\n\n| # |\n| # |\r\n é è 🙂", " ".join(str(i % 91) for i in range(30_000)),
             " ".join(str(i * i) for i in range(300)) + f" {phrase} z {phrase}"]
    df = spark.createDataFrame([(i, t, "h", 5) for i, t in enumerate(texts)], "doc_id long, text string, source string, KEPT int")
    for r in line_rules.apply_rules(df).collect():
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == plain_measures(texts[r.doc_id] or ""), r.doc_id
        assert r.base_failed == (got[0] < 20 or 100 * got[4] > 30 * got[0])
        assert r.kept == (not r.base_failed)
    assert line_rules.apply_rules(df.where("false")).count() == 0


def test_lines_of_many_documents_go_and_copies_do_not_count(spark):
    own = lambda i: " ".join(f"{w}{i}x" for w in "abcdefghijklmnopqrstuvwxy")
    menu = "Home | Products | About us " + " ".join(f"{c}-menu" for c in "abcdefghijklmnopqrst")
    rows = ([(i, f"{menu}\n{own(i)}", "shop") for i in range(30)] + [(100, menu, "shop"), (101, menu, None)]
            + [(200 + i, own("copy"), "shop") for i in range(40)])
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = {r.doc_id: r for r in line_rules.apply_rules(df).collect()}
    # Digits are ignored in comparing lines, so these own lines differ by letters only where they should.
    assert out[101].kept and out[101].text == menu
    assert not out[100].kept and out[100].words_left == 0
    assert all(out[200 + i].kept for i in range(40))
    assert all(menu not in out[i].text for i in range(30))


def plain_dedup(docs, least):
    """Delete every word that lies in a run of ``least`` words found earlier."""
    seen, out = {}, {}
    for doc, text in sorted(docs.items()):
        words, gone = text.split(), set()
        for i in range(len(words) - least + 1):
            where = seen.setdefault(tuple(words[i:i + least]), (doc, i))
            if where != (doc, i):
                gone |= set(range(max(i, where[1] + least if where[0] == doc else 0), i + least))
        pieces = re.findall(r"(?:^\s+)?\S+\s*", text)
        out[doc] = "".join(x for i, x in enumerate(pieces) if i not in gone) if gone else text
    return out


@pytest.mark.parametrize("seed", range(3))
def test_repeated_passages_go_as_by_brute_force(spark, seed):
    import random

    rnd = random.Random(seed)
    pool = [" ".join(rnd.choice("abcdefgh") * 2 for _ in range(rnd.randint(0, 9))) for _ in range(25)]
    docs = {}
    for d in range(60):
        lines = [rnd.choice(pool) if rnd.random() < 0.3 else f"own {d} {i} {rnd.random()}" for i in range(rnd.randint(0, 14))]
        if d and rnd.random() < 0.6:
            other = docs[rnd.randrange(d)].split("\n")
            a = rnd.randrange(len(other))
            at = rnd.randint(0, len(lines))
            lines[at:at] = other[a:a + rnd.randint(1, 9)]
        docs[d] = "\n".join(lines)
        if d and rnd.random() < 0.5:
            # A passage that starts and ends within lines.
            words, other = docs[d].split(" "), docs[rnd.randrange(d)].split(" ")
            a, at = rnd.randrange(len(other)), rnd.randint(0, len(words))
            words[at:at] = other[a:a + rnd.randint(9, 30)]
            docs[d] = " ".join(words)
    df = spark.createDataFrame([(d, t, "own") for d, t in docs.items()], "doc_id long, text string, words_removed string").repartition(4)
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_passages(df, min_words=12).collect()}
    assert got == plain_dedup(docs, 12)


def test_repeated_passages_in_odd_texts(spark):
    passage = "word " * 60
    texts = [None, "", "short", passage, f"before\n{passage}\nafter", "\n".join(["a"] * 200), f"{passage}\n{passage}\n", passage]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_passages(df).collect()}
    # Within the text of one word, the run from the 11th word on repeats the first.
    assert got == {0: None, 1: "", 2: "short", 3: "word " * 50, 4: "before\nafter", 5: "a\n" * 50, 6: "", 7: ""}
    assert line_dedup.drop_repeated_passages(df.where("false")).count() == 0


def test_repeated_ids_are_told_apart_by_their_texts(spark):
    passage, own = (" ".join(f"{w}{i}" for i in range(60)) for w in "pq")
    rows = [(1, passage), (1, passage), (1, own), (None, f"see {passage} there"), (2, f"see {passage} there")]
    df = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, version string")
    got = sorted((str(r.doc_id), r.text, r.version) for r in line_dedup.drop_repeated_passages(df).collect())
    # A missing id comes first.
    assert got == sorted([("1", "", "kept"), ("1", "", "kept"), ("1", own, "kept"),
                          ("None", f"see {passage} there", "kept"), ("2", "", "kept")])
