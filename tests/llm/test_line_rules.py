"""Quality rules against counting by hand."""

import re
from collections import Counter

from flowlens.llm import line_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def statistics(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) for k in range(5) if windows[tuple(words[i:i + 5])] > 1}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def test_statistics(docs):
    texts = [None, "", "\n \n", "a b c d e f a b c d e", "x " * 40, "é #*\n\né #*\n \n|<>", "a b c d e a b c d e a b c d e z", "one\ntwo\none\none", "w\x0bx\x0cy\rz"]
    rows = line_rules.text_statistics(docs(*enumerate(texts))).collect()
    for row in rows:
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == statistics(texts[row.doc_id]), row.text


def test_documents_made_of_shared_lines_go(docs):
    own = lambda k: f"Text number {'abcdefghijklmnopqrstuvwxyz'[k]} has a long line that no other text of this host has at all."
    footer = "Subscribe to our letter {} and share this page with everyone you know today!"
    rows = [(k, own(k) + "\n" + footer.format(k)) for k in range(20)] + [(50, footer.format(50)), (51, "  " + footer.format(7).upper()), (50, footer.format(50))]
    judged = line_rules.check_documents(docs(*rows), max_share=0.5, min_documents=5)
    kept = {r.doc_id: r.kept for r in judged.collect()}
    assert judged.count() == 23 and all(kept[k] for k in range(20)) and not kept[50] and not kept[51]
    other_host = docs((1, footer.format(1)), source=None)
    assert [r.kept for r in line_rules.check_documents(other_host, min_documents=5).collect()] == [True]
    assert line_rules.check_documents(docs()).count() == 0


def test_small_hosts_lose_their_notices(docs):
    notice = "This page number {} has moved to a new address, please update the links that you have saved."
    own = lambda k: f"Only text {'abcdefghijklmnopqrstuvwxyz'[k]} of this host has this line, and it is long enough to be kept by itself."
    rows = [(k, notice.format(k)) for k in range(10)] + [(10 + k, own(k)) for k in range(20)]
    kept = {r.doc_id: r.kept for r in line_rules.check_documents(docs(*rows)).collect()}
    assert kept == {k: k >= 10 for k in range(30)}


def test_common_lines_are_removed_and_measured_as_written(docs):
    numbers = lambda k: f" {k * 1111111111} / {k * 7777777777} \n"
    rows = [(k, numbers(k)) for k in range(1, 21)] + [(30, "Twelve words of its own stand here, between lines that all share, so it stays.\n" + numbers(3) + "\nand ends")]
    found = {r.doc_id: r for r in line_rules.check_documents(docs(*rows), min_words=2).collect()}
    assert all(r.chars_left == len(r.text_left) for r in found.values())
    assert not any(found[k].kept for k in range(1, 21)) and {found[k].text_left for k in range(1, 21)} == {""}
    assert found[30].kept and found[30].text_left == "Twelve words of its own stand here, between lines that all share, so it stays.\n\nand ends"


def test_very_long_text(docs):
    rows = [(k, "a line that all of them share\n" * 20_000 + f"own {'abcdef'[k]}") for k in range(6)]
    assert {r.text_left for r in line_rules.check_documents(docs(*rows)).collect()} == {f"own {c}" for c in "abcdef"}
