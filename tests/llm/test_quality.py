import re
from collections import Counter

from tripmart.llm import jobs, quality


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = text.split("\n")
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    again = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def test_measurements_equal_a_plain_count(make_docs, odd_docs, spark, small_dir):
    made = make_docs([(1, "a b " * 30), (2, "one two three four five six seven eight nine " * 2), (3, "#a |b\n#a |b\n \n \n"), (4, "x" * 9 + "\x1c\x85y z")])
    for docs in (made, odd_docs, jobs.documents(spark, small_dir)):
        got = quality.quality_ledger(docs, keep=["doc_id", "text"]).collect()
        assert len(got) == docs.count()
        assert all((r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute(r.text) for r in got)


def test_filter_keeps_clean_rows_whole_and_drops_junk(make_docs):
    clean = " ".join(f"word{i} and" for i in range(40))
    rows = [(1, clean, "s", 5), (2, clean.upper(), "s", 5), (3, clean.replace(" ", "### "), "s", 5), (4, "same words again " * 30, "s", 5), (5, None, None, None)]
    assert [tuple(r) for r in quality.filter_by_policy(make_docs(rows)).collect()] == [rows[0]]


def test_ablation_counts_what_one_rule_rejects_alone(make_docs):
    clean = " ".join(f"word{i} and" for i in range(40))
    ledger = quality.quality_ledger(make_docs([(1, clean), (2, clean.upper()), (3, "SHORT TEXT"), (4, "short text")]))
    got = {r.rule: (r.failed, r.rejected_by_it_alone) for r in quality.ablation(ledger, "web-1").collect()}
    assert got["few_words"] == (2, 1) and got["upper_case"] == (2, 1) and got["symbols"] == (0, 0)
