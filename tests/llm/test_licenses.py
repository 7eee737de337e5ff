import re

from tripmart.llm import jobs, licenses


def brute(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    places = sorted((i, label) for p, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split())
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_phrases_equal_a_plain_search(make_docs, odd_docs, spark, small_dir):
    made = make_docs([
        (10, "MIT License, mit license mit-license. GNU General Public License gnu general public"),
        (11, "cc by cc\nby CC-BY-NC 4.0"), (12, "Kit mit K license"), (13, "Apache Licensé apache license apache licenses"),
    ])
    for docs in (made, odd_docs, jobs.documents(spark, small_dir)):
        texts = {(r.doc_id, brute(r.text)) for r in docs.select("doc_id", "text").collect()}
        report = licenses.license_report(docs)
        got = report.collect()
        assert len(got) == docs.count()
        assert {(r.doc_id, (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels)) for r in got} == texts


def test_notice_is_found_with_words_left_out_and_added(make_docs):
    text = "x y Redistribution and use in source or any binary forms, with or without modification, are permitted z"
    unlike = "permission to use the source and binary files may be asked for"
    got = {r.doc_id: r for r in licenses.license_report(make_docs([(1, text), (2, unlike)])).collect()}
    assert got[1].labels == "bsd" and got[1].n_base == 0 and got[1].base_labels == "" and 0.8 <= got[1].score <= 1
    assert got[2].labels == "" and got[2].score == 0


def test_no_documents(no_docs):
    assert licenses.license_report(no_docs).count() == 0
