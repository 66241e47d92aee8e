"""Licence phrases against a plain search, and altered notices."""

import re

from barlytics.llm import license_scan

TEXTS = [
    "Released under the MIT License. again: under-the MIT, license",
    "Licensed under the Apache License, Version 2.0.",
    "CC BY-NC 4.0 cc by nc cc by",
    "under the mit é license",
    None,
    "",
    "two words",
    "Permission is hereby granted, free of charge, to any person getting a copy of this new software and associated documentation files (the Software)",
    " ".join(["cc by nc x"] * 3000),
]


def plain(text):
    ws = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    places = [(i, label) for i in range(len(ws)) for label, phrase in license_scan.PHRASES if ws[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(ws), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_phrases_and_notices(spark, documents):
    df = documents(list(enumerate(TEXTS)) + [(0, TEXTS[0]), (None, TEXTS[1])])
    rows = license_scan.scan_licenses(spark, df).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        want = plain(TEXTS[1 if r.doc_id is None else r.doc_id])
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == want
        assert 0 <= r.score <= 1
    # One word replaced and one put in.
    assert {r.doc_id: r.labels for r in rows}[7] == "mit"


def test_altered_notice_is_found(spark, documents):
    notice = dict(license_scan.NOTICES)["bsd"].replace("binary forms", "binary or other forms")
    (row,) = license_scan.scan_licenses(spark, documents([(1, f"a b c {notice} d e")])).collect()
    assert (row.labels, row.base_labels, row.n_base) == ("bsd", "", 0)


def test_any_single_change_keeps_the_label(spark, documents):
    rows, want = [], {}
    for label, notice in license_scan.NOTICES:
        ws = notice.split()
        # The last word of some notices is their version, which is not to be changed.
        for i in range(1, len(ws) - 1):
            for changed in (ws[:i] + ["zz"] + ws[i:], ws[:i] + ["zz"] + ws[i + 1 :], ws):
                want[len(rows)] = label
                rows.append((len(rows), f"a b c {' '.join(changed)} d e"))
    found = {r.doc_id: r.labels for r in license_scan.scan_licenses(spark, documents(rows)).collect()}
    missed = [(rows[i][1], found[i]) for i in want if want[i] not in found[i].split(",")]
    assert missed == []
    assert all(found[i] == want[i] for i in range(2, len(rows), 3))


def test_plain_prose_has_no_label(spark, documents):
    prose = "the terms of the agreement were published by the city and a copy of this report is free of charge to any person under the law"
    (row,) = license_scan.scan_licenses(spark, documents([(1, prose)])).collect()
    assert row.labels == ""


def test_no_documents(spark, documents):
    assert license_scan.scan_licenses(spark, documents([])).collect() == []
