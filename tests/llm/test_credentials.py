"""All keys, passwords, accounts and hosts in this file are fake test data."""

import hashlib
from collections import Counter

from shelfcast.llm import reports
from shelfcast.llm.credentials import find_secrets, redact_secrets
from tests.llm import brute_force
from tests.llm.corpus import (
    to_multiset,
    document,
    make_dataframe,
    make_documents,
    make_edge_case_documents,
)

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_SECRET = "MadeUp0/" * 5
STRONG_SECRET_KINDS = ("assign", "access", "hex")


def _collect_secrets(spark, texts: list[str], **options) -> list[list[tuple[str, str]]]:
    rows = (
        find_secrets(make_dataframe(spark, make_documents(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(kind, row.text[start:end]) for kind, start, end in row.secrets]
        for row in rows
    ]


def test_strong_secrets_match_brute_force_on_corpus(
    spark, corpus_folder, supplied_texts
):
    rows = reports.secret_spans(spark, corpus_folder).orderBy("doc_id").collect()

    assert [row.doc_id for row in rows] == list(supplied_texts) and any(
        row.spans for row in rows
    )
    for row, text in zip(rows, supplied_texts.values()):
        expected = brute_force.find_strong_secrets(text, with_names=True)
        formatted_spans = [":".join(map(str, span)) for span in expected]
        assert row[1:4] == tuple(
            Counter(kind for kind, *_ in expected)[kind] for kind in STRONG_SECRET_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span.startswith(STRONG_SECRET_KINDS)
        ] == formatted_spans


def test_reported_assignment_span_covers_full_match(spark, tmp_path):
    text = f"é token = '{'ab' * 12}' user=alice secret=short"
    make_dataframe(spark, make_documents([text]), clashing=False).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    (row,) = reports.secret_spans(spark, tmp_path).collect()

    assert row.spans == "assign:2:35,hex:11:35,account:42:47"
    assert row[1:5] == (1, 0, 1, hashlib.sha256(b"assign:2:35,hex:11:35").hexdigest())


def test_strong_secrets_match_brute_force_on_edge_cases(spark):
    texts = [
        f"🙂é ApiKey\" : '{'ab' * 12}' {'c' * 23} TOKEN={FAKE_ACCESS_KEY} {FAKE_ACCESS_KEY[:-1]}",
        "token=token = abcdefg, secret=12345 passwd:123456 toKen=abcdefg secret\t=abcdefg",
        f"{'x ' * 300_000}password=far-at-the-end",
    ]
    rows = (
        make_edge_case_documents()
        + make_documents(texts)
        + [document(None, FAKE_ACCESS_KEY)] * 2
    )

    actual = find_secrets(make_dataframe(spark, rows)).collect()

    assert Counter((row.doc_id, row.found) for row in actual) == Counter(
        (row["doc_id"], "mine") for row in rows
    )
    for row in actual:
        assert list(map(tuple, row.secrets)) == brute_force.find_strong_secrets(
            row.text
        )


def test_weak_matches_require_complementary_match_in_scope(spark):
    cases = {
        f"{FAKE_SECRET} and https://db.example.test": [],
        "user=alice host=db.example.test": [],
        f"{FAKE_ACCESS_KEY}\n{FAKE_SECRET}": [
            ("access", FAKE_ACCESS_KEY),
            ("random", FAKE_SECRET),
        ],
        f"{FAKE_ACCESS_KEY}\n \n{FAKE_SECRET}": [("access", FAKE_ACCESS_KEY)],
        "user=alice\n[other]\npwd=not-real": [],
        "é login: alice, pwd=not-real; host=db.example.test:5432": [
            ("account", "alice"),
            ("passphrase", "not-real"),
            ("host", "db.example.test:5432"),
        ],
        "postgres://bob:pw1@db.example.test/app": [
            ("url_user", "bob"),
            ("url_password", "pw1"),
            ("url", "db.example.test"),
        ],
    }
    assert _collect_secrets(spark, list(cases)) == list(cases.values())


def test_max_match_distance_is_exact_at_any_offset(spark):
    texts = [
        f"{' ' * offset}{FAKE_ACCESS_KEY}{' ' * gap}{FAKE_SECRET}"
        for gap in (70, 71)
        for offset in range(0, 80, 7)
    ]
    assert [len(secrets) for secrets in _collect_secrets(spark, texts, reach=70)] == [
        2
    ] * 12 + [1] * 12


def test_scans_duplicate_ids_independently_and_finds_all_secrets_in_dump(spark):
    dump = "".join(f"user=name{i} pwd=not-real-{i}\n" for i in range(5000))
    rows = [
        document(1, "user=alice"),
        document(1, "           pwd=not-real"),
        document(2, dump),
    ]
    counts_df = find_secrets(make_dataframe(spark, rows)).selectExpr(
        "doc_id", "size(secrets)"
    )
    assert to_multiset(counts_df) == {(1, 0): 2, (2, 10_000): 1}


def test_redaction_replaces_overlapping_findings_once(spark):
    texts = [f"é token='{'ab' * 12}' by user=alice.", "nothing here", "", None]
    redacted = (
        redact_secrets(make_dataframe(spark, make_documents(texts)), "#")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in redacted] == ["é token='#' by user=#", *texts[1:]]


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_dataframe(spark, [])).count() == 0
