"""Check secret and PII detection against reference regexes. All credentials and identities are synthetic."""

import base64
import random
import re
from string import ascii_letters, ascii_uppercase, digits

from hypothesis import given, settings
from hypothesis import strategies as st

from carespark.llm import personal_data, secret_scan
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_rows, physical_plan


def reference_secret_spans(text):
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (k, *m.span())
        for k, pattern, group, n in rules
        for m in re.finditer(pattern, text)
        if len(m[group]) >= n
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_pii_spans(text):
    def is_valid_card(value):
        number = re.sub("[ -]", "", value)[::-1]
        luhn_sum = sum(
            map(
                int,
                "".join(
                    str(int(digit) * (1 + i % 2)) for i, digit in enumerate(number)
                ),
            )
        )
        return 14 <= len(number) <= 19 and luhn_sum % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", "[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(re.findall("[0-9]", value)) <= 15,
        ),
    ]
    spans = [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_known_secret_patterns_match_reference(spark):
    fragments = [
        "ToKen",
        "api_key",
        "secret",
        ":",
        "=",
        " ",
        "'",
        '"',
        "AKIA",
        "ABCD123",
        "0123abcd",
        "\N{KEY}",
        "\n",
    ]
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(fragments, k=150))) for n in range(150)
    ] + EDGE_CASE_ROWS
    rows.append((500, "\N{KEY} 0123456789abcdef" * 700))
    results = secret_scan.find_secrets(make_documents_df(spark, rows)).collect()
    actual = [
        (doc_id, [tuple(span) for span in spans if span.kind != "random"])
        for doc_id, spans in results
    ]
    assert sorted(actual, key=repr) == sorted(
        [(n, reference_secret_spans(text or "")) for n, text in rows], key=repr
    )


def test_distinguishes_random_tokens_from_patterned_tokens(spark):
    rng = random.Random(1)
    keys = [
        base64.urlsafe_b64encode(rng.randbytes(30 + 3 * (n % 9))).decode()
        for n in range(200)
    ]
    non_secrets = [
        "AbstractSingletonProxyFactory2",
        "A1" * 20,
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        "usr/share/python3/docs/index",
    ]
    docs_df = make_documents_df(
        spark, list(enumerate(f"see {token} here" for token in keys + non_secrets))
    )
    flagged_ids = {
        row.doc_id for row in secret_scan.find_secrets(docs_df).collect() if row.spans
    }
    assert len(flagged_ids) >= 190 and max(flagged_ids) < len(keys)


def test_detects_short_digit_free_and_embedded_keys(spark):
    # These keys are synthetic, generated for this test.
    rng = random.Random(2)
    key_formats = [
        ("seed ", ascii_uppercase + "234567", 16),
        ("id ", digits + "ABCDEF", 18),
        ("see ", ascii_letters, 20),
        ("https://example.org/my-team/", ascii_letters + digits, 24),
        ("https://example.org/my-team/", ascii_letters + digits + "-_", 40),
        ("https://example.org/my-team/", ascii_letters + digits + "+/", 40),
    ]
    cases = [
        (prefix, "".join(rng.choices(alphabet, k=size)))
        for prefix, alphabet, size in key_formats
        for _ in range(100)
    ]
    benign_text = "internationalization responsibilities misunderstanding getElementsByTagName /my-team/documentation/overview"
    docs_df = make_documents_df(
        spark,
        [*enumerate(f"{prefix}{key} here" for prefix, key in cases), (-1, benign_text)],
    )
    spans = dict(secret_scan.find_secrets(docs_df).collect())
    detected = [
        any(s.start <= len(prefix) and s.end == len(prefix + key) for s in spans[n])
        for n, (prefix, key) in enumerate(cases)
    ]
    assert min(sum(detected[i : i + 100]) for i in range(0, len(detected), 100)) >= 95
    assert spans[-1] == []


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"aZ@.+- ()İ1",
                "25",
                "256",
                "1.2",
                ".3",
                "b.c",
                "+1 555",
                "4111 1111 1111 1111",
            ]
        )
    )
)
def test_anchor_expansion_matches_reference(fragments):
    text = "".join(fragments * 3)
    actual = [
        span
        for span in personal_data.spans_in(text)
        if span[0] in personal_data.BASE_PII_TYPES
    ]
    assert actual == reference_pii_spans(text)


def test_detects_pii_from_context_keywords_and_uri_schemes():
    text = (
        "IBAN: GB82 WEST 1234 5698 7654 32 and iban GB00WEST12345698765432, SSN 123-45-6789, account no. AB1234567, "
        "kim [at] example [dot] org, https://example.org/users/kim, https://example.org/about, tel:555-010-0199, "
        "address: 12 Old Mill Road."
    )
    assert [
        (kind, text[start:end]) for kind, start, end in personal_data.spans_in(text)
    ] == [
        ("iban", "GB82 WEST 1234 5698 7654 32"),
        ("ssn", "123-45-6789"),
        ("account", "AB1234567"),
        ("masked_email", "kim [at] example [dot] org"),
        ("url", "https://example.org/users/kim"),
        ("dialled", "555-010-0199"),
        ("address", "12 Old Mill Road"),
    ]


def test_pii_detection_handles_edge_case_rows(spark):
    result_df = personal_data.with_pii_spans(
        make_documents_df(
            spark,
            [
                *EDGE_CASE_ROWS,
                (1, "\N{KEY} kim@example.org"),
                (2, "9" * 9000 + ".1.1.1"),
            ],
        )
    )
    expected = [(n, []) for n, _ in EDGE_CASE_ROWS] + [
        (1, [{"kind": "email", "start": 2, "end": 17}]),
        (2, []),
    ]
    assert_rows(result_df.select("doc_id", "spans"), expected)


def test_empty_tables(no_documents):
    secrets_df = secret_scan.find_secrets(no_documents)
    assert (
        secrets_df.collect()
        == personal_data.with_pii_spans(no_documents).collect()
        == []
    )
    assert not re.search("Python|Arrow", physical_plan(secrets_df))


def test_scans_entire_document_with_many_hex_ids(spark):
    rng = random.Random(0)
    text = (
        " ".join(f"{rng.getrandbits(64):016x}" for _ in range(30_000))
        + " Zk3Qp9XvT2mB7wRj5LnH8c"
    )
    kinds_df = secret_scan.find_secrets(
        make_documents_df(spark, [(1, text)])
    ).selectExpr("explode(spans.kind) AS kind")
    assert_rows(kinds_df.groupBy("kind").count(), [("hex", 30_000), ("random", 1)])
