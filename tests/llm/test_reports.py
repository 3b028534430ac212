"""Check report counts and digests against Python reference implementations on full tables."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from carespark.llm import reports
from tests.support import assert_rows, read_dataset_rows


@pytest.fixture(scope="module")
def texts(odd_dir) -> dict[int, str]:
    return dict(
        sorted(
            (row["doc_id"], row["text"] or "")
            for row in read_dataset_rows(odd_dir, "documents")
        )
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def extract_digits(match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def is_card(match) -> bool:
    luhn_terms = (
        sum(divmod(digit << n % 2, 10))
        for n, digit in enumerate(extract_digits(match)[::-1])
    )
    return 14 <= len(extract_digits(match)) <= 19 and sum(luhn_terms) % 10 == 0


SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
}
PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": ("[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


@pytest.mark.parametrize(
    ("report", "kinds"),
    [(reports.secret_spans, SECRET_RULES), (reports.personal_data_spans, PII_RULES)],
)
def test_base_spans(spark, odd_dir, texts, report, kinds):
    expected = []
    for doc_id, text in texts.items():
        matches = {
            kind: list(filter(is_valid, re.finditer(pattern, text)))
            for kind, (pattern, is_valid) in kinds.items()
        }
        spans = sorted(
            ((kind, *match.span()) for kind in kinds for match in matches[kind]),
            key=lambda span: span[1],
        )
        expected.append(
            (
                doc_id,
                *map(len, matches.values()),
                sha256(",".join("{}:{}:{}".format(*s) for s in spans)),
            )
        )
    assert_rows(report(spark, odd_dir).drop("spans"), expected)


def test_benchmark_overlap(spark, odd_dir, texts):
    def split_words(text):
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    ngram_index, expected = defaultdict(set), []
    for item in read_dataset_rows(odd_dir, "benchmark"):
        words = split_words(item["text"])
        for i in range(max(len(words) - 12, bool(words))):
            ngram_index[words[i : i + 13]].add(str(item["item_id"]))
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, words in (
        (doc_id, split_words(text)) for doc_id, text in texts.items()
    ):
        spans = [
            (i, i + n)
            for n in ngram_sizes
            for i in range(len(words) - n + 1)
            if words[i : i + n] in ngram_index
        ]
        n_matched = len({position for span in spans for position in range(*span)})
        item_ids = sorted(
            {item_id for span in spans for item_id in ngram_index[words[slice(*span)]]}
        )
        expected.append(
            (
                doc_id,
                len(words),
                n_matched,
                len(item_ids),
                sha256(",".join(item_ids)),
                0 < len(words) <= 20 * n_matched,
            )
        )
    assert_rows(reports.benchmark_overlap(spark, odd_dir), expected)


def test_packed_tokens(spark, odd_dir, texts):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{reports.TOKENIZER_FILE}"
    )
    expected, start = [], 0
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert_rows(reports.packed_tokens(spark, odd_dir), expected)


def test_deduplicated_lines(spark, odd_dir, texts):
    doc_ids_by_line, expected = defaultdict(set), []
    for doc_id, text in texts.items():
        for line in text.encode().lower().split(b"\n"):
            doc_ids_by_line[line.strip()].add(doc_id)
    owner_by_line = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(ids) >= 5 and len(key.decode()) >= 40
    }
    for doc_id, lines in ((doc_id, text.split("\n")) for doc_id, text in texts.items()):
        retained_lines = [
            line
            for line in lines
            if owner_by_line.get(line.encode().lower().strip(), doc_id) == doc_id
        ]
        expected.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                sha256("\n".join(retained_lines)),
            )
        )
    assert_rows(reports.deduplicated_lines(spark, odd_dir), expected)


def test_mixture_rates_match_target_weights(spark, odd_dir, texts):
    rows = reports.mixture_rates(spark, odd_dir).collect()
    targets = dict(sorted({(row.domain, row.target_tokens) for row in rows}))
    sampled_tokens = sum(
        row.rate * row.n_tokens * np.array(row.posterior) for row in rows
    )
    weights = np.array([reports.LANGUAGE_WEIGHTS.get(domain, 1) for domain in targets])
    assert len(rows) == len(texts)
    assert list(targets.values()) == pytest.approx(
        weights / weights.sum() * sum(row.n_tokens for row in rows)
    )
    assert sampled_tokens == pytest.approx(list(targets.values()), rel=0.01)
