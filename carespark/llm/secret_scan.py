"""Secret detection with known patterns and statistical randomness tests, using only native Spark expressions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carespark.llm.corpus import select_id_and_text
from carespark.session import write_through

_ASSIGNMENT_PATTERN = r"(?i)(password|passwd|secret|token|api_?key)[\x22\x27]?\x20*[:=]\x20*[\x22\x27]?([A-Za-z0-9+/_.=-]+)"
# Known secret formats: a regex and a SQL predicate that each match ``m`` must also satisfy.
SECRET_PATTERNS = {
    "assign": (
        _ASSIGNMENT_PATTERN,
        f"length(regexp_extract(m.token, r'{_ASSIGNMENT_PATTERN}', 2)) >= 12",
    ),
    "access": ("AKIA[A-Z0-9]{14,}", "true"),
    "hex": ("[0-9a-f]{16,}", "true"),
}
SECRET_KINDS = (*SECRET_PATTERNS, "random")
CANDIDATE_PATTERN = "[A-Za-z0-9+/_-]{16,}"
# A candidate that mixes standard and URL-safe base64 symbols fits no alphabet, so split it on either set, or on both.
_SUBTOKEN_PATTERNS = ("[A-Za-z0-9+/]{16,}", "[A-Za-z0-9_-]{16,}", "[A-Za-z0-9]{16,}")
# Lower- and uppercase hex, base32, base36, base62, base64 and URL-safe base64. A token uses the first that matches.
ALPHABETS = (
    digits + "abcdef",
    digits + "ABCDEF",
    ascii_uppercase + "234567",
    digits + ascii_uppercase,
    digits + ascii_lowercase,
    digits + ascii_uppercase + ascii_lowercase,
    ascii_uppercase + ascii_lowercase + digits + "+/",
    ascii_uppercase + ascii_lowercase + digits + "-_",
)
# The 13 most frequent letters in prose.
_COMMON_LETTER = "(?i)[etaoinshrdlcu]"
# P-values are binned on a log scale: level k holds values up to exp(-k / _LEVELS_PER_UNIT).
_LEVELS_PER_UNIT = 8
_MAX_LEVEL = 400
_BLOCK_SIZE = 128


def _let(body: str, **bindings: str) -> str:
    """Build SQL for ``body`` with each binding evaluated once. Later bindings may reference earlier ones."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def _array_sum(array_expr: str, term_expr: str = "x") -> str:
    return f"aggregate({array_expr}, 0D, (total, x) -> total + {term_expr})"


def _regex_match_spans(pattern: str, text_expr: str = "text") -> str:
    """Build SQL for the leftmost non-overlapping matches in ``text_expr``, each with ``token``, ``start`` and ``end``.

    End offsets are prefix sums of the gap and match lengths. They are computed in blocks to avoid
    copying a growing array for every match in texts with many matches.
    """
    end_offset = f"int(bases[i div {_BLOCK_SIZE}] + {_array_sum(f'slice(steps, i - i % {_BLOCK_SIZE} + 1, i % {_BLOCK_SIZE} + 1)')})"
    span = _let(
        "named_struct('token', token, 'start', stop - length(token), 'end', stop)",
        stop=end_offset,
    )
    spans = _let(
        f"transform(found, (token, i) -> {span})",
        gaps=f"split({text_expr}, r'{pattern}')",
        steps="transform(found, (token, i) -> length(gaps[i]) + length(token))",
        bases=f"aggregate(sequence(1, size(steps), {_BLOCK_SIZE}), array(0D), (sums, head) -> "
        f"array_append(sums, element_at(sums, -1) + {_array_sum(f'slice(steps, head, {_BLOCK_SIZE})')}))",
    )
    return _let(
        f"if(size(found) = 0, array(), {spans})",
        found=f"regexp_extract_all({text_expr}, r'{pattern}', 0)",
    )


def _candidate_tokens() -> str:
    """Build SQL for the candidate tokens to test for randomness, each with ``token``, ``start`` and ``end``."""
    absolute_span = "named_struct('token', p.token, 'start', run.start + p.start, 'end', run.start + p.end)"
    subtokens = ", ".join(
        _regex_match_spans(pattern, "run.token") for pattern in _SUBTOKEN_PATTERNS
    )
    has_mixed_symbols = "run.token RLIKE '[+/]' AND run.token RLIKE '[_-]'"
    tokens = f"if({has_mixed_symbols}, transform(array_distinct(concat({subtokens})), p -> {absolute_span}), array(run))"
    return (
        f"flatten(transform({_regex_match_spans(CANDIDATE_PATTERN)}, run -> {tokens}))"
    )


def _normal_tail(z: str) -> str:
    """Build SQL for the upper tail of the standard normal distribution, using a logistic approximation."""
    return _let("1 / (1 + exp(least(1.5976 * z + 0.070566 * z * z * z, 200)))", z=z)


def _chi_squared_tail(statistic: str, dof: str) -> str:
    """Build SQL for the upper tail of the chi-squared distribution, using the Wilson-Hilferty approximation."""
    variance = f"(2D / (9 * ({dof})))"
    return _normal_tail(
        f"(cbrt(({statistic}) / ({dof})) - 1 + {variance}) / sqrt({variance})"
    )


def randomness_p_value(token: str) -> str:
    """Build SQL for the p-value that a token is drawn uniformly from its alphabet, or 0 if no alphabet matches.

    Fisher's method combines five tests: chi-squared uniformity of the symbols and of their character classes
    (digit, uppercase, other), a runs test around the alphabet's midpoint, serial correlation, and an
    excess of common letters, which detects long words.
    """
    alphabets = ", ".join(f"'{alphabet}'" for alphabet in ALPHABETS)
    symbol_squares = _array_sum(
        "split(alphabet, '')", f"pow(n - length(replace({token}, x)), 2)"
    )
    char_classes = (
        "filter(array('[0-9]', '[A-Z]', '[^0-9A-Z]'), c -> regexp_like(alphabet, c))"
    )
    class_squares = _array_sum(
        "classes", f"pow(regexp_count({token}, x), 2) / regexp_count(alphabet, x)"
    )
    pair_indices = "sequence(1, size(centred) - 1)"
    sign_changes = _array_sum(pair_indices, "int(centred[x - 1] * centred[x] < 0)")
    lag_products = _array_sum(pair_indices, "centred[x - 1] * centred[x]")
    p_values = (
        _chi_squared_tail(f"k / n * {symbol_squares} - n", "k - 1"),
        _chi_squared_tail(f"k / n * {class_squares} - n", "size(classes) - 1"),
        "2 * " + _normal_tail(f"abs(2 * {sign_changes} - (n - 1)) / sqrt(n - 1)"),
        "2 * " + _normal_tail(f"abs({lag_products}) * 12 / (k * k - 1) / sqrt(n - 1)"),
        _normal_tail(
            f"(regexp_count({token}, '{_COMMON_LETTER}') - 0.5 - n * q) / sqrt(n * q * (1 - q))"
        ),
    )
    combined_p_value = _let(
        "exp(-s) * (1 + s + s * s / 2 + s * s * s / 6 + s * s * s * s / 24)",
        n=f"double(length({token}))",
        k="double(length(alphabet))",
        q=f"regexp_count(alphabet, '{_COMMON_LETTER}') / k",
        classes=char_classes,
        centred=f"transform(split({token}, ''), c -> instr(alphabet, c) - (k + 1) / 2)",
        s="-(" + " + ".join(f"ln({p_value})" for p_value in p_values) + ")",
    )
    matching_alphabet = f"get(filter(array({alphabets}), a -> regexp_like({token}, '^[' || replace(a, '-', r'\\-') || ']+$')), 0)"
    return _let(
        f"if(alphabet IS NULL, 0D, {combined_p_value})", alphabet=matching_alphabet
    )


def _rejection_thresholds(
    scanned_df: DataFrame, false_discovery_rate: float
) -> dict[int, int]:
    """Return, per length class, the lowest level at which the Benjamini-Hochberg procedure rejects randomness."""
    counts_df = (
        scanned_df.selectExpr("inline(candidates)")
        .groupBy("length_class", "level")
        .count()
    )
    length_window = Window.partitionBy("length_class")
    cumulative_share = F.sum("count").over(
        length_window.orderBy(F.desc("level"))
    ) / F.sum("count").over(length_window)
    significant_df = counts_df.withColumn("share", cumulative_share).filter(
        f"exp(-level / {_LEVELS_PER_UNIT}) <= {false_discovery_rate} * share"
    )
    return dict(significant_df.groupBy("length_class").agg(F.min("level")).collect())


def _drop_nested_spans(known_spans: str, random_spans: str) -> str:
    """Build SQL that keeps all ``known_spans`` and any ``random_spans`` not contained in another span.

    With spans sorted by start ascending and end descending, a span is nested if an earlier one ends at or after its end.
    """
    max_end_sql = (
        "aggregate(slice(ends, {}, {}), {}, (most, x) -> greatest(most, x))".format
    )
    preceding_max_end = max_end_sql(
        f"i - i % {_BLOCK_SIZE} + 1",
        f"i % {_BLOCK_SIZE}",
        f"reached[i div {_BLOCK_SIZE}]",
    )
    return _let(
        f"filter(swept, (s, i) -> s.rank < {len(SECRET_PATTERNS)} OR s.end > {preceding_max_end})",
        swept=f"sort_array(transform(concat({known_spans}, {random_spans}), s -> struct(s.start, -s.end, s AS span))).span",
        ends="swept.end",
        reached=f"aggregate(sequence(1, size(ends) + 1, {_BLOCK_SIZE}), array(0), (sofar, head) -> "
        f"array_append(sofar, {max_end_sql('head', _BLOCK_SIZE, 'element_at(sofar, -1)')}))",
    )


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` of ``(kind, start, end)`` in code points, sorted by start, then kind.

    Matches of ``SECRET_PATTERNS`` are always reported. Any token of 16 or more characters, including subtokens
    of a candidate that fits no alphabet, is reported as ``random`` unless the tests reject randomness or
    another span already contains it. The false discovery rate is controlled across the whole corpus, separately
    for each power-of-two length class because test power grows with length: at most about
    ``false_discovery_rate`` of the discarded tokens are actually random.

    Null and empty texts have no spans. Every row is scanned in full, regardless of its id or any duplicates.
    """
    span_sql = "named_struct('start', m.start, 'rank', {}, 'end', m.end)".format
    known_spans = ", ".join(
        f"transform(filter({_regex_match_spans(pattern)}, m -> {predicate}), m -> {span_sql(rank)})"
        for rank, (pattern, predicate) in enumerate(SECRET_PATTERNS.values())
    )
    level = f"least(floor(-{_LEVELS_PER_UNIT} * ln(greatest({randomness_p_value('m.token')}, 1e-300))), {_MAX_LEVEL})"
    candidates = (
        f"transform({_candidate_tokens()}, m -> named_struct('start', m.start, 'end', m.end, "
        f"'length_class', int(log2(m.end - m.start)), 'level', {level}))"
    )
    scanned_df = write_through(
        select_id_and_text(docs).selectExpr(
            "doc_id", f"concat({known_spans}) AS known", f"{candidates} AS candidates"
        )
    )
    thresholds = _rejection_thresholds(scanned_df, false_discovery_rate)
    thresholds_sql = ", ".join(
        str(thresholds.get(length_class, _MAX_LEVEL)) for length_class in range(32)
    )
    random_candidates = (
        f"filter(candidates, m -> m.level < array({thresholds_sql})[m.length_class])"
    )
    sorted_spans = "sort_array({})".format(
        _drop_nested_spans(
            "known",
            f"transform({random_candidates}, m -> {span_sql(len(SECRET_PATTERNS))})",
        )
    )
    output_span = f"named_struct('kind', array{SECRET_KINDS}[s.rank], 'start', s.start, 'end', s.end)"
    return scanned_df.selectExpr(
        "doc_id", f"transform({sorted_spans}, s -> {output_span}) AS spans"
    )
