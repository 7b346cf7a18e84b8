"""Test PII and secret detection and redaction. All addresses, numbers and credentials are synthetic."""

import re
from random import Random

import numpy as np
import pytest

from fleetloom.llm import pii
from fleetloom.llm.boosting import BoostedTrees
from fleetloom.llm.pii_examples import generate_synthetic_examples
from fleetloom.llm.secret_scan import find_secrets
from fleetloom.llm.spans import CONTEXT_CHARACTERS, SpanFinder, find_spans, redact
from tests.llm.support import (
    assert_passed_through,
    documents,
    with_colliding_columns,
    make_docs,
)
from tests.support import to_multiset, get_executed_plan, table

SPAN_COLUMNS = ("doc_id", "kind", "start", "end")
ACCESS = "AKIA" + "TEST" * 4
RANDOM_TOKEN = "q7Lm2Xv9Rk4Tz8Wn3Yp6Hs1Jd5Gf0Bc"


def digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def is_card(match):
    luhn_sum = sum(
        sum(divmod(digit * (1 + pos % 2), 10))
        for pos, digit in enumerate(digits(match)[::-1])
    )
    return 12 <= len(digits(match)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": ("[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 9 <= len(digits(match)) <= 15),
}
REFERENCE_SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


def find_reference_spans(text, patterns):
    spans = []
    for kind, (pattern, is_valid) in patterns.items():
        spans += [
            (kind, *match.span())
            for match in re.finditer(pattern, text)
            if is_valid(match)
        ]
    return sorted(spans, key=lambda span: span[1])


def make_random_texts(fragments, count):
    rng = Random(0)
    return ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(count)]


def values(spans_df, texts):
    matches_by_doc = [[] for _ in texts]
    for row in sorted(spans_df.collect(), key=lambda row: row.start):
        matches_by_doc[row.doc_id].append(
            (row.kind, texts[row.doc_id][row.start : row.end])
        )
    return matches_by_doc


@pytest.fixture(scope="module")
def model(spark):
    return pii.train(generate_synthetic_examples(spark))


def test_base_pii_spans_match_reference_patterns(spark, model):
    fragments = [
        *"a@.-+ ()0é😀\n_",
        "b.c",
        "x@y.z",
        "12",
        "255",
        "256",
        "0007",
        "1.2.3",
        ".4",
        "4111111111111111",
        "+49 ",
    ]
    texts = make_random_texts(fragments, 1500)
    spans_df = (
        pii.find_pii(documents(spark, texts), model).where("base").select(*SPAN_COLUMNS)
    )
    expected = [
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in find_reference_spans(text, REFERENCE_PII_PATTERNS)
    ]
    assert {
        span[1] for span in expected
    } == REFERENCE_PII_PATTERNS.keys() and to_multiset(spans_df) == to_multiset(
        expected
    )
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(spans_df))


def test_additional_candidates_are_classified_by_format_and_context(spark, model):
    cases = {
        "ring (415) 555-0132 now": [("phone", "(415) 555-0132")],
        "my phone is 4155550132 thanks": [("phone", "4155550132")],
        "your order 4155550132 has left": [],
        "write to jo [at] example [dot] org": [("email", "jo [at] example [dot] org")],
        "née rené.9@example.com": [
            ("email", "rené.9@example.com"),
            ("email", ".9@example.com"),
        ],
        "SSN 219-29-9999, pay DE89 3704 0044 0532 0130 00": [
            ("ssn", "219-29-9999"),
            ("iban", "DE89 3704 0044 0532 0130 00"),
        ],
        "seen at 2001:db8::8a2e:7334 at 12:30:45": [("ip", "2001:db8::8a2e:7334")],
        "on 2024-03-17 we sold 1 250 000 units of version 2.0.": [],
    }
    assert values(pii.find_pii(documents(spark, cases), model), list(cases)) == list(
        cases.values()
    )


def test_context_keyword_applies_to_all_numbers_listed_after_it(spark, model):
    numbers = ["4155550132", "4155550133", "4155550134"]
    texts = [f"{keyword}: {', '.join(numbers)}" for keyword in ("phone", "order")]
    assert values(pii.find_pii(documents(spark, texts), model), texts) == [
        [("phone", number) for number in numbers],
        [],
    ]


def test_span_context_is_surrounding_text_including_other_matches(spark):
    texts = [
        *make_random_texts(["1", "22", "x", ", ", "é😀", "-" * 45, "3" * 45], 200),
        "x" * 100,
    ]
    spans = find_spans(
        documents(spark, texts),
        [SpanFinder("number", "[0-9]++"), SpanFinder("mark", "x")],
    ).collect()
    assert len(spans) == sum(len(re.findall("[0-9]+|x", text)) for text in texts)
    for span in spans:
        assert span.before == texts[span.doc_id][: span.start][-CONTEXT_CHARACTERS:]
        assert span.after == texts[span.doc_id][span.end :][:CONTEXT_CHARACTERS]


def test_precision_and_recall_on_unseen_examples(spark, model):
    examples_df = generate_synthetic_examples(spark, 1500, seed=1)
    labeled_spans = set(examples_df.selectExpr("doc_id", "inline(spans)").collect())
    detected_spans = pii.find_pii(examples_df, model).collect()
    model_spans = {row[:4] for row in detected_spans if not row.base}
    assert len(model_spans & labeled_spans) >= 0.95 * len(model_spans)
    assert len({row[:4] for row in detected_spans} & labeled_spans) >= 0.95 * len(
        labeled_spans
    )


def test_untrained_model_finds_only_base_spans(spark):
    untrained_model = pii.train(generate_synthetic_examples(spark, 0))
    texts = ["call (415) 555-0132 or a@b.cd"]
    assert values(pii.find_pii(documents(spark, texts), untrained_model), texts) == [
        [("email", "a@b.cd")]
    ]


def test_boosted_trees_learn_interaction_and_column_expression_matches_predict(spark):
    x, y = np.random.default_rng(0).integers(0, 10, (2, 500))
    trees = BoostedTrees.fit({"x": x, "y y": y}, (x > 2) ^ (y > 5))
    expected = trees.predict({"x": x, "y y": y})
    assert np.array_equal(expected > 0.5, (x > 2) ^ (y > 5))
    scored_df = table(spark, "x long, `y y` long", zip(x.tolist(), y.tolist())).select(
        trees.probability()
    )
    assert np.allclose(np.ravel(scored_df.collect()), expected)


def test_base_secret_spans_match_reference_patterns(spark):
    fragments = [
        *"=:\"' \nxé😀",
        "Token",
        "api_KEY",
        "ſecret=",
        "passwd=",
        "abc",
        "0123456789ab",
        "AKIA",
        "ABCD1234",
    ]
    texts = make_random_texts([*fragments, "\n\n"], 3000)
    spans_df = find_secrets(documents(spark, texts)).where("base").select(*SPAN_COLUMNS)
    expected = [
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in find_reference_spans(text, REFERENCE_SECRET_PATTERNS)
    ]
    assert {
        span[1] for span in expected
    } == REFERENCE_SECRET_PATTERNS.keys() and to_multiset(spans_df) == to_multiset(
        expected
    )


def test_weak_credential_parts_require_complementary_part_in_same_scope(spark):
    cases = {
        f"{ACCESS} {RANDOM_TOKEN}": [("access", ACCESS), ("secret", RANDOM_TOKEN)],
        f"{RANDOM_TOKEN} pwd=tr0ub": [],
        "user=alice host=db.example.com": [],
        "user=alice\npwd=tr0ub": [
            ("identifier", "user=alice"),
            ("secret", "pwd=tr0ub"),
        ],
        "user=alice\n\npwd=tr0ub": [],
        "user=alice\n[other]\npwd=tr0ub": [],
        "user=alice pwd=${PWD} some_long_function_name_v2": [],
        f"https://example.com/{RANDOM_TOKEN}": [],
        "pg://bob:tr0ub@db.example.com/x": [
            ("identifier", "bob"),
            ("secret", "tr0ub"),
            ("endpoint", "db.example.com"),
        ],
        "login: bob password=hunter2": [
            ("identifier", "login: bob"),
            ("assign", "password=hunter2"),
        ],
    }
    assert values(find_secrets(documents(spark, cases)), list(cases)) == list(
        cases.values()
    )


def test_max_pairing_distance_is_exact_regardless_of_bin_boundaries(spark):
    cases = [(offset, gap) for offset in range(25) for gap in (1, 19, 20, 21)]
    texts = [
        f"{' ' * offset}user={'z' * 50}{' ' * gap}pwd=tr0ub" for offset, gap in cases
    ]
    spans_df = find_secrets(documents(spark, texts), reach=20).select(
        "doc_id", "start", "partner_start"
    )
    expected_starts = {
        doc_id: (offset, offset + 55 + gap)
        for doc_id, (offset, gap) in enumerate(cases)
        if gap <= 20
    }
    assert to_multiset(spans_df) == to_multiset(
        (doc_id, *pair[::step])
        for doc_id, pair in expected_starts.items()
        for step in (1, -1)
    )


def test_pairs_parts_across_long_section_and_fully_redacts_multiline_key(spark):
    options = "retry_interval_ms = 2500\n" * 10
    multiline_key = "\n".join([f"{RANDOM_TOKEN}+/{RANDOM_TOKEN}"] * 25)
    separate_sections = f"[db]\nuser=alice\n{options}[other]\npwd=tr0ub"
    cases = {
        f"[db]\nuser=alice\n{options}pwd=tr0ub": f"[db]\n[IDENTIFIER]\n{options}[SECRET]",
        f"host=db.example.com\nuser=deploy\n{multiline_key}": "[ENDPOINT]\n[IDENTIFIER]"
        + "\n[SECRET]" * 25,
        separate_sections: separate_sections,
    }
    docs_df = documents(spark, cases)
    assert [
        row.text
        for row in redact(docs_df, find_secrets(docs_df)).orderBy("doc_id").collect()
    ] == list(cases.values())


def test_pairs_with_nearest_complementary_part_at_any_distance(spark):
    parts = [
        "user=alice ",
        "pwd=tr0ub ",
        f"https://example.com/{RANDOM_TOKEN} ",
        f"pwd={RANDOM_TOKEN} ",
        f"{ACCESS} ",
    ]
    texts = make_random_texts([*parts, *[" " * 250] * 4, "\n\n"], 300)
    docs_df = documents(spark, texts)
    assert to_multiset(find_secrets(docs_df)) == to_multiset(
        find_secrets(docs_df, reach=max(map(len, texts)))
    )


def test_handles_edge_case_rows_and_colliding_columns(spark, model):
    """With naive regexes, the long repeated sequences would cause hours of backtracking or a stack overflow."""
    sensitive_text = f"a@b.cd {ACCESS}"
    prefixes = {"xxx": "", "1 ": "", "(": "+1", "y": "x@", " ": "token"}
    pathological_text = "\n".join(
        prefix + fragment * 100_000 for fragment, prefix in prefixes.items()
    )
    rows = [
        (1, sensitive_text),
        (1, sensitive_text),
        (None, sensitive_text),
        (2, None),
        (3, ""),
        (4, f"{pathological_text}\n{sensitive_text}"),
        (5, f"{sensitive_text} " * 5000),
    ]
    docs_df = with_colliding_columns(make_docs(spark, rows), "kind", "start", "value")
    for detect in (lambda df: pii.find_pii(df, model), find_secrets):
        assert dict(detect(docs_df).groupBy("doc_id").count().collect()) == {
            1: 1,
            4: 1,
            5: 5000,
        }
        assert detect(documents(spark, [])).collect() == []


def test_redact_merges_overlapping_spans(spark):
    docs_df = make_docs(
        spark, [(1, "😀 0123456789\ufeffé end"), (2, "clean"), (3, None), (4, "ab")]
    )
    spans = [
        (1, "card", 2, 8),
        (1, "phone", 5, 12),
        (1, "ip", 6, 7),
        (4, "ip", 0, 1),
        (4, "ssn", 1, 2),
    ]
    spans = table(spark, "doc_id long, kind string, start long, end long", spans)
    redacted_rows = sorted(redact(with_colliding_columns(docs_df), spans).collect())
    expected = [("😀 [CARD]\ufeffé end", 1), ("clean", 0), (None, 0), ("[IP][SSN]", 2)]
    assert [(row.text, row.n_redacted) for row in redacted_rows] == expected
    assert_passed_through(redacted_rows)
