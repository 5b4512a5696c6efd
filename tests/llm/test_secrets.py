"""Tests for secret scanning. All keys, passwords and addresses here are fake."""

import hashlib
import re

from cuadre.llm.queries import secret_findings
from cuadre.llm.secrets import find_secrets
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpora import by_id, documents, add_edge_case_rows

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "MadeUp0/" * 5
# Maps each kind of finding to (regex, capture group, minimum length of that group).
HIGH_CONFIDENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def checksum(spans):
    serialized = ",".join(
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    )
    return hashlib.sha256(serialized.encode()).hexdigest()


def test_high_confidence_findings_match_reference_scan(spark, draw, tmp_path):
    fragments = ["token", "API_KEY", "paſſword", "=", ": ", '"', " ", "\n", "😀"]
    fragments += ["abc", "0123456789ab", "AKIA", "QQQQQQQQ"]
    texts = ["".join(draw.choices(fragments, k=120)) for _ in range(80)]
    texts += [
        "token=token: abcdefgh",
        FAKE_ACCESS_KEY_ID,
        FAKE_ACCESS_KEY_ID[:-1],
        "a" * 23,
        "a" * 24,
        "secret=123456 " * 3000,
    ]
    rows = add_edge_case_rows(draw, texts)
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    expected = []
    for doc_id, text in by_id(rows).items():
        matches = {
            kind: [
                match
                for match in re.finditer(pattern, text)
                if len(match[group]) >= min_length
            ]
            for kind, (pattern, group, min_length) in HIGH_CONFIDENCE_PATTERNS.items()
        }
        match_checksum = checksum(
            (kind, *match.span()) for kind in matches for match in matches[kind]
        )
        value_checksum = checksum(
            (kind, *match.span(HIGH_CONFIDENCE_PATTERNS[kind][1]))
            for kind in matches
            for match in matches[kind]
        )
        expected.append(
            (doc_id, *map(len, matches.values()), match_checksum, value_checksum)
        )
    assert_same_rows(secret_findings(spark, str(tmp_path)).drop("spans"), expected)


def test_low_confidence_findings_require_nearby_complementary_match(scattered):
    cases = {
        f"😀 {FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID, True),
            ("bare_key", FAKE_SECRET_KEY, True),
        ],
        FAKE_SECRET_KEY: [],
        "user=ana pwd=1234": [
            ("account", "user=ana", True),
            ("weak_secret", "pwd=1234", True),
        ],
        "user=ana at db://a.example": [],
        "pwd=1234 pin=9876": [],
        "db://a.example password=madeup": [
            ("endpoint", "db://a.example", True),
            ("assign", "password=madeup", True),
        ],
        f"{FAKE_ACCESS_KEY_ID}\n \n{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID, False)
        ],
        "[one]\nuser=ana\n[two]\npwd=1234": [],
        f"user=ana{' ' * 30}pwd=1234": [
            ("account", "user=ana", True),
            ("weak_secret", "pwd=1234", True),
        ],
        f"user=ana{' ' * 31}pwd=1234": [],
    }
    rows = list(enumerate(cases))
    findings_df = find_secrets(documents(scattered, rows), reach=30)
    actual = [
        (row.doc_id, row.kind, rows[row.doc_id][1][row.start : row.end], row.linked)
        for row in findings_df.collect()
    ]
    assert_same_rows(
        actual, [(doc_id, *finding) for doc_id, text in rows for finding in cases[text]]
    )
    assert "NestedLoop" not in get_physical_plan(
        findings_df
    ) and "Cartesian" not in get_physical_plan(findings_df)
