"""Tests for secret detection and incremental scanning with the ledger."""

from hashlib import sha256

from pyspark.sql import functions as F

from loamflow.llm import jobs
from loamflow.llm.frames import create_literal_df
from loamflow.llm.secret_scan import (
    BASE_RULES,
    RULES,
    SecretRule,
    read_ledger,
    scan_secrets,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    read_rows,
    with_colliding_columns,
)

# All credentials in this file are fake test data.
HEX = "0123456789abcdef" * 2
TEXTS = [
    f'😀é Token = "{HEX}" and API_KEY:AKIA0000TEST0000 "passwd" : \'abc/def+1\'',
    f"AKIA0000TEST000 {HEX[:-1]} {HEX.upper()} password=short secret\t=abcdefgh",
    "token=secret: abcdefghi",
    "\u017fecret=abcdefgh to\u212aen=abcdefgh",
    f"{generate_text(1, 70_000)} apikey={HEX}{HEX}",
]
HISTORY_SCHEMA = "path string, revision int, text string"


def test_secret_spans_match_brute_force(spark, tmp_path, either_plan):
    rows = [*enumerate(TEXTS), (0, TEXTS[0]), (None, TEXTS[0]), *make_edge_case_rows()]
    results = scan_secrets(
        with_colliding_columns(documents(spark, rows)),
        str(tmp_path / "ledger"),
        BASE_RULES,
    ).collect()
    expected = [(row[0], brute_force.find_secrets(row[1])) for row in rows]
    assert to_sorted_tuples(
        (row.doc_id, list(map(tuple, row.spans))) for row in results
    ) == to_sorted_tuples(expected)
    assert [span[0] for span in expected[0][1]] == [
        "assign",
        "hex",
        "assign",
        "access",
        "assign",
    ]


def test_extended_rules_detect_each_secret_kind():
    secrets = {
        "pem": "-----BEGIN TEST PRIVATE KEY-----",
        "github": "ghp_" + "X" * 36,
        "slack": "xoxb-" + "0" * 12,
        "jwt": ".".join(["eyJ" + "X" * 10] * 3),
        "url": "made-up",
    }
    text = "{pem} {github} {slack} {jwt} https://user:{url}@example.com/ http://example.com:8080/a@b".format(
        **secrets
    )
    assert [
        (rule.kind, text[start:end])
        for rule in RULES
        for start, end in rule.spans(text)
    ] == list(secrets.items())


def find_secrets_by_kind(kind, text):
    return [
        text[start:end]
        for rule in RULES
        if rule.kind == kind
        for start, end in rule.spans(text)
    ]


def test_assignment_span_includes_name_but_min_length_applies_to_value():
    text = f'😀 my_Token = "{HEX}" password=1234567 passwd:12345678'
    assert find_secrets_by_kind("assign", text) == [
        f'Token = "{HEX}',
        "passwd:12345678",
    ]


def test_detects_url_credentials_of_any_length():
    for user, password in [
        ("user", "X" * 200),
        ("u" * 200, "made-up"),
        ("u" * 50_000, "X:" * 50_000),
    ]:
        assert find_secrets_by_kind(
            "url", f"https://{user}:{password}@example.com/"
        ) == [password]
        assert find_secrets_by_kind("url", f"https://{user}:{password}/a@b") == []


def test_pem_span_covers_entire_private_key():
    for label in ("PRIVATE KEY", "RSA PRIVATE KEY", "PGP PRIVATE KEY BLOCK"):
        for newline in ("\n", "\r\n", "\\n", "\n  "):
            truncated_key = newline.join(
                [
                    f"-----BEGIN {label}-----",
                    "DEK-Info: MADE-UP,00",
                    "",
                    *["TEST" * 16] * 200,
                ]
            )
            key = f"{truncated_key}{newline}-----END {label}-----"
            assert (
                find_secrets_by_kind(
                    "pem", f"a {key}\nb\n{truncated_key}\n{key} c {truncated_key}"
                )
                == [key, truncated_key] * 2
            )
    assert (
        len(find_secrets_by_kind("pem", "-----BEGIN PRIVATE KEY-----\n" * 50_000))
        == 50_000
    )


def test_scans_only_new_blobs_and_rule_versions(spark, tmp_path):
    ledger_path = str(tmp_path / "ledger")
    cumulative_scans = [0]

    def run_scan(history, rules):
        result_df = scan_secrets(
            create_literal_df(spark, history, HISTORY_SCHEMA),
            ledger_path,
            rules,
            place=["path", "revision"],
        )
        cumulative_scans.append(
            read_ledger(spark, ledger_path)
            .agg(F.sum(F.size("rule_versions")))
            .first()[0]
        )
        return {
            row[:2]: [span.kind for span in row.spans]
            for row in result_df.collect()
            if row.spans
        }

    history = [
        ("a.cfg", 1, f"key {HEX}"),
        ("a.cfg", 2, "key removed"),
        ("copy.cfg", 2, f"key {HEX}"),
    ]
    expected = {("a.cfg", 1): ["hex"], ("copy.cfg", 2): ["hex"]}
    assert run_scan(history, BASE_RULES) == expected
    history += [("a.cfg", 3, f"key {HEX}"), ("b.cfg", 3, HEX[:20])]
    expected["a.cfg", 3] = ["hex"]
    assert run_scan(history, BASE_RULES) == expected
    assert run_scan(history, [*BASE_RULES[:2], SecretRule("hex", "[0-9a-f]{20,}")]) == {
        **expected,
        ("b.cfg", 3): ["hex"],
    }
    assert run_scan(history, BASE_RULES) == expected
    # Scans per run: 2 blobs x 3 rules, 1 new blob x 3 rules, 3 blobs x 1 changed rule, then none.
    assert cumulative_scans == [0, 6, 9, 12, 12]

    read_ledger(spark, ledger_path).write.mode("append").parquet(ledger_path)
    assert run_scan(history, BASE_RULES) == expected


def test_secret_findings_job_matches_brute_force(spark, sample_dir):
    expected = []
    for doc_id, text, *_ in read_rows(sample_dir, "documents"):
        spans = brute_force.find_secrets(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(
                    ",".join("%s:%d:%d" % span for span in spans).encode()
                ).hexdigest(),
            )
        )
    assert to_sorted_tuples(
        jobs.secret_findings(spark, sample_dir).drop("spans")
    ) == to_sorted_tuples(expected)
    assert any(row[1] for row in expected)
