"""Tests for license matching, including which text differences the normalized digest ignores."""

import textwrap
from hashlib import sha256
from importlib.resources import files

from loamflow.llm import jobs
from loamflow.llm.frames import create_literal_df
from loamflow.llm.license_catalog import LICENSE_TEXTS
from loamflow.llm.licenses import match_licenses
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    read_rows,
    with_colliding_columns,
)

# The copyright holders in this file are fictitious.
MIT = LICENSE_TEXTS["MIT"]
BSD = LICENSE_TEXTS["BSD-3-Clause"]


def test_ignores_cosmetic_differences_but_rejects_changed_terms(spark):
    cases = [
        *LICENSE_TEXTS.items(),
        (
            "MIT",
            f"The MIT License (MIT)\n\nCopyright (c) 2019-2024 Example Ltd.\n© Another One\n{MIT}",
        ),
        ("MIT", MIT.upper().replace('"', "”").replace(",", " ;")),
        (
            "MIT",
            MIT.replace("sublicense", "sub-\nlicence")
            .replace("HOLDERS", "OWNERS")
            .replace(" and ", " & "),
        ),
        (
            "MIT",
            "\r\n".join(
                f" * {line} "
                for line in ["Copyright 2020 Example", *textwrap.wrap(MIT, 17)]
            ),
        ),
        ("BSD-3-Clause", "Copyright <year> <owner>\nAll rights reserved.\n" + BSD),
        ("BSD-3-Clause", BSD.replace("1.", "*").replace("2.", "(b)")),
        (None, MIT.replace("free of charge", "for a fee")),
        (None, MIT + "The Software shall be used for Good, not Evil."),
        (None, LICENSE_TEXTS["Apache-2.0"].replace("2.0", "1.1")),
        (None, MIT[:-40]),
    ]
    result_df = match_licenses(
        documents(spark, [(doc_id, text) for doc_id, (_, text) in enumerate(cases)])
    )
    assert [row.license for row in result_df.orderBy("doc_id").collect()] == [
        name for name, _ in cases
    ]


def test_long_licenses_match_on_full_text(spark):
    names = [
        "Apache-2.0",
        "CC-BY-SA-4.0",
        "CC0-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-3.0",
        "MPL-2.0",
    ]
    texts = {
        name: (files("loamflow.llm") / "license_texts" / f"{name}.txt").read_text(
            "utf-8"
        )
        for name in names
    }
    cases = [
        *texts.items(),
        *[
            (name, textwrap.indent(text, "# ").replace("\n", "\r\n"))
            for name, text in texts.items()
        ],
        ("Apache-2.0", texts["Apache-2.0"].partition("APPENDIX")[0]),
        (
            "Apache-2.0",
            texts["Apache-2.0"].replace(
                "[yyyy] [name of copyright owner]", "2020 Example Ltd."
            ),
        ),
        *[(None, text.replace(" not ", " ", 1)) for text in texts.values()],
    ]
    result_df = match_licenses(
        documents(spark, [(doc_id, text) for doc_id, (_, text) in enumerate(cases)])
    )
    assert [row.license for row in result_df.orderBy("doc_id").collect()] == [
        name for name, _ in cases
    ]


def test_notices_match_only_full_lines(spark):
    rows = [
        (
            1,
            f"// SPDX-License-Identifier: MPL-2.0\n{generate_text(1, 70_000)}\nLICENCED UNDER THE MIT LICENCE\nLicense: MIT",
        ),
        (2, "This is not licensed under the MIT License."),
        (3, "Released under a CC BY-SA 4.0 license"),
    ]
    assert to_sorted_tuples(match_licenses(documents(spark, rows)).drop("digest")) == [
        (1, None, ["MIT", "MPL-2.0"], True),
        (2, None, [], False),
        (3, "CC-BY-SA-4.0", ["CC-BY-SA-4.0"], True),
    ]


def test_handles_edge_case_rows_and_catalog_entries(spark, either_plan):
    catalog_rows = [
        ("B", "two words"),
        ("A", "Two, words!"),
        ("Blank", "..."),
        ("Absent", None),
        (None, "one"),
    ]
    docs_df = with_colliding_columns(documents(spark, make_edge_case_rows()))
    results = match_licenses(
        docs_df, create_literal_df(spark, catalog_rows, "license string, text string")
    ).collect()
    assert len(results) == len({row[:2] for row in make_edge_case_rows()})
    assert [row[1:4] for row in results if row.has_license] == [
        (sha256(b"two words").hexdigest(), "A", ["A"])
    ]
    assert {row.doc_id for row in results if row.digest == sha256().hexdigest()} == {
        9000,
        9001,
        9002,
    }


def test_license_matches_job_finds_all_notice_lines(spark, sample_dir):
    licenses_by_doc = {
        row.doc_id: row.licenses.split(",")
        for row in jobs.license_matches(spark, sample_dir).collect()
    }
    rows = read_rows(sample_dir, "documents")
    notices = {
        "MIT": "Released under the MIT License.",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    }
    assert len(licenses_by_doc) == len(rows)
    for name, notice in notices.items():
        expected_ids = {
            doc_id for doc_id, text, *_ in rows if notice in text.split("\n")
        }
        assert expected_ids
        assert {
            doc_id for doc_id, names in licenses_by_doc.items() if name in names
        } == expected_ids
