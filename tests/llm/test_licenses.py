"""License detection by text digest. The copyright holders are fictional."""

import textwrap

from foreloom.functions.frames import create_from_records
from foreloom.llm.license_catalog import APACHE_NOTICE, MIT, iter_license_texts
from foreloom.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_IDS,
    EDGE_CASE_ROWS,
    make_corpus,
    get_sorted_ids,
    generate_text,
)
from tests.plans import physical_plan

BSD = next(
    text for license_id, text in iter_license_texts() if license_id == "BSD-3-Clause"
)
CASES = {
    f"MIT License\n\nCopyright (c) 2021 Ada Example\n\n{MIT}": (["MIT"], "MIT"),
    textwrap.indent(
        textwrap.fill(MIT.upper().replace("SUBLICENSE", "sub-licence"), 12), " * "
    ): (["MIT"], "MIT"),
    f"© 1999 Example & Sons\r\nAll rights reserved.\r\n{BSD.replace('holder', 'owner').replace('1.', '*')}": (
        ["BSD-3-Clause"],
        "BSD-3-Clause",
    ),
    APACHE_NOTICE.replace("http:", "https:").replace('"', "”"): (
        ["Apache-2.0"],
        "Apache-2.0",
    ),
    MIT.replace("free of charge", "for a fee"): ([], None),
    f"{MIT} Not for military use.": ([], None),
    f"{generate_text(50_000, 1)}\nReleased under the MIT licence\n// SPDX-License-Identifier: GPL-3.0": (
        ["GPL-3.0", "MIT"],
        None,
    ),
    f"{generate_text(20, 2)}\n \nThis work is licensed under\nCC BY-SA 4.0.": (
        ["CC-BY-SA-4.0"],
        None,
    ),
    "This work is not licensed under the MIT License.": ([], None),
    "Copyright 2020 Ada Example": ([], None),
}


def test_matching_ignores_only_cosmetic_differences(spark):
    result_df = scan_licenses(make_corpus(spark, enumerate(CASES)))
    assert [
        (row.licenses, row.text_license)
        for row in result_df.orderBy("doc_id").collect()
    ] == list(CASES.values())
    assert not any(
        operator in physical_plan(result_df)
        for operator in ("Python", "Pandas", "MapInArrow")
    )


def test_each_catalog_text_matches_only_its_own_license(spark):
    license_ids, texts = zip(*iter_license_texts())
    rows = (
        scan_licenses(make_corpus(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.licenses for row in rows] == [
        [license_id] for license_id in license_ids
    ]


def test_custom_catalog_allows_duplicate_and_empty_texts(spark, any_plan):
    entries = [
        ("B", "Use it, freely."),
        ("A", "use it freely"),
        ("A", "use it freely"),
        ("C", ""),
        ("D", None),
    ]
    catalog_df = create_from_records(spark, entries, "license_id string, text string")
    result_df = scan_licenses(
        make_corpus(spark, [(i, "USE IT FREELY!" if i else "") for i in range(20)]),
        catalog_df,
    )
    assert result_df.orderBy("doc_id").collect() == [(0, [], None)] + [
        (i, ["A", "B"], "A") for i in range(1, 20)
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = scan_licenses(make_corpus(spark, EDGE_CASE_ROWS)).collect()
    assert get_sorted_ids(rows) == list(dict.fromkeys(EDGE_CASE_IDS)) and not any(
        row.licenses for row in rows
    )
    assert scan_licenses(make_corpus(spark, [])).collect() == []
