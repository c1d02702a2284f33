import random

import pyarrow.parquet as pq

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, collect_dicts, collect_sorted_tuples
from wordtrail.llm.__main__ import main
from wordtrail.llm.license_rules import LicenseRule, LicenseRuleSet
from wordtrail.llm.licenses import scan_licenses
from wordtrail.llm.queries import license_scan
from wordtrail.sources.snapshots import Snapshots

# Abridged license texts. The copyright holder is fictional.
COPYRIGHT_NOTICE = "Copyright (c) 2020 Example Inc. All rights reserved.\n"
MIT_GRANT = """ * Permission is hereby granted, free of charge, to any person
 * obtaining a copy of this software, subject to the following conditions:
 *
"""
MIT_NOTICE = (
    " * The above copyright notice and this permission notice shall\n * be included.\n"
)
MIT_DISCLAIMER = ' * THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.\n'
BSD = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
# 1. Redistributions of source code must retain the above copyright notice.
# 2. Redistributions in binary form must reproduce the above copyright notice.
"""
BSD_NON_ENDORSEMENT = """# 3. Neither the name of Example Inc. nor the names of its contributors may be
#    used to endorse or promote products derived from this software without permission.
"""
BSD_DISCLAIMER = (
    '#\n# THIS SOFTWARE IS PROVIDED BY US "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES'
)

LICENSE_CASES = {
    COPYRIGHT_NOTICE + MIT_GRANT + MIT_NOTICE + MIT_DISCLAIMER: (["MIT"], "permissive"),
    MIT_GRANT + MIT_DISCLAIMER: (["MIT-0"], "permissive"),
    MIT_NOTICE + MIT_GRANT: ([], None),
    MIT_GRANT + "The cat sat on the mat. " + MIT_NOTICE: ([], None),
    COPYRIGHT_NOTICE
    + BSD
    + BSD_NON_ENDORSEMENT
    + BSD_DISCLAIMER: (["BSD-3-Clause"], "permissive"),
    COPYRIGHT_NOTICE + BSD + BSD_DISCLAIMER: (["BSD-2-Clause"], "permissive"),
    COPYRIGHT_NOTICE: (["all-rights-reserved"], "reserved"),
    'Licensed under the Apache License, Version 2.0 (the "License");': (
        ["Apache-2.0"],
        "permissive",
    ),
    "You can redistribute it and/or modify\n// it under the terms of the GNU General Public "
    "License as published by\n// the Free Software Foundation; either version 2 of the License, "
    "or\n// (at your option) any later version.": (["GPL-2.0-or-later"], "copyleft"),
    "SPDX-License-Identifier: LGPL-2.1-only": (["LGPL-2.1"], "copyleft"),
    "Distributed under AGPLv3+": (["AGPL-3.0-or-later"], "copyleft"),
    "It is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "RELEASED UNDER THE MIT LICENCE": (["MIT"], "permissive"),
    "Published under a Creative Commons Attribution-ShareAlike licence.": (
        ["CC-BY-SA"],
        "copyleft",
    ),
    "Text is available under CC BY-NC-ND 3.0. License: MIT. Released under MIT.": (
        ["CC-BY-NC-ND-3.0", "MIT"],
        "non_commercial",
    ),
    "This is not licensed under the MIT License.": ([], None),
    "It was released under mitigating circumstances at MIT.": ([], None),
}


def test_detects_licenses_by_sentence_sequence(spark):
    rows = collect_dicts(
        scan_licenses(make_documents_df(spark, enumerate(LICENSE_CASES)))
    )
    assert {
        row["text"]: (row["licenses"], row["terms"]) for row in rows
    } == LICENSE_CASES


def test_custom_rule_set_is_applied_in_order_and_flags_unknown_sentences(spark):
    rules = LicenseRule("Both", "copyleft", "take give"), LicenseRule(
        "Free", "permissive", "take"
    )
    rule_set = LicenseRuleSet(
        "may|must", {"take": "you may copy it", "give": "you must share"}, rules
    )
    texts = [
        "You may copy it. You must share!",
        "You must share. You may copy it.",
        "My licence.",
    ]
    result = scan_licenses(make_documents_df(spark, enumerate(texts)), rule_set)
    assert collect_sorted_tuples(result, "doc_id", "licenses", "sentences") == [
        (0, ["Both"], ["take", "give"]),
        (1, ["Free"], ["give", "take"]),
        (2, [], ["unknown"]),
    ]


def test_handles_edge_case_rows_and_license_at_end_of_long_text(spark):
    long_text = (
        f"{generate_text(random.Random(1), 10)}. " * 30_000 + "Licensed under CC0 1.0."
    )
    rows = [(None, text) for text in EDGE_CASE_TEXTS] + [(1, long_text), (1, long_text)]
    docs = add_conflicting_columns(make_documents_df(spark, rows), "licenses", "terms")
    result = scan_licenses(docs).toArrow()
    assert_extra_columns_preserved(collect_dicts(result))
    expected = [(None, [], None)] * len(EDGE_CASE_TEXTS) + [
        (1, ["CC0-1.0"], "public_domain")
    ] * 2
    assert collect_sorted_tuples(result, "doc_id", "licenses", "terms") == expected
    assert scan_licenses(docs.limit(0)).count() == 0


def test_query_matches_substring_search(spark, medium_data):
    license_phrases = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "General Public License",
        "MIT": "MIT License",
        "all-rights-reserved": "All rights reserved",
    }
    docs = pq.read_table(f"{medium_data}/documents.parquet").to_pylist()
    expected = {
        doc["doc_id"]: [
            name for name, phrase in license_phrases.items() if phrase in doc["text"]
        ]
        for doc in docs
    }
    result = license_scan(spark, medium_data)
    assert {
        row["doc_id"]: sorted(row["licenses"]) for row in collect_dicts(result)
    } == expected
    assert any(expected.values()) and "Exchange" not in get_physical_plan(result)


def test_cli_publishes_result_snapshot(spark, small_data, tmp_path):
    main(["license_scan", "--data", small_data, "--out", str(tmp_path)])
    published_df = spark.read.parquet(Snapshots(spark, tmp_path).latest())
    assert collect_sorted_tuples(published_df) == collect_sorted_tuples(
        license_scan(spark, small_data)
    )
