"""Test license detection on wordings the classifier was not trained on. All notices and owners are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpus
from tests.llm.corpus import documents, collect_dicts
from tillhouse.llm import queries
from tillhouse.llm.licenses import fit_licenses, scan_licenses

NOTICES = {
    "This little library is made available under the MIT license, see the file for more.": "MIT",
    "PERMISSION IS HEREBY GRANTED, FREE OF CHARGE, TO ANY PERSON OBTAINING A COPY": "MIT",
    "# SPDX-License-Identifier: Apache-2.0": "Apache",
    "The code samples on this page come with the Apache License 2.0.": "Apache",
    " * Redistribution and use in source and binary forms, with or without": "BSD",
    "You may share it under the GNU General Public License, version 2 or any later one.": "GPL",
    "The bindings are covered by the GNU Lesser General Public License v2.1.": "LGPL",
    "Our server is free software under the GNU Affero General Public License.": "AGPL",
    "Source files fall under the Mozilla Public License 2.0": "MPL",
    "Photo by A. Nobody, CC BY 2.0": "CC-BY",
    "Content is shared under Creative Commons Attribution-ShareAlike 3.0 unless noted.": "CC-BY-SA",
    "Slides: CC BY-NC-SA 4.0": "CC-BY-NC",
    "The data set is offered under CC0 1.0.": "public-domain",
    "© 2031 Imaginary Widgets Ltd. All Rights Reserved.": "proprietary",
}
NON_LICENSE_TEXTS = [
    "She studied at MIT and lost her driving license.",
    "Er kam mit dem Zug.",
    "The Apache helicopter flew over the general public.",
    "Licensed under the Frobnicate Community License, Version 2.0.",
    "All seats were reserved, and we knew our rights.",
    "Please cc me by Friday.",
]
SAMPLE_LINES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "All rights reserved.": "proprietary",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(7)
    texts = [
        f"{corpus.generate_prose(rng, 40)}\nReleased under the MIT License, copy {i}."
        for i in range(300)
    ]
    return fit_licenses(
        corpus.with_conflicting_columns(
            documents(spark, [*texts, *corpus.EDGE_CASE_TEXTS])
        )
    )


def test_classifies_unseen_notices_without_false_positives(spark, model):
    actual = scan_licenses(
        documents(spark, [*NOTICES, *NON_LICENSE_TEXTS]), model
    ).select("text", "license")
    assert dict(collect_rows(actual)) == NOTICES | dict.fromkeys(
        NON_LICENSE_TEXTS, "unknown"
    )


def test_scans_every_paragraph_of_long_text(spark, model):
    long_prose = corpus.EDGE_CASE_TEXTS[-1]
    text = f"All rights reserved.\n\n{long_prose}\n{long_prose} Released under the MIT License.\nAll rights reserved."
    (row,) = collect_dicts(scan_licenses(documents(spark, [text]), model))
    assert [
        (finding["paragraph"], finding["match"]) for finding in row["findings"]
    ] == [(0, 1), (3, 1), (4, 1)]
    assert all(finding["probability"] > 0.9 for finding in row["findings"])
    assert (row["license"], row["licenses"]) == ("proprietary", ["proprietary", "MIT"])


def test_prediction_without_template_match_is_reported_as_unconfirmed(spark, model):
    (row,) = collect_dicts(
        scan_licenses(documents(spark, ["Licensed under the GNU Affero terms"]), model)
    )
    assert [
        (finding["family"], finding["confirmed"]) for finding in row["findings"]
    ] == [("AGPL", False)]
    assert (row["license"], row["licenses"]) == ("unknown", [])


def test_edge_case_rows_have_unknown_license(spark, model):
    docs = corpus.with_conflicting_columns(
        corpus.create_edge_case_documents(spark)
    ).withColumn("license", F.lit("replaced"))
    actual = collect_dicts(scan_licenses(docs, model))
    assert [(row["license"], row["findings"]) for row in actual] == [
        ("unknown", [])
    ] * docs.count()
    corpus.assert_conflicting_columns_preserved(actual)


def test_empty_corpus_fits_model_on_templates_only(spark):
    model = fit_licenses(documents(spark, []))
    assert scan_licenses(documents(spark, []), model).collect() == []
    scanned = scan_licenses(documents(spark, SAMPLE_LINES), model)
    assert_same_rows(scanned.select("text", "license"), SAMPLE_LINES.items())


def test_detects_exactly_the_expected_licenses_in_sample_documents(spark, large_dir):
    texts = collect_rows(
        queries.read_table(spark, large_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, family)
        for doc_id, text in texts
        for line, family in SAMPLE_LINES.items()
        if line in text
    ]
    assert_same_rows(
        queries.license_findings(spark, large_dir).select(
            "doc_id", F.explode("licenses")
        ),
        expected,
    )
